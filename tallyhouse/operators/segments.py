"""Grouping rows into segments of similar numbers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.session import materialise

#: Sets of starting centres that are tried; the segments with the least distances win.
STARTS = 8


def with_segments(df: DataFrame, columns: list[str], k: int, starts: int = STARTS) -> DataFrame:
    """``df`` with each row's ``segment`` (from 0) and the segment's centre, ``centre_<column>`` for each column.

    Centres minimise the squared straight-line distances of the rows, with
    the columns as they are.  Rows without a value in one of the columns
    are left out.  Centres are found on the distinct points, weighted by
    their rows, so many equal rows cost no more than one.  There are fewer
    than ``k`` segments if there are fewer distinct points.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    vector = VectorAssembler(inputCols=columns, outputCol="_th_point")
    known = df.dropna(subset=columns)
    points = materialise(vector.transform(known.groupBy(*columns).agg(F.count("*").cast("double").alias("_th_rows"))))
    if points.isEmpty():
        centres = [F.lit(None).cast("double").alias(f"centre_{c}") for c in columns]
        return known.select("*", F.lit(None).cast("int").alias("segment"), *centres)
    search = KMeans(k=k, featuresCol="_th_point", weightCol="_th_rows", predictionCol="segment", maxIter=200, tol=1e-3)
    tried = [search.copy({search.seed: seed}).fit(points) for seed in range(starts)]
    best = min(tried, key=lambda model: model.summary.trainingCost)
    placed = best.transform(vector.transform(known)).drop("_th_point")
    centres = best.clusterCenters()
    return placed.withColumns(
        {
            f"centre_{c}": F.element_at(F.array(*[F.lit(float(centre[i])) for centre in centres]), F.col("segment") + 1)
            for i, c in enumerate(columns)
        }
    )
