"""Segments of similar rows against an exact search, and on the shopper profiles."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tallyhouse.operators.segments import with_segments
from tallyhouse.plans.shoppers import shopper_segments


def _squares(points) -> float:
    points = np.array(points, dtype=float)
    return float(((points - points.mean(axis=0)) ** 2).sum())


def test_close_to_the_best_of_all_groupings(spark):
    points = [(1, 1), (1, 1), (2, 9), (3, 8), (30, 1), (31, 4), (29, 2), (60, 60), (10, 5)]
    best = min(
        sum(_squares([p for p, g in zip(points, groups) if g == s]) for s in set(groups))
        for groups in itertools.product(range(3), repeat=len(points))
    )
    rows = spark.createDataFrame([*points, (None, 3), (4, None)], "x long, y long")
    found = with_segments(rows, ["x", "y"], 3).collect()
    assert sorted((r.x, r.y) for r in found) == sorted(points)
    assert sum((r.x - r.centre_x) ** 2 + (r.y - r.centre_y) ** 2 for r in found) <= 1.05 * best


def test_few_and_no_points(spark):
    two = with_segments(spark.createDataFrame([(1, 1), (1, 1), (5, 5)], "x long, y long"), ["x", "y"], 4).collect()
    assert {(r.x, r.centre_x) for r in two} == {(1, 1.0), (5, 5.0)}
    none = with_segments(spark.createDataFrame([(None, 1)], "x long, y long"), ["x", "y"], 4)
    assert none.columns == ["x", "y", "segment", "centre_x", "centre_y"] and none.isEmpty()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_shoppers_are_nearest_to_the_centre_of_their_segment(spark, data_root, folder_name):
    rows = shopper_segments(spark, f"{data_root}/{folder_name}").toPandas()
    assert set(rows.segment) == set(range(5)) and not rows.duplicated(["CustomerID", "Annual_Income_k", "Spending_Score"]).any()
    values = ["Annual_Income_k", "Spending_Score"]
    groups = rows.groupby("segment")
    centres = groups[["centre_income", "centre_score"]].first().to_numpy()
    assert (groups[["centre_income", "centre_score"]].nunique() == 1).all().all()
    assert np.abs(groups[values].mean().to_numpy() - centres).max() <= 0.5
    distances = ((rows[values].to_numpy()[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert np.allclose(distances.min(axis=1), distances[np.arange(len(rows)), rows.segment])
