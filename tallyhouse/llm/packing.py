"""Packing documents into training batches with little padding.

Sequences are padded to the length of their bucket.  The bucket lengths
that waste the fewest tokens follow from the histogram of all sequence
lengths by dynamic programming.  Inside a bucket, sequences form batches
of as many as the token budget holds.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.llm.packs import stored
from tallyhouse.session import read_table

#: Tokens in a sequence, at most; longer texts are continued in further sequences.
CONTEXT = 2048
#: Different padded lengths.
BUCKETS = 16
#: Tokens in a batch, padding included.
BATCH_TOKENS = 1 << 16
#: Batches numbered by one task at a time.
_RUN = 256

#: Tokens of a text: words, numbers in groups of up to three digits, and single other characters.
TOKEN = r"\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Bucket lengths that minimise padding for a histogram of ``lengths`` (ascending, distinct)."""
    total = np.concatenate([[0], np.cumsum(counts)]).astype(np.float64)
    size = len(lengths)
    # Padding itself differs from this only by the constant sum of all lengths.
    best, steps = np.full(size + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, size)):
        now, origin = best.copy(), np.arange(size + 1)
        for end in range(1, size + 1):
            cost = best[:end] + lengths[end - 1] * (total[end] - total[:end])
            start = int(cost.argmin())
            if cost[start] < now[end]:
                now[end], origin[end] = cost[start], start
        best = now
        steps.append(origin)
    bounds, end = [], size
    for origin in reversed(steps):
        if origin[end] != end:
            bounds.append(int(lengths[end - 1]))
            end = int(origin[end])
    return bounds[::-1]


def _cut(text: str, begins: Column, context: int) -> Column:
    """``text`` in parts of ``context`` tokens; white space stays with the token before it, or the first one."""
    tokens = F.regexp_extract_all(text, F.lit(rf"(?:\A\s+)?(?:{TOKEN})\s*"), F.lit(0))

    def parts(found: Column) -> Column:
        return F.transform(begins, lambda at: F.array_join(F.slice(found, at.cast("int") + 1, context), ""))

    # As the argument of a function, the tokens are found once and not again for each part.
    return F.transform(F.array(tokens), parts)[0]


def pack(
    docs: DataFrame,
    tokens: Column | None = None,
    context: int = CONTEXT,
    buckets: int = BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    texts: bool = False,
) -> DataFrame:
    """Sequences of all documents, each with its bucket and batch.

    ``tokens`` is the number of tokens of a row (by default counted in
    ``text``).  A document of more than ``context`` tokens is cut into
    several sequences, none is dropped.  Returns ``doc_id``, ``first_token``
    (where in the document a sequence begins), ``n_tokens``,
    ``bucket_length``, ``batch`` (a name unique in the result) and
    ``place`` within the batch.  With ``texts``, ``text`` is what each
    sequence holds of its document, white space included, so the sequences
    of a document add up to it; this needs tokens counted in ``text``.

    Documents without tokens (NULL or empty text) give no sequence;
    repeated rows and NULL ids give sequences like any other; equal
    lengths share a bucket; an empty table gives an empty result.
    """
    if texts and tokens is not None:
        raise ValueError("texts can only be cut at tokens that are counted in them")
    count = F.regexp_count("text", F.lit(TOKEN)) if tokens is None else tokens
    begins = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(context).cast("long"))
    text = ["text"] if texts else []
    counted = docs.select("doc_id", count.cast("long").alias("n"), *text).where("n > 0")
    if texts:
        parts = F.when(F.col("n") <= context, F.array("text")).otherwise(_cut("text", begins, context))
        begun = counted.select("doc_id", "n", F.posexplode(parts).alias("part", "text"))
        begun = begun.withColumn("first_token", F.col("part").cast("long") * context)
    else:
        begun = counted.select("doc_id", "n", F.explode(begins).alias("first_token"))
    size = F.least(F.col("n") - F.col("first_token"), F.lit(context)).cast("int")
    sequences = stored(begun.select("doc_id", "first_token", size.alias("n_tokens"), *text))
    histogram = sequences.groupBy("n_tokens").count().orderBy("n_tokens").collect()
    lengths, counts = np.array([r[0] for r in histogram], int), np.array([r[1] for r in histogram], int)
    bounds = bucket_lengths(lengths, counts, buckets)

    bucket, capacity, runs = F.lit(None).cast("int"), F.lit(1), F.lit(1)
    for low, high in reversed(list(zip([0, *bounds], bounds, strict=False))):
        fits = F.col("n_tokens") <= high
        held = int(counts[(lengths > low) & (lengths <= high)].sum())
        batch = max(1, batch_tokens // high)
        bucket = F.when(fits, high).otherwise(bucket)
        capacity = F.when(fits, batch).otherwise(capacity)
        runs = F.when(fits, math.ceil(held / (batch * _RUN))).otherwise(runs)
    placed = (
        sequences.withColumn("row", F.monotonically_increasing_id())
        .withColumn("bucket_length", bucket)
        .withColumn("capacity", capacity)
        .withColumn("run", F.pmod(F.xxhash64("row"), runs))
        .withColumn("number", F.row_number().over(Window.partitionBy("bucket_length", "run").orderBy("row")) - 1)
    )
    name = F.format_string("%d-%d-%d", "bucket_length", "run", F.floor(F.col("number") / F.col("capacity")))
    place = (F.col("number") % F.col("capacity")).alias("place")
    return placed.select("doc_id", "first_token", "n_tokens", "bucket_length", name.alias("batch"), place, *text)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The batches of all documents."""
    return pack(read_table(spark, folder, "documents"))
