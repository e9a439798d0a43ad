"""Completing web captures that only say "not modified".

A crawler that asks for a page again may get status 304 without a body.
Such a capture stands for the latest full response recorded earlier for
the same address, if the validators of both (``ETag``, ``Last-Modified``)
agree.  Its own headers then update the stored ones, as a cache would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a "not modified" answer that replace those of the stored response.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One spelling for addresses of the same page.

    Scheme, user, ``www.``, default port, fragment and final slash go; the
    host is lower-cased and query arguments are sorted.
    """
    parts = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.lower(F.regexp_extract(parts, r"^([^/?]*)", 1))
    host = F.regexp_replace(host, r"^[^@]*@|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(parts, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(parts, r"\?(.*)$", 1), "&")), "&")
    return F.concat(F.regexp_replace(host, r"^www\d*\.", ""), path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _lower_names(headers: Column) -> Column:
    """Headers with names in lower case; of names that differ in case only the first counts."""
    entries = F.coalesce(F.map_entries(headers), F.array().cast("array<struct<key:string,value:string>>"))
    names = F.transform(entries, lambda e: F.lower(e["key"]))
    first = F.filter(entries, lambda e, k: F.array_position(names, F.lower(e["key"])) == k + 1)
    return F.map_from_entries(F.transform(first, lambda e: F.struct(F.lower(e["key"]), e["value"])))


def _agree(own: Column, stored: Column) -> Column:
    """Whether validators agree: the entity tags if both have one, else the dates if both have one.

    An answer without any validator confirms whatever is stored; one whose
    validators the stored response lacks does not.
    """
    tag = lambda h: F.regexp_replace(F.trim(h["etag"]), "^W/", "")
    date = lambda h: F.trim(h["last-modified"])
    return F.coalesce(tag(own) == tag(stored), date(own) == date(stored), tag(own).isNull() & date(own).isNull())


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row for each "not modified" capture, completed from the response that it confirms.

    ``captures`` has ``record_id`` (unique), ``url``, ``captured_at``,
    ``status``, ``headers`` (a map) and ``payload``.  Returns
    ``record_id``, ``url``, ``captured_at``, ``resolution``,
    ``response_id``, ``headers`` and ``payload``.  ``resolution`` is

    * ``resolved``: headers are merged and the payload is the response's,
    * ``changed``: the latest earlier response has other validators, or none of those that the capture names,
    * ``missing``: there is no earlier full response (status 200 with a payload).

    Of responses with the same time the largest ``record_id`` counts, and
    one at the very time of the capture is not earlier.  Captures with a
    NULL address or time are ``missing``, and no other capture is completed
    from a response without an address.  A response that is stored twice
    counts once; other columns are left out; an empty table gives an empty
    result.
    """
    named = captures.select(
        "record_id", "url", "captured_at", "status",
        _lower_names(F.col("headers")).alias("headers"),
        # Captures without an address share none, so each is a page of its own.
        F.coalesce(canonical_url(F.col("url")), F.concat(F.lit(" "), F.col("record_id").cast("string"))).alias("page"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.col("payload").isNotNull().alias("full"),
    )
    # An address with very many captures is cut into days; the latest response of earlier days is carried over.
    day = F.floor(F.col("at") / 86_400_000_000)
    response = F.when(F.expr("status = 200 AND full AND at IS NOT NULL AND url IS NOT NULL"), F.struct("at", "record_id"))
    rows = named.where("status IN (200, 304)").withColumn("day", day).withColumn("response", response)
    today = Window.partitionBy("page", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("page", "day").agg(F.max("response").alias("latest"))
    carried = days.select("page", "day", F.max("latest").over(before).alias("carried"))
    found = (
        rows.withColumn("near", F.max("response").over(today))
        .where("status = 304")
        .join(carried, ["page", "day"], "left")
        .select("record_id", "url", "captured_at", "headers", F.coalesce("near", "carried")["record_id"].alias("response_id"))
    )
    responses = captures.where("status = 200 AND payload IS NOT NULL").select(
        F.col("record_id").alias("response_id"), _lower_names(F.col("headers")).alias("stored"), F.col("payload").alias("body")
    ).dropDuplicates(["response_id"])
    own, stored = F.col("headers"), F.col("stored")
    updates = F.map_filter(own, lambda k, v: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter(stored, lambda k, v: ~F.map_contains_key(updates, k))
    resolution = F.when(F.col("response_id").isNull(), "missing").when(_agree(own, stored), "resolved").otherwise("changed")
    done = F.col("resolution") == "resolved"
    return (
        found.join(responses, "response_id", "left")
        .withColumn("resolution", resolution)
        .select(
            "record_id", "url", "captured_at", "resolution", "response_id",
            F.when(done, F.map_concat(kept, updates)).otherwise(own).alias("headers"),
            F.when(done, F.col("body")).alias("payload"),
        )
    )
