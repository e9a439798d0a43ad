"""Sales forecasts: held against what was sold, and on made-up series that repeat or rise."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tallyhouse.plans import forecast
from tests.compare import duck

ACTUAL_SQL = """
SELECT PRODUCTLINE, CAST(ORDERDATE AS DATE) AS day, SUM(SALES) AS sales
FROM (SELECT DISTINCT * FROM order_lines) WHERE ORDERDATE IS NOT NULL GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_no_worse_than_the_mean_of_recent_days(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    actual = {(r.PRODUCTLINE if isinstance(r.PRODUCTLINE, str) else None, r.day.date()): r.sales for r in duck(folder, ACTUAL_SQL).itertuples()}
    rows = forecast.daily_sales_forecast(spark, folder).collect()
    start, last = min(r.sales_day for r in rows), max(d for _, d in actual)
    assert max(r.sales_day for r in rows) == last and (last - start).days == 27
    lines = {p for p, d in actual if d < start}
    assert len(rows) == 28 * len(lines) and {r.PRODUCTLINE for r in rows} == lines

    def sold(line, day):
        sales = actual.get((line, day), 0.0)
        return 0.0 if np.isnan(sales) else sales

    recent = {p: np.mean([sold(p, start - datetime.timedelta(days=n)) for n in range(1, 29)]) for p in lines}
    errors = [(r.forecast_sales - sold(r.PRODUCTLINE, r.sales_day), recent[r.PRODUCTLINE] - sold(r.PRODUCTLINE, r.sales_day)) for r in rows]
    ours, mean = np.square(errors).sum(axis=0)
    assert ours <= 1.1 * mean


def test_repeated_weeks_and_steady_rises_continue(spark):
    first = datetime.datetime(2024, 1, 3, 12)
    week = [0.0, 5.0, 900.0, 3.0, 3.0, 0.0, 42.0]
    series = {"weekly": lambda n: week[n % 7], "rising": lambda n: 10.0 + 2.5 * n, None: lambda n: 7.0}
    lines = [(p, first + datetime.timedelta(days=n), f(n)) for p, f in series.items() for n in range(80)]
    lines += [("later", first + datetime.timedelta(days=70), 1.0), ("weekly", None, 1e9), ("unpriced", first, None)]
    df = spark.createDataFrame(lines, "PRODUCTLINE string, ORDERDATE timestamp_ntz, SALES double")
    for length in (56, 60):
        start = first.date() + datetime.timedelta(days=length)
        rows = forecast.forecast_daily(df, start, 40).collect()
        assert {r.PRODUCTLINE for r in rows} == {*series, "unpriced"} and len(rows) == 40 * 4
        for r in rows:
            want = series.get(r.PRODUCTLINE, lambda n: 0.0)((r.sales_day - first.date()).days)
            assert r.forecast_sales == pytest.approx(want, abs=1e-6)


def test_short_pasts_use_their_mean():
    assert list(forecast.continue_series(np.array([1.0, 3.0]), 3)) == [2.0, 2.0, 2.0]
