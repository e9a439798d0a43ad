"""Daily sales of each product line, forecast from their trend and the days of the week.

Spark adds up the order lines by product line and day.  What is left of a
product line is one number a day, and a group of the fitting step holds no
more than that, however many lines were sold.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import read_table

#: Days of each hold-out that the two forecasts are compared on, and of the mean that one of them is.
WINDOW = 28
#: Most hold-outs, each ending where the next one begins.
HOLD_OUTS = 6


def recent_mean(past: np.ndarray, days: int) -> np.ndarray:
    """The mean of the last :data:`WINDOW` days, for every day to come."""
    return np.full(days, past[-WINDOW:].mean())


def trend_and_weekday(past: np.ndarray, days: int) -> np.ndarray:
    """A straight line plus a fixed amount for each day of the week, fitted by least squares."""
    day = np.arange(len(past) + days)
    terms = np.column_stack([day / len(past), day[:, None] % 7 == np.arange(7)]).astype(float)
    weights = np.linalg.lstsq(terms[: len(past)], past, rcond=None)[0]
    return terms[len(past) :] @ weights


def continue_series(past: np.ndarray, days: int) -> np.ndarray:
    """``past`` continued by whichever of the two forecasts did better on its own last weeks.

    Without enough days for a hold-out it is the recent mean.
    """
    ends = [end for end in range(len(past) - WINDOW, WINDOW - 1, -WINDOW)][:HOLD_OUTS]

    def error(forecast) -> float:
        return sum(((forecast(past[:end], WINDOW) - past[end : end + WINDOW]) ** 2).sum() for end in ends)

    better = trend_and_weekday if ends and error(trend_and_weekday) < error(recent_mean) else recent_mean
    return better(past, days)


def forecast_daily(lines: DataFrame, start: datetime.date, days: int) -> DataFrame:
    """``PRODUCTLINE, sales_day, forecast_sales`` for ``days`` days from ``start``, from the lines before it.

    Days without sales count as 0 from the first order day of any product
    line.  Lines without a date are left out; NULL is a product line too.
    """
    sold = lines.withColumn("day", F.to_date("ORDERDATE")).where(F.col("day") < F.lit(start))
    first = sold.agg(F.min("day")).first()[0]
    daily = sold.groupBy("PRODUCTLINE", "day").agg(F.coalesce(F.sum("SALES"), F.lit(0.0)).alias("sales"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        past = np.zeros((start - first).days)
        past[[(day - first).days for day in group["day"]]] = group["sales"]
        coming = [start + datetime.timedelta(days=n) for n in range(days)]
        name = group["PRODUCTLINE"].iloc[0]
        return pd.DataFrame({"PRODUCTLINE": name, "sales_day": coming, "forecast_sales": continue_series(past, days)})

    return daily.groupBy("PRODUCTLINE").applyInPandas(fit, "PRODUCTLINE string, sales_day date, forecast_sales double")


def daily_sales_forecast(
    spark: SparkSession, folder: str, days: int = 28, start: datetime.date | None = None
) -> DataFrame:
    """Forecast sales of each product line for ``days`` days from ``start``, from what was sold before.

    By default these are the last days of the table, so that the forecast
    can be held against what was sold.
    """
    lines = read_table(spark, folder, "order_lines").dropDuplicates(["ORDERNUMBER", "ORDERLINENUMBER"])
    if start is None:
        last = read_table(spark, folder, "order_lines").agg(F.to_date(F.max("ORDERDATE"))).first()[0]
        start = (last or datetime.date.today()) - datetime.timedelta(days=days - 1)
    return forecast_daily(lines, start, days)
