"""Jobs over the landing feed, where every value arrives as text.

``landing_lines`` carries order lines the way a headered CSV delivers
them: padded numbers, ``N/A``, ``$12.50``, decimal commas, impossible
dates, repeated header lines and repeated rows.  These jobs read such
text strictly (see :mod:`tallyhouse.functions.parse`): counts of high
prices, timestamp decomposition, an all-or-nothing typed load and a load
that quarantines what does not convert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import timestamp_parts
from tallyhouse.functions.parse import (
    cleaned,
    fails,
    parse_double,
    parse_int,
    parse_long,
    parse_timestamp,
)
from tallyhouse.operators import catalog
from tallyhouse.session import materialise, open_workspace, read_table
from tallyhouse.sources import files, loads
from tallyhouse.sources.tables import declare_external, typed_csv_view


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landing lines table of ``folder`` (every column text)."""
    return read_table(spark, folder, "landing_lines")


# Strict numeric reading of landing text, as DuckDB expressions for the
# statements below, which the tests run: trim, then plain integers or decimal/exponent
# numbers only.
_DUCK_DOUBLE = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
_DUCK_LONG = "CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END"

HIGH_PRICE_COUNT_SQL = f"""
SELECT COUNT(*) FILTER (WHERE {_DUCK_DOUBLE.format(c='PRICEEACH')} > 90) AS high_price_rows
FROM landing_lines
"""


def high_price_count(spark: SparkSession, folder: str, bound: float = 90) -> DataFrame:
    """Landing lines whose price, read as a number, is above ``bound``."""
    price = parse_double("PRICEEACH")
    return landing_lines(spark, folder).agg(F.count_if(price > F.lit(bound)).alias("high_price_rows"))


HIGH_PRICE_COUNT_DISTINCT_SQL = f"""
SELECT COUNT(DISTINCT CASE WHEN p > 90 THEN TRUE END) AS distinct_as_written,
       COUNT(DISTINCT CASE WHEN p > 90 THEN p END) AS distinct_prices
FROM (SELECT {_DUCK_DOUBLE.format(c='PRICEEACH')} AS p FROM landing_lines)
"""


def high_price_count_distinct(spark: SparkSession, folder: str, bound: float = 90) -> DataFrame:
    """Both readings of ``count_if(DISTINCT price > bound)``.

    As written, DISTINCT applies to the truth value, so the count is 1 when
    any price passes and 0 otherwise; the intended reading counts the
    distinct prices above the bound.
    """
    price = parse_double("PRICEEACH")
    above = price > F.lit(bound)
    return landing_lines(spark, folder).agg(
        F.count_distinct(F.when(above, F.lit(True))).alias("distinct_as_written"),
        F.count_distinct(F.when(above, price)).alias("distinct_prices"),
    )


ORDER_TIMESTAMP_PARTS_VIEW = "order_timestamp_parts"

_DUCK_TIMESTAMP = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}({sep}[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})?') "
    "THEN TRY_CAST(replace(trim({c}), 'T', ' ') AS TIMESTAMP) END"
)

ORDER_TIMESTAMP_PARTS_SQL = f"""
SELECT date_string, some_value, timestamp_value,
       CAST(year(timestamp_value) AS INTEGER) AS year, CAST(month(timestamp_value) AS INTEGER) AS month,
       CAST(day(timestamp_value) AS INTEGER) AS day, CAST(hour(timestamp_value) AS INTEGER) AS hour,
       CAST(minute(timestamp_value) AS INTEGER) AS minute, CAST(second(timestamp_value) AS INTEGER) AS second
FROM (SELECT ORDERDATE AS date_string, ORDERNUMBER AS some_value,
             {_DUCK_TIMESTAMP.format(c='ORDERDATE', sep='[ T]')} AS timestamp_value
      FROM landing_lines)
"""


def order_timestamp_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Order-date text parsed to timestamps and split into calendar fields.

    Unparseable text gives NULLs, never an error.  The rows are published
    as an application-wide (global temporary) view, readable from every
    session of the application, and returned through that view.
    """
    ts = parse_timestamp("ORDERDATE", allow_t=True)
    parsed = landing_lines(spark, folder).select(
        F.col("ORDERDATE").alias("date_string"),
        F.col("ORDERNUMBER").alias("some_value"),
        ts.alias("timestamp_value"),
    )
    parts = timestamp_parts(F.col("timestamp_value"))
    parsed = parsed.select("*", *[v.alias(k) for k, v in parts.items()])
    parsed.createOrReplaceGlobalTempView(ORDER_TIMESTAMP_PARTS_VIEW)
    return spark.table(f"global_temp.{ORDER_TIMESTAMP_PARTS_VIEW}")


STAGE_SCHEMA = "ORDERNUMBER bigint, QUANTITYORDERED bigint, PRICEEACH double"

LANDING_STRICT_LOAD_SQL = f"""
SELECT COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE bad) AS rows_bad,
       CASE WHEN COUNT(*) FILTER (WHERE bad) = 0 THEN COUNT(*) ELSE 0 END AS rows_loaded
FROM (
  SELECT (NULLIF(trim(ORDERNUMBER), '') IS NOT NULL AND {_DUCK_LONG.format(c='ORDERNUMBER')} IS NULL)
      OR (NULLIF(trim(QUANTITYORDERED), '') IS NOT NULL AND {_DUCK_LONG.format(c='QUANTITYORDERED')} IS NULL)
      OR (NULLIF(trim(PRICEEACH), '') IS NOT NULL AND {_DUCK_DOUBLE.format(c='PRICEEACH')} IS NULL) AS bad
  FROM landing_lines)
"""


def landing_strict_load(spark: SparkSession, folder: str) -> DataFrame:
    """All-or-nothing typed load of order number, quantity and price into a stage table.

    Columns bind by name.  Empty text loads as NULL; anything else that
    does not convert makes the row bad, and one bad row fails the load:
    the stage table keeps its earlier rows and the report shows 0 loaded.
    """
    ws = open_workspace(spark, "landing_strict_load")
    stage = ws.table("stage_orders")
    spark.sql(f"CREATE TABLE {stage} ({STAGE_SCHEMA}) USING parquet LOCATION '{ws.path('tables', 'stage_orders')}'")
    source = landing_lines(spark, folder)
    rows = source.select(
        parse_long("ORDERNUMBER").alias("ORDERNUMBER"),
        parse_long("QUANTITYORDERED").alias("QUANTITYORDERED"),
        parse_double("PRICEEACH").alias("PRICEEACH"),
        (
            fails("ORDERNUMBER", parse_long("ORDERNUMBER"))
            | fails("QUANTITYORDERED", parse_long("QUANTITYORDERED"))
            | fails("PRICEEACH", parse_double("PRICEEACH"))
        ).alias("_bad"),
    )
    return loads.strict_append(spark, stage, rows).frame(spark)


LANDING_COLUMNS = [
    "ORDERNUMBER",
    "ORDERLINENUMBER",
    "QUANTITYORDERED",
    "PRICEEACH",
    "SALES",
    "ORDERDATE",
    "STATUS",
    "CUSTOMERNAME",
]


def _landing_conversions() -> dict[str, Column]:
    return {
        "ORDERNUMBER": parse_long("ORDERNUMBER"),
        "ORDERLINENUMBER": parse_int("ORDERLINENUMBER"),
        "QUANTITYORDERED": parse_long("QUANTITYORDERED"),
        "PRICEEACH": parse_double("PRICEEACH"),
        "SALES": parse_double("SALES"),
        "ORDERDATE": parse_timestamp("ORDERDATE", allow_t=False),
        "STATUS": cleaned("STATUS"),
        "CUSTOMERNAME": cleaned("CUSTOMERNAME"),
    }


def _landing_failure(conv: dict[str, Column]) -> Column:
    """The first landing column that keeps a row from being loaded, else NULL."""
    checks = [(c, fails(c, conv[c])) for c in LANDING_COLUMNS[1:]]
    return loads.first_failure([("ORDERNUMBER", conv["ORDERNUMBER"].isNull()), *checks])


_DUCK_CONVERTED = f"""
SELECT {_DUCK_LONG.format(c='ORDERNUMBER')} AS ORDERNUMBER,
       CAST({_DUCK_LONG.format(c='ORDERLINENUMBER')} AS INTEGER) AS ORDERLINENUMBER,
       {_DUCK_LONG.format(c='QUANTITYORDERED')} AS QUANTITYORDERED,
       {_DUCK_DOUBLE.format(c='PRICEEACH')} AS PRICEEACH,
       {_DUCK_DOUBLE.format(c='SALES')} AS SALES,
       {_DUCK_TIMESTAMP.format(c='ORDERDATE', sep=' ')} AS ORDERDATE,
       NULLIF(trim(STATUS), '') AS STATUS, NULLIF(trim(CUSTOMERNAME), '') AS CUSTOMERNAME,
       NULLIF(trim(ORDERLINENUMBER), '') IS NOT NULL AS has_line,
       NULLIF(trim(QUANTITYORDERED), '') IS NOT NULL AS has_quantity,
       NULLIF(trim(PRICEEACH), '') IS NOT NULL AS has_price,
       NULLIF(trim(SALES), '') IS NOT NULL AS has_sales,
       NULLIF(trim(ORDERDATE), '') IS NOT NULL AS has_date
FROM landing_lines
"""

LANDING_LOADED_ROWS_SQL = f"""
SELECT ORDERNUMBER, ORDERLINENUMBER, QUANTITYORDERED, PRICEEACH, SALES, ORDERDATE, STATUS, CUSTOMERNAME
FROM ({_DUCK_CONVERTED})
WHERE ORDERNUMBER IS NOT NULL
  AND (NOT has_line OR ORDERLINENUMBER IS NOT NULL)
  AND (NOT has_quantity OR QUANTITYORDERED IS NOT NULL)
  AND (NOT has_price OR PRICEEACH IS NOT NULL)
  AND (NOT has_sales OR SALES IS NOT NULL)
  AND (NOT has_date OR ORDERDATE IS NOT NULL)
"""


def quarantine_landing(spark: SparkSession, folder: str) -> loads.QuarantineLoad:
    """Load the landing lines, returning the loaded and the quarantine table names."""
    conv = _landing_conversions()
    ws = open_workspace(spark, "landing_quarantine")
    return loads.load_with_quarantine(ws, landing_lines(spark, folder), conv, _landing_failure(conv))


def landing_load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines from the convertible landing rows; the rest quarantined.

    Every value is trimmed and empty text is NULL.  A row loads when its
    order number is present and every present value converts; otherwise it
    goes to the quarantine table with its original text and the first
    failing column.  Returns the loaded rows.
    """
    return spark.table(quarantine_landing(spark, folder).loaded)


MISSING_MARKERS = ["n/a", "nan", "--"]


def _without_common_faults() -> dict[str, Column]:
    """The landing columns as text, with the faults mended that leave no doubt about the value."""
    text = {c: F.trim(c) for c in LANDING_COLUMNS}
    mended = dict(text)
    for c in ("ORDERNUMBER", "ORDERLINENUMBER", "QUANTITYORDERED"):
        mended[c] = F.regexp_replace(F.regexp_replace(text[c], "^#", ""), r"\.0\z", "")
    for c in ("PRICEEACH", "SALES"):
        # One comma and no point: a decimal comma.
        mended[c] = F.regexp_replace(F.regexp_replace(text[c], r"^\$", ""), r"^([^.,]*),([^.,]*)\z", "$1.$2")
    day = F.regexp_replace(text["ORDERDATE"], r"^([0-9-]{10})T([0-9:]{8})\z", "$1 $2")
    day = F.regexp_replace(day, r"^([0-9]{2}/[0-9]{2}/[0-9]{4}) ([0-9]:[0-9]{2})\z", "$1 0$2")
    mended["ORDERDATE"] = F.regexp_replace(
        day, r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$1-$2 $4:00"
    )
    for c in LANDING_COLUMNS[:6]:
        mended[c] = F.when(~F.lower(text[c]).isin(MISSING_MARKERS), mended[c])
    return mended


def repair_quarantine(spark: SparkSession, load: loads.QuarantineLoad) -> DataFrame:
    """Mend quarantined landing rows, load those that convert now and return them.

    The others stay in quarantine with their original text and the column
    that still fails, so repairing again loads nothing more.  Rows are
    loaded before they leave the quarantine: a run that stops in between
    loses none, but its rows must be taken from the typed table before the
    next one.
    """
    held = spark.table(load.quarantined)
    raw = [c for c in held.columns if c.startswith("raw_")]
    text = held.select(*raw, *[F.col(f"raw_{c}").alias(c) for c in LANDING_COLUMNS])
    mended = text.select(*raw, *[value.alias(c) for c, value in _without_common_faults().items()])
    conv = _landing_conversions()
    judged = mended.select(*raw, *[value.alias(c) for c, value in conv.items()], _landing_failure(conv).alias("failed_column"))
    judged = materialise(judged)
    good = judged.where("failed_column IS NULL").select(*LANDING_COLUMNS)
    catalog.append(spark, load.loaded, good)
    catalog.replace_rows(spark, load.quarantined, judged.where("failed_column IS NOT NULL").select(*held.columns))
    return good


def _duck_mended(c: str) -> str:
    mended = {
        "PRICEEACH": "regexp_replace(regexp_replace(trim({c}), '^[$]', ''), '^([^.,]*),([^.,]*)$', '\\1.\\2')",
        "ORDERDATE": "COALESCE(strftime(COALESCE(try_strptime(trim({c}), '%Y-%m-%dT%H:%M:%S'), "
        "try_strptime(trim({c}), '%m/%d/%Y %H:%M')), '%Y-%m-%d %H:%M:%S'), {c})",
    }
    mended["SALES"] = mended["PRICEEACH"]
    integer = "regexp_replace(regexp_replace(trim({c}), '^#', ''), '[.]0$', '')"
    return f"CASE WHEN lower(trim({c})) NOT IN ('n/a', 'nan', '--') THEN {mended.get(c, integer).format(c=c)} END AS {c}"


# Mending changes no row that loads at once, so the repaired rows are those that load only after it.
REPAIRED_ROWS_SQL = f"""
WITH mended AS (SELECT * REPLACE ({", ".join(map(_duck_mended, LANDING_COLUMNS[:6]))}) FROM landing_lines)
{LANDING_LOADED_ROWS_SQL.replace("FROM landing_lines", "FROM mended")} EXCEPT ALL {LANDING_LOADED_ROWS_SQL}
"""


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landing lines, then mend what was quarantined; returns the rows that this adds."""
    return repair_quarantine(spark, quarantine_landing(spark, folder))


# ------------------------------------------------------------ landing files

LANDING_SESSION_VIEW = "sales_data"
LANDING_GLOBAL_VIEW = "sales_data_per"
LANDING_TABLE = "my_table2"


def ingest_landing_csv(
    spark: SparkSession, path: str, null_value: str | None = None, database: str | None = None
) -> DataFrame:
    """Read a headered landing CSV as text and publish it three ways.

    Every column is read as a string; nothing is parsed, trimmed or
    dropped.  The rows become the session view ``sales_data``, the
    application-wide view ``global_temp.sales_data_per`` and the managed
    table ``my_table2`` of ``database`` (the session's current one if none is
    named), which is replaced if it exists and is returned.
    """
    rows = files.read_headered_csv(spark, path, null_value=null_value)
    rows.createOrReplaceTempView(LANDING_SESSION_VIEW)
    rows.createOrReplaceGlobalTempView(LANDING_GLOBAL_VIEW)
    table = f"{database or spark.catalog.currentDatabase()}.{LANDING_TABLE}"
    rows.write.mode("overwrite").saveAsTable(table)
    return spark.table(table)


STAGE_CSV_TYPES = {"ORDERNUMBER": "bigint", "QUANTITYORDERED": "bigint", "PRICEEACH": "double"}


def declare_stage_csv(spark: SparkSession, root: str, relative_path: str) -> DataFrame:
    """Declare an external table over a headered stage CSV and read its convertible rows.

    The file's three columns bind by position.  The raw table holds text;
    the typed view converts strictly and leaves out rows with a field that
    does not convert (repeated header lines among them).
    """
    ws = open_workspace(spark, "external_stage")
    raw = ws.table("stage_text")
    columns = ", ".join(f"{c} string" for c in STAGE_CSV_TYPES)
    declare_external(spark, raw, root, relative_path, "csv", columns, {"header": "true"})
    return typed_csv_view(spark, raw, f"stage_typed_{ws.database}", STAGE_CSV_TYPES)
