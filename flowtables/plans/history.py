"""Jobs that carry tables forward one delivery day at a time.

Both tables are kept in versions (see :mod:`flowtables.sinks.versions`), and
each version names the days it loaded, so a day that comes again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtables.operators import feed as fo
from flowtables.operators.history import daily_prices, delivery_day, price_periods, record_changes
from flowtables.plans.feed import CSV_RECORDS_CTE, feed_line_frame, upsert_catalog
from flowtables.session import new_run_folder
from flowtables.sinks.versions import add_version, read_version, versions, write_folders
from flowtables.sources import tables
from flowtables.sources.tables import PRODUCT_COLUMNS, PRODUCTS_SCHEMA

PRICE_HISTORY_SCHEMA = ("product_id bigint, valid_from date, valid_to date, original_price bigint, "
                        "discount_price bigint")
CHANGES_SCHEMA = "delivery_day date, product_id bigint, change string, changed_columns array<string>"

DAY_SQL = r"TRY_CAST(regexp_extract(file_name, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"

PRODUCT_PRICE_HISTORY_SQL = "WITH" + CSV_RECORDS_CTE + f""",
days AS (
  SELECT *, {DAY_SQL} AS day FROM records WHERE {DAY_SQL} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY file_name DESC, line_no DESC) = 1
),
starts AS (
  SELECT * FROM days WINDOW w AS (PARTITION BY product_id ORDER BY day)
  QUALIFY lag(day) OVER w IS NULL OR original_price IS DISTINCT FROM lag(original_price) OVER w
    OR discount_price IS DISTINCT FROM lag(discount_price) OVER w
)
SELECT product_id, day AS valid_from, lead(day) OVER (PARTITION BY product_id ORDER BY day) AS valid_to,
       original_price, discount_price
FROM starts
"""


def new_days(spark: SparkSession, table: str, lines: DataFrame) -> list[str]:
    """The delivery days in ``lines`` that the table hasn't loaded, in order.

    A day before one that is loaded already can't be put in between; it is an error.
    """
    loaded = {day for v in versions(spark, table) for day in v.loaded}
    found = lines.select(delivery_day().alias("day")).distinct().where("day is not null").collect()
    days = sorted({str(r.day) for r in found} - loaded)
    if days and loaded and days[0] < max(loaded):
        raise ValueError(f"{table} has later days than {days[0]}; load days in order, or build the table anew")
    return days


def load_prices(spark: SparkSession, table: str, lines: DataFrame) -> None:
    """Extend the price history at ``table`` by the delivery days that it lacks.

    Closed periods never change, so they stay in their folders; only the open
    ones are read and written again.
    """
    days = new_days(spark, table, lines)
    if not days:
        return
    records, _ = fo.csv_records(lines.where(delivery_day().cast("string").isin(days)))
    earlier = versions(spark, table)
    *closed, _ = earlier[-1].folders if earlier else [None]
    current = (spark.read.schema(PRICE_HISTORY_SCHEMA).parquet(earlier[-1].folders[-1]) if earlier
               else spark.createDataFrame([], PRICE_HISTORY_SCHEMA))
    periods = price_periods(daily_prices(records), current)
    # The folder of open periods comes last; without any, nothing was ever loaded.
    folders = write_folders(periods.withColumn("open", F.col("valid_to").isNull()), table, by="open")
    if folders:
        add_version(spark, table, [*closed, *folders], days)


def product_price_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Each product's prices from the delivered files, with the days from and until which they held.

    The history is written as a table and extended by newly delivered days. A
    first run loads all days but the last at once, then the last on its own,
    as a daily run would.
    """
    table = table or new_run_folder(spark, "price_history")
    lines = feed_line_frame(spark, folder)
    days = new_days(spark, table, lines)
    if days:
        load_prices(spark, table, lines.where(delivery_day() < F.lit(days[-1]).cast("date")))
    load_prices(spark, table, lines)
    return read_version(spark, table, PRICE_HISTORY_SCHEMA)


CATALOG_VERSION_CHANGES_SQL = "WITH" + CSV_RECORDS_CTE + f""",
days AS (
  SELECT {DAY_SQL} AS day, * EXCLUDE (file_name, line_no) FROM records WHERE {DAY_SQL} IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, day ORDER BY file_name DESC, line_no DESC) = 1
),
seen AS (SELECT DATE '0001-01-01' AS day, * FROM products UNION ALL SELECT * FROM days),
steps AS (
  SELECT day, product_id, lag(day) OVER w IS NULL AS added, list_filter([
    {', '.join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in PRODUCT_COLUMNS)}
  ], lambda c: c IS NOT NULL) AS columns
  FROM seen WINDOW w AS (PARTITION BY product_id ORDER BY day)
)
SELECT day AS delivery_day, product_id, CASE WHEN added THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN added THEN CAST([] AS VARCHAR[]) ELSE columns END AS changed_columns
FROM steps WHERE day > DATE '0001-01-01' AND (added OR len(columns) > 0)
"""


def load_catalog_days(spark: SparkSession, table: str, products: DataFrame, lines: DataFrame) -> None:
    """Add to the catalog at ``table`` one version per delivery day that it lacks.

    The first version is ``products``. What a day changes is stored under
    ``<table>/changes`` before its version becomes current; a day that runs
    again after a stop writes the same rows again.
    """
    if not versions(spark, table):
        add_version(spark, table, write_folders(products.select(PRODUCT_COLUMNS), table), [])
    for day in new_days(spark, table, lines):
        records, _ = fo.csv_records(lines.where(delivery_day() == F.lit(day).cast("date")))
        current = read_version(spark, table, PRODUCTS_SCHEMA)
        latest = fo.latest_record_per_product(records, PRODUCT_COLUMNS)
        changes = record_changes(latest, current, PRODUCT_COLUMNS)
        changes.write.mode("overwrite").parquet(f"{table}/changes/delivery_day={day}")
        add_version(spark, table, write_folders(upsert_catalog(current, records), table), [day])


def catalog_version_changes(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Products that each delivery day's version of the catalog added or changed."""
    table = table or new_run_folder(spark, "catalog_versions")
    load_catalog_days(spark, table, tables.products(spark, folder), feed_line_frame(spark, folder))
    loaded = [day for v in versions(spark, table) for day in v.loaded]
    if not loaded:
        return spark.createDataFrame([], CHANGES_SCHEMA)
    return (spark.read.schema(CHANGES_SCHEMA).option("basePath", f"{table}/changes")
            .parquet(*[f"{table}/changes/delivery_day={day}" for day in loaded])
            .select("delivery_day", "product_id", "change", "changed_columns"))
