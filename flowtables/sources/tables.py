"""Loading the catalog and message tables stored as Parquet.

Each table lives in ``<folder>/<name>.parquet``. Readers only name columns,
so Catalyst prunes the scan to what a job uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from flowtables.session import use_utc

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("individual_category", T.StringType()),
    T.StructField("category_by_gender", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("discount_price", T.LongType()),
    T.StructField("original_price", T.LongType()),
    T.StructField("discount_offer", T.StringType()),
    T.StructField("ratings", T.DoubleType()),
    T.StructField("reviews", T.LongType()),
])

PRODUCT_COLUMNS = [f.name for f in PRODUCTS_SCHEMA.fields]

TEXT_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

TICK_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CATALOG_FEED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one stored table.

    Jobs render days, hours and time texts in UTC, so the session time zone
    is pinned to UTC when a job starts reading.
    """
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def brand_blocklist(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "brand_blocklist")


def catalog_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "catalog_feed")


def text_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_messages")


def tick_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tick_messages")
