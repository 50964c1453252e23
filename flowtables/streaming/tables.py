"""Tables that stream jobs keep by day and micro-batch.

A job counts each message once: it keeps the ids it has seen by the day of
their event time, which copies of a message share, and looks for earlier
copies in the batch's own days only. Windowed jobs write, per batch, what the
batch adds to each window; readers put these parts together. So a batch costs
as much as its own rows, however late they come. Every write replaces its own
partitions, and a batch that runs twice changes nothing. A table belongs to one
checkpoint, whose batch numbers it holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BY_BATCH = ("day", "batch_id")
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SEEN_SCHEMA = "message_id string, day bigint, batch_id bigint"


def day_of(time: str) -> Column:
    """Whole days since 1970; 0 without a time."""
    return F.coalesce(F.floor(F.unix_seconds(F.col(time)) / 86_400).cast("bigint"), F.lit(0))


def read_kept(spark: SparkSession, path: str, schema: T.StructType | str,
              days: Iterable[int] | None = None) -> DataFrame:
    """The columns of ``schema`` of a kept table, or of its ``days``; what was never written has no rows."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    folders = [path] if days is None else [f"{path}/day={d}" for d in sorted(days)]
    conf, new_path = spark.sparkContext._jsc.hadoopConfiguration(), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    system = new_path(path).getFileSystem(conf)
    folders = [f for f in folders if system.exists(new_path(f))]
    if not folders:
        return spark.createDataFrame([], schema)
    # A table may have tens of thousands of folders. By default, nearly each is listed by a task of its own.
    usual = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(usual), 4 * spark.sparkContext.defaultParallelism)))
    try:
        return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.names)
    finally:
        spark.conf.set(LISTING_TASKS, usual)


def write_kept(df: DataFrame, path: str, by: tuple[str, ...] = BY_BATCH) -> None:
    """Replace the partitions that ``df`` has rows for; a large one is split over several tasks."""
    (df.hint("rebalance", *map(F.col, by)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*by).parquet(path))


@contextmanager
def new_messages(messages: DataFrame, time: str, path: str, batch_id: int) -> Iterator[DataFrame]:
    """The ``messages`` that no earlier batch had, with ``day`` and ``batch_id``; their ids join the table at ``path`` at the end.

    ``messages`` has each ``message_id`` once. The rows are held until the block ends.
    """
    spark = messages.sparkSession
    rows = messages.withColumns({"day": day_of(time), "batch_id": F.lit(batch_id).cast("bigint")}).persist()
    new = rows
    try:
        days = [r.day for r in rows.select("day").distinct().collect()]
        earlier = read_kept(spark, path, SEEN_SCHEMA, days).where(F.col("batch_id") < batch_id)
        if not earlier.isEmpty():
            new = rows.join(earlier.select("day", "message_id"), ["day", "message_id"], "left_anti").persist()
        yield new
        # Writing to a table drops what is held of rows read from it, so the ids come last.
        write_kept(new.select("message_id", *BY_BATCH), path)
    finally:
        new.unpersist()
        rows.unpersist()
