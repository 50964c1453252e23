"""Helpers shared by the corpus operators: reading, shared files, ordered offsets."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowtables.session import new_run_folder
from flowtables.sources.tables import read_table

# Rows handed to Python at a time; texts can be long, so batches stay small.
ROWS_PER_BATCH = 1000


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A stored table, with Arrow batches small enough for very long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return read_table(spark, folder, name)


def write_and_reread(df: DataFrame, label: str, within: str | None = None) -> DataFrame:
    """Write ``df`` under the shared scratch folder, or ``within`` one, and read it back.

    This cuts lineage and survives lost executors; unlike a cache it also
    fixes which row lies in which partition.
    """
    path = f"{within or new_run_folder(df.sparkSession, label)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Remove a scratch folder that the caller made in this run and needs no more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def with_offsets(df: DataFrame, order: list[Column], size: str) -> DataFrame:
    """Add ``row`` (0-based rank), ``start`` (sum of ``size`` before the row)
    and ``total`` (sum of ``size`` over all rows).

    Rows are dealt into ranges of ``order`` and each range is summed on its
    own; a prefix sum over the per-range totals gives every range its base.
    Only one row per range ever meets in one task. Rows equal in ``order``
    get distinct, arbitrary places. ``size`` may not be null.
    """
    ranged = write_and_reread(
        df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    bases = (ranged.groupBy("__range").agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("s"))
             .select("__range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__rows"),
                     F.coalesce(F.sum("s").over(before), F.lit(0)).alias("__size"),
                     F.sum("s").over(Window.partitionBy()).alias("total")))
    inside = Window.partitionBy("__range").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn("row", F.row_number().over(inside) - 1)
            .withColumn("start", F.sum(size).over(upto) - F.col(size))
            .join(F.broadcast(bases), "__range")  # one row per range
            .withColumn("row", F.col("row") + F.col("__rows"))
            .withColumn("start", F.col("start") + F.col("__size"))
            .drop("__range", "__rows", "__size"))
