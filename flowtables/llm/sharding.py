"""Balanced shards: contiguous runs of documents with nearly equal bytes.

The bytes before each document come from prefix sums over per-partition
totals; equal targets on that line cut it into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.shared import with_offsets


def assign_shards(df: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    ``size`` names a positive whole-number column. A document goes where its
    middle byte lies, so each cut is off its target by half a document at
    most. Documents keep the order of the columns ``order`` (nulls first)
    across shards; repeated rows get places of their own. An empty table
    gives no rows. A single document larger than a shard's share fills its
    shard alone, and others may then stay empty.
    """
    placed = with_offsets(df, [F.col(c) for c in order], size)
    middle = F.col("start") * 2 + F.col(size)
    shard = F.floor(middle / (F.col("total") * 2) * shards)
    cut = placed.withColumn("shard", F.least(F.lit(shards - 1), shard).cast("int"))
    firsts = cut.groupBy("shard").agg(F.min("row").alias("__first"))
    return (cut.join(F.broadcast(firsts), "shard")  # one row per shard
            .withColumn("slot", F.col("row") - F.col("__first"))
            .drop("__first", "total", "row", "start"))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write one folder per shard (``shard=0`` ...), its files in slot order.

    A shard is written by several tasks, each holding a run of its slots.
    """
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(folder))
