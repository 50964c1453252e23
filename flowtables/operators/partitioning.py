"""Partition sizing helpers.

A large table arrives as many file splits and is already spread over the
cluster. A small or single-file input arrives as one or two partitions; when
per-row work is CPU heavy (decoding, parsing), spreading the rows first lets
every core take part. The check costs nothing at scale: inputs that already
have enough partitions are returned unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 50_000  # messages, with their words or decoded content, that a task groups or sorts


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over the cluster if it has fewer partitions than
    ``min_partitions`` (default: the context's default parallelism)."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def dealt_by(df: DataFrame, key: str, rows: int) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt by ``key`` so that no task has to hold many more than ``TASK_ROWS``.

    Small tables are left as they are. Grouping by ``key`` afterwards keeps the
    partitions, so their number grows with the table and their size doesn't.
    """
    needed = -(-rows // TASK_ROWS)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(needed, key) if needed > usual else df


def with_computed(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Add ``expr`` as column ``name``, evaluated exactly once per row.

    Filters written after an expensive projection are pushed into it by the
    optimizer, which then evaluates the expression inside the filter and again
    in the projection (and repeatedly inside short-circuit conditions). A
    one-element ``explode`` is a generator the optimizer does not inline, so
    later filters and projections only read the computed value.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
