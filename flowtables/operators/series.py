"""Ordered-series operators that stay balanced when one key is hot.

A plain ``lag`` over ``Window.partitionBy(symbol)`` sorts a whole symbol in
one task; one symbol may carry a large share of all rows. Here rows are
windowed per (key, bucket), where the bucket is a coarse time slot, and the
first row of each bucket is stitched to the last row of the key's previous
non-empty bucket through a small per-bucket aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(df: DataFrame, key: str, order: Sequence[str], bucket: Column,
                  carry: Sequence[str]) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: the value on the previous
    row of the same key in ``order``; NULL on the key's first row.

    ``bucket`` must be monotone in ``order`` (e.g. the hour of the order
    timestamp), so buckets split each key into ordered, contiguous runs.
    """
    b = df.withColumn("__bucket", bucket)
    w = Window.partitionBy(key, "__bucket").orderBy(*order)
    inner = b
    for c in carry:
        inner = inner.withColumn(f"__lag_{c}", F.lag(c).over(w))
    inner = inner.withColumn("__rn", F.row_number().over(w))
    last_of_bucket = b.groupBy(key, "__bucket").agg(
        F.max(F.struct(*order, *[F.col(c).alias(f"v_{c}") for c in carry])).alias("__last"))
    wb = Window.partitionBy(key).orderBy("__bucket")
    stitched = last_of_bucket.select(
        key, "__bucket", *[F.lag(F.col(f"__last.v_{c}")).over(wb).alias(f"__carry_{c}") for c in carry])
    joined = inner.join(stitched, [key, "__bucket"], "left")
    out = joined
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(F.col("__rn") == 1, F.col(f"__carry_{c}"))
                             .otherwise(F.col(f"__lag_{c}")))
    return out.drop("__bucket", "__rn", *[f"__lag_{c}" for c in carry],
                    *[f"__carry_{c}" for c in carry])


def rebase(df: DataFrame, key: str, order: Sequence[str], value: str,
           start: float = 100.0, out: str = "price_index") -> DataFrame:
    """Index each series to ``start`` at its first row: start * value / first.

    This equals compounding the row-to-row ratios. A series that starts at 0
    has no index (NULL). The first value per key
    is an aggregate (partially combined, so a hot key is cheap) joined back.
    """
    first = df.groupBy(key).agg(
        F.min(F.struct(*order, F.col(value).alias("__v")))["__v"].alias("__first"))
    return (df.join(first, key)
            .withColumn(out, F.try_divide(F.lit(start) * F.col(value), F.col("__first")))
            .drop("__first"))


def compound_series(df: DataFrame, key: str, order: Sequence[str], factor: str,
                    start: float = 100.0, out: str = "value") -> DataFrame:
    """Running product of ``factor`` per key times ``start`` (the first row is
    already multiplied). Sorts each key in one task; prefer ``rebase`` when
    the factors are ratios of consecutive values."""
    w = (Window.partitionBy(key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(out, F.lit(start) * F.product(F.col(factor)).over(w))


def first_since(df: DataFrame, key: str, time: str, tie: str, value: str, span_s: int,
                among: dict[str, Column]) -> DataFrame:
    """Add for each name in ``among`` the earliest row of the same key, from ``span_s`` seconds before on.

    Only rows that meet the name's condition count; the column is a struct of
    their ``time``, ``tie`` and ``value``. Of equal times the least ``tie`` is
    earliest. A row itself counts, so with a condition that holds for all rows
    the found one is never later than the row. Keys are cut into time slots,
    each with the rows of one span after it, so a hot key is spread and every
    row is passed once per slot.
    """
    length = max(span_s, 3600) * 1_000_000
    at, back = F.unix_micros(time), F.unix_micros(time) - span_s * 1_000_000
    slot = lambda t: F.floor(t / length)
    found = F.struct(time, tie, value)
    # Each row is there once to look back, and as a mark for others in its own slot and in that of the span before it.
    places = F.concat(F.array(slot(back)), F.array_distinct(F.array(slot(at), slot(back))))
    # Dealt before the window's columns are made, so that only the rows' own columns are moved.
    placed = df.select("*", F.posexplode(places).alias("__place", "__slot")).repartition(key, "__slot")
    looks = F.col("__place") == 0
    backwards = (Window.partitionBy(key, "__slot").orderBy(F.desc(F.when(looks, back).otherwise(at)), looks, F.desc(tie))
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = placed.withColumns({n: F.last(F.when(~looks & cond, found), ignorenulls=True).over(backwards) for n, cond in among.items()})
    return seen.where(looks).select(*df.columns, *among)
