"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which
are mergeable and stay exact-in-practice for small groups. Heavy hitters use
its frequent-items sketches (``approx_top_k``), merged across tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count; 14 gives about 0.8% relative error.
HLL_LG_K = 14


def approx_distinct(col: Column | str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct values (HLL sketch, rounded to a whole number)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))).cast("bigint")


def approx_quantiles(col: str, probs: list[float], accuracy: int = 1000) -> Column:
    """Values of the column at the given ranks, each an actual input value;
    rank error at most n / accuracy."""
    return F.percentile_approx(col, probs, accuracy)


def heavy_hitters(df: DataFrame, group: str, item: str, epsilon: float = 0.001) -> DataFrame:
    """Per group: estimated counts of frequent items plus exact totals.

    Returns ``(group, item, estimated_count, total)`` for every item with a
    share above ``2 * epsilon``, and for some below. An estimate differs from
    the true count by at most ``epsilon * total``. Null items count nowhere.
    Each task keeps one sketch per group, whose size depends on ``epsilon`` alone.
    """
    # A sketch that tracks m items in a table of m / 0.75 slots errs by at most 3.5 / slots.
    tracked = math.ceil(0.75 * 3.5 / epsilon)
    top = F.call_function("approx_top_k", F.col(item), F.lit(math.ceil(1 / epsilon)), F.lit(tracked))
    found = df.where(F.col(item).isNotNull()).groupBy(group).agg(top.alias("top"), F.count(F.lit(1)).alias("total"))
    return found.select(group, "total", F.inline("top").alias(item, "estimated_count")).select(
        group, item, "estimated_count", "total")
