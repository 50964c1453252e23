"""Keyed operators: exclusion by a key list, co-grouping and per-key aggregates.

These are the batch building blocks of the catalog jobs. Each is one
DataFrame transformation; aggregates rely on Spark's partial (map-side)
aggregation so a hot key is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest key list broadcast to every task; beyond it the join shuffles.
BROADCAST_KEY_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_KEY_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows``.

    The check reads at most ``max_rows + 1`` rows. A larger side is left to
    Spark's join planning (sort-merge, or AQE's runtime choice).
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def exclude_keys(df: DataFrame, keys: DataFrame, on: str,
                 key_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value equals no key (left anti join).

    Matching is exact. A NULL ``on`` never equals a key, so such rows survive.
    Repeated keys change nothing.
    """
    key_col = key_col or on
    k = keys.select(F.col(key_col).alias("__key")).where(F.col("__key").isNotNull())
    return df.join(broadcast_if_small(k), F.col(on) == F.col("__key"), "left_anti")


def project_pairs(df: DataFrame, key: Column | str, value: Column | str | int) -> DataFrame:
    """Key and value columns; ``value`` may be a column or a constant."""
    v = F.lit(value) if isinstance(value, int) else (F.col(value) if isinstance(value, str) else value)
    k = F.col(key) if isinstance(key, str) else key
    return df.select(k.alias("key"), v.alias("value"))


def sum_per_key(df: DataFrame, key: str, value: str, out: str = "total") -> DataFrame:
    """Sum of ``value`` per key (a count when the values are ones)."""
    return df.groupBy(key).agg(F.sum(value).alias(out))


def count_per_key(df: DataFrame, key: str, out: str = "count") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def group_values(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """All values per key, duplicates kept, sorted ascending."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(out))


def distinct_per_key(df: DataFrame, key: str, values: Mapping[str, str]) -> DataFrame:
    """Distinct non-null values per key for each (output -> input column)."""
    return df.groupBy(key).agg(*[
        F.sort_array(F.collect_set(src)).alias(dst) for dst, src in values.items()])


def bounded_sum(df: DataFrame, col: str, bound: int, out: str = "total") -> DataFrame:
    """One row: the full sum of ``col`` capped once at ``bound``; 0 on empty input."""
    total = F.coalesce(F.sum(col), F.lit(0)).cast("bigint")
    return df.agg(F.least(total, F.lit(bound).cast("bigint")).alias(out))


def cogroup(inputs: Mapping[str, DataFrame], on: str, value: str,
            sort_values: bool = True) -> DataFrame:
    """Full outer co-group: one row per key, one list per tagged input.

    Each input contributes a struct column named by its tag; the inputs are
    unioned and grouped once, so there is one shuffle and no cross product.
    A side without rows gives an empty list. NULL keys form their own row.
    """
    tags = list(inputs)
    parts = []
    for tag, frame in inputs.items():
        cols = [F.col(on)] + [
            (F.struct(F.col(value).alias("v")) if t == tag else F.lit(None).cast(
                f"struct<v:{frame.schema[value].dataType.simpleString()}>")).alias(t)
            for t in tags]
        parts.append(frame.select(*cols))
    unioned = parts[0]
    for p in parts[1:]:
        unioned = unioned.unionByName(p)
    aggs = []
    for t in tags:
        lst = F.collect_list(F.col(t))
        if sort_values:
            lst = F.sort_array(lst)
        aggs.append(F.transform(lst, lambda s: s["v"]).alias(t))
    return unioned.groupBy(on).agg(*aggs)


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column],
                  cols: Sequence[str]) -> DataFrame:
    """For each key, the row that sorts first by ``order`` (a max_by/min_by struct).

    This is an aggregate with partial aggregation, not a window sort, so a
    hot key is reduced on the map side before the shuffle.
    """
    packed = F.struct(*order, F.struct(*[F.col(c) for c in cols]).alias("__row"))
    best = df.groupBy(*key).agg(F.min(packed).alias("__best"))
    return best.select(*key, *[F.col("__best.__row")[c].alias(c) for c in cols if c not in key])


def cogroup_by_tag(df: DataFrame, on: str, tag_col: str, tags: Mapping[str, str],
                   value: str, sort_values: bool = True) -> DataFrame:
    """Co-group one tagged input: one row per key, one list per tag value.

    Equivalent to ``cogroup`` over ``df.where(tag_col == t)`` for each tag,
    but reads the input once. Values are wrapped so NULL values are kept.
    """
    aggs = []
    for out, tag in tags.items():
        lst = F.collect_list(F.when(F.col(tag_col) == F.lit(tag), F.struct(F.col(value).alias("v"))))
        if sort_values:
            lst = F.sort_array(lst)
        aggs.append(F.transform(lst, lambda s: s["v"]).alias(out))
    return df.groupBy(on).agg(*aggs)
