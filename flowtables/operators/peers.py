"""The series most correlated with each series, found by comparing blocks of them as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 500  # series to a block; a task holds two blocks


def _unit_rows(series: pd.DataFrame, length: int) -> np.ndarray:
    """One row per series with mean 0 and length 1, so that products of rows are correlations."""
    rows = np.zeros((len(series), length))
    for row, at, values in zip(rows, series["at"], series["values"]):
        row[at] = values
    rows -= rows.mean(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def most_correlated(points: DataFrame, key: str, at: str, value: str, length: int, k: int, block: int = BLOCK) -> DataFrame:
    """For each series up to ``k`` others with the highest Pearson correlation: ``(key, rank, peer, correlation)``.

    A series is a ``key`` with its ``value`` at places ``at``, 0 to ``length``
    - 1; places without a row count as 0. Series that are 0 everywhere are
    left out, and those that never change otherwise must not occur.
    Correlations are rounded to 9 decimals, ties go to the least peer.

    Every two series are compared. They are dealt into blocks, each pair of
    blocks is one matrix product in a task of its own, and only the best ``k``
    of each series leave it. So a task's memory depends on ``block`` and
    ``length`` alone.
    """
    points = points.where(F.col(value) != 0)
    series = points.groupBy(F.col(key).alias("key")).agg(F.sort_array(F.collect_list(F.struct(at, value))).alias("points"))
    series = series.select("key", F.col(f"points.{at}").alias("at"), F.col(f"points.{value}").alias("values"))
    blocks = -(-points.select(key).distinct().count() // block)
    if not blocks:
        return points.select(F.col(key), F.lit(0).alias("rank"), F.col(key).alias("peer"), F.lit(0.0).alias("correlation"))

    own, every = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = series.select("*", own.alias("row"), every.alias("column"), F.lit(True).alias("asks"))
    right = series.select("*", every.alias("row"), own.alias("column"), F.lit(False).alias("asks"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        asking, others = pair[pair["asks"]], pair[~pair["asks"]].sort_values("key")
        names = others["key"].to_numpy()
        found = np.round(_unit_rows(asking, length) @ _unit_rows(others, length).T, 9) + 0.0
        lists: Iterator[pd.DataFrame] = (
            pd.DataFrame({"key": name, "peer": names[best], "correlation": row[best]})
            for name, row in zip(asking["key"], found)
            for order in [np.argsort(-row, kind="stable")] for best in [order[names[order] != name][:k]])
        return pd.concat([pd.DataFrame({"key": [], "peer": [], "correlation": []}), *lists])

    close = left.unionByName(right).groupBy("row", "column").applyInPandas(
        compare, "key string, peer string, correlation double")
    rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("correlation"), "peer"))
    return close.withColumn("rank", rank).where(F.col("rank") <= k).select(F.col("key").alias(key), "rank", "peer", "correlation")
