"""The most similar rows by their sets of tokens, for every row, without comparing all pairs.

Rows are sorted several times, each time by the smallest hashes of their
tokens under another hash function. The more tokens two rows share, the longer
their sort keys agree, so similar rows stand close together in some of these
orders. Each row is compared with the rows around it, whose number doesn't
depend on the data: common tokens and many equal rows cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDERS = 16  # with 10 rows on either side, lists reach about 98.5 % of the similarity that perfect ones have
AROUND = 10
KEY_HASHES = 6


def _shared_tokens(tokens: pa.ListArray, around: int) -> np.ndarray:
    """``[i, d - 1]``: how many tokens rows ``i`` and ``i + d`` share, for each ``d`` up to ``around``.

    Sorted by token and row, rows that share a token and are at most
    ``around`` apart are at most as many places apart.
    """
    row = np.repeat(np.arange(len(tokens)), pc.list_value_length(tokens).to_numpy())
    token = tokens.flatten().to_numpy()
    by_token = np.argsort(token, kind="stable")
    row, token = row[by_token], token[by_token]
    shared = np.zeros(len(tokens) * around, np.int64)
    for step in range(1, around + 1):
        apart = row[step:] - row[:-step]
        same = (token[step:] == token[:-step]) & (apart <= around)
        shared += np.bincount(row[:-step][same] * around + apart[same] - 1, minlength=len(shared))
    return shared.reshape(-1, around)


def _close_rows(rows: pa.Table, first: int, last: int, k: int, around: int) -> pa.RecordBatch:
    """For rows ``first`` to ``last`` the ``k`` most similar ones at most ``around`` rows away in the same order."""
    ids, tokens, order = (rows.column(c).combine_chunks() for c in ("id", "tokens", "order"))
    name, size, order = pc.rank(ids, tiebreaker="dense").to_numpy(), pc.list_value_length(tokens).to_numpy(), order.to_numpy()
    shared = _shared_tokens(tokens, around)
    at = np.arange(first, last)[:, None]
    away = np.concatenate((np.arange(-around, 0), np.arange(1, around + 1)))
    other = np.clip(at + away, 0, len(rows) - 1)
    common = shared[np.minimum(at, other), np.abs(away) - 1]
    common[(at + away != other) | (order[at] != order[other]) | (name[at] == name[other])] = 0
    far = -(common / (size[at] + size[other] - common))
    best = np.lexsort((name[other], far), axis=1)[:, :k]
    far, other = np.take_along_axis(far, best, 1), np.take_along_axis(other, best, 1)
    found = far < 0
    ends = np.concatenate(([0], np.cumsum(found.sum(axis=1)))).astype(np.int32)
    close = pa.StructArray.from_arrays([pa.array(far[found]), ids.take(pa.array(other[found]))], ["far", "similar_id"])
    return pa.RecordBatch.from_arrays([ids.slice(first, last - first), pa.ListArray.from_arrays(pa.array(ends), close)], ["id", "close"])


def most_similar(df: DataFrame, key: str, tokens: str, k: int, orders: int = ORDERS, around: int = AROUND) -> DataFrame:
    """For each row up to ``k`` others with the highest Jaccard similarity: ``(key, rank, similar_id, similarity)``.

    ``tokens`` is an array of distinct values, ``key`` is unique. Similarities
    are exact; a list may miss better rows, the fewer the more ``orders`` and
    rows ``around`` are compared. Ties go to the least key. Rows that share no
    token with a compared row, such as those without tokens, get no list.
    """
    numbers = F.transform(tokens, lambda t: F.xxhash64(t))  # compared faster than texts
    rows = df.where((F.size(tokens) > 0) & F.col(key).isNotNull()).select(F.col(key).alias("id"), numbers.alias("tokens"))
    each = rows.select("*", F.explode(F.sequence(F.lit(1), F.lit(orders))).alias("order"))
    place = F.slice(F.array_sort(F.transform("tokens", lambda t: F.xxhash64(t, "order"))), 1, KEY_HASHES)
    # Ranges of each order; the few rows at their borders see only one side.
    ranged = (each.withColumn("place", place).repartitionByRange("order", "place", "id")
              .sortWithinPartitions("order", "place", "id").drop("place"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0  # the last rows, and how many of them have their list
        for batch in batches:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            ready = max(done, len(held) - around)
            yield _close_rows(held, done, ready, k, around)
            seen = max(0, ready - around)
            held, done = held.slice(seen), ready - seen
        if held is not None:
            yield _close_rows(held, done, len(held), k, around)

    kind = rows.schema["id"].dataType.simpleString()
    close = ranged.mapInArrow(compare, f"id {kind}, close array<struct<far double, similar_id {kind}>>")
    lists = close.groupBy("id").agg(F.array_sort(F.flatten(F.collect_list("close"))).alias("close"))
    # Rows found in several orders stand side by side.
    once = F.filter("close", lambda c, i: (i == 0) | (c != F.get("close", i - 1)))
    return lists.select(F.col("id").alias(key), F.posexplode(F.slice(once, 1, k)).alias("rank", "c")).select(
        key, (F.col("rank") + 1).alias("rank"), "c.similar_id", (-F.col("c.far")).alias("similarity"))
