"""Quality selection by importance resampling.

Two generative models over hashed word pairs and single words are fitted: one
to trusted target texts, one to the raw corpus. The logarithm of their ratio
says how much more likely a text is under the target model. Adding Gumbel
noise to it and taking the ``k`` largest draws ``k`` documents without
replacement, in proportion to the ratio.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.hashing import mix, slices, word_hashes
from flowtables.llm.shared import with_offsets

BUCKETS = 1 << 16
MAX_TARGET = 100_000  # labelled target documents that the target model is fitted to, at most


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(buckets, texts)``: the bucket of every word and word pair, and whose it is."""
    words, firsts = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    same = owner[:-1] == owner[1:]
    found = np.concatenate((words, pairs[same])) % np.uint64(buckets)
    return found.astype(np.int64), np.concatenate((owner, owner[:-1][same]))


def fit_log_ratio(df: DataFrame, text: str, is_target: str, buckets: int = BUCKETS) -> list[float]:
    """The log ratio of target and raw frequency per bucket, counted over all rows.

    Both models start from one count per bucket. A null target mark is none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            marks = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            at = 0
            for texts in slices(batch.column(0)):
                found, owner = features(texts, buckets)
                raw += np.bincount(found, minlength=buckets)
                target += np.bincount(found[marks[at + owner]], minlength=buckets)
                at += len(texts)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), pa.array(raw[seen]), pa.array(target[seen])], ["bucket", "raw", "target"])

    counts = (df.select(text, is_target).mapInArrow(count, "bucket bigint, raw bigint, target bigint")
              .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")))
    raw, target = np.ones(buckets), np.ones(buckets)
    for row in counts.collect():  # at most one row per bucket
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).tolist()


def log_weights(df: DataFrame, text: str, ratio: list[float], out: str = "log_weight") -> DataFrame:
    """Add each whole text's log importance weight; 0 for a null or empty text."""
    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        by_bucket = np.array(ratio)
        for batch in batches:
            parts = []
            for texts in slices(batch):
                found, owner = features(texts, len(by_bucket))
                parts.append(np.bincount(owner, by_bucket[found], len(texts)))
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return df.withColumn(out, weigh(F.col(text)))


def gumbel_top_k(df: DataFrame, key: str, log_weight: str, k: int, seed: int = 0) -> DataFrame:
    """Add ``selected``: whether the row is among ``k`` drawn without replacement.

    The noise is a seeded hash of ``key``, so a rerun draws the same rows. Equal
    keys draw equal noise. With ``k`` of the table's size or more all rows
    are selected. A null weight counts as 0.
    """
    bits = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(seed)), 11)
    uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
    noisy = df.withColumns({"__draw": F.coalesce(log_weight, F.lit(0.0)) - F.log(-F.log(uniform)),
                            "__one": F.lit(1).cast("bigint")})
    ranked = with_offsets(noisy, [F.desc("__draw"), F.col(key)], "__one")
    return ranked.withColumn("selected", F.col("row") < k).drop("row", "start", "total", "__one", "__draw")


def resample(df: DataFrame, key: str, text: str, targets: DataFrame, keep: float,
             max_target: int = MAX_TARGET, seed: int = 0) -> DataFrame:
    """``(key, log_weight, selected)`` per row; the share ``keep`` of them is selected.

    ``targets`` holds the keys of trusted documents in its first column; of
    more than ``max_target``, those with the least hash serve. Keys are
    matched exactly, and null ones never. Without any target, all documents
    weigh about the same. An empty table gives no rows.
    """
    trusted = targets.select(F.col(targets.columns[0]).alias("__target")).where("__target is not null").distinct()
    trusted = trusted.orderBy(F.xxhash64("__target"), "__target").limit(max_target)
    marked = (df.select(key, text).join(F.broadcast(trusted), F.col(key) == F.col("__target"), "left")
              .withColumn("__marked", F.col("__target").isNotNull()))
    ratio = fit_log_ratio(marked, text, "__marked")
    weighed = log_weights(df.select(key, text), text, ratio).drop(text)
    return gumbel_top_k(weighed, key, "log_weight", math.ceil(keep * df.count()), seed)
