"""Language identification by rank-order profiles of character n-grams.

A language's profile is the list of its most frequent n-grams (one to three
letters, word ends included). A document's own list is compared with each
profile: every n-gram adds the number of places it is out of place, or the
length of the profile where it is missing. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROFILE = 400  # n-grams per profile
UNKNOWN = "und"
KEPT_GRAMS = 1_000_000  # distinct n-grams that a task holds before it passes them on
TEXTS_AT_ONCE = 50  # whose n-grams a task holds before it adds them up


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.fromiter((c if chr(c).isalpha() else 0 for c in range(0x110000)), np.uint64, 0x110000)


def grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """``(n-grams, counts)`` of a text, n-grams as numbers in ascending order."""
    codes = letters()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate(([np.uint64(0)], codes, [np.uint64(0)]))
    keep = codes != 0
    keep[1:] |= keep[:-1]  # one mark between words
    codes = np.concatenate(([np.uint64(0)], codes[keep]))
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs = codes[:-1] << np.uint64(21) | codes[1:]
    triples = pairs[:-1] << np.uint64(21) | codes[2:]
    found = np.concatenate((codes[codes != 0], pairs, triples[codes[1:-1] != 0]))
    found.sort()
    at = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1])))
    return found[at], np.diff(np.append(at, len(found)))


def learn_profiles(df: DataFrame, text: str, language: str, size: int = PROFILE) -> dict[str, list[int]]:
    """Each language's most frequent n-grams over all rows of ``df``.

    Rows without text or language are passed over. The driver receives
    ``size`` numbers per language; ties are ordered by n-gram.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for name, (keys, counts) in totals.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["language", "gram", "n"])
            totals.clear()

        for batch in (b.slice(i, TEXTS_AT_ONCE) for b in batches for i in range(0, b.num_rows, TEXTS_AT_ONCE)):
            found: dict[str, list] = {}
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                found.setdefault(name, []).append(grams(value.as_py()))
            for name, parts in found.items():
                parts.append(totals.get(name, (np.zeros(0, np.uint64), np.zeros(0, np.int64))))
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([n for _, n in parts]), len(keys))
                totals[name] = keys, counts.astype(np.int64)
            if sum(len(k) for k, _ in totals.values()) > KEPT_GRAMS:
                yield from rows()
        yield from rows()

    known = df.select(text, language).where(F.col(text).isNotNull() & F.col(language).isNotNull())
    counts = (known.mapInArrow(count, "language string, gram bigint, n bigint")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("language").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("language", "place").collect():
        profiles.setdefault(row.language, []).append(row.gram)
    return profiles


class Profiles:
    """The places of all profiles' n-grams, side by side."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.size = max(map(len, profiles.values()), default=1)
        self.known = np.unique(np.array([g for p in profiles.values() for g in p], np.uint64))
        self.places = np.full((len(self.known) + 1, len(self.names)), -1, np.int64)
        for column, name in enumerate(self.names):
            self.places[np.searchsorted(self.known, np.array(profiles[name], np.uint64)), column] = \
                range(len(profiles[name]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and its closeness, from 0 (nothing in common) to 1."""
        keys, counts = grams(text or "")
        if not len(keys) or not self.names:
            return UNKNOWN, 0.0
        top = np.lexsort((keys, -counts))[:self.size]
        at = np.minimum(np.searchsorted(self.known, keys[top]), len(self.known) - 1)
        at = np.where(self.known[at] == keys[top], at, len(self.known))  # the last row has no places
        places = self.places[at]
        off = np.where(places < 0, self.size, np.abs(places - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(off.argmin())
        return self.names[best], float(1 - off[best] / (self.size * len(top)))


def identify_language(text: Column, profiles: dict[str, list[int]]) -> Column:
    """A struct of ``language`` and ``score`` (0 to 1) for every whole text.

    ``und`` with score 0 stands for a text that is null or has no letter, and
    for all texts where there are no profiles. Equally near languages go by
    name.
    """
    @F.arrow_udf("struct<language: string, score: double>")
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = Profiles(profiles)
        for batch in batches:
            found = [known.identify(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["language", "score"])

    # Not deterministic for the planner: else a filter on the result would run it twice.
    return identified.asNondeterministic()(text)
