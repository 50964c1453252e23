"""Benchmark decontamination: find test passages inside training texts.

All test items, questions and answers alike, are normalised to lower-case
words and compiled into one Aho-Corasick automaton that scans each document
once. A passage counts when ``window`` consecutive words of an item occur, or
the whole of a shorter item.

Each window covers one of the item's aligned pieces of half its length, so
only these go into the automaton, which keeps it as small as the items
themselves. Around each piece found, item and document are compared word by
word; a common run of at least ``window`` words is a hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 13
# Items of so many characters share an automaton, which takes a worker some
# hundred megabytes; more items are scanned for in further blocks.
BLOCK_CHARS = 4_000_000

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# By byte: A-Z as a-z, every other ASCII character that no word has as a space.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

HITS = "array<struct<first: int, last: int, start: int, end: int, item: string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(NORMAL).split()


def as_line(words: list[bytes]) -> str:
    """Words between single spaces, one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


class Passages:
    """The automaton over a block of ``(item id, text)`` rows."""

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.window, self.names = window, [name for name, _ in items]
        self.words = [words_of(text) for _, text in items]
        at: dict[str, list[tuple[int, int, int]]] = {}
        for i, words in enumerate(self.words):
            piece = (window + 1) // 2 if len(words) >= window else len(words)
            for p in range(0, len(words) - piece + 1, piece) if piece else ():
                at.setdefault(as_line(words[p:p + piece]), []).append((i, p, piece))
        self.automaton = ahocorasick.Automaton()
        for line, places in at.items():
            self.automaton.add_word(line, (len(line), places))
        self.automaton.make_automaton()

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        """``(number of words, hits)``; a hit is a run of words that an item shares."""
        words = words_of(text)
        line = as_line(words)
        found = [(end - length + 1, places) for end, (length, places) in self.automaton.iter(line)] \
            if len(self.automaton) else []
        if not found:
            return len(words), []
        spaces = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        runs: set[tuple[int, int, int]] = set()
        reached: dict[tuple[int, int], int] = {}  # (item, shift against it) -> end of its last run
        for start, places in found:
            at = int(np.searchsorted(spaces, start))
            for item, p, piece in places:
                if reached.get((item, at - p), 0) >= at + piece:
                    continue
                other = self.words[item]
                a, b = at, at + piece
                while a > 0 and a - at + p > 0 and words[a - 1] == other[a - at + p - 1]:
                    a -= 1
                while b < len(words) and b - at + p < len(other) and words[b] == other[b - at + p]:
                    b += 1
                reached[item, at - p] = b
                if b - a >= min(self.window, len(other)):
                    runs.add((a, b, item))
        if not runs:
            return len(words), []
        places = [m.span() for m in WORD.finditer(text)]
        return len(words), [{"first": a, "last": b - 1, "start": places[a][0], "end": places[b - 1][1],
                             "item": self.names[i]} for a, b, i in sorted(runs)]


@lru_cache(maxsize=2)
def passages(items: tuple[tuple[str, str], ...], window: int) -> Passages:
    return Passages(items, window)


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[tuple[str, str], ...]]:
    block, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")), F.col(text))
    for name, words in rows.where(F.col(text).isNotNull()).toLocalIterator():
        if block and size + len(words) > BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield tuple(block)


def scan_column(text: Column, items: tuple[tuple[str, str], ...], window: int) -> Column:
    @F.arrow_udf(f"struct<n_words: bigint, hits: {HITS}>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = passages(items, window)
        hit = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("start", pa.int32()),
                                  ("end", pa.int32()), ("item", pa.string())]))
        for batch in batches:
            found = [index.scan(t) for t in batch.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _ in found], pa.int64()), pa.array([h for _, h in found], hit)],
                ["n_words", "hits"])

    # Not deterministic for the planner: else a filter on the result would scan again.
    return scanned.asNondeterministic()(text)


def find_passages(df: DataFrame, text: str, benchmark: DataFrame, item: str, item_text: str,
                  window: int = WINDOW) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside passages) and ``passages``.

    ``passages`` lists each run of words that a test item shares: its first
    and last word (0-based), its span of characters in the original text, and
    the item. A null or empty text has no words; an item without words never
    occurs, and one without an id has the empty one. Repeated items are found
    alike. Every row stays; columns named like the three are replaced.
    """
    blocks = list(item_blocks(benchmark, item, item_text))
    scans = [f"__scan{i}" for i in range(len(blocks))]
    for name, block in zip(scans, blocks):
        df = df.withColumn(name, scan_column(F.col(text), block, window))
    df = df.withColumn("passages", F.array_sort(F.concat(*[F.col(f"{s}.hits") for s in scans])))
    covered = F.aggregate(
        "passages", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("to")),
        lambda s, h: F.struct(
            (s["n"] + F.greatest(F.lit(0), h["last"] + 1 - F.greatest(s["to"], h["first"]))).alias("n"),
            F.greatest(s["to"], h["last"] + 1).alias("to")), lambda s: s["n"])
    return df.withColumns({"n_words": F.col(f"{scans[0]}.n_words"), "n_hit": covered}).drop(*scans)


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words lies inside passages."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)
