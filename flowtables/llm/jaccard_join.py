"""Exact Jaccard join over sets of word n-grams, answered with classes of linked texts.

**Skipping by position.** Every set is kept in one global order and cut into
blocks by position in that order. Two sets that reach the threshold differ in
so few n-grams that some of the blocks must be equal, so the index has a list
per block content, and a set visits only the lists of its own blocks: blocks
that differ are skipped unseen.

**Answers from similar sets.** Equal sets share one answer. In each list, sets
are first compared with two of its members only, the one with most copies and
an arbitrary one. A set that links to such a member takes over its class, and
with it all the answers found for it. After that only pairs from different
classes are still open; those are settled exactly. So a group of thousands of
near copies costs a few comparisons each, not one for every pair.

A parity sketch per set (each n-gram flips one of 512 bits) bounds from below
how much two sets differ and discards most pairs that fall short. Whatever it
lets through is compared once more by a sketch as long as the sets are large,
and then text by text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtables.llm.hashing import mix, slices, word_hashes
from flowtables.llm.shared import remove_folder, write_and_reread
from flowtables.operators.keyed import broadcast_if_small
from flowtables.operators.similarity import connected_components
from flowtables.session import new_run_folder

SKETCH = [f"s{i}" for i in range(8)]  # 64 bits each
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """Each text's distinct word ``n``-grams as sorted hashes.

    A text with fewer words has its whole sequence as its only n-gram, one
    without words none.
    """
    for part in slices(texts):
        words, firsts = word_hashes(part)
        grams = words
        for i in range(1, n):
            grams = mix(grams[:-1] * STEP + words[i:]) if len(grams) > 1 else grams[:0]
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if b - a >= n:
                yield np.unique(grams[a:b - n + 1])
            elif b > a:
                yield mix(np.array([reduce(lambda h, w: (h * 31 + int(w)) % (1 << 64), words[a:b], b - a)], np.uint64))
            else:
                yield grams[:0]


class Blocks:
    """How sets of each size are cut so that linked ones agree on a block.

    Sizes fall into bands whose ends keep the ratio of the threshold; linked
    sets lie in the same or in adjacent bands and meet in the lower one. The
    smaller of them, with at most ``a`` n-grams, differs from the other in at
    most ``d = a * (1 - t) / t``. Each difference spoils one block, so of
    ``d + 3`` blocks at least three agree.

    A set of known size often has to agree on many more, say ``r``. Then it
    need not be listed under its ``r - 1`` smallest blocks: the largest block
    that two linked sets agree on has ``r - 1`` smaller ones in both. This
    leaves out the blocks that say least, those with no or few n-grams, which
    would bring together sets that have a passage or nothing in common.
    """

    def __init__(self, num: int, den: int):
        self.num, self.den, self.lows = num, den, [1]

    def band(self, size: int) -> int:
        while self.lows[-1] <= size:
            self.lows.append(self.lows[-1] * self.den // self.num + 1)
        return bisect_right(self.lows, size) - 1

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """The lists that a set belongs to; none if only equal sets can link to it."""
        size, own, found = len(grams), self.band(len(grams)), []
        for band in {own, max(own - 1, 0)}:
            top = self.lows[band + 1] - 1
            most = top * (self.den - self.num) // self.num
            if not most:
                continue
            count = most + 3
            largest = size * self.den // self.num if band == own else top  # set that it can meet here
            apart = min(most, (size + largest) * (self.den - self.num) // (self.den + self.num))
            at = (((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)).astype(np.int64)
            full = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            sums = np.zeros(count, np.uint64)
            sums[at[full]] = np.add.reduceat(mix(grams ^ STEP), full)
            listed = np.argsort(np.bincount(at, minlength=count), kind="stable")[count - apart - 1:]
            found.append(mix(sums[listed] + mix(listed.astype(np.uint64) * STEP + np.uint64(band))))
        return np.concatenate(found) if found else grams[:0]


def _describe(df: DataFrame, n: int, num: int, den: int) -> DataFrame:
    """Per row: the size of its set, the set's hash ``node``, sketch and lists."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, listed = Blocks(num, den), set()
        for batch in batches:
            sizes, nodes, keys, sketches, wide = [], [], [], [], []
            for grams in shingle_sets(batch.column("text"), n):
                sizes.append(len(grams))
                if not len(grams):
                    nodes.append(None)
                    keys.append(None)
                    wide.append(None)
                    sketches.append(np.zeros(len(SKETCH), np.int64))
                    continue
                node = int(mix(mix(grams ^ STEP).sum(keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])
                nodes.append(node)
                keys.append(None if node in listed else blocks.keys(grams).view(np.int64))
                wide.append(_wide_sketch(grams))
                listed.add(node)  # copies in the same task add nothing to the lists
                bits = np.bincount((grams % np.uint64(512)).astype(np.int64), minlength=512) & 1
                sketches.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
            sketch = np.array(sketches, np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("hash"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(wide, pa.binary()), *(pa.array(sketch[:, i]) for i in range(len(SKETCH)))],
                ["id", "hash", "size", "node", "keys", "wide", *SKETCH])

    kind = df.schema["id"].dataType.simpleString()
    return df.mapInArrow(describe, f"id {kind}, hash bigint, size bigint, node bigint, keys array<bigint>, wide binary, "
                         + ", ".join(f"{s} bigint" for s in SKETCH))


def _apart(a: str, b: str) -> Column:
    """At least so many n-grams are in one of the two sets only."""
    return reduce(Column.__add__, [F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))) for s in SKETCH])


def _wide_sketch(grams: np.ndarray) -> bytes:
    """Parities of two to four times as many bits as there are n-grams."""
    size = max(64, 2 << len(grams).bit_length())
    return np.packbits((np.bincount((grams & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1)
                       .astype(np.uint8), bitorder="little").tobytes()


def _wide_apart(a: bytes, b: bytes) -> int:
    """Like :func:`_apart`; the longer sketch is folded to the length of the other."""
    x, y = sorted((np.frombuffer(s, np.uint64) for s in (a, b)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0) ^ x).sum())


def _may_link(a: str, b: str, num: int, den: int) -> Column:
    return _apart(a, b) * (den + num) <= (F.col(f"{a}.size") + F.col(f"{b}.size")) * (den - num)


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, n: int, num: int, den: int,
              scratch: str) -> DataFrame:
    """Those of the ``(a, b)`` node pairs whose texts reach the threshold."""
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [_wide_apart(x, y) * (den + num) <= size * (den - num)
                    for x, y, size in zip(*(batch.column(c).to_pylist() for c in ("wide_a", "wide_b", "size")))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    sketch = lambda c: nodes.select(F.col("node").alias(c), F.col("wide").alias(f"wide_{c}"), F.col("size").alias(f"size_{c}"))
    pairs = (pairs.select("a", "b").join(sketch("a"), "a").join(sketch("b"), "b")
             .select("a", "b", "wide_a", "wide_b", (F.col("size_a") + F.col("size_b")).alias("size"))
             .mapInArrow(close, "a bigint, b bigint"))
    pairs = write_and_reread(pairs, "close-pairs", scratch)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(needed, "node").select("node", F.col("id").alias("of_id"), F.col("hash").alias("of_hash"))
    texts = (docs.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("of_id"))
                       & (F.col("hash") == F.col("of_hash")))
             .select("node", "text").dropDuplicates(["node"]))
    texts = write_and_reread(texts, "compared-texts", scratch)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (shingle_sets(batch.column(c), n) for c in ("text_a", "text_b"))
            keep = []
            for x, y in zip(left, right):
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(den * common >= num * (len(x) + len(y) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    found = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")
    return write_and_reread(found.mapInArrow(compare, "a bigint, b bigint"), "links", scratch)


def linked_classes(df: DataFrame, key: str, text: str, n: int = 3, num: int = 9, den: int = 10) -> DataFrame:
    """``(key, n_shingles, component_id)`` for every row.

    Two texts link when their sets of word ``n``-grams have a Jaccard
    similarity of ``num / den`` or more. ``component_id`` is the least key
    that a row reaches over links, its own included. Words are lower-cased
    (A-Z) and end at ASCII white space. A null text or one without words has
    no n-grams and links with nothing. Repeated rows stay. N-grams and sets
    are compared by 64-bit hashes.
    """
    docs = df.select(F.col(key).alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("hash"))
    scratch = new_run_folder(df.sparkSession, "near-copies")
    sets = write_and_reread(_describe(docs, n, num, den), "ngram-sets", scratch)
    nodes = write_and_reread(
        sets.where("node is not null").groupBy("node")
        .agg(F.min(F.struct("id", "hash")).alias("first"), F.count(F.lit(1)).alias("copies"),
             *(F.max(c).alias(c) for c in ("size", *SKETCH)), F.max("wide").alias("wide"))
        .select("node", "first.*", "copies", "size", "wide", *SKETCH), "distinct-sets", scratch)

    in_list = Window.partitionBy("key")
    lists = (sets.where("keys is not null").select(F.explode("keys").alias("key"), "node")
             .withColumns({"least": F.min("node").over(in_list), "most": F.max("node").over(in_list)})
             .where("least <> most").select("key", "node").distinct())
    lists = write_and_reread(lists, "lists", scratch)

    # First each set against two members of each of its lists.
    ranked = lists.join(nodes.select("node", "copies"), "node").withColumns({
        "common": F.max(F.struct("copies", "node")).over(in_list)["node"],
        "other": F.min(F.struct(F.xxhash64("key", "node").alias("draw"), "node")).over(in_list)["node"]})
    tries = (ranked.select(F.col("node").alias("a"), F.explode(F.array("common", "other")).alias("b"))
             .where("a <> b").distinct())
    near = (tries.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
            .where(_may_link("x", "y", num, den)).select("a", "b", _apart("x", "y").alias("apart"), "y.copies"))
    nearest = Window.partitionBy("a").orderBy(F.desc("copies"), "apart", "b")  # at most two tries per list
    closest = Window.partitionBy("a").orderBy("apart", "b")
    first = (near.withColumns({"p": F.row_number().over(nearest), "q": F.row_number().over(closest)})
             .where("p = 1 or q = 1").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    members = lists.select("node").distinct()
    links = _verified(write_and_reread(first, "tries", scratch), nodes, docs, n, num, den, scratch)
    classes = write_and_reread(connected_components(members, links), "classes", scratch)

    # Then whatever is still open between classes: the closest pair of each two
    # classes, and in the end all pairs left.
    for every_pair in (False, True):
        split = (lists.join(classes, "node")
                 .withColumns({"least": F.min("label").over(in_list), "most": F.max("label").over(in_list)})
                 .where("least <> most").select("key", "node", "label").join(nodes.drop("wide"), "node"))
        split = write_and_reread(split, "open-lists", scratch)
        x, y = split.alias("x"), split.alias("y")
        crossing = (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label")) & _may_link("x", "y", num, den)
        pairs = x.join(y, crossing).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"),
                                           F.col("x.label").alias("from"), F.col("y.label").alias("to"),
                                           _apart("x", "y").alias("apart"))
        if every_pair:
            pairs = pairs.select("a", "b").distinct()
        else:
            best = pairs.groupBy("from", "to").agg(F.min(F.struct("apart", "a", "b")).alias("best"))
            pairs = best.select("best.a", "best.b")
        pairs = write_and_reread(pairs, "open-pairs", scratch)
        if pairs.isEmpty():
            break
        links = _verified(pairs, nodes, docs, n, num, den, scratch)
        joined = (links.join(classes.select(F.col("node").alias("a"), F.col("label").alias("from")), "a")
                  .join(classes.select(F.col("node").alias("b"), F.col("label").alias("to")), "b"))
        groups = connected_components(classes.select(F.col("label").alias("node")).distinct(),
                                      joined.select(F.col("from").alias("a"), F.col("to").alias("b")))
        groups = groups.select(F.col("node").alias("label"), F.col("label").alias("group"))
        classes = write_and_reread(classes.join(groups, "label").select("node", F.col("group").alias("label")), "classes",
                                   scratch)

    class_of = nodes.select("node", "id").join(classes, "node", "left").withColumn("label", F.coalesce("label", "node"))
    least = class_of.groupBy("label").agg(F.min("id").alias("component_id"))
    class_of = class_of.join(least, "label").select("node", "component_id")
    found = write_and_reread(
        sets.select("id", "size", "node").join(class_of, "node", "left")
        .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                F.coalesce("component_id", "id").alias("component_id")), "near-copies")
    remove_folder(df.sparkSession, scratch)
    return found
