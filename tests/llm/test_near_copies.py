"""Joins that link documents or lines, against comparisons of all pairs."""

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtables.llm import jobs
from flowtables.llm.jaccard_join import Blocks, linked_classes
from flowtables.llm.line_dedup import drop_repeated_lines
from flowtables.llm.shared import read_corpus

from .conftest import ODD_TEXTS


def shingles(text, n=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def all_pairs_classes(rows, link):
    """Least key reachable over links, by key; ``link`` compares two texts' features."""
    parent = {key: key for key, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, x) in enumerate(rows):
        for b, y in rows[:i]:
            if link(x, y) and root(a) != root(b):
                a_, b_ = sorted((root(a), root(b)))
                parent[b_] = a_
    return {key: root(key) for key, _ in rows}


def linked(x, y):
    return bool(x and y) and 100 * len(x & y) >= 90 * len(x | y)


def check_classes(found, rows):
    sets = [(key, shingles(text)) for key, text in rows]
    expected = all_pairs_classes(sets, linked)
    assert sorted((r[0], r[1], r[2]) for r in found) == sorted((k, len(s), expected[k]) for k, s in sets)


def test_odd_rows_and_empty_table(spark, odd_texts):
    check_classes(linked_classes(odd_texts, "doc_id", "text").collect(), ODD_TEXTS)
    assert linked_classes(odd_texts.limit(0), "doc_id", "text").count() == 0


def test_cloud_of_near_copies_and_common_passage(spark):
    # Made-up texts: copies of one text with ever more words changed, chains of
    # small changes, and unrelated texts that share a passage.
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abcdefgh", k=5))
    base, passage = [word() for _ in range(120)], [word() for _ in range(30)]
    texts = []
    for _ in range(150):
        copy = list(base)
        for _ in range(draw.randrange(9)):
            copy[draw.randrange(len(copy))] = word()
        texts.append(" ".join(copy[draw.randrange(3):]))
    chain = list(base[::-1])
    for _ in range(25):
        chain[draw.randrange(len(chain))] = word()
        texts.append(" ".join(chain))
    texts += [" ".join(passage + [word() for _ in range(draw.randrange(2, 60))]) for _ in range(80)]
    texts += [" ".join(base[:k]) for k in range(1, 40)]
    draw.shuffle(texts)
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "id long, text string").repartition(7)
    check_classes(linked_classes(df, "id", "text").collect(), rows)


def test_near_copy_classes(spark, sf001):
    rows = [tuple(r) for r in read_corpus(spark, sf001).select("doc_id", "text").collect()]
    check_classes(jobs.near_copy_classes(spark, sf001).collect(), rows)


# --- lines ------------------------------------------------------------------

def one_edit(x, y):
    if len(x) > len(y):
        x, y = y, x
    if len(y) - len(x) > 1:
        return False
    i = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), len(x))
    return x[i + (len(x) == len(y)):] == y[i + 1:]


def within(x, y, edits):
    """Whether so many units added, removed or replaced make ``y`` of ``x``."""
    if abs(len(x) - len(y)) > edits:
        return False
    same = next((i for i, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y)))
    x, y = x[same:], y[same:]
    return x == y or edits > 0 and (within(x[1:], y[1:], edits - 1) or within(x[1:], y, edits - 1) or within(x, y[1:], edits - 1))


def near(x, y):
    words = x.split(" "), y.split(" ")
    found = (min(map(len, words)) >= 20 and within(*words, 2)
             or max(map(len, words)) < 22 and within(x, y, 2 if max(len(x), len(y)) >= 40 else 1))
    assert found or not one_edit(x, y)
    return found


def plain_line_dedup(docs, min_chars):
    """Texts without repeated lines, by document, comparing all pairs of lines."""
    places = {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        for line in (text or "").split("\n"):
            if line.strip():
                places.setdefault(line, (key, len(places)))
    lines = sorted(places, key=places.get)
    group = all_pairs_classes(list(enumerate(lines)), lambda x, y: min(len(x), len(y)) >= min_chars and near(x, y))
    first = {line for i, line in enumerate(lines) if group[i] == i}
    seen, out = set(), {}
    for key, text in sorted(docs, key=lambda d: d[0]):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or (line in first and line not in seen):
                kept.append(line)
            seen.add(line)
        out[key] = None if text is None else "\n".join(kept)
    return out


def test_lines_against_all_pairs(spark):
    # Made-up lines: many variants of one line (a large list), chains of single
    # edits, insertions and deletions everywhere, and short lines.
    draw = random.Random(5)
    base = "abcdefghijklmnopqrstuvwxyzäöü"
    lines = [base, base, "short", "short", "", "x" * 26, "x" * 27, "x" * 29, "ab" * 12, "ba" * 12]
    for _ in range(260):
        line = list(draw.choice(lines) if draw.random() < 0.3 else base)
        for _ in range(draw.randrange(1, 4)):
            at = draw.randrange(len(line) + 1)
            line[at:at + draw.randrange(2)] = draw.choice(["", "a", "Z", "é"])
        lines.append("".join(line))
    draw.shuffle(lines)
    docs = [(i, "\n".join(lines[i * 5:i * 5 + 5])) for i in range(len(lines) // 5)] + [(100, None), (101, "")]
    df = spark.createDataFrame(docs, "key long, text string").withColumn("id", F.lit("kept")).repartition(5)
    found = drop_repeated_lines(df, "key", "text").collect()
    assert {r.key: r.text for r in found} == plain_line_dedup(docs, 20) and {r.id for r in found} == {"kept"}
    for r in found:
        text = dict(docs)[r.key]
        before = 0 if text is None else text.count("\n") + 1
        assert r.n_lines == before and (r.text is None or r.n_dropped == 0 or r.text == ""
                                        or r.text.count("\n") + 1 == before - r.n_dropped)


def test_one_changed_word_in_long_lines(spark):
    # Made-up lines: each long one comes again with another word in it; the short ones differ in a word too.
    draw = random.Random(7)
    docs, expected = [], {}
    for n in (25, 60, 400):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]
        for i in range(45 if n == 60 else 2):
            copy = words[:i] + ["changed"] + words[i + 1:] if i else words
            docs.append((n * 100 + i, " ".join(copy)))
            expected[docs[-1][0]] = "" if i else docs[-1][1]
    docs += [(1, "The door is open now, Ann."), (2, "The door is shut now, Ann.")]
    expected |= dict(docs[-2:])
    found = drop_repeated_lines(spark.createDataFrame(docs, "key long, text string"), "key", "text")
    assert {r.key: r.text for r in found.collect()} == expected


def test_lines_with_distant_edits(spark):
    # Made-up lines: of each pair, the second has a word changed near each end, or one removed and one added.
    draw = random.Random(11)
    docs, expected = [], {}
    for i, n in enumerate((20, 31, 200, 900)):
        words = ["".join(draw.choices("abcdefgh", k=5)) for _ in range(n)]
        changed = [words[0], "changed", *words[2:-2], "again", words[-1]]
        moved = words[:2] + words[3:-1] + ["added", words[-1]]
        thrice = words[:5] + ["one"] + words[6:9] + ["two"] + words[10:-3] + ["three"] + words[-2:]
        for k, line in enumerate((words, changed, moved, thrice)):
            docs.append((i * 10 + k, " ".join(line)))
            expected[docs[-1][0]] = "" if k in (1, 2) else docs[-1][1]
    found = drop_repeated_lines(spark.createDataFrame(docs, "key long, text string"), "key", "text")
    assert {r.key: r.text for r in found.collect()} == expected


def test_large_groups_of_lines_against_all_pairs(spark):
    # Made-up lines: variants of one line with ever more words changed, added and removed,
    # and unrelated lines with a common ending.
    draw = random.Random(13)
    some = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(40)]
    base, ending = draw.choices(some, k=30), draw.choices(some, k=14)
    lines = [" ".join(base)] * 3
    for _ in range(300):
        line = list(base)
        for _ in range(draw.randrange(1, 7)):
            at = draw.randrange(len(line))
            line[at:at + draw.choice([0, 1, 1, 1])] = draw.choices(some[:6], k=draw.choice([0, 1, 1, 1]))
        lines.append(" ".join(line))
    lines += [" ".join(draw.choices(some, k=draw.choice([14, 15])) + ending) for _ in range(150)]
    draw.shuffle(lines)
    docs = list(enumerate(lines))
    found = drop_repeated_lines(spark.createDataFrame(docs, "key long, text string").repartition(5), "key", "text")
    assert {r.key: r.text for r in found.collect()} == plain_line_dedup(docs, 20)


def test_lines_of_odd_rows(spark, odd_texts):
    found = drop_repeated_lines(odd_texts, "doc_id", "text").collect()
    texts = {(r.doc_id, r.text) for r in found}
    assert len(found) == len(ODD_TEXTS)
    assert {(2, None), (3, ""), (1, ODD_TEXTS[0][1]), (12, "")} <= texts  # twelve repeats document one
    assert drop_repeated_lines(odd_texts.limit(0), "doc_id", "text").count() == 0


def test_unrepeated_lines(spark, sf0001):
    docs = [tuple(r) for r in read_corpus(spark, sf0001).select("doc_id", "text").collect()]
    assert {r.doc_id: r.text for r in jobs.unrepeated_lines(spark, sf0001).collect()} == plain_line_dedup(docs, 20)


@pytest.mark.parametrize("num, den", [(4, 5), (9, 10), (1, 2)])
def test_linked_sets_meet_in_a_list(num, den):
    blocks, draw, linked = Blocks(num, den), np.random.default_rng(5), 0
    hashes = lambda n: draw.integers(0, 1 << 64, n, dtype=np.uint64)
    for _ in range(4000):
        size = int(draw.integers(1, 400))
        most = size * (den - num) // num  # differences, as removed and added n-grams
        one = np.unique(hashes(size))
        other = np.unique(np.concatenate([draw.permutation(one)[draw.integers(0, most + 1):],
                                          hashes(draw.integers(0, most + 2))]))
        common = len(np.intersect1d(one, other))
        union = len(one) + len(other) - common
        if common < union and den * common >= num * union:
            linked += 1
            assert len(np.intersect1d(blocks.keys(one), blocks.keys(other)))
    assert linked > 500
