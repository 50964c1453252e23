"""Document fingerprints: a Merkle tree over chunks, paragraphs and sections.

A text's lines are its paragraphs. Each is cut into chunks of a few words,
the leaves. A chunk ends after a word whose own hash says so, not after a
fixed number, so behind an inserted or removed word the same chunks follow as
before. A paragraph's hash is that of its chunks' hashes, a section's that
of eight paragraphs, and the root's that of the sections. So equal roots mean
equal texts, and where roots differ, the branches that differ lead to the
edits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = 8  # paragraphs
CHUNK = 8  # words on average
# A word with the space around it; very long words are cut. Every character
# falls into some word, so equal chunks mean equal paragraphs.
WORD = r"\s*+\S{1,32}+\s*+|\s++"


def _hash(parts: Column) -> Column:
    return F.xxhash64(F.size(parts), parts)


def _chunk_hashes(line: Column) -> Column:
    """The hashes of a line's chunks; none for an empty line."""
    words = F.transform(F.regexp_extract_all(line, F.lit(WORD), F.lit(0)), lambda word: F.xxhash64(word))
    ends = lambda ws: F.filter(F.transform(ws, lambda w, i: F.when((w % CHUNK == 0) | (i == F.size(ws) - 1), i + 1)),
                               lambda end: end.isNotNull())

    def cut(t: Column) -> Column:
        start = lambda i: F.coalesce(F.get(t["ends"], i - 1), F.lit(0))
        return F.transform(t["ends"], lambda end, i: F.xxhash64(F.slice(t["words"], start(i) + 1, end - start(i))))
    return _let(_let(words, lambda ws: F.struct(ws.alias("words"), ends(ws).alias("ends"))), cut)


def merkle_tree(text: Column) -> Column:
    """A struct of ``root`` (32 hex digits), ``sections``, ``paragraphs`` and ``chunks``.

    The arrays hold the hashes of each level, ``chunks`` one array per
    paragraph. A null text has the tree of the empty one.
    """
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    chunks = F.transform(lines, _chunk_hashes)
    leaves = F.struct(chunks.alias("chunks"))
    with_paragraphs = _let(leaves, lambda t: F.struct(
        t["chunks"].alias("chunks"), F.transform(t["chunks"], _hash).alias("paragraphs")))
    with_sections = _let(with_paragraphs, lambda t: F.struct(
        t["chunks"].alias("chunks"), t["paragraphs"].alias("paragraphs"),
        F.transform(F.sequence(F.lit(1), F.size(t["paragraphs"]), F.lit(SECTION)),
                    lambda i: _hash(F.slice(t["paragraphs"], i, SECTION))).alias("sections")))
    return _let(with_sections, lambda t: F.struct(
        F.md5(F.array_join(t["sections"].cast("array<string>"), ",")).alias("root"),
        t["sections"].alias("sections"), t["paragraphs"].alias("paragraphs"), t["chunks"].alias("chunks")))


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Numbers (from 0) of the paragraphs of ``new`` that ``old`` lacks.

    Only where the roots differ are the branches looked at.
    """
    changed = F.filter(F.transform(new["paragraphs"], lambda p, i: F.struct(i.alias("i"), p.alias("p"))),
                       lambda x: ~F.array_contains(old["paragraphs"], x["p"]))
    return F.when(old["root"] == new["root"], F.array().cast("array<int>")).otherwise(
        F.transform(changed, lambda x: x["i"]))


def fingerprint(tree: Column) -> Column:
    """The tree as text: the root, then half of each chunk's hash in hex."""
    leaves = F.transform(F.flatten(tree["chunks"]), lambda h: F.lower(F.hex(h.bitwiseAND(0xFFFFFFFF))))
    return F.concat_ws(":", tree["root"], F.array_join(leaves, "."))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1.

    1 for equal roots; else twice the number of common distinct leaves over
    the number of both sides' distinct leaves.
    """
    leaves = lambda f: F.array_distinct(F.split(F.substring_index(f, ":", -1), r"\."))
    both = F.size(leaves(a)) + F.size(leaves(b))
    share = F.size(F.array_intersect(leaves(a), leaves(b))) * 2 / both
    return F.when(F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1), 1.0).otherwise(share)
