"""Alignment of the tokens into which two tokenizers cut the same texts.

Both tokenizers cover a text's bytes without gaps, so two token sequences are
merged like two sorted lists of end positions. All documents of a batch move in
lockstep: arrays hold every document's place in both sequences, each step links
the tokens at these places and moves on where a token ends, and documents that
are through leave the arrays.

How many documents link a pair of ids is counted over the whole corpus. A
document refers to its pairs by their place among the distinct pairs of its
*block*, a few megabytes of neighbouring documents, so the counts are looked up
once per block and pair, not once per link.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.bpe import byte_symbols, pieces, vocabulary

BLOCK_BYTES = 2_500_000  # texts of one block; a longer text is a block of its own
LANE_TOKENS = 256  # longer documents are merged in several places at once
LONG_SPACE = 100_000  # longer runs of white space exceed the encoder's stack and are merged here
# How byte-level vocabularies cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ALIGNED = ("n_a long, n_b long, n_groups long, n_links long, groups string, block string, codes binary, "
           "pairs array<long>, holders array<int>")


class TokenTable:
    """The bytes of every token of a vocabulary, and their lengths."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = tokens
        self.lengths = np.array([len(t) for t in tokens], np.int64)


class ByteLevel(TokenTable):
    """A byte-level BPE vocabulary; special tokens written in a text are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        special, symbols = {t["content"] for t in spec["added_tokens"]}, byte_symbols()
        ids = {bytes(symbols[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
        by_id = {i: t for t, i in ids.items()}
        super().__init__([by_id.get(i, b"") for i in range(max(by_id) + 1)])
        self.encode_ordinary = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids,
                                                 special_tokens={}).encode_ordinary
        self.tokenizer_json = tokenizer_json

    def encode(self, text: str) -> list[int]:
        if len(text) > LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text):
            merge = vocabulary(self.tokenizer_json).merge
            return [i for word in pieces(text) for i in merge(word.encode())]
        return self.encode_ordinary(text)


class Pieces(TokenTable):
    """A piece vocabulary with byte fallback, which puts a space before each text."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_proto=model)
        super().__init__([bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i)
                          else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))])
        self.encode = pieces.encode


@lru_cache(maxsize=1)
def vocabularies(tokenizer_json: str, piece_model: bytes) -> tuple[ByteLevel, Pieces]:
    return ByteLevel(tokenizer_json), Pieces(piece_model)


def merge_in_lockstep(a_ends: np.ndarray, b_ends: np.ndarray, firsts: np.ndarray) -> tuple:
    """``(links_a, links_b, cuts_a, cuts_b)``: the places of overlapping tokens and of tokens that end together.

    The ends are positions in all documents' bytes put together, so they
    increase, and every document ends in both; ``firsts`` are the places of the
    documents' first tokens in ``a_ends``, and its length.
    """
    if not len(a_ends):
        return (np.zeros(0, np.int64),) * 4
    sizes = np.diff(firsts)
    lanes = (sizes + LANE_TOKENS - 1) // LANE_TOKENS
    nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    a = np.repeat(firsts[:-1], lanes) + nth * LANE_TOKENS
    last = np.minimum(a + LANE_TOKENS, np.repeat(firsts[1:], lanes))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], 0), "right")
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        cuts.append((a[together], b[together]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        open_ = a < last
        if not open_.all():
            a, b, last = a[open_], b[open_], last[open_]
    return tuple(np.concatenate(parts) for parts in (*zip(*links), *zip(*cuts)))


def group_texts(a: TokenTable, b: TokenTable, a_ids: np.ndarray, b_ids: np.ndarray, cuts_a: np.ndarray,
                cuts_b: np.ndarray, firsts: np.ndarray) -> list[str]:
    """Every document's groups, as ``a1,a2|b1;a3|b2,b3``: ids of both sides between common ends."""
    cuts_a, cuts_b = np.sort(cuts_a), np.sort(cuts_b)
    # A token's place in the text: after all tokens of earlier groups, and a group's A before its B.
    a_group = np.searchsorted(cuts_a, np.arange(len(a_ids)))
    b_group = np.searchsorted(cuts_b, np.arange(len(b_ids)))
    b_before = np.concatenate(([0], cuts_b + 1))
    a_place = np.arange(len(a_ids)) + b_before[a_group]
    b_place = np.arange(len(b_ids)) + cuts_a[b_group] + 1
    forms = np.empty(len(a_ids) + len(b_ids), np.int64)
    a_last, b_last = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_last[cuts_a] = b_last[cuts_b] = 1
    forms[a_place] = a_ids * 4 + a_last
    forms[b_place] = b_ids * 4 + 2 + b_last
    table = form_table(max(len(a.tokens), len(b.tokens)))
    ends = np.concatenate(([0], np.cumsum(np.bincount(
        np.searchsorted(firsts, cuts_a, "right") - 1, minlength=len(firsts) - 1))))
    ends = np.concatenate(([0], cuts_a + cuts_b + 2))[ends]
    return ["".join(map(table.__getitem__, forms[i:j].tolist()))[:-1] for i, j in zip(ends, ends[1:])]


@lru_cache(maxsize=1)
def form_table(ids: int) -> list[str]:
    """Each id before the four marks that may follow it: A within and at the end of a group, then B."""
    return [f"{i}{mark}" for i in range(ids) for mark in ",|,;"]


def pack(codes: np.ndarray) -> bytes:
    """Ascending numbers as their steps, byte by byte of significance, which compresses well."""
    return np.diff(codes, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel(), dtype=np.int64)


def align_block(texts: Sequence[str | None], a: ByteLevel, b: Pieces) -> dict[str, list]:
    """The columns of :data:`ALIGNED` for the texts of one block."""
    n = len(texts)
    sides: list[tuple[np.ndarray, np.ndarray]] = []
    for text in texts:
        a_list, b_list = [], b.encode(text) if text else []
        if b_list and b"".join(map(b.tokens.__getitem__, b_list)) == b" " + text.encode():
            a_list = a.encode(" " + text)
        else:  # nothing to align, or the pieces don't give the text back
            b_list = []
        sides.append((np.array(a_list, np.int32), np.array(b_list, np.int32)))
    n_a, n_b = np.array([(len(x), len(y)) for x, y in sides]).T
    a_ids, b_ids = (np.concatenate(side).astype(np.int64) for side in zip(*sides))
    del sides
    firsts = np.concatenate(([0], np.cumsum(n_a)))
    links_a, links_b, cuts_a, cuts_b = merge_in_lockstep(
        np.cumsum(a.lengths[a_ids]), np.cumsum(b.lengths[b_ids]), firsts)
    groups = group_texts(a, b, a_ids, b_ids, cuts_a, cuts_b, firsts)

    width = len(a.tokens) * len(b.tokens)
    doc_of = np.repeat(np.arange(n), n_a)
    links = doc_of[links_a] * width + a_ids[links_a] * len(b.tokens) + b_ids[links_b]
    del links_b
    links.sort()
    docs, pairs = np.divmod(links, width)
    new = np.concatenate(([True], links[1:] != links[:-1]))[:len(links)]  # first of equal links in a document
    distinct, holders = np.unique(pairs[new], return_counts=True)
    codes = np.searchsorted(distinct, pairs)
    ends = np.searchsorted(docs, np.arange(n + 1))
    return {
        "n_a": n_a, "n_b": n_b,
        "n_groups": np.bincount(doc_of[cuts_a], minlength=n), "n_links": np.diff(ends), "groups": groups,
        "block": [uuid.uuid4().hex] * n, "codes": [pack(codes[i:j]) for i, j in zip(ends, ends[1:])],
        "pairs": [distinct] + [None] * (n - 1), "holders": [holders.astype(np.int32)] + [None] * (n - 1)}


def blocks(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.Table]:
    """Rows put together to blocks of about :data:`BLOCK_BYTES` of text."""
    held, size = [], 0
    for batch in batches:
        at = 0
        for i, value in enumerate(batch.column(text)):
            size += len(value.as_buffer()) if value.is_valid else 0
            if size >= BLOCK_BYTES:
                held.append(batch.slice(at, i + 1 - at))
                yield pa.Table.from_batches(held)
                held, size, at = [], 0, i + 1
        if at < len(batch):
            held.append(batch.slice(at))
    if held:
        yield pa.Table.from_batches(held)


def align_tokens(df: DataFrame, key: str, text: str, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Per row of ``df`` its ``key`` and how the tokens of its text align.

    A is the byte-level vocabulary, applied to a space and the text, B the
    piece vocabulary, which adds that space itself. ``groups`` holds the ids
    between common ends, as ``a1,a2|b1;a3|b2,b3``; ``n_links`` counts pairs of
    an A and a B token that share bytes. The other columns are for
    :func:`score_links`. A null or empty text, and one that B's pieces don't
    give back, has no tokens: its counts are 0 and ``groups`` is empty. Rows
    stay as often as they come; other columns of ``df`` go. A text is aligned
    whole, in memory of about 100 times its size.
    """
    schema = f"`{key}` {df.schema[key].dataType.simpleString()}, {ALIGNED}"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = vocabularies(tokenizer_json, piece_model)
        for table in blocks(batches, text):
            found = align_block(table.column(text).to_pylist(), a, b)
            yield from pa.table({key: table.column(key), **found}).to_batches(max_chunksize=1000)

    return df.select(key, text).mapInArrow(align, schema)


def count_links(aligned: DataFrame, b_tokens: int) -> DataFrame:
    """``(pair, count, best)``: how many documents link a pair of ids, and whether no pair of its A id has more."""
    held = aligned.where("pairs is not null").select(F.explode(F.arrays_zip("pairs", "holders")).alias("p"))
    counts = held.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.holders").alias("count"))
    a = F.floor(F.col("pair") / b_tokens)
    most = counts.groupBy(a.alias("a")).agg(F.max("count").alias("most"))  # a row per id of the vocabulary at most
    return (counts.join(F.broadcast(most), a == F.col("a"))
            .select("pair", "count", (F.col("count") == F.col("most")).alias("best")))


def score_links(aligned: DataFrame, piece_model: bytes) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the rows of :func:`align_tokens`, which must have been stored.

    A link counts as many documents as hold its pair of ids linked.
    ``count_sum`` adds these counts over a document's links; ``n_best`` is the
    number of links with the highest count of their A id, ties included.
    """
    from sentencepiece import SentencePieceProcessor

    b_tokens = len(SentencePieceProcessor(model_proto=piece_model))
    kept = [c for c in aligned.columns if c not in ("block", "codes", "pairs", "holders")]
    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    in_blocks = (aligned.where("pairs is not null")
                 .select(F.col("block").alias("of_block"), F.posexplode("pairs").alias("place", "pair"))
                 .join(count_links(aligned, b_tokens), "pair").select("of_block", "place", "count", "best"))

    def score(docs: pa.Table, scores: pa.Table) -> pa.Table:
        counts, best = np.zeros(len(scores), np.int64), np.zeros(len(scores), np.int64)
        places = scores.column("place").to_numpy()
        counts[places] = scores.column("count").to_numpy()
        best[places] = scores.column("best").to_numpy()
        codes = [unpack(c) for c in docs.column("codes").to_pylist()]
        return docs.select(kept).append_column("n_best", pa.array([int(best[c].sum()) for c in codes], pa.int64())) \
            .append_column("count_sum", pa.array([int(counts[c].sum()) for c in codes], pa.int64()))

    return (aligned.select(*kept, "block", "codes").groupBy("block").cogroup(in_blocks.groupBy("of_block"))
            .applyInArrow(score, f"{schema}, n_best long, count_sum long"))
