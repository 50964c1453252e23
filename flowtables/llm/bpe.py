"""Byte-pair encoding and decoding with a compiled word lexicon.

The corpus' most frequent words are encoded once and compiled into a minimal
acyclic transducer: words share prefixes and suffixes, and the numbers on the
arcs of a word add up to its place in the list of outputs, its token ids.
Workers map the compiled file into memory. Words it lacks are merged pair by
pair, which gives the same ids, so the lexicon only saves time.
"""

from __future__ import annotations

import json
import mmap
import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.shared import write_and_reread
from flowtables.session import new_run_folder
from flowtables.sinks.files import shared_file_system

# How byte-level vocabularies cut a text into words.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
IRREGULAR_SPACE = regex.compile(rf" (?:[{SPACE}]|\Z)")
KEPT_WORDS = 500_000  # distinct words that a worker holds before it starts anew
LONG_WORD = 64


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the
    characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Tokens as bytes, merge ranks and special tokens of a byte-level BPE file."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        self.model = Tokenizer.from_str(tokenizer_json).model
        self.symbols = {b: c for c, b in symbols.items()}
        as_bytes = lambda token: bytes(symbols[c] for c in token)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if t not in self.special}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.ranks = {(as_bytes(a), as_bytes(b)): r for r, (a, b) in enumerate(pairs)}
        self.tokens = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))
                                 + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """Join the pair of least rank, leftmost first, until none is left."""
        if len(word) <= LONG_WORD:
            return [t.id for t in self.model.tokenize(word.decode("latin-1").translate(self.symbols))]
        return self.merge_long(word)

    def merge_long(self, word: bytes) -> list[int]:
        """The same with a heap of pairs, whose time grows little faster than the word."""
        parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
        left, right = list(range(-1, len(word) - 1)), list(range(1, len(word) + 1))
        heap = [(r, i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if (r := self.ranks.get(pair)) is not None]
        heapify(heap)
        while heap:
            _, i, (a, b) = heappop(heap)
            j = right[i]
            if parts[i] != a or j == len(parts) or parts[j] != b:
                continue  # one of the two has been joined with another part since
            parts[i], parts[j] = a + b, None
            right[i] = right[j]
            if right[i] < len(parts):
                left[right[i]] = i
            for k in (left[i], i):
                if k >= 0 and right[k] < len(parts):
                    pair = (parts[k], parts[right[k]])
                    if (r := self.ranks.get(pair)) is not None:
                        heappush(heap, (r, k, pair))
        return [self.ids[p] for p in parts if p is not None]


@lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> Vocabulary:
    return Vocabulary(tokenizer_json)


# --- the transducer ---------------------------------------------------------

def compile_lexicon(words: dict[bytes, list[int]]) -> bytes:
    """The minimal acyclic transducer from each word to its ids, as one block of bytes.

    Built from the sorted words: once a word leaves a branch, its states are
    final, and equal ones (same arcs, same end mark) become one.
    """
    states: dict[tuple, int] = {}
    arcs_of: list[tuple] = []  # state -> (accepting, ((label, target), ...))
    path: list[list] = [[False, []]]  # open states from the root; arcs already closed

    def close(depth: int, last: bytes) -> None:
        while len(path) > depth + 1:
            accepting, arcs = path.pop()
            key = (accepting, tuple(arcs))
            if key not in states:
                states[key] = len(arcs_of)
                arcs_of.append(key)
            path[-1][1].append((last[len(path) - 1], states[key]))

    last = b""
    for word in sorted(words):
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        close(shared, last)
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        last = word
    close(0, last)
    root = len(arcs_of)
    arcs_of.append((path[0][0], tuple(path[0][1])))

    below = []  # words accepted from each state on; targets come before their sources
    for accepting, arcs in arcs_of:
        below.append(accepting + sum(below[t] for _, t in arcs))
    labels, targets, adds = [], [], []
    for state, (accepting, arcs) in enumerate(arcs_of):
        skipped = int(accepting)
        for label, target in arcs:
            labels.append(state << 8 | label)
            targets.append(target)
            adds.append(skipped)
            skipped += below[target]
    outputs = [words[w] for w in sorted(words)]
    sections = [array("Q", labels), array("I", targets), array("I", adds), bytes(accepting for accepting, _ in arcs_of),
                array("I", accumulate(map(len, outputs), initial=0)), array("I", (i for o in outputs for i in o))]
    blocks = [bytes(s) for s in sections]
    blocks = [b + bytes(-len(b) % 8) for b in blocks]
    return array("Q", [root, *map(len, blocks)]).tobytes() + b"".join(blocks)


class Lexicon:
    """A compiled lexicon, read in place from a mapped file or other buffer."""

    def __init__(self, data):
        self.root, *sizes = np.frombuffer(data, np.uint64, 7).tolist()
        ends = list(accumulate(sizes, initial=56))
        kinds = [np.uint64, np.uint32, np.uint32, np.bool_, np.uint32, np.uint32]
        # Arcs are in order of their state and label; ``cuts`` bounds each word's part of ``ids``.
        self.arcs, self.targets, self.adds, self.accepts, self.cuts, self.ids = (
            np.frombuffer(data, kind, (end - start) // np.dtype(kind).itemsize, start)
            for kind, start, end in zip(kinds, ends, ends[1:]))

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Each word's ids, packed, or None; all words follow their arcs at once."""
        text = np.frombuffer(b"".join(words), np.uint8)
        lengths = np.array([*map(len, words)], np.int64)
        starts = np.cumsum(lengths) - lengths
        states, places = np.full(len(words), self.root, np.uint64), np.zeros(len(words), np.int64)
        found = np.ones(len(words), bool)
        walking = np.flatnonzero(lengths) if len(self.arcs) else np.zeros(0, np.int64)
        found[lengths > 0] = len(self.arcs) > 0
        step = 0
        while len(walking):
            wanted = states[walking] << np.uint64(8) | text[starts[walking] + step]
            arc = np.minimum(np.searchsorted(self.arcs, wanted), len(self.arcs) - 1)
            known = self.arcs[arc] == wanted
            found[walking[~known]] = False
            walking, arc = walking[known], arc[known]
            states[walking] = self.targets[arc]
            places[walking] += self.adds[arc]
            step += 1
            walking = walking[lengths[walking] > step]
        found &= self.accepts[states.astype(np.int64)]
        places[~found] = 0
        return [self.ids[i:j].tobytes() if ok else None for ok, i, j in zip(
            found.tolist(), self.cuts[places].tolist(), self.cuts[np.minimum(places + 1, len(self.cuts) - 1)].tolist())]


# --- over tables ------------------------------------------------------------

def pieces(text: str) -> Iterable[str]:
    """Whole runs of words: a text may be cut before any space that a word follows."""
    if IRREGULAR_SPACE.search(text):
        return WORD.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def single_word(run: str) -> bool:
    """Whether a run is letters after at most one space, which is never cut."""
    return (run[1:] if run[:1] == " " else run).isalpha()


def frequent_words(df: DataFrame, text: str, n: int) -> list[str]:
    """The most frequent words of all texts, ``n`` at most, without those that occur once.

    Words are taken by classes of similar frequency, each whole or not at all,
    so only the words wanted reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def words(spaced: Counter, others: Counter) -> pa.RecordBatch:
            found: Counter = Counter()
            for run, times in chain(((f" {run}", times) for run, times in spaced.items()), others.items()):
                for word in (run,) if single_word(run) else WORD.findall(run):
                    if len(word) <= LONG_WORD:
                        found[word] += times
            return pa.RecordBatch.from_arrays(
                [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])

        spaced, others = Counter(), Counter()  # runs that follow a space, and all others
        for batch in batches:
            for text in batch.column(0).drop_null().to_pylist():
                if IRREGULAR_SPACE.search(text):
                    others.update(WORD.findall(text))
                else:
                    first, *rest = text.split(" ")
                    others[first] += 1
                    spaced.update(rest)
                if len(spaced) + len(others) > KEPT_WORDS:
                    yield words(spaced, others)
                    spaced.clear()
                    others.clear()
        yield words(spaced, others)

    counts = df.select(text).mapInArrow(count, "word string, n bigint")
    totals = counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    totals = write_and_reread(totals.select("word", F.floor(8 * F.log2("n")).alias("class")), "words")
    classes = totals.groupBy("class").count().orderBy(F.desc("class")).collect()  # 8 for each doubling
    upto = [r["class"] for r, size in zip(classes, accumulate(r["count"] for r in classes)) if size <= n]
    return [r.word for r in totals.where(F.col("class") >= upto[-1]).select("word").collect()] if upto else []


def publish_lexicon(df: DataFrame, text: str, tokenizer_json: str, words: int = 50_000) -> str:
    """Compile the ``words`` most frequent words of ``df`` and send the file to all executors.

    Returns its name for :func:`encode`. The size of the lexicon bounds what
    the driver and the workers hold; any size gives the same ids.
    """
    vocab = vocabulary(tokenizer_json)
    entries = {w.encode(): vocab.merge(w.encode()) for w in frequent_words(df, text, words)}
    name = f"lexicon-{uuid.uuid4().hex[:12]}"
    folder = new_run_folder(df.sparkSession, "lexicon")
    fs, root = shared_file_system(folder)
    fs.create_dir(root)
    with fs.open_output_stream(f"{root}/{name}") as f:
        f.write(compile_lexicon(entries))
    df.sparkSession.sparkContext.addFile(f"{folder}/{name}")
    return name


class Runs(dict):
    """Packed ids of runs of words that follow ``lead`` (a space or nothing), each found when first asked for."""

    def __init__(self, vocab: Vocabulary, lead: str):
        super().__init__()
        self.vocab, self.lead = vocab, lead
        self.marks = {mark: self.merged(mark) for mark in ".,;:!?"}

    def merged(self, word: str) -> bytes:
        return array("I", self.vocab.merge(word.encode())).tobytes()

    def __missing__(self, run: str) -> bytes:
        if run.isalpha():
            ids = self.merged(self.lead + run)
        elif run[-1:] in self.marks and run[:-1].isalpha():  # a mark after letters is a word of its own
            ids = self[run[:-1]] + self.marks[run[-1]]
        else:
            ids = b"".join(map(self.merged, WORD.findall(self.lead + run)))
        if len(run) <= LONG_WORD:
            self[run] = ids
        return ids


class Encoder:
    """Packed ids of whole texts, put together from those of their words.

    Words of the lexicon are looked up there, all new ones of a batch at once.
    """

    def __init__(self, vocab: Vocabulary, lexicon: Lexicon):
        self.vocab, self.lexicon = vocab, lexicon
        self.spaced, self.plain = Runs(vocab, " "), Runs(vocab, "")

    def look_up(self, runs: Iterable[str]) -> None:
        """Take over what the lexicon knows of words that follow a space."""
        words = [run for run in runs if run.isalpha()]
        for word, known in zip(words, self.lexicon.find([f" {word}".encode() for word in words])):
            if known is not None:
                self.spaced[word] = known

    def join(self, text: str, runs: list[str]) -> bytes:
        """Ids of ``text``; ``runs`` are its parts between spaces."""
        special = self.vocab.special
        if any(token in text for token in special):
            return b"".join(array("I", [special[part]]).tobytes() if part in special else self.join(part, part.split(" "))
                            for part in self.vocab.cut.split(text))
        if IRREGULAR_SPACE.search(text):
            return b"".join(map(self.plain.__getitem__, WORD.findall(text)))
        return self.plain[runs[0]] + b"".join(map(self.spaced.__getitem__, islice(runs, 1, None)))

    def forget(self) -> None:
        """Let go of all words found so far."""
        self.spaced.clear()
        self.plain.clear()

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.spaced) + len(self.plain) > KEPT_WORDS:
            self.forget()
        cut = [text.split(" ") for text in texts]
        self.look_up(set().union(*cut).difference(self.spaced))
        return [*map(self.join, texts, cut)]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str, lexicon: str) -> Encoder:
    with open(SparkFiles.get(lexicon), "rb") as f:
        return Encoder(vocabulary(tokenizer_json), Lexicon(mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)))


def encode(df: DataFrame, text: str, tokenizer_json: str, lexicon: str, out: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as ``out``, an array of int.

    Special tokens written in a text get their own ids, nothing is added
    around it. A null or empty text has no ids. Every row stays; a column
    named ``out`` is replaced.
    """
    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = encoder(tokenizer_json, lexicon)
        for batch in batches:
            packed = words.encode(batch.fill_null("").to_pylist())
            cuts = np.array([0, *accumulate(len(p) // 4 for p in packed)], np.int32)
            yield pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.frombuffer(b"".join(packed), np.int32)))
        words.forget()  # the worker lives on, and other jobs need the memory

    return df.withColumn(out, encoded(F.col(text)))


class TokenBytes(dict):
    """The bytes of each token id; none for an unknown id."""

    def __missing__(self, token: int) -> bytes:
        return b""


def decode(df: DataFrame, ids: str, tokenizer_json: str, out: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for, special tokens included.

    Bytes that are not UTF-8 become replacement characters, and unknown or
    null ids give nothing. A null or empty list gives the empty text. Workers
    get the tokens' bytes only, not the whole vocabulary.
    """
    tokens = TokenBytes(vocabulary(tokenizer_json).tokens)

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = (v.values.fill_null(-1).to_numpy().tolist() if v.is_valid else [] for v in batch)
            yield pa.array([b"".join(map(tokens.__getitem__, row)).decode("utf-8", "replace") for row in rows], pa.string())

    return df.withColumn(out, decoded(F.col(ids)))
