"""Quality rules for texts, tried in the order that rejects most for least work.

Each rule's cost and the texts it rejects are measured on a sample. The rule
with the most rejected texts per second comes first, then the best one for the
texts that are left, and so on. A text meets rules only until one rejects it.
The order changes how long a run takes, never which texts are kept.

The rules hold in any language that separates words by white space. Their
limits are those of published filters for web text.
"""

from __future__ import annotations

import time
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtables.llm.hashing import EXACT_WORDS, mix, slices, word_hashes

SAMPLE_TEXTS = 2000  # texts on which the order of the rules is measured
SPACE = " \t\n\v\f\r"
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])  # any non-ASCII byte counts
CONTINUED = np.arange(256) & 0xC0 == 0x80  # bytes inside a character


class Texts:
    """A batch of texts with measures that are computed when first asked for."""

    def __init__(self, texts: pa.Array):
        self.arrow = texts.fill_null("").cast(pa.large_binary())

    @cached_property
    def strings(self) -> list[str]:
        return self.arrow.cast(pa.large_string()).to_pylist()

    @cached_property
    def bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """All bytes, and where each text begins in them."""
        _, bounds, data = self.arrow.buffers()
        bounds = np.frombuffer(bounds, np.int64)[self.arrow.offset:self.arrow.offset + len(self.arrow) + 1]
        return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]

    def count(self, marks: np.ndarray) -> np.ndarray:
        """How many ``marks``, one per byte, each text has."""
        bounds = self.bytes[1]
        places = np.flatnonzero(marks)
        return np.diff(np.searchsorted(places, bounds))

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(self.arrow, EXACT_WORDS)

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.diff(self.words[1])

    @cached_property
    def word_chars(self) -> np.ndarray:
        data = self.bytes[0]
        return self.count((EXACT_WORDS[data] != 0) & ~CONTINUED[data])

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self.count(SYMBOLS[self.bytes[0]])

    @cached_property
    def n_letters(self) -> np.ndarray:
        data = self.bytes[0]
        return self.count(LETTERS[data] & ~CONTINUED[data])

    @cached_property
    def lines(self) -> list[list[str]]:
        """Each text's lines that have a word."""
        return [[line for line in text.split("\n") if line.strip(SPACE)] for text in self.strings]

    @cached_property
    def n_lines(self) -> np.ndarray:
        return np.array([*map(len, self.lines)], np.int64)

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        return self.n_lines - np.array([len(set(lines)) for lines in self.lines], np.int64)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Words inside a run of three words that the text has twice or more."""
        hashes, firsts = self.words
        text = np.repeat(np.arange(len(firsts) - 1, dtype=np.uint64), np.diff(firsts))
        if len(hashes) < 3:
            return np.zeros(len(firsts) - 1, np.int64)
        # The text's number is part of the hash, so runs of different texts never meet.
        within = np.flatnonzero(text[:-2] == text[2:])
        runs = mix(mix(mix(hashes[:-2] + text[:-2]) + hashes[1:-1]) + hashes[2:])[within]
        _, which, times = np.unique(runs, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(hashes) - 2, bool)
        repeated[within] = times[which] > 1
        inside = np.concatenate((repeated, [False, False]))
        inside[1:-1] |= repeated
        inside[2:] |= repeated
        return np.diff(np.searchsorted(np.flatnonzero(inside), firsts))

    def only(self, keep: np.ndarray) -> Texts:
        return Texts(self.arrow.filter(pa.array(keep)))


class Rule(NamedTuple):
    name: str
    rejects: Callable[[Texts], np.ndarray]


def line_share(test: Callable[[str], bool]) -> Callable[[Texts], np.ndarray]:
    """The share of each text's lines that pass ``test``."""
    return lambda t: np.array([sum(map(test, lines)) for lines in t.lines]) / np.maximum(t.n_lines, 1)


bullets = line_share(lambda line: line.lstrip(SPACE)[0] in "-*•‣▪·")
cut_off = line_share(lambda line: line.rstrip(SPACE).endswith(("...", "…")))

RULES = [
    Rule("word length", lambda t: (t.word_chars < 3 * t.n_words) | (t.word_chars > 12 * t.n_words)),
    Rule("symbols", lambda t: 10 * t.n_symbols > t.n_words),
    Rule("letters", lambda t: 10 * t.n_letters < 6 * t.word_chars),
    Rule("repeated lines", lambda t: 10 * t.n_dup_lines > 3 * t.n_lines),
    Rule("bullet points", lambda t: bullets(t) > 0.9),
    Rule("lines cut off", lambda t: cut_off(t) > 0.3),
    Rule("too regular", lambda t: np.array([
        5 * len(zlib.compress(s.encode(), 1)) < len(s.encode()) for s in t.strings], bool)),
]


def order_rules(df: DataFrame, text: str, rules: Sequence[Rule], texts: int = SAMPLE_TEXTS) -> list[Rule]:
    """``rules`` by rejected texts per second on a sample of about ``texts`` texts."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = np.zeros(len(batch), np.int64)
            seconds = []
            for i, rule in enumerate(rules):
                sample = Texts(batch.column(0))
                start = time.perf_counter()
                outcomes |= rule.rejects(sample).astype(np.int64) << i
                seconds.append(time.perf_counter() - start)
            yield pa.RecordBatch.from_arrays([pa.array([outcomes.tolist()]), pa.array([seconds])], ["outcomes", "seconds"])

    share = min(1.0, texts / max(1, df.count()))
    rows = df.select(text).sample(share, seed=1).mapInArrow(measure, "outcomes array<long>, seconds array<double>").collect()
    left = np.array([o for r in rows for o in r.outcomes], np.int64)
    seconds = np.sum([r.seconds for r in rows], axis=0) if rows else np.ones(len(rules))
    order, open_ = [], list(range(len(rules)))
    while open_:
        gains = {i: (left >> i & 1).sum() / max(seconds[i], 1e-9) for i in open_}
        best = max(open_, key=lambda i: (gains[i], -seconds[i]))
        order.append(rules[best])
        open_.remove(best)
        left = left[left >> best & 1 == 0]
    return order


def judge_texts(df: DataFrame, text: str, rules: Sequence[Rule] = RULES, min_words: int = 50,
                max_repeated: float = 0.5) -> DataFrame:
    """Add ``quality``: measures of every text, whether it fails the base rule, is kept, and the ``rule`` against it.

    The measures are ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier one) and ``n_repeat_words`` (words in runs of three
    that the text repeats). The base rule rejects fewer than ``min_words``
    words and texts of which more than ``max_repeated`` is repeated; ``rules``
    judge the rest. ``rule`` is the first to reject a text, so where several
    do, it depends on their order. A null text counts as empty. Every row
    stays; a column named ``quality`` is replaced.
    """
    ordered = order_rules(df, text, rules)
    names = np.array(["base", *(r.name for r in ordered), None], object)

    def judge(texts: pa.Array) -> pa.Array:
        batch = Texts(texts)
        base = (batch.n_words < min_words) | (batch.n_repeat_words > max_repeated * batch.n_words)
        rule = np.where(base, 0, len(names) - 1)
        left = np.flatnonzero(~base)
        rest = batch.only(~base)
        for i, r in enumerate(ordered, 1):
            if not len(left):
                break
            rejected = r.rejects(rest)
            rule[left[rejected]] = i
            if rejected.any():
                left, rest = left[~rejected], rest.only(~rejected)
        return pa.StructArray.from_arrays(
            [*map(pa.array, (batch.n_words, batch.word_chars, batch.n_symbols, batch.n_dup_lines, batch.n_repeat_words,
                             base, rule == len(names) - 1)), pa.array(names[rule], pa.string())],
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"])

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, rule string")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.concat_arrays([judge(part) for part in slices(batch)] or [judge(batch)])

    return df.withColumn("quality", judged(F.col(text)))
