"""Hashes of all words in a batch of texts, computed on whole arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers of it can be undone
UNDO = np.uint64(pow(int(BASE), -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
SLICE_BYTES = 4_000_000

# Bytes as they are; ASCII white space as 0, which ends a word, and a zero byte as a value that UTF-8 never has.
EXACT_WORDS = np.arange(256, dtype=np.uint8)
EXACT_WORDS[0] = 255
EXACT_WORDS[[32, *range(9, 14)]] = 0
# The same with A-Z as a-z.
SPACED_WORDS = EXACT_WORDS.copy()
SPACED_WORDS[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over all 64 (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of texts of about ``SLICE_BYTES``; a longer text comes alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield texts.slice(at, to - at)
        at = to


def run_hashes(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of each word's characters, wherever the word stands."""
    power = np.full(len(chars), BASE)
    power[0] = 1
    sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_VALUES[chars] * np.cumprod(power))))
    power[1:] = UNDO
    return (sums[ends] - sums[starts]) * np.cumprod(power)[starts]


def word_hashes(texts: pa.Array, table: np.ndarray = SPACED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, firsts)``: 64-bit hashes of all words in order; text ``i`` has
    the words ``firsts[i]`` to ``firsts[i + 1]`` - 1.

    ``table`` maps each UTF-8 byte to the byte that counts, or to 0 between
    words. A null text has no words. The hash depends on the word alone.
    """
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    size = int(bounds[-1] - bounds[0])
    if not size:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    chars = table[np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = np.concatenate(([False], chars != 0, [False]))
    breaks = np.zeros(size + 1, bool)
    breaks[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | breaks) & np.append(chars != 0, False))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | breaks))
    hashes = np.empty(len(starts), np.uint64)
    # Sums take eight bytes a character, so a long text is hashed in runs of words.
    cuts = np.unique(np.searchsorted(starts, np.arange(0, size + SLICE_BYTES, SLICE_BYTES)))
    for i, j in zip(cuts, cuts[1:]):
        base = starts[i]
        hashes[i:j] = run_hashes(chars[base:ends[j - 1]], starts[i:j] - base, ends[i:j] - base)
    return mix(hashes), np.searchsorted(starts, bounds)
