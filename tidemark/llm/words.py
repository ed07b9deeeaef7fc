"""Words, word hashes and word shingles of a column of texts, computed for a whole batch at once.

A batch is one array of bytes with the texts end to end, so all work is numpy over bytes or
words. Bytes over 0x7F belong to words in both word classes below, so UTF-8 sequences are
never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
# Runs of anything but ASCII white space, and runs of letters and digits.
SPACED = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
ALPHANUMERIC = (_BYTES > 127) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_LANES = 8
# Mask that keeps the first n bytes of eight, read as a little-endian number.
_FIRST_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finalizer of the splitmix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """The words of a batch: byte spans in ``data``, and where each text's words begin."""

    data: np.ndarray  # lower-cased bytes of all texts, and eight zero bytes
    offsets: np.ndarray  # text i is data[offsets[i]:offsets[i + 1]]
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # text i has the words first[i] to first[i + 1]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def heads(self, n: int | np.ndarray = 8, start: np.ndarray | None = None) -> np.ndarray:
        """The ``n`` bytes (8 at most) from each word's start as a number."""
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        return eight[self.starts if start is None else start] & _FIRST_BYTES[n]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        lengths = self.ends - self.starts
        out = mix(self.heads(np.minimum(lengths, 8)) + lengths.astype(np.uint64) * _GOLDEN)
        for lane in range(1, _LANES):
            at = np.flatnonzero(lengths > 8 * lane)
            if not len(at):
                break
            more = self.heads(np.minimum(lengths[at] - 8 * lane, 8), self.starts[at] + 8 * lane)
            out[at] = mix(out[at] * _GOLDEN + more)
        for i in np.flatnonzero(lengths > 8 * _LANES):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i] : self.ends[i]].tobytes())
        return out


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and the offsets between them; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]] if len(texts) else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, word_class: np.ndarray = SPACED, table: np.ndarray = LOWER) -> Words:
    """The words of each text: runs of bytes in ``word_class``, with ``table`` applied to them."""
    data, offsets = flat_bytes(texts)
    n = len(data)
    inside = word_class[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    # A word ends with its text.
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(inside & ~before)
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = table[data]
    return Words(padded, offsets, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, offsets))


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, text by text, and where each text's begin.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    counts = np.diff(first)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
    padded = np.concatenate((hashes, np.zeros(size, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(size):
        total += padded[k : k + len(hashes)] * factors[k]
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate(([0], np.cumsum(number)))
    # The position of each shingle's first word.
    at = np.arange(starts[-1]) + np.repeat(first[:-1] - starts[:-1], number)
    total = total[at]
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        words = hashes[first[text] : first[text + 1]]
        total[starts[text]] = (words * factors[: len(words)]).sum(dtype=np.uint64) + np.uint64(size - len(words))
    return mix(total), starts


def runs(sizes: np.ndarray, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of these ``sizes``, each of about ``max_bytes``."""
    run = np.cumsum(sizes) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(sizes)]
    return zip(cuts, cuts[1:])


def by_slices(compute, texts: pa.Array, max_bytes: int = 4 << 20) -> list:
    """``compute`` for runs of texts of about ``max_bytes`` each, so that its arrays stay small."""
    return [compute(texts.slice(a, b - a)) for a, b in runs(np.diff(flat_bytes(texts)[1]), max_bytes)]
