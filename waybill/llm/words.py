"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space and the control characters tab to carriage
return. Texts arrive as Arrow batches and are cut into parts of bounded size; only a single
text larger than that makes a larger part, so memory follows the longest text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; its arrays then stay near the processor.
PART_BYTES = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]
#: Bytes of words: all but space and tab to carriage return.
PRINTED = np.ones(256, dtype=bool)
PRINTED[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words without punctuation: ASCII letters and digits, and all other characters.
LETTERS = np.array([i >= 0x80 or chr(i).isalnum() for i in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that each bit depends on all of them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """The batch's rows in order, in parts of about ``PART_BYTES`` of text."""
    texts = batch.column(column)
    if not batch.num_rows:
        return
    ends = np.cumsum(_lengths(texts))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + PART_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], dtype=kind)[texts.offset : texts.offset + len(texts) + 1]
    return np.diff(offsets.astype(np.int64))


@dataclass
class Words:
    """All words of a part: where they lie in ``data``, their text's row and their hash."""

    data: np.ndarray  # UTF-8 bytes of all texts side by side
    text_starts: np.ndarray  # of each text, and the end of the last
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray
    hashes: np.ndarray
    sums: np.ndarray

    def beginnings(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes if more follow, else of the whole word.

        A beginning is told apart from a word that consists of it.
        """
        cut = self.starts + length
        longer = self.ends > cut
        hashes = self.hashes.copy()
        hashes[longer] = ~_hashes(self.sums, self.starts[longer], cut[longer])
        return hashes

    @property
    def first(self) -> np.ndarray:
        """For each text the number of its first word, and the number of all words."""
        return np.searchsorted(self.row, np.arange(len(self.text_starts)))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and row of each run of ``size`` words within a text.

        A text with fewer words, but at least one, has one run of all its words.
        """
        count = len(self.hashes)
        row = np.concatenate([self.row, np.full(size, -1)])
        hashes = np.concatenate([self.hashes, np.zeros(size, dtype=np.uint64)])
        sums = np.zeros(count, dtype=np.uint64)
        for k in range(size):
            same = row[k : k + count] == self.row
            sums = sums * np.uint64(_BASE) + np.where(same, hashes[k : k + count], np.uint64(k))
        first = self.first
        place = np.arange(count) - first[self.row]
        left = first[self.row + 1] - np.arange(count)
        whole = (left >= size) | (place == 0)
        return mix(sums[whole]), self.row[whole]


def words_of(texts: pa.Array, in_word: np.ndarray = PRINTED, lower: bool = False) -> Words:
    """Find and hash the words of the texts; NULL is as an empty text.

    ``in_word`` tells which bytes belong to words. With ``lower``, ASCII capitals are folded.
    """
    texts = texts.fill_null("")
    lengths = _lengths(texts)
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    buffers, kind = texts.buffers(), np.int64 if pa.types.is_large_string(texts.type) else np.int32
    begin = int(np.frombuffer(buffers[1], dtype=kind)[texts.offset])
    data = (
        np.frombuffer(buffers[2], dtype=np.uint8)[begin : begin + bounds[-1]]
        if bounds[-1]
        else np.zeros(0, dtype=np.uint8)
    )
    data = _LOWER[data] if lower else data
    inside = in_word[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = bounds[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    opens[borders] = inside[borders]
    closes[borders - 1] = inside[borders - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(bounds, starts, side="right") - 1
    sums = _sums(data)
    return Words(data, bounds, starts, ends, row, _hashes(sums, starts, ends), sums)


def _hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * _POWERS[1][starts])


def _sums(data: np.ndarray) -> np.ndarray:
    """Running sums whose differences are polynomials in the bytes between."""
    if len(_POWERS[0]) <= len(data):
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(len(data), PART_BYTES) + 1, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[k] = np.cumprod(steps, dtype=np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[0][: len(data)], out=sums[1:])
    return sums


def counts_by_row(rows: np.ndarray, length: int, weights: np.ndarray | None = None) -> np.ndarray:
    """How many entries (or their sum of weights) each row has."""
    return np.bincount(rows, weights=weights, minlength=length).astype(np.int64)
