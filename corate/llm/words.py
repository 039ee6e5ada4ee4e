"""Words of whole text columns as 64-bit hashes, computed on UTF-8 bytes with numpy.

A word is a run of characters other than space and the control characters 0x09 to 0x0D; A-Z count as a-z. All of
these are single bytes in UTF-8, so words can be cut and hashed on the bytes of a whole Arrow column at once, without
a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at a time: the hashes need about forty bytes of memory per byte of text.
SLICE_BYTES = 2 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values over the whole word (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit values that look random."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _MULTIPLIER + np.uint64(seed)) | np.uint64(1)


def _byte_values() -> np.ndarray:
    values = constants(256, 1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
    return values


_BYTE_VALUES = _byte_values()


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of ``batch`` whose texts take up to ``max_bytes`` each; a longer text is alone in its slice."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts joined, and where each text begins (with the end as last entry). Null is empty."""
    if not len(text):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    text = pc.fill_null(text, "").cast(pa.large_string())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    data = text.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return raw, offsets - offsets[0]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions of the first byte of every word."""
    word = _BYTE_VALUES[raw] != 0
    first = word.copy()
    first[1:] &= ~word[:-1]
    heads = offsets[:-1][offsets[:-1] < len(raw)]
    first[heads] = word[heads]
    return np.flatnonzero(first)


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and for each text the index of its first word (with the end as last entry)."""
    return hash_words(*utf8(text))


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of texts given as joined bytes and their bounds."""
    starts = word_bounds(raw, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(starts, append=len(raw))
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(lengths.max(), _MULTIPLIER))
    values = _BYTE_VALUES[raw[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``width`` words within a text, in order, and where each text's runs begin.

    A text of fewer words has one run, all of its words; a text without words has none.
    """
    counts = np.diff(first)
    left = np.repeat(first[1:], counts) - np.arange(len(words))
    runs = np.zeros(len(words), np.uint64)
    for i, factor in enumerate(constants(width, 2)[: len(words)]):
        part = words[i:] * factor
        part[left[: len(part)] <= i] = 0
        runs[: len(part)] += part
    whole = left >= width
    whole[first[:-1][counts > 0]] = True
    return mix(runs[whole]), np.concatenate([[0], np.cumsum(np.where(counts, np.maximum(counts - width + 1, 1), 0))])
