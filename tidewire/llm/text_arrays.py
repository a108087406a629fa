"""Text columns as flat numpy arrays: words, their 64-bit hashes and shingles, without per-word Python.

A column of texts becomes one byte array with row offsets.  Words are spans of
it, found for all rows at once; a word's hash depends on its bytes alone, so
equal words have equal hashes in every task and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_POWER_SPAN = 1 << 16


def mix(values: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit permutation of each value (the splitmix64 finaliser)."""
    z = values + _GOLDEN
    z ^= z >> np.uint64(30)
    z *= np.uint64(0xBF58476D1CE4E5B9)
    z ^= z >> np.uint64(27)
    z *= np.uint64(0x94D049BB133111EB)
    z ^= z >> np.uint64(31)
    return z


_BYTE_VALUES = mix(np.arange(256, dtype=np.uint64))
_POWERS = np.multiply.accumulate(np.full(_POWER_SPAN, 0x5851F42D4C957F2D, dtype=np.uint64))


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[np.frombuffer(members, dtype=np.uint8)] = True
    return table


WHITE_SPACE = byte_set(b" \t\n\v\f\r")
#: Letters and digits of ASCII, and every byte of other characters.
WORD_BYTES = byte_set(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789" + bytes(range(128, 256)))


class Texts(NamedTuple):
    """Row i's UTF-8 bytes are ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def count(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of each row are in a byte set."""
        return sum_rows(table[self.data], self.offsets)


class Words(NamedTuple):
    """All rows' words in order; row i has words ``first[i]`` up to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    inside: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def sum_rows(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of the values between consecutive offsets."""
    sums = np.zeros(len(values) + 1, dtype=np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def flat_texts(column: pa.Array) -> Texts:
    """The column's bytes and offsets; a null row is an empty one."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64))
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, dtype=np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0])


def row_blocks(batches: Iterator[pa.RecordBatch], text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows of about ``block_bytes`` of text, so that working arrays stay small.

    A longer row is a block of its own, whole.
    """
    for batch in batches:
        at = batch.schema.get_field_index(text)
        ends, first = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(at)), 0), dtype=np.int64)), 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
            part = batch.slice(first, last - first)
            yield part, flat_texts(part.column(at))
            first = last


def find_words(texts: Texts, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Maximal runs of the given bytes; no word crosses a row's end."""
    inside = word_bytes[texts.data]
    edge = np.ones(len(inside) + 1, dtype=bool)
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[texts.offsets] = True
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets), inside)


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    return _hash_bytes(texts.data[words.inside], words.ends - words.starts)


def hash_prefixes(texts: Texts, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Words longer than ``size`` bytes, and hashes of their first ``size`` bytes."""
    longer = np.flatnonzero(words.ends - words.starts > size)
    data = texts.data[words.starts[longer][:, None] + np.arange(size)]
    return longer, _hash_bytes(data.ravel(), np.full(len(longer), size)) ^ _GOLDEN


def _hash_bytes(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hashes of consecutive spans of the given sizes, which are over 0."""
    if not len(sizes):
        return np.zeros(0, dtype=np.uint64)
    first = np.cumsum(sizes) - sizes
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(first, sizes)
    place &= _POWER_SPAN - 1
    values = _BYTE_VALUES[data]
    values *= _POWERS[place]
    return mix(np.add.reduceat(values, first) + sizes.astype(np.uint64))


def windows(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words of all ``size``-word windows that lie within a row, and the windows' hashes."""
    rest = np.repeat(words.first[1:], words.counts) - np.arange(len(hashes))
    at = np.flatnonzero(rest >= size)
    return at, join_hashes(hashes, at, size)


def join_hashes(hashes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hashes of the ``size`` words from each position on."""
    joined = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        joined *= np.uint64(0xD1342543DE82EF95)
        joined += hashes[at + k]
    return mix(joined)


def shingles(hashes: np.ndarray, words: Words, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of all word shingles; a row of fewer words has one shingle of all its words."""
    at, joined = windows(hashes, words, size)
    row = np.searchsorted(words.first, at, "right") - 1
    short = np.flatnonzero((words.counts > 0) & (words.counts < size))
    if not len(short):
        return row, joined
    alone = np.array([join_hashes(hashes, words.first[[i]], int(words.counts[i]))[0] for i in short], dtype=np.uint64)
    row, joined = np.concatenate([row, short]), np.concatenate([joined, alone])
    order = np.argsort(row, kind="stable")
    return row[order], joined[order]


class HashIndex:
    """Finds which of many hashes are among a few known ones; a bit table answers most lookups."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.unique(keys)
        self._maybe = np.zeros(1 << 20, dtype=bool)
        self._maybe[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the known ones, and their places in ``keys``."""
        at = np.flatnonzero(self._maybe[hashes >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.keys, hashes[at]), max(len(self.keys) - 1, 0))
        known = self.keys[place] == hashes[at] if len(at) else np.zeros(0, dtype=bool)
        return at[known], place[known]
