"""Quality rules from how well a text compresses.

Text that repeats itself compresses far better than prose, and random or encoded
text hardly at all.  Both are visible in zstandard ratios (bytes in / bytes out)
over the whole document and over fixed chunks of it, which also find a bad part
of an otherwise good document.  Short texts compress less than long ones, so each
length band has limits of its own, a little outside the spread of good prose.

Letters of two or three bytes repeat their first ones, which says nothing about the text.  So the
highest ratio is one of characters, not bytes, to compressed bytes, which is alike in all alphabets.

Hex digits compress about as well as prose, but only because they are few.  So longer
texts must also compress better than the frequencies of their bytes alone allow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T

LEVEL = 1
CHUNK_BYTES = 4096
#: A document fails when more than this share of its full chunks is outside the limits.
MAX_BAD_CHUNKS = 0.2
#: Bytes from which a band starts, the lowest ratio it accepts, and the highest one of characters.
BANDS = ((0, 0.6, 3.0), (256, 1.2, 3.0), (512, 1.35, 3.0), (1024, 1.5, 3.0), (2048, 1.7, 3.0), (8192, 1.8, 3.5), (65536, 1.8, 4.0))
#: From this size on, prose repeats enough to be told from encoded data by more than its ratio.
PATTERN_BYTES = 4096
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

SYMBOLS = T.byte_set(b"#*$%&|<>")
_CONTINUATION = T.byte_set(bytes(range(0x80, 0xC0)))
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
          "ratio double, n_chunks long, bad_chunks long, kept boolean")


def repeated_words(hashes: np.ndarray, words: T.Words, size: int = 3) -> np.ndarray:
    """Per row, the words that lie in a ``size``-word window that the row holds more than once."""
    at, joined = T.windows(hashes, words, size)
    joined = T.mix(joined ^ (np.searchsorted(words.first, at, "right").astype(np.uint64) << np.uint64(32)))
    ordered = np.sort(joined)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    covered = np.zeros(len(hashes), dtype=bool)
    if len(twice):
        found = at[twice[np.minimum(np.searchsorted(twice, joined), len(twice) - 1)] == joined]
        for k in range(size):
            covered[found + k] = True
    return T.sum_rows(covered, words.first)


def repeated_lines(text: str) -> int:
    """Lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def compression(data: np.ndarray, squeeze: zstandard.ZstdCompressor) -> tuple[float, bool, int, int]:
    """The whole text's ratio and whether it is within the limits, its number of full chunks and how many of them are not."""
    if not len(data):
        return 0.0, False, 0, 0
    whole = np.ascontiguousarray(data)
    ratio = len(whole) / len(squeeze.compress(whole))
    counts = [np.bincount(whole[k:k + CHUNK_BYTES], minlength=256) for k in range(0, len(whole), CHUNK_BYTES)]
    chunks = len(whole) // CHUNK_BYTES
    bad = sum(not _within(CHUNK_BYTES / len(squeeze.compress(whole[k * CHUNK_BYTES:(k + 1) * CHUNK_BYTES])), counts[k]) for k in range(chunks))
    return ratio, _within(ratio, np.sum(counts, axis=0)), chunks, bad


def _within(ratio: float, counts: np.ndarray) -> bool:
    """Whether a text with these counts of each byte may compress by this ratio."""
    size, characters, counts = int(counts.sum()), int(counts[~_CONTINUATION].sum()), counts[counts > 0]
    _, least, most = max(band for band in BANDS if band[0] <= size)
    bits = np.log2(size) - (counts * np.log2(counts)).sum() / size
    return bool(least <= ratio and ratio * characters / size <= most and (size < PATTERN_BYTES or ratio * bits > 8))


def _judge(texts: T.Texts, strings: list[str | None]) -> dict[str, np.ndarray]:
    words = T.find_words(texts, ~T.WHITE_SPACE)
    hashes = T.hash_words(texts, words)
    squeeze = zstandard.ZstdCompressor(level=LEVEL)
    bounds = texts.offsets
    found = [compression(texts.data[a:b], squeeze) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    ratio, fits, chunks, bad = (np.array(x) for x in zip(*found, strict=True))
    out = {"n_words": words.counts, "word_chars": T.sum_rows(words.inside & ~_CONTINUATION[texts.data], bounds),
           "n_symbols": texts.count(SYMBOLS), "n_dup_lines": np.array([repeated_lines(s or "") for s in strings]),
           "n_repeat_words": repeated_words(hashes, words)}
    failed = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"])
    return out | {"base_failed": failed, "ratio": ratio, "n_chunks": chunks, "bad_chunks": bad,
                  "kept": ~failed & fits & (bad <= MAX_BAD_CHUNKS * chunks)}


def judge_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its counts, compression ratio and whether it is kept.

    ``base_failed`` marks texts of under 50 words and texts more than half of whose
    words lie in repeated three-word windows.  A null or empty text has no words, so
    it fails.  Repeated rows are judged alike, each on its own; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text"):
            columns = _judge(texts, part.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, columns.values())], ["id", *columns])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(judged, f"id {kind}, {SCHEMA}").withColumnRenamed("id", id_column)
