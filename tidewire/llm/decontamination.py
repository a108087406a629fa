"""Benchmark passages inside documents, by SimHash fingerprints of item-sized windows.

Every window of a document as long as an item (in words) gets a 64-bit SimHash of its
five-word shingles.  A multi-index over 8-bit blocks finds all items whose fingerprints
differ in at most 20 bits: of eight blocks, one then differs in at most two bits.  Those
are compared exactly, by the weighted Jaccard similarity of shingle multisets.
Windows that share no shingle with an item have similarity 0, so they are not made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: At a similarity of 0.8 fingerprints differ in 9.7 bits on average (standard deviation 2.9).
RADIUS, BLOCKS = 20, 8
#: Items compared in one pass over the documents; a larger benchmark takes several passes.
PASS_ITEMS = 4096
_BITS = np.arange(64, dtype=np.uint64)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """A row of 64 times +1 or -1 for each shingle."""
    return ((shingles[:, None] >> _BITS & np.uint64(1)).astype(np.int32) << 1) - 1


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two multisets."""
    (a, n), (b, m) = np.unique(left, return_counts=True), np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = int(np.minimum(n[i], m[j]).sum())
    return shared / max(len(left) + len(right) - shared, 1)


class ItemIndex:
    """Items by shingle, and by blocks of their fingerprints."""

    def __init__(self, ids: list, shingles: list[np.ndarray]):
        self.ids, self.shingles = ids, shingles
        self.sizes = np.array([len(s) for s in shingles])
        self.known = T.HashIndex(np.concatenate(shingles))
        holders: list[list[int]] = [[] for _ in self.known.keys]
        for item, own in enumerate(shingles):
            for place in np.searchsorted(self.known.keys, np.unique(own)):
                holders[place].append(item)
        self.holders = [np.array(h) for h in holders]
        self.prints = np.array([_fingerprint(_signs(s).sum(axis=0)[None])[0] for s in shingles])
        differ = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ self.prints.view(np.uint8).reshape(-1, 8).T[:, None, :])
        self.near = differ <= RADIUS // BLOCKS

    def within_radius(self, prints: np.ndarray) -> np.ndarray:
        """For each fingerprint (rows), which items (columns) differ in at most RADIUS bits."""
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        candidate = np.zeros((len(prints), len(self.ids)), dtype=bool)
        for k in range(BLOCKS):
            candidate |= self.near[k][blocks[:, k]]
        row, item = np.nonzero(candidate)
        candidate[row, item] = np.bitwise_count(prints[row] ^ self.prints[item]) <= RADIUS
        return candidate

    def search(self, shingles: np.ndarray, hits: np.ndarray, places: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Items in a document (its shingles in order, those it shares with items): number, similarity, first word."""
        sums = np.zeros((len(shingles) + 1, 64), dtype=np.int32)
        np.cumsum(_signs(shingles), axis=0, out=sums[1:])
        items = np.unique(np.concatenate([self.holders[p] for p in np.unique(places)]))
        best: dict[int, tuple[float, int]] = {}
        for size in np.unique(self.sizes[items]).tolist():
            own = items[self.sizes[items] == size]
            touching = hits[np.isin(places, np.searchsorted(self.known.keys, np.concatenate([self.shingles[i] for i in own])))]
            starts = np.unique(touching[:, None] - np.arange(size))
            starts = np.unique(np.clip(starts, 0, max(len(shingles) - size, 0)))
            ends = np.minimum(starts + size, len(shingles))
            window, item = np.nonzero(self.within_radius(_fingerprint(sums[ends] - sums[starts]))[:, own])
            for w, i in zip(window.tolist(), own[item].tolist(), strict=True):
                found = similarity(shingles[starts[w]:ends[w]], self.shingles[i])
                if found >= SIMILARITY and found > best.get(i, (0.0, 0))[0]:
                    best[i] = found, int(starts[w])
        return ((item, *found) for item, found in best.items())


def _indexes(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[ItemIndex]:
    ids, shingles = [], []
    for row in benchmark.select(id_column, F.lower(F.col(text_column).cast("string"))).distinct().toLocalIterator():
        texts = T.flat_texts(pa.array([row[1]], pa.string()))
        words = T.find_words(texts)
        if len(words.starts) >= SHINGLE_WORDS:
            ids.append(row[0])
            shingles.append(T.windows(T.hash_words(texts, words), words, SHINGLE_WORDS)[1])
        if len(ids) == PASS_ITEMS:
            yield ItemIndex(ids, shingles)
            ids, shingles = [], []
    if ids:
        yield ItemIndex(ids, shingles)


def _found(texts: T.Texts, index: ItemIndex) -> list[tuple]:
    """Row, item, similarity and first word of every copy of an item in the texts."""
    words = T.find_words(texts)
    at, shingles = T.windows(T.hash_words(texts, words), words, SHINGLE_WORDS)
    hits, places = index.known.find(shingles)
    bounds = np.searchsorted(at, words.first)
    rows = np.searchsorted(bounds, hits, "right") - 1
    found = []
    for row in np.unique(rows).tolist():
        low, high, here = bounds[row], bounds[row + 1], rows == row
        found += [(row, index.ids[i], s, start) for i, s, start in index.search(shingles[low:high], hits[here] - low, places[here])]
    return found


def _search_all(source: DataFrame, index: ItemIndex, schema: str) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text"):
            if found := _found(texts, index):
                row, *columns = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *(pa.array(c) for c in columns)],
                                                 ["id", "item", "similarity", "first_word"])

    return source.mapInArrow(search, schema)


def documents_without_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ids of the documents in which ``benchmark_passages`` finds nothing, null and repeated ones included."""
    left = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    for index in _indexes(benchmark, item_id_column, item_text_column):

        def clean(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for part, texts in T.row_blocks(batches, "text"):
                yield part.filter(pa.array(~np.isin(np.arange(part.num_rows), [row for row, *_ in _found(texts, index)])))

        left = left.mapInArrow(clean, left.schema)
    return left.select(F.col("id").alias(id_column))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and benchmark item that it holds a copy of.

    ``similarity`` is that of the best window, which begins at word ``first_word``.  Words
    are runs of letters and digits in lower case.  Null texts hold nothing, items of fewer
    than five words are not looked for, and a document shorter than an item is one window.
    Repeated documents have repeated rows; repeated items count once.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    kinds = source.schema["id"].dataType.simpleString(), benchmark.schema[item_id_column].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, similarity double, first_word long"
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark, item_id_column, item_text_column):
        found = found.union(_search_all(source, index, schema))
    return found.withColumnsRenamed({"id": id_column, "item": item_id_column})
