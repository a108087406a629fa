"""Documents scored by a masked language model: how well their own context predicts every word.

A word is predicted from the two words on either side of it, as if it were masked; the
sum of these conditional log-probabilities is the document's pseudo-log-likelihood.

Words are counted over the whole corpus by their full hashes, in a table that grows with it,
and ordered by frequency into classes that are about equally common; a corpus of more distinct
words has more classes.  The network predicts a word's class, first the group of classes and then
the class within it, and the counts say how likely the word is within its class.  Every partition
trains the same initial network on all its text; the mean of their weights is the model.

To meet their counts, texts are cut into blocks, one row each: only a block's distinct words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.staging import staged

HIDDEN = 24
OFFSETS = (-2, -1, 1, 2)
#: Words of a step are at least so many, and a block is learned in so many steps or fewer.
BATCH_WORDS, BLOCK_STEPS, RATE = 4096, 64, 0.2
SCORED_WORDS = 1 << 16
#: Text whose distinct words are looked up together.
BLOCK_BYTES = 1 << 23
#: Weights that are added up as one row, and groups of partitions that are added up first.
SLICE, SALTS = 4096, 64


class WordClasses(NamedTuple):
    """Word counts over all texts: a table of ``hash``, ``n`` and ``span``, and what each class holds.

    ``spans`` are equal parts of the corpus in order of frequency; those in which a word lies are the classes.
    """

    words: DataFrame
    spans: np.ndarray
    totals: np.ndarray

    @property
    def side(self) -> int:
        """Groups of classes, and classes in a group."""
        return max(1, int(np.ceil(np.sqrt(len(self.spans)))))


def _contexts(classes: np.ndarray, first: np.ndarray, outside: int) -> np.ndarray:
    """The classes around each word, one row per offset; beyond a text's ends stands the class ``outside``."""
    reach = max(OFFSETS)
    places = np.arange(len(classes)) + reach * (np.repeat(np.arange(len(first) - 1), np.diff(first)) + 1)
    padded = np.full(len(classes) + reach * len(first), outside, dtype=np.uint32)
    padded[places] = classes
    return np.stack([padded[places + k] for k in OFFSETS])


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal values together, and where each run of them starts."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    return order, np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def _softmax(logits: np.ndarray) -> np.ndarray:
    np.clip(logits, -60, 60, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ np.ones(logits.shape[1], dtype=np.float32))[:, None]
    return logits


class WindowNetwork:
    """One hidden layer over the classes around a word, and a softmax over groups and one within each group.

    Without weights it starts from the classes' frequencies alone.
    """

    def __init__(self, totals: np.ndarray, side: int, weights: np.ndarray | None = None):
        self.side, self.outside = side, side * side
        shapes = ((len(OFFSETS), self.outside + 1, HIDDEN), (HIDDEN, side), (side,), (side, HIDDEN, side), (side, side))
        sizes = np.cumsum([int(np.prod(shape)) for shape in shapes])
        if weights is None:
            common = np.full(self.outside, 1e-6)
            common[:len(totals)] += totals / max(totals.sum(), 1)
            common = common.reshape(side, side)
            weights = np.zeros(sizes[-1])
            weights[:sizes[0]] = np.random.default_rng(0).normal(0, 0.3, sizes[0])
            weights[sizes[1]:sizes[2]] = np.log(common.sum(axis=1))
            weights[sizes[3]:] = np.log(common / common.sum(axis=1, keepdims=True)).ravel()
        self.weights = np.array(weights, dtype=np.float32)
        self.parts = [part.reshape(shape) for part, shape in zip(np.split(self.weights, sizes[:-1]), shapes, strict=True)]
        self.squares = [np.full(shape, 1e-6, dtype=np.float32) for shape in shapes]

    def _hidden(self, contexts: np.ndarray) -> np.ndarray:
        tables = self.parts[0]
        hidden = tables[0][contexts[0]]
        for table, classes in zip(tables[1:], contexts[1:], strict=True):
            hidden += table[classes]
        return np.tanh(hidden, out=hidden)

    def log_probabilities(self, contexts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of the words' own classes, given those around them."""
        _, output, bias, inner_output, inner_bias = self.parts
        hidden, (groups, members) = self._hidden(contexts), np.divmod(classes, self.side)
        found = _softmax(hidden @ output + bias)[np.arange(len(classes)), groups]
        order, starts = _runs(groups)
        for at in np.split(order, starts[1:]):
            group = groups[at[0]]
            found[at] *= _softmax(hidden[at] @ inner_output[group] + inner_bias[group])[np.arange(len(at)), members[at]]
        return np.log(np.maximum(found, 1e-37))

    def _step(self, part: int, at: object, gradient: np.ndarray) -> None:
        """Move some of a part's weights down their gradient, each at its own pace."""
        squares = self.squares[part][at] + gradient ** 2
        self.squares[part][at] = squares
        self.parts[part][at] -= RATE * gradient / np.sqrt(squares)

    def learn(self, contexts: np.ndarray, classes: np.ndarray) -> None:
        """One step down the cross-entropy."""
        _, output, bias, inner_output, inner_bias = self.parts
        hidden, (groups, members) = self._hidden(contexts), np.divmod(classes, self.side)
        slopes = _softmax(hidden @ output + bias)
        slopes[np.arange(len(classes)), groups] -= 1
        slopes /= len(classes)
        inner = slopes @ output.T
        self._step(1, ..., hidden.T @ slopes)
        self._step(2, ..., slopes.sum(axis=0))
        order, starts = _runs(groups)
        for at in np.split(order, starts[1:]):
            group, own = groups[at[0]], hidden[at]
            slopes = _softmax(own @ inner_output[group] + inner_bias[group])
            slopes[np.arange(len(at)), members[at]] -= 1
            slopes /= len(classes)
            inner[at] += slopes @ inner_output[group].T
            self._step(3, group, own.T @ slopes)
            self._step(4, group, slopes.sum(axis=0))
        inner *= 1 - hidden ** 2
        for offset, around in enumerate(contexts):
            order, starts = _runs(around)
            self._step(0, (offset, around[order[starts]]), np.add.reduceat(inner[order], starts, axis=0))


def _packed(values: np.ndarray) -> bytes:
    """Numbers of four bytes, compressed with all first bytes together, then all second ones and so on."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T))


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _row(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([value]) if not isinstance(value, pa.Array) else value for value in columns.values()], list(columns))


def _whole(values: pa.Array | np.ndarray) -> pa.Array:
    """All values as the one list of one row."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))


def _blocks(source: DataFrame) -> DataFrame:
    """One row per block: its documents, where each one's words start, the words as places in its distinct words, and these with their counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for part, texts in T.row_blocks(batches, "text", BLOCK_BYTES):
            words = T.find_words(texts)
            hashes, places, counts = np.unique(T.hash_words(texts, words), return_inverse=True, return_counts=True)
            yield _row(block=block, ids=_whole(part.column(0)), first=_whole(words.first), words=_packed(places),
                       hashes=_whole(hashes.view(np.int64)), counts=_whole(counts))
            block += 1

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"block long, ids array<{kind}>, first array<long>, words binary, hashes array<long>, counts array<long>")


def count_words(blocks: DataFrame) -> WordClasses:
    """Counts of all distinct words, and about four classes for the square root of their number.

    Only the number of words for each count comes to the driver.  Words that are equally common
    are spread over their part of the corpus by their hashes.
    """
    pairs = blocks.select(F.explode(F.arrays_zip("hashes", "counts")).alias("w")).select("w.hashes", "w.counts")
    words = staged(pairs.groupBy(F.col("hashes").alias("hash")).agg(F.sum("counts").alias("n")), "words")
    levels = words.groupBy("n").agg(F.count("*").alias("alike")).toPandas().sort_values("n", ascending=False)
    if not len(levels):
        return WordClasses(words.withColumn("span", F.lit(0)), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))
    mass, distinct = levels["n"] * levels["alike"], int(levels["alike"].sum())
    levels["before"] = mass.cumsum() - mass
    share = min(distinct, 4 * int(np.ceil(np.sqrt(distinct)))) / int(mass.sum())
    place = F.col("before") + F.col("n") * F.pmod("hash", "alike")
    words = words.join(F.broadcast(words.sparkSession.createDataFrame(levels)), "n").select("hash", "n", F.floor(place * share).cast("int").alias("span"))
    spans = words.groupBy("span").agg(F.sum("n").alias("n")).toPandas().sort_values("span")
    return WordClasses(words, spans["span"].to_numpy(), spans["n"].to_numpy())


def _classified(blocks: DataFrame, vocabulary: WordClasses) -> DataFrame:
    """Per document the classes of its words, and the sum of the words' log-probabilities within them."""
    spans, totals = vocabulary.spans, vocabulary.totals

    def look_up(docs: pa.Table, found: pa.Table) -> pa.Table:
        at = found["place"].to_numpy()
        own = np.searchsorted(spans, found["span"].to_numpy())
        classes, within = np.zeros(len(at), dtype=np.uint32), np.zeros(len(at))
        classes[at], within[at] = own, np.log(found["n"].to_numpy() / totals[own])
        words = _unpacked(docs["words"][0].as_py())
        sums = T.sum_rows(within[words], docs["first"].combine_chunks().flatten().to_numpy())
        return pa.table({"ids": docs["ids"], "first": docs["first"], "classes": [_packed(classes[words])], "within": _whole(sums)})

    entries = blocks.select("block", F.posexplode("hashes").alias("place", "hash")).join(vocabulary.words, "hash").select("block", "place", "span", "n")
    kind = blocks.schema["ids"].dataType.simpleString()
    return (blocks.select(F.col("block").alias("of"), "ids", "first", "words").groupBy("of").cogroup(entries.groupBy("block"))
            .applyInArrow(look_up, f"ids {kind}, first array<long>, classes binary, within array<double>"))


def _added(parts: DataFrame, *keys: str) -> DataFrame:
    """Slices of weights, and how many words they stand for, added up for each key."""

    def add(rows: pa.Table) -> pa.Table:
        weights = np.sum([np.asarray(values.values) for values in rows["weights"]], axis=0)
        return pa.table({"slice": rows["slice"][:1], "salt": rows["salt"][:1], "weights": _whole(weights), "n": [sum(rows["n"].to_pylist())]})

    return parts.groupBy(*keys).applyInArrow(add, parts.schema)


def train_network(source: DataFrame, totals: np.ndarray, side: int) -> WindowNetwork:
    """The mean of the partitions' networks, each counted by its words."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, seen = WindowNetwork(totals, side), 0
        for first, packed in _rows(batches, "first", "classes"):
            classes = _unpacked(packed)
            contexts, order = _contexts(classes, np.array(first), network.outside), np.random.default_rng(len(classes)).permutation(len(classes))
            size = max(BATCH_WORDS, len(order) // BLOCK_STEPS)
            for low in range(0, len(order), size):
                batch = order[low:low + size]
                network.learn(contexts[:, batch], classes[batch])
            seen += len(classes)
        if seen:
            salt = TaskContext.get().partitionId() % SALTS
            for k, low in enumerate(range(0, len(network.weights), SLICE)):
                yield _row(slice=pa.array([k], pa.int32()), salt=pa.array([salt], pa.int32()), n=seen,
                           weights=_whole(network.weights[low:low + SLICE].astype(np.float64) * seen))

    # Added up in two steps, so that no task gets a slice from every partition.
    trained = source.select("first", "classes").mapInArrow(train, "slice int, salt int, n long, weights array<double>").select("slice", "salt", "weights", "n")
    mean = _added(_added(trained, "slice", "salt"), "slice").orderBy("slice").collect()
    return WindowNetwork(totals, side, np.concatenate([np.array(row.weights) / row.n for row in mean]) if mean else None)


def _rows(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """The values of some columns, row by row."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield tuple(batch.column(name)[k].as_py() for name in columns)


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``n_words``, the sum ``log_likelihood`` over them and its mean.

    Null texts and texts without words have no words, a sum of 0 and a null mean.
    Repeated rows count in the corpus as often as they occur and score alike.
    """
    source = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    blocks = staged(_blocks(source), "blocks")
    vocabulary = count_words(blocks)
    classified = staged(_classified(blocks, vocabulary), "classes")
    network = train_network(classified, vocabulary.totals, vocabulary.side)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (first, packed, within) in enumerate(_rows([batch], "first", "classes", "within")):
                classes, first = _unpacked(packed), np.array(first)
                contexts, found = _contexts(classes, first, network.outside), np.zeros(len(classes))
                for low in range(0, len(classes), SCORED_WORDS):
                    at = slice(low, low + SCORED_WORDS)
                    found[at] = network.log_probabilities(contexts[:, at], classes[at])
                yield pa.RecordBatch.from_arrays([batch.column(0)[k].values, pa.array(np.diff(first)), pa.array(T.sum_rows(found, first) + within)],
                                                 ["id", "n_words", "log_likelihood"])

    kind = source.schema["id"].dataType.simpleString()
    return (classified.mapInArrow(score, f"id {kind}, n_words long, log_likelihood double")
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
            .withColumnRenamed("id", id_column))
