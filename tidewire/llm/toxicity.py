"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: a document is a bag of sentences and is toxic if any of them
is.  Sentence scores are logistic in the words they hold and in how words begin, which
also finds inflected and compound forms; the document's score is
their noisy-or, 1 - prod(1 - score), so training on documents teaches which sentences
offend.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.staging import bounded_sample, excerpt

#: The model is fitted to at most this many documents of either label, and to so many characters all over each.
SAMPLE_DOCUMENTS, SAMPLE_CHARS = 1500, 20_000
VOCABULARY = 500
MIN_DOCUMENTS = 5
#: Bytes of a word's beginning that are features besides the whole word.
PREFIXES = (4, 5, 6, 7)
STEPS, RATE, DECAY = 300, 0.2, 1e-4
OFFENDING = 0.5
_ENDS = T.byte_set(b".!?\n")


class ToxicWords(NamedTuple):
    """Known words, what each adds to its sentence's logit, and the logit of a sentence without any."""

    words: T.HashIndex
    weights: np.ndarray
    bias: float


def _sentences(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where sentences begin (and the end of the last), and each row's first sentence."""
    starts = np.union1d(np.flatnonzero(_ENDS[texts.data]) + 1, texts.offsets)
    return starts, np.searchsorted(starts, texts.offsets)


def _features(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the bytes where the words start."""
    words = T.find_words(texts)
    hashes, starts = [T.hash_words(texts, words)], [words.starts]
    for size in PREFIXES:
        longer, beginnings = T.hash_prefixes(texts, words, size)
        hashes.append(beginnings)
        starts.append(words.starts[longer])
    return np.concatenate(hashes), np.concatenate(starts)


def _log_not(logits: np.ndarray) -> np.ndarray:
    """log(1 - logistic(x))"""
    return -np.logaddexp(0, logits)


def _choose_words(rows: np.ndarray, hashes: np.ndarray, toxic: np.ndarray) -> T.HashIndex:
    """Words whose share of toxic documents is the farthest from that of all, in standard errors."""
    words, of = np.unique(hashes, return_inverse=True)
    of, rows = np.divmod(np.unique(of * len(toxic) + rows), len(toxic))
    documents = np.bincount(of)
    rate = toxic.mean()
    excess = (np.bincount(of, toxic[rows]) - rate * documents) / np.sqrt(documents * rate * (1 - rate))
    enough = np.flatnonzero(documents >= MIN_DOCUMENTS)
    return T.HashIndex(words[enough[np.argsort(-np.abs(excess[enough]), kind="stable")[:VOCABULARY]]])


def fit_toxic_words(texts: pa.Array, toxic: np.ndarray) -> ToxicWords | None:
    """Train sentence scores by gradient steps on the documents' noisy-or; None without both labels."""
    if not 0 < toxic.sum() < len(toxic):
        return None
    flat = T.flat_texts(texts)
    hashes, places = _features(flat)
    known = _choose_words(np.searchsorted(flat.offsets, places, "right") - 1, hashes, toxic)
    at, word = known.find(hashes)
    starts, first = _sentences(flat)
    sentence, place = np.unique(np.searchsorted(starts, places[at], "right") - 1, return_inverse=True)
    document = np.searchsorted(first, sentence, "right") - 1
    plain = np.maximum(np.diff(first), 1) - np.bincount(document, minlength=len(toxic))
    weights, bias = np.zeros(len(known.keys)), -5.0
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, STEPS + 1):
        logits = bias + np.bincount(place, weights[word], len(sentence))
        clean = np.exp(np.bincount(document, _log_not(logits), len(toxic)) + plain * _log_not(bias))
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        score = 1 / (1 + np.exp(-logits))
        slopes = pull[document] * score
        gradient = np.append(np.bincount(word, slopes[place], len(weights)), slopes.sum() + (pull * plain).sum() / (1 + np.exp(-bias))) / len(toxic)
        gradient[:-1] += DECAY * weights
        moments[0] += 0.1 * (gradient - moments[0])
        moments[1] += 0.01 * (gradient ** 2 - moments[1])
        move = RATE * moments[0] / (1 - 0.9 ** step) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicWords(known, weights, float(bias))


def _score(texts: T.Texts, model: ToxicWords) -> tuple[np.ndarray, list[list[str]]]:
    """Each row's noisy-or, and its sentences with a score of OFFENDING or more."""
    hashes, places = _features(texts)
    at, word = model.words.find(hashes)
    starts, first = _sentences(texts)
    logits = model.bias + np.bincount(np.searchsorted(starts, places[at], "right") - 1, model.weights[word], len(starts))
    scores = 1 - np.exp(T.sum_rows(_log_not(logits), first))
    offending: list[list[str]] = [[] for _ in scores]
    for k in np.flatnonzero(logits[:-1] >= np.log(OFFENDING / (1 - OFFENDING))).tolist():
        row = int(np.searchsorted(first, k, "right")) - 1
        offending[row].append(texts.data[starts[k]:starts[k + 1]].tobytes().decode().strip())
    return scores, offending


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and the ``offending`` sentences in order.

    ``labelled`` has the id and ``toxic`` (0 or 1) of documents to learn from; rows with a null are
    left out, and a bounded sample of either label is used.  Without both labels all scores are 0.5.
    A null or empty text scores like a harmless sentence.  Repeated rows score alike; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    labels = labelled.select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    sample = (source.join(F.broadcast(bounded_sample(labels, SAMPLE_DOCUMENTS, "toxic")), "id").where("text IS NOT NULL")
              .select("id", "toxic", excerpt(F.col("text"), SAMPLE_CHARS).alias("text")).dropDuplicates(["id"]).orderBy("id").toArrow().combine_chunks())
    model = fit_toxic_words(sample["text"].combine_chunks(), sample["toxic"].to_numpy()) if sample.num_rows else None

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text"):
            scores, offending = _score(texts, model) if model else (np.full(part.num_rows, 0.5), [[]] * part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores), pa.array(offending, pa.list_(pa.string()))], ["id", "score", "offending"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(scored, f"id {kind}, score double, offending array<string>").withColumnRenamed("id", id_column)
