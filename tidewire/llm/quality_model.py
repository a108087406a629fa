"""Text quality as labelled examples mark it, from statistics of the text.

Random Fourier features of the standardised statistics approximate a Gaussian kernel,
so that a linear fit on them is a kernel ridge regression.  The fit needs only sums over
rows (the normal equations), which every partition makes for itself.  An isotonic step
function, also fitted to sums, turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.compression import SYMBOLS, repeated_words
from tidewire.llm.staging import staged

FEATURES = 96
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
SCORE_BINS = 200
_CLASSES = (SYMBOLS, T.byte_set(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), T.byte_set(b"0123456789"), T.byte_set(b".,;:"), T.byte_set(b"!?"),
            T.byte_set(b"\n"), T.byte_set(b"=/@_\\+~^{}[]()"), T.byte_set(bytes(range(128, 256))))
N_STATISTICS = len(_CLASSES) + 6


def text_statistics(texts: T.Texts) -> np.ndarray:
    """A row of numbers for each text: shares of kinds of characters and words, and its length."""
    words = T.find_words(texts)
    hashes = T.hash_words(texts, words)
    n_bytes, n_words = np.maximum(texts.sizes, 1), np.maximum(words.counts, 1)
    distinct = np.unique(T.mix(hashes + words.rows.astype(np.uint64)) >> np.uint64(20) | words.rows.astype(np.uint64) << np.uint64(44))
    distinct = np.bincount((distinct >> np.uint64(44)).astype(np.int64), minlength=len(n_words))
    chunks = T.find_words(texts, ~T.WHITE_SPACE).counts
    columns = [np.sqrt(texts.count(kind) / n_bytes) for kind in _CLASSES]
    return np.stack([*columns, np.log1p(words.counts), T.sum_rows(words.inside, texts.offsets) / n_words, distinct / n_words,
                     repeated_words(hashes, words) / n_words, chunks / n_words, np.log1p(texts.sizes / np.maximum(chunks, 1))], axis=1)


class FourierFeatures:
    """cos(x w + b) with Gaussian w; inner products approximate exp(-|x - y|^2 / (2 width^2))."""

    def __init__(self, centre: np.ndarray, spread: np.ndarray):
        random = np.random.default_rng(0)
        self.centre, self.spread = centre, np.where(spread > 1e-9, spread, 1.0)
        self.directions = random.normal(size=(len(centre), FEATURES)) / KERNEL_WIDTH
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, statistics: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(statistics) - self.centre) / self.spread, -6, 6)
        return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases), np.ones(len(x))])


def _fit_ridge(rows: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Weights from the normal equations, summed within partitions and then across them."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if len(batch):
                z = features(batch["statistics"])
                total += z.T @ np.column_stack([z, batch["label"]])
        i, j = np.nonzero(total)
        yield pd.DataFrame({"i": i, "j": j, "value": total[i, j]})

    found = rows.mapInPandas(sums, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros((FEATURES + 1, FEATURES + 2))
    total[found["i"], found["j"]] = found["value"]
    return np.linalg.solve(total[:, :-1] + RIDGE * max(total[-1, -2], 1) * np.eye(FEATURES + 1), total[:, -1])


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing rates nearest to positives / counts: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for good, n in zip(positives, counts, strict=True):
        pools.append([good, n, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(width), good / max(n, 1e-9)) for good, n, width in pools])


def _bins(raw: np.ndarray) -> np.ndarray:
    return np.clip((raw + 0.5) / 2 * SCORE_BINS, 0, SCORE_BINS - 1).astype(np.int64)


def score_quality(docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``, the probability of label 1.

    ``labelled`` has the id and ``label`` (0 or 1) of documents to learn from; null labels are
    left out.  A null text is an empty one and is scored too.  Without labels all scores are 0.5.
    Repeated rows are scored alike; other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text"):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))], ["id", "statistics"])

    measured = staged(source.mapInArrow(measure, f"id {kind}, statistics array<double>"), "statistics")
    labels = labelled.select(F.col(id_column).alias("id"), F.col("label").cast("double").alias("label")).where("label IS NOT NULL")
    rows = staged(measured.join(labels, "id").select("statistics", "label"), "labelled")
    moments = rows.select(*[f(F.col("statistics")[k]) for f in (F.avg, F.stddev_pop) for k in range(N_STATISTICS)]).first()
    if moments[0] is None:
        return measured.select(F.col("id").alias(id_column), F.lit(0.5).alias("score"))
    features = FourierFeatures(np.array(moments[:N_STATISTICS]), np.array(moments[N_STATISTICS:]))
    weights = _fit_ridge(rows, features)

    def binned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"bin": _bins(features(batch["statistics"]) @ weights), "label": batch["label"]})

    found = rows.mapInPandas(binned, "bin int, label double").groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    rates = isotonic(found["good"].to_numpy(), found["n"].to_numpy())

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                raw = _bins(features(batch["statistics"]) @ weights)
                yield pd.DataFrame({"id": batch["id"], "score": np.interp(raw, found["bin"], rates)})

    return measured.mapInPandas(scored, f"id {kind}, score double").withColumnRenamed("id", id_column)
