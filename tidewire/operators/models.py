"""Model stages: embedding and generation as injected callables run in Python workers.

Spark does the batching, distribution and retries; the model is any object
with ``embed(texts) -> list[vector]`` or ``generate(messages, **options) -> str``.
Requests are sent in batches of at most ``batch_size`` rows, a failing request
is retried, and a request that keeps failing yields null outputs with the
error text instead of failing the job.

The defaults are deterministic and offline, so jobs and tests run anywhere:
``HashingEmbedder`` (signed feature hashing of word tokens into a unit
vector) and ``ExtractiveGenerator`` (answers with the context sentence that
best overlaps the question).
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EMBEDDING_DIM = 1536
EMBED_BATCH = 24
_TOKEN = re.compile(r"[^\W_]+")


class HashingEmbedder:
    """Deterministic offline embedder: equal texts always give equal vectors.

    Word tokens are hashed with pandas' fixed-key array hash into signed
    buckets, all texts of a request at once (no per-token Python loop), and
    each vector is scaled to unit length; a text without word tokens is hashed
    whole.
    """

    def __init__(self, dim: int = EMBEDDING_DIM, seed: int = 17):
        self.dim = dim
        self.key = f"{seed:016d}"[:16]

    def _hash(self, values: np.ndarray) -> np.ndarray:
        return pd.util.hash_array(values.astype(object), hash_key=self.key, categorize=False)

    def embed(self, texts: list[str]) -> list[np.ndarray]:
        n = len(texts)
        if n == 0:
            return []
        tokens = pd.Series(texts, dtype=object).str.lower().str.findall(_TOKEN)
        whole = np.array(texts, dtype=object)
        tokens = [t if t else [whole[i]] for i, t in enumerate(tokens)]
        counts = np.fromiter((len(t) for t in tokens), dtype=np.int64, count=n)
        flat = np.fromiter((tok for t in tokens for tok in t), dtype=object, count=int(counts.sum()))
        h = self._hash(flat)
        rows = np.repeat(np.arange(n), counts)
        signs = np.where((h >> np.uint64(63)) & np.uint64(1), 1.0, -1.0)
        mat = np.zeros((n, self.dim), dtype=np.float64)
        np.add.at(mat, (rows, (h % np.uint64(self.dim)).astype(np.int64)), signs)
        norms = np.linalg.norm(mat, axis=1)
        empty = norms == 0
        if empty.any():
            mat[empty, (self._hash(whole[empty]) % np.uint64(self.dim)).astype(np.int64)] = 1.0
            norms[empty] = 1.0
        return list((mat / norms[:, None]).astype(np.float32))


class ExtractiveGenerator:
    """Offline stand-in for a chat model: replies with the best-matching context sentence."""

    def generate(self, messages: list[dict], temperature: float = 0.0, top_p: float = 0.95,
                 max_tokens: int = 1000) -> str:
        user = next((m["content"] for m in messages if m["role"] == "user"), "")
        question, _, context = user.partition("\n\nContext:\n")
        words = set(_TOKEN.findall(question.lower()))
        sentences = [s.strip() for s in re.split(r"(?<=[.!?])\s+|\n+", context) if s.strip()]
        if not sentences:
            return "No context was retrieved for this question."
        best = max(sentences, key=lambda s: (len(words & set(_TOKEN.findall(s.lower()))), -sentences.index(s)))
        return " ".join(best.split()[:max_tokens])


def _call_with_retry(fn, attempts: int):
    error = None
    for _ in range(max(1, attempts)):
        try:
            return fn(), None
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return None, error


def embed_column(df: DataFrame, text_col: str, embedder=None, batch_size: int = EMBED_BATCH,
                 attempts: int = 3, vector_col: str = "vector", error_col: str = "error") -> DataFrame:
    """Add a vector per row, calling the model on at most ``batch_size`` texts at a time."""
    model = embedder or HashingEmbedder()
    schema = T.StructType(df.schema.fields + [
        T.StructField(vector_col, T.ArrayType(T.FloatType())), T.StructField(error_col, T.StringType())])

    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A request's rows are passed on before the next one, so that a task never holds more vectors than these.
            for start in range(0, batch.num_rows, batch_size):
                part = batch.slice(start, batch_size)
                texts = part.column(at).to_pylist()
                vectors, errors = [None] * len(texts), [None] * len(texts)
                idx = [i for i, text in enumerate(texts) if text is not None]
                got, err = _call_with_retry(lambda: model.embed([texts[i] for i in idx]), attempts) if idx else ([], None)
                for j, i in enumerate(idx):
                    if got is None:
                        errors[i] = err
                    else:
                        vectors[i] = np.asarray(got[j], dtype=np.float32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(vectors, pa.list_(pa.float32())), pa.array(errors, pa.string())], schema.names)

    return df.mapInArrow(run, schema)


def embed_distinct(df: DataFrame, text_col: str, embedder=None, batch_size: int = EMBED_BATCH,
                   attempts: int = 3) -> DataFrame:
    """Embed each distinct text once and join the vectors back (repeated chunks cost one call)."""
    keyed = df.withColumn("_text_key", F.sha2(F.col(text_col), 256))
    texts = keyed.select("_text_key", F.col(text_col).alias("_text")).dropDuplicates(["_text_key"])
    vectors = embed_column(texts, "_text", embedder, batch_size, attempts).drop("_text")
    return keyed.join(vectors, "_text_key", "left").drop("_text_key")


def generate_column(df: DataFrame, messages_col: str, generator=None, temperature: float = 0.0,
                    top_p: float = 0.95, max_tokens: int = 1000, attempts: int = 2) -> DataFrame:
    """One reply per row; a failing call gives a null answer and the error text."""
    model = generator or ExtractiveGenerator()
    schema = T.StructType(df.schema.fields + [
        T.StructField("answer", T.StringType()), T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            answers, errors = [], []
            for messages in pdf[messages_col]:
                msgs = [{"role": m["role"], "content": m["content"]} for m in messages]
                got, err = _call_with_retry(
                    lambda: model.generate(msgs, temperature=temperature, top_p=top_p, max_tokens=max_tokens),
                    attempts)
                answers.append(got)
                errors.append(err)
            yield pdf.assign(answer=answers, error=errors)

    return df.mapInPandas(run, schema)
