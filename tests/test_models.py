import random
import weakref

import numpy as np
from pyspark.sql import functions as F
from tidewire.operators.models import ExtractiveGenerator, HashingEmbedder, embed_column, generate_column


def test_hashing_embedder_laws():
    model = HashingEmbedder()
    texts = ["Shares of QVTX rose", "Bond yields fell", "", "!!!", "Shares of QVTX rose"]
    vectors = model.embed(texts)
    assert all(v.shape == (1536,) and v.dtype == np.float32 and np.isfinite(v).all() for v in vectors)
    assert np.array_equal(vectors[0], vectors[4])
    assert np.array_equal(model.embed([texts[1]])[0], vectors[1])
    assert all(abs(float(np.linalg.norm(v)) - 1.0) < 1e-5 for v in vectors)


def test_failed_requests_give_null_vectors_and_errors(spark):
    class _Flaky:
        """Made-up model for the test: fails every request holding the word 'boom'."""

        def __init__(self):
            self.inner = HashingEmbedder()

        def embed(self, texts):
            if any("boom" in t for t in texts):
                raise RuntimeError("model unavailable")
            return self.inner.embed(texts)

    rows = [(i, "boom" if i == 30 else f"text {i}") for i in range(50)]
    df = spark.createDataFrame(rows, "k int, t string").repartition(1)
    got = {r.k: r for r in embed_column(df, "t", _Flaky(), batch_size=24).collect()}
    failed = {k for k, r in got.items() if r.vector is None}
    assert failed == set(range(24, 48))
    assert all(got[k].error and "model unavailable" in got[k].error for k in failed)
    assert all(got[k].error is None and len(got[k].vector) == 1536 for k in set(got) - failed)


def test_vectors_are_passed_on_before_the_next_requests(spark):
    class Counting:
        """Made-up model for the test: fails once more vectors than two requests' are still held."""

        def __init__(self):
            self.given = []

        def embed(self, texts):
            held = sum(vector() is not None for vector in self.given)
            if held > 20:
                raise RuntimeError(f"{held} vectors held")
            vectors = [np.ones(3, dtype=np.float32) for _ in texts]
            self.given += map(weakref.ref, vectors)
            return vectors

    df = spark.range(0, 200, 1, 1).select(F.col("id").cast("string").alias("t"))
    assert {(r.error, *(r.vector or [])) for r in embed_column(df, "t", Counting(), batch_size=10).collect()} == {(None, 1.0, 1.0, 1.0)}


def test_generation_records_failures(spark):
    class Broken:
        def generate(self, messages, **options):
            raise ValueError("no reply")
    msgs = [[{"role": "system", "content": "s"}, {"role": "user", "content": "Q?\\n\\nContext:\\nA. B."}]]
    schema = "q int, messages array<struct<role:string,content:string>>"
    ok = generate_column(spark.createDataFrame([(1, msgs[0])], schema), "messages", ExtractiveGenerator()).first()
    bad = generate_column(spark.createDataFrame([(1, msgs[0])], schema), "messages", Broken()).first()
    assert ok.answer and ok.error is None
    assert bad.answer is None and "no reply" in bad.error
