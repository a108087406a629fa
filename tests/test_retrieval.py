import math
import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewire.operators import keyword as KW
from tidewire.operators import retrieval as R
from tidewire.plans import answers
from tidewire.sources.tables import load

DIM = 4


def _brute_force(index_rows, question_rows, k):
    out = {}
    for qid, q in question_rows:
        if q is None or len(q) != DIM or not any(q):
            continue
        q = np.asarray(q, dtype=np.float64)
        scored = []
        for i, v in index_rows:
            if v is None or len(v) != DIM or not any(v):
                continue
            v = np.asarray(v, dtype=np.float64)
            scored.append((-(q @ v) / (np.linalg.norm(q) * np.linalg.norm(v)), i))
        out[qid] = [i for _, i in sorted(scored)[:k]]
    return out


def test_a_task_passes_on_its_best_records_of_all_blocks_only():
    vectors = np.random.default_rng(3).normal(size=(70, DIM))
    vectors[60:] = vectors[:10]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ids, best = [f"r{n:02}" for n in range(60)], R._BestRecords(3)
    for start in range(0, 60, 7):
        best.meet(ids[start:start + 7], unit[start:min(start + 7, 60)], list(range(10)), unit[60:])
    rows = [row for batch in best.rows() for row in batch.to_pylist()]
    found = {question: [row["id"] for row in rows if row["question_id"] == question] for question in range(10)}
    assert found == _brute_force(list(zip(ids, vectors[:60])), list(enumerate(vectors[60:])), 3)


@pytest.mark.parametrize("limit", [R.BROADCAST_BYTES, 100])
def test_approximate_search_sends_a_question_once_however_many_cells_it_probes(spark, tmp_path, monkeypatch, limit):
    vectors = np.random.default_rng(5).normal(size=(230, DIM)).tolist()
    index = spark.createDataFrame([(f"r{n:03}", vector) for n, vector in enumerate(vectors[:200])], "id string, vector array<float>")
    questions = spark.createDataFrame(list(enumerate(vectors[200:])), "question_id bigint, vector array<float>")
    R.write_cell_index(index, str(tmp_path), 8, dim=DIM)
    sent, pack = [], R._vector_blocks
    monkeypatch.setattr(R, "_vector_blocks", lambda rows: sent.append(rows.count()) or pack(rows))
    monkeypatch.setattr(R, "BROADCAST_BYTES", limit)
    found = R.approx_topk(R.read_cell_index(spark, str(tmp_path)), questions, 5, nprobe=8, dim=DIM)
    assert sorted(sent) == [30, 200]
    assert sorted(found.collect()) == sorted(R.cosine_topk(index, questions, 5, dim=DIM).collect())


def test_exact_topk_ties_zero_vectors_and_small_corpus(spark):
    index_rows = [("b", [1.0, 0.0, 0.0, 0.0]), ("a", [1.0, 0.0, 0.0, 0.0]), ("z", [0.0, 0.0, 0.0, 0.0]), ("c", [0.6, 0.8, 0.0, 0.0]),
                  ("d", [0.0, 1.0, 0.0, 0.0]), ("e", [1.0, 2.0]), ("f", [-1.0, 0.0, 0.0, 0.0])]
    questions = [(1, [2.0, 0.0, 0.0, 0.0]), (2, [0.0, 0.0, 0.0, 0.0]), (3, None), (4, [0.1, 1.0, 0.0, 0.0])]
    idx = spark.createDataFrame(index_rows, "id string, vector array<float>")
    qs = spark.createDataFrame(questions, "question_id bigint, vector array<float>")
    got = {}
    for r in R.cosine_topk(idx, qs, 3, dim=DIM).orderBy("question_id", "rank").collect():
        got.setdefault(r.question_id, []).append(r.id)
    assert got == _brute_force(index_rows, questions, 3)
    assert got[1] == ["a", "b", "c"]
    everything = R.cosine_topk(idx, qs, 10, dim=DIM).where("question_id = 1").count()
    assert everything == 5


def test_approx_equals_exact_when_every_cell_is_probed(spark, sf001, tmp_path):
    index, questions = load(spark, sf001, "index_records"), load(spark, sf001, "questions")
    R.write_cell_index(index, str(tmp_path), cells=6)
    exact = {(r.question_id, r.rank, r.id) for r in R.cosine_topk(index, questions, 5).collect()}
    approx = R.approx_topk(R.read_cell_index(spark, str(tmp_path)), questions, 5, nprobe=6)
    assert {(r.question_id, r.rank, r.id) for r in approx.collect()} == exact


def test_centroids_are_a_fixed_point(spark, sf001):
    index = load(spark, sf001, "index_records")
    centroids, counts, slack = R.train_centroids(index, cells=5)
    assert slack == 0
    vectors = R.usable_vectors(index).select("vector").collect()
    unit = np.stack([np.asarray(r.vector, dtype=np.float64) for r in vectors])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    cells = np.argmax(unit @ centroids.T, axis=1)
    assert counts.sum() == len(unit)
    for c in range(5):
        members = unit[cells == c]
        assert len(members) == counts[c]
        if len(members):
            mean = members.sum(axis=0)
            assert np.allclose(mean / np.linalg.norm(mean), centroids[c], atol=1e-4)


def test_many_questions_meet_the_index_in_blocks(spark, monkeypatch):
    """Dealt out instead of broadcast, in small blocks and several slots, the result is the same."""
    draw = np.random.default_rng(2)
    rows = [(f"d{k}", draw.integers(-3, 4, DIM).astype(float).tolist()) for k in range(500)]
    asked = [(k, draw.integers(-3, 4, DIM).astype(float).tolist()) for k in range(300)]
    idx = spark.createDataFrame(rows, "id string, vector array<float>").repartition(7)
    qs = spark.createDataFrame(asked, "question_id bigint, vector array<float>").repartition(3)
    few = R.cosine_topk(idx, qs, 4, dim=DIM).collect()
    for name, value in (("BLOCK_VECTORS", 16), ("BROADCAST_BYTES", 100), ("SLOT_RECORDS", 90)):
        monkeypatch.setattr(R, name, value)
    many = R.cosine_topk(idx, qs, 4, dim=DIM)
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, few))
    usable = [q for q, v in asked if any(v)]
    assert len(few) == 4 * len(usable)
    exact = {q: max(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) for _, w in rows if any(w)) for q, v in asked if any(v)}
    assert all(abs(r.score - exact[r.question_id]) < 1e-12 for r in few if r.rank == 1)


def test_training_ends_on_vectors_without_clusters(spark):
    index = spark.range(0, 50_000, numPartitions=4).select(F.col("id").cast("string").alias("id"), F.transform(
        F.sequence(F.lit(0), F.lit(15)), lambda k: (F.xxhash64("id", k) % 1000 / 1000).cast("float")).alias("vector"))
    trained = R.train_centroids(index, dim=16)
    assert trained.converged and len(trained.counts) == 223 and trained.counts.sum() == 50_000 and trained.counts.min() > 0


def test_recall_of_default_approximate_search(spark, sf001):
    rows = answers.approx_recall(spark, sf001).collect()
    assert rows and sum(r.recall for r in rows) / len(rows) >= 0.9


def _tokens(text):
    """Runs of letters and digits, then lower-cased one by one."""
    return [run.lower() for run in re.findall(r"[^\W_]+", text)]


def _bm25(docs, question, k):
    toks = {i: _tokens(c) for i, c in docs if c is not None}
    n, avgdl = len(toks), sum(len(t) for t in toks.values()) / len(toks)
    scores = {}
    for t in sorted(set(_tokens(question))):
        n_t = sum(1 for d in toks.values() if t in d)
        if not n_t:
            continue
        idf = math.log(1 + (n - n_t + 0.5) / (n_t + 0.5))
        for i, d in toks.items():
            f = Counter(d)[t]
            if f:
                scores[i] = scores.get(i, 0) + idf * f * 2.2 / (f + 1.2 * (0.25 + 0.75 * len(d) / avgdl))
    return sorted(scores.items(), key=lambda kv: (-round(kv[1], 9), kv[0]))[:k]


def _search(spark, path, docs, questions, k):
    KW.write_keyword_index(spark.createDataFrame(docs, "id string, content string"), path)
    found = {}
    asked = spark.createDataFrame(questions, "question_id bigint, question string")
    for r in KW.keyword_topk(KW.read_keyword_index(spark, path), asked, k).orderBy("question_id", "rank").collect():
        found.setdefault(r.question_id, []).append((r.id, r.score))
    return found


def test_bm25_matches_brute_force(spark, tmp_path):
    docs = [("d1", "Apple shares rose; apple PIE"), ("d2", "Bond yields fell"), ("d3", "apple apple apple"), ("d0", "apple apple apple"),
            ("d4", "Shares of QVTX rose 5%"), ("d5", None), ("d6", "Ünïcode wörds and digits 42"), ("d7", "İstanbul'da"), ("d8", "i stanbul"), ("d9", "--")]
    questions = [(1, "apple shares"), (2, "QVTX 5"), (3, "  "), (4, "wörds 42"), (5, "nothing matches"), (6, "İSTANBUL"), (7, None)]
    expected = {q: _bm25(docs, text or "", 2) for q, text in questions}
    found = _search(spark, str(tmp_path), docs, questions, 2)
    assert found == {q: [(i, pytest.approx(score)) for i, score in best] for q, best in expected.items() if best}
    assert [i for i, _ in found[6]] == ["d7"]


def test_common_words_are_skipped_without_changing_a_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KW, "FOLDER_ROWS", 2000)
    draw = random.Random(3)
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(40_000)]
    docs = [(f"d{k:04}", " ".join(words[k * 13:k * 13 + draw.randrange(1, 30)])) for k in range(3000)]
    questions = [(q, " ".join(draw.sample(words, 3)) + " w1 w2 w3") for q in range(40)]
    found = _search(spark, str(tmp_path), docs, questions, 4)
    assert found == {q: [(i, pytest.approx(score)) for i, score in _bm25(docs, text, 4)] for q, text in questions}


def test_a_search_reads_the_folders_of_its_words(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(KW, "FOLDER_ROWS", 200)
    path = str(tmp_path / "words")
    entries = answers.keyword_index(spark, sf001, path)
    stored = {(r.token, r.id): (r.n, r.n_tokens, r.n_records) for r in entries.collect()}
    texts = {r.id: _tokens(r.content) for r in load(spark, sf001, "index_records").where("content IS NOT NULL").collect()}
    holding = Counter(t for toks in texts.values() for t in set(toks))
    assert stored == {(t, i): (n, len(toks), holding[t]) for i, toks in texts.items() for t, n in Counter(toks).items()}
    monkeypatch.setattr(KW, "write_keyword_index", None)
    asked = spark.createDataFrame([(1, "shares")], "question_id bigint, question string")
    plan = KW.keyword_topk(answers.stored_keyword_index(spark, sf001, path), asked)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*folder#\d+ = \d+", plan)


def test_a_stored_index_is_trained_once_and_pruned(spark, sf001, tmp_path, monkeypatch):
    path = str(tmp_path / "cells")
    first = answers.approx_topk(spark, sf001, nprobe=2, path=path)
    monkeypatch.setattr(R, "train_centroids", None)
    again = answers.approx_topk(spark, sf001, nprobe=2, path=path)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in first.collect()}
    assert "PartitionFilters: [cell" in again._jdf.queryExecution().executedPlan().toString()
    assert R.read_cell_index(spark, path).records.count() == load(spark, sf001, "index_records").count()


def test_keyword_search_passes_on_the_best_texts_of_each_task_only(spark, tmp_path):
    """Every question shares a word with every text, and no rows for such pairs are dealt out."""
    docs = spark.range(0, 3000, 1, 2).select(F.col("id").cast("string").alias("id"), F.concat(F.lit("common w"), F.col("id") % 700).alias("content"))
    KW.write_keyword_index(docs, str(tmp_path))
    questions = spark.range(0, 1500, 1, 2).select(F.col("id").alias("question_id"), F.concat(F.lit("common w"), F.col("id") % 700).alias("question"))
    best = KW.keyword_topk(KW.read_keyword_index(spark, str(tmp_path)), questions, 2)
    found = {}
    for row in best.orderBy("question_id", "rank").collect():
        found.setdefault(row.question_id, []).append(row.id)
    assert found == {q: sorted(str(n) for n in range(q % 700, 3000, 700))[:2] for q in range(1500)}
    assert not re.search(r"hashpartitioning\(question_id#\d+L?, id#", best._jdf.queryExecution().executedPlan().toString())


def test_a_batch_is_let_go_before_the_next_one_is_read():
    last = []

    def batches():
        for _ in range(3):
            assert not last or last.pop()() is None
            batch = np.ones(10)
            last.append(weakref.ref(batch))
            yield batch
            del batch

    assert list(R._one_by_one(batches(), lambda batch: iter([batch.sum()]))) == [10, 10, 10]
