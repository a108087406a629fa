"""Scores of rankings on made-up verdicts with hand-computed values, and on the stored tables against plain Python."""

import datetime as dt
import math

import pytest

from tidewire.operators import judging
from tidewire.plans import answers
from tidewire.sources.tables import load


def test_scores_of_made_up_rankings(spark):
    at = lambda hour: dt.datetime(2024, 5, 29, hour)
    verdicts = [(1, 1, "a", 3, at(1)), (2, 1, "a", 1, at(2)), (3, 1, "b", 2, at(1)), (4, 1, "c", 0, at(1)), (5, 1, "d", None, at(1)),
                (6, 2, "a", 0, at(1)), (7, 3, "gone", 3, at(1)), (8, 9, "a", 3, at(1)), (9, 1, "b", 3, at(1))]
    grades = judging.latest_grades(
        spark.createDataFrame(verdicts, "judgment_id long, question_id long, record_id string, grade int, judged_at timestamp"),
        spark.createDataFrame([(1,), (2,), (3,)], "question_id long"), spark.createDataFrame([(c,) for c in "abcd"], "id string"))
    assert sorted(map(tuple, grades.select("question_id", "id", "grade").collect())) == [(1, "a", 1), (1, "b", 3), (1, "c", 0), (2, "a", 0)]
    ranking = lambda rows: spark.createDataFrame(rows, "question_id long, rank int, id string, score double")
    scores = judging.score_rankings(grades, {"one": ranking([(1, 1, "d", 1.0), (1, 2, "b", 1.0), (2, 1, "a", 1.0)]), "none": ranking([])}, 2)
    found = {(r.question_id, r.method): tuple(r)[2:] for r in scores.collect()}
    best = 3 + 1 / math.log2(3)
    assert found == {(1, "one"): (2, 0.5, 0.5, pytest.approx(3 / math.log2(3) / best)), (1, "none"): (2, 0, 0, 0),
                     (2, "one"): (0, None, 0, None), (2, "none"): (0, None, 0, None)}
    means = {r.method: (r.questions, r.recall, r.reciprocal_rank) for r in judging.mean_scores(scores).collect()}
    assert means == {"one": (2, 0.5, 0.25), "none": (2, 0, 0)}


def test_every_judged_question_is_scored_for_each_search(spark, sf001):
    rows = answers.retrieval_quality(spark, sf001).collect()
    ids = {r.id for r in load(spark, sf001, "index_records").collect()}
    asked = {r.question_id for r in load(spark, sf001, "questions").collect()}
    judged = {r.question_id for r in load(spark, sf001, "judgments").collect() if r.grade is not None and r.record_id in ids and r.question_id in asked}
    assert sorted((r.question_id, r.method) for r in rows) == sorted((q, m) for q in judged for m in ("vector", "keyword", "hybrid"))
    assert all(r.ndcg is None or 0 <= r.ndcg <= 1 + 1e-9 for r in rows) and any(r.recall for r in rows)
