"""Rankings scored against people's verdicts on how well records answer questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_grades(judgments: DataFrame, questions: DataFrame, index: DataFrame) -> DataFrame:
    """The last verdict on each question and record that both still exist; those without a grade do not count."""
    graded = judgments.where(F.col("grade").isNotNull()).groupBy("question_id", F.col("record_id").alias("id")).agg(
        F.max_by("grade", F.struct("judged_at", "judgment_id")).alias("grade"))
    return graded.join(questions.select("question_id"), "question_id", "left_semi").join(index.select("id"), "id", "left_semi")


def score_rankings(grades: DataFrame, rankings: dict[str, DataFrame], k: int = 3) -> DataFrame:
    """Recall, reciprocal rank and normalised gain of each method, for every question with a verdict.

    A grade of 1 or more means relevant.  Records without a verdict add nothing.  A method that returns nothing
    scores 0; without a relevant record, recall and gain are null.
    """
    gain = F.col("grade") / F.log2(F.col("place") + 1)
    best_first = Window.partitionBy("question_id").orderBy(F.desc("grade"), "id")
    asked = grades.withColumn("place", F.row_number().over(best_first)).groupBy("question_id").agg(
        F.count_if(F.col("grade") >= 1).alias("n_relevant"), F.sum(F.when((F.col("place") <= k) & (F.col("grade") >= 1), gain)).alias("best"))
    asked = asked.withColumn("method", F.explode(F.array(*map(F.lit, rankings))))
    found = None
    for method, ranking in rankings.items():
        part = ranking.select("question_id", "id", F.col("rank").alias("place"), F.lit(method).alias("method"))
        found = part if found is None else found.unionByName(part)
    found = found.join(grades.where("grade >= 1"), ["question_id", "id"]).groupBy("question_id", "method").agg(
        F.count("*").alias("hits"), F.min("place").alias("first"), F.sum(gain).alias("gain"))
    share = lambda part, whole: F.when(F.col("n_relevant") > 0, F.coalesce(F.col(part), F.lit(0)) / F.col(whole))
    return asked.join(found, ["question_id", "method"], "left").select(
        "question_id", "method", "n_relevant", share("hits", "n_relevant").alias("recall"),
        F.coalesce(1 / F.col("first"), F.lit(0.0)).alias("reciprocal_rank"), share("gain", "best").alias("ndcg"))


def mean_scores(scores: DataFrame) -> DataFrame:
    """Each method's means over all questions that have a value."""
    return scores.groupBy("method").agg(F.count("*").alias("questions"), *[F.avg(name).alias(name) for name in ("recall", "reciprocal_rank", "ndcg")])
