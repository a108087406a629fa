"""Question answering: question vectors, exact/approximate/keyword retrieval, prompts and replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators import judging as JU
from tidewire.operators import keyword as KW
from tidewire.operators import prompts as PR
from tidewire.operators import retrieval as R
from tidewire.operators.models import embed_column, generate_column
from tidewire.session import reliable_checkpoint, scratch_path
from tidewire.sources.tables import load


def _index(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "index_records")


def _questions(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "questions")


def embed_questions_from(questions: DataFrame, embedder=None) -> DataFrame:
    """Vectors for questions that arrive without one (texts as given; empty texts skipped)."""
    todo = questions.where(F.col("vector").isNull() & (F.col("question") != "")).select("question_id", "question")
    return embed_column(todo, "question", embedder).select("question_id", "vector")


def with_question_vectors(questions: DataFrame, embedder=None) -> DataFrame:
    """Every question with its given vector, or the embedder's vector when none was given."""
    filled = embed_questions_from(questions, embedder).withColumnRenamed("vector", "_filled")
    return questions.join(filled, "question_id", "left").select(
        "question_id", "question", F.coalesce("vector", "_filled").alias("vector"))


def embed_questions(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    return embed_questions_from(_questions(spark, base), embedder)


def cosine_topk(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    return R.cosine_topk(_index(spark, base), _questions(spark, base), k)


def ivf_centroids(spark: SparkSession, base: str, cells: int = 48) -> DataFrame:
    return R.centroid_table(spark, R.train_centroids(_index(spark, base), cells))


def cell_index(spark: SparkSession, base: str, path: str | None = None, cells: int | None = None) -> R.CellIndex:
    """The inverted-file index stored at ``path``; it is trained and written only where there is none yet."""
    path = path or scratch_path(spark, "cell-index")
    stored = R.read_cell_index(spark, path)
    if stored is None:
        R.write_cell_index(_index(spark, base), path, cells)
        stored = R.read_cell_index(spark, path)
    return stored


def approx_topk(spark: SparkSession, base: str, k: int = 3, nprobe: int | None = None, path: str | None = None) -> DataFrame:
    """Approximate search in the index stored at ``path``; without a path, one is built for this search."""
    return R.approx_topk(cell_index(spark, base, path), _questions(spark, base), k, nprobe)


def approx_recall(spark: SparkSession, base: str, k: int = 3, path: str | None = None) -> DataFrame:
    exact = reliable_checkpoint(R.cosine_topk(_index(spark, base), _questions(spark, base), k))
    return R.recall_at_k(approx_topk(spark, base, k, path=path), exact)


def stored_keyword_index(spark: SparkSession, base: str, path: str | None = None) -> KW.KeywordIndex:
    """The inverted word index stored at ``path``; it is written only where there is none yet."""
    path = path or scratch_path(spark, "keyword-index")
    stored = KW.read_keyword_index(spark, path)
    if stored is None:
        KW.write_keyword_index(_index(spark, base), path)
        stored = KW.read_keyword_index(spark, path)
    return stored


def keyword_index(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Every word of every indexed text: how often it occurs there, how long the text is and how many texts hold the word."""
    stored = stored_keyword_index(spark, base, path)
    return stored.entries.join(stored.words, ["folder", "token"]).select("token", "id", "n", "n_tokens", "n_records")


def keyword_topk(spark: SparkSession, base: str, k: int = 3, path: str | None = None) -> DataFrame:
    """Keyword search in the index stored at ``path``; without a path, one is built for this search."""
    return KW.keyword_topk(stored_keyword_index(spark, base, path), _questions(spark, base), k)


def hybrid_topk(spark: SparkSession, base: str, k: int = 3, depth: int = 50, path: str | None = None) -> DataFrame:
    """Vector and keyword search in one ranking, so that exact names and meaning both count."""
    return R.fused_topk([cosine_topk(spark, base, depth), keyword_topk(spark, base, depth, path)], k)


def retrieval_quality(spark: SparkSession, base: str, k: int = 3, path: str | None = None) -> DataFrame:
    """How well vector, keyword and hybrid search find what people judged to answer each question."""
    path = path or scratch_path(spark, "keyword-index")
    rankings = {"vector": cosine_topk(spark, base, k), "keyword": keyword_topk(spark, base, k, path), "hybrid": hybrid_topk(spark, base, k, path=path)}
    grades = reliable_checkpoint(JU.latest_grades(load(spark, base, "judgments"), _questions(spark, base), _index(spark, base)))
    return JU.score_rankings(grades, rankings, k)


def retrieval_quality_means(spark: SparkSession, base: str, k: int = 3, path: str | None = None) -> DataFrame:
    """Which search serves the questions best: each method's mean scores."""
    return JU.mean_scores(retrieval_quality(spark, base, k, path))


def index_records_with_cells(spark: SparkSession, base: str, cells: int | None = None) -> DataFrame:
    """The stored index: every record with its cell, by which it is partitioned."""
    return cell_index(spark, base, cells=cells).records.select("id", "cell", "content", "meta", "vector")


def question_contexts(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    index = _index(spark, base)
    return PR.question_contexts(R.cosine_topk(index, _questions(spark, base), k), index)


def _prompts(index: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """Retrieve once per question, then build the chat messages (questions without hits keep an empty context)."""
    hits = reliable_checkpoint(R.cosine_topk(index, questions, k))
    contexts = PR.question_contexts(hits, index)
    joined = questions.select("question_id", "question").join(contexts, "question_id", "left")
    return joined.select("question_id", F.coalesce("doc_ids", F.array().cast("array<string>")).alias("doc_ids"),
                         PR.chat_messages(F.col("question"), F.col("context")).alias("messages"))


def build_prompts(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    questions = _questions(spark, base)
    asked = questions.join(R.usable_vectors(questions.select("question_id", "vector")), "question_id", "left_semi")
    return _prompts(_index(spark, base), asked, k).where(F.size("doc_ids") > 0).select("question_id", "messages")


def generate_answers(spark: SparkSession, base: str, generator=None, k: int = 3) -> DataFrame:
    questions = _questions(spark, base)
    asked = questions.join(R.usable_vectors(questions.select("question_id", "vector")), "question_id", "left_semi")
    prompts = _prompts(_index(spark, base), asked, k).where(F.size("doc_ids") > 0)
    answered = generate_column(prompts.select("question_id", "messages"), "messages", generator)
    return reliable_checkpoint(answered.select("question_id", "answer", "error"))


def answer_questions_from(index: DataFrame, questions: DataFrame, embedder=None, generator=None,
                          k: int = 3) -> DataFrame:
    """Answer each question from its ``k`` nearest chunks, embedding questions that lack a vector."""
    # Retrieval reads the vectors several times: kept, so that each question is embedded once.
    vectors = reliable_checkpoint(with_question_vectors(questions, embedder))
    prompts = _prompts(index, vectors, k)
    answered = generate_column(prompts, "messages", generator)
    return answered.select("question_id", "doc_ids",
                           F.get(F.col("messages"), 1)["content"].alias("prompt"), "answer", "error")


def answer_questions(spark: SparkSession, base: str, embedder=None, generator=None, k: int = 3) -> DataFrame:
    answered = answer_questions_from(_index(spark, base), _questions(spark, base), embedder, generator, k)
    return reliable_checkpoint(answered)


# Reference SQL (DuckDB dialect over the landed tables, registered as views by name)
# stating what the jobs above return; the tests compare each job with it.

# Exact cosine top 3 over every pair of usable question and record vectors.
COSINE_TOPK_SQL = """
WITH q AS (
  SELECT question_id, CAST(vector AS DOUBLE[]) AS v FROM questions
  WHERE vector IS NOT NULL AND len(vector) = 1536 AND list_max(list_transform(vector, lambda x: abs(x))) > 0),
d AS (
  SELECT id, CAST(vector AS DOUBLE[]) AS v FROM index_records
  WHERE vector IS NOT NULL AND len(vector) = 1536 AND list_max(list_transform(vector, lambda x: abs(x))) > 0),
s AS (
  SELECT question_id, id,
         list_dot_product(q.v, d.v) / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(d.v, d.v))) AS score
  FROM q, d),
r AS (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, id) AS rank FROM s)
SELECT question_id, CAST(rank AS INTEGER) AS rank, id, score FROM r WHERE rank <= 3
"""
