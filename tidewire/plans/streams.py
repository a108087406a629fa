"""Jobs run as streams over the landed tables: each returns the stream's committed output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewire.session import scratch_path
from tidewire.sources.tables import load
from tidewire.streaming import clock
from tidewire.streaming import jobs as S
from tidewire.streaming.sources import table_stream


def detect_revisions_watermarked(spark: SparkSession, base: str, wait_s: float = 1.0) -> DataFrame:
    """Revision windows with a one-second wait: versions that arrive later than that do not count."""
    run = scratch_path(spark, "detect-revisions-watermarked")
    S.start_detect_revisions(table_stream(spark, base, "news_lines"), f"{run}/windows", f"{run}/rejected",
                             f"{run}/checkpoint", wait_s).awaitTermination()
    return S.read_revisions(spark, f"{run}/windows")


def late_events_stream(spark: SparkSession, base: str, wait_s: float = 1.0) -> DataFrame:
    """The article versions that arrive too late, as a stream that keeps a clock for each article."""
    run = scratch_path(spark, "late-events-stream")
    clock.start_event_clock(table_stream(spark, base, "news_lines"), f"{run}/versions", f"{run}/checkpoint", wait_s).awaitTermination()
    return clock.late_versions(spark, f"{run}/versions")


def answer_questions_stream(spark: SparkSession, base: str, embedder=None, generator=None) -> DataFrame:
    """Questions read as a stream and answered once each; the committed answers."""
    run = scratch_path(spark, "answer-questions-stream")
    query = S.start_answer_questions(table_stream(spark, base, "questions"), load(spark, base, "index_records"),
                                     f"{run}/answers", f"{run}/checkpoint", embedder, generator)
    query.awaitTermination()
    return spark.read.parquet(f"{run}/answers").select("question_id", "doc_ids", "answer", "error")
