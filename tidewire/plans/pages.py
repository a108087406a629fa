"""Fetched-page jobs: fetch resolution, main text, cleaning and chunking of pages and submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions.html import page_text as html_main_text
from tidewire.functions.text import clean_document
from tidewire.operators import chunking as C
from tidewire.operators.filings import filing_text_url
from tidewire.plans import news
from tidewire.session import scratch_path
from tidewire.sources import fetch as FE
from tidewire.sources.tables import load

HTML = "text/html"
PLAIN = "text/plain"
MARKDOWN = "text/markdown"


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "fetched_pages")


def fetch_urls(spark: SparkSession, base: str) -> DataFrame:
    return FE.fetch_urls(_pages(spark, base))


def fetch_new_pages(spark: SparkSession, base: str, log_path: str | None = None, transport=None) -> DataFrame:
    """Fetch what news and filing lines refer to and the landed fetch log lacks.

    Outcomes are kept in the log at ``log_path``; give the same path again to go on after a stop.
    """
    urls = news.decode_events(spark, base).select(filing_text_url(F.col("url")).alias("url"))
    urls = urls.distinct().join(_pages(spark, base).select("url"), "url", "left_anti")
    log = FE.fetch_new(urls, log_path or scratch_path(spark, "fetch-log"), transport)
    return log.select("url", F.col("attempt").alias("attempts"), "status", "content_type", "body", "error")


def file_documents(spark: SparkSession, base: str) -> DataFrame:
    return FE.file_documents(fetch_urls(spark, base), ".md")


def page_text(spark: SparkSession, base: str) -> DataFrame:
    pages = FE.successful_bodies(_pages(spark, base), (HTML,))
    return pages.select("fetch_id", "url", html_main_text(F.col("text")).alias("text"))


def clean_documents(spark: SparkSession, base: str) -> DataFrame:
    return page_text(spark, base).select("fetch_id", clean_document(F.col("text"), "page_noise").alias("text"))


def split_passages(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    docs = FE.successful_bodies(_pages(spark, base), (PLAIN, MARKDOWN))
    return C.split_passages(docs, "text", ["fetch_id"], n).select("fetch_id", "split_id", "content")


def submissions(spark: SparkSession, base: str) -> DataFrame:
    return FE.successful_bodies(_pages(spark, base), (PLAIN,))


def page_elements(spark: SparkSession, base: str) -> DataFrame:
    return C.page_elements(submissions(spark, base))


def filing_elements(spark: SparkSession, base: str) -> DataFrame:
    return C.filing_elements(submissions(spark, base))


def first_chunks(spark: SparkSession, base: str) -> DataFrame:
    return C.first_elements(filing_elements(spark, base))


def title_chunks(spark: SparkSession, base: str) -> DataFrame:
    notes = FE.successful_bodies(_pages(spark, base), (MARKDOWN,))
    return C.title_chunks(notes)


# Reference SQL (DuckDB dialect over the landed tables, registered as views by name)
# stating what the jobs above return; the tests compare each job with it.

# Each url resolved under the three-attempt policy.
FETCH_URLS_SQL = """
WITH counted AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY attempt, fetched_at, fetch_id) AS n FROM fetched_pages),
per_url AS (
  SELECT url, min(n) FILTER (WHERE status = 200) AS ok_n, max(n) AS last_n FROM counted WHERE n <= 3 GROUP BY url)
SELECT p.url, c.status, c.content_type,
       CASE WHEN p.ok_n IS NOT NULL THEN c.body END AS body,
       CASE WHEN p.ok_n IS NULL THEN c.error END AS error,
       CAST(coalesce(p.ok_n, p.last_n) AS INTEGER) AS attempts
FROM per_url p JOIN counted c ON c.url = p.url AND c.n = coalesce(p.ok_n, p.last_n)
"""
