"""Indexing jobs: article, page, filing and corpus documents, and index maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import json as J
from tidewire.functions.html import page_text
from tidewire.functions.ids import document_id
from tidewire.functions.text import clean_document, clean_strict, decode_utf8
from tidewire.operators import chunking as C
from tidewire.operators import decode as D
from tidewire.operators import index as IX
from tidewire.operators import windows as W
from tidewire.operators.articles import article_versions, parse_utc_seconds
from tidewire.operators.filings import filing_text_url
from tidewire.operators.models import embed_distinct
from tidewire.plans.news import article_documents_from, decoded_news, latest_articles, stripped_fields, with_stripped_strings
from tidewire.sources import fetch as FE
from tidewire.session import scratch_path
from tidewire.sources.tables import load


# ------------------------------------------------------------------ articles

def article_chunks(decoded: DataFrame) -> DataFrame:
    """Chunks of each article's latest non-empty version, in arrival order (before embedding)."""
    docs = article_documents_from(decoded).where(F.col("id").isNotNull())
    docs = docs.withColumn("content", clean_document(F.col("content"), None))
    docs = docs.where(F.col("content") != "")
    keep = F.struct("file_name", "line_no", "content", "headline", "url", "symbols")
    latest = docs.groupBy("id").agg(F.max_by(keep, F.struct("file_name", "line_no")).alias("v"))
    latest = latest.select(F.col("id").cast("string").alias("source_id"), "v.*")
    chunks = C.split_passages(latest, "content", ["source_id", "headline", "url", "symbols", "file_name", "line_no"])
    return chunks.withColumn("id", document_id(F.col("source_id"), F.col("split_id"), F.col("content")))


def article_chunks_for(spark: SparkSession, base: str) -> DataFrame:
    return article_chunks(decoded_news(spark, base))


def index_articles(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    chunks = embed_distinct(article_chunks_for(spark, base), "content", embedder)
    return chunks.select("id", "source_id", "split_id", "content", "headline", "url", "symbols", "vector")


def embed_documents(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    chunks = embed_distinct(article_chunks_for(spark, base), "content", embedder)
    return chunks.select("id", "vector", "error")


def first_window_versions(decoded: DataFrame) -> DataFrame:
    """The first version per article and sliding window, with its cleaned content, which may be empty."""
    v = with_stripped_strings(article_versions(decoded))
    v = v.select("article_key", "updated_at", "file_name", "line_no", *stripped_fields(("headline", "content")))
    first = W.first_in_window(v, payload=("headline", "content"))
    return first.withColumn("content", clean_document(F.col("content"), None))


def windowed_chunks(first: DataFrame) -> DataFrame:
    """Passages of the first versions that have content."""
    first = first.where(F.col("content").isNotNull() & (F.col("content") != ""))
    chunks = C.split_passages(first, "content", ["id", "window_start", "window_end", "updated_at", "headline"])
    return chunks.select(F.col("id").alias("source_id"), "window_start", "window_end", "split_id",
                         "updated_at", "headline", "content")


def index_windowed(spark: SparkSession, base: str) -> DataFrame:
    return windowed_chunks(first_window_versions(decoded_news(spark, base)))


# ------------------------------------------------------------------ pages

def page_chunks(news_lines: DataFrame, fetched_pages: DataFrame, embedder=None) -> DataFrame:
    """Fetched article pages of news lines as cleaned, embedded passage chunks (one set per line)."""
    lines = D.decoded_records(news_lines, "news_lines").where(F.col("url").isNotNull())
    lines = lines.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("line"),
        filing_text_url(F.col("url")).alias("url"), J.text_value(F.col("rec")["headline"]).alias("headline"),
        D.select_metadata(F.col("rec")).alias("meta"))
    fetched = FE.fetch_for(fetched_pages, lines)
    pages = fetched.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
        "url", clean_document(page_text(decode_utf8(F.col("body"))), "page_noise").alias("text"))
    # A page is split and embedded once, however many lines refer to it.
    chunks = embed_distinct(C.split_passages(pages, "text", ["url"]), "content", embedder)
    return lines.join(chunks, "url").select("line", "split_id", "url", "headline", "content", "vector")


def index_pages(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    return page_chunks(load(spark, base, "news_lines"), load(spark, base, "fetched_pages"), embedder)


# ------------------------------------------------------------------ filings

def filing_chunks_from(filing_lines: DataFrame, fetched_pages: DataFrame) -> DataFrame:
    """Filing-line elements with cleaned content and flattened metadata (before embedding)."""
    lines = D.decoded_records(filing_lines, "filing_lines").where(F.col("url").isNotNull())
    rec = F.col("rec")
    lines = lines.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).alias("line"),
        filing_text_url(F.col("url")).alias("text_url"), F.col("envelope_key").alias("ticker"),
        J.text_value(rec["title"]).alias("title"), J.text_value(rec["cik"]).alias("cik"),
        J.text_value(rec["form_type"]).alias("form_type"))
    fetched = FE.fetch_for(fetched_pages, lines, "text_url")
    bodies = fetched.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
        F.lit(0).cast("bigint").alias("fetch_id"), "url", decode_utf8(F.col("body")).alias("text"))
    elements = C.filing_elements(bodies).drop("fetch_id")
    joined = lines.join(elements, lines["text_url"] == elements["source_url"], "inner")
    fields = ["ticker", "title", "cik", "form_type", "page_number", "source_url"]
    with_nulls = {"ignoreNullFields": "false"}
    meta = (F.when(F.col("symbol").isNull(), F.to_json(F.struct(*fields), with_nulls))
            .otherwise(F.to_json(F.struct(*fields, "symbol"), with_nulls)))
    return joined.select("line", "page_number", clean_strict(F.col("text")).alias("content"),
                         IX.flatten_json(meta).alias("meta"))


def filing_chunks(spark: SparkSession, base: str) -> DataFrame:
    return filing_chunks_from(load(spark, base, "filing_lines"), load(spark, base, "fetched_pages"))


def index_filings(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    return embed_distinct(filing_chunks(spark, base), "content", embedder).select(
        "line", "page_number", "content", "meta", "vector")


# ------------------------------------------------------------------ merged and corpus

def index_merged_sources(spark: SparkSession, base: str, embedder=None) -> DataFrame:
    news = article_chunks_for(spark, base).select(
        F.lit("news").alias("kind"), F.col("source_id").alias("source"), F.col("split_id").alias("part"), "content")
    filings = filing_chunks(spark, base).select(
        F.lit("filing").alias("kind"), F.col("line").alias("source"), F.col("page_number").alias("part"), "content")
    return embed_distinct(news.unionByName(filings), "content", embedder).select(
        "kind", "source", "part", "content", "vector")


def corpus_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per distinct URL named by any news or filing line (batch decoding)."""
    def lines_of(table):
        df = D.decoded_records(load(spark, base, table), table, D.BATCH, ("url", "link"))
        rec = F.col("rec")
        return df.where(F.col("url").isNotNull()).select(
            "source", "file_name", "line_no", filing_text_url(F.col("url")).alias("url"),
            J.text_value(rec["form_type"]).alias("form_type"), J.text_value(rec["headline"]).alias("headline"))
    lines = lines_of("news_lines").unionByName(lines_of("filing_lines"))
    per_url = lines.groupBy("url").agg(F.min_by(F.struct("form_type", "headline"),
                                                F.struct("source", "file_name", "line_no")).alias("m"))
    fetched = FE.fetch_for(load(spark, base, "fetched_pages"), per_url)
    ok = fetched.where((F.col("status") == 200) & F.col("body").isNotNull())
    # The HTML parser runs on every row that reaches it, whatever a condition around it says.
    is_html, body = F.coalesce(F.col("content_type") == "text/html", F.lit(False)), decode_utf8(F.col("body"))
    texts = ok.where(is_html).select("url", page_text(body).alias("text")).unionByName(ok.where(~is_html).select("url", body.alias("text")))
    docs = texts.select("url", clean_document(F.col("text"), "page_noise").alias("text")).join(per_url, "url")
    return docs.select("url", "text", "m.form_type", "m.headline")


def index_corpus(spark: SparkSession, base: str, embedder=None, passages: int = 200) -> DataFrame:
    docs = corpus_documents(spark, base)
    chunks = C.split_passages(docs, "text", ["url", "form_type", "headline"], passages)
    return embed_distinct(chunks, "content", embedder).select(
        "url", "split_id", "content", "form_type", "headline", "vector")


def write_corpus(spark: SparkSession, base: str, store: str, overwrite: bool = False,
                 embedder=None) -> int:
    """Run the corpus job and add its documents to the store; returns the number written."""
    docs = index_corpus(spark, base, embedder)
    docs = docs.withColumn("id", document_id(F.col("url"), F.col("split_id"), F.col("content")))
    return IX.write_document_store(docs, store, overwrite)


# ------------------------------------------------------------------ index maintenance

def _index(spark, base):
    return load(spark, base, "index_records")


def _updates(spark, base):
    return load(spark, base, "index_updates")


def validate_index_updates(spark: SparkSession, base: str) -> DataFrame:
    return IX.validate_index_updates(_updates(spark, base))


def upsert_index(spark: SparkSession, base: str) -> DataFrame:
    return IX.upsert_index(_index(spark, base), _updates(spark, base))


def apply_index_updates(spark: SparkSession, base: str) -> DataFrame:
    """What each batch of writes does to the index; ``operators.index.store_updates`` also applies them."""
    return IX.report_index_updates(_index(spark, base), _updates(spark, base))


def stale_index_records(spark: SparkSession, base: str) -> DataFrame:
    """Indexed news chunks that are older than their article's latest version."""
    meta = J.as_object(J.parse_single_value(F.col("meta")))
    chunks = _index(spark, base).select("id", meta.alias("meta")).where(J.string_value(F.col("meta")["kind"]) == "news").select(
        "id", J.text_value(F.col("meta")["source_id"]).alias("source_id"),
        parse_utc_seconds(J.string_value(F.col("meta")["updated_at"])).alias("indexed_at"))
    articles = latest_articles(spark, base).select(F.col("id").cast("string").alias("source_id"), F.col("updated_at").alias("latest_at"))
    return chunks.join(articles, "source_id").where("indexed_at IS NULL OR indexed_at < latest_at").select(
        "id", "source_id", "indexed_at", "latest_at")


def duplicate_index_writes(spark: SparkSession, base: str) -> DataFrame:
    return IX.duplicate_index_writes(_index(spark, base), _updates(spark, base))


def index_lookup(spark: SparkSession, base: str) -> DataFrame:
    return IX.index_lookup(_index(spark, base), _updates(spark, base))


def flatten_metadata(spark: SparkSession, base: str) -> DataFrame:
    return IX.flatten_metadata(_index(spark, base))


def upload_payloads(spark: SparkSession, base: str, batch_size: int = 24, transport=None, log_path: str | None = None) -> DataFrame:
    """Upload requests for the index and the service's answers; without a ``transport`` nothing is sent and the statuses are null."""
    return IX.send_payloads(IX.upload_payloads(_index(spark, base), batch_size), log_path or scratch_path(spark, "uploads"), transport)


# Reference SQL (DuckDB dialect over the landed tables, registered as views by name)
# stating what the jobs above return; the tests compare each job with it.

# Writes that fail validation, with the first failing check.
VALIDATE_INDEX_UPDATES_SQL = """
SELECT batch_id, pos, id, reason FROM (
  SELECT batch_id, pos, id, CASE
      WHEN id IS NULL OR id = '' THEN 'null_id'
      WHEN action IS NULL OR action NOT IN ('upload', 'mergeOrUpload', 'delete') THEN 'bad_action'
      WHEN action = 'upload' AND vector IS NULL THEN 'missing_vector'
      WHEN vector IS NOT NULL AND len(vector) <> 1536 THEN 'wrong_dimension'
    END AS reason
  FROM index_updates) t
WHERE reason IS NOT NULL
"""

# Stored records for every id an incoming write touches.
INDEX_LOOKUP_SQL = """
SELECT id, content, meta FROM index_records
WHERE id IN (SELECT id FROM index_updates WHERE id IS NOT NULL)
"""

# Valid uploads refused by the fail-on-duplicate policy.
DUPLICATE_INDEX_WRITES_SQL = """
WITH uploads AS (
  SELECT batch_id, pos, id FROM index_updates
  WHERE id IS NOT NULL AND id <> '' AND action = 'upload' AND vector IS NOT NULL AND len(vector) = 1536),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, pos) AS n FROM uploads)
SELECT batch_id, pos, id, reason FROM (
  SELECT batch_id, pos, id, CASE
      WHEN id IN (SELECT id FROM index_records) THEN 'in_index'
      WHEN n > 1 THEN 'repeated' END AS reason
  FROM ranked) t
WHERE reason IS NOT NULL
"""
