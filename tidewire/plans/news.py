"""News jobs: decoding landed lines, article documents, windows and revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import json as J
from tidewire.functions import text as TX
from tidewire.functions.fence import computed_once
from tidewire.functions.ids import document_id
from tidewire.operators import articles as A
from tidewire.operators import chunking as C
from tidewire.operators import decode as D
from tidewire.operators import windows as W
from tidewire.sources import news as N
from tidewire.sources.tables import load


def news_lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "news_lines")


def filing_lines(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "filing_lines")


def decoded_news(spark: SparkSession, base: str) -> DataFrame:
    return D.decoded_records(news_lines(spark, base), "news_lines")


def versions(spark: SparkSession, base: str, *fields: Column) -> DataFrame:
    """Article versions with the given record fields, each landed line once."""
    return A.landed_versions(news_lines(spark, base), *fields)


# ------------------------------------------------------------------ decoding

def decode_events(spark: SparkSession, base: str) -> DataFrame:
    return D.decode_events(news_lines(spark, base), "news_lines").unionByName(
        D.decode_events(filing_lines(spark, base), "filing_lines"))


def rejected_events(spark: SparkSession, base: str) -> DataFrame:
    return D.rejected_events(news_lines(spark, base), "news_lines").unionByName(
        D.rejected_events(filing_lines(spark, base), "filing_lines"))


def rejected_event_counts(spark: SparkSession, base: str) -> DataFrame:
    return D.rejected_counts(rejected_events(spark, base))


def decode_filing_lines(spark: SparkSession, base: str, link_key: str = "link") -> DataFrame:
    return D.decode_filing_lines(filing_lines(spark, base), link_key)


def parse_times(spark: SparkSession, base: str) -> DataFrame:
    return A.parse_times(decoded_news(spark, base))


def document_metadata(spark: SparkSession, base: str,
                      fields: tuple[str, ...] = ("symbols", "headline", "url")) -> DataFrame:
    return decoded_news(spark, base).select("file_name", "line_no",
                                            D.select_metadata(F.col("rec"), fields).alias("meta"))


def merge_sources(spark: SparkSession, base: str) -> DataFrame:
    """News (envelope decoding) and filings (batch decoding) as one record stream, tagged by kind.

    An envelope's key is null unless it is a text.
    """
    news = decoded_news(spark, base).select(
        F.lit("news").alias("kind"), "file_name", "line_no",
        J.text_value(F.col("rec")["id"]).alias("record_id"), "url", "envelope_key")
    filings = D.decoded_records(filing_lines(spark, base), None, D.BATCH).select(
        F.lit("filing").alias("kind"), "file_name", "line_no",
        J.text_value(F.col("rec")["id"]).alias("record_id"), "url", "envelope_key")
    return news.unionByName(filings)


# ------------------------------------------------------------------ frames

def news_articles(spark: SparkSession, base: str) -> DataFrame:
    return N.news_articles(load(spark, base, "news_frames"))


def news_for_tickers(spark: SparkSession, base: str, tickers=("QVTX",)) -> DataFrame:
    return N.news_for_tickers(news_articles(spark, base), list(tickers)).select("frame_id", "pos", "id", "symbols")


def ingest_news(spark: SparkSession, base: str, tickers=("*",)) -> DataFrame:
    return N.article_lines(load(spark, base, "news_frames"), list(tickers))


def news_bus_records(spark: SparkSession, base: str) -> DataFrame:
    return N.bus_records(load(spark, base, "news_frames"))


# ------------------------------------------------------------------ article documents

def with_stripped_strings(df: DataFrame, rec_col: str = "rec") -> DataFrame:
    """Add ``_keys``, ``_vals`` and ``_clean`` (every top-level string field of the record, stripped).

    The stripped array is its own projection so that later columns reuse it
    instead of re-running the pattern work once per derived column.
    """
    rec = F.col(rec_col)
    keys, vals = F.map_keys(rec), F.map_values(rec)
    no_tags = F.transform(vals, lambda v: F.when(J.is_json_string(v),
                                                 F.regexp_replace(F.variant_get(v, "$", "string"), TX.TAG, "")))
    staged = df.select("*", keys.alias("_keys"), vals.alias("_vals"), no_tags.alias("_no_tags"))
    has_amp = F.exists("_no_tags", lambda s: F.coalesce(F.instr(s, "&") > 0, F.lit(False)))
    decoded = F.coalesce(TX.html_unescape_all(F.when(has_amp, F.col("_no_tags"))), F.col("_no_tags"))
    staged = staged.withColumn("_decoded", decoded).drop("_no_tags")
    clean = F.transform("_decoded", lambda s: TX.trim_whitespace(TX.collapse_all_whitespace(s)))
    return computed_once(staged.withColumn("_clean", clean).drop("_decoded"))


def stripped_fields(names: tuple[str, ...]) -> list[Column]:
    """Stripped values of the named fields, from ``with_stripped_strings`` columns."""
    strings = F.map_from_arrays(F.col("_keys"), F.col("_clean"))
    return [strings[name].alias(name) for name in names]


def stripped_meta() -> Column:
    """The record as JSON text with every top-level string stripped."""
    json_vals = F.zip_with("_vals", "_clean", lambda v, s: F.when(J.is_json_string(v), J.json_quote(s))
                           .otherwise(F.to_json(v)))
    return J.object_to_json(F.col("_keys"), json_vals)


def article_documents_from(decoded: DataFrame) -> DataFrame:
    rec = F.col("rec")
    staged = with_stripped_strings(decoded)
    docs = staged.select(
        "file_name", "line_no",
        J.integer_value(rec["id"]).alias("id"),
        *stripped_fields(("headline", "summary", "content")),
        J.text_value(rec["url"]).alias("url"),
        F.try_variant_get(rec["symbols"], "$", "array<string>").alias("symbols"),
        stripped_meta().alias("meta"), "rec")
    return docs.where(F.col("content").isNotNull() & (F.col("content") != ""))


def article_documents(spark: SparkSession, base: str) -> DataFrame:
    return article_documents_from(decoded_news(spark, base)).drop("rec")


def strip_markup(spark: SparkSession, base: str) -> DataFrame:
    return decoded_news(spark, base).select(
        "file_name", "line_no", TX.strip_markup(J.string_value(F.col("rec")["content"])).alias("text"))


def split_words(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    docs = article_documents(spark, base)
    return C.split_words(docs, "content", ["file_name", "line_no"], n).select(
        "file_name", "line_no", "split_id", "content")


def document_ids(spark: SparkSession, base: str) -> DataFrame:
    docs = article_documents(spark, base).withColumn("source_id", F.col("id").cast("string"))
    chunks = C.split_passages(docs, "content", ["file_name", "line_no", "source_id"], 5)
    return chunks.select("file_name", "line_no", "source_id", "split_id",
                         document_id(F.col("source_id"), F.col("split_id"), F.col("content")).alias("id"))


def latest_articles(spark: SparkSession, base: str) -> DataFrame:
    v = versions(spark, base, *[J.text_value(F.col("rec")[name]).alias(name) for name in ("headline", "url")])
    return W.latest_versions(v, ("headline", "url")).select(
        "id", "updated_at", "file_name", "line_no", "headline", "url", "n_versions")


# ------------------------------------------------------------------ windows

def detect_revisions(spark: SparkSession, base: str) -> DataFrame:
    return W.detect_revisions(versions(spark, base))


def tumbling_collect(spark: SparkSession, base: str) -> DataFrame:
    return W.tumbling_collect(versions(spark, base))


def sliding_collect(spark: SparkSession, base: str) -> DataFrame:
    return W.sliding_collect(versions(spark, base))


def first_in_window(spark: SparkSession, base: str) -> DataFrame:
    return W.first_in_window(versions(spark, base)).select(
        "id", "window_start", "file_name", "line_no", "updated_at")


def session_collect(spark: SparkSession, base: str, gap: str = "30 seconds") -> DataFrame:
    return W.session_collect(versions(spark, base), gap)


def late_events(spark: SparkSession, base: str, wait_s: float = 1.0) -> DataFrame:
    return W.late_events(versions(spark, base), wait_s)
