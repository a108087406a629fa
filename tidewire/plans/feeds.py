"""Jobs over the news and the filing feed together: bus records, page metadata and the daily digest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import json as J
from tidewire.functions.text import trim_whitespace
from tidewire.operators import decode as D
from tidewire.operators import windows as W
from tidewire.operators.filings import NO_TICKER, filing_text_url
from tidewire.plans import filings, news
from tidewire.sources import bus
from tidewire.sources import fetch as FE
from tidewire.sources.news import symbol_records
from tidewire.sources.tables import load


def decode_bus_records(spark: SparkSession, base: str) -> DataFrame:
    """Consumed bus records with decoded keys and values, or the reason why a value was refused."""
    return bus.decode_bus_records(load(spark, base, "bus_records"))


def publish_bus_records(spark: SparkSession, base: str) -> DataFrame:
    """Every news article and ticker-tagged filing as a record for its topic; ``sources.bus.write_topics`` sends them."""
    articles = symbol_records(load(spark, base, "news_frames")).select(
        F.lit("news").alias("topic"), F.concat_ws(":", F.col("frame_id").cast("string"), F.col("pos").cast("string")).alias("source"),
        "symbol", "value")
    tagged = filings.ingest_filings(spark, base).select(
        F.lit("filings").alias("topic"), F.col("id").alias("source"), F.col("ticker").alias("symbol"), F.col("line").alias("value"))
    key = F.when(F.col("symbol").isNotNull(), F.encode(J.json_quote(F.col("symbol")), "UTF-8"))
    return articles.unionByName(tagged).select("topic", "source", "symbol", key.alias("key"), F.encode("value", "UTF-8").alias("value"))


def merge_page_metadata(spark: SparkSession, base: str) -> DataFrame:
    """News lines whose page was fetched, with the page's url and content type laid over their own metadata."""
    lines = news.decode_events(spark, base).where("source = 'news_lines' AND url IS NOT NULL")
    lines = lines.select("file_name", "line_no", filing_text_url(F.col("url")).alias("url"),
                         D.select_metadata(J.as_object(F.parse_json("record"))).alias("_line"))
    pages = FE.fetch_for(load(spark, base, "fetched_pages"), lines).where("status = 200").select("url", "content_type")
    page = F.create_map(F.lit("url"), J.json_quote(F.col("url")), F.lit("content_type"), J.json_quote(F.col("content_type")))
    return lines.join(pages, "url").select("file_name", "line_no", "url", "content_type", D.merge_metadata(page, F.col("_line")).alias("meta"))


def ticker_digest(spark: SparkSession, base: str) -> DataFrame:
    """Articles and filings per ticker and day, with the filings' forms and the latest headline."""
    rec = F.col("rec")
    symbols = F.transform(J.as_array(rec["symbols"]), lambda s: trim_whitespace(J.string_value(s)))
    versions = news.versions(spark, base, J.text_value(rec["headline"]).alias("headline"), symbols.alias("symbols"))
    articles = W.latest_versions(versions, ("headline", "symbols")).select(
        F.explode(F.array_distinct("symbols")).alias("ticker"), F.to_date("updated_at").alias("day"),
        F.struct("updated_at", "id").alias("version"), "headline", F.lit(None).cast("string").alias("filing"),
        F.lit(None).cast("string").alias("form_type"))
    polled = filings.dedupe_filings(spark, base).select("id", "poll_ts")
    forms = filings.ingest_filings(spark, base).where(F.col("ticker") != NO_TICKER).join(polled, "id").select(
        trim_whitespace(F.col("ticker")).alias("ticker"), F.to_date("poll_ts").alias("day"), F.col("id").alias("filing"), "form_type")
    rows = articles.unionByName(forms, allowMissingColumns=True).where("ticker <> ''")
    return rows.groupBy("ticker", "day").agg(
        F.count("version").alias("n_articles"), F.count("filing").alias("n_filings"),
        F.array_sort(F.collect_set("form_type")).alias("form_types"), F.max_by("headline", "version").alias("latest_headline"))
