"""Regulatory filing feed: Atom entries, first-sighting deduplication, tickers and fallback.

Feed snapshots are parsed with the built-in XML reader (the Atom default
namespace needs no prefix), entries are exploded with their position, and a
filing's first sighting is a ``min_by`` aggregate so that a filing listed in
every poll is combined map-side rather than gathered in one task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.json import json_quote
from tidewire.functions.text import decode_utf8

ATOM_ENTRIES = ("entry array<struct<id:string, title:string, "
                "link:array<struct<_href:string,_type:string>>, "
                "category:array<struct<_term:string>>>>")
# The XML reader ignores what follows the root element; only comments and instructions may.
ROOT_END = r"</(\w+:)?feed\s*>"
NOTHING_MORE = r"(?s)\A" + ROOT_END + r"\s*(<!--.*?-->\s*|<\?.*?\?>\s*)*\z"
NO_CIK = "No CIK found"
NO_TICKER = "no_ticker"
# Insider forms whose missing ticker is looked up in the submission itself.
INSIDER_FORMS = ("3", "4", "5")
ISSUER_OPEN = "<issuerTradingSymbol>"
ISSUER_CLOSE = "</issuerTradingSymbol>"
ENTRY_FIELDS = ["id", "snapshot_id", "pos", "poll_ts", "title", "link", "cik", "form_type"]


def _parsed_feed(snapshots: DataFrame) -> DataFrame:
    ok = snapshots.where((F.col("status") == 200) & F.col("xml").isNotNull())
    feed = F.from_xml("xml", ATOM_ENTRIES, {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "false"})
    rest = F.call_function("substring", F.col("xml"), F.greatest(F.regexp_instr("xml", F.lit(ROOT_END)), F.lit(1)))
    feed = F.when(rest.rlike(NOTHING_MORE), feed)
    return ok.select("snapshot_id", "poll_ts", feed.alias("feed"))


def unparsed_snapshots(snapshots: DataFrame) -> DataFrame:
    """Successful polls whose document is not well-formed Atom (for the parse-failure log)."""
    return _parsed_feed(snapshots).where(F.col("feed.entry").isNull()).select("snapshot_id", "poll_ts")


def cik_from_title(title: Column) -> Column:
    digits = F.regexp_extract(title, r"\((\d+)\)", 1)
    return F.when(title.isNull(), None).when(digits == "", F.lit(NO_CIK)).otherwise(digits)


def feed_entries(snapshots: DataFrame) -> DataFrame:
    """One row per Atom entry of each well-formed successful snapshot."""
    entries = _parsed_feed(snapshots).select(
        "snapshot_id", "poll_ts", F.posexplode("feed.entry").alias("pos", "e"))
    html_links = F.filter("e.link", lambda link: link["_type"] == "text/html")
    return entries.select(
        "snapshot_id", F.col("pos").cast("int").alias("pos"), "poll_ts",
        F.replace(F.substring_index("e.id", "=", -1), F.lit("-"), F.lit("")).alias("id"),
        F.col("e.title").alias("title"),
        F.get(html_links, 0)["_href"].alias("link"),
        cik_from_title(F.col("e.title")).alias("cik"),
        F.get(F.col("e.category"), 0)["_term"].alias("form_type"))


def feed_gaps(entries: DataFrame) -> DataFrame:
    """Polls that share no filing with any earlier one: filings between them and the last poll may be missing.

    The poll before is looked up within its day, and for a day's first poll on the last day that has any.
    """
    listed, poll = entries.where(F.col("id").isNotNull()), F.struct("poll_ts", "snapshot_id")
    polls = listed.groupBy("poll_ts", "snapshot_id").agg(F.count_distinct("id").alias("n_filings")).withColumn("_day", F.to_date("poll_ts"))
    new = listed.groupBy("id").agg(F.min(poll).alias("_first")).groupBy("_first.snapshot_id").agg(F.count(F.lit(1)).alias("_new"))
    days = polls.groupBy("_day").agg(F.max(poll).alias("_last"))
    days = days.select("_day", F.lag("_last").over(Window.orderBy("_day")).alias("_day_before"))
    earlier = F.lag(poll).over(Window.partitionBy("_day").orderBy("poll_ts", "snapshot_id"))
    placed = polls.withColumn("_earlier", earlier).join(days, "_day").withColumn("_earlier", F.coalesce("_earlier", "_day_before"))
    return placed.join(new, "snapshot_id").where("_new = n_filings AND _earlier IS NOT NULL").select(
        "snapshot_id", "poll_ts", F.col("_earlier.snapshot_id").alias("previous_snapshot_id"),
        F.col("_earlier.poll_ts").alias("previous_poll_ts"), "n_filings")


def dedupe_filings(entries: DataFrame) -> DataFrame:
    """First sighting of every filing id in (poll_ts, snapshot_id, pos) order."""
    order = F.struct("poll_ts", "snapshot_id", "pos")
    keep = F.struct(*[c for c in ENTRY_FIELDS if c != "id"])
    first = entries.groupBy("id").agg(F.min_by(keep, order).alias("f"))
    return first.select("id", "f.*").select(*ENTRY_FIELDS)


def ticker_dimension(ticker_files: DataFrame) -> DataFrame:
    """The company ticker file as rows of (ordinal, cik, ticker, title)."""
    entries = F.from_json("body", "map<string, struct<cik_str:bigint, ticker:string, title:string>>")
    rows = ticker_files.select("file_name", F.explode(entries).alias("k", "e"))
    return rows.select("file_name", F.col("k").cast("bigint").alias("ordinal"),
                       F.col("e.cik_str").alias("cik"), F.col("e.ticker").alias("ticker"),
                       F.col("e.title").alias("title"))


def ticker_lookup(dimension: DataFrame) -> DataFrame:
    """One ticker per CIK: the entry with the smallest ordinal."""
    return dimension.groupBy("cik").agg(F.min_by("ticker", "ordinal").alias("ticker"))


def cik_number(cik: Column) -> Column:
    """CIK text as an integer when it is all digits (leading zeros ignored), else null."""
    return F.when(cik.rlike("^[0-9]+$"), cik.try_cast("bigint"))


def filing_tickers(filings: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach tickers by CIK; unmatched insider forms are flagged for the fallback."""
    lookup = ticker_lookup(dimension).withColumnRenamed("cik", "_cik")
    joined = filings.withColumn("_cik_num", cik_number(F.col("cik"))).join(
        lookup, F.col("_cik_num") == F.col("_cik"), "left")
    insider = F.coalesce(F.col("form_type").isin(*INSIDER_FORMS), F.lit(False))
    matched = F.col("_cik").isNotNull()
    ticker = F.when(matched, F.col("ticker")).when(insider, F.lit(None).cast("string")).otherwise(
        F.lit(NO_TICKER))
    return joined.select(*[F.col(c) for c in filings.columns if c != "ticker"],
                         ticker.alias("ticker"), (~matched & insider).alias("needs_fallback"))


def submission_url(link: Column) -> Column:
    """Full-text submission URL rebuilt from an index link (null below nine path parts)."""
    parts = F.split(link, "/")
    last = F.regexp_replace(F.element_at(parts, -1), r"(?s)^(.*?)-index\.htm", "$1.txt")
    rebuilt = F.concat(F.array_join(F.slice(parts, 1, 8), "/"), F.lit("/"), last)
    return F.when(F.size(parts) >= 9, rebuilt)


def issuer_symbol(text: Column) -> Column:
    """Text between the first issuer-symbol tag and the next closing tag, untrimmed."""
    start = F.instr(text, ISSUER_OPEN)
    body_from = start + F.lit(len(ISSUER_OPEN))
    end = F.call_function("locate", F.lit(ISSUER_CLOSE), text, body_from)
    return F.when((start > 0) & (end > 0), F.call_function("substring", text, body_from, end - body_from))


def issuer_symbols(pages: DataFrame) -> DataFrame:
    ok = pages.where((F.col("status") == 200) & F.col("body").isNotNull())
    return ok.select("fetch_id", "url", issuer_symbol(decode_utf8(F.col("body"))).alias("symbol"))


def fallback_candidates(tickers: DataFrame) -> DataFrame:
    need = tickers.where(F.col("needs_fallback"))
    return need.withColumn("submission_url", submission_url(F.col("link")))


def ticker_fallback(tickers: DataFrame, fetched: DataFrame) -> DataFrame:
    """Issuer symbol from each flagged filing's submission; failures are dropped.

    ``fetched`` holds one resolved fetch per url (see ``fetch.fetch_urls``).
    """
    need = fallback_candidates(tickers)
    ok = fetched.where((F.col("status") == 200) & F.col("body").isNotNull()).select(
        F.col("url").alias("submission_url"), issuer_symbol(decode_utf8(F.col("body"))).alias("_issuer"))
    return need.drop("ticker").join(ok, "submission_url", "inner").where(F.col("_issuer").isNotNull()).select(
        "id", "submission_url", F.col("_issuer").alias("ticker"))


def fallback_drops(tickers: DataFrame, fetched: DataFrame) -> DataFrame:
    """Flagged filings the fallback drops, counted by cause."""
    need = fallback_candidates(tickers)
    res = fetched.select(F.col("url").alias("submission_url"), "status", "body",
                         F.lit(True).alias("_logged"))
    joined = need.join(res, "submission_url", "left")
    symbol = issuer_symbol(decode_utf8(F.col("body")))
    cause = (F.when(F.col("submission_url").isNull(), "no_submission_url")
             .when(F.col("_logged").isNull(), "not_fetched")
             .when(F.coalesce(F.col("status") != 200, F.lit(True)) | F.col("body").isNull(), "fetch_failed")
             .when(symbol.isNull(), "no_issuer_symbol"))
    return joined.select(cause.alias("cause")).where(F.col("cause").isNotNull()).groupBy("cause").count()


def filing_lines_out(rows: DataFrame) -> DataFrame:
    """``[ticker, {id, title, link, cik, form_type}]`` JSON lines (null fields kept)."""
    record = F.to_json(F.struct("id", "title", "link", "cik", "form_type"), {"ignoreNullFields": "false"})
    line = F.concat(F.lit("["), json_quote(F.col("ticker")), F.lit(","), record, F.lit("]"))
    return rows.select("id", "ticker", "form_type", line.alias("line"))


def ingest_filings(filings: DataFrame, dimension: DataFrame, fetched: DataFrame,
                   tickers: DataFrame | None = None) -> DataFrame:
    """Deduplicated filings with a ticker (direct or fallback) as landed JSON lines.

    ``tickers`` may pass an already computed ``filing_tickers`` result.
    """
    tickers = tickers if tickers is not None else filing_tickers(filings, dimension)
    direct = tickers.where(~F.col("needs_fallback"))
    fallback = ticker_fallback(tickers, fetched).select("id", F.col("ticker").alias("fallback_ticker"))
    rescued = tickers.where(F.col("needs_fallback")).join(fallback, "id", "inner").withColumn(
        "ticker", F.col("fallback_ticker")).drop("fallback_ticker")
    return filing_lines_out(direct.unionByName(rescued))


def dedupe_expiring(entries: DataFrame, expiry_s: float = 3600.0) -> DataFrame:
    """Deduplicate with bounded memory: an id is emitted again once its last emission is ``expiry_s`` old.

    The emission chain is sequential per id, so sightings are grouped by id;
    a filing is listed only while it is among the feed's newest entries, which
    bounds each group by the feed length times the polls it stays listed.
    Repeats inside one snapshot are removed map-side first.
    """
    sightings = entries.groupBy("id", "snapshot_id", "poll_ts").agg(
        F.min_by(F.struct("pos", "title", "form_type"), F.col("pos")).alias("s")).select(
        "id", "snapshot_id", F.col("s.pos").alias("pos"), "poll_ts",
        F.col("s.title").alias("title"), F.col("s.form_type").alias("form_type"))
    schema = "id string, snapshot_id bigint, pos int, poll_ts timestamp, title string, form_type string"
    limit = pd_timedelta_seconds(expiry_s)

    def emit(pdf):
        pdf = pdf.sort_values(["poll_ts", "snapshot_id", "pos"], kind="stable")
        keep, last = [], None
        for t in pdf["poll_ts"]:
            ok = last is None or (t - last) >= limit
            keep.append(ok)
            if ok:
                last = t
        return pdf[keep]

    return sightings.groupBy("id").applyInPandas(emit, schema)


def pd_timedelta_seconds(seconds: float) -> pd.Timedelta:
    return pd.Timedelta(seconds=seconds)


def filing_text_url(url: Column) -> Column:
    """An index-page URL rewritten to its full-text ``.txt`` submission (case-sensitive)."""
    return F.regexp_replace(url, r"-index\.html?$", ".txt")
