from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidewire.operators import filings as FL

# A made-up Atom feed: two entries, one listed twice (reporting owner and issuer).
FEED = """<?xml version="1.0" encoding="ISO-8859-1" ?>
<feed xmlns="http://www.w3.org/2005/Atom"><title>Latest</title>
<entry><title>4 - A &amp; B (0000000042) (Reporting)</title>
<link rel="alternate" type="text/plain" href="https://x.example/a"/>
<link rel="alternate" type="text/html" href="https://h.example/archive/docs/data/42/000000004224000007/0000000042-24-000007-index.htm"/>
<category term="4"/><id>urn:x:accession-number=0000000042-24-000007</id></entry>
<entry><title>4 - A &amp; B (0000000042) (Issuer)</title><category term="4"/>
<id>urn:x:accession-number=0000000042-24-000007</id></entry>
<entry><title>8-K - No cik here</title><category term="8-K"/><id>urn:x=0000000043-24-000001</id></entry>
</feed>"""


def _snapshots(spark):
    rows = [(1, datetime(2024, 5, 29, 1), 200, FEED), (2, datetime(2024, 5, 29, 2), 200, FEED.replace("A &amp; B", "C")),
            (3, datetime(2024, 5, 29, 3), 200, FEED[:300]), (4, datetime(2024, 5, 29, 4), 503, None)]
    return spark.createDataFrame(rows, "snapshot_id bigint, poll_ts timestamp, status int, xml string")


def test_feed_entries_and_first_sighting(spark):
    entries = FL.feed_entries(_snapshots(spark))
    rows = entries.where("snapshot_id = 1").orderBy("pos").collect()
    assert [r.id for r in rows] == ["000000004224000007", "000000004224000007", "000000004324000001"]
    assert rows[0].title == "4 - A & B (0000000042) (Reporting)"
    assert rows[0].link.endswith("-index.htm") and rows[1].link is None
    assert rows[0].cik == "0000000042" and rows[2].cik == "No CIK found"
    assert entries.where("snapshot_id >= 3").count() == 0
    first = {r.id: r for r in FL.dedupe_filings(entries).collect()}
    assert first["000000004224000007"].pos == 0 and first["000000004224000007"].snapshot_id == 1


def test_tickers_and_fallback_flags(spark):
    filings = spark.createDataFrame(
        [("a", "0000000042", "4", "l"), ("b", "0000000099", "4/A", "l"), ("c", "0000000099", "4", "l"),
         ("d", "No CIK found", "8-K", "l")], "id string, cik string, form_type string, link string")
    dim = spark.createDataFrame([(0, 42, "ZZZ"), (1, 7, "Q"), (5, 42, "AAA")], "ordinal bigint, cik bigint, ticker string")
    got = {r.id: (r.ticker, r.needs_fallback) for r in FL.filing_tickers(filings, dim).collect()}
    assert got == {"a": ("ZZZ", False), "b": ("no_ticker", False), "c": (None, True), "d": ("no_ticker", False)}


def test_submission_url_rebuild(spark):
    links = ["https://h.example/archive/docs/data/42/000000004224000007/0000000042-24-000007-index.htm",
             "https://h.example/archive/docs/data/42/000000004224000007/0000000042-24-000007-index.html",
             "https://h.example/short"]
    df = spark.createDataFrame([(l,) for l in links], "link string")
    out = [r.u for r in df.select(FL.submission_url(F.col("link")).alias("u")).collect()]
    assert out[0].endswith("/000000004224000007/0000000042-24-000007.txt")
    assert out[1].endswith(".txtl")
    assert out[2] is None


def test_expiring_dedupe_reemits_after_expiry(spark):
    rows = [("x", i, 0, datetime(2024, 5, 29) + timedelta(minutes=20 * i), "t", "4") for i in range(7)]
    entries = spark.createDataFrame(rows, "id string, snapshot_id bigint, pos int, poll_ts timestamp, title string, form_type string")
    got = sorted(r.snapshot_id for r in FL.dedupe_expiring(entries, 3600).collect())
    assert got == [0, 3, 6]
