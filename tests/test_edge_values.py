"""Values at the edge of what a format allows: trailing text, odd line breaks, missing fields, equal scores."""

import datetime as dt
import json

import pytest
from landed_lines import lines_df
from pyspark.sql import functions as F

from tidewire.functions.json import json_quote
from tidewire.operators import decode as D
from tidewire.operators import filings as FL
from tidewire.operators import index as IX
from tidewire.operators import retrieval as R


@pytest.mark.parametrize("line", ['{"url":"u"},0]', '{"url":"u"},0] junk', '{"url":"u"} {"url":"v"}', '{"url":"u"},1'])
def test_text_after_the_value_is_refused(spark, line):
    lines = lines_df(spark, [line])
    assert D.decode_events(lines, "news_lines").count() == 0
    assert D.rejected(D.classify_lines(lines, "news_lines")).count() == 1


def test_quoting_keeps_unusual_line_breaks(spark):
    texts = ["a\u0085b", "a b", "a\nb", '"]', ""]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", json_quote(F.col("t")).alias("q")).collect()
    assert all(json.loads(r.q) == r.t for r in rows)


def test_feed_with_text_after_its_root_has_no_entries(spark):
    entry = '<entry><id>urn:x=1-2</id><title>A (12)</title><category term="8-K"/></entry>'
    feed = f'<feed xmlns="http://www.w3.org/2005/Atom">{entry}</feed>'
    polls = [(k, dt.datetime(2024, 5, 29), 200, xml) for k, xml in enumerate([feed, feed + "\n<!-- end -->\n", feed + "junk", feed + feed])]
    snapshots = spark.createDataFrame(polls, "snapshot_id long, poll_ts timestamp, status int, xml string")
    assert sorted(r.snapshot_id for r in FL.feed_entries(snapshots).collect()) == [0, 1]


def test_filing_without_form_type_needs_no_fallback(spark):
    filings = spark.createDataFrame([("f", "12", None), ("g", "12", "4")], "id string, cik string, form_type string")
    dimension = spark.createDataFrame([], "ordinal long, cik long, ticker string, title string")
    found = {r.id: (r.ticker, r.needs_fallback) for r in FL.filing_tickers(filings, dimension).collect()}
    assert found == {"f": ("no_ticker", False), "g": (None, True)}


def test_upload_batches_are_full_but_for_the_last(spark):
    records = spark.range(20_011).select(F.sha2(F.col("id").cast("string"), 256).alias("id"), F.repeat(F.lit("x"), 200).alias("content"),
                                         F.lit("{}").alias("meta"), F.array(F.lit(1.0).cast("float")).alias("vector"))
    sent = IX.upload_payloads(records).select("batch", "n").orderBy("batch").collect()
    assert [r.batch for r in sent] == list(range(834))
    assert {r.n for r in sent[:-1]} == {24} and sent[-1].n == 20_011 - 24 * 833


def test_flat_metadata_joins_names_and_keeps_the_later_of_equal_ones(spark):
    metas = ['{"a":{"b":1},"c":["x"],"d":null,"e":{}}', '{"a":{"b":1},"a_b":2}', '{"a_b":2,"a":{"b":{"c":0},"d":[{"x":null}]}}', "[1]", "x"]
    rows = spark.createDataFrame([(str(k), m) for k, m in enumerate(metas)], "id string, meta string")
    found = {r.id: json.loads(r.flat) for r in IX.flatten_metadata(rows).collect()}
    assert found == {"0": {"a_b": 1, "c": "['x']", "d": "None"}, "1": {"a_b": 2}, "2": {"a_b": 2, "a_b_c": 0, "a_d": "[{'x': None}]"}}


def test_equal_vectors_rank_by_id(spark):
    vector = F.array(*[F.lit(float(k * 37 % 11 - 5) / 7).cast("float") for k in range(64)])
    index = spark.range(5000).select(F.format_string("d%05d", "id").alias("id"), vector.alias("vector"))
    questions = spark.range(1).select(F.col("id").alias("question_id"), vector.alias("vector"))
    assert [r.id for r in R.cosine_topk(index, questions, dim=64).orderBy("rank").collect()] == ["d00000", "d00001", "d00002"]
