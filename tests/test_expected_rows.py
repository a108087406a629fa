"""Jobs over a small folder of made-up rows, with their results written out by hand."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tidewire.operators import filings as FL
from tidewire.plans import answers, indexing, news, pages

PAGE = b"<html><body><nav>Menu</nav><p>Page of article one.</p><script>var x = 1</script></body></html>"
SUBMISSION = b"Cover page\n<CLASS-CONTRACT-TICKER-SYMBOL>QQQ\n<PAGE>\n***\n<PAGE>\nResults rose\n"


def _article(ident, second, headline, content, symbols):
    return json.dumps({"id": ident, "updated_at": f"2024-05-29T12:00:{second:02d}Z", "headline": headline,
                       "content": content, "url": f"http://a.example/{ident}", "symbols": symbols})


def _axis(*values):
    return list(values) + [0.0] * (1536 - len(values))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("made-up"))
    at = datetime(2024, 5, 29)
    articles = [_article(1, 0, "Old", "<p>First &amp; text</p>", ["AAA", "BBB"]), _article(1, 3, "New", "<p>Second text</p>", ["AAA"]),
                _article(2, 10, "Empty", "<p> </p>", [])]
    filing = json.dumps(["AAA", {"id": "urn:1", "title": "T", "link": "http://s.example/x-index.htm", "cik": "7", "form_type": "10-Q"}])
    tables = {
        "news_lines": ("file_name string, line_no long, line string", [("n", i + 1, line) for i, line in enumerate(articles)]),
        "filing_lines": ("file_name string, line_no long, line string", [("f", 1, filing)]),
        "news_frames": ("frame_id long, received_at timestamp, channel string, frame string",
                        [(1, at, "*", f"[{','.join(articles)}]"), (2, at, "*", "[null, {")]),
        "fetched_pages": ("fetch_id long, url string, attempt int, fetched_at timestamp, status int, content_type string, body binary, error string",
                          [(1, "http://a.example/1", 1, at, 503, None, None, "busy"),
                           (2, "http://a.example/1", 2, at, 200, "text/html", PAGE, None),
                           (3, "http://s.example/x.txt", 1, at, 200, "text/plain", SUBMISSION, None),
                           (4, "http://m.example/note.md", 1, at, 200, "text/markdown", b"# Note\n\nText", None)]),
        "index_records": ("id string, content string, meta string, vector array<float>",
                          [("a", "Alpha", '{"headline":"H","symbols":["X","Y"]}', _axis(1.0)), ("b", "Beta", "{}", _axis(1.0, 1.0)),
                           ("c", "Gamma", "{}", _axis(0.0, 1.0)), ("d", "Delta", "{}", _axis(-1.0))]),
        "questions": ("question_id long, asked_at timestamp, question string, vector array<float>",
                      [(1, at, "What of alpha?", _axis(2.0, 0.1)), (2, at, "No direction", _axis(0.0))]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_article_documents_have_stripped_content(spark, base):
    assert _rows(news.article_documents(spark, base), "line_no", "id", "headline", "content", "url") == [
        (1, 1, "Old", "First & text", "http://a.example/1"), (2, 1, "New", "Second text", "http://a.example/1")]


def test_latest_articles_and_first_versions(spark, base):
    assert _rows(news.latest_articles(spark, base), "id", "line_no", "headline", "n_versions") == [(1, 2, "New", 2), (2, 3, "Empty", 1)]
    first = news.first_in_window(spark, base).withColumn("start", F.date_format("window_start", "mm:ss"))
    assert _rows(first, "id", "start", "line_no") == [("1", "00:00", 1), ("1", "59:55", 1), ("2", "00:05", 3), ("2", "00:10", 3)]


def test_articles_of_subscribed_tickers(spark, base):
    assert _rows(news.news_for_tickers(spark, base, ("BBB",)), "frame_id", "pos", "id") == [(1, 0, 1)]
    assert _rows(news.news_articles(spark, base), "frame_id", "pos", "id", "headline") == [(1, 0, 1, "Old"), (1, 1, 1, "New"), (1, 2, 2, "Empty")]
    assert _rows(news.news_bus_records(spark, base).where("key IS NOT NULL"), "pos", "key") == [(0, '"AAA"'), (1, '"AAA"')]


def test_equal_chunks_have_equal_ids(spark, base):
    ids = [r.id for r in news.document_ids(spark, base).orderBy("line_no").collect()]
    assert len(set(ids)) == 2 and ids == [r.id for r in news.document_ids(spark, base).orderBy("line_no").collect()]


def test_pages_are_indexed_for_every_line(spark, base):
    assert _rows(indexing.index_pages(spark, base), "line", "split_id", "headline", "content") == [
        ("n:1", 0, "Old", "Page of article one."), ("n:2", 0, "New", "Page of article one.")]


def test_corpus_has_one_document_per_url(spark, base):
    rows = _rows(indexing.index_corpus(spark, base), "url", "split_id", "form_type", "headline", "content")
    assert [r[:4] for r in rows] == [("http://a.example/1", 0, None, "Old"), ("http://s.example/x.txt", 0, "10-Q", None)]
    assert rows[0][4] == "Page of article one." and "Results rose" in rows[1][4]


def test_merged_index_holds_articles_and_filing_pages(spark, base):
    assert _rows(indexing.index_merged_sources(spark, base).where("kind = 'news'"), "source", "part", "content") == [("1", 0, "Second text")]
    found = _rows(indexing.index_merged_sources(spark, base).where("kind = 'filing'"), "source", "part", "content")
    assert [r[:2] for r in found] == [("f:1", 1), ("f:1", 3)] and found[1][2] == "Results rose"


def test_first_surviving_pages_and_files(spark, base):
    assert _rows(pages.first_chunks(spark, base), "fetch_id", "page_number", "source_url", "symbol") == [(3, 1, "http://s.example/x.txt", "QQQ")]
    assert _rows(pages.file_documents(spark, base), "path", "content") == [("http://m.example/note.md", "# Note\n\nText")]


def test_contexts_and_prompts_hold_every_hit_in_order(spark, base):
    row = answers.question_contexts(spark, base).first()
    assert (row.question_id, row.doc_ids) == (1, ["a", "b", "c"])
    assert row.context == "[1] Alpha\nHeadline: H\nSymbols: X, Y\n\n[2] Beta\n\n[3] Gamma"
    prompts = answers.build_prompts(spark, base).collect()
    assert len(prompts) == 1 and [m.role for m in prompts[0].messages] == ["system", "user"]
    assert prompts[0].messages[1].content == f"What of alpha?\n\nContext:\n{row.context}"


def test_submission_addresses_of_filings(spark, base):
    links = ["http://s.example/x-index.htm", "http://s.example/x-index.html", "http://s.example/x-INDEX.htm", None]
    df = spark.createDataFrame([(i, link) for i, link in enumerate(links)], "i int, link string")
    assert [r.u for r in df.select("i", FL.filing_text_url(F.col("link")).alias("u")).orderBy("i").collect()] == [
        "http://s.example/x.txt", "http://s.example/x.txt", "http://s.example/x-INDEX.htm", None]


def test_fallback_takes_the_issuer_symbol(spark):
    link = "http://s.example/a/b/c/d/{}/{}-index.htm"
    flagged = spark.createDataFrame([("one", link.format(1, 1), None, True), ("two", link.format(2, 2), None, True), ("three", link.format(3, 3), None, True),
                                     ("four", link.format(1, 1), "AAA", False)], "id string, link string, ticker string, needs_fallback boolean")
    body = b"x<issuerTradingSymbol>ZZZ</issuerTradingSymbol>"
    urls = [link.format(k, k).replace("-index.htm", ".txt") for k in (1, 2, 3)]
    fetched = spark.createDataFrame([(urls[0], 200, body), (urls[1], 200, b"no tag"), (urls[2], 404, None)], "url string, status int, body binary")
    assert _rows(FL.ticker_fallback(flagged, fetched), "id", "submission_url", "ticker") == [("one", urls[0], "ZZZ")]
