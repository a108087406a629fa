import os
import zlib

import pytest

from tidewire.plans import news, pages
from tidewire.sources.tables import load


@pytest.fixture
def transport(tmp_path):
    class LoggingTransport:
        """Made-up hosts: filings answer at the second request, other pages fail; every request is logged."""

        def __init__(self, folder):
            self.folder = str(folder)

        def get(self, url):
            seen = os.path.join(self.folder, str(zlib.crc32(url.encode())))
            with open(seen, "a") as out:
                out.write("x")
            if url.endswith(".txt") and os.path.getsize(seen) == 2:
                return 200, "text/plain", b"body"
            if "7" in url:
                raise OSError("unreachable")
            return 503, None, b""

        def requests(self):
            return sum(os.path.getsize(os.path.join(self.folder, name)) for name in os.listdir(self.folder))

    (tmp_path / "requests").mkdir()
    return LoggingTransport(tmp_path / "requests")


def test_missing_pages_are_fetched_once_with_retries(spark, sf001, tmp_path, transport):
    log = str(tmp_path / "log")
    rows = pages.fetch_new_pages(spark, sf001, log, transport).collect()
    known = {r.url for r in load(spark, sf001, "fetched_pages").select("url").collect()}
    named = {r.url for r in news.decode_events(spark, sf001).select("url").collect() if r.url}
    named = {url.removesuffix("-index.htm").removesuffix("-index.html") + ".txt" if url.endswith(("-index.htm", "-index.html")) else url
             for url in named}
    assert len(rows) == len({r.url for r in rows}) and {r.url for r in rows} == named - known
    for r in rows:
        if r.url.endswith(".txt"):
            assert (r.attempts, r.status, r.content_type, bytes(r.body), r.error) == (2, 200, "text/plain", b"body", None)
        else:
            assert (r.attempts, r.status, r.body) == (3, None if "7" in r.url else 503, None) and r.error
    assert transport.requests() == sum(r.attempts for r in rows)
    # The log has them all now: a second run requests nothing.
    assert len(pages.fetch_new_pages(spark, sf001, log, transport).collect()) == len(rows)
    assert transport.requests() == sum(r.attempts for r in rows)


def test_addresses_that_are_not_http_are_refused(spark, tmp_path):
    from tidewire.sources.fetch import fetch_new
    urls = spark.createDataFrame([("file:///etc/hostname",), ("http://[broken",), ("",), (None,)], "url string")
    rows = {r.url: r for r in fetch_new(urls, str(tmp_path / "log")).collect()}
    assert set(rows) == {"file:///etc/hostname", "http://[broken"}
    assert all(r.attempt == 3 and r.status is None and r.body is None and r.error for r in rows.values())
