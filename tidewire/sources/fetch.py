"""The HTTP fetch log: resolving each URL under a three-attempt retry policy, and adding new pages.

Only the first three attempts of a URL count.  The per-URL limit is a
``row_number`` filter, which the optimizer turns into a map-side group limit
before the shuffle, so a URL fetched millions of times still sends at most
three rows per map task; the resolution itself is a partial aggregate.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewire.functions.text import decode_utf8
from tidewire.session import reliable_checkpoint

MAX_ATTEMPTS = 3


def counted_attempts(pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    order = Window.partitionBy("url").orderBy("attempt", "fetched_at", "fetch_id")
    ranked = pages.withColumn("n", F.row_number().over(order))
    return ranked.where(F.col("n") <= max_attempts)


def fetch_urls(pages: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """One outcome per distinct url: the first success, or the last counted failure."""
    tries = counted_attempts(pages, max_attempts)
    ok = F.min_by(F.struct("status", "content_type", "body", "n"), F.when(F.col("status") == 200, F.col("n")))
    last = F.max_by(F.struct("status", "content_type", "error", "n"), F.col("n"))
    res = tries.groupBy("url").agg(ok.alias("ok"), last.alias("last"))
    good = F.col("ok").isNotNull()
    return res.select(
        "url",
        F.when(good, F.col("ok.status")).otherwise(F.col("last.status")).alias("status"),
        F.when(good, F.col("ok.content_type")).otherwise(F.col("last.content_type")).alias("content_type"),
        F.when(good, F.col("ok.body")).alias("body"),
        F.when(good, F.lit(None).cast("string")).otherwise(F.col("last.error")).alias("error"),
        F.when(good, F.col("ok.n")).otherwise(F.col("last.n")).cast("int").alias("attempts"))


def fetch_for(pages: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Resolve only the URLs a job needs: the fetch log is semi-joined first."""
    wanted = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    return fetch_urls(pages.join(wanted, "url", "left_semi"))


def file_documents(resolved: DataFrame, suffix: str = ".md") -> DataFrame:
    """Landed files (by URL suffix) fetched successfully, one document each."""
    ok = resolved.where((F.col("status") == 200) & F.col("url").endswith(suffix) & F.col("body").isNotNull())
    return ok.select(F.col("url").alias("path"), decode_utf8(F.col("body")).alias("content"))


def successful_bodies(pages: DataFrame, content_types: tuple[str, ...]) -> DataFrame:
    """Fetch-log rows with status 200, one of the content types and a body, decoded as UTF-8."""
    ok = pages.where((F.col("status") == 200) & F.col("content_type").isin(*content_types)
                     & F.col("body").isNotNull())
    return ok.select("fetch_id", "url", decode_utf8(F.col("body")).alias("text"))


# ------------------------------------------------------------------ requests for pages that the log lacks

TIMEOUT_S = 10
#: Requests that one task has open at a time.
OPEN_REQUESTS = 16
LOG_SCHEMA = ("fetch_id bigint, url string, attempt int, fetched_at timestamp, status int, content_type string, "
              "body binary, error string")


class HttpTransport:
    """Requests over HTTP and HTTPS; other addresses, such as local files, are refused."""

    def get(self, url: str) -> tuple[int, str | None, bytes]:
        """Status, content type and body of the response; raises an error when there is none."""
        if not url.lower().startswith(("http://", "https://")):
            raise ValueError("not an http address")
        try:
            with urllib.request.urlopen(url, timeout=TIMEOUT_S) as response:
                return response.status, response.headers.get_content_type(), response.read()
        except urllib.error.HTTPError as refused:
            return refused.code, None, b""


def _request(url: str, transport) -> dict:
    """The outcome of up to three requests, the first success ending them."""
    status, error = None, None
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            status, content_type, body = transport.get(url)
        except Exception as failure:
            status, error = None, f"{type(failure).__name__}: {failure}"
            continue
        if status == 200:
            return {"attempt": attempt, "status": status, "content_type": content_type, "body": body, "error": None}
        error = f"status {status}"
    return {"attempt": MAX_ATTEMPTS, "status": status, "content_type": None, "body": None, "error": error}


def fetch_new(urls: DataFrame, log_path: str, transport=None, parts: int = 4) -> DataFrame:
    """Request each distinct ``url`` that the log at ``log_path`` lacks, add the outcomes, and return the log.

    The log has the columns of the landed fetch log, with one row per url.  Outcomes are added in
    ``parts`` writes, so a job that was stopped repeats only requests of the write that it was in.
    """
    spark, sender = urls.sparkSession, transport or HttpTransport()
    spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(log_path)
    log = spark.read.schema(LOG_SCHEMA).parquet(log_path)
    todo = reliable_checkpoint(urls.select("url").where("url <> ''").distinct().join(log.select("url"), "url", "left_anti"))

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("url", pa.string()), ("attempt", pa.int32()), ("status", pa.int32()),
                            ("content_type", pa.string()), ("body", pa.binary()), ("error", pa.string())])
        with ThreadPoolExecutor(OPEN_REQUESTS) as pool:
            for batch in batches:
                for first in range(0, batch.num_rows, OPEN_REQUESTS):
                    some = batch.column(0).slice(first, OPEN_REQUESTS).to_pylist()
                    found = pool.map(lambda url: {"url": url} | _request(url, sender), some)
                    yield pa.RecordBatch.from_pylist(list(found), schema)

    for part in range(parts):
        chosen = todo.where(F.pmod(F.xxhash64("url"), F.lit(parts)) == part)
        found = chosen.repartition(spark.sparkContext.defaultParallelism, "url").mapInArrow(
            request, "url string, attempt int, status int, content_type string, body binary, error string")
        (found.select(F.xxhash64("url").alias("fetch_id"), "url", "attempt", F.current_timestamp().alias("fetched_at"),
                      "status", "content_type", "body", "error").write.mode("append").parquet(log_path))
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
