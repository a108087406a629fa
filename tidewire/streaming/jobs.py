"""Streaming jobs.

Each ``start_*`` function starts a query with its own checkpoint folder and
returns the ``StreamingQuery``; state (seen filing ids, open windows) lives in
the checkpoint, so a stopped query resumes without repeating or losing output.
Sinks are idempotent: file sinks commit by batch, and ``foreachBatch`` writers
overwrite the folder of their own batch id or merge their rows into a stored table,
where a replayed batch changes nothing.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewire.operators import articles as A
from tidewire.operators import decode as D
from tidewire.operators import filings as FL
from tidewire.operators import index as IX
from tidewire.operators import windows as W
from tidewire.session import reliable_checkpoint
from tidewire.sources import news as N

FIRST_SIGHTING_SCHEMA = ("id string, snapshot_id bigint, pos int, poll_ts timestamp, title string, "
                         "link string, cik string, form_type string")


# ------------------------------------------------------------------ filings

def _first_sighting(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = pd.concat(list(batches))
    if state.exists:
        return
    first = rows.sort_values(["poll_ts", "snapshot_id", "pos"], kind="stable").head(1)
    state.update((True,))
    yield first


def dedupe_filings_stream(entries: DataFrame) -> DataFrame:
    """First sighting of every filing id, for ever: seen ids are kept in checkpointed state."""
    return entries.groupBy("id").applyInPandasWithState(
        _first_sighting, FIRST_SIGHTING_SCHEMA, "seen boolean", "append", GroupStateTimeout.NoTimeout)


def _expiring(expiry: pd.Timedelta):
    def emit(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(list(batches)).sort_values(["poll_ts", "snapshot_id", "pos"], kind="stable")
        last = pd.Timestamp(state.get[0]) if state.exists else None
        keep = []
        for t in rows["poll_ts"]:
            ok = last is None or (t - last) >= expiry
            keep.append(ok)
            if ok:
                last = t
        state.update((last.to_pydatetime(),))
        state.setTimeoutTimestamp(int(last.timestamp() * 1000) + int(expiry.total_seconds() * 1000))
        out = rows[keep]
        if len(out):
            yield out
    return emit


def dedupe_expiring_stream(entries: DataFrame, expiry_s: float = 3600.0, delay: str = "10 minutes") -> DataFrame:
    """Deduplicate with bounded state: an id's state is dropped once the watermark passes its expiry."""
    schema = "id string, snapshot_id bigint, pos int, poll_ts timestamp, title string, form_type string"
    return (entries.select("id", "snapshot_id", "pos", "poll_ts", "title", "form_type")
            .withWatermark("poll_ts", delay).groupBy("id")
            .applyInPandasWithState(_expiring(pd.Timedelta(seconds=expiry_s)), schema, "last timestamp",
                                    "append", GroupStateTimeout.EventTimeTimeout))


def start_dedupe_filings(snapshots: DataFrame, out_path: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Parse polled feed snapshots, keep first sightings, and append them to Parquet."""
    firsts = dedupe_filings_stream(FL.feed_entries(snapshots))
    return (firsts.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------------------------ news

_VERSIONS = "article_key string, updated_at timestamp, file_name string, line_no bigint, batch bigint, day date"


def start_detect_revisions(lines: DataFrame, out_path: str, dead_letter_path: str, checkpoint: str,
                           wait_s: float | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Windows with several versions of an article, counted again when a line for them arrives, however late.

    Each batch lands its versions by day and writes the windows they are in, counted over all batches so
    far; of the landed days only those from its earliest version on are read.  ``read_revisions`` gives
    the newest counts.  With ``wait_s``, a version does not count when its article had a version newer by
    more than so many seconds before it.  Refused lines go to the dead-letter folder.
    """
    def recount(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_dead_letters(batch, "news_lines", dead_letter_path, batch_id)
        versions = A.landed_versions(batch).drop("id").withColumn("day", F.to_date("updated_at"))
        versions.write.mode("overwrite").partitionBy("day").parquet(f"{out_path}/versions/batch={batch_id}")
        landed = spark.read.schema(_VERSIONS).parquet(f"{out_path}/versions").where(F.col("batch") <= batch_id)
        new = landed.where(F.col("batch") == batch_id)
        # A window that holds the earliest version can have begun on the day before.
        since = new.agg(F.date_sub(F.min("day"), 1)).first()[0]
        history = landed.where(F.col("day") >= F.lit(since)).join(new.select("article_key").distinct(), "article_key", "left_semi")
        history = D.distinct_lines(history)
        revised = W.detect_revisions(history if wait_s is None else W.in_time(history, wait_s))
        revised.join(W.article_windows(new), ["id", "window_start"], "left_semi").write.mode("overwrite") \
            .parquet(f"{out_path}/revisions/batch={batch_id}")

    return (lines.writeStream.foreachBatch(recount).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_revisions(spark: SparkSession, out_path: str) -> DataFrame:
    """The newest count of every window that ``start_detect_revisions`` has written."""
    counts = spark.read.schema("id string, window_start timestamp, window_end timestamp, n_versions bigint, batch bigint") \
        .parquet(f"{out_path}/revisions")
    return counts.groupBy("id", "window_start", "window_end").agg(F.max_by("n_versions", "batch").alias("n_versions"))


def start_ingest_news(frames: DataFrame, out_path: str, checkpoint: str, tickers=("*",),
                      trigger: dict | None = None) -> StreamingQuery:
    """Article JSON lines written to a folder per first symbol; unparsable frames are counted."""
    from tidewire.functions import json as J
    unparsable = J.as_array(J.parse_single_value(F.col("frame"))).isNull()
    observed = frames.observe("frames", F.count(F.lit(1)).alias("frames"),
                              F.sum(F.when(unparsable, 1).otherwise(0)).alias("unparsable_frames"))
    lines = N.article_lines(observed, list(tickers)).select(F.coalesce("key", F.lit("_none")).alias("key"), "line")
    return (lines.writeStream.format("text").partitionBy("key").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------------------------ index

def write_dead_letters(batch: DataFrame, source: str, path: str | None, batch_id: int) -> None:
    """Refused lines of one micro-batch, in the folder of its batch id (a replay rewrites it)."""
    if path:
        D.rejected_events(batch, source).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def start_index_articles(lines: DataFrame, index_path: str, checkpoint: str, embedder=None,
                         trigger: dict | None = None, dead_letter_path: str | None = None) -> StreamingQuery:
    """Upsert each batch's latest article chunks into a stored index.

    An article's chunks are replaced when the batch holds a later arrival of it.  Only the
    partitions of the batch's articles are rewritten.
    """
    from tidewire.operators.models import embed_distinct
    from tidewire.plans.indexing import article_chunks

    def upsert(batch: DataFrame, batch_id: int) -> None:
        chunks = article_chunks(D.decoded_records(batch, "news_lines"))
        # Compared and written below: kept, so that each text is embedded once.
        fresh = reliable_checkpoint(embed_distinct(chunks, "content", embedder)
                                    .withColumn("arrival", F.struct("file_name", "line_no")))

        def latest(stored: DataFrame | None) -> DataFrame:
            chunks = fresh if stored is None else stored.unionByName(fresh)
            newest = chunks.groupBy("source_id").agg(F.max("arrival").alias("arrival"))
            return chunks.join(newest, ["source_id", "arrival"], "left_semi").select(fresh.columns)

        IX.store_changes(fresh, latest, index_path, "source_id")
        write_dead_letters(batch, "news_lines", dead_letter_path, batch_id)

    return (lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_answer_questions(questions: DataFrame, index: DataFrame, out_path: str, checkpoint: str,
                           embedder=None, generator=None, k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Answer questions as they arrive; each batch's answers land in the folder of its batch id."""
    from tidewire.plans.answers import answer_questions_from

    def answer(batch: DataFrame, batch_id: int) -> None:
        answered = answer_questions_from(index, batch, embedder, generator, k)
        answered.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return (questions.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


# ------------------------------------------------------------------ filing ingestion

def start_ingest_filings(snapshots: DataFrame, ticker_files: DataFrame, fetched_pages: DataFrame, out_path: str,
                         failures_path: str, checkpoint: str, trigger: dict | None = None
                         ) -> tuple[StreamingQuery, StreamingQuery]:
    """Feed polls to ``[ticker, filing]`` JSON lines; first sightings are kept in checkpointed state.

    The ticker file is parsed once per run and cached; each batch of first
    sightings joins it (a size-checked broadcast) and resolves the insider
    fallback against the fetch log.  Snapshots that fail to parse are logged
    by a second query on the same source.
    """
    dimension = FL.ticker_dimension(ticker_files).cache()
    firsts = dedupe_filings_stream(FL.feed_entries(snapshots))

    def land(batch: DataFrame, batch_id: int) -> None:
        from tidewire.sources import fetch as FE
        tickers = FL.filing_tickers(batch, dimension)
        fetched = FE.fetch_for(fetched_pages, FL.fallback_candidates(tickers), "submission_url")
        FL.ingest_filings(batch, dimension, fetched, tickers).select("ticker", "line").write.mode("overwrite") \
            .partitionBy("ticker").text(f"{out_path}/batch={batch_id}")

    trig = trigger or {"availableNow": True}
    lines = (firsts.writeStream.foreachBatch(land).option("checkpointLocation", f"{checkpoint}/lines")
             .trigger(**trig).start())
    failures = (FL.unparsed_snapshots(snapshots).writeStream.format("parquet").option("path", failures_path)
                .option("checkpointLocation", f"{checkpoint}/failures").trigger(**trig).start())
    return lines, failures


# ------------------------------------------------------------------ merged sources

def merged_records_stream(news_lines: DataFrame, filing_lines: DataFrame) -> DataFrame:
    """Both line streams as one record stream tagged by kind (envelope decoding for news, batch for filings)."""
    from tidewire.functions import json as J

    def tagged(lines, kind, mode):
        decoded = D.accepted(D.classify_lines(lines, None, mode))
        return decoded.select(F.lit(kind).alias("kind"), "file_name", "line_no",
                              J.text_value(F.col("rec")["id"]).alias("record_id"), "url", "envelope_key")
    return tagged(news_lines, "news", D.ENVELOPE).unionByName(tagged(filing_lines, "filing", D.BATCH))


def start_merge_sources(news_lines: DataFrame, filing_lines: DataFrame, out_path: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Append the merged records to Parquet; no state is kept, so a line landed twice is written twice.

    ``read_merged_records`` gives each line once.
    """
    return (merged_records_stream(news_lines, filing_lines).writeStream.format("parquet")
            .option("path", out_path).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_merged_records(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).dropDuplicates(["kind", "file_name", "line_no"])


def start_index_pages(lines: DataFrame, fetched_pages: DataFrame, out_path: str, checkpoint: str,
                      embedder=None, trigger: dict | None = None, dead_letter_path: str | None = None
                      ) -> StreamingQuery:
    """Index article pages as lines arrive; each batch fetches its distinct urls once."""
    from tidewire.plans.indexing import page_chunks

    def index(batch: DataFrame, batch_id: int) -> None:
        page_chunks(batch, fetched_pages, embedder).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")
        write_dead_letters(batch, "news_lines", dead_letter_path, batch_id)

    return (lines.writeStream.foreachBatch(index).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


class LateRows(StreamingQueryListener):
    """Counts the rows that queries drop behind their watermark, over their whole run.

    Add it with ``spark.streams.addListener`` before the query starts; ``dropped`` is by query id,
    and final for the queries in ``finished``.
    """

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.finished: set[str] = set()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.dropped[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.finished.add(str(event.id))


# ------------------------------------------------------------------ windowed collections and index

def watermarked_versions(lines: DataFrame, wait: str) -> DataFrame:
    """Decoded article versions with an event-time watermark; rows landed twice count once."""
    decoded = D.accepted(D.classify_lines(lines, "news_lines"))
    return (A.article_versions(decoded).withWatermark("updated_at", wait)
            .dropDuplicatesWithinWatermark(D.LINE_KEY))


def tumbling_stream(lines: DataFrame, wait: str = "1 second", length_s: int = 19,
                    align_to: str = "2024-05-29T01:00:00Z") -> DataFrame:
    """Each article's versions per tumbling window, emitted once the wait has passed the window end."""
    return W.tumbling_collect(watermarked_versions(lines, wait), length_s, align_to)


def start_index_windowed(lines: DataFrame, index_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The first version per article and sliding window, upserted per micro-batch.

    A line that arrives late, however late, takes its window over when it is the earlier version.
    ``read_windowed_index`` gives the passages.
    """
    from tidewire.plans.indexing import first_window_versions

    def upsert(batch: DataFrame, batch_id: int) -> None:
        found = reliable_checkpoint(first_window_versions(D.decoded_records(batch, "news_lines")))
        key = ["id", "window_start"]
        rest = [c for c in found.columns if c not in key]

        def earliest(stored: DataFrame | None) -> DataFrame:
            rows = found if stored is None else stored.unionByName(found)
            first = F.min_by(F.struct(*rest), F.struct("updated_at", "file_name", "line_no")).alias("first")
            return rows.groupBy(*key).agg(first).select(*key, "first.*")

        IX.store_changes(found, earliest, index_path)

    return (lines.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_windowed_index(spark: SparkSession, index_path: str) -> DataFrame:
    """Passages of the first versions in a windowed index."""
    from tidewire.plans.indexing import windowed_chunks
    return windowed_chunks(IX.read_stored(spark, index_path))


def start_index_filings(lines: DataFrame, fetched_pages: DataFrame, out_path: str, checkpoint: str,
                        embedder=None, transport=None, batch_size: int = 24, trigger: dict | None = None,
                        dead_letter_path: str | None = None) -> StreamingQuery:
    """Index filing submissions as filing lines arrive and upload every record in batches.

    Each micro-batch writes its index records (all surviving elements, not only
    the first), the status of every upload request (failed batches keep a
    non-success or null status), and its refused lines.
    """
    from tidewire.operators.models import embed_distinct
    from tidewire.plans.indexing import filing_chunks_from

    def index(batch: DataFrame, batch_id: int) -> None:
        from tidewire.functions.ids import document_id
        chunks = embed_distinct(filing_chunks_from(batch, fetched_pages), "content", embedder)
        records = chunks.select(document_id(F.col("line"), F.col("page_number"), F.col("content")).alias("id"),
                                "line", "page_number", "content", "meta", "vector")
        records.write.mode("overwrite").parquet(f"{out_path}/records/batch={batch_id}")
        stored = batch.sparkSession.read.parquet(f"{out_path}/records/batch={batch_id}")
        sent = IX.send_payloads(IX.upload_payloads(stored, batch_size), f"{out_path}/requests/batch={batch_id}", transport)
        sent.select("batch", "n", "status").write.mode("overwrite").parquet(f"{out_path}/uploads/batch={batch_id}")
        write_dead_letters(batch, "filing_lines", dead_letter_path, batch_id)

    return (lines.writeStream.foreachBatch(index).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def start_tumbling_collect(lines: DataFrame, out_path: str, checkpoint: str, wait: str = "1 second",
                           trigger: dict | None = None) -> StreamingQuery:
    """Tumbling windows of article versions to Parquet, each emitted once its wait has passed.

    Versions arriving behind the watermark are dropped; a ``LateRows`` listener
    counts them.  With the deduplication and the
    window as two chained stateful steps, input is judged against the previous
    micro-batch's watermark, so a stale version is dropped once a whole batch
    has moved the watermark past it.
    """
    return (tumbling_stream(lines, wait).writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append")
            .trigger(**(trigger or {"availableNow": True})).start())
