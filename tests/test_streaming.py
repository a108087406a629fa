import json
import os
import time

from pyspark.sql import functions as F
from tidewire.plans import answers, news
from tidewire.sources.tables import load
from tidewire.streaming import clock
from tidewire.streaming import jobs as S


def _stage(spark, src, dst_dir, name, parts):
    """Copy a landed table into ``parts`` files so a stream sees several arrivals."""
    df = load(spark, src, name)
    df.repartition(parts).write.mode("overwrite").parquet(os.path.join(dst_dir, name))
    return df.schema


def _stage_in_arrival_order(spark, src, dst_dir, name, parts):
    """Land a line table as ``parts`` files in file-name (arrival) order, one file per part."""
    df = load(spark, src, name)
    names = sorted(r.file_name for r in df.select("file_name").distinct().collect())
    size = -(-len(names) // parts)
    for i in range(parts):
        chunk = names[i * size:(i + 1) * size]
        if chunk:
            df.where(F.col("file_name").isin(chunk)).coalesce(1).write.parquet(f"{dst_dir}/{name}/part={i}")
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{dst_dir}/{name}")


def test_revision_stream_equals_batch(spark, sf001, tmp_path):
    lines = _stage_in_arrival_order(spark, sf001, str(tmp_path / "landing"), "news_lines", 4)
    out = str(tmp_path / "out")
    S.start_detect_revisions(lines, out, str(tmp_path / "dead"), str(tmp_path / "ckpt")).awaitTermination()
    batch = {tuple(r) for r in news.detect_revisions(spark, sf001).collect()}
    assert {tuple(r) for r in S.read_revisions(spark, out).collect()} == batch
    dead = spark.read.parquet(str(tmp_path / "dead")).select("source", "file_name", "line_no", "reason").distinct()
    assert dead.count() == news.rejected_events(spark, sf001).where(F.col("source") == "news_lines").count()


def _landed_versions(spark, folder, landings):
    """A stream with one batch per landing; each is a list of (article id, time) and becomes one file."""
    schema = "file_name string, line_no bigint, line string"
    for part, rows in enumerate(landings):
        lines = [(f"news_{part}.jsonl", i + 1, json.dumps({"id": article, "updated_at": at, "url": "u", "content": at}))
                 for i, (article, at) in enumerate(rows)]
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{folder}/part={part}")
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


# Made-up versions: the last landing holds one that is two days late, and one 3 s behind its article.
LATE_LANDINGS = [[(1, "2024-05-29T12:00:00Z"), (2, "2024-05-29T12:00:05Z")],
                 [(1, "2024-05-31T12:00:00Z")],
                 [(1, "2024-05-29T12:00:01Z"), (2, "2024-05-29T12:00:02Z")]]


def test_lines_two_days_late_still_count(spark, tmp_path):
    stream = _landed_versions(spark, str(tmp_path / "landing"), LATE_LANDINGS)
    out = str(tmp_path / "out")
    S.start_detect_revisions(stream, out, str(tmp_path / "dead"), str(tmp_path / "ckpt")).awaitTermination()
    assert sorted((r.id, r.n_versions) for r in S.read_revisions(spark, out).collect()) == [("1", 2), ("2", 2)]


def test_with_a_wait_late_lines_do_not_count(spark, tmp_path):
    stream = _landed_versions(spark, str(tmp_path / "landing"), LATE_LANDINGS + [[(2, "2024-05-29T12:00:04Z")]])
    out = str(tmp_path / "out")
    S.start_detect_revisions(stream, out, str(tmp_path / "dead"), str(tmp_path / "ckpt"), wait_s=1.0).awaitTermination()
    assert [(r.id, r.n_versions) for r in S.read_revisions(spark, out).collect()] == [("2", 2)]


def test_a_late_earlier_version_takes_its_windows_over(spark, tmp_path):
    stream = _landed_versions(spark, str(tmp_path / "landing"), LATE_LANDINGS)
    S.start_index_windowed(stream, str(tmp_path / "index"), str(tmp_path / "ckpt")).awaitTermination()
    rows = S.read_windowed_index(spark, str(tmp_path / "index")).where("source_id = '2'").collect()
    assert {(r.window_start.strftime("%H:%M:%S"), r.content[-3:-1]) for r in rows} == {
        ("11:59:55", "02"), ("12:00:00", "02"), ("12:00:05", "05")}


def test_answer_stream_matches_batch_retrieval(spark, sf001):
    from tidewire.plans import streams
    streamed = {r.question_id: r.doc_ids for r in streams.answer_questions_stream(spark, sf001).collect()}
    batch = {r.question_id: r.doc_ids for r in answers.answer_questions(spark, sf001).collect()}
    assert streamed == batch


def test_merged_stream_matches_batch(spark, sf001, tmp_path):
    staging = str(tmp_path / "landing")
    n_schema = _stage(spark, sf001, staging, "news_lines", 2)
    f_schema = _stage(spark, sf001, staging, "filing_lines", 2)
    q = S.start_merge_sources(spark.readStream.schema(n_schema).parquet(f"{staging}/news_lines"),
                              spark.readStream.schema(f_schema).parquet(f"{staging}/filing_lines"),
                              str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    got = sorted(tuple(r) for r in S.read_merged_records(spark, str(tmp_path / "out")).select(
        "kind", "file_name", "line_no", "record_id", "url", "envelope_key").collect())
    expected = sorted(tuple(r) for r in news.merge_sources(spark, sf001).collect())
    assert got == expected


def test_article_index_stream_keeps_latest_versions(spark, sf001, tmp_path):
    from tidewire.operators import index as IX
    from tidewire.plans import indexing
    staging = str(tmp_path / "landing")
    # Files are landed in arrival order, so later micro-batches carry later versions.
    lines = load(spark, sf001, "news_lines")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    cut = names[len(names) // 2]
    lines.where(F.col("file_name") < cut).write.parquet(f"{staging}/news_lines/part=0")
    lines.where(F.col("file_name") >= cut).write.parquet(f"{staging}/news_lines/part=1")
    stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(f"{staging}/news_lines")
    index_path = str(tmp_path / "index")
    S.start_index_articles(stream, index_path, str(tmp_path / "ckpt")).awaitTermination()
    got = {(r.source_id, r.content) for r in IX.read_stored(spark, index_path, "source_id").collect()}
    expected = {(r.source_id, r.content) for r in indexing.index_articles(spark, sf001).collect()}
    assert got == expected


def test_windowed_index_stream_matches_batch(spark, sf001, tmp_path):
    from tidewire.plans import indexing
    stream = _stage_in_arrival_order(spark, sf001, str(tmp_path / "landing"), "news_lines", 3)
    index_path = str(tmp_path / "index")
    S.start_index_windowed(stream, index_path, str(tmp_path / "ckpt")).awaitTermination()
    fields = ["source_id", "window_start", "split_id", "content"]
    got = {tuple(r) for r in S.read_windowed_index(spark, index_path).select(*fields).collect()}
    assert got == {tuple(r) for r in indexing.index_windowed(spark, sf001).select(*fields).collect()}


def test_filing_index_stream_uploads_every_record(spark, sf001, tmp_path):
    from tidewire.plans import indexing
    staging = str(tmp_path / "landing")
    schema = _stage(spark, sf001, staging, "filing_lines", 2)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{staging}/filing_lines")
    out = str(tmp_path / "out")
    S.start_index_filings(stream, load(spark, sf001, "fetched_pages"), out, str(tmp_path / "ckpt"),
                          dead_letter_path=str(tmp_path / "dead")).awaitTermination()
    records = spark.read.parquet(f"{out}/records")
    expected = {(r.line, r.page_number) for r in indexing.filing_chunks(spark, sf001).collect()}
    assert {(r.line, r.page_number) for r in records.collect()} == expected
    uploads = spark.read.parquet(f"{out}/uploads").collect()
    assert sum(r.n for r in uploads) == records.count()
    assert all(r.status is None for r in uploads)


def test_news_ingest_stream_lands_every_article(spark, sf001, tmp_path):
    staging = str(tmp_path / "landing")
    schema = _stage(spark, sf001, staging, "news_frames", 2)
    frames = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{staging}/news_frames")
    query = S.start_ingest_news(frames, str(tmp_path / "out"), str(tmp_path / "ckpt"))
    query.awaitTermination()
    got = sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect())
    expected = sorted(r.line for r in news.ingest_news(spark, sf001).collect())
    assert got == expected


def test_each_article_has_a_clock_of_its_own(spark, sf001, tmp_path):
    """Cut into any batches, the stream lists the late versions of the batch audit; lines landed twice are told apart."""
    expected = {tuple(r) for r in news.late_events(spark, sf001).collect()}
    copies = load(spark, sf001, "news_lines").count() - load(spark, sf001, "news_lines").dropDuplicates(["file_name", "line_no"]).count()
    for parts in (1, 5):
        run = tmp_path / str(parts)
        lines = _stage_in_arrival_order(spark, sf001, str(run / "landing"), "news_lines", parts)
        clock.start_event_clock(lines, str(run / "out"), str(run / "ckpt")).awaitTermination()
        late = clock.late_versions(spark, str(run / "out"))
        assert {tuple(r) for r in late.select("file_name", "line_no", "id", "updated_at", "max_seen", "lateness_s").collect()} == expected
        repeated = spark.read.parquet(str(run / "out")).where(F.col("verdict") == clock.REPEATED).count()
        assert 0 <= repeated <= copies and len(expected) > 0


def test_late_rows_are_dropped_and_counted(spark, tmp_path):
    landing = str(tmp_path / "landing")
    schema = "file_name string, line_no bigint, line string"

    def land(part, rows):
        lines = [(f"news_{part}.jsonl", i + 1, json.dumps({"id": art, "updated_at": ts, "url": "u"}))
                 for i, (art, ts) in enumerate(rows)]
        spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{landing}/part={part}")

    # Made-up article versions: the third landing holds one version an hour behind the others.
    # Chained stateful operators drop input behind the previous batch's watermark.
    land(0, [(1, "2024-05-29T12:00:00Z"), (1, "2024-05-29T12:00:05Z"), (2, "2024-05-29T12:00:30Z")])
    land(1, [(2, "2024-05-29T12:00:40Z"), (3, "2024-05-29T12:05:00Z")])
    land(2, [(1, "2024-05-29T11:00:00Z"), (3, "2024-05-29T12:05:10Z")])
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(landing)
    late = S.LateRows()
    spark.streams.addListener(late)
    query = S.start_tumbling_collect(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), wait="1 second")
    query.awaitTermination()
    # Events come a little after what they report.
    deadline = time.monotonic() + 30
    while query.id not in late.finished and time.monotonic() < deadline:
        time.sleep(0.1)
    spark.streams.removeListener(late)
    assert late.dropped[query.id] == 1
    emitted = {(r.id, r.n) for r in spark.read.parquet(str(tmp_path / "out")).collect()}
    assert ("1", 2) in emitted and ("1", 1) not in emitted
