"""Jobs over both feeds, index write reports and merged rankings, on made-up rows with hand-written results."""

import datetime as dt
import json
import random
import shutil

import pytest

from tidewire.operators import filings as FL
from tidewire.operators import index as IX
from tidewire.operators import retrieval as R
from tidewire.plans import answers, feeds, indexing, news
from tidewire.sources.bus import decode_bus_records
from tidewire.sources.tables import load

UPDATES = "batch_id long, pos int, action string, id string, content string, meta string, vector array<float>"


def test_bus_records_are_decoded_once_each(spark):
    rows = [("news", 0, 1, b'"QVTX"', b'{"url":"u"}'), ("news", 0, 1, b'"QVTX"', b'{"url":"u"}'), ("news", 0, 2, b"QVTX", b'{"url":'),
            ("news", 0, 3, None, None), ("filings", 0, 1, None, b'["A",{"link":"v"}]')]
    records = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    found = sorted((r.topic, r.offset, r.key, r.url, r.reason) for r in decode_bus_records(records).collect())
    assert found == [("filings", 1, None, "v", None), ("news", 1, "QVTX", "u", None), ("news", 2, "QVTX", None, "bad_json")]


def test_gap_is_a_poll_without_any_known_filing(spark):
    at = lambda day, hour: dt.datetime(2024, 5, day, hour)
    rows = [("a", 1, at(28, 1)), ("b", 1, at(28, 1)), ("b", 2, at(28, 2)), ("c", 2, at(28, 2)), ("d", 3, at(28, 3)), ("d", 3, at(28, 3)),
            ("e", 5, at(30, 1)), ("f", 5, at(30, 1)), ("a", 6, at(30, 2)), ("g", 6, at(30, 2)), (None, 7, at(30, 3))]
    gaps = FL.feed_gaps(spark.createDataFrame(rows, "id string, snapshot_id long, poll_ts timestamp"))
    assert sorted((r.snapshot_id, r.previous_snapshot_id, r.n_filings) for r in gaps.collect()) == [(3, 2, 1), (5, 3, 2)]


def _replayed(stored, updates):
    """The report by applying one write after the other."""
    held, report = set(stored), {}
    for batch, _, action, ident, _, _, vector in sorted(updates, key=lambda u: u[:2]):
        row = report.setdefault(batch, [0] * 6)
        row[0] += 1
        if not ident or (action == "upload" and vector is None):
            row[1] += 1
        elif action == "delete":
            row[4 if ident in held else 5] += 1
            held.discard(ident)
        else:
            row[3 if ident in held else 2] += 1
            held.add(ident)
        report[batch] = row[:6] + [len(held)]
    return report


def test_write_report_equals_a_replay_and_is_applied_once(spark, tmp_path):
    draw = random.Random(5)
    updates = [(batch, pos, draw.choice(["upload", "mergeOrUpload", "delete"]), draw.choice(["a", "b", "c", "d", None]), "t", "{}",
                draw.choice([[1.0], [1.0], None])) for batch in [3, 999, 1000, 1001, 2500, 7000] for pos in range(6)]
    index = spark.createDataFrame([("a", "t", "{}", [1.0]), ("z", "t", "{}", [1.0])], "id string, content string, meta string, vector array<float>")
    writes = spark.createDataFrame(updates, UPDATES)
    found = {r[0]: list(r[1:]) for r in IX.report_index_updates(index, writes, 1).collect()}
    assert found == _replayed(["a", "z"], updates)

    root = str(tmp_path / "index")
    IX.store_changes(index, lambda stored: index, f"{root}/index")
    # The first run is stopped when its changes were written and its report was not.
    IX.store_updates(writes.where("batch_id < 1001"), root, 1, 1)
    shutil.rmtree(f"{root}/reports")
    first = IX.store_updates(writes.where("batch_id < 1001"), root, 1, 1).collect()
    again = IX.store_updates(writes, root, 2, 1)
    assert sorted(IX.store_updates(writes, root, 1, 1).collect()) == sorted(first)
    assert {r.batch_id for r in first} == {3, 999, 1000} and {r.batch_id for r in again.collect()} == {1001, 2500, 7000}
    assert {r[0]: list(r[1:]) for r in first + again.collect()} == found
    assert IX.read_stored(spark, f"{root}/index").count() == found[7000][-1]


def test_report_ends_with_the_size_of_the_updated_index(spark, sf001):
    report = indexing.apply_index_updates(spark, sf001).orderBy("batch_id").collect()
    assert report[-1].index_size == indexing.upsert_index(spark, sf001).count()
    assert all(r.n_rows == r.n_refused + r.n_inserted + r.n_replaced + r.n_deleted + r.n_absent for r in report)


def test_rankings_are_fused_by_reciprocal_ranks(spark):
    schema = "question_id long, rank int, id string, score double"
    one = spark.createDataFrame([(1, 1, "a", 9.0), (1, 2, "b", 8.0), (2, 1, "x", 1.0)], schema)
    two = spark.createDataFrame([(1, 1, "b", 9.0), (1, 2, "c", 8.0), (1, 3, "a", 7.0)], schema)
    found = {(r.question_id, r.rank): (r.id, r.score) for r in R.fused_topk([one, two], 2).collect()}
    assert found == {(1, 1): ("b", pytest.approx(1 / 62 + 1 / 61)), (1, 2): ("a", pytest.approx(1 / 61 + 1 / 63)), (2, 1): ("x", 1 / 61)}


def test_records_without_direction_have_no_cell(spark, tmp_path):
    vectors = [[1.0, 0.0], [0.9, 0.1], [0.0, 1.0], [0.0, 0.0], [float("nan"), 1.0], [1.0], [None, 1.0]]
    index = spark.createDataFrame([(str(k), v) for k, v in enumerate(vectors)], "id string, vector array<float>")
    R.write_cell_index(index, str(tmp_path), 2, 2)
    cells = {r.id: r.cell for r in R.read_cell_index(spark, str(tmp_path)).records.collect()}
    assert len(cells) == 7 and cells["0"] == cells["1"] != cells["2"] is not None
    assert {cells[k] for k in "3456"} == {None}


def test_unfinished_training_is_reported(spark):
    draw = random.Random(2)
    index = spark.createDataFrame([(str(k), [draw.gauss(0, 1), draw.gauss(0, 1)]) for k in range(300)], "id string, vector array<float>")
    with pytest.warns(UserWarning, match="nearer to other cells"):
        assert not R.train_centroids(index, 5, 2, max_turns=2).converged


def test_page_metadata_wins_over_the_lines(spark, sf001):
    own = {(r.file_name, r.line_no): r.meta for r in news.document_metadata(spark, sf001).collect()}
    rows = feeds.merge_page_metadata(spark, sf001).collect()
    assert rows
    for r in rows:
        page = {"url": json.dumps(r.url), "content_type": json.dumps(r.content_type)}
        assert r.meta == own[r.file_name, r.line_no] | page


def test_only_older_chunks_are_stale(spark, sf001):
    latest = {str(r.id): r.updated_at for r in news.latest_articles(spark, sf001).collect()}
    expected = set()
    for r in load(spark, sf001, "index_records").select("id", "meta").collect():
        meta = json.loads(r.meta)
        if meta.get("kind") == "news" and str(meta.get("source_id")) in latest:
            text = meta.get("updated_at")
            at = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ") if text else None
            if at is None or at < latest[str(meta["source_id"])]:
                expected.add((r.id, at))
    assert {(r.id, r.indexed_at) for r in indexing.stale_index_records(spark, sf001).collect()} == expected


def test_hybrid_search_ranks_each_question_from_one(spark, sf001):
    rows = answers.hybrid_topk(spark, sf001, k=2, depth=5).collect()
    assert rows and {r.rank for r in rows} == {1, 2}
