import json
import os

from pyspark.sql import functions as F

from tidewire.operators import index as IX
from tidewire.sources.tables import load

DIM = 4
SCHEMA = "batch_id bigint, pos int, action string, id string, content string, meta string, vector array<float>"


def _replay(index_rows, update_rows, dim):
    """Brute-force reference: apply valid writes one by one."""
    state = {r[0]: (r[1], r[2], r[3]) for r in index_rows}
    for b, p, action, i, content, meta, vector in sorted(update_rows, key=lambda r: (r[0], r[1])):
        if not i or action not in IX.ACTIONS or (action == "upload" and vector is None) or (
                vector is not None and len(vector) != dim):
            continue
        if action == "delete":
            state.pop(i, None)
        elif action == "upload" or i not in state:
            state[i] = (content, meta, vector)
        else:
            old = state[i]
            state[i] = tuple(new if new is not None else prev for new, prev in zip((content, meta, vector), old))
    return state


def _as_state(df):
    return {r.id: (r.content, r.meta, None if r.vector is None else [float(x) for x in r.vector]) for r in df.collect()}


def test_upsert_matches_replay_on_odd_rows(spark):
    index_rows = [("a", "A", "{}", [1.0, 0.0, 0.0, 0.0]), ("b", "B", "{}", [0.0, 1.0, 0.0, 0.0]), ("c", "C", None, [0.0, 0.0, 1.0, 0.0])]
    v = [0.5, 0.5, 0.0, 0.0]
    updates = [
        (1, 0, "mergeOrUpload", "a", None, '{"x":1}', None), (1, 1, "delete", "b", None, None, None),
        (1, 2, "mergeOrUpload", "b", "B2", None, None), (1, 3, "upload", "d", "D", "{}", v),
        (2, 0, "upload", "d", "D2", None, v), (2, 1, "mergeOrUpload", "d", None, '{"y":2}', None),
        (2, 2, "upload", "e", "E", "{}", None), (2, 3, "upload", "", "X", "{}", v),
        (2, 4, "replace", "a", "X", "{}", v), (2, 5, "upload", "c", "C2", "{}", [1.0, 2.0]),
        (3, 0, "delete", "zz", None, None, None), (3, 1, "mergeOrUpload", "f", "F", None, None),
        (3, 2, "mergeOrUpload", "f", None, "{}", None), (0, 9, "delete", "a", None, None, None),
    ]
    idx = spark.createDataFrame(index_rows, "id string, content string, meta string, vector array<float>")
    ups = spark.createDataFrame(updates, SCHEMA)
    assert _as_state(IX.upsert_index(idx, ups, DIM)) == _replay(index_rows, updates, DIM)
    reasons = {(r.batch_id, r.pos): r.reason for r in IX.validate_index_updates(ups, DIM).collect()}
    assert reasons == {(2, 2): "missing_vector", (2, 3): "null_id", (2, 4): "bad_action", (2, 5): "wrong_dimension"}


def test_upsert_matches_replay_and_is_idempotent_on_dataset(spark, sf001):
    index, updates = load(spark, sf001, "index_records"), load(spark, sf001, "index_updates")
    once = IX.upsert_index(index, updates)
    expected = _replay([tuple(r) for r in index.collect()], [tuple(r) for r in updates.collect()], 1536)
    assert _as_state(once) == {k: (c, m, None if v is None else [float(x) for x in v]) for k, (c, m, v) in expected.items()}
    assert _as_state(IX.upsert_index(once, updates)) == _as_state(once)


def test_duplicate_writes_reasons(spark):
    idx = spark.createDataFrame([("a", "A", "{}", [1.0, 0.0, 0.0, 0.0])], "id string, content string, meta string, vector array<float>")
    v = [0.0, 1.0, 0.0, 0.0]
    ups = spark.createDataFrame([(1, 0, "upload", "a", "x", "{}", v), (1, 1, "upload", "b", "x", "{}", v),
                                 (2, 0, "upload", "b", "y", "{}", v), (2, 1, "delete", "b", None, None, None)], SCHEMA)
    got = {(r.batch_id, r.pos): r.reason for r in IX.duplicate_index_writes(idx, ups, DIM).collect()}
    assert got == {(1, 0): "in_index", (2, 0): "repeated"}


def test_flatten_metadata_rules():
    flat = json.loads(IX._flatten_text('{"a":{"b":1},"c":["x"],"d":null,"e":{}}'))
    assert flat == {"a_b": 1, "c": "['x']", "d": "None"}
    assert json.loads(IX._flatten_text('{"a_b":1,"a":{"b":2},"t":true}')) == {"a_b": 2, "t": True}
    assert IX._flatten_text("[1]") is None and IX._flatten_text("{bad") is None


def test_upload_batches_cover_every_record_in_id_order(spark, sf001):
    records = load(spark, sf001, "index_records")
    rows = IX.upload_payloads(records, batch_size=5).orderBy("batch").collect()
    ids = [d["id"] for r in rows for d in json.loads(r.payload)["value"]]
    assert ids == sorted(r.id for r in records.collect())
    assert all(r.n <= 5 for r in rows) and [r.batch for r in rows] == list(range(len(rows)))


def test_requests_are_sent_once_and_failed_ones_again(spark, tmp_path):
    class Service:
        """A made-up service that logs every request, refuses one at first and never answers another."""

        def __init__(self, folder):
            self.folder = str(folder)

        def send(self, payload):
            first = json.loads(payload)["value"][0]["id"]
            with open(os.path.join(self.folder, first), "a") as log:
                log.write("x")
            if first == "r06":
                raise OSError("no answer")
            return 503 if first == "r03" and os.path.getsize(os.path.join(self.folder, first)) == 1 else 200

        def requests(self):
            return {name: os.path.getsize(os.path.join(self.folder, name)) for name in os.listdir(self.folder)}

    (tmp_path / "service").mkdir()
    service, log = Service(tmp_path / "service"), str(tmp_path / "log")
    records = spark.createDataFrame([(f"r{k:02}", "text", "{}", [1.0]) for k in range(10)], "id string, content string, meta string, vector array<float>")
    payloads = IX.upload_payloads(records, 3)
    statuses = lambda sent: [r.status for r in sent.orderBy("batch").collect()]
    assert statuses(IX.send_payloads(payloads, log)) == [None] * 4 and service.requests() == {}
    sent = IX.send_payloads(payloads, log, service)
    assert statuses(sent) == statuses(sent) == [200, 503, None, 200]
    assert service.requests() == {"r00": 1, "r03": 1, "r06": 1, "r09": 1}
    assert statuses(IX.send_payloads(payloads, log, service)) == [200, 200, None, 200]
    assert service.requests() == {"r00": 1, "r03": 2, "r06": 2, "r09": 1}


def test_document_store_policies(spark, tmp_path):
    import pytest
    store = str(tmp_path / "store")
    docs = spark.createDataFrame([("a", "x"), ("b", "y")], "id string, content string")
    assert IX.write_document_store(docs, store) == 2
    with pytest.raises(IX.DuplicateDocumentError):
        IX.write_document_store(spark.createDataFrame([("b", "z")], "id string, content string"), store)
    assert IX.write_document_store(spark.createDataFrame([("b", "z")], "id string, content string"), store,
                                   overwrite=True) == 1
    latest = {r.id: r.content for r in IX.read_stored(spark, store).collect()}
    assert latest == {"a": "x", "b": "z"}


def test_a_small_change_rewrites_its_partition_only(spark, tmp_path):
    path = str(tmp_path / "table")
    files = lambda: {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}
    rows = spark.range(1000).select(F.col("id").cast("string").alias("id"), F.lit("old").alias("content"))
    IX.store_changes(rows, lambda stored: rows, path, buckets=16)
    before = files()
    one = rows.where("id = '7'").withColumn("content", F.lit("new"))
    for _ in range(2):
        IX.store_changes(one, lambda stored: stored.where("id <> '7'").unionByName(one), path, buckets=16)
        assert len({os.path.dirname(name) for name in before - files()}) == 1
        stored = IX.read_stored(spark, path)
        assert stored.count() == 1000 and [r.id for r in stored.where("content = 'new'").collect()] == ["7"]
    # All rows of every partition deleted: the table is empty, not missing.
    IX.store_changes(rows, lambda stored: stored.limit(0), path, buckets=16)
    assert IX.read_stored(spark, path).count() == 0 and IX.read_stored(spark, str(tmp_path / "none")) is None
    IX.store_changes(one, lambda stored: stored.unionByName(one), path, buckets=16)
    assert [r.id for r in IX.read_stored(spark, path).collect()] == ["7"]
