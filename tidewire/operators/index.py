"""The vector index as a table: validation, upserts, duplicate checks, lookups and uploads.

An index record is ``id string, content string, meta string, vector array<float>``
with a fixed vector dimension.  Batches of writes are applied with aggregates
and one join instead of a row-by-row replay: for every id, the last upload or
delete resets the record and later merges overlay their non-null fields.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewire.functions.udf import vectorized
from tidewire.operators.models import EMBEDDING_DIM
from tidewire.session import reliable_checkpoint

ACTIONS = ("upload", "mergeOrUpload", "delete")
FIELDS = ("content", "meta", "vector")


def validation_reason(dim: int = EMBEDDING_DIM):
    action, vector, ident = F.col("action"), F.col("vector"), F.col("id")
    return (F.when(ident.isNull() | (ident == ""), "null_id")
            .when(~F.coalesce(action.isin(*ACTIONS), F.lit(False)), "bad_action")
            .when((action == "upload") & vector.isNull(), "missing_vector")
            .when(vector.isNotNull() & (F.size(vector) != dim), "wrong_dimension"))


def validate_index_updates(updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Quarantine rows: one per failing write with its first failing check."""
    checked = updates.withColumn("reason", validation_reason(dim))
    return checked.where(F.col("reason").isNotNull()).select("batch_id", "pos", "id", "reason")


def valid_updates(updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    return updates.where(validation_reason(dim).isNull())


def upsert_index(index: DataFrame, updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """The index after applying valid writes in (batch_id, pos) order.

    upload replaces the record, delete removes it, mergeOrUpload overlays its
    non-null fields (or inserts the row when the id is absent).  Per id, the
    last reset (upload/delete) and the last non-null merged value of each
    field are partial aggregates, so a hot id is combined map-side.
    """
    ops = valid_updates(updates, dim).withColumn("seq", F.struct("batch_id", "pos"))
    is_reset = F.col("action").isin("upload", "delete")
    is_merge = F.col("action") == "mergeOrUpload"
    aggs = [F.max_by(F.struct("seq", "action", *FIELDS), F.when(is_reset, F.col("seq"))).alias("reset"),
            F.max(F.when(is_merge, F.col("seq"))).alias("last_merge")]
    for f in FIELDS:
        aggs.append(F.max_by(F.struct("seq", F.col(f).alias("v")),
                             F.when(is_merge & F.col(f).isNotNull(), F.col("seq"))).alias(f"m_{f}"))
    per_id = ops.groupBy("id").agg(*aggs)
    # Stored records look their id up in the per-id summary, which adaptive execution
    # broadcasts while it is small; ids new to the index come from the summary alone.
    present = index.select("id").join(per_id.select("id"), "id", "left_semi")
    stored = index.select("id", *[F.col(f).alias(f"old_{f}") for f in FIELDS], F.lit(True).alias("_stored"))
    touched = stored.join(per_id, "id", "left")
    inserted = per_id.join(present, "id", "left_anti").select(
        "id", *[F.lit(None).cast(index.schema[f].dataType).alias(f"old_{f}") for f in FIELDS],
        F.lit(None).cast("boolean").alias("_stored"), *[c for c in per_id.columns if c != "id"])
    joined = touched.unionByName(inserted)
    reset, has_reset = F.col("reset"), F.col("reset").isNotNull()
    base_present = F.when(has_reset, reset["action"] == "upload").otherwise(F.coalesce(F.col("_stored"), F.lit(False)))
    merged_after = F.col("last_merge").isNotNull() & (~has_reset | (F.col("last_merge") > reset["seq"]))
    out = []
    for f in FIELDS:
        base = F.when(has_reset, F.when(reset["action"] == "upload", reset[f])).otherwise(F.col(f"old_{f}"))
        m = F.col(f"m_{f}")
        late = m.isNotNull() & (~has_reset | (m["seq"] > reset["seq"]))
        out.append(F.when(late, m["v"]).otherwise(base).alias(f))
    return joined.where(base_present | merged_after).select("id", *out)


def duplicate_index_writes(index: DataFrame, updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Valid uploads the fail-on-duplicate policy refuses: ids already indexed, or repeated."""
    uploads = valid_updates(updates, dim).where(F.col("action") == "upload").select("batch_id", "pos", "id")
    upload_ids = uploads.select("id").distinct()
    known = index.select("id").join(upload_ids, "id", "left_semi").withColumn("_in_index", F.lit(True))
    first = uploads.groupBy("id").agg(F.min(F.struct("batch_id", "pos")).alias("_first"))
    tagged = uploads.join(known, "id", "left").join(first, "id", "left")
    reason = (F.when(F.col("_in_index").isNotNull(), "in_index")
              .when(F.struct("batch_id", "pos") > F.col("_first"), "repeated"))
    return tagged.select("batch_id", "pos", "id", reason.alias("reason")).where(F.col("reason").isNotNull())


def index_lookup(index: DataFrame, updates: DataFrame) -> DataFrame:
    """Stored records for the ids incoming writes touch (exact key match)."""
    ids = updates.select("id").where(F.col("id").isNotNull()).distinct()
    return index.join(ids, "id", "left_semi").select("id", "content", "meta")


# An id's writes, and the batches' sizes, are followed through spans of so many batches, then from span to span.
SPAN_BATCHES = 1000


def _counted_up(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Running sum of ``value`` in ``batch_id`` order, within each span and over the spans before it."""
    span = F.floor(F.col("batch_id") / SPAN_BATCHES)
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(span.alias("_span")).agg(F.sum(value).alias("_sum"))
    spans = spans.select("_span", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = F.sum(value).over(Window.partitionBy("_span").orderBy("batch_id"))
    return rows.withColumn("_span", span).withColumn(name, within).join(spans, "_span").withColumn(
        name, F.col(name) + F.col("_start")).drop("_span", "_start")


def report_index_updates(index: DataFrame, updates: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """What each batch of writes did to the index, and how many records the index then holds.

    Whether a write finds its id depends only on the valid write to that id before it,
    or on the stored index when there is none.
    """
    writes = updates.select("batch_id", "pos", "id", "action", validation_reason(dim).isNotNull().alias("refused"))
    valid = writes.where(~F.col("refused")).withColumn("_span", F.floor(F.col("batch_id") / SPAN_BATCHES))
    in_span = Window.partitionBy("id", "_span").orderBy("batch_id", "pos")
    ends = valid.groupBy("id", "_span").agg(F.max_by("action", F.struct("batch_id", "pos")).alias("_end"))
    starts = ends.select("id", "_span", F.lag("_end").over(Window.partitionBy("id").orderBy("_span")).alias("_before"))
    stored = index.select("id").join(valid.select("id").distinct(), "id", "left_semi").withColumn("_stored", F.lit(True))
    previous = F.coalesce("_previous", "_before")
    followed = (valid.withColumn("_previous", F.lag("action").over(in_span)).join(starts, ["id", "_span"]).join(stored, "id", "left")
                .select("batch_id", "action", F.coalesce(previous != "delete", "_stored", F.lit(False)).alias("present")))
    refused = writes.where("refused").select("batch_id", F.lit("refused").alias("action"), F.lit(False).alias("present"))
    outcomes = {"n_refused": "action = 'refused'", "n_inserted": "action IN ('upload', 'mergeOrUpload') AND NOT present",
                "n_replaced": "action IN ('upload', 'mergeOrUpload') AND present",
                "n_deleted": "action = 'delete' AND present", "n_absent": "action = 'delete' AND NOT present"}
    batches = followed.unionByName(refused).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.count_if(F.expr(test)).alias(name) for name, test in outcomes.items()])
    sized = _counted_up(batches.withColumn("_grown", F.col("n_inserted") - F.col("n_deleted")), "_grown", "index_size")
    records = index.agg(F.count(F.lit(1))).scalar()
    return sized.select("batch_id", "n_rows", *outcomes, (F.col("index_size") + records).alias("index_size"))


class _Object(dict):
    """A parsed JSON object that also knows its ``leaves``: (joined path, value) in document order."""

    def __init__(self, pairs: list[tuple[str, object]]):
        super().__init__(pairs)
        self.leaves = []
        for key, value in self.items():
            if isinstance(value, _Object):
                self.leaves += [(f"{key}_{path}", leaf) for path, leaf in value.leaves]
            else:
                self.leaves.append((key, str(value) if value is None or isinstance(value, list) else value))


def _flatten_text(meta: str) -> str | None:
    """Nested keys joined with ``_``, the later of equal paths kept; lists and nulls as Python text."""
    try:
        parsed = json.loads(meta, object_pairs_hook=_Object)
    except ValueError:
        return None
    return json.dumps(dict(parsed.leaves), ensure_ascii=False) if isinstance(parsed, _Object) else None


@vectorized("string")
def flatten_json(meta: pd.Series) -> pd.Series:
    """Flatten a JSON object text (null when the text is not a JSON object)."""
    return meta.map(_flatten_text, na_action="ignore")


def flatten_metadata(index: DataFrame) -> DataFrame:
    flat = index.select("id", flatten_json(F.col("meta")).alias("flat"))
    return flat.where(F.col("flat").isNotNull())


def with_global_order(df: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Add a dense 0-based ``row_idx`` in ``key`` order without gathering rows in one task.

    Rows are range-partitioned and sorted by key; per-partition counts (one
    row per partition) give each partition's offset.  The ranges come from a
    sample, so the partitioned rows are kept: counting and numbering see the same.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = reliable_checkpoint(df.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    return local.join(F.broadcast(offsets), "_part").withColumn(
        "row_idx", F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")


def upload_payloads(records: DataFrame, batch_size: int = 24) -> DataFrame:
    """Index records grouped by id into upload requests."""
    ordered = with_global_order(records.select("id", "content", "meta", "vector"), "id")
    doc = F.struct(F.lit("upload").alias("@search.action"), "id", "content", "meta", "vector")
    batched = ordered.withColumn("batch", F.floor(F.col("row_idx") / batch_size).cast("bigint"))
    grouped = batched.groupBy("batch").agg(
        F.array_sort(F.collect_list(F.struct("row_idx", doc.alias("d")))).alias("docs"))
    return grouped.select(
        "batch", F.size("docs").cast("int").alias("n"),
        F.to_json(F.struct(F.transform("docs", lambda x: x["d"]).alias("value")),
                  {"ignoreNullFields": "false"}).alias("payload"))


def send_payloads(payloads: DataFrame, log_path: str, transport=None) -> DataFrame:
    """Post each request through ``transport.send(payload) -> status`` and add the service's ``status``.

    The statuses are a stored table: a task's are committed with the task, and reading the result sends nothing.
    Called again with one log, only requests without a success (2xx) there are sent.  The status is null when
    the service did not answer, and without a transport, when nothing is sent.
    """
    if transport is None:
        return payloads.withColumn("status", F.lit(None).cast("int"))
    spark, schema = payloads.sparkSession, "batch long, status int, sent_at timestamp"
    waiting = payloads
    if path_exists(spark, log_path):
        waiting = payloads.join(spark.read.schema(schema).parquet(log_path).where("status BETWEEN 200 AND 299"), "batch", "left_anti")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            statuses = []
            for payload in requests["payload"]:
                try:
                    statuses.append(int(transport.send(payload)))
                except Exception:
                    statuses.append(None)
            yield pd.DataFrame({"batch": requests["batch"], "status": pd.array(statuses, dtype="Int32"), "sent_at": pd.Timestamp.now("UTC")})

    waiting.select("batch", "payload").mapInPandas(send, schema).write.mode("append").parquet(log_path)
    answers = spark.read.schema(schema).parquet(log_path).groupBy("batch").agg(F.max_by(F.struct("status"), "sent_at").alias("last"))
    return payloads.join(answers, "batch", "left").select("batch", "n", "payload", "last.status")


# ------------------------------------------------------------------ stored tables

#: Partitions of a stored table; all its writers use one number.
BUCKETS = 256


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def _partitions(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of a stored table with their ``bucket``; one in each partition has no key."""
    if not path_exists(spark, path):
        return None
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)
    return spark.read.parquet(path) if any(entry.getPath().getName().startswith("bucket=") for entry in found) else None


def read_stored(spark: SparkSession, path: str, key: str = "id") -> DataFrame | None:
    """The rows of a table that ``store_changes`` wrote, or None where there is none."""
    stored = _partitions(spark, path)
    return None if stored is None else stored.where(F.col(key).isNotNull()).drop("bucket")


def store_changes(changed: DataFrame, merge: Callable[[DataFrame | None], DataFrame], path: str, key: str = "id", buckets: int = BUCKETS) -> None:
    """Change a stored table in the rows with the keys of ``changed``, by Spark's overwriting of single partitions.

    The table is partitioned by a hash of ``key``.  ``merge`` gets the stored rows of the partitions that the keys fall
    in (None in a new table) and returns what these hold from now on; the others are neither read nor written.
    With a ``merge`` that changes nothing the second time, a write that was stopped can be run again.
    """
    spark = changed.sparkSession
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")
    touched = sorted(row.bucket for row in changed.where(F.col(key).isNotNull()).select(bucket).distinct().collect()) or [0]
    stored = _partitions(spark, path)
    merged = merge(None if stored is None else stored.where(F.col("bucket").isin(touched) & F.col(key).isNotNull()).drop("bucket"))
    # A partition without rows would not be overwritten, so each has a row without a key.
    marks = spark.createDataFrame([(b,) for b in touched], "bucket int")
    rows = merged.where(F.col(key).isNotNull()).select("*", bucket).unionByName(marks, allowMissingColumns=True)
    # Kept first, as the partitions that are read are overwritten.
    (reliable_checkpoint(rows).hint("rebalance", "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(path))


def store_updates(updates: DataFrame, root: str, run: int, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Apply batches of writes to the index stored under ``root`` and return the report on what they did.

    Refused rows land in ``quarantine``.  The report is drawn up before the index changes and lands in ``reports``
    afterwards.  Batches that are reported there are left out, so a job can be given all batches again, and a run
    that was stopped is repeated under its number.
    """
    spark = updates.sparkSession
    reports, planned, index = f"{root}/reports", f"{root}/planned/run={run}", f"{root}/index"
    if not path_exists(spark, f"{reports}/run={run}/_SUCCESS"):
        if path_exists(spark, reports):
            updates = updates.join(spark.read.parquet(reports).select("batch_id"), "batch_id", "left_anti")
        nothing = updates.select("id", *FIELDS).limit(0)
        if not path_exists(spark, f"{planned}/_SUCCESS"):
            current = read_stored(spark, index)
            validate_index_updates(updates, dim).write.mode("overwrite").parquet(f"{root}/quarantine/run={run}")
            report_index_updates(nothing if current is None else current, updates, dim).write.mode("overwrite").parquet(planned)
        store_changes(valid_updates(updates, dim), lambda stored: upsert_index(nothing if stored is None else stored, updates, dim), index)
        spark.read.parquet(planned).write.mode("overwrite").parquet(f"{reports}/run={run}")
    return spark.read.parquet(f"{reports}/run={run}")


class DuplicateDocumentError(ValueError):
    """Raised when the fail-on-duplicate policy meets an id that is already written."""


def write_document_store(docs: DataFrame, path: str, overwrite: bool = False) -> int:
    """Add documents (with an ``id`` column) to the store and return their number.

    With the default policy an id already stored, or repeated among the new
    documents, fails the write; with ``overwrite`` the new document replaces
    the stored one.
    """
    spark = docs.sparkSession
    # Checked, written and counted below: kept, so that no text is embedded again.
    docs = reliable_checkpoint(docs)
    current = read_stored(spark, path)
    if not overwrite:
        repeated = docs.groupBy("id").count().where(F.col("count") > 1).limit(1).count()
        clash = 0 if current is None else current.select("id").join(docs.select("id"), "id", "left_semi").limit(1).count()
        if repeated or clash:
            raise DuplicateDocumentError("documents with ids already in the store")
    store_changes(docs, lambda stored: docs if stored is None else
                  stored.join(docs.select("id"), "id", "left_anti").unionByName(docs), path)
    return docs.count()
