"""Decoding JSON lines into records, with a dead-letter route for refused lines.

Two acceptance modes exist:

* envelope: an object, or ``[key, object]`` whose key is null or a string.
  ``link`` is renamed to ``url`` (replacing any ``url``) and the record must
  then carry a ``url`` key, whose value may be null.
* batch: an object, or any two-element array whose second element is an
  object; the URL is read from a configurable key and may be missing.

Everything is column expressions over the VARIANT type, so decoding stays in
whole-stage code generation and needs no shuffle.  The only shuffle is the
removal of rows landed twice, keyed by ``(file_name, line_no)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.functions import json as J
from tidewire.functions.fence import computed_once
from tidewire.functions.text import WS

ENVELOPE = "envelope"
BATCH = "batch"

LINE_KEY = ["file_name", "line_no"]


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Rows landed twice share ``(file_name, line_no)`` and are whole copies; keep one."""
    return lines.dropDuplicates(LINE_KEY)


def _is_blank(line: Column) -> Column:
    return line.isNull() | line.rlike(f"^{WS}*$")


def classify_lines(lines: DataFrame, source: str | None = None, mode: str = ENVELOPE,
                   url_keys: tuple[str, ...] = ("link",)) -> DataFrame:
    """Parse every non-blank line and attach either a record or a rejection reason.

    Output columns: the input columns, ``source``, ``reason`` (null when
    accepted), ``envelope_key``, ``rec`` (``map<string, variant>``), ``url``
    and ``record`` (the accepted record as JSON text).
    """
    line = F.col("line")
    v = J.parse_single_value(line)
    df = lines.where(~_is_blank(line)).withColumn("_v", v)
    obj = J.as_object(F.col("_v"))
    arr = J.as_array(F.col("_v"))
    head = F.get(arr, 0)
    second = J.as_object(F.get(arr, 1))
    pair = (F.size(arr) == 2) & second.isNotNull()
    if mode == ENVELOPE:
        pair = pair & (J.is_json_null(head) | J.is_json_string(head))
    reason = (F.when(F.col("_v").isNull(), F.lit("bad_json"))
              .when(obj.isNotNull(), F.lit(None).cast("string"))
              .when(arr.isNotNull(), F.when(pair, F.lit(None).cast("string")).otherwise(F.lit("bad_list")))
              .otherwise(F.lit("bad_type")))
    rec = F.when(obj.isNotNull(), obj).when(arr.isNotNull() & pair, second)
    key = F.when(arr.isNotNull() & pair, J.string_value(head))
    df = df.withColumn("reason", reason).withColumn("rec", rec).withColumn("envelope_key", key)
    if mode == ENVELOPE:
        r = F.col("rec")
        renamed = F.map_concat(
            F.map_filter(r, lambda k, _: ~k.isin("url", "link")),
            F.create_map(F.lit("url"), r["link"]))
        df = df.withColumn("rec", F.when(F.map_contains_key(r, "link"), renamed).otherwise(r))
        missing = F.col("reason").isNull() & ~F.map_contains_key(F.col("rec"), "url")
        df = df.withColumn("reason", F.when(missing, F.lit("missing_url")).otherwise(F.col("reason")))
        url = J.text_value(F.col("rec")["url"])
    else:
        url = F.coalesce(*[J.text_value(F.col("rec")[k]) for k in url_keys])
    df = df.withColumn("rec", F.when(F.col("reason").isNull(), F.col("rec")))
    df = df.withColumn("url", url).withColumn("record", F.to_json(F.col("rec")))
    if source is not None:
        df = df.withColumn("source", F.lit(source))
    return computed_once(df.drop("_v"))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def decode_events(lines: DataFrame, source: str) -> DataFrame:
    """Envelope-mode decoding of one landed table; one row per accepted line."""
    df = accepted(classify_lines(distinct_lines(lines), source, ENVELOPE))
    return df.select("source", "file_name", "line_no", "envelope_key", "url", "record")


def decoded_records(lines: DataFrame, source: str | None = None, mode: str = ENVELOPE,
                    url_keys: tuple[str, ...] = ("link",)) -> DataFrame:
    """Accepted lines with the parsed record kept as ``rec`` for further field access."""
    return accepted(classify_lines(distinct_lines(lines), source, mode, url_keys))


def rejected_events(lines: DataFrame, source: str) -> DataFrame:
    """Dead-letter rows: every non-blank line envelope decoding refuses, with the reason."""
    df = rejected(classify_lines(distinct_lines(lines), source, ENVELOPE))
    return df.select("source", "file_name", "line_no", "reason", "line")


def rejected_counts(dead_letters: DataFrame) -> DataFrame:
    """Rejected lines per source and reason (a partial aggregate, so no group is hot)."""
    return dead_letters.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n"))


def decode_filing_lines(lines: DataFrame, link_key: str = "link") -> DataFrame:
    """Batch-mode decoding of filing lines; the URL comes from ``link_key``."""
    df = decoded_records(lines, None, BATCH, (link_key,))
    rec = F.col("rec")
    return df.select(
        "file_name", "line_no",
        "envelope_key",
        J.text_value(rec["id"]).alias("id"),
        J.text_value(rec["form_type"]).alias("form_type"),
        "url")


def select_metadata(rec: Column, fields: tuple[str, ...] = ("symbols", "headline", "url")) -> Column:
    """Whitelisted record fields that are present, each as its JSON text."""
    as_text = F.transform_values(rec, lambda _, v: F.to_json(v))
    return F.map_filter(as_text, lambda k, _: k.isin(*fields))


def merge_metadata(base: Column, overlay: Column) -> Column:
    """Overlay metadata onto base; keys already in ``base`` keep their base value."""
    extra = F.map_filter(overlay, lambda k, _: ~F.map_contains_key(base, k))
    return F.map_concat(base, extra)
