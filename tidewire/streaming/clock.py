"""One clock per article: every version judged by the newest one of its own article that arrived before it.

The clocks are kept in checkpointed state.  Each version comes out once, with the verdict, so the late ones are a
table like the others and not just a number, and where the stream cuts its batches makes no difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidewire.operators.articles import article_versions
from tidewire.operators.decode import LINE_KEY, accepted, classify_lines

IN_TIME, LATE, REPEATED = "in_time", "late", "repeated"
#: Before any time that a version can have, in microseconds.
_NEVER = np.iinfo(np.int64).min


def _judge(wait: int):
    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches)).sort_values(LINE_KEY, kind="stable", ignore_index=True)
        newest, last_file, last_line = state.get if state.exists else (_NEVER, "", -1)
        seen = rows.duplicated(LINE_KEY) | (rows["file_name"] < last_file) | ((rows["file_name"] == last_file) & (rows["line_no"] <= last_line))
        times = np.where(seen, _NEVER, rows["at"].to_numpy())
        before = np.maximum.accumulate(np.concatenate([[newest], times]))
        known = before[:-1] != _NEVER
        late = known & (rows["at"].to_numpy() < np.where(known, before[:-1], 0) - wait)
        fresh = rows[~seen]
        if len(fresh):
            state.update((int(before[-1]), fresh["file_name"].iloc[-1], int(fresh["line_no"].iloc[-1])))
        yield rows.assign(newest=pd.array(np.where(known, before[:-1], 0), dtype="Int64").copy(), known=known,
                          verdict=np.where(seen, REPEATED, np.where(late, LATE, IN_TIME)))
    return judge


def event_clock(lines: DataFrame, wait_s: float = 1.0) -> DataFrame:
    """Article versions of a stream of landed lines, with ``max_seen``, ``lateness_s`` and a ``verdict``.

    A version is ``late`` when its article had one newer by more than ``wait_s`` before it.  Files land in the order of their
    names; a line at or before the last one of its article has landed before and is ``repeated``.
    """
    versions = article_versions(accepted(classify_lines(lines, "news_lines")))
    judged = (versions.select("article_key", *LINE_KEY, F.unix_micros("updated_at").alias("at")).groupBy("article_key")
              .applyInPandasWithState(_judge(round(wait_s * 1_000_000)), "article_key string, file_name string, line_no long, at long, newest long, known boolean, verdict string",
                                      "newest long, file_name string, line_no long", "append", GroupStateTimeout.NoTimeout))
    newest = F.when(F.col("known"), F.col("newest"))
    return judged.select(*LINE_KEY, F.col("article_key").alias("id"), F.timestamp_micros("at").alias("updated_at"),
                         F.timestamp_micros(newest).alias("max_seen"), ((newest - F.col("at")) / 1_000_000.0).alias("lateness_s"), "verdict")


def start_event_clock(lines: DataFrame, out_path: str, checkpoint: str, wait_s: float = 1.0, trigger: dict | None = None) -> StreamingQuery:
    """Append the judged versions to a table in folders by verdict."""
    return (event_clock(lines, wait_s).writeStream.format("parquet").partitionBy("verdict").option("path", out_path)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**(trigger or {"availableNow": True})).start())


def late_versions(spark: SparkSession, out_path: str) -> DataFrame:
    """The late versions that ``start_event_clock`` has written."""
    return spark.read.parquet(out_path).where(F.col("verdict") == LATE).drop("verdict")
