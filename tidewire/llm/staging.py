"""Intermediate results as tables in the shared scratch folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewire.session import scratch_path

#: So many ids fit into every executor's memory; their rows are then found without moving the texts.
BROADCAST_IDS = 1_000_000
#: A sentence without an end is drawn in pieces of so many characters.
PIECE_CHARS = 2000


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write the rows once under ``spark.checkpoint.dir`` and read them back.

    Later steps neither repeat the work nor lose it with an executor.  Unlike a
    checkpoint, the table carries no constraints over, whose number would double
    with every turn of an iterative job.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(rows: DataFrame, ids: DataFrame, column: str, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is among the ids, or with ``left_anti`` the others.

    Up to BROADCAST_IDS distinct ids are broadcast, by their actual number; more are joined by a shuffle.
    """
    ids = staged(ids.select(column).distinct(), "ids")
    return rows.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, column, how).select(rows.columns)


def keep_rows(rows: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str = "true") -> DataFrame:
    """Rows whose verdict meets the condition.

    ``judge`` gets the columns ``row`` and ``text`` and returns ``row`` with its verdict.  A whole row
    is its own id, so nothing is joined, and null and repeated ids do not matter.
    """
    fields = [F.col(f"`{name}`").alias(f"c{k}") for k, name in enumerate(rows.columns)]
    judged = judge(rows.select(F.struct(*fields).alias("row"), "text")).where(condition)
    return judged.select(*(F.col(f"row.c{k}").alias(name) for k, name in enumerate(rows.columns)))


def bounded_sample(rows: DataFrame, size: int, group: str) -> DataFrame:
    """At most ``size`` different rows of each of the few groups, those with the smallest hashes.

    The hashes are compared first, without the rows.
    """
    rows = rows.withColumn("_mark", F.xxhash64(*rows.columns))
    place = F.dense_rank().over(Window.partitionBy(group).orderBy("_mark"))
    last = rows.select(group, "_mark").withColumn("_place", place).where(F.col("_place") <= size).groupBy(group).agg(F.max("_mark").alias("_last"))
    return rows.join(F.broadcast(last), group).where("_mark <= _last").dropDuplicates(["_mark"]).select(*(c for c in rows.columns if c != "_mark"))


def excerpt(text: Column, size: int) -> Column:
    """The text, or if it is longer than ``size`` characters, about so many in sentences from all over it."""
    pieces = F.regexp_extract_all(text, F.lit(rf"[^.!?\n]{{1,{PIECE_CHARS}}}[.!?\n]*"), F.lit(0))
    step = F.ceil(F.length(text) / size).cast("int")
    return F.when(F.length(text) <= size, text).otherwise(F.left(F.array_join(F.filter(pieces, lambda _, k: k % step == 0), " "), F.lit(size)))


def numbered(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The rows, stored, with their place (from 0) in the ascending order of ``keys``, nulls first.

    Rows are dealt out in ranges of the keys, so no task sees them all.  A row's place is that of
    its range, known from the sizes of those before it, and its position there.
    """
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn(name, F.monotonically_increasing_id())
    ordered = staged(ordered, "numbered")
    # Such an id holds the task's number in its upper bits and the position in the 33 lower ones.
    task, position = F.shiftright(name, 33), F.col(name).bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(task.alias("_task")).agg(F.count("*").alias("_rows"))
    starts = sizes.select("_task", (F.sum("_rows").over(Window.orderBy("_task")) - F.col("_rows")).alias("_start"))
    return ordered.join(F.broadcast(starts), task == F.col("_task")).withColumn(name, F.col("_start") + position).drop("_task", "_start")
