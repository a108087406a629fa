"""Nearest-neighbour retrieval over the vector index.

Questions and records are packed into blocks of vectors, one row each, and a block of
questions meets a block of records by a common key.  Each such pair is one matrix product,
of which only the best ``k`` records per question are passed on, so no pair of a question
and a record is ever a row, and no question passes through the driver.  A few questions are
broadcast, after a check of their size, and the index stays where it is; many are dealt out.

The approximate index is an inverted file: spherical k-means cells trained with Lloyd
iterations (each is one distributed pass that returns per-cell partial sums) from seeds
drawn far apart, records assigned to their nearest cell, and each question meeting the
records of its nearest cells only.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewire.operators.index import path_exists
from tidewire.operators.models import EMBEDDING_DIM
from tidewire.session import reliable_checkpoint

#: Vectors in a block: 6 MiB for 1,536 numbers each.
BLOCK_VECTORS = 1024
#: Up to this size, all questions are sent to every executor.
BROADCAST_BYTES = 64 << 20
#: Records that meet one copy of all questions when there are more.
SLOT_RECORDS = 65_536


def _has_direction(dim: int, col: str = "vector") -> Column:
    finite = F.forall(col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(col) == dim) & finite & F.exists(col, lambda x: x != 0), F.lit(False))


def usable_vectors(df: DataFrame, col: str = "vector", dim: int = EMBEDDING_DIM) -> DataFrame:
    """Rows whose vector has the index dimension, finite numbers and a non-zero norm."""
    return df.where(_has_direction(dim, col))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array) -> np.ndarray:
    """The unit vectors of a column of lists of one length."""
    return _unit(np.asarray(column.flatten()).reshape(len(column), -1))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """At most BLOCK_VECTORS rows at a time, so that the matrices made of them stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            yield batch.slice(start, BLOCK_VECTORS)


def _one_by_one(batches: Iterator[pa.RecordBatch], step: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """What ``step`` makes of each batch, which is let go before the next one is read."""
    for batch in batches:
        yield from step(batch)
        del batch


def _vector_blocks(vectors: DataFrame) -> DataFrame:
    """Rows of ``key``, ``id``, ``vector`` and ``cells`` packed into blocks: a key, its ids, their vectors as one matrix and the cells of each."""
    kind = vectors.schema["id"].dataType.simpleString()

    def blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        keys = np.asarray(batch.column(0))
        # Only the rows of one block are copied at a time, not the whole batch in another order.
        order = np.argsort(keys, kind="stable")
        edges = [0, *(np.flatnonzero(np.diff(keys[order])) + 1).tolist(), len(keys)]
        for first, end in zip(edges[:-1], edges[1:], strict=True):
            for start in range(first, end, BLOCK_VECTORS):
                part = batch.take(pa.array(order[start:min(start + BLOCK_VECTORS, end)]))
                yield pa.record_batch([part.column(0)[:1], pa.array([part.column(1).to_pylist()], pa.list_(part.schema.field(1).type)),
                                       pa.array([np.asarray(part.column(2).flatten(), dtype=np.float32).tobytes()]),
                                       pa.ListArray.from_arrays([0, part.num_rows], part.column(3))], ["key", "ids", "matrix", "cells"])

    return vectors.select(F.col("key").cast("int"), "id", F.col("vector").cast("array<float>"), F.col("cells").cast("array<int>")).mapInArrow(
        lambda batches: _one_by_one(batches, blocks), f"key int, ids array<{kind}>, matrix binary, cells array<array<int>>")


def _sharing_cells(records: pa.Array, questions: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each cell that both have, the places of its records and of its questions."""
    (cells, rows), (asked, askers) = ((np.asarray(of.flatten()), np.repeat(np.arange(len(of)), np.asarray(of.value_lengths()))) for of in (records, questions))
    for cell in np.intersect1d(cells, asked):
        yield rows[cells == cell], askers[asked == cell]


def _rows(matrix: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The rows at some places in ascending order; all of them are not copied."""
    return matrix if len(places) == len(matrix) else matrix[places]


# Matrix products round differently by row, so scores this close are computed again, one by one.
SCORE_ROUNDING = 1e-9
#: Hits that a task holds before it passes them on, and how many it passes on at once.
HELD_HITS, HIT_ROWS = 2_000_000, 50_000


class BestHits:
    """The best ``k`` records (ties by id, null first) that a task has met for each question."""

    def __init__(self, k: int):
        self.k, self.best = k, {}

    def offer(self, ids: list, qids: list, scores: np.ndarray, exact: Callable[[int, int], float] | None = None) -> None:
        """Take in the scores of a block of records, one row for each question; those of minus infinity are no hits.

        With ``exact``, scores are rounded, and that of a question's and a record's row counts for all that come close.
        """
        k, room = min(self.k, len(ids)), SCORE_ROUNDING if exact else 0.0
        reached = np.array([-hits[-1][0] if len(hits := self.best.get(q, ())) == self.k else -np.inf for q in qids])
        most = scores.max(axis=1)
        for j in np.flatnonzero((most >= reached - room) & (most > -np.inf)):
            least = max(np.partition(scores[j], -k)[-k], reached[j])
            near = np.flatnonzero((scores[j] >= least - room) & (scores[j] > -np.inf))
            found = [(-(exact(j, row) if exact else float(scores[j, row])), ids[row] is not None, ids[row]) for row in near]
            self.best[qids[j]] = sorted([*self.best.get(qids[j], ()), *found])[:self.k]

    def full(self) -> bool:
        return len(self.best) * self.k > HELD_HITS

    def rows(self) -> Iterator[pa.RecordBatch]:
        """All hits, after which none are held."""
        hits = [(question, ident, -score) for question, found in self.best.items() for score, _, ident in found]
        self.best = {}
        for start in range(0, len(hits), HIT_ROWS):
            yield pa.RecordBatch.from_pandas(pd.DataFrame(hits[start:start + HIT_ROWS], columns=["question_id", "id", "score"]), preserve_index=False)


class _BestRecords(BestHits):
    """The best records by cosine.

    Whatever comes within rounding of the k-th score is scored again in one fixed order
    of summation, so equal vectors have equal scores and rank by id.
    """

    def meet(self, ids: list, records: np.ndarray, qids: list, questions: np.ndarray) -> None:
        """Score a block of records for a block of questions, both with unit rows."""
        self.offer(ids, qids, questions @ records.T, lambda j, row: float(np.sum(records[row] * questions[j])))


def global_topk(hits: DataFrame, k: int) -> DataFrame:
    rank = Window.partitionBy("question_id").orderBy(F.col("score").desc(), F.col("id").asc())
    ranked = hits.withColumn("rank", F.row_number().over(rank))
    return ranked.where(F.col("rank") <= k).select("question_id", F.col("rank").cast("int"), "id", "score")


def _nearest(records: DataFrame, questions: DataFrame, k: int, dim: int, total: Callable[[], int]) -> DataFrame:
    """The best ``k`` records for each question among those in one of its ``cells``; ``total`` counts the records if need be.

    However many cells a question has, its vector is sent once to all records, or once to every SLOT_RECORDS of them.
    """
    broadcast = questions.count() * dim * 4 <= BROADCAST_BYTES
    slots = 1 if broadcast else math.ceil(total() / SLOT_RECORDS)
    # All records of a task have one slot, so that they fill their blocks; every slot has a copy of all questions.
    records = records.withColumn("key", F.pmod(F.spark_partition_id(), F.lit(slots)))
    questions = questions.withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    asked = _vector_blocks(questions).select("key", F.col("ids").alias("asked_ids"), F.col("matrix").alias("asked"), F.col("cells").alias("asked_cells"))
    # Spark takes blocks for small rows and would broadcast too many of them by itself.
    met = _vector_blocks(records).join(F.broadcast(asked) if broadcast else asked.hint("merge"), "key").select("ids", "matrix", "cells", "asked_ids", "asked", "asked_cells")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _BestRecords(k)

        def meet(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for row in range(batch.num_rows):
                ids, asked_ids = (batch.column(at)[row].as_py() for at in (0, 3))
                records, asked = (_unit(np.frombuffer(batch.column(at)[row].as_buffer(), dtype=np.float32).reshape(len(of), -1)) for at, of in ((1, ids), (4, asked_ids)))
                for found, askers in _sharing_cells(batch.column(2)[row].values, batch.column(5)[row].values):
                    best.meet([ids[i] for i in found], _rows(records, found), [asked_ids[i] for i in askers], _rows(asked, askers))
                if best.full():
                    yield from best.rows()

        yield from _one_by_one(batches, meet)
        yield from best.rows()

    kinds = {name: df.schema["id"].dataType.simpleString() for name, df in (("question_id", questions), ("id", records))}
    return global_topk(met.mapInArrow(score, f"question_id {kinds['question_id']}, id {kinds['id']}, score double"), k)


def cosine_topk(index: DataFrame, questions: DataFrame, k: int = 3, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Exact cosine top-k per question over every usable index record; the index is read once."""
    records = usable_vectors(index.select("id", "vector"), dim=dim)
    asked = usable_vectors(questions.select(F.col("question_id").alias("id"), "vector"), dim=dim)
    everywhere = F.array(F.lit(0))
    return _nearest(records.withColumn("cells", everywhere), asked.withColumn("cells", everywhere), k, dim, index.count)


# ---------------------------------------------------------------- inverted file

MIN_CELLS, MAX_CELLS = 48, 4096
#: Passes that draw seeds, and how many each draws for every cell.
SEED_TURNS, SEEDS_PER_CELL = 2, 2
#: Training may end when no record is nearer to another cell's centroid than to its own by more than this.
SLACK = 0.0005
#: Iterations that look for a division without any slack.
EXACT_TURNS = 50


class CellTraining(NamedTuple):
    """Unit centroids, their cells' sizes, and by how much a record can be nearer to another cell than to its own.

    ``slack`` is 0 when every centroid is the mean of exactly the records nearest to it.
    """

    centroids: np.ndarray
    counts: np.ndarray
    slack: float

    @property
    def converged(self) -> bool:
        return self.slack <= SLACK


def cells_for(records: int) -> int:
    """How many cells an index of so many records has: about as many as records in each."""
    return min(max(MIN_CELLS, math.isqrt(records)), MAX_CELLS)


def _pass(records: DataFrame, per_batch: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    return records.mapInArrow(lambda batches: map(per_batch, _slices(batches)), schema)


def _seeds(records: DataFrame, cells: int, total: int) -> np.ndarray:
    """Centroids to begin with, far apart: in a few passes, records are drawn by their distance from those drawn before.

    Of all that were drawn, the one farthest from the chosen ones is chosen next.
    """
    drawn = _matrix(pa.array([records.first().vector]))
    far = float(total)
    for turn in range(SEED_TURNS):
        def draw(batch: pa.RecordBatch, drawn=drawn, far=far, turn=turn) -> pa.RecordBatch:
            unit = _matrix(batch.column(1))
            distance = np.maximum(1 - (unit @ drawn.T).max(axis=1), 0)
            chance = np.asarray(batch.column(2 + turn)) % (1 << 30) / (1 << 30)
            picked = np.flatnonzero((distance > 1e-9) & (chance < SEEDS_PER_CELL * cells * distance / max(far, 1e-300)))
            return pa.record_batch([pa.array([float(distance.sum())]), pa.array([list(map(list, unit[picked]))], pa.list_(pa.list_(pa.float64())))], ["far", "drawn"])

        marked = records.select("id", "vector", *[F.xxhash64("id", F.lit(k)).alias(f"chance{k}") for k in range(SEED_TURNS)])
        found = _pass(marked, draw, "far double, drawn array<array<double>>").collect()
        far = sum(row.far for row in found)
        drawn = np.unique(np.vstack([drawn, *[row.drawn for row in found if row.drawn]]), axis=0)

    chosen, distance = [0], np.full(len(drawn), np.inf)
    while len(chosen) < min(cells, len(drawn)):
        distance = np.minimum(distance, 1 - drawn @ drawn[chosen[-1]])
        distance[chosen] = -1
        chosen.append(int(np.argmax(distance)))
    # An index with fewer different vectors leaves cells empty.
    return drawn[chosen + chosen[:1] * (cells - len(chosen))]


def train_centroids(index: DataFrame, cells: int | None = None, dim: int = EMBEDDING_DIM, max_turns: int = 200) -> CellTraining:
    """Spherical k-means over all usable records, by Lloyd iterations.

    Each iteration scores every record against the previous and the current centroids in one
    pass and returns only per-cell partial sums.  It ends when no record changes cell, or after EXACT_TURNS
    when those that do are hardly nearer to their new cell.  Training that gets to neither is returned with a warning.
    """
    spark = index.sparkSession
    records = usable_vectors(index.select("id", "vector"), dim=dim).cache()
    total = records.count()
    cells = cells or cells_for(total)
    if not total:
        return CellTraining(np.tile(np.eye(1, dim), (cells, 1)), np.zeros(cells, dtype=np.int64), 0.0)
    current = previous = _seeds(records, cells, total)
    counts = np.zeros(cells, dtype=np.int64)
    for turn in range(max_turns):
        sent = spark.sparkContext.broadcast((current, previous))

        def partial_sums(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            now, before = sent.value
            # Per cell: members, the greatest gain of a record by moving there, then the sum of the members.
            sums, gains = np.zeros((len(now), 1 + now.shape[1])), np.zeros(len(now))
            for batch in _slices(batches):
                unit = _matrix(batch.column(1))
                scores, rows = unit @ now.T, np.arange(len(unit))
                cell = np.argmax(scores, axis=1)
                np.maximum.at(gains, cell, scores[rows, cell] - scores[rows, np.argmax(unit @ before.T, axis=1)])
                order = np.argsort(cell, kind="stable")
                at = np.flatnonzero(np.diff(cell[order], prepend=-1))
                sums[cell[order][at]] += np.add.reduceat(np.column_stack([np.ones(len(unit)), unit])[order], at) if len(at) else 0
            yield pa.record_batch([pa.array(np.arange(len(now), dtype=np.int32)), pa.array(gains), pa.array(list(sums))], ["cell", "gain", "total"])

        # The per-task sums are added up by Spark, so the driver receives one row per cell and dimension.
        found = records.mapInArrow(partial_sums, "cell int, gain double, total array<double>")
        rows = (found.select("cell", "gain", F.posexplode("total").alias("d", "x")).groupBy("cell", "d")
                .agg(F.max("gain").alias("gain"), F.sum("x").alias("x")).collect())
        sent.unpersist()
        totals, slack = np.zeros((cells, 1 + dim)), max(row.gain for row in rows)
        for row in rows:
            totals[row.cell, row.d] = row.x
        if turn and (slack == 0 or turn >= EXACT_TURNS and slack <= SLACK):
            break
        counts, norms = totals[:, 0].astype(np.int64), np.linalg.norm(totals[:, 1:], axis=1, keepdims=True)
        previous, current = current, np.where(norms > 0, totals[:, 1:] / np.where(norms > 0, norms, 1), current)
    else:
        warnings.warn(f"after {max_turns} iterations, records are still up to {slack:.2g} nearer to other cells than to their own", stacklevel=2)
    records.unpersist()
    # The records' cells are those nearest by the previous centroids, of which the current ones are the means;
    # without slack, they are nearest by the current ones too.
    return CellTraining(previous if slack else current, counts, float(slack))


def centroid_table(spark: SparkSession, trained: CellTraining) -> DataFrame:
    rows = [(k, centroid.tolist(), int(n)) for k, (centroid, n) in enumerate(zip(trained.centroids.astype(np.float32), trained.counts, strict=True))]
    return spark.createDataFrame(rows, "cell int, centroid array<float>, n_members bigint")


def _with_nearest(vectors: DataFrame, centroids: np.ndarray, name: str, choose: Callable[[np.ndarray], list | np.ndarray], kind: str) -> DataFrame:
    """Rows with a ``vector`` and what ``choose`` makes of its cosines with all centroids."""
    sent = vectors.sparkSession.sparkContext.broadcast(centroids)
    at = vectors.columns.index("vector")

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            yield batch.append_column(name, pa.array(choose(_matrix(batch.column(at)) @ sent.value.T)))

    return vectors.mapInArrow(assign, T.StructType([*vectors.schema.fields, T.StructField(name, T._parse_datatype_string(kind))]))


def assign_cells(index: DataFrame, centroids: np.ndarray, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Each usable record with the cell whose centroid has the highest cosine (ties to the smaller cell)."""
    return _with_nearest(usable_vectors(index, dim=dim), centroids, "cell", lambda scores: np.argmax(scores, axis=1).astype(np.int32), "int")


def with_cells(index: DataFrame, centroids: np.ndarray, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Every record with its cell; null when its vector has no direction or another dimension."""
    rest = index.where(~_has_direction(dim)).withColumn("cell", F.lit(None).cast("int"))
    return assign_cells(index, centroids, dim).unionByName(rest)


class CellIndex(NamedTuple):
    """A stored inverted-file index: records partitioned by cell, and the training that they are divided by."""

    records: DataFrame
    trained: CellTraining


def write_cell_index(index: DataFrame, path: str, cells: int | None = None, dim: int = EMBEDDING_DIM) -> None:
    """Train the cells and store all records by cell, with the centroids that they belong to.

    The centroids are written last: an index without them is not complete.
    """
    trained = train_centroids(index, cells, dim)
    with_cells(index, trained.centroids, dim).hint("rebalance", "cell").write.mode("overwrite").partitionBy("cell").parquet(f"{path}/records")
    table = centroid_table(index.sparkSession, trained).withColumn("slack", F.lit(trained.slack))
    table.write.mode("overwrite").parquet(f"{path}/centroids")


def read_cell_index(spark: SparkSession, path: str) -> CellIndex | None:
    """The index stored at ``path``, or None where there is no complete one."""
    if not path_exists(spark, f"{path}/centroids/_SUCCESS"):
        return None
    cells = spark.read.parquet(f"{path}/centroids").orderBy("cell").collect()
    trained = CellTraining(np.array([c.centroid for c in cells], dtype=np.float64), np.array([c.n_members for c in cells]), cells[0].slack)
    return CellIndex(spark.read.parquet(f"{path}/records"), trained)


def probe_cells(scores: np.ndarray, counts: np.ndarray, nprobe: int, k: int) -> list[list[int]]:
    """Cells that each question probes: its ``nprobe`` nearest with members, and more until ``k`` records are in them."""
    order = np.argsort(-scores, axis=1, kind="stable")
    probes = []
    for row in order:
        row = row[counts[row] > 0]
        enough = int(np.searchsorted(np.cumsum(counts[row]), k)) + 1
        probes.append(row[:max(nprobe, enough)].tolist())
    return probes


def approx_topk(stored: CellIndex, questions: DataFrame, k: int = 3, nprobe: int | None = None, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Inverted-file top-k: only the partitions of cells that a question probes are read and scored.

    A question probes a third of the cells unless ``nprobe`` says otherwise.
    """
    trained = stored.trained
    nprobe = nprobe or math.ceil(len(trained.counts) / 3)
    asked = usable_vectors(questions.select(F.col("question_id").alias("id"), "vector"), dim=dim)
    probing = _with_nearest(asked, trained.centroids, "cells", lambda scores: pa.array(probe_cells(scores, trained.counts, nprobe, k), pa.list_(pa.int32())), "array<int>")
    probing = reliable_checkpoint(probing.select("id", "vector", "cells"))
    probed = sorted(row.cell for row in probing.select(F.explode("cells").alias("cell")).distinct().collect())
    records = stored.records.where(F.col("cell").isin(probed)).select("id", "vector", F.array("cell").alias("cells"))
    return _nearest(records, probing, k, dim, lambda: int(trained.counts.sum()))


def recall_at_k(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Per question: exact ids by rank and the share of them the approximate search found."""
    ex = exact.groupBy("question_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "id"))), lambda x: x["id"]).alias("exact_ids"))
    ap = approx.groupBy("question_id").agg(F.collect_set("id").alias("_approx"))
    joined = ex.join(ap, "question_id", "left")
    found = F.size(F.array_intersect("exact_ids", F.coalesce("_approx", F.array().cast("array<string>"))))
    return joined.select("question_id", "exact_ids", (found / F.size("exact_ids")).cast("double").alias("recall"))


def fused_topk(rankings: list[DataFrame], k: int = 3, constant: int = 60) -> DataFrame:
    """Several rankings per question merged into one by reciprocal rank fusion, ties by id."""
    hits = None
    for ranking in rankings:
        part = ranking.select("question_id", "id", (1 / (constant + F.col("rank"))).alias("score"))
        hits = part if hits is None else hits.unionByName(part)
    return global_topk(hits.groupBy("question_id", "id").agg(F.sum("score").alias("score")), k)
