"""BM25 keyword search in a stored inverted index.

The index holds one row per word and text, in folders by a hash of the word, so that a
search reads the folders of its own words only.  The number of texts, their mean length
and each word's greatest possible share of a score are stored with it.

A search reads the entries of all asked words once and gathers them by text.  Blocks of
texts then meet blocks of questions, and only the best ``k`` texts that a task has found
for each question are passed on, so no pair of a question and a text is ever a row.
Questions stay in tables throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.operators.index import path_exists
from tidewire.operators.retrieval import BROADCAST_BYTES, SLOT_RECORDS, BestHits, global_topk
from tidewire.session import reliable_checkpoint

TOKEN = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75
#: Rows of a folder of the index, on average.
FOLDER_ROWS = 20_000_000
ENTRIES = "token string, id string, n_tokens long, n long, folder int"
WORDS = "token string, n_records long, folder int"
#: Texts or questions in a block.
BLOCK_TEXTS = 1024
#: Words of questions found in texts that are added up at once.
MATCHES = 1_000_000


class KeywordIndex(NamedTuple):
    """A stored index: a word's count in each text, in how many texts it is, and totals."""

    entries: DataFrame
    words: DataFrame
    texts: int
    mean_tokens: float
    folders: int


def tokens(text: Column) -> Column:
    """Runs of letters and digits, each put into lower case by itself, so that none is split by a mark that this adds."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), F.lower)


def _folder(folders: int) -> Column:
    return F.pmod(F.xxhash64("token"), F.lit(folders)).cast("int").alias("folder")


def _weight(mean_tokens: float) -> Column:
    """What a word's count adds to a text's score, before the word's own weight."""
    length = 1 - B + B * F.col("n_tokens") / F.lit(mean_tokens or 1.0)
    return F.col("n") * (K1 + 1) / (F.col("n") + K1 * length)


def write_keyword_index(index: DataFrame, path: str) -> None:
    """Store the inverted index of all texts in ``content``; its totals are written last, and without them it is not complete.

    Texts that are null or hold no word have no entries; the latter count as texts.
    """
    texts = index.where(F.col("content").isNotNull()).select("id", tokens(F.col("content")).alias("tokens"))
    totals = texts.agg(F.count("*").alias("texts"), F.avg(F.size("tokens")).alias("mean_tokens")).withColumn(
        "folders", F.coalesce(F.floor(F.col("texts") * F.col("mean_tokens") / FOLDER_ROWS), F.lit(0)).cast("int") + 1).first()
    entries = (texts.select("id", F.size("tokens").cast("long").alias("n_tokens"), F.explode("tokens").alias("token"))
               .groupBy("token", "id", "n_tokens").agg(F.count("*").alias("n")).withColumn("folder", _folder(totals.folders)).hint("rebalance", "folder"))
    entries.sortWithinPartitions("folder", "token").write.mode("overwrite").partitionBy("folder").parquet(f"{path}/entries")
    stored = index.sparkSession.read.schema(ENTRIES).parquet(f"{path}/entries")
    words = stored.groupBy("folder", "token").agg(F.count("*").alias("n_records"))
    words.write.mode("overwrite").partitionBy("folder").parquet(f"{path}/words")
    index.sparkSession.createDataFrame([totals], "texts long, mean_tokens double, folders int").write.mode("overwrite").parquet(f"{path}/totals")


def read_keyword_index(spark: SparkSession, path: str) -> KeywordIndex | None:
    """The index stored at ``path``, or None where there is no complete one."""
    if not path_exists(spark, f"{path}/totals/_SUCCESS"):
        return None
    totals = spark.read.parquet(f"{path}/totals").first()
    entries, words = (spark.read.schema(schema).parquet(f"{path}/{name}") for name, schema in (("entries", ENTRIES), ("words", WORDS)))
    return KeywordIndex(entries, words, totals.texts, totals.mean_tokens or 0.0, totals.folders)


def _text_blocks(texts: DataFrame) -> DataFrame:
    """Texts with their ``terms`` packed into blocks: their ids, and all terms in ascending order with their texts' places and weights."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                found = part.column(1).flatten()
                terms, weights = (np.asarray(column) for column in found.flatten())
                places = np.repeat(np.arange(part.num_rows), np.asarray(part.column(1).value_lengths()))
                order = np.argsort(terms, kind="stable")
                yield pa.record_batch([pa.array([part.column(0).to_pylist()], pa.list_(part.schema.field(0).type)),
                                       *(pa.array([column[order].tobytes()]) for column in (terms, places, weights))], ["ids", "terms", "places", "weights"])

    return texts.select("id", "terms").mapInArrow(pack, f"ids array<{texts.schema['id'].dataType.simpleString()}>, terms binary, places binary, weights binary")


def _question_blocks(questions: DataFrame) -> DataFrame:
    """Questions with their ``terms`` packed into blocks: their ids, how many terms each has, and all terms."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_TEXTS):
                part = batch.slice(start, BLOCK_TEXTS)
                sizes = np.asarray(part.column(1).value_lengths()).astype(np.int64)
                yield pa.record_batch([pa.array([part.column(0).to_pylist()], pa.list_(part.schema.field(0).type)), pa.array([sizes.tobytes()]),
                                       pa.array([np.asarray(part.column(1).flatten()).tobytes()])], ["asked_ids", "sizes", "asked"])

    return questions.select("question_id", "terms").mapInArrow(
        pack, f"asked_ids array<{questions.schema['question_id'].dataType.simpleString()}>, sizes binary, asked binary")


def block_scores(texts: int, terms: np.ndarray, places: np.ndarray, weights: np.ndarray, sizes: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a block of texts for some questions at a time, with the first one's place; minus infinity where no word is shared.

    Weights are added up in the order of a question's terms, so that equal texts have equal scores.
    """
    first = np.searchsorted(terms, asked, "left")
    matches = np.searchsorted(terms, asked, "right") - first
    ends = np.cumsum(sizes)
    total = np.concatenate([[0], np.cumsum(matches)])[ends]
    start = 0
    while start < len(sizes):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + MATCHES, "right")))
        part = slice(ends[start - 1] if start else 0, ends[end - 1])
        n = matches[part]
        at = np.arange(n.sum()) + np.repeat(first[part] - np.cumsum(n) + n, n)
        cells = np.repeat(np.repeat(np.arange(end - start), sizes[start:end]), n) * texts + places[at]
        scores = np.bincount(cells, weights[at], (end - start) * texts)
        yield start, np.where(scores > 0, scores, -np.inf).reshape(end - start, texts)
        start = end


def keyword_topk(stored: KeywordIndex, questions: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` texts with the highest BM25 scores for each question, ties by id.

    A question whose words occur nowhere has no rows.
    """
    asked = questions.select("question_id", F.explode(F.array_distinct(tokens(F.col("question")))).alias("token"))
    asked = asked.withColumn("folder", _folder(stored.folders))
    folders = sorted(row.folder for row in asked.select("folder").distinct().collect())
    entries, words = (table.where(F.col("folder").isin(folders)) for table in (stored.entries, stored.words))
    idf = F.log(1 + (stored.texts - F.col("n_records") + 0.5) / (F.col("n_records") + 0.5))
    known = words.join(asked.select("folder", "token").distinct(), ["folder", "token"])
    known = reliable_checkpoint(known.select("folder", "token", idf.alias("idf"), F.monotonically_increasing_id().alias("term")))
    in_order = F.array_sort(F.collect_list(F.struct("token", "term")))
    asked = reliable_checkpoint(_question_blocks(asked.join(known, ["folder", "token"]).groupBy("question_id").agg(F.transform(in_order, lambda x: x["term"]).alias("terms"))))

    size = lambda table, *columns: table.agg(F.coalesce(F.sum(sum(map(F.octet_length, columns), F.lit(0))), F.lit(0))).first()[0]
    broadcast = size(asked, "sizes", "asked") <= BROADCAST_BYTES
    slots = 1 if broadcast else math.ceil(stored.texts / SLOT_RECORDS)
    asked = asked.withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    found = entries.join(F.broadcast(known) if size(known, "token") <= BROADCAST_BYTES else known, ["folder", "token"])
    texts = found.groupBy("id").agg(F.collect_list(F.struct("term", (F.col("idf") * _weight(stored.mean_tokens)).alias("weight"))).alias("terms"))
    blocks = _text_blocks(texts).withColumn("key", F.pmod(F.spark_partition_id(), F.lit(slots)))
    met = blocks.join(F.broadcast(asked) if broadcast else asked, "key").select("ids", "terms", "places", "weights", "asked_ids", "sizes", "asked")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestHits(k)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, asked_ids = (batch.column(at)[row].as_py() for at in (0, 4))
                numbers = (np.frombuffer(batch.column(at)[row].as_buffer(), dtype=kind) for at, kind in ((1, "i8"), (2, "i8"), (3, "f8"), (5, "i8"), (6, "i8")))
                for start, scores in block_scores(len(ids), *numbers):
                    best.offer(ids, asked_ids[start:start + len(scores)], scores)
                if best.full():
                    yield from best.rows()
        yield from best.rows()

    kinds = {name: table.schema[name].dataType.simpleString() for name, table in (("question_id", questions), ("id", entries))}
    return global_topk(met.mapInArrow(score, f"question_id {kinds['question_id']}, id {kinds['id']}, score double"), k)
