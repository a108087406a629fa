"""Groups of documents with nearly the same words, by BagMinHash signatures and exact checks.

Two texts are linked when their multisets of five-word shingles (letters and digits,
lower case) have a weighted Jaccard similarity of at least 0.8; linked texts form a class.

Texts with equal shingles are one text from the first shuffle on.  Signatures are cut into
bands; texts that agree in a band share a bucket.  All texts of a bucket are first compared
with one leader, the text whose buckets are the fullest, which is typically what the others
were copied from.  Texts in other classes than their leader are compared with a next leader,
for as long as that finds links.  That joins most copies without a pair for each two of them.
Then every two texts that share a bucket and are still in different classes are compared,
unless their signatures differ too much for similar texts.  For this, texts are put into blocks,
with likely copies of one text together, and a task compares a block with another one or itself,
so no pair is ever a row, and a text is moved once for every block that holds texts like it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.bag_minhash import signatures
from tidewire.llm.staging import staged, with_ids

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts at the similarity limit share a bucket with a probability of 1 - (1 - 0.8 ** 6) ** 32 = 0.9999.
BANDS, BAND_SIZE = 32, 6
#: Two bits of each component are kept as marks.  Of the 192 marks, texts at the similarity limit differ in 29 on average,
#: and in more than this with a probability of 1 in 5,000,000.
MOST_DIFFERENT = 56
#: Pairs with a leader that one task compares.
TASK_PAIRS = 20_000
#: Shingles in a block of texts, and for how many a short text counts, so that a block has at most 2,000 texts.
BLOCK_SHINGLES, LEAST_SHINGLES = 200_000, 100
#: Texts that one task compares with the others of their blocks, and how many of a block at once.
TASK_TEXTS, SLICE_TEXTS = 4000, 128
_ROW_BITS = np.uint64(20)


def shingle_counts(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's distinct shingles (44-bit hashes) in order, with how often they occur."""
    words = T.find_words(texts)
    rows, hashes = T.shingles(T.hash_words(texts, words), words, SHINGLE_WORDS)
    keys = rows.astype(np.uint64) << (np.uint64(64) - _ROW_BITS) | hashes >> _ROW_BITS
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=np.int64)
    return (keys[first] >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), keys[first], np.diff(np.append(first, len(keys)))


def _fingerprints(source: DataFrame) -> DataFrame:
    """Per document a 128-bit key of its shingle multiset, the hashes of its signature's bands, its marks and its number of shingles.

    A text without words is keyed by its own hash and has no bands: it equals only itself.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        salts = np.arange(BANDS, dtype=np.uint64) << np.uint64(32)
        for part, texts in T.row_blocks(batches, "text"):
            rows, keys, counts = shingle_counts(texts)
            shingles = keys << _ROW_BITS
            components = signatures(rows, shingles, counts, part.num_rows, BANDS * BAND_SIZE).astype(np.uint64)
            bands = np.zeros((part.num_rows, BANDS), dtype=np.uint64) + salts
            for k in range(BAND_SIZE):
                bands = T.mix(bands ^ components[:, k::BAND_SIZE])
            marks = np.hstack([np.packbits((T.mix(components) >> np.uint64(bit) & np.uint64(1)).astype(bool), axis=1).view(np.int64) for bit in range(2)])
            total = np.bincount(rows, counts, part.num_rows)
            content = [np.zeros(part.num_rows, dtype=np.uint64) for _ in range(2)]
            for k, sums in enumerate(content):
                np.add.at(sums, rows, T.mix(shingles + np.uint64(k)) * counts.astype(np.uint64))
                sums[total == 0] = np.asarray(part.column(2)).astype(np.uint64)[total == 0]
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(np.where(total > 0, BANDS, 0))]), pa.int32()),
                                             pa.array(bands[total > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c.view(np.int64)) for c in content), lists, pa.array(list(marks)), pa.array(total.astype(np.int64))],
                                                   ["id", "key", "key2", "bands", "marks", "size"])

    kind = source.schema["id"].dataType.simpleString()
    return (source.where("id IS NOT NULL AND text IS NOT NULL").select("id", "text", F.xxhash64("text").alias("own"))
            .mapInArrow(scan, f"id {kind}, key long, key2 long, bands array<long>, marks array<long>, size long"))


def _bodies(source: DataFrame) -> DataFrame:
    """``id`` and ``shingles``, the text's shingles as sorted 64-bit numbers; one that occurs repeatedly has a number for each time."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in T.row_blocks(batches, "text"):
            rows, keys, counts = shingle_counts(texts)
            time = np.arange(counts.sum(), dtype=np.uint64) - np.repeat(np.cumsum(counts) - counts, counts).astype(np.uint64)
            rows = np.repeat(rows, counts)
            numbers = rows.astype(np.uint64) << (np.uint64(64) - _ROW_BITS) | T.mix(np.repeat(keys << _ROW_BITS, counts) + time) >> _ROW_BITS
            numbers.sort()
            numbers &= (np.uint64(1) << (np.uint64(64) - _ROW_BITS)) - np.uint64(1)
            ends = np.cumsum(np.bincount(rows, minlength=part.num_rows)) * numbers.itemsize
            offsets = np.concatenate([[0], ends]).astype(np.int64)
            shingles = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(numbers)])
            yield pa.RecordBatch.from_arrays([part.column(0), shingles.cast(pa.binary())], ["id", "shingles"])

    return source.where("text IS NOT NULL").select("id", "text").mapInArrow(number, f"id {source.schema['id'].dataType.simpleString()}, shingles binary")


def _overlaps(pairs: DataFrame) -> DataFrame:
    """Exact weighted Jaccard similarity of ``shingles_a`` and ``shingles_b``."""

    def numbers(shingles: T.Texts) -> tuple[np.ndarray, np.ndarray]:
        sizes = shingles.sizes // 8
        return np.repeat(np.arange(len(sizes), dtype=np.uint64) << (np.uint64(64) - _ROW_BITS), sizes) | shingles.data.view(np.uint64), sizes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, left in T.row_blocks(batches, "shingles_a"):
            (keys, sizes), (other_keys, other_sizes) = numbers(left), numbers(T.flat_texts(part.column(3)))
            both = np.intersect1d(keys, other_keys, assume_unique=True)
            shared = np.bincount((both >> (np.uint64(64) - _ROW_BITS)).astype(np.int64), minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(shared / np.maximum(sizes + other_sizes - shared, 1))], ["a", "b", "similarity"])

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, f"a {kind}, b {kind}, similarity double")


def connected_classes(links: DataFrame) -> DataFrame:
    """``node`` and ``class`` (its smallest node) for every node of the links between ``a`` and ``b``.

    Each turn takes the smallest class among a node's neighbours, then that class's own class.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    classes = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("class"))
    while True:
        classes = staged(classes, "classes")
        near = (edges.join(classes.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near"))
                .join(classes, "node").select("node", F.col("class").alias("old"), F.least("near", "class").alias("class")))
        jumps = classes.select(F.col("node").alias("class"), F.col("class").alias("next"))
        near = staged(near.join(jumps, "class", "left").select("node", "old", F.least("class", "next").alias("class")), "classes")
        if near.where("class <> old").isEmpty():
            return near.select("node", "class")
        classes = near.select("node", "class")


def _crowded(texts: DataFrame) -> DataFrame:
    """Texts in the buckets they share with others; ``weight`` is how full a text's buckets are together."""
    entries = texts.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("texts")).where("texts > 1")
    entries = staged(entries.join(shared, "bucket"), "buckets")
    return staged(entries.join(entries.groupBy("node").agg(F.sum("texts").alias("weight")), "node").select("bucket", "node", "weight"), "buckets")


def _similar(pairs: DataFrame, bodies: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` whose texts are similar enough, stored."""
    pairs = staged(pairs.distinct(), "pairs")
    body = lambda name: bodies.select(F.col("id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    # Pairs are few bytes and much work, so they are dealt out by their number.
    met = pairs.repartition(math.ceil(pairs.count() / TASK_PAIRS) or 1).join(body("a"), "a").join(body("b"), "b")
    return staged(_overlaps(met).where(F.col("similarity") >= SIMILARITY).select("a", "b").distinct(), "links")


def _meetings(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts that share a bucket with a text of another class, once for each two blocks ``p`` and ``q`` in which they do.

    A text's home is the text with the fullest buckets among those it shares a bucket with: copies of one text
    mostly have one home.  Texts with the same home are in one block, or in several if they are too many for it.
    """
    mixed = crowded.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("home"), F.min("class").alias("low"), F.max("class").alias("high"))
    entries = staged(crowded.join(mixed.where("low <> high"), "bucket").select("bucket", "node", "class", "home"), "buckets")
    homes = entries.groupBy("node").agg(F.max("home").alias("home"), F.first(F.xxhash64("class")).alias("class")).join(texts.select("node", "marks", "size"), "node")
    homes = staged(homes.withColumn("home", F.xxhash64("home.node")), "homes")
    blocks = F.ceil(F.sum(F.greatest("size", F.lit(LEAST_SHINGLES))) / BLOCK_SHINGLES)
    parts, shared = homes.groupBy("home").agg(blocks.alias("parts")), homes.agg(blocks).first()[0] or 1
    block = F.when(F.col("parts") > 1, F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts"))).otherwise(F.pmod("home", F.lit(shared)))
    placed = staged(homes.join(parts, "home").select("node", "class", "marks", "size", block.alias("block")), "homes")
    entries = entries.select("bucket", "node").join(placed.select("node", "block").distinct(), "node")
    others = entries.groupBy("bucket").agg(F.collect_set("block").alias("others"))
    met = entries.join(others, "bucket").select("node", "block", F.explode("others").alias("other"))
    met = met.select("node", F.least("block", "other").alias("p"), F.greatest("block", "other").alias("q")).distinct()
    return met.join(placed, "node").select("p", "q", "node", "class", "marks", "size", (F.col("block") == F.col("p")).alias("in_p"), (F.col("block") == F.col("q")).alias("in_q"))


def _by_blocks(met: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each two blocks that meet, with the list of their ``texts``."""
    met = staged(met, "meetings")
    # Texts are few bytes and much work, so they are dealt out by their number.
    dealt = met.repartition(math.ceil(met.count() / TASK_TEXTS) or 1, "p", "q")
    return dealt.groupBy("p", "q").agg(F.collect_list(F.struct(*columns)).alias("texts"))


def _alike(classes: np.ndarray, marks: np.ndarray, sizes: np.ndarray, in_p: np.ndarray, in_q: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of texts of one block and of the other that are in different classes and can be similar by their marks and sizes."""
    left, right = np.flatnonzero(in_p), np.flatnonzero(in_q)
    words = marks.shape[1] // 2
    for start in range(0, len(left), SLICE_TEXTS):
        some = left[start:start + SLICE_TEXTS]
        near = classes[some][:, None] != classes[right]
        near &= np.minimum(sizes[some][:, None], sizes[right]) >= SIMILARITY * np.maximum(sizes[some][:, None], sizes[right])
        differ = np.zeros(near.shape, dtype=np.uint8)
        for k in range(words):
            differ += np.bitwise_count(marks[some, k][:, None] ^ marks[right, k] | marks[some, k + words][:, None] ^ marks[right, k + words])
        at, other = np.nonzero(near & (differ <= MOST_DIFFERENT))
        # Within one block, each two texts are found twice.
        once = (some[at] < right[other]) | ~in_p[right[other]]
        yield some[at][once], right[other][once]


def _columns(texts: pa.StructArray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns ``node``, ``class``, ``marks``, ``in_p`` and ``in_q`` that begin a list of texts."""
    node, classes, marks, in_p, in_q = texts.flatten()[:5]
    return node, np.asarray(classes), np.asarray(marks.flatten()).view(np.uint64).reshape(len(marks), -1), *(np.asarray(c.cast(pa.int8())).astype(bool) for c in (in_p, in_q))


def _joining_links(classes: np.ndarray, shingles: T.Texts, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int]]:
    """Those pairs that are similar enough, without those whose classes are joined by the others."""
    classes, first, sizes = classes.copy(), shingles.offsets[:-1] // 8, shingles.sizes // 8
    known, numbers = np.unique(shingles.data.view(np.uint64), return_inverse=True)
    held = np.zeros(len(known), dtype=bool)
    for left, right in pairs:
        edges = np.flatnonzero(np.diff(left, prepend=-1, append=-1)) if len(left) else []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            text, others = left[start], right[start:end]
            others = others[classes[others] != classes[text]]
            if not len(others):
                continue
            own = numbers[first[text]:first[text] + sizes[text]]
            held[own] = True
            ends = np.cumsum(sizes[others])
            at = np.arange(ends[-1]) + np.repeat(first[others] - ends + sizes[others], sizes[others])
            shared = np.add.reduceat(held[numbers[at]], ends - sizes[others], dtype=np.int64)
            held[own] = False
            for other in others[shared / (sizes[text] + sizes[others] - shared) >= SIMILARITY]:
                if classes[other] != classes[text]:
                    classes[classes == classes[other]] = classes[text]
                    yield text, other


def _links_between_classes(crowded: DataFrame, texts: DataFrame, bodies: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all classes with similar texts that share a bucket, stored."""
    kind = texts.schema["node"].dataType.simpleString()
    columns = ["node", "class", "marks", "in_p", "in_q"]

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column(2).slice(row, 1).flatten()
                _, classes, marks, in_p, in_q = _columns(found)
                alike = np.zeros(len(found), dtype=bool)
                for left, right in _alike(classes, marks, np.asarray(found.flatten()[5]), in_p, in_q):
                    alike[left] = alike[right] = True
                at = np.flatnonzero(alike)
                if len(at):
                    keys = [batch.column(k).take(pa.array(np.full(len(at), row))) for k in range(2)]
                    yield pa.RecordBatch.from_arrays([*keys, *found.take(pa.array(at)).flatten()[:5]], ["p", "q", *columns])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = batch.column(2).slice(row, 1).flatten()
                node, classes, marks, in_p, in_q = _columns(found)
                shingles = T.flat_texts(found.flatten()[5])
                links = [*_joining_links(classes, shingles, _alike(classes, marks, shingles.sizes // 8, in_p, in_q))]
                if links:
                    yield pa.RecordBatch.from_arrays([node.take(pa.array(side)) for side in zip(*links, strict=True)], ["a", "b"])

    alike = _by_blocks(_meetings(crowded, texts), [*columns, "size"]).mapInArrow(sift, f"p long, q long, node {kind}, class long, marks array<long>, in_p boolean, in_q boolean")
    met = alike.join(bodies.withColumnRenamed("id", "node"), "node")
    found = _by_blocks(met, [*columns, "shingles"]).mapInArrow(link, f"a {kind}, b {kind}")
    return staged(found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")


def _links(source: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Verified links ``a``, ``b`` that connect all classes, or None."""
    crowded = _crowded(texts)
    bodies = staged(_bodies(with_ids(source, crowded.select(F.col("node").alias("id")), "id")).distinct(), "texts")
    rest, links, classes = crowded.withColumn("class", F.col("node")), None, None
    while True:
        leaders = rest.groupBy("bucket").agg(F.max(F.struct("weight", "node", "class")).alias("top"))
        leaders = leaders.select("bucket", F.col("top.node").alias("leader"), F.col("top.class").alias("leader_class"))
        led = staged(rest.join(leaders, "bucket").where("class <> leader_class"), "buckets")
        found = _similar(led.select(F.col("leader").alias("a"), F.col("node").alias("b")), bodies)
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        classes = connected_classes(links)
        now = lambda column: classes.select(F.col("node").alias(column), F.col("class").alias(f"{column}_now"))
        rest = (led.join(now("node"), "node", "left").join(now("leader"), "leader", "left")
                .select("bucket", "node", "weight", F.coalesce("node_now", "node").alias("class"), F.coalesce("leader_now", "leader").alias("led_by"))
                .where("class <> led_by").drop("led_by"))
    crowded = crowded.withColumn("class", F.col("node")) if classes is None else (
        crowded.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node")))
    found = _links_between_classes(crowded, texts, bodies)
    return links if found.isEmpty() else found if links is None else links.union(found)


def duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id among its near duplicates.

    A document without any is its own class, and so is one with a null text.  Texts without
    words match only equal texts.  Rows that share an id are one document, however often it is
    repeated; rows with a null id are in no class and have no row here.  Other columns are ignored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    prints = staged(_fingerprints(source), "signatures")
    texts = staged(prints.groupBy("key", "key2").agg(F.min("id").alias("node"), F.first("bands").alias("bands"), F.first("marks").alias("marks"), F.first("size").alias("size")), "signatures")
    members = prints.join(texts.select("key", "key2", "node"), ["key", "key2"]).select("id", "node")
    links = _links(source, texts)
    if links is not None:
        members = (members.join(connected_classes(links), "node", "left")
                   .select("id", F.coalesce("class", "node").alias("node")))
    classes = members.groupBy("id").agg(F.min("node").alias("class_id"))
    return (source.where("id IS NOT NULL").select("id").distinct().join(classes, "id", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id")))
