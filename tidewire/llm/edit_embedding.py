"""Fingerprints in which texts with a small edit distance differ in few bits.

A text is embedded by a walk over its characters.  At each step the walk writes down the character that it is at, and
a coin shared by all texts, which depends on the step and the character only, decides whether it moves on to the next one.
Two texts walk alike up to an edit.  Behind it their walks soon meet at equal characters again and stay together,
so an edit costs few places of the embedding, wherever it is and whatever is shifted by it.

Each bit of a fingerprint samples one place.  Which one depends on the embedding's length alone: a longer embedding
keeps the place with a probability of the ratio of both lengths, so a text and its extension agree as far as the one covers the other.

Long texts walk in spans, all with the same coins, which bounds the steps of one walk.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T
from tidewire.llm.near_duplicates import connected_classes
from tidewire.llm.staging import staged

BITS = 512
#: Characters of one walk, and places of its embedding: a walk spends two steps on a character on average.
SPAN = 4096
PLACES = 2 * SPAN
#: Kinds of characters that have coins of their own.
KINDS = 256
#: Bits of a band.  Two fingerprints that differ in fewer bits than there are bands agree in one at least.
BAND_BITS = 32
BANDS = BITS // BAND_BITS
#: Fingerprints of one band that are compared with each other at once.
PART_TEXTS = 50_000
_BLOCK_BYTES = 4 << 20


@functools.cache
def _stays() -> np.ndarray:
    """How many steps a walk spends on a character, by the step (modulo PLACES) at which it comes there and the character's kind."""
    moves = np.random.default_rng(7).random((PLACES, KINDS)) < 0.5
    moves[-1] = True
    stays = np.ones((PLACES, KINDS), dtype=np.uint8)
    for step in range(PLACES - 2, -1, -1):
        stays[step] = np.where(moves[step], 1, stays[step + 1] + 1)
    return stays.ravel()


@functools.cache
def _samples() -> np.ndarray:
    """For each bit, the places that it samples in embeddings of growing length: each from the length on that includes it.

    They are the records of a random order of all places, drawn without going through the places between.
    """
    draw, found = np.random.default_rng(11), [np.zeros(BITS, dtype=np.int64)]
    while (last := found[-1]).min() < 1 << 48:
        found.append(np.minimum((last + 1) / (1 - draw.random(BITS)), 1 << 60).astype(np.int64))
    return np.array(found).T


def _characters(texts: T.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all rows, and where each row's begin."""
    points = np.frombuffer(texts.data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    begins = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return points, begins[texts.offsets]


def embed(points: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The characters written down in all walks, where each walk's begin, and each row's first walk."""
    walks = -(-np.diff(offsets) // SPAN)
    first = np.concatenate([[0], np.cumsum(walks)])
    row = np.repeat(np.arange(len(walks)), walks)
    starts = offsets[row] + (np.arange(first[-1]) - first[row]) * SPAN
    sizes = np.minimum(offsets[row + 1] - starts, SPAN)
    order = np.argsort(-sizes, kind="stable")
    active = np.searchsorted(-sizes[order], -np.arange(SPAN), "left")
    kinds = (points * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)
    stays, spent = _stays(), np.zeros(len(points), dtype=np.uint8)
    at, step = starts[order], np.zeros(len(order), dtype=np.int64)
    for k in range(int(sizes.max(initial=0))):
        at, step = at[:active[k]], step[:active[k]]
        stay = stays[(step & PLACES - 1) << 8 | kinds[at]]
        spent[at] = stay
        step = step + stay
        at = at + 1
    begins = np.concatenate([[0], np.cumsum(np.add.reduceat(spent, starts, dtype=np.int64) if len(starts) else starts)])
    return np.repeat(points, spent), begins, first


def fingerprints(texts: T.Texts) -> np.ndarray:
    """A row of BITS / 8 bytes for each text."""
    points, offsets = _characters(texts)
    written, begins, first = embed(points, offsets)
    rows = np.flatnonzero(np.diff(offsets))
    length = 2 * np.diff(offsets)[rows]
    place = np.array([sampled[np.searchsorted(sampled, length, "left") - 1] for sampled in _samples()])
    walk = first[rows] + place // PLACES
    # A walk that ends early stays at its last character.
    seen = written[np.minimum(begins[walk] + place % PLACES, begins[walk + 1] - 1)]
    bits = np.zeros((len(texts.sizes), BITS), dtype=np.uint8)
    salts = T.mix(np.arange(BITS, dtype=np.uint64))[:, None]
    bits[rows] = (T.mix((place.astype(np.uint64) << np.uint64(21) | seen) ^ salts) >> np.uint64(63)).T
    return np.packbits(bits, axis=1)


def _fingerprint(column: pa.Array) -> pa.Array:
    rows = [fingerprints(texts) for _, texts in T.row_blocks([pa.record_batch([column], ["text"])], "text", _BLOCK_BYTES)]
    return pa.array([row.tobytes() for block in rows for row in block], pa.binary())


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, BITS / 8 bytes.

    Equal texts have equal fingerprints, of whatever length they are.  A null text is an empty one; its bits are all 0.
    """
    return F.arrow_udf(_fingerprint, "binary").asNondeterministic()(text)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many bits rows differ."""
    return np.bitwise_count(a ^ b).sum(axis=-1, dtype=np.int64)


def _words(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint64).reshape(len(column), -1)


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.maximum(1 - 2 * _distances(_words(a), _words(b)) / BITS, 0))


def likeness(a: Column, b: Column) -> Column:
    """The share of places at which two fingerprints saw the same: 1 for equal texts, about 0 for unlike ones."""
    return F.arrow_udf(_agreement, "double")(a, b)


def link_band(rows: pa.Table) -> pa.Table:
    """Links that connect all fingerprints of one band that differ in fewer than BANDS bits, directly or through others.

    Each fingerprint that was reached is compared with those that were not, which are few soon where all are alike.
    """
    prints, waiting, links = _words(rows["fingerprint"]), np.arange(rows.num_rows), []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            known = reached.pop()
            near = _distances(prints[waiting], prints[known]) < BANDS
            links += [(known, other) for other in waiting[near]]
            reached += waiting[near].tolist()
            waiting = waiting[~near]
    ends = np.array(links, dtype=np.int64).reshape(-1, 2)
    return pa.table({name: rows["node"].take(pa.array(ends[:, k])) for k, name in enumerate("ab")})


def near_classes(prints: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows with a ``class_id``: the smallest id among the texts that a chain of near ones connects to theirs.

    Two texts are near when their fingerprints, in the column ``fingerprint``, differ in fewer than BANDS bits.  Such
    fingerprints agree in at least one band of sampled bits, so comparing those that share a band finds all of them.
    Equal fingerprints are compared once.  A band with many is cut into parts, and a task compares two parts at most.
    Rows with a null id keep a null class unless another text is near.
    """
    texts = staged(prints.groupBy("fingerprint").agg(F.min(id_column).alias("node")).where("node IS NOT NULL"), "fingerprints")
    band = lambda k: F.concat(F.lit(bytes([k])), F.substring("fingerprint", k * BAND_BITS // 8 + 1, BAND_BITS // 8))
    bands = texts.select("node", F.explode(F.array(*[band(k) for k in range(BANDS)])).alias("band"))
    crowded = bands.groupBy("band").agg(F.ceil(F.count("*") / PART_TEXTS).alias("parts"), F.count("*").alias("texts")).where("texts > 1")
    part = F.pmod(F.xxhash64("node"), "parts")
    met = staged(bands.join(crowded, "band").select("band", "node", part.alias("part"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")), "bands")
    kind = prints.schema[id_column].dataType.simpleString()
    links = (met.select("band", "node", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
             .join(texts, "node").groupBy("band", "low", "high").applyInArrow(link_band, f"a {kind}, b {kind}"))
    classes = connected_classes(links)
    texts = texts.join(classes, "node", "left").select("fingerprint", F.coalesce("class", "node").alias("class_id"))
    return prints.join(texts, "fingerprint", "left")
