"""Documents cut into token pieces and packed into training sequences of a fixed length.

Packing follows the linear grouping scheme.  Long pieces are sorted and cut into
groups of equal number; each counts as long as the longest of its group, which leaves
a few sizes.  Configurations (which sizes share a sequence) are chosen for those, and
the actual pieces take their places.  Short pieces then go where they fit best.

Pieces are packed in blocks of bounded size, each by one task, so that no task or
driver sees all of them; a block leaves at most about one sequence partly empty.
"""

from __future__ import annotations

import functools
import json
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.staging import staged

CAPACITY = 2048
#: Pieces that one task packs together.
BLOCK_PIECES = 16_384
GROUPS = 1024
END_ID = 0
#: How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@functools.lru_cache(maxsize=2)
def byte_tokenizer(definition: str) -> tiktoken.Encoding:
    """An encoder with the vocabulary of a byte-level BPE ``tokenizer.json``, given as text.

    Ids are those of the ``tokenizers`` library; its Rust core is slower by several times.
    """
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    letters = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in set(shown))}
    ranks = {bytes(letters[c] for c in token): rank for token, rank in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def piece_bounds(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Where to cut a document; only the first piece can be shorter than the capacity."""
    first = length - (math.ceil(length / capacity) - 1) * capacity
    yield 0, first
    yield from ((k, k + capacity) for k in range(first, length, capacity))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                 id_column: str = "doc_id", text_column: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's tokens and an end id, cut into pieces of at most ``capacity``.

    A null text is an empty one, a single end id.  ``with_ids`` adds the ids of each piece.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_tokenizer(definition)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, rows = batch.slice(low, 500), []
                for row, text in enumerate(part.column(1)):
                    ids = np.append(encoder.encode_to_numpy(text.as_py(), allowed_special="all"), np.uint32(END_ID)).astype("<u4")
                    for k, (a, b) in enumerate(piece_bounds(len(ids), capacity)):
                        rows.append((row, k, a, b - a, zlib.crc32(ids[a:b].tobytes()), *[ids[a:b]] * with_ids))
                row, *columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(row)), *(pa.array(c, t) for c, t in zip(
                    columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())), strict=False))], names)

    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<long>" * with_ids
    return source.mapInArrow(cut, schema).withColumnRenamed("id", id_column)


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> dict[int, int]:
    """The fullest choice of sizes that holds the longest one left; what is reachable is a bit per total."""
    first = next(k for k, n in enumerate(left) if n)
    room = capacity - sizes[first]
    everything, reached = (1 << room + 1) - 1, [1]
    kinds = [k for k in range(first, len(sizes)) if left[k] - (k == first) and sizes[k] <= room]
    for k in kinds:
        total = step = reached[-1]
        for _ in range(min(left[k] - (k == first), room // sizes[k])):
            step = step << sizes[k] & everything
            total |= step
        reached.append(total)
        if total >> room & 1:
            break
    chosen, total = {first: 1}, reached[-1].bit_length() - 1
    for k, before in reversed(list(zip(kinds, reached, strict=False))):
        while not before >> total & 1:
            chosen[k] = chosen.get(k, 0) + 1
            total -= sizes[k]
    return chosen


def pack_lengths(lengths: np.ndarray, capacity: int = CAPACITY, groups: int = GROUPS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for pieces of the given lengths (1 to ``capacity``)."""
    order = np.argsort(-lengths, kind="stable")
    n_large = int(np.count_nonzero(lengths > capacity // 8))
    each = max(1, math.ceil(n_large / groups))
    waiting = [order[k:min(k + each, n_large)].tolist() for k in range(0, n_large, each)]
    sizes, left = [int(lengths[group[0]]) for group in waiting], [len(group) for group in waiting]
    sequence, offset, used = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64), []

    def put(piece: int, where: int) -> None:
        sequence[piece], offset[piece] = where, used[where]
        used[where] += int(lengths[piece])

    while any(left):
        chosen = _best_configuration(sizes, left, capacity)
        for _ in range(min(left[k] // times for k, times in chosen.items())):
            used.append(0)
            for k, times in chosen.items():
                left[k] -= times
                for _ in range(times):
                    put(waiting[k].pop(), len(used) - 1)
    open_at: dict[int, list[int]] = {}
    for where, total in enumerate(used):
        open_at.setdefault(capacity - total, []).append(where)
    free = sum(1 << room for room in open_at)
    for piece in order[n_large:].tolist():
        size = int(lengths[piece])
        fitting = free >> size
        room = size + (fitting & -fitting).bit_length() - 1 if fitting else capacity
        if fitting:
            where = open_at[room].pop()
            if not open_at[room]:
                free ^= 1 << room
        else:
            used.append(0)
            where = len(used) - 1
        put(piece, where)
        open_at.setdefault(room - size, []).append(where)
        free |= 1 << room - size
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``; sequences are gapless from 0."""
    pieces = staged(pieces, "pieces")
    blocks = max(1, round(pieces.count() / BLOCK_PIECES))
    # Dealt by their places in the stored table, so that equal rows are spread like others.
    shuffled = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))

    def packed(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="block").assign(sequence_id=rows["block"].iloc[0] * (1 << 32) + sequence, offset=offset)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return shuffled.groupBy("block").applyInPandas(packed, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of every document: where it starts, how long it is, and its place in a sequence.

    Null and empty texts are one end id each.  Repeated rows are packed as often as they
    occur; other columns are ignored.  An empty table gives no rows.
    """
    return pack_pieces(token_pieces(docs, tokenizer_file, capacity, id_column, text_column), capacity)


def token_sequences(docs: DataFrame, packed: DataFrame, tokenizer_file: str, capacity: int = CAPACITY,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every packed sequence, for documents with unique ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity, id_column, text_column, with_ids=True)
    return (pieces.select(id_column, "piece", "ids").join(packed.select(id_column, "piece", "sequence_id", "offset"), [id_column, "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten("parts.ids").alias("ids")))
