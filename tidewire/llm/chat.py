"""Conversations as training text with turn markers and a loss mask, assembled column by column.

Every turn becomes ``<s>[role]`` + text + ``</s>``.  Whatever in a role or text could be
read as a marker gets one more backslash inside it, and reading takes it away again,
so the conversation can be read back exactly.  The loss mask covers the assistant's texts.

Assembly makes no string per turn: the lengths of all segments of a batch give their
places in the output, and bytes are copied there by index in one step.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm import text_arrays as T

OPEN, BETWEEN, CLOSE = "<s>[", "]", "</s>"
#: What could be a marker: an opening sign, any backslashes already there, and the rest of it.
_MARKER = r"(<|\[)(\\*)(/?s>|/?INST\])"
_ESCAPED = re.compile(r"(<|\[)\\(\\*)(/?s>|/?INST\])")
_TURN = re.compile(r"<s>\[((?:\\.|[^\]\\])*)\](.*?)</s>", re.DOTALL)


class Turn(NamedTuple):
    role: str
    text: str


def _escape(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring_regex(texts, _MARKER)).as_py():
        texts = pc.replace_substring_regex(texts, _MARKER, r"\1\\\2\3")
    return texts


def _escape_roles(roles: pa.Array) -> pa.Array:
    """Roles stand in brackets, so there a backslash precedes each bracket and backslash."""
    return pc.replace_substring_regex(pc.fill_null(roles, ""), r"([\\\]<])", r"\\\1")


def read_turns(formatted: str) -> list[Turn]:
    """The roles and texts that a formatted conversation was made from."""
    return [Turn(re.sub(r"\\(.)", r"\1", role, flags=re.DOTALL), unescape(text)) for role, text in _TURN.findall(formatted)]


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _constant(value: str, rows: int) -> T.Texts:
    data = np.frombuffer(value.encode(), dtype=np.uint8)
    return T.Texts(np.tile(data, rows), np.arange(rows + 1, dtype=np.int64) * len(data))


def assemble(columns: list[T.Texts]) -> tuple[np.ndarray, np.ndarray]:
    """Rows joined across columns: one buffer, and where each row's column starts in it (rows x columns + 1)."""
    sizes = np.stack([c.sizes for c in columns], axis=1)
    places = np.concatenate([[0], np.cumsum(sizes.ravel())])
    out = np.empty(places[-1], dtype=np.uint8)
    starts = places[:-1].reshape(sizes.shape)
    for k, column in enumerate(columns):
        shift = np.repeat(starts[:, k] - column.offsets[:-1], column.sizes)
        out[np.arange(len(column.data)) + shift] = column.data
    return out, places


def _format(turns: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """The conversations' texts and, per conversation, the [from, to) code points that count for the loss."""
    rows = turns.flatten()
    bounds = np.asarray(turns.offsets, dtype=np.int64)
    bounds = bounds - bounds[0]
    roles, n = rows.field("role"), len(rows)
    columns = [_constant(OPEN, n), T.flat_texts(_escape_roles(roles)), _constant(BETWEEN, n),
               T.flat_texts(_escape(rows.field("text"))), _constant(CLOSE, n)]
    data, places = assemble(columns)
    text = pa.LargeStringArray.from_buffers(len(turns), pa.py_buffer(np.ascontiguousarray(places[bounds * len(columns)])), pa.py_buffer(data))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    learned = np.asarray(pc.fill_null(pc.equal(roles, "assistant"), False).to_numpy(zero_copy_only=False), dtype=bool)
    turn = np.flatnonzero(learned)
    origin = points[places[bounds * len(columns)]][np.searchsorted(bounds, turn, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array(points[places[turn * len(columns) + k]] - origin, pa.int64()) for k in (3, 4)], ["from", "to"])
    return text, pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(learned)])[bounds], pa.int32()), spans)


def format_conversations(rows: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id, ``n_turns``, ``formatted`` text and ``loss`` spans in code points.

    Rows are taken by turn, equal turns by role and text; a null turn comes first.  Null
    roles and texts are empty ones, and repeated rows stay repeated.  A null id is a
    conversation like any other.  A conversation is one output row, so it is built whole.
    """
    turn = F.struct(F.col(turn_column).alias("turn"), F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    conversations = (rows.select(F.col(id_column).alias("id"), turn.alias("t")).groupBy("id")
                     .agg(F.sort_array(F.collect_list("t")).alias("turns")))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                text, loss = _format(batch.column(1))
                yield pa.RecordBatch.from_arrays([batch.column(0), pc.list_value_length(batch.column(1)).cast("int64"), text.cast("string"), loss],
                                                 ["id", "n_turns", "formatted", "loss"])

    kind = conversations.schema["id"].dataType.simpleString()
    return (conversations.mapInArrow(formatted, f"id {kind}, n_turns long, formatted string, loss array<struct<from: long, to: long>>")
            .withColumnRenamed("id", id_column))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, to compare it with what went in.

    ``turns_sha256`` covers role and text of each turn, a line feed after either;
    ``loss_sha256`` and ``loss_chars`` cover the texts under the loss mask, end to end.
    """
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                turns = read_turns(row["formatted"])
                learned = "".join(unescape(row["formatted"][span["from"]:span["to"]]) for span in row["loss"])
                found.append((row["conv_id"], len(turns), _sha256("".join(f"{t.role}\n{t.text}\n" for t in turns)),
                              len(learned), _sha256(learned), len(row["formatted"])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], [c.split()[0] for c in schema.split(", ")])

    return format_conversations(rows).mapInArrow(digest, schema)


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
