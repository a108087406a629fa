"""A Merkle manifest of a table, with a proof for every row, against which a copy of the table is checked.

Each row's digest is a leaf.  The leaves of one group of rows (say, a source) form a tree in which
every node stands for up to 16 nodes below it; the groups' top nodes form one more tree, whose top
is the root of the table.  A row's proof is the digests beside its path to the root.

Proofs are made for runs of neighbouring leaves at a time, as one multiproof each.  The digests that a
run cannot derive from its own leaves are few: those beside the run's own path.  They are looked up once
for the run; everything between is derived and shared, and each leaf's proof is read from it in the task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewire.llm.staging import numbered, staged

#: Nodes under one node, as a power of two.
BITS = 4
#: Levels of a run: 16 ** 3 leaves are proven together.
RUN_LEVELS = 3
#: The number of the tree over all groups; groups' trees are numbered from 0.
TOP = -1
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(fields: list[Column]) -> Column:
    """SHA-256 (hex) of the fields, each as its size in bytes, a colon and its text, or ``-`` if it is null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of all trees that still have more than one node (``last`` is a level's last index)."""
    below = F.transform(F.array_sort(F.collect_list(F.struct("index", "digest"))), lambda node: node["digest"])
    return (nodes.where("last > 0").groupBy("tree", F.shiftright("last", BITS).alias("last"), F.shiftright("index", BITS).alias("index"))
            .agg(F.sha2(F.array_join(below, ""), 256).alias("digest")))


def _levels(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trees over the leaves with their level, and the trees' top nodes."""
    level, above = 0, staged(leaves.select("tree", "last", "index", "digest"), "nodes")
    nodes = above.withColumn("level", F.lit(0))
    while not above.where("last > 0").isEmpty():
        level, above = level + 1, staged(_parents(above), "nodes")
        nodes = nodes.union(above.withColumn("level", F.lit(level)))
    return nodes, nodes.where("last = 0")


def _missing(runs: DataFrame, tree: Column, low: Column, high: Column, last: Column) -> DataFrame:
    """What a run that knows the leaves ``low`` to ``high`` of a tree must look up, level by level."""
    at = runs.select("run_tree", "run", tree.alias("tree"), low.alias("low"), high.alias("high"), last.alias("last"),
                     F.explode(F.sequence(F.lit(0), F.lit(15))).alias("level"))
    up = lambda name: F.expr(f"shiftright({name}, {BITS} * level)")
    at = at.select("run_tree", "run", "tree", "level", *[up(name).alias(name) for name in ("low", "high", "last")]).where("last > 0")
    group = F.lit((1 << BITS) - 1)
    first, end = F.col("low") - F.col("low").bitwiseAND(group), F.least(F.col("high").bitwiseOR(group), F.col("last"))
    return (at.withColumn("index", F.explode(F.sequence(first, end))).where("index < low OR index > high")
            .select("run_tree", "run", "tree", "level", "index"))


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("ascii")).hexdigest()


def complete_levels(first: int, known: list[str], last: int, looked_up: Mapping[tuple[int, int], str]) -> tuple[list[tuple[int, list[str]]], str]:
    """Levels of a tree around neighbouring nodes (whole groups, each level with its first index), and the top node."""
    levels = []
    while last > 0:
        low, end = first >> BITS << BITS, min((first + len(known) - 1) | (1 << BITS) - 1, last) + 1
        row = [looked_up[len(levels), k] for k in range(low, first)] + known
        row += [looked_up[len(levels), k] for k in range(low + len(row), end)]
        levels.append((low, row))
        known = [_sha("".join(row[k:k + (1 << BITS)])) for k in range(0, len(row), 1 << BITS)]
        first, last = low >> BITS, last >> BITS
    return levels, known[0]


def proof_steps(levels: list[tuple[int, list[str]]], index: int) -> Iterator[tuple[str, str]]:
    """The digests before and after a node's path, from the bottom up."""
    for low, row in levels:
        group, at = (index >> BITS << BITS) - low, index - low
        yield "".join(row[group:at]), "".join(row[at + 1:group + (1 << BITS)])
        index >>= BITS


def fold(leaf: str, steps: list[tuple[str, str]]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in steps:
        leaf = _sha(before + leaf + after)
    return leaf


def _prove_run(leaves: pa.Table, looked_up: pa.Table) -> pa.Table:
    leaves = leaves.sort_by("index")
    found = list(zip(*(looked_up[name].to_pylist() for name in ("tree", "level", "index", "digest")), strict=True))
    own, top = ({(level, index): digest for tree, level, index, digest in found if (tree == TOP) == above} for above in (False, True))
    indices, known, (tree, last, last_tree) = leaves["index"].to_pylist(), leaves["leaf"].to_pylist(), (
        leaves[name][0].as_py() for name in ("run_tree", "last", "last_tree"))
    levels, subroot = complete_levels(indices[0], known, last, own)
    above, root = complete_levels(tree, [subroot], last_tree, top)
    shared = list(proof_steps(above, tree))
    proofs, folded = [], []
    for index, claimed in zip(indices, leaves["claimed"].to_pylist(), strict=True):
        steps = [*proof_steps(levels, index), *shared]
        proofs.append(_sha("".join(before + after for before, after in steps)))
        folded.append(fold(claimed, steps))
    return pa.table({"id": leaves["id"], "leaf": known, "subroot": [subroot] * len(known), "root": [root] * len(known),
                     "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]})


def audit_rows(rows: DataFrame, claimed: dict[str, Column] | None = None, fields: tuple[str, ...] = FIELDS,
               group: str = "source", id_column: str = "doc_id") -> DataFrame:
    """One row per row of the table: its leaf, its group's top node, the root, its proof's digest and a check.

    ``claimed`` gives columns as a copy of the table holds them.  ``folded_root`` is where the copy's row
    leads with the original's proof, and ``verified`` tells whether that is the root.  Without it, all rows are their own copies.

    Leaves ascend by id (nulls first) within their group; rows with one id follow each other by their digests,
    so equal rows have leaves of their own and the order of the input does not matter.  A null group is a group,
    the first one.  Other columns are ignored.  An empty table gives no rows.
    """
    copy = [(claimed or {}).get(name, F.col(name)) for name in fields]
    leaves = numbered(rows.select(F.col(group).alias("source"), F.col(id_column).alias("id"), row_digest([F.col(f) for f in fields]).alias("leaf"),
                                  row_digest(copy).alias("claimed")), ["source", "id", "leaf"], "number")
    groups = numbered(leaves.groupBy("source").agg(F.min("number").alias("start"), (F.count("*") - 1).alias("last")), ["start"], "tree")
    groups = groups.withColumnRenamed("source", "group")
    leaves = staged(leaves.join(groups, F.col("source").eqNullSafe(F.col("group"))).select(
        "tree", (F.col("number") - F.col("start")).alias("index"), "last", "id", "leaf", "claimed"), "leaves")
    nodes, tops = _levels(leaves.withColumnRenamed("leaf", "digest"))
    last_tree = (groups.agg(F.max("tree")).first()[0] or 0)
    upper, _ = _levels(tops.select(F.lit(TOP).cast("long").alias("tree"), F.lit(last_tree).cast("long").alias("last"), F.col("tree").alias("index"), "digest"))

    run = F.shiftright("index", BITS * RUN_LEVELS)
    leaves = leaves.withColumns({"run": run, "run_tree": F.col("tree"), "last_tree": F.lit(last_tree).cast("long")})
    runs = leaves.groupBy("run_tree", "run").agg(F.min("index").alias("low"), F.max("index").alias("high"), F.max("last").alias("last"))
    own = _missing(runs, F.col("run_tree"), F.col("low"), F.col("high"), F.col("last"))
    top = _missing(runs, F.lit(TOP).cast("long"), F.col("run_tree"), F.col("run_tree"), F.lit(last_tree).cast("long"))
    looked_up = (own.union(top).join(nodes.union(upper).select("tree", "level", "index", "digest"), ["tree", "level", "index"])
                 .select(F.col("run_tree").alias("for_tree"), F.col("run").alias("for_run"), "tree", "level", "index", "digest"))
    kind = rows.schema[id_column].dataType.simpleString()
    proven = leaves.groupBy("run_tree", "run").cogroup(looked_up.groupBy("for_tree", "for_run")).applyInArrow(
        _prove_run, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
    return proven.withColumnRenamed("id", id_column)
