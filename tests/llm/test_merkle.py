"""The Merkle audit against a plain Python tree, on made-up rows with nulls, repeated rows and clashing columns."""

import collections
import hashlib
import random

from pyspark.sql import functions as F

from tidewire.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, index long, root string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))


def grow(nodes):
    """The top node, and for every node at the bottom its siblings before and after it on each level."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for steps, place in zip(beside, at, strict=True):
            steps.append((nodes[place // 16 * 16:place], nodes[place + 1:place // 16 * 16 + 16]))
        at = [place // 16 for place in at]
        nodes = [sha(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], beside


def plain_audit(rows, copied):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    grown = []
    for source in sorted(groups, key=lambda s: (s is not None, (s or "").encode())):
        members = sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r, r[4])))
        grown.append((members, *grow([leaf_of(r, r[4]) for r in members])))
    root, above = grow([subroot for _, subroot, _ in grown])
    found = []
    for (members, subroot, beside), upper in zip(grown, above, strict=True):
        for row, steps in zip(members, beside, strict=True):
            steps, value = steps + upper, leaf_of(row, copied(row))
            for before, after in steps:
                value = sha(*before, value, *after)
            proof = sha(*(digest for before, after in steps for digest in before + after))
            found.append((row[0], leaf_of(row, row[4]), subroot, root, proof, value, value == root))
    return sorted(found, key=str)


def test_audit_equals_a_plain_tree(spark):
    draw = random.Random(4)
    # Groups of one, 16, 17 and 300 rows, a null group, a group that needs two runs, null and repeated ids, equal rows.
    sizes = {"one": 1, "sixteen": 16, "é": 17, None: 300, "long": 4500, **{f"s{k}": 2 for k in range(15)}}
    rows = [(draw.choice([None, 7, *range(9000)]), source, draw.choice([None, "en"]), draw.choice([None, 5]),
             draw.choice([None, "", "Mixed Ünits", "x" * draw.randrange(50)]), "clash", 0, "clash") for source, n in sizes.items() for _ in range(n)]
    rows += [(3, "one", "en", 1, "same", "clash", 0, "clash")] * 3
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    copied = lambda text: None if text is None else text.replace("M", "m")
    found = merkle.audit_rows(docs, {"text": F.regexp_replace("text", "M", "m")})
    assert sorted(map(tuple, found.collect()), key=str) == plain_audit(rows, lambda row: copied(row[4]))


def test_an_unchanged_or_empty_table_is_verified(spark):
    docs = spark.createDataFrame([(1, None, None, None, "y" * 1_000_000, None, None, None), (2, "a", "en", 1, "b", None, None, None)], SCHEMA)
    assert [row.verified for row in merkle.audit_rows(docs).collect()] == [True, True]
    assert merkle.audit_rows(docs.where("false")).collect() == []
