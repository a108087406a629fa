"""Edit fingerprints: what edits cost, and classes of near ones against a comparison of all pairs, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from tidewire.llm import edit_embedding as embedding

SCHEMA = "doc_id long, text string, node string, band int, class string"


def edited(text, edits, draw):
    letters = list(text)
    for _ in range(edits):
        at, kind = draw.randrange(len(letters)), draw.randrange(3)
        letters[at:at + (kind > 0)] = [] if kind == 2 else [draw.choice("aeiou é")]
    return "".join(letters)


def prose(draw, letters):
    return "".join(draw.choice("etaoinshrdlu  日é.") for _ in range(letters))


def test_few_edits_change_few_bits_and_order_likeness(spark):
    draw = random.Random(5)
    texts = [prose(draw, n) for n in (300, 900, 5000, 20_000) * 20]
    rows = [(k, t, edited(t, 1, draw), edited(t, 40, draw), t[:len(t) // 2], prose(draw, len(t))) for k, t in enumerate(texts)]
    names = ["one", "forty", "half", "other"]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names]).withColumn("own", embedding.fingerprint(F.col("text")))
    found = docs.select([embedding.likeness(F.col("own"), embedding.fingerprint(F.col(name))).alias(name) for name in names]).toPandas()
    assert found["one"].median() > 0.97 and found["one"].median() > found["forty"].median() > found["other"].median() + 0.1
    assert abs(found["half"].mean() - 0.5) < 0.06 and found["half"].min() > found["other"].max()


def test_equal_texts_have_equal_fingerprints_in_any_company(spark):
    long = prose(random.Random(1), 300_000)
    texts = [None, "", "a", long, "é", " \n"]
    alone = [spark.createDataFrame([(1, t)], "id int, text string").select(embedding.fingerprint(F.col("text"))).first()[0] for t in texts]
    together = spark.createDataFrame(list(enumerate(texts * 2)), "id int, text string").coalesce(1)
    found = [row[1] for row in together.select("id", embedding.fingerprint(F.col("text"))).orderBy("id").collect()]
    assert found == alone * 2 and alone[0] == alone[1] == bytes(64) and len(set(alone)) == 5


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding, "PART_TEXTS", 3)
    draw, texts = random.Random(8), []
    for _ in range(12):
        chain = prose(draw, 3000)
        for _ in range(draw.randrange(1, 9)):
            texts.append(chain)
            chain = edited(chain, 1, draw)
    rows = [(k + 5, t, "clash", 0, "clash") for k, t in enumerate(texts)]
    rows += [(3, texts[4], "clash", 0, "clash"), (None, texts[0], "clash", 0, "clash"), (None, "alone", "clash", 0, "clash"), *rows[:2]]
    prints = spark.createDataFrame(rows, SCHEMA).withColumn("fingerprint", embedding.fingerprint(F.col("text")))
    found = embedding.near_classes(prints).collect()
    bits = np.array([np.unpackbits(np.frombuffer(row.fingerprint, dtype=np.uint8)) for row in found])
    parent = list(range(len(found)))
    for a in range(len(found)):
        for b in range(a):
            if (bits[a] != bits[b]).sum() < embedding.BANDS:
                old, new = parent[a], parent[b]
                parent = [new if p == old else p for p in parent]
    least = {}
    for row, root in zip(found, parent, strict=True):
        least[root] = min((k for k in (row.doc_id, least.get(root)) if k is not None), default=None)
    assert [row.class_id for row in found] == [least[root] for root in parent]
    assert len(found) == len(rows) and 12 < len(set(parent)) < len(texts)


def test_an_empty_table_has_no_classes(spark):
    assert embedding.near_classes(spark.createDataFrame([], "doc_id long, fingerprint binary")).collect() == []
