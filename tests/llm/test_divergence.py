"""Source divergence against plain Python, with short digests that many terms share, on made-up rows."""

import collections
import random
import re

import pytest

from tidewire.llm import divergence

SCHEMA = "lang string, source string, text string, digest long, term string, n long"


def plain_divergence(rows):
    counts, docs, langs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), collections.defaultdict(set)
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c, *_ in rows):
        found = ["".join(c.lower() if c < "\x80" else c for c in term) for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(found)
        docs[lang].update(set(found))
        langs[lang].add(source)
    out = []
    for lang, sources in langs.items():
        kept = [term for term, n in docs[lang].items() if n >= 3]
        whole = sum((counts[lang, s] for s in sources), collections.Counter())
        share = lambda bag, term: 1 + 10**9 * (bag[term] + 1) // (sum(bag[t] for t in kept) + len(kept))
        shares = {s: {t: share(counts[lang, s], t) for t in kept} for s in sources}
        usual = {t: share(whole, t) for t in kept}
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            parts = {"pair": [(-sum(f(shares[s][t], shares[o][t]) for t in kept), o.encode()) for o in sources if o != s],
                     "term": [(-f(shares[s][t], usual[t]), t.encode()) for t in kept if counts[lang, s][t] and shares[s][t] > usual[t]]}
            for part, items in parts.items():
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(items), 1) if part == "pair" or k <= 200]
    return sorted(out)


def made_up_rows():
    draw = random.Random(11)
    vocabulary = ["Éa", "éa", "x" * 5000, "日本", *{"".join(draw.choices("abcdeABC", k=draw.randrange(1, 5))) for _ in range(900)}]
    text = lambda: "".join(draw.choice(vocabulary) + draw.choice(" 1-\n\x7f\x00") for _ in range(draw.randrange(80)))
    rows = [(draw.choice(["en", "en", "de", None]), draw.choice(["hot", "hot", "a", "é", None, "b"]), draw.choice([text(), text(), None, ""]), 1, "t", 2) for _ in range(300)]
    return rows + [("fr", "only", "once", 1, "t", 2), ("fr", "silent", None, 1, "t", 2), ("it", "alone", "ciao " * 9, 1, "t", 2)] + rows[:3] * 2


@pytest.mark.parametrize("digest_bits", [63, 6])
def test_divergence_equals_plain_python(spark, digest_bits):
    rows = made_up_rows()
    found = divergence.source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(6), digest_bits)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == plain_divergence(rows)


def test_an_empty_table_has_no_sources(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
