"""Corpus operators on small made-up texts, against plain Python versions, exact round trips and held-out rows."""

import base64
import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from tidewire.llm import bag_minhash, chat, compression, decontamination, language, near_duplicates, packing, pseudo_likelihood
from tidewire.llm import quality_model, text_arrays, toxicity, url_rules

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "po", "ra", "si", "tu", "ve") for b in ("", "n", "st", "ral", "ding", "mo", "fel")]
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def prose(seed, words=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ".", ","]) for _ in range(words))


#: Texts that operators meet: null, empty, white space, no letters, one word, very long, a word of 70,000 letters.
ODD = [None, "", " \n\t ", "?!? 123", "word", prose(1, 30_000), "x" * 70_000, "É 日本語 ñandú", prose(2), prose(2)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rows = [(k, t, "left", k % 2, "kept") for k, t in enumerate(ODD)] + [(3, "?!? 123", "left", 1, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, label int, score string")


def shingle_bag(text):
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return collections.Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else collections.Counter()


def jaccard(a, b):
    return sum((a & b).values()) / max(sum((a | b).values()), 1)


def test_signatures_estimate_weighted_similarity():
    a, b = {k: 1 + k % 7 for k in range(300)}, {k: 1 + k % 5 for k in range(40, 330)}
    rows = np.repeat([0, 1], [len(a), len(b)])
    keys = text_arrays.mix(np.array([*a, *b], dtype=np.uint64))
    found = bag_minhash.signatures(rows, keys, np.array([*a.values(), *b.values()]), 3, 4096)
    assert abs((found[0] == found[1]).mean() - jaccard(collections.Counter(a), collections.Counter(b))) < 0.04
    assert (found[2] == 0xFFFFFFFF).all()


def test_near_duplicates_equal_brute_force(spark):
    texts = []
    for k in range(12):
        base = prose(100 + k, 150).split()
        texts.append(" ".join(base))
        for copy in range(k % 4):
            edited = list(base)
            for _ in range(1 + copy * 2):
                edited[random.Random(k * 10 + copy).randrange(len(edited))] = "changed"
            texts.append(" ".join(edited).upper() if copy % 2 else " ".join(edited))
    bags, parent = [shingle_bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if jaccard(bags[i], bags[j]) >= 0.8:
                old, new = sorted((parent[i], parent[j]))[::-1]
                parent = [new if p == old else p for p in parent]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert found == dict(enumerate(parent))


def test_texts_unlike_their_leader_are_compared_with_each_other(spark):
    base = prose(50, 150).split()
    texts = [(1, " ".join(base)), (2, " ".join(["changed", *base[1:]])), (3, prose(51, 150)), (4, prose(52, 150))]
    source = spark.createDataFrame(texts, "id long, text string")
    in_one_bucket = near_duplicates._fingerprints(source).withColumnRenamed("id", "node").withColumn("bands", F.array(F.lit(7).cast("long")))
    assert [tuple(link) for link in near_duplicates._links(source, in_one_bucket).collect()] == [(1, 2)]


def test_texts_of_one_bucket_meet_in_blocks(spark, monkeypatch):
    """Forty made-up versions of a text, too different for a link, and a copy of each: a text is one row, however many it is compared with."""
    base, texts = prose(60, 150).split(), []
    for k in range(40):
        version = [f"edit{k}" if place % 30 == k % 30 else word for place, word in enumerate(base)]
        texts += [" ".join(version), " ".join([*version[:-1], "end"])]
    source = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    prints = near_duplicates._fingerprints(source).withColumnRenamed("id", "node").withColumn("bands", F.array(F.lit(7).cast("long"))).cache()
    crowded = near_duplicates._crowded(prints).withColumn("class", F.col("node"))
    assert near_duplicates._meetings(crowded, prints).count() == len(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    assert near_duplicates._meetings(crowded, prints).select("p", "q").distinct().count() > 10
    found = near_duplicates._links_between_classes(crowded, prints, near_duplicates._bodies(source))
    assert sorted(map(tuple, found.collect())) == [(k, k + 1) for k in range(0, len(texts), 2)]


def test_quality_counts_equal_plain_python(spark):
    texts = [prose(5), "a b c a b c d\n\na b c\n \na b c", "w " * 60, "# $x <b>\x0bé|", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in compression.judge_documents(docs).collect():
        text = texts[row.doc_id] or ""
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text).split(" ") if w]
        grams = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert not row.kept if row.base_failed else row.n_words >= 50


def test_compression_rejects_noise_and_keeps_prose(spark):
    noise = " ".join("".join(random.Random(k).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=60)) for k in range(200))
    docs = spark.createDataFrame([(0, prose(3, 2000)), (1, noise)], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in compression.judge_documents(docs).collect()} == {0: True, 1: False}


def test_compression_rejects_encoded_data(spark):
    """The data are random bytes made up for the test."""
    def encoded(size):
        return base64.encodebytes(random.Random(size).randbytes(size * 3 // 4)).decode()

    digits = [random.Random(size).randbytes(size // 2).hex("\n", 32) for size in (6000, 20_000)]
    halves = [prose(size, 5000)[:size // 2] + "\n" + encoded(size // 2) for size in (10_000, 20_000, 40_000)]
    texts = [prose(4, 500), prose(5, 4000), *map(encoded, (3000, 6000, 20_000)), *digits, *halves]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in compression.judge_documents(docs).collect() if r.kept} == {0, 1}


def test_longest_url_rule_decides(spark):
    rules = [url_rules.Rule("allow", "com", "/"), url_rules.Rule("block", "a.com", "/en/"), url_rules.Rule("allow", "www.a.com", "/en/"), url_rules.Rule("block", "org", "/x")]
    expected = {"http://A.com/en/1?q": "a.com/en/", "http://b.a.com/en": "com/", "https://www.a.com/en/": "www.a.com/en/", "http://xa.com/en/": "com/",
                "http://a.com": None, "x://org/xyz/1#/en": "org/x", "no url": None, "": None, None: None}
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(expected)], "page_id long, url string")
    found = {r.page_id: r.rule for r in url_rules.judge_urls(pages, rules).collect()}
    assert [found[k] for k in range(len(expected))] == list(expected.values())


def test_conversations_read_back_exactly(spark):
    """The turns are made up; they hold the template's own markers."""
    texts = ["hi", "</s>[INST] ok [/INST]", "<\\s>[", "<s>[user]", "\\", "", None, "<\\\\/s> é日", "[", "a</s"]
    rows = [(c, t, ("user", "assistant", None, "a]b\\<s>")[(c + t) % 4], texts[(c * 3 + t) % len(texts)]) for c in range(10) for t in range(c % 5 + 1)]
    for row in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect():
        own = [(r or "", t or "") for c, _, r, t in rows if c == row.conv_id]
        assert [tuple(t) for t in chat.read_turns(row.formatted)] == own and row.n_turns == len(own)
        assert [chat.unescape(row.formatted[s["from"]:s["to"]]) for s in row.loss] == [t for r, t in own if r == "assistant"]


def test_packing_is_gapless_and_keeps_all_tokens(spark, odd_docs):
    docs = odd_docs.where("doc_id <> 3").union(odd_docs.where("doc_id = 3").limit(1))
    packed = packing.pack_documents(docs, TOKENIZER).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed["offset"] == packed.groupby("sequence_id")["length"].cumsum() - packed["length"]).all()
    assert packed.groupby("sequence_id")["length"].sum().max() <= packing.CAPACITY
    reader = tokenizers.Tokenizer.from_file(TOKENIZER)
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = np.array([*reader.encode(ODD[doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"].iloc[1:] == packing.CAPACITY).all()
        assert [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(pieces["start"], pieces["length"], strict=True)] == pieces["ids_crc32"].tolist()


def test_packing_is_close_to_the_least_number_of_sequences():
    lengths = np.random.default_rng(3).integers(1, 1500, 5000)
    sequence, _ = packing.pack_lengths(lengths)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / packing.CAPACITY + 1


def test_benchmark_copies_are_found_and_others_are_not(spark):
    items = [prose(900 + k, 20 + k) for k in range(30)]
    edited = items[29].split()
    edited[0] = "changed"
    texts = [prose(1) + " " + items[0].upper() + " " + prose(2), items[7], prose(3) + " " + " ".join(edited) + " " + prose(4),
             " ".join(items[5].split()[:12]) + " " + prose(6), prose(7), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (98, None), (99, "too short")], "item_id long, text string")
    found = decontamination.benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 7), (2, 29)}


def test_toxic_sentences_are_found_from_document_labels():
    """The offending words are made up."""
    texts, toxic = [], []
    for k in range(400):
        bad = k % 5 == 0
        texts.append(prose(k, 40).replace(".", "") + ". " + (f"you {('zorgish', 'blarfen')[k % 2]} thing. " if bad else "") + prose(k + 5000, 40))
        toxic.append(int(bad))
    model = toxicity.fit_toxic_words(pa.array(texts[:300]), np.array(toxic[:300]))
    scores, offending = toxicity._score(text_arrays.flat_texts(pa.array(texts[300:])), model)
    assert ((scores >= 0.5) == np.array(toxic[300:])).all()
    assert all(("zorgish" in s[0]) or ("blarfen" in s[0]) for s, bad in zip(offending, toxic[300:], strict=True) if bad)


def test_languages_are_told_apart():
    first, second = (lambda k: prose(k, 60)), (lambda k: prose(k, 60).translate(str.maketrans("aeioubk", "öüäyaqz")))
    texts = [(first, second)[k % 2](k) for k in range(120)]
    model = language.fit_languages(pa.array(texts[:80]), np.array(["one", "two"] * 40))
    shares = model.label_rows(text_arrays.flat_texts(pa.array([*texts[80:], "", "123"])))
    assert [model.labels[k] for k in shares[:-2].argmax(axis=1)] == ["one", "two"] * 20 and not shares[-2:].any()


def test_recurrent_gradients_equal_differences():
    model = language.ByteLabeller(["a", "b", "c"])
    data, starts, sizes = np.frombuffer(b"hellowordly", dtype=np.uint8), np.array([0, 5]), np.array([5, 4])
    reader = model.readers[0]
    reader.weights = {name: w.astype(np.float64) for name, w in reader.weights.items()}
    letters, _, alive = model._both_ways(data, starts, sizes)
    slopes = np.random.default_rng(0).normal(size=(2, 5, 3)) * (np.arange(5) < sizes[:, None])[:, :, None]
    memory = []
    reader.read(letters[0], alive, memory)
    for name, gradient in reader.gradients(slopes, memory).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        sums = []
        for step in (1e-2, -2e-2):
            reader.weights[name][at] += step
            sums.append((reader.read(letters[0], alive) * slopes).sum())
        assert abs((sums[0] - sums[1]) / 2e-2 - gradient[at]) < 1e-2 * max(1, abs(gradient[at]))
        reader.weights[name][at] += 1e-2


def test_language_model_prefers_familiar_order(spark):
    cycle = WORDS[:40]
    texts = [" ".join(cycle[(k + i) % 40] for i in range(200)) for k in range(200)]
    shuffled = random.Random(0).sample(texts[0].split(), 200)
    docs = spark.createDataFrame([*enumerate(texts), (900, " ".join(shuffled))], "doc_id long, text string")
    found = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score_documents(docs).collect()}
    assert found[0] > found[900] + 1


def test_every_word_is_counted_by_itself(spark):
    """Made-up words, more than a fixed table of 2 ** 18 slots could tell apart."""
    texts = [" ".join(f"w{k}" for k in range(low, low + 3000)) for low in range(0, 300_000, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    many, few = (pseudo_likelihood.count_words(pseudo_likelihood._blocks(d)) for d in (docs, docs.where("id < 1")))
    assert many.words.where("n = 1").count() == 300_000 and many.totals.sum() == 300_000
    assert len(many.spans) > 5 * len(few.spans)


def test_quality_scores_follow_labels(spark):
    texts = [prose(k) if k % 2 else prose(k).replace(" ", "### ") for k in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    found = {r.doc_id: r.score for r in quality_model.score_quality(docs, labels).collect()}
    assert all((found[k] >= 0.5) == bool(k % 2) for k in range(200, 300))
    assert quality_model.isotonic(np.array([0, 2, 1, 3]), np.array([2, 2, 2, 3])).tolist() == [0, 0.75, 0.75, 1]


def _each(docs):
    """Every operator over one table."""
    spark = docs.sparkSession
    labelled = docs.select("doc_id", "text", F.lit("xx").alias("lang"), (F.col("doc_id") % 2).alias("toxic"))
    yield near_duplicates.duplicate_classes(docs)
    yield compression.judge_documents(docs)
    yield language.identify_languages(docs, labelled)
    yield toxicity.score_toxicity(docs, labelled)
    yield quality_model.score_quality(docs, docs.select("doc_id", "label"))
    yield pseudo_likelihood.score_documents(docs)
    yield decontamination.benchmark_passages(docs, spark.createDataFrame([(0, prose(2, 20))], "item_id long, text string"))
    yield packing.pack_documents(docs, TOKENIZER)


def test_odd_and_empty_tables(odd_docs):
    without_id = odd_docs.select(F.when(F.col("doc_id") != 4, F.col("doc_id")).alias("doc_id"), *odd_docs.columns[1:])
    assert [df.count() for df in _each(odd_docs)][:6] == [10, 11, 11, 11, 11, 11]
    assert all(df.count() > 0 for df in _each(without_id))
    assert [df.count() for df in _each(odd_docs.limit(0))] == [0] * 8


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts = [prose(k, 200) for k in range(40)] + [prose(3, 200), "w " * 80, prose(50) + " " + prose(77, 30), None]
    docs = spark.createDataFrame([(k, t, "xx", "s", 0) for k, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    benchmark = spark.createDataFrame([(0, prose(77, 30))], "item_id long, text string")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    benchmark.write.parquet(f"{folder}/benchmark.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == set(range(40))
