"""Learning from long texts only, and compression limits for letters of two bytes."""

from pyspark.sql import functions as F
from tests.llm.test_corpus_operators import prose

from tidewire.llm import compression, language, toxicity


def test_labels_are_learned_from_long_texts(spark):
    """The second language and the offending word are made up."""
    other = str.maketrans("aeioubk", "öüäyaqz")
    texts = [prose(k, 5000).translate(other if k % 2 else {}) + (". you zorgish thing." * 400 if k % 4 > 1 else ".") for k in range(24)]
    docs = spark.createDataFrame([(k, t, ("one", "two")[k % 2], int(k % 4 > 1)) for k, t in enumerate(texts)], "doc_id long, text string, lang string, toxic int")
    assert docs.agg(F.min(F.length("text"))).first()[0] > language.SAMPLE_CHARS
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, docs).collect()} == {k: ("one", "two")[k % 2] for k in range(24)}
    assert {r.doc_id: r.score >= 0.5 for r in toxicity.score_toxicity(docs, docs).collect()} == {k: k % 4 > 1 for k in range(24)}


def test_compression_is_alike_in_other_alphabets(spark):
    cyrillic = str.maketrans("abdefgiklmnoprstuv", "абдефгиклмнопрстув")
    texts = [prose(k, size).translate(cyrillic) for k, size in enumerate((100, 300, 600, 2000, 8000))]
    docs = spark.createDataFrame([*enumerate(texts), (9, texts[0] * 40)], "doc_id long, text string")
    assert {r.doc_id for r in compression.judge_documents(docs).collect() if r.kept} == set(range(5))
