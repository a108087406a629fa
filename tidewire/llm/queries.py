"""The operators with production settings, each over its whole table in a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import (
    compression,
    decontamination,
    divergence,
    language,
    near_duplicates,
    packing,
    pseudo_likelihood,
    quality_model,
    toxicity,
    url_rules,
)
from tidewire.sources.tables import load

#: Sites of the crawl: the English pages of one block, one mirror let through again, two languages left out.
URL_RULES = (
    url_rules.Rule("allow", "com", "/"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    """The tokenizer definition in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return compression.judge_documents(load(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return url_rules.judge_urls(load(spark, sf_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return packing.pack_documents(load(spark, sf_dir, "documents"), tokenizer_file())


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates.duplicate_classes(load(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return decontamination.benchmark_passages(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))


def fold(parts: int) -> Column:
    """The part of a fixed split that a document is in, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; part 2 of 4 is held out from learning."""
    labelled = load(spark, sf_dir, "labels").where(fold(4) != 2).select("doc_id", F.col("quality").alias("label"))
    return (quality_model.score_quality(load(spark, sf_dir, "documents"), labelled)
            .select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; part 0 of 5 is held out from learning."""
    return (toxicity.score_toxicity(load(spark, sf_dir, "documents"), load(spark, sf_dir, "labels").where(fold(5) != 0))
            .select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; part 0 of 5 is held out from learning."""
    docs = load(spark, sf_dir, "documents")
    return (language.identify_languages(docs, docs.where(fold(5) != 0))
            .select("doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"))


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pseudo_likelihood.score_documents(load(spark, sf_dir, "documents"))


def source_differences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return divergence.source_divergence(load(spark, sf_dir, "documents"))
