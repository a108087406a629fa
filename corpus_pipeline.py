"""From raw documents to packed training sequences: five stages, each over all that the last one kept.

``run`` writes every stage's result to the shared scratch folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.llm import compression, decontamination, language, near_duplicates, packing
from tidewire.llm.queries import tokenizer_file
from tidewire.llm.staging import keep_rows, staged, with_ids
from tidewire.sources.tables import load

#: A document whose most likely language has a lower mean probability is rejected.
MIN_LANGUAGE_SCORE = 0.3
ROW_NUMBER = "_row_number"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word, repetition and compression rules; each row is judged alone, whatever its id."""
    return keep_rows(docs, lambda rows: compression.judge_documents(rows, "row"), "kept")


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; each row is judged alone, whatever its id."""
    return keep_rows(docs, lambda rows: language.identify_languages(rows, docs, "row"),
                     f"lang_pred <> '{language.UNKNOWN}' AND score >= {MIN_LANGUAGE_SCORE}")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates.

    Rows are told apart by a number of their own, so one of those with a repeated id stays if their texts
    are alike, and all if not; null ids are ids like others.  Documents with a null text are unlike all others.
    """
    rows = staged(docs.withColumn(ROW_NUMBER, F.monotonically_increasing_id()), "numbered")
    first = near_duplicates.duplicate_classes(rows, ROW_NUMBER).where(f"{ROW_NUMBER} = class_id")
    return with_ids(rows, first, ROW_NUMBER).drop(ROW_NUMBER)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; each row is judged alone, whatever its id."""
    benchmark = load(spark, sf_dir, "benchmark")
    return keep_rows(docs, lambda rows: decontamination.documents_without_items(rows, benchmark, "row"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document goes in the training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontaminate),
    ("sequence packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the packing plan of what is left."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
