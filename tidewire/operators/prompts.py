"""Turning retrieved chunks into contexts and chat prompts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM_INSTRUCTION = ("You are a financial research assistant. Answer the question using only the "
                      "numbered context passages, cite them by number, and say so when they do not "
                      "contain the answer.")


def _meta_field(meta: Column, name: str) -> Column:
    v = F.try_variant_get(F.try_parse_json(meta), f"$.{name}", "variant")
    as_list = F.try_variant_get(v, "$", "array<string>")
    return F.when(as_list.isNotNull(), F.array_join(as_list, ", ")).otherwise(F.try_variant_get(v, "$", "string"))


def passage_text(content: Column, meta: Column) -> Column:
    """A retrieved chunk followed by its headline, summary, symbols and URL when present."""
    labelled = [F.when(_meta_field(meta, name).isNotNull(),
                       F.concat(F.lit(f"\n{label}: "), _meta_field(meta, name)))
                for name, label in (("headline", "Headline"), ("summary", "Summary"),
                                    ("symbols", "Symbols"), ("url", "URL"))]
    return F.concat_ws("", F.coalesce(content, F.lit("")), *labelled)


def question_contexts(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Per question: retrieved ids by rank and one context text holding every hit in rank order."""
    # Every hit is in the index; an inner join lets the few hits be the side that is sent around.
    docs = index.select("id", "content", "meta")
    joined = hits.join(docs, "id").select(
        "question_id", "rank", "id", passage_text(F.col("content"), F.col("meta")).alias("text"))
    grouped = joined.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "id", "text"))).alias("h"))
    blocks = F.transform("h", lambda x: F.concat(F.lit("["), x["rank"].cast("string"), F.lit("] "), x["text"]))
    return grouped.select("question_id", F.transform("h", lambda x: x["id"]).alias("doc_ids"),
                          F.array_join(blocks, "\n\n").alias("context"))


def user_message(question: Column, context: Column) -> Column:
    return F.concat(question, F.lit("\n\nContext:\n"), F.coalesce(context, F.lit("")))


def chat_messages(question: Column, context: Column, instruction: str = SYSTEM_INSTRUCTION) -> Column:
    """Two messages: the system instruction, then the question with its context."""
    return F.array(F.struct(F.lit("system").alias("role"), F.lit(instruction).alias("content")),
                   F.struct(F.lit("user").alias("role"), user_message(question, context).alias("content")))
