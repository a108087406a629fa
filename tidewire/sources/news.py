"""News feed frames: each frame is a JSON array of article objects.

Frames are parsed once as VARIANT and exploded with their element position;
non-array frames and non-object elements yield nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.functions import json as J

TEXT_FIELDS = ("headline", "summary", "content", "url", "author", "created_at", "updated_at")


def frame_elements(frames: DataFrame) -> DataFrame:
    """One row per object element: ``frame_id, pos, received_at, channel, e`` (variant)."""
    arr = J.as_array(J.parse_single_value(F.col("frame")))
    rows = frames.select("frame_id", "received_at", "channel", F.posexplode(arr).alias("pos", "e"))
    return rows.where(J.as_object(F.col("e")).isNotNull()).withColumn("pos", F.col("pos").cast("int"))


def unparsable_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is not a JSON array (counted by the ingest job)."""
    return frames.where(J.as_array(J.parse_single_value(F.col("frame"))).isNull())


def news_articles(frames: DataFrame) -> DataFrame:
    """One typed row per article element of every frame."""
    e = F.col("e")
    fields = [F.try_variant_get(e, f"$.{name}", "string").alias(name) for name in TEXT_FIELDS]
    return frame_elements(frames).select(
        "frame_id", "pos", "received_at", "channel",
        F.try_variant_get(e, "$.id", "bigint").alias("id"), *fields,
        F.try_variant_get(e, "$.symbols", "array<string>").alias("symbols"))


def first_symbol(e) -> "F.Column":
    return F.try_variant_get(e, "$.symbols[0]", "string")


def news_for_tickers(articles: DataFrame, tickers: list[str] | tuple[str, ...] = ("*",)) -> DataFrame:
    """Articles sharing a symbol with the subscription; ``["*"]`` keeps everything."""
    if list(tickers) == ["*"]:
        return articles
    wanted = F.array(*[F.lit(t) for t in tickers])
    hit = F.exists(F.coalesce(F.col("symbols"), F.array().cast("array<string>")),
                   lambda s: F.array_contains(wanted, s))
    return articles.where(hit)


def article_lines(frames: DataFrame, tickers: list[str] | tuple[str, ...] = ("*",)) -> DataFrame:
    """Every article element as a JSON line keyed by its first symbol."""
    e = F.col("e")
    rows = frame_elements(frames).select(
        "frame_id", "pos", F.try_variant_get(e, "$.id", "bigint").alias("article_id"),
        first_symbol(e).alias("key"), F.to_json(e).alias("line"),
        F.try_variant_get(e, "$.symbols", "array<string>").alias("symbols"))
    return news_for_tickers(rows, tickers).drop("symbols")


def symbol_records(frames: DataFrame) -> DataFrame:
    """Every article element as JSON text with its first symbol."""
    return frame_elements(frames).select("frame_id", "pos", first_symbol(F.col("e")).alias("symbol"), F.to_json("e").alias("value"))


def bus_records(frames: DataFrame) -> DataFrame:
    """Message-bus records: the JSON-quoted first symbol as key, the article JSON as value."""
    symbol = F.col("symbol")
    return symbol_records(frames).select("frame_id", "pos", F.when(symbol.isNotNull(), J.json_quote(symbol)).alias("key"), "value")
