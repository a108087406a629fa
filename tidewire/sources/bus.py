"""Message-bus topics: reading news and filing records and decoding keys and values.

``read_topics`` subscribes with Spark's Kafka source (its connector must be on
the classpath); ``decode_bus_records`` turns any DataFrame shaped like Kafka
records (topic, partition, offset, key and value as bytes) into decoded
records with the same envelope rules as landed lines, so refused values get a
rejection reason instead of failing the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewire.functions import json as J
from tidewire.functions.text import decode_utf8
from tidewire.operators import decode as D


def read_topics(spark: SparkSession, servers: str, topics: str = "news,filings",
                starting_offsets: str = "earliest") -> DataFrame:
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", starting_offsets).load())


def write_topics(records: DataFrame, servers: str) -> None:
    """Send each record's key and value bytes to the topic it names."""
    records.select("topic", "key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def decode_bus_records(records: DataFrame) -> DataFrame:
    """One row per bus record: decoded key, envelope key, url and record JSON, or the rejection reason.

    A stretch consumed twice counts once.  Keys are JSON strings; one without quotes is taken as it
    is.  Records with a null or blank value (tombstones) carry no data and give no row.
    """
    key = F.when(F.col("key").isNotNull(), decode_utf8(F.col("key")))
    as_lines = records.dropDuplicates(["topic", "partition", "offset"]).select(
        "topic", "partition", "offset",
        F.coalesce(J.string_value(J.parse_single_value(key)), key).alias("key"),
        F.concat_ws("-", "topic", F.col("partition").cast("string")).alias("file_name"),
        F.col("offset").alias("line_no"),
        decode_utf8(F.col("value")).alias("line"))
    decoded = D.classify_lines(as_lines, None, D.ENVELOPE)
    return decoded.select("topic", "partition", "offset", "key", "envelope_key", "url", "record", "reason")
