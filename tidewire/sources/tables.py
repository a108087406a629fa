"""Loading the landed Parquet tables by name from a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")
