"""Named Parquet tables in one folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; scans prune columns and push filters."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
