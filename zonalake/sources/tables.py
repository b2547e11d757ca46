"""Access to the lake's tables, stored as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table `name` under `root` (a folder holding `<name>.parquet`)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
