"""The tables that the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_columns(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)
