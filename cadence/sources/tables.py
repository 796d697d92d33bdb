"""Parquet tables kept one per name in a folder: ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table lazily; later selects and filters prune and push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_from_records(spark: SparkSession, records, schema) -> DataFrame:
    """A typed table from in-memory records, e.g. a short list of yearly sales."""
    return spark.createDataFrame(records, schema)
