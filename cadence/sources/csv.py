"""CSV readers and writers.

Three reading modes cover the inputs:

* inferred  -- header plus type inference (one extra pass over the files);
* delimited -- the ``;`` retail export, read under its declared schema;
* typed     -- a declared schema bound by column position, permissive parsing.

Quotes inside quoted fields are doubled (RFC 4180) on both sides, and
timestamps without a zone are written and read as ISO text with
microseconds, so a write followed by a read gives back the same values.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from . import schemas

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
ISO_DATE = "yyyy-MM-dd"


def read_csv_inferred(
    spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None
) -> DataFrame:
    """Comma CSV with a header; column types are inferred from the values.

    Inference reads the files twice. Passing ``schema`` (e.g.
    ``schemas.WEATHER``) skips that extra pass, which matters at volume.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("dateFormat", ISO_DATE)
        .option("timestampNTZFormat", ISO_TIMESTAMP)
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def export_reader_options() -> dict[str, str]:
    """Options of the retail export: ``;``-separated, a header per file,
    quoted fields may hold ``;``, empty fields are null and the text ``NA`` is kept."""
    return {
        "header": "true",
        "sep": ";",
        "quote": '"',
        "escape": '"',
        "nullValue": "",
        "timestampNTZFormat": ISO_TIMESTAMP,
        "mode": "PERMISSIVE",
        # Check each file's header against the declared column names.
        "enforceSchema": "false",
    }


def read_order_lines_export(spark: SparkSession, path: str, schema: T.StructType = schemas.ORDER_LINES) -> DataFrame:
    """The retail export: a folder (or glob) of ``;`` CSV files, typed by ``schema``.

    Columns are bound by their header names, in whatever order the files have
    them. The order is read from one header when this is called; a file with
    another order, or with a missing or unknown name, stops the job.
    """
    reader = spark.read.options(**export_reader_options())
    header = reader.csv(path).columns
    if sorted(header) == sorted(schema.names):
        columns = T.StructType([schema[name] for name in header])
    else:
        columns = schema
    return reader.schema(columns).csv(path).select(*schema.names)


def read_csv_typed(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    header: bool = True,
    sep: str = ",",
    mode: str = "PERMISSIVE",
    cache: bool = True,
) -> DataFrame:
    """CSV under a declared schema bound by position.

    Header names are ignored, extra trailing fields are dropped and fields that
    do not parse become null (``mode="PERMISSIVE"``). The table is persisted
    (memory, spilling to disk) because callers reuse it across several fits.
    """
    df = (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", mode)
        .option("enforceSchema", True)
        .csv(path)
    )
    return df.persist(StorageLevel.MEMORY_AND_DISK) if cache else df


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ",",
    header: bool = True,
    mode: str = "errorifexists",
    null_value: str = "",
    lines_per_file: int = 0,
) -> None:
    """Write ``df`` as CSV files with a header; by default fail if ``path`` exists.

    A task starts a new file after ``lines_per_file`` rows; 0 sets no limit.
    Nulls are written as ``null_value``. A file with one column needs a
    visible token such as ``'""'``, because readers skip empty lines.
    Vector columns cannot be written as CSV; convert them first
    (``pyspark.ml.functions.vector_to_array``) or drop them.
    """
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("nullValue", null_value)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", ISO_DATE)
        .option("timestampNTZFormat", ISO_TIMESTAMP)
        .option("maxRecordsPerFile", lines_per_file)
        .csv(path)
    )
