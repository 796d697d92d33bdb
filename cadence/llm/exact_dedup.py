"""Exact duplicates of texts, found by content hash and confirmed by comparing the texts.

Texts are grouped on their 128-bit MD5 hash together with the text itself, so
two texts that only share a hash stay in different groups. Each map task first
folds its own copies, so a group holding a large share of all rows reaches the
shuffle as one row a task. Null texts count as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.sources.tables import read_table


def _hash128(text: Column) -> Column:
    return F.unhex(F.md5(text))


def _sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per input row: its id, the id that its group keeps, the group's size and the text's SHA-256.

    ``keep`` is ``smallest`` or ``largest``, the id that stays. Rows without an
    id belong to their group but are kept only if no copy has one. Rows that
    repeat an id and its text are all marked as kept; ``without_copies`` leaves
    one of them. An empty table gives an empty result.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    groups = (
        texts.groupBy(_hash128(F.col("text")).alias("hash"), "text")
        .agg(chosen("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", _sha256(F.col("text")).alias("sha"), "keep_id", "group_size")
    )
    members = texts.select("id", _hash128(F.col("text")).alias("hash"), _sha256(F.col("text")).alias("sha"))
    return members.join(groups, ["hash", "sha"]).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )


def without_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of every group of equal texts."""
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    order = F.struct(F.col(id_column).isNull() if keep == "smallest" else F.col(id_column).isNotNull(), F.col(id_column))
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (
        docs.groupBy(_hash128(text).alias("_hash"), text.alias("_text"))
        .agg(chosen(F.struct(*[F.col(c) for c in docs.columns if c != text_column], F.col(text_column).isNull().alias("_none")), order).alias("_row"))
        .select(*[
            F.when(~F.col("_row._none"), F.col("_text")).alias(c) if c == text_column else F.col("_row")[c].alias(c)
            for c in docs.columns
        ])
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of exact copies; the newest (largest) id of a group stays."""
    return copy_groups(read_table(spark, data_dir, "documents"), keep="largest")
