"""Feature preparation: complete rows, vectors, label indexing, min-max scaling and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .relational import with_rank

TRAIN, TEST = "train", "test"


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-null (an assembler would stop on a null)."""
    cond = None
    for c in cols:
        test = F.col(c).isNotNull()
        cond = test if cond is None else cond & test
    return df.where(cond)


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Pack ``cols`` into one vector column ``out``."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def as_array(vector_col: str) -> Column:
    """A vector column as array<double>, for output to files or tables."""
    return vector_to_array(F.col(vector_col))


def label_index(df: DataFrame, label: str = "LABEL") -> DataFrame:
    """``label, label_num, rows``: labels numbered 0.0, 1.0, ... by descending count,
    ties to the label first by code point (the order ``StringIndexer`` uses).

    One row per distinct label, so the final numbering handles a small table.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    ranked = with_rank(counts, [F.desc("rows"), F.asc(label)], "rank")
    return ranked.select(label, (F.col("rank") - 1).cast("double").alias("label_num"), "rows")


def index_labels(df: DataFrame, label: str = "LABEL", out: str = "label_num") -> DataFrame:
    """Append ``out``: the label's frequency rank as a double (``StringIndexer``)."""
    indexer = StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc")
    return indexer.fit(df).transform(df)


def scaling_pipeline(cols: Sequence[str], out: str = "scaled") -> Pipeline:
    """Assemble ``cols`` and rescale every feature to [0, 1]; a constant feature becomes 0.5."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(cols), outputCol="features"),
            MinMaxScaler(inputCol="features", outputCol=out),
        ]
    )


def fit_scaling(df: DataFrame, cols: Sequence[str], out: str = "scaled") -> tuple[PipelineModel, DataFrame]:
    """Fit the scaling pipeline on ``df`` (one min/max pass) and apply it."""
    model = scaling_pipeline(cols, out).fit(df)
    return model, model.transform(df)


def scaler_bounds(model: PipelineModel) -> tuple[list[float], list[float]]:
    """(originalMin, originalMax) per feature of a fitted scaling pipeline."""
    scaler = model.stages[-1]
    return list(scaler.originalMin.toArray()), list(scaler.originalMax.toArray())


def split_bucket(key: str | Column, seed: int) -> Column:
    """A number in [0, 2^32) from the first 8 hex digits of md5("<seed>:<key>").

    The bucket depends on the key only, so recomputing a lost partition, a
    rerun or another engine puts every row in the same part.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def with_split(df: DataFrame, key: str, train_fraction: float = 0.7, seed: int = 42, out: str = "part") -> DataFrame:
    """Append ``part``: 'train' with probability ``train_fraction``, else 'test'."""
    threshold = int(train_fraction * 2**32)
    return df.withColumn(out, F.when(split_bucket(key, seed) < threshold, F.lit(TRAIN)).otherwise(F.lit(TEST)))


def random_split(df: DataFrame, weights: Sequence[float], seed: int | None = None) -> list[DataFrame]:
    """Spark's ``randomSplit``, for tables without a key; the parts depend on partitioning."""
    return df.randomSplit(list(weights), seed)
