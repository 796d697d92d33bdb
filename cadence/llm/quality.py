"""Document quality by kernel ridge regression on simple text statistics.

Random Fourier features approximate a Gaussian kernel over the standardised
statistics. The ridge fit needs only sums over the labelled rows, which every
partition adds up for itself, and isotonic regression turns the fitted value
into a probability. Only sums of fixed size reach the Spark driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.session import fresh_folder
from cadence.sources.tables import read_table

STATISTICS = (
    "log_words", "mean_word_length", "upper", "lower", "digits", "blank", "symbols", "beyond_ascii",
    "distinct_words", "top_word", "repeated_next", "short_words", "words_per_line", "repeated_lines", "full_stops",
)
FOURIER_FEATURES = 160
RIDGE = 1e-3
SEED = 11
GRID = 1000

_BYTES = np.arange(256)
_CLASSES = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "blank": (_BYTES <= 32),
    "symbols": np.isin(_BYTES, list(b"#$%&*|<>{}[]=_~^@\\/+")),
    "beyond_ascii": _BYTES >= 128,
    "full_stops": np.isin(_BYTES, list(b".!?")),
}


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``; a null text is an empty one, whose shares are all zero."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
    share = {name: float(counts[member].sum()) / len(data) for name, member in _CLASSES.items()}
    tally = Counter(words)
    lines = data.splitlines()
    n = len(words)
    values = share | {
        "log_words": float(np.log1p(n)),
        "mean_word_length": sum(map(len, words)) / n,
        "distinct_words": len(tally) / n,
        "top_word": max(tally.values()) / n,
        "repeated_next": sum(map(bytes.__eq__, words[1:], words[:-1])) / n,
        "short_words": sum(c for word, c in tally.items() if len(word) <= 3) / n,
        "words_per_line": float(np.log1p(n / len(lines))),
        "repeated_lines": 1 - len(set(lines)) / len(lines),
    }
    return [values[name] for name in STATISTICS]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of each row's whole text."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"doc_id": frame["doc_id"], "x": [statistics(text) for text in frame["text"]]})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(batches, "doc_id long, x array<double>")


class QualityModel:
    """Scores statistics; fitted by ``fit_quality``. Without labelled rows every score is 0.5."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        rng = np.random.default_rng(SEED)
        self.mean, self.spread = mean, np.maximum(spread, 1e-6)
        self.directions = rng.normal(size=(len(mean), FOURIER_FEATURES)) / np.sqrt(len(mean))
        self.phases = rng.uniform(0, 2 * np.pi, FOURIER_FEATURES)
        self.weights = np.zeros(FOURIER_FEATURES + 1)
        self.steps, self.levels = np.array([0.0]), np.array([0.5])

    def features(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant."""
        scaled = np.clip((x - self.mean) / self.spread, -6, 6)
        waves = np.cos(scaled @ self.directions + self.phases) * np.sqrt(2 / FOURIER_FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, x: np.ndarray) -> np.ndarray:
        return self.features(x) @ self.weights

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), self.steps, self.levels), 0, 1)


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on rows ``(x, label)`` with label 0 or 1; rows with a null label are left out."""
    rows = labelled.where("label is not null").select("x", F.col("label").cast("double").alias("label")).persist()
    size = len(STATISTICS)
    moments = rows.agg(*[f(F.col("x")[i]) for f in (F.avg, F.stddev_pop) for i in range(size)]).first()
    if moments[0] is None:
        return QualityModel(np.zeros(size), np.ones(size))
    model = QualityModel(np.array(moments[:size]), np.array(moments[size:]))

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for frame in frames:
            z = np.column_stack([model.features(np.vstack(frame["x"])), frame["label"]]) if len(frame) else np.zeros((0, FOURIER_FEATURES + 2))
            total = total + z.T @ z
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    cells = rows.mapInPandas(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    sums = cells.sort_values("cell")["value"].to_numpy().reshape(FOURIER_FEATURES + 2, -1)
    gram, target, count = sums[:-1, :-1], sums[:-1, -1], sums[-2, -2]
    model.weights = np.linalg.solve(gram + RIDGE * count * np.eye(len(gram)) / FOURIER_FEATURES, target)

    def fitted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"raw": np.round(model.raw(np.vstack(frame["x"])) * GRID) / GRID, "label": frame["label"]})

    # a value between two grid points has one weight, so the calibration table is of fixed size
    levels = rows.mapInPandas(fitted, "raw double, label double").groupBy("raw").agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="weight").fit(levels)
    model.steps, model.levels = curve.boundaries.toArray(), curve.predictions.toArray()
    rows.unpersist()
    return model


def _labelled(stats: DataFrame, labels: DataFrame, held_out: Column, label_column: str = "quality") -> DataFrame:
    return stats.join(labels.select("doc_id", F.col(label_column).alias("label")).where(~held_out), "doc_id")


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, label_column: str = "quality") -> DataFrame:
    """``doc_id``, ``held_out`` and ``score`` (0 to 1, higher for label 1) of every row of ``docs``.

    Only labels of rows for which ``held_out``, an expression over ``doc_id``, is
    false are learned from. Empty and null texts get a score like any other.
    """
    path = fresh_folder(docs.sparkSession, "document-statistics")
    document_statistics(docs).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    model = fit_quality(_labelled(stored, labels, held_out, label_column))

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(np.vstack(frame["x"]))})

    return stored.mapInPandas(batches, "doc_id long, score double").select("doc_id", held_out.alias("held_out"), "score")


def third_held_out() -> Column:
    """True for the third of ids whose labels are kept for testing."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score and decision for every document, learned from two thirds of the labels."""
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), third_held_out())
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, all columns kept.

    Every row is judged by its own text, so rows without an id or with a
    repeated one do not affect each other, and no text is shuffled.
    """
    model = fit_quality(_labelled(document_statistics(docs), labels, third_held_out()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(text) for text in texts]).reshape(-1, len(STATISTICS))))

    return docs.where(score("text") >= 0.5)
