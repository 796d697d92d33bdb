"""Labels of points learned from those that have one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import assemble, complete_rows


def predict_labels(df: DataFrame, feature_cols: Sequence[str], label: str = "LABEL", depth: int = 10) -> DataFrame:
    """The complete rows of ``df`` with ``predicted``, a label that occurs among them.

    A decision tree is grown over the labelled rows. It looks at the features
    alone, so equal points get equal labels, and their scales don't matter. With
    a single label every row gets it, and with none there are no rows.
    """
    points = complete_rows(df, feature_cols)
    indexer = StringIndexer(inputCol=label, outputCol="_label").fit(points.where(F.col(label).isNotNull()))
    names = indexer.labels
    if len(names) < 2:
        return points.withColumn("predicted", F.lit(names[0] if names else None).cast("string")).where("predicted is not null")
    assembled = assemble(points, feature_cols, "_features")
    tree = DecisionTreeClassifier(featuresCol="_features", labelCol="_label", predictionCol="_predicted", maxDepth=depth, seed=1)
    model = tree.fit(indexer.transform(assembled.where(F.col(label).isNotNull())))
    predicted = F.element_at(F.array(*[F.lit(name) for name in names]), F.col("_predicted").cast("int") + 1)
    return model.transform(assembled).select(*df.columns, predicted.alias("predicted"))
