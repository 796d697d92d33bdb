"""Clustering jobs over ``points_2d`` (point_id, a, b, LABEL) and ``points_3d`` (point_id, a, b, c).

Features are min-max scaled over the rows used; k-means runs with k-means||
initialisation and seed 1; clusters are numbered by ascending centre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import classification, clustering, features
from ..sources.csv import read_csv_typed
from ..sources.schemas import LABELLED_POINTS
from ..sources.tables import read_table

POINTS_2D, POINTS_3D = "points_2d", "points_3d"
XY, XYZ = ["a", "b"], ["a", "b", "c"]
# Number of clusters when none is given, and the label counted per cluster.
DEFAULT_K = 5
FATAL = "Fatal"


def points_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled 2-D points table."""
    return read_table(spark, data_dir, POINTS_2D)


def points_3d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 3-D points table."""
    return read_table(spark, data_dir, POINTS_3D)


def points_csv_load_typed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Comma CSV of ``a, b, LABEL`` under the declared schema, bound by position, cached
    (memory, spilling to disk) for reuse; call ``unpersist()`` when done."""
    return read_csv_typed(spark, csv_path, LABELLED_POINTS)


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, features``: [a, b, c] of every complete 3-D point."""
    complete = features.complete_rows(points_3d(spark, data_dir), XYZ)
    return features.assemble(complete, XYZ).select("point_id", features.as_array("features").alias("features"))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """``LABEL, label_num, rows``: labels numbered by descending frequency."""
    return features.label_index(points_2d(spark, data_dir))


def point_label_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, LABEL, predicted``: the label that each complete 2-D point should have, by where it lies."""
    return classification.predict_labels(points_2d(spark, data_dir).select("point_id", *XY, "LABEL"), XY).select("point_id", "LABEL", "predicted")


def minmax_scaled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, a_scaled, b_scaled, c_scaled`` over the complete 3-D points."""
    _, scaled = features.fit_scaling(features.complete_rows(points_3d(spark, data_dir), XYZ), XYZ)
    arr = features.as_array("scaled")
    return scaled.select("point_id", *[arr[i].alias(f"{c}_scaled") for i, c in enumerate(XYZ)])


def kmeans_centers_2d(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, a, b``: k-means centres of the complete 2-D points, in scaled space."""
    return clustering.centers(clustering.fit_kmeans(points_2d(spark, data_dir), XY, k), XY)


def kmeans_centers_3d(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, a, b, c``: k-means centres of the complete 3-D points, in scaled space."""
    return clustering.centers(clustering.fit_kmeans(points_3d(spark, data_dir), XYZ, k), XYZ)


def kmeans_centers_original_scale(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, a, b``: the 2-D centres mapped back to input units (the means of their points)."""
    fitted = clustering.fit_kmeans(points_2d(spark, data_dir), XY, k)
    return clustering.centers(fitted, XY, original_scale=True)


def kmeans_3d_centers_original_scale(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, a, b, c``: the 3-D centres mapped back to input units (the means of their points)."""
    fitted = clustering.fit_kmeans(points_3d(spark, data_dir), XYZ, k)
    return clustering.centers(fitted, XYZ, original_scale=True)


def kmeans_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``point_id, cluster`` for every complete 2-D point."""
    return clustering.fit_kmeans(points_2d(spark, data_dir), XY, k).assignments().select("point_id", "cluster")


def kmeans_cluster_sizes(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, rows``: how many complete 2-D points each centre is nearest to."""
    return clustering.cluster_sizes(clustering.fit_kmeans(points_2d(spark, data_dir), XY, k))


def labelled_clustering(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> clustering.Clustering:
    """k-means on (a, b, label_num), the label being a feature of its own."""
    complete = features.complete_rows(points_2d(spark, data_dir), ["a", "b", "LABEL"])
    indexed = features.index_labels(complete, "LABEL", "label_num")
    return clustering.fit_kmeans(indexed, ["a", "b", "label_num"], k)


def kmeans_fatal_counts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``cluster, fatal_rows`` of the label-aware clustering; clusters without a Fatal row are absent."""
    counts = clustering.label_counts(labelled_clustering(spark, data_dir, k), "LABEL", FATAL)
    return counts.withColumnRenamed("rows", "fatal_rows")


def kmeans_top_fatal_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n: int = 2) -> DataFrame:
    """``rank, a, b, fatal_rows``: the ``n`` label-aware clusters with most Fatal rows and their scaled centres."""
    return clustering.top_label_clusters(labelled_clustering(spark, data_dir, k), "LABEL", FATAL, n)


def silhouette_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of the scaled 2-D points when the text label is taken as the cluster."""
    complete = features.complete_rows(points_2d(spark, data_dir), ["a", "b", "LABEL"])
    indexed = features.index_labels(complete, "LABEL", "label_num")
    _, scaled = features.fit_scaling(indexed, XY, clustering.SCALED)
    score = clustering.silhouette(scaled, prediction="label_num")
    schema = T.StructType([T.StructField("silhouette", T.DoubleType())])
    return spark.createDataFrame([(score,)], schema)


def silhouette_score_kmeans(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """``k, silhouette`` of the k-means clustering of the scaled 2-D points (squared distances)."""
    fitted = clustering.fit_kmeans(points_2d(spark, data_dir), XY, k)
    score = clustering.silhouette(fitted.model.transform(fitted.scaled))
    schema = T.StructType([T.StructField("k", T.IntegerType(), False), T.StructField("silhouette", T.DoubleType())])
    return spark.createDataFrame([(k, score)], schema)


def silhouette_sweep(spark: SparkSession, data_dir: str, low: int = 2, high: int = 13) -> DataFrame:
    """``k, silhouette`` for every k from ``low`` to ``high``; no k is chosen."""
    return clustering.silhouette_sweep(points_2d(spark, data_dir), XY, low, high)


def silhouette_best_k(spark: SparkSession, data_dir: str, low: int = 2, high: int = 13) -> DataFrame:
    """The k of the highest silhouette in the sweep, a tie going to the smaller k."""
    sweep = silhouette_sweep(spark, data_dir, low, high)
    return sweep.orderBy(F.desc("silhouette"), F.asc("k")).limit(1)


# DuckDB statements stating what the jobs above return, where SQL can.
ASSEMBLED_FEATURES_SQL = """
SELECT point_id, [a, b, c] AS features FROM points_3d
WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL
"""

LABEL_INDEX_SQL = """
SELECT LABEL, CAST(row_number() OVER (ORDER BY COUNT(*) DESC, LABEL) - 1 AS DOUBLE) AS label_num,
       COUNT(*) AS rows
FROM points_2d WHERE LABEL IS NOT NULL GROUP BY LABEL
"""


def _scaled_sql(v: str) -> str:
    return f"CASE WHEN max_{v} = min_{v} THEN 0.5 ELSE ({v} - min_{v}) / (max_{v} - min_{v}) END"


MINMAX_SCALED_POINTS_SQL = f"""
WITH p AS (SELECT * FROM points_3d WHERE a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL),
     m AS (SELECT min(a) AS min_a, max(a) AS max_a, min(b) AS min_b, max(b) AS max_b,
                  min(c) AS min_c, max(c) AS max_c FROM p)
SELECT point_id, {_scaled_sql('a')} AS a_scaled, {_scaled_sql('b')} AS b_scaled, {_scaled_sql('c')} AS c_scaled
FROM p, m
"""

POINTS_CSV_SQL = "SELECT a, b, LABEL FROM points_2d"

# Silhouette with squared distances: the mean squared distance from x to the
# points of cluster C is |x|^2 + mean(|y|^2) - 2 x . mean(y) over y in C; for
# x's own cluster it is scaled by n / (n - 1); singleton clusters score 0.
SILHOUETTE_BY_LABEL_SQL = f"""
WITH p AS (SELECT * FROM points_2d WHERE a IS NOT NULL AND b IS NOT NULL AND LABEL IS NOT NULL),
     m AS (SELECT min(a) AS min_a, max(a) AS max_a, min(b) AS min_b, max(b) AS max_b FROM p),
     s AS (SELECT row_number() OVER () AS pid, LABEL AS c, {_scaled_sql('a')} AS x, {_scaled_sql('b')} AS y
           FROM p, m),
     g AS (SELECT c, COUNT(*) AS n, avg(x) AS mx, avg(y) AS my, avg(x * x + y * y) AS mq FROM s GROUP BY c),
     d AS (SELECT s.pid, s.c = g.c AS own, g.n, x * x + y * y + g.mq - 2 * (x * g.mx + y * g.my) AS dist
           FROM s, g),
     pt AS (SELECT pid, max(CASE WHEN own THEN n END) AS n_own,
                   max(CASE WHEN own THEN dist * n / (n - 1) END) AS a,
                   min(CASE WHEN NOT own THEN dist END) AS b
            FROM d GROUP BY pid)
SELECT avg(CASE WHEN n_own = 1 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette FROM pt
"""
