"""k-means on min-max scaled features, cluster numbering, and silhouette scores.

Clusters are renumbered 0..k-1 in ascending order of their centres (first
coordinate, then the next), so results do not depend on MLlib's internal ids.
Only model-sized values (k centres, per-cluster counts) reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .features import complete_rows, fit_scaling, scaler_bounds
from .relational import group_count_where, with_rank

SCALED = "scaled"
RESTARTS = 8


@dataclass
class Clustering:
    """A fitted k-means model over scaled features, with centres in ascending order."""

    model: KMeansModel
    scaled: DataFrame
    feature_cols: list[str]
    centers: list[list[float]]  # scaled, renumbered: centers[i] belongs to cluster i
    new_id: list[int]  # new_id[mllib id] = cluster number
    mins: list[float]
    maxs: list[float]

    @property
    def k(self) -> int:
        return len(self.centers)

    def cluster_of(self, prediction: str | Column = "prediction") -> Column:
        """The renumbered cluster of an MLlib prediction column."""
        p = F.col(prediction) if isinstance(prediction, str) else prediction
        ids = F.array(*[F.lit(i) for i in self.new_id])
        return F.element_at(ids, p + 1).cast("int")

    def center_coordinate(self, cluster: str | Column, i: int, original_scale: bool = False) -> Column:
        """Coordinate ``i`` of the centre of ``cluster``, optionally in input units."""
        c = F.col(cluster) if isinstance(cluster, str) else cluster
        values = [row[i] for row in self.centers]
        if original_scale:
            values = [v * (self.maxs[i] - self.mins[i]) + self.mins[i] for v in values]
        return F.element_at(F.array(*[F.lit(float(v)) for v in values]), c + 1)

    def assignments(self) -> DataFrame:
        """Every row of the scaled table with its ``cluster``."""
        return self.model.transform(self.scaled).withColumn("cluster", self.cluster_of("prediction"))


def fit_kmeans(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int = 5,
    seed: int = 1,
    scaled: DataFrame | None = None,
    scaling=None,
    restarts: int = RESTARTS,
) -> Clustering:
    """Scale ``feature_cols`` of the complete rows to [0, 1] and fit k-means.

    One start can settle in a poor clustering, and which one does depends on how
    the rows are partitioned. So ``restarts`` fits with consecutive seeds run over
    the cached rows, and the one with the least total squared distance is used.

    Pass ``scaled`` and ``scaling`` (from ``scale_once``) to reuse one scaling
    across several fits.
    """
    own = scaled is None
    if own:
        scaling, scaled = scale_once(df, feature_cols)
    model = _best_model([(k, s) for s in range(seed, seed + restarts)], scaled)[k]
    if own:
        scaled.unpersist()
    raw = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(raw)), key=lambda i: raw[i])
    new_id = [0] * len(raw)
    for new, old in enumerate(order):
        new_id[old] = new
    mins, maxs = scaler_bounds(scaling)
    return Clustering(model, scaled, list(feature_cols), [raw[i] for i in order], new_id, mins, maxs)


def _best_model(fits: Sequence[tuple[int, int]], scaled: DataFrame, workers: int = 16) -> dict[int, KMeansModel]:
    """Run all fits, given as k and seed, and return the model with the least cost for each k."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        models = list(pool.map(lambda fit: KMeans(featuresCol=SCALED, k=fit[0], seed=fit[1]).fit(scaled), fits))
    best: dict[int, KMeansModel] = {}
    for (k, _), model in zip(fits, models):
        if k not in best or model.summary.trainingCost < best[k].summary.trainingCost:
            best[k] = model
    return best


def doubtful_fits(costs: dict[int, float], slack: float = 0.1) -> list[int]:
    """The k whose cost lies above the line between its neighbours' by more than ``slack``.

    The least costs fall ever more slowly with k, so such a fit probably settled in a
    poor clustering. The ends of the range are held against their one neighbour.
    """
    doubtful = []
    for k, cost in costs.items():
        below, above = costs.get(k - 1), costs.get(k + 1)
        expected = (below + above) / 2 if below is not None and above is not None else below
        if expected is not None and cost > (1 + slack) * expected:
            doubtful.append(k)
    return doubtful


def scale_once(df: DataFrame, feature_cols: Sequence[str]):
    """Scale the complete rows once and keep them (memory, spilling to disk) for many fits."""
    scaling, scaled = fit_scaling(complete_rows(df, feature_cols), feature_cols, SCALED)
    return scaling, scaled.persist(StorageLevel.MEMORY_AND_DISK)


def centers(clustering: Clustering, names: Sequence[str], original_scale: bool = False) -> DataFrame:
    """``cluster`` and one column per coordinate, scaled or in input units (k rows)."""
    rows = []
    for cid, c in enumerate(clustering.centers):
        coords = list(c)
        if original_scale:
            coords = [v * (hi - lo) + lo for v, lo, hi in zip(coords, clustering.mins, clustering.maxs)]
        rows.append((cid, *[float(v) for v in coords[: len(names)]]))
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType(), False)] + [T.StructField(n, T.DoubleType()) for n in names]
    )
    return clustering.scaled.sparkSession.createDataFrame(rows, schema)


def cluster_sizes(clustering: Clustering) -> DataFrame:
    """``cluster, rows``: number of rows nearest to each centre."""
    return clustering.assignments().groupBy("cluster").agg(F.count(F.lit(1)).alias("rows"))


def label_counts(clustering: Clustering, label_col: str, label: str) -> DataFrame:
    """``cluster, fatal_rows``-style counts of rows whose label equals ``label``; absent if none."""
    return group_count_where(clustering.assignments(), F.col(label_col) == F.lit(label), "cluster", "rows")


def top_label_clusters(clustering: Clustering, label_col: str, label: str, n: int = 2) -> DataFrame:
    """``rank, a, b, fatal_rows``: the ``n`` clusters with most rows labelled ``label``,
    ties to the lower cluster number, with the first two coordinates of their scaled centres."""
    counts = label_counts(clustering, label_col, label).withColumnRenamed("rows", "fatal_rows")
    best = counts.orderBy(F.desc("fatal_rows"), F.asc("cluster")).limit(n)
    ranked = with_rank(best, [F.desc("fatal_rows"), F.asc("cluster")], "rank")
    return ranked.select(
        "rank",
        clustering.center_coordinate("cluster", 0).alias("a"),
        clustering.center_coordinate("cluster", 1).alias("b"),
        "fatal_rows",
    )


def silhouette(df: DataFrame, features: str = SCALED, prediction: str = "prediction") -> float:
    """Mean silhouette with squared Euclidean distance (``ClusteringEvaluator``).

    The evaluator makes one pass for per-cluster sums (k small vectors) and a
    second pass scoring every row against them; nothing per row leaves the tasks.
    """
    evaluator = ClusteringEvaluator(
        featuresCol=features, predictionCol=prediction, metricName="silhouette", distanceMeasure="squaredEuclidean"
    )
    return float(evaluator.evaluate(df))


def silhouette_sweep(
    df: DataFrame,
    feature_cols: Sequence[str],
    low: int = 2,
    high: int = 13,
    seed: int = 1,
    parallelism: int | None = None,
) -> DataFrame:
    """``k, silhouette`` for every k from ``low`` to ``high``; scaling is fitted once and cached.

    Each k is fitted once at first. Where the costs of neighbouring k show that a fit settled
    in a poor clustering, ``RESTARTS`` are made up for that k, as ``fit_kmeans`` always does.
    Up to ``parallelism`` fits (default: one per k, at most 16) run as concurrent Spark
    jobs, like the ``parallelism`` of MLlib's tuning tools, which keeps the cluster busy
    while each fit iterates. The scores do not depend on how many run at once.
    """
    if not 2 <= low <= high:
        raise ValueError("need 2 <= low <= high")
    _, scaled = scale_once(df, feature_cols)
    try:
        workers = max(1, parallelism or min(high - low + 1, 16))
        models = _best_model([(k, seed) for k in range(low, high + 1)], scaled, workers)
        restarted: set[int] = set()
        while again := set(doubtful_fits({k: model.summary.trainingCost for k, model in models.items()})) - restarted:
            restarted |= again
            for k, model in _best_model([(k, s) for k in sorted(again) for s in range(seed + 1, seed + RESTARTS)], scaled, workers).items():
                models[k] = min(models[k], model, key=lambda m: m.summary.trainingCost)
        with ThreadPoolExecutor(max_workers=workers) as pool:
            scores = list(pool.map(lambda k: (k, silhouette(models[k].transform(scaled))), sorted(models)))
    finally:
        scaled.unpersist()
    schema = T.StructType([T.StructField("k", T.IntegerType(), False), T.StructField("silhouette", T.DoubleType())])
    return df.sparkSession.createDataFrame(scores, schema)
