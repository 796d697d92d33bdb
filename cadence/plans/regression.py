"""Linear regression jobs over ``regression_points`` (point_id, X, label) and ``score_points`` (X).

The train/test split is by key: a row is in the train part when the md5
bucket of its point_id falls below 70% (``operators.features.with_split``),
so every job sees the same split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features, regression
from ..sources.csv import read_csv_inferred, write_csv
from ..sources.tables import read_table

POINTS, SCORES = "regression_points", "score_points"
# Share of points in the train part, and the seed mixed into the split's hash.
TRAIN_FRACTION, SPLIT_SEED = 0.7, 42
# Regularisation of the elastic-net fit: regParam and elasticNetParam.
REG_PARAM, ELASTIC_NET_PARAM = 0.3, 0.8


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression points table."""
    return read_table(spark, data_dir, POINTS)


def split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regression point with its ``part``, 'train' or 'test'."""
    return features.with_split(points(spark, data_dir), "point_id", TRAIN_FRACTION, SPLIT_SEED)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The complete (X and label set) rows of the train part."""
    split = split_points(spark, data_dir)
    return features.complete_rows(split.where(F.col("part") == features.TRAIN), ["X", "label"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, part`` with part 'train' (about 70%) or 'test'."""
    return split_points(spark, data_dir).select("point_id", "part")


def linreg_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line over all complete points."""
    return regression.least_squares(points(spark, data_dir))


def linreg_fit_elastic_net(
    spark: SparkSession, data_dir: str, reg_param: float = REG_PARAM, elastic_net_param: float = ELASTIC_NET_PARAM
) -> DataFrame:
    """Elastic-net line (default regParam 0.3, elasticNetParam 0.8) over all complete points."""
    return regression.elastic_net(points(spark, data_dir), reg_param=reg_param, elastic_net_param=elastic_net_param)


def linreg_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """The plain and the elastic-net line compared by cross-validation, the better one marked."""
    settings = [(0.0, 0.0), (REG_PARAM, ELASTIC_NET_PARAM)]
    return regression.cross_validation(points(spark, data_dir), settings, folds)


def linreg_training_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train rows with their fitted values, from the fitted model's training summary."""
    model = regression.fit_mllib(train_rows(spark, data_dir))
    fitted = model.stages[-1].summary.predictions
    return fitted.select("point_id", "X", "label", "prediction")


def linreg_predict_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its part and the train-part line's prediction (null for a null X)."""
    line = regression.fit_line(train_rows(spark, data_dir))
    split = split_points(spark, data_dir)
    return split.select("point_id", "X", "label", "part", line.predict("X").alias("prediction"))


def linreg_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``rmse, r2, rows`` of the train-part line measured on the complete test rows."""
    line = regression.fit_line(train_rows(spark, data_dir))
    test = split_points(spark, data_dir).where(F.col("part") == features.TEST)
    return regression.test_metrics(test.withColumn("prediction", line.predict("X")))


def linreg_elastic_net_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score points with the elastic-net line over all complete points."""
    line = regression.fit_line(points(spark, data_dir), reg_param=REG_PARAM, elastic_net_param=ELASTIC_NET_PARAM)
    scores = read_table(spark, data_dir, SCORES)
    return scores.select("X", line.predict("X").alias("prediction"))


def linreg_score_file(spark: SparkSession, data_dir: str, x_csv: str, output: str) -> DataFrame:
    """Batch scoring: fit on the train part, score the x values of a CSV file (header X,
    types inferred), write ``X,prediction`` as CSV to ``output`` (which must not exist),
    and return the written rows with the model's slope and intercept."""
    line = regression.fit_line(train_rows(spark, data_dir))
    xs = read_csv_inferred(spark, x_csv).select(F.col("X").cast("double").alias("X"))
    write_csv(xs.select("X", line.predict("X").alias("prediction")), output, mode="errorifexists")
    written = spark.read.schema("X double, prediction double").option("header", True).csv(output)
    return written.select("X", "prediction", line.slope.alias("slope"), line.intercept.alias("intercept"))


# DuckDB statements stating what the jobs above return.
SPLIT_SQL = f"""
SELECT *, CASE WHEN CAST(('0x' || substr(md5('{SPLIT_SEED}:' || CAST(point_id AS VARCHAR)), 1, 8)) AS BIGINT)
                    < {int(TRAIN_FRACTION * 2**32)} THEN 'train' ELSE 'test' END AS part
FROM regression_points
"""

TRAIN_TEST_SPLIT_SQL = f"SELECT point_id, part FROM ({SPLIT_SQL})"

_TRAIN_LINE_SQL = f"""
SELECT regr_slope(label, X) AS slope, regr_intercept(label, X) AS intercept
FROM ({SPLIT_SQL}) WHERE part = 'train'
"""

LINREG_FIT_SQL = """
SELECT regr_slope(label, X) AS slope, regr_intercept(label, X) AS intercept,
       CAST(regr_count(label, X) AS BIGINT) AS rows
FROM regression_points
"""

_ELASTIC_NET_LINE_SQL = f"""
SELECT sign(r) * greatest(abs(r) - {REG_PARAM} / sy * {ELASTIC_NET_PARAM}, 0)
         / (1 + {REG_PARAM} / sy * (1 - {ELASTIC_NET_PARAM})) * sy / sx AS slope,
       mx, my, n
FROM (SELECT avg(X) AS mx, avg(label) AS my, stddev_pop(X) AS sx, stddev_pop(label) AS sy,
             corr(X, label) AS r, COUNT(*) AS n
      FROM regression_points WHERE X IS NOT NULL AND label IS NOT NULL)
"""

LINREG_FIT_ELASTIC_NET_SQL = f"""
SELECT slope, my - slope * mx AS intercept, n AS rows FROM ({_ELASTIC_NET_LINE_SQL})
"""

LINREG_ELASTIC_NET_SCORE_SQL = f"""
SELECT s.X, (m.my - m.slope * m.mx) + m.slope * s.X AS prediction
FROM score_points s, ({_ELASTIC_NET_LINE_SQL}) m
"""

LINREG_TRAINING_PREDICTIONS_SQL = f"""
SELECT p.point_id, p.X, p.label, m.intercept + m.slope * p.X AS prediction
FROM ({SPLIT_SQL}) p, ({_TRAIN_LINE_SQL}) m
WHERE p.part = 'train' AND p.X IS NOT NULL AND p.label IS NOT NULL
"""

LINREG_PREDICT_ALL_SQL = f"""
SELECT p.point_id, p.X, p.label, p.part, m.intercept + m.slope * p.X AS prediction
FROM ({SPLIT_SQL}) p, ({_TRAIN_LINE_SQL}) m
"""

LINREG_SCORE_FILE_SQL = f"""
SELECT s.X, m.intercept + m.slope * s.X AS prediction, m.slope, m.intercept
FROM score_points s, ({_TRAIN_LINE_SQL}) m
"""

LINREG_TEST_METRICS_SQL = f"""
SELECT sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       1 - avg((label - prediction) * (label - prediction)) / var_pop(label) AS r2,
       COUNT(*) AS rows
FROM (SELECT p.label, m.intercept + m.slope * p.X AS prediction
      FROM ({SPLIT_SQL}) p, ({_TRAIN_LINE_SQL}) m
      WHERE p.part = 'test' AND p.X IS NOT NULL AND p.label IS NOT NULL)
"""

# Every fold fitted and tested on its own rows.
LINREG_CROSS_VALIDATION_SQL = f"""
WITH p AS (SELECT ((point_id % 5) + 5) % 5 AS fold, X, label FROM regression_points WHERE X IS NOT NULL AND label IS NOT NULL),
     s AS (SELECT * FROM (VALUES (0.0::DOUBLE, 0.0::DOUBLE), ({REG_PARAM}, {ELASTIC_NET_PARAM})) v(reg_param, elastic_net_param)),
     m AS (SELECT f.fold, avg(X) AS mx, avg(label) AS my, stddev_pop(X) AS sx, stddev_pop(label) AS sy, corr(X, label) AS r
           FROM p JOIN (SELECT DISTINCT fold FROM p) f ON p.fold <> f.fold GROUP BY 1),
     b AS (SELECT s.*, m.*, sign(r) * greatest(abs(r) - reg_param / sy * elastic_net_param, 0)
                  / (1 + reg_param / sy * (1 - elastic_net_param)) * sy / sx AS slope FROM m, s),
     e AS (SELECT reg_param, elastic_net_param, fold, sqrt(avg((label - my - slope * (X - mx)) ** 2)) AS error
           FROM b JOIN p USING (fold) GROUP BY 1, 2, 3)
SELECT reg_param, elastic_net_param, avg(error) AS rmse,
       row_number() OVER (ORDER BY avg(error), reg_param) = 1 AS best
FROM e GROUP BY 1, 2
"""
