"""One-feature linear regression: least squares and elastic net, fitted by aggregates.

With a single feature both fits have closed forms over a handful of moments
(means, population deviations, correlation), so a fit is one aggregation pass
with partial aggregates per task and no iteration. The results are those of
``pyspark.ml.regression.LinearRegression`` with standardisation (the default);
``fit_mllib`` gives that estimator for pipelines that need a model object.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Line:
    """A fitted line whose coefficients are columns: literals, or one scalar
    subquery over the fit, which Spark evaluates once per query that uses it."""

    slope: Column
    intercept: Column

    def predict(self, x: str | Column) -> Column:
        """intercept + slope * x; null where x is null."""
        xc = F.col(x) if isinstance(x, str) else x
        return self.intercept + self.slope * xc


def line_of(fitted: DataFrame) -> Line:
    """The line of a one-row ``slope, intercept`` fit, kept lazy as a scalar subquery."""
    coefficients = fitted.select(F.struct("slope", "intercept")).scalar()
    return Line(coefficients.getField("slope"), coefficients.getField("intercept"))


def least_squares(df: DataFrame, x: str = "X", y: str = "label") -> DataFrame:
    """One row ``slope, intercept, rows`` over the rows where x and y are both set."""
    return df.agg(
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_count(F.col(y), F.col(x)).cast("long").alias("rows"),
    )


def elastic_net(
    df: DataFrame, x: str = "X", y: str = "label", reg_param: float = 0.3, elastic_net_param: float = 0.8
) -> DataFrame:
    """One row ``slope, intercept, rows`` of the elastic-net line over complete rows.

    With population deviations sx, sy, correlation r, L = reg_param / sy and
    a = elastic_net_param: slope = sign(r) * max(|r| - L*a, 0) / (1 + L*(1 - a)) * sy / sx
    and intercept = mean(y) - slope * mean(x).
    """
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    m = complete.agg(
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.stddev_pop(x).alias("sx"),
        F.stddev_pop(y).alias("sy"),
        F.covar_pop(x, y).alias("cxy"),
        F.count(F.lit(1)).alias("rows"),
    )
    slope = _elastic_net_slope(reg_param, elastic_net_param)
    return m.select(
        slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"), F.col("rows").cast("long")
    )


def _elastic_net_slope(reg_param: float, elastic_net_param: float) -> Column:
    """The slope from the moments ``sx, sy, cxy``; a constant label or feature leaves nothing to fit and gives 0."""
    varying = (F.col("sx") > 0) & (F.col("sy") > 0)
    r = F.col("cxy") / (F.col("sx") * F.col("sy"))
    lam = F.lit(reg_param) / F.col("sy")
    a = F.lit(elastic_net_param)
    shrunk = F.greatest(F.abs(r) - lam * a, F.lit(0.0)) / (F.lit(1.0) + lam * (F.lit(1.0) - a))
    return F.when(varying, F.signum(r) * shrunk * F.col("sy") / F.col("sx")).when(F.col("sx").isNotNull(), F.lit(0.0))


def cross_validation(
    df: DataFrame, settings: Sequence[tuple[float, float]], folds: int = 5, key: str = "point_id", x: str = "X", y: str = "label"
) -> DataFrame:
    """``reg_param, elastic_net_param, rmse, best``: the mean error of each setting's line on rows it was not fitted on.

    ``settings`` are pairs of reg_param and elastic_net_param; ``best`` marks the one with the
    smallest error, a tie going to the first. A row's fold is its key modulo ``folds``. Folds
    without complete rows, or with no others to learn from, do not count.

    The rows are read once. Each fold is reduced to its row count, means and squared deviations;
    those of the other folds together give a fold's line, and its own give the line's error.
    """
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull() & F.col(key).isNotNull())
    own = complete.groupBy(F.pmod(F.col(key), F.lit(folds)).alias("fold")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("x"),
        F.avg(y).alias("y"),
        *((pair(F.col(y), F.col(x))).alias(name) for name, pair in (("xx", F.regr_sxx), ("yy", F.regr_syy), ("xy", F.regr_sxy))),
    )
    moments = F.struct("n", "x", "y", "xx", "yy", "xy")
    # each fold's moments go to the fits of all others and to its own test
    dealt = own.select("fold", moments.alias("m"), F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("tested"))
    trains = F.col("fold") != F.col("tested")

    def over_training(value: Column) -> Column:
        return F.sum(F.when(trains, value))

    m, n = F.col("m"), over_training(F.col("m.n"))
    mean_x, mean_y = over_training(m["n"] * m["x"]) / n, over_training(m["n"] * m["y"]) / n
    fits = dealt.groupBy("tested").agg(
        F.max(F.when(~trains, m)).alias("test"),
        mean_x.alias("mx"),
        mean_y.alias("my"),
        F.sqrt(F.greatest(over_training(m["xx"] + m["n"] * m["x"] * m["x"]) / n - mean_x * mean_x, F.lit(0.0))).alias("sx"),
        F.sqrt(F.greatest(over_training(m["yy"] + m["n"] * m["y"] * m["y"]) / n - mean_y * mean_y, F.lit(0.0))).alias("sy"),
        (over_training(m["xy"] + m["n"] * m["x"] * m["y"]) / n - mean_x * mean_y).alias("cxy"),
    )

    def error(reg_param: float, elastic_net_param: float) -> Column:
        slope, test = _elastic_net_slope(reg_param, elastic_net_param), F.col("test")
        shift = test["y"] - F.col("my") - slope * (test["x"] - F.col("mx"))
        squares = (test["yy"] - 2 * slope * test["xy"] + slope * slope * test["xx"]) / test["n"] + shift * shift
        return F.sqrt(F.greatest(squares, F.lit(0.0)))

    errors = fits.agg(*(F.avg(error(*setting)).alias(f"e{at}") for at, setting in enumerate(settings)))
    rows = []
    for at, (reg_param, elastic_net_param) in enumerate(settings):
        rmse, best = F.col(f"e{at}"), F.lit(True)
        for other in range(len(settings)):
            if other != at:
                best = best & (rmse < F.col(f"e{other}") if other < at else rmse <= F.col(f"e{other}"))
        rows.append(F.struct(F.lit(reg_param).alias("reg_param"), F.lit(elastic_net_param).alias("elastic_net_param"), rmse.alias("rmse"), F.coalesce(best, F.lit(at == 0)).alias("best")))
    return errors.select(F.inline(F.array(*rows)))


def fit_line(
    df: DataFrame, x: str = "X", y: str = "label", reg_param: float = 0.0, elastic_net_param: float = 0.0
) -> Line:
    """Least squares (``reg_param == 0``) or elastic net over the complete rows, as a lazy line.

    No job runs here: the one-pass aggregate becomes a scalar subquery of the
    query that scores rows, so fit and scoring are planned and run together.
    """
    fitted = least_squares(df, x, y) if reg_param == 0.0 else elastic_net(df, x, y, reg_param, elastic_net_param)
    return line_of(fitted)


def fit_mllib(
    df: DataFrame,
    x: str = "X",
    y: str = "label",
    reg_param: float = 0.0,
    elastic_net_param: float = 0.0,
    max_iter: int = 100,
) -> PipelineModel:
    """Assembler plus ``LinearRegression`` as one fitted pipeline, over complete rows."""
    complete = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=[x], outputCol="features"),
            LinearRegression(
                featuresCol="features",
                labelCol=y,
                regParam=reg_param,
                elasticNetParam=elastic_net_param,
                maxIter=max_iter,
                solver="normal",
            ),
        ]
    )
    return pipeline.fit(complete)


def mllib_coefficients(model: PipelineModel) -> tuple[float, float, int]:
    """Slope, intercept and row count of a fitted ``fit_mllib`` pipeline."""
    lr = model.stages[-1]
    return float(lr.coefficients[0]), float(lr.intercept), int(lr.summary.numInstances)


def test_metrics(scored: DataFrame, y: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row ``rmse, r2, rows`` over the rows with a label and a prediction;
    ``r2`` is null when the labels do not vary."""
    complete = scored.where(F.col(y).isNotNull() & F.col(prediction).isNotNull())
    err = F.col(y) - F.col(prediction)
    m = complete.agg(
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("var_y"),
        F.count(F.lit(1)).alias("rows"),
    )
    return m.select(
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"),
        F.col("rows").cast("long"),
    )
