import math

import pytest
from pyspark.sql import functions as F

from cadence.operators import features, regression
from cadence.plans import regression as plans
from cadence.sources.csv import write_csv
from cadence.sources.tables import read_table
from oracle import assert_same_rows, duck

CASES = [
    (plans.train_test_split, plans.TRAIN_TEST_SPLIT_SQL, False),
    (plans.linreg_fit, plans.LINREG_FIT_SQL, True),
    (plans.linreg_fit_elastic_net, plans.LINREG_FIT_ELASTIC_NET_SQL, True),
    (plans.linreg_training_predictions, plans.LINREG_TRAINING_PREDICTIONS_SQL, False),
    (plans.linreg_predict_all, plans.LINREG_PREDICT_ALL_SQL, False),
    (plans.linreg_test_metrics, plans.LINREG_TEST_METRICS_SQL, True),
    (plans.linreg_elastic_net_score, plans.LINREG_ELASTIC_NET_SCORE_SQL, False),
    (plans.linreg_cross_validation, plans.LINREG_CROSS_VALIDATION_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered, rel=1e-8)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_score_file_writes_and_reads_back(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    x_csv, out = str(tmp_path / "x"), str(tmp_path / "scores")
    write_csv(read_table(spark, path, plans.SCORES).select("X"), x_csv, null_value='""')
    got = plans.linreg_score_file(spark, path, x_csv, out)
    assert_same_rows(got, duck(path), plans.LINREG_SCORE_FILE_SQL, rel=1e-8)
    with pytest.raises(Exception):
        plans.linreg_score_file(spark, path, x_csv, out)


def test_split_share_and_determinism(spark, sf_dir):
    split = plans.split_points(spark, sf_dir)
    n = split.count()
    share = split.where(F.col("part") == "train").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    again = features.with_split(read_table(spark, sf_dir, plans.POINTS).repartition(7), "point_id", 0.7, 42)
    assert sorted(map(tuple, split.select("point_id", "part").collect())) == sorted(
        map(tuple, again.select("point_id", "part").collect())
    )


# The seven training points of the worked example and its two fits.
TRAINING = [(0.3, 0.5), (1.0, 0.8), (1.2, 1.1), (1.5, 1.4), (2.0, 2.2), (3.0, 3.7), (4.0, 4.3)]


def test_worked_example_fits(spark):
    df = spark.createDataFrame(TRAINING, "X double, label double")
    ols = regression.least_squares(df).collect()[0]
    assert ols.slope == pytest.approx(1.148680699674, abs=1e-9)
    assert ols.intercept == pytest.approx(-0.133264156537, abs=1e-9)
    en = regression.elastic_net(df, reg_param=0.3, elastic_net_param=0.8).collect()[0]
    assert en.slope == pytest.approx(0.904438379619, abs=1e-9)
    assert en.intercept == pytest.approx(0.320328723565, abs=1e-9)
    line = regression.fit_line(df, reg_param=0.3, elastic_net_param=0.8)
    preds = df.sparkSession.createDataFrame([(-0.5,), (3.14,), (7.5,), (None,)], "X double")
    got = [r[0] for r in preds.select(line.predict("X")).collect()]
    assert got[:3] == pytest.approx([-0.131890466, 3.160265236, 7.103616571], abs=1e-8) and got[3] is None


@pytest.mark.parametrize("reg,alpha", [(0.0, 0.0), (0.3, 0.8)])
def test_closed_form_equals_mllib(spark, reg, alpha):
    df = spark.createDataFrame(TRAINING + [(None, 1.0), (2.5, None)], "X double, label double")
    if reg == 0.0:
        fitted = regression.least_squares(df)
    else:
        fitted = regression.elastic_net(df, reg_param=reg, elastic_net_param=alpha)
    closed = fitted.collect()[0]
    model = regression.fit_mllib(df, reg_param=reg, elastic_net_param=alpha)
    slope, intercept, rows = regression.mllib_coefficients(model)
    assert closed.rows == rows == 7
    assert closed.slope == pytest.approx(slope, rel=1e-6)
    assert closed.intercept == pytest.approx(intercept, rel=1e-6, abs=1e-9)


def test_random_split_is_disjoint_and_complete(spark, sf_dir):
    pts = read_table(spark, sf_dir, plans.POINTS).cache()
    train, test = features.random_split(pts, [0.7, 0.3], seed=1)
    a = {r.point_id for r in train.select("point_id").collect()}
    b = {r.point_id for r in test.select("point_id").collect()}
    assert not a & b and len(a | b) == pts.count()
    pts.unpersist()


def test_constant_label_gives_flat_lines_like_mllib(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "X double, label double")
    en = regression.elastic_net(df).collect()[0]
    slope, intercept, _ = regression.mllib_coefficients(regression.fit_mllib(df, reg_param=0.3, elastic_net_param=0.8))
    assert (en.slope, en.intercept) == (slope, intercept) == (0.0, 2.0)
    metrics = regression.test_metrics(df.withColumn("prediction", df.X)).collect()[0]
    assert metrics.r2 is None and metrics.rows == 3


def test_fits_over_no_complete_rows_are_null(spark):
    df = spark.createDataFrame([(None, 1.0), (2.0, None)], "X double, label double")
    for fitted in (regression.least_squares(df), regression.elastic_net(df)):
        row = fitted.collect()[0]
        assert (row.slope, row.intercept, row.rows) == (None, None, 0)
