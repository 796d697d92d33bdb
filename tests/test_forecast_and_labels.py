"""Revenue forecasts and learned labels."""

import datetime as dt

import numpy as np
import pytest

from cadence.operators.classification import predict_labels
from cadence.operators.forecast import revenue_forecast
from cadence.plans import clustering, retail
from oracle import assert_same_rows, duck

LINES = "PRODUCTLINE string, ORDERDATE string, QUANTITYORDERED int, PRICEEACH double"


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_forecast_matches_duckdb(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(retail.revenue_forecast_by_product_line(spark, path), duck(path), retail.REVENUE_FORECAST_SQL, rel=1e-7)


def test_forecast_is_the_least_squares_fit(spark):
    rng = np.random.default_rng(5)
    revenue = {line: rng.integers(0, 50, 29) for line in ("a", None)}
    rows = [(line, f"{(t + 10) % 12 + 1}/3/{2003 + (t + 10) // 12} 0:00", int(n), 2.0) for line, of_line in revenue.items() for t, n in enumerate(of_line) if n > 9]
    rows += [("a", "11/9/2003 0:00", 1, None), ("a", "3/30/2006 0:00", None, 1.0), ("a", None, 5, 5.0)]
    found = {(r.PRODUCTLINE, r.month): r.forecast for r in revenue_forecast(spark.createDataFrame(rows, LINES)).collect()}
    t = np.arange(29 + 12)
    design = np.column_stack([t, (t[:, None] + 10) % 12 == np.arange(12)]).astype(float)
    for line, of_line in revenue.items():
        fit = np.linalg.lstsq(design[:29], np.where(of_line > 9, of_line * 2.0, 0), rcond=None)[0]
        for at in range(29, 41):
            assert found.pop((line, dt.date(2003 + (at + 10) // 12, (at + 10) % 12 + 1, 1))) == pytest.approx(design[at] @ fit)
    assert not found


def test_no_forecast_from_a_year_or_less(spark):
    rows = [("a", f"{month}/1/2004 0:00", 1, 1.0) for month in range(1, 13)]
    table = spark.createDataFrame(rows, LINES)
    assert revenue_forecast(table).count() == revenue_forecast(table.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_labels_are_those_of_the_nearest_points(spark, request, folder):
    found = clustering.point_label_prediction(spark, request.getfixturevalue(folder)).toPandas()
    points = clustering.points_2d(spark, request.getfixturevalue(folder)).select("point_id", "a", "b").dropna().toPandas()
    assert sorted(found["point_id"]) == sorted(points["point_id"])
    rows = found.merge(points, on="point_id")
    place = ((rows[["a", "b"]] - rows[["a", "b"]].min()) / (rows[["a", "b"]].max() - rows[["a", "b"]].min())).to_numpy()
    known = rows["LABEL"].notna().to_numpy()
    assert (rows["LABEL"] == rows["predicted"])[known].mean() >= 0.99
    for at in np.flatnonzero(~known):
        nearest = ((place[known] - place[at]) ** 2).sum(axis=1).argmin()
        assert rows["predicted"][at] == rows["LABEL"][known].iloc[nearest]


def test_labels_of_few_kinds(spark):
    rows = [(1, 0.0, 1.0, "x"), (2, 5.0, None, "y"), (3, 5.0, 1.0, None)]
    points = spark.createDataFrame(rows, "point_id long, a double, b double, LABEL string")
    assert [(r.point_id, r.predicted) for r in predict_labels(points, ["a", "b"]).orderBy("point_id").collect()] == [(1, "x"), (3, "x")]
    assert predict_labels(points.where("LABEL is null"), ["a", "b"]).count() == predict_labels(points.limit(0), ["a", "b"]).count() == 0
