"""Orders, customers and their sessions on made-up lines."""

import datetime as dt
import math

import numpy as np
import pytest

from cadence.operators import customers, orders
from cadence.plans import retail
from cadence.sources.schemas import ORDER_LINES
from oracle import duck


def order_lines(spark, rows):
    """Lines with the given columns set and the others null."""
    filled = [tuple(row.get(name) for name in ORDER_LINES.names) for row in rows]
    return spark.createDataFrame(filled, ORDER_LINES)


def line(order, number=1, day="1/5/2004 0:00", **more):
    return {"ORDERNUMBER": order, "ORDERLINENUMBER": number, "ORDERDATE": day, "CUSTOMERNAME": "a", "QUANTITYORDERED": 2, "PRICEEACH": 1.5} | more


def test_products_in_the_same_orders(spark):
    baskets = {1: "xyy", 2: "xy", 3: "x", 4: "z", 5: "xx"}
    rows = [line(order, n, PRODUCTCODE=code) for order, codes in baskets.items() for n, code in enumerate(codes)]
    rows += [line(None, PRODUCTCODE="z"), line(1, PRODUCTCODE=None)]
    found = {(r.product, r.also_bought): tuple(r)[2:] for r in orders.bought_together(order_lines(spark, rows)).collect()}
    assert found == {("x", "y"): (2, 0.5, 0.5 / (2 / 5)), ("y", "x"): (2, 1.0, 1 / (4 / 5))}


def test_latest_delivery_is_taken_whole(spark, tmp_path):
    day = lambda n: dt.datetime(2005, 1, n)
    rows = [
        line(1, 1, ARRIVED_AT=day(1), STATUS="old", CITY="x"), line(1, 1, ARRIVED_AT=day(2), STATUS="new"), line(1, 1, ARRIVED_AT=day(2), STATUS="new"),
        line(1, 2, ARRIVED_AT=day(1)), line(1, 2, ARRIVED_AT=day(3), PRICEEACH=None),
        line(2, 1, ARRIVED_AT=day(3), QUANTITYORDERED=None), line(2, 1, ARRIVED_AT=day(4)),
        line(None, 1, ARRIVED_AT=day(1)), line(3, None, ARRIVED_AT=day(1)),
    ]
    table = order_lines(spark, rows)
    orders.write_current_lines(table, str(tmp_path / "lines"))
    current = {(r.ORDERNUMBER, r.ORDERLINENUMBER): (r.STATUS, r.CITY, r.order_date) for r in orders.read_current_lines(spark, str(tmp_path / "lines")).collect()}
    assert current == {(1, 1): ("new", None, dt.date(2004, 1, 5)), (2, 1): (None, None, dt.date(2004, 1, 5))}
    assert [(r.ORDERNUMBER, r.ORDERLINENUMBER, r.PRICEEACH) for r in orders.read_quarantine(spark, str(tmp_path / "lines")).collect()] == [(1, 2, None)]
    orders.write_current_lines(table.limit(0), str(tmp_path / "none"))
    assert orders.read_current_lines(spark, str(tmp_path / "none")).count() == 0


def test_current_and_quarantined_lines_hold_each_line_once(spark, odd_dir, tmp_path):
    target = str(tmp_path / "lines")
    current, aside = retail.order_lines_current(spark, odd_dir, target), orders.read_quarantine(spark, target)
    keys = [tuple(r) for part in (current, aside) for r in part.select(*orders.LINE_KEY).collect()]
    stored = {tuple(r) for r in retail.order_lines(spark, odd_dir).select(*orders.LINE_KEY).where("ORDERNUMBER is not null and ORDERLINENUMBER is not null").collect()}
    assert aside.count() > 0 and len(keys) == len(set(keys)) and set(keys) == stored


def test_sessions_split_after_more_than_thirty_days(spark):
    days = ["1/1/2004 0:00", "1/31/2004 0:00", "3/2/2004 0:00", "3/1/2004 9:00", "12/1/2004 0:00", "nonsense"]
    rows = [line(n // 2, n, day) for n, day in enumerate(days)] + [line(9, day=days[0], CUSTOMERNAME="b", PRICEEACH=None), line(9, day=days[0], CUSTOMERNAME=None)]
    found = sorted(tuple(r) for r in customers.order_sessions(order_lines(spark, rows)).collect())
    date = dt.date
    assert found == [
        ("a", date(2004, 1, 1), date(2004, 3, 2), 2, 12.0),
        ("a", date(2004, 12, 1), date(2004, 12, 1), 1, 3.0),
        ("b", date(2004, 1, 1), date(2004, 1, 1), 1, None),
    ]


def test_customers_in_any_period_are_close_to_the_exact_count(spark, sf_dir):
    exact = {row[:2]: row[2] for row in duck(sf_dir).execute(retail.CUSTOMERS_BY_MONTH_RUN_SQL).fetchall()}
    found = {(r.first_day, r.last_day): r.customers for r in retail.customer_count_any_period(spark, sf_dir).collect()}
    assert set(found) == set(exact)
    assert all(abs(found[period] - n) <= 0.05 * n for period, n in exact.items())


def test_customers_in_chosen_periods(spark, tmp_path):
    rows = [line(n, day=f"{n % 12 + 1}/15/2004 0:00", CUSTOMERNAME=f"c{n % 18}") for n in range(36)]
    sketches = customers.daily_customer_sketches(order_lines(spark, rows))
    date = dt.date
    wanted = {(date(2004, 1, 15), date(2004, 1, 15)): 3, (date(2004, 1, 16), date(2004, 3, 14)): 3, (date(2004, 1, 1), date(2004, 12, 31)): 18,
              (date(2003, 1, 1), date(2003, 5, 1)): 0, (date(2004, 2, 1), date(2004, 1, 1)): 0, (date(2004, 1, 2), date(2004, 3, 15)): 9}
    found = customers.customers_in_periods(sketches, spark.createDataFrame([*wanted], "first_day date, last_day date")).collect()
    assert {(r.first_day, r.last_day): round(r.customers) for r in found} == wanted
    assert customers.month_runs(sketches.limit(0)).count() == 0


def least_cost(points, k, tries=300):
    """Sum of squared distances to k means, the best of many plain runs of Lloyd's method."""
    rng, best = np.random.default_rng(3), math.inf
    for _ in range(tries):
        means = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            nearest = ((points[:, None] - means) ** 2).sum(-1).argmin(1)
            means = np.array([points[nearest == at].mean(0) if (nearest == at).any() else means[at] for at in range(k)])
        best = min(best, ((points - means[nearest]) ** 2).sum())
    return best


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_segments_are_close_to_the_best(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = retail.customer_segments(spark, path).toPandas()
    want = duck(path).execute(retail.ORDER_HABITS_SQL).df()
    joined = found.merge(want, on="CUSTOMERNAME", suffixes=("", "_want"))
    assert len(joined) == len(found) == len(want)
    for name in ("recency_days", "orders", "total_sales"):
        assert np.allclose(joined[name], joined[f"{name}_want"])
    figures = found[["recency_days", "orders", "total_sales"]].astype(float)
    points = ((figures - figures.min()) / (figures.max() - figures.min())).to_numpy()
    cost = sum(((points[found["segment"] == s] - points[found["segment"] == s].mean(0)) ** 2).sum() for s in found["segment"].unique())
    assert found["segment"].nunique() <= 5 and cost <= 1.1 * least_cost(points, 5)
    assert found.groupby("segment")["total_sales"].mean().sort_index(ascending=False).is_monotonic_increasing
