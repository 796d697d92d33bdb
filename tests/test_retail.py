import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions.retail import order_day, order_day_prefilter
from cadence.operators import retail as ops
from cadence.plans import retail
from cadence.sources.csv import write_csv
from cadence.sources.schemas import ORDER_LINES
from oracle import assert_same_rows, duck

CASES = [
    (retail.product_line_mix_by_country, retail.PRODUCT_LINE_MIX_BY_COUNTRY_SQL, False),
    (retail.daily_revenue, retail.DAILY_REVENUE_SQL, False),
    (retail.revenue_by_year, retail.REVENUE_BY_YEAR_SQL, False),
    (retail.top_days_per_year, retail.TOP_DAYS_PER_YEAR_SQL, False),
    (retail.best_year_by_revenue, retail.BEST_YEAR_BY_REVENUE_SQL, True),
    (retail.revenue_on_day, retail.REVENUE_ON_DAY_SQL, True),
    (retail.largest_order_line, retail.LARGEST_ORDER_LINE_SQL, True),
    (retail.top_customers_by_revenue, retail.TOP_CUSTOMERS_BY_REVENUE_SQL, True),
    (retail.order_line_revenue, retail.ORDER_LINE_REVENUE_SQL, False),
    (retail.order_lines_with_status, retail.SHIPPED_ORDER_LINES_SQL, False),
    (retail.daily_revenue_distinct_lines, retail.DAILY_REVENUE_DISTINCT_LINES_SQL, False),
    (retail.monthly_revenue_by_product_line, retail.MONTHLY_REVENUE_BY_PRODUCT_LINE_SQL, False),
    (retail.late_lines_by_arrival_month, retail.LATE_LINES_BY_ARRIVAL_MONTH_SQL, False),
    (retail.top_products_by_revenue, retail.TOP_PRODUCTS_BY_REVENUE_SQL, True),
    (retail.customer_reorder_gap, retail.CUSTOMER_REORDER_GAP_SQL, False),
    (retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL, False),
    (retail.order_lines_current, retail.ORDER_LINES_CURRENT_SQL, False),
    (retail.revenue_rollup, retail.REVENUE_ROLLUP_SQL, False),
    (retail.customer_order_sessions, retail.CUSTOMER_ORDER_SESSIONS_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered)


SCHEMA = "QUANTITYORDERED int, PRICEEACH double, ORDERDATE string, ORDERNUMBER long, CUSTOMERNAME string"


def lines(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_sum_and_max_differ_on_one_day(spark):
    # Three lines of one day at the capped price: the total is 13300, the largest line 4900.
    df = lines(spark, [(37, 100.0, "2/20/2004 0:00", 1, "x"), (47, 100.0, "2/20/2004 0:00", 1, "x"),
                       (49, 100.0, "2/20/2004 0:00", 2, "y")])
    assert ops.top_days_by_total(df).collect()[0]["total_sales"] == 13300.0
    assert ops.top_days_by_max_line(df).collect()[0]["max_line_sales"] == 4900.0


def test_ties_go_to_earlier_day_and_nulls_are_not_ranked(spark):
    df = lines(spark, [(10, 0.1, "1/2/2004 0:00", 1, "a"), (1, 1.0, "1/1/2004 0:00", 2, "a"),
                       (None, 5.0, "1/3/2004 0:00", 3, "b"), (3, 0.3, "1/4/2004 0:00", 4, "b"),
                       (1, 0.1, "1/4/2004 0:00", 4, "b")])
    got = [(r.order_date.isoformat(), r.total_sales) for r in ops.top_days_by_total(df).collect()]
    # 10 * 0.1 and 1 * 1.0 are the same total, and so is 3 * 0.3 + 0.1, in exact arithmetic.
    assert got == [("2004-01-01", 1.0), ("2004-01-02", 1.0), ("2004-01-04", 1.0)]


def test_daily_totals_count_null_revenue_lines(spark):
    df = lines(spark, [(None, 5.0, "1/3/2004 0:00", 1, "a"), (2, None, "1/3/2004 0:00", 1, "a")])
    row = ops.daily_totals(df).collect()[0]
    assert row.total_sales is None and row.lines == 2


def test_order_day_parses_unpadded_and_padded_text(spark):
    texts = ["2/7/2004 0:00", "12/17/2004 13:05", "02/07/2004 0:00", "nonsense"]
    df = spark.createDataFrame([(t,) for t in texts], "ORDERDATE string")
    days = [r[0] for r in df.select(order_day()).collect()]
    assert days == [dt.date(2004, 2, 7), dt.date(2004, 12, 17), dt.date(2004, 2, 7), None]


def test_day_prefilter_keeps_every_spelling_of_the_day(spark):
    texts = ["2/7/2004 0:00", "02/07/2004 0:00", "2/07/2004 0:00", "2/17/2004 0:00"]
    df = spark.createDataFrame([(t,) for t in texts], "ORDERDATE string")
    kept = df.where(order_day_prefilter(dt.date(2004, 2, 7))).count()
    assert kept == 3


def test_day_filter_reaches_the_scan(spark, sf_dir):
    plan = retail.revenue_on_day(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(ORDERDATE" in plan


def test_top_k_plans_without_full_sort(spark, sf_dir):
    plan = retail.top_customers_by_revenue(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_customer_totals_survive_repartitioning(spark, sf_dir):
    base = retail.order_lines(spark, sf_dir)
    a = ops.top_customers(base).collect()
    b = ops.top_customers(base.repartition(13)).collect()
    assert a == b


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_distinct_customer_estimate_within_five_percent(spark, request, folder):
    path = request.getfixturevalue(folder)
    want = dict(duck(path).execute(retail.DISTINCT_CUSTOMERS_BY_YEAR_SQL).fetchall())
    got = {r.year: r.customers for r in retail.approx_distinct_customers_by_year(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[y] - want[y]) <= 0.05 * want[y] for y in want)


def test_distinct_lines_collapse_repeats_and_redeliveries(spark):
    base = {c: None for c in ops.EXPORT_COLUMNS}
    one = dict(base, ORDERNUMBER=1, ORDERLINENUMBER=1, QUANTITYORDERED=2, PRICEEACH=3.0, ORDERDATE="1/5/2004 0:00")
    other = dict(one, ORDERLINENUMBER=2)
    t1, t2 = dt.datetime(2004, 1, 6, 8), dt.datetime(2004, 2, 1, 9)
    rows = [dict(one, ARRIVED_AT=t1), dict(one, ARRIVED_AT=t1), dict(one, ARRIVED_AT=t2), dict(other, ARRIVED_AT=t2)]
    df = spark.createDataFrame([tuple(r[f.name] for f in ORDER_LINES) for r in rows], ORDER_LINES)
    kept = ops.distinct_lines(df).collect()
    assert len(kept) == 2 and {r.ARRIVED_AT for r in kept} == {t1, t2}
    day = ops.daily_totals(ops.distinct_lines(df)).collect()[0]
    assert (day.total_sales, day.lines) == (12.0, 2)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_export_round_trip(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    out = str(tmp_path / "export")
    write_csv(retail.order_lines(spark, path).repartition(5), out, sep=";")
    loaded = retail.order_lines_csv_load(spark, out)
    assert loaded.schema == ORDER_LINES
    assert_same_rows(loaded, duck(path), retail.ORDER_LINES_SQL)


def test_export_reader_keeps_quoted_separators_na_and_nulls(spark, tmp_path):
    header = ";".join(f.name for f in ORDER_LINES)
    # A made-up export line: quoted address with ';' and ',', empty STATE, the text NA as territory.
    fields = ["10100", "30", "100.0", "3", "5151.0", "2/24/2003 0:00", "Shipped", "1", "2", "2003",
              "Vintage Cars", "170", "S18_1749", "Ölgård Toys", "555", '"12; rue du Lac, bât. 3"', "",
              "Lyon", "", "69001", "France", "NA", "Dupont", "Éloïse", "Medium", "2003-03-01T10:11:12.123456"]
    (tmp_path / "part-0.csv").write_text(header + "\n" + ";".join(fields) + "\n", encoding="utf-8")
    row = retail.order_lines_csv_load(spark, str(tmp_path)).collect()[0]
    assert row.ADDRESSLINE1 == "12; rue du Lac, bât. 3" and row.ADDRESSLINE2 is None and row.STATE is None
    assert row.TERRITORY == "NA" and row.CUSTOMERNAME == "Ölgård Toys" and row.ORDERDATE == "2/24/2003 0:00"
    assert row.ARRIVED_AT == dt.datetime(2003, 3, 1, 10, 11, 12, 123456) and row.QUANTITYORDERED == 30


TOP_K_JOBS = [retail.top_customers_by_revenue, retail.largest_order_line, retail.best_year_by_revenue]


@pytest.mark.parametrize("job", TOP_K_JOBS, ids=[j.__name__ for j in TOP_K_JOBS])
def test_rankings_use_bounded_top_k_and_no_python(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


AGGREGATING_JOBS = [
    retail.daily_revenue,
    retail.revenue_by_year,
    retail.top_days_per_year,
    retail.top_customers_by_revenue,
    retail.top_products_by_revenue,
    retail.daily_revenue_distinct_lines,
    retail.monthly_revenue_by_product_line,
    retail.late_lines_by_arrival_month,
]


@pytest.mark.parametrize("job", AGGREGATING_JOBS, ids=[j.__name__ for j in AGGREGATING_JOBS])
def test_every_shuffle_follows_a_partial_reduction(spark, sf_dir, job):
    """Rows are combined in the map tasks (partial aggregate or partial group limit) before each shuffle."""
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1 : i + 3])
            partial_agg = "HashAggregate" in below
            partial_limit = "WindowGroupLimit" in below and "Partial" in below
            assert partial_agg or partial_limit, plan


def test_hot_customer_is_exact(spark):
    # Made-up lines: one customer holds a third of all lines, spread over many orders.
    rows = [(i % 50, 1, 2.0, "1/1/2004 0:00", "hot" if i % 3 == 0 else f"c{i % 7}") for i in range(3000)]
    schema = "ORDERNUMBER long, QUANTITYORDERED int, PRICEEACH double, ORDERDATE string, CUSTOMERNAME string"
    df = spark.createDataFrame(rows, schema)
    top = {r.CUSTOMERNAME: (r.total_sales, r.orders) for r in ops.top_customers(df.repartition(16)).collect()}
    assert top["hot"] == (2000.0, len({i % 50 for i in range(0, 3000, 3)}))


def test_reorder_gaps_on_built_lines(spark):
    rows = [(1, "a", "1/1/2004 0:00"), (2, "a", "1/1/2004 0:00"), (3, "a", "1/4/2004 0:00"),
            (4, "a", "1/14/2004 0:00"), (5, "b", "2/2/2004 0:00"), (5, "b", "2/2/2004 0:00")]
    df = spark.createDataFrame(rows, "ORDERNUMBER long, CUSTOMERNAME string, ORDERDATE string")
    got = {r.CUSTOMERNAME: r for r in ops.customer_reorder_gaps(df).collect()}
    assert (got["a"].orders, got["a"].order_days, got["a"].median_gap_days) == (4, 3, 6.5)
    assert (got["b"].orders, got["b"].order_days, got["b"].median_gap_days) == (1, 1, None)


def test_reorder_gaps_scan_the_lines_once(spark, sf_dir):
    plan = retail.customer_reorder_gap(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
