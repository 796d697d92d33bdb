"""Retail jobs over the ``order_lines`` table, or over the ``;`` CSV export it comes from.

``order_lines_csv_load``, ``retail_top_days_by_total`` and
``retail_top_days_by_max_line`` read the export files (a folder or glob)
themselves; the others read the ``order_lines`` Parquet table in ``data_dir``.
Each returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import customers, forecast, orders, relational, retail
from ..session import fresh_folder
from ..sources.csv import read_order_lines_export
from ..sources.tables import read_table

TABLE = "order_lines"

# Day used by ``revenue_on_day`` when none is given.
DEFAULT_DAY = dt.date(2004, 11, 24)


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order-line table."""
    return read_table(spark, data_dir, TABLE)


def order_lines_csv_load(spark: SparkSession, export_path: str) -> DataFrame:
    """Load the export files into the typed 26-column order-line table."""
    return read_order_lines_export(spark, export_path)


def retail_top_days_by_total(spark: SparkSession, export_path: str, k: int = 10) -> DataFrame:
    """Top ``k`` days by total line revenue, read from the export files."""
    return retail.top_days_by_total(read_order_lines_export(spark, export_path), k)


def retail_top_days_by_max_line(spark: SparkSession, export_path: str, k: int = 10) -> DataFrame:
    """Top ``k`` days by their single largest line, read from the export files."""
    return retail.top_days_by_max_line(read_order_lines_export(spark, export_path), k)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """``order_date, total_sales, lines`` for every order day."""
    return retail.daily_totals(order_lines(spark, data_dir))


def revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, total_sales, lines`` per calendar year of the order day."""
    return retail.yearly_totals(order_lines(spark, data_dir))


def top_days_per_year(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``year, rank, order_date, total_sales``: the ``k`` best days of every year."""
    return retail.top_days_per_year(order_lines(spark, data_dir), k)


def best_year_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, total_sales`` of the year with the largest revenue."""
    return retail.best_year(order_lines(spark, data_dir))


def revenue_on_day(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """``order_date, total_sales, lines`` of one day, or no row."""
    return retail.revenue_on_day(order_lines(spark, data_dir), day)


def largest_order_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored line with the largest revenue, all columns plus ``line_revenue``."""
    return retail.largest_line(order_lines(spark, data_dir))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``CUSTOMERNAME, total_sales, orders`` of the ``k`` customers with the largest revenue."""
    return retail.top_customers(order_lines(spark, data_dir), k)


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``PRODUCTCODE, total_sales, orders`` of the ``k`` products with the largest revenue."""
    return retail.top_products(order_lines(spark, data_dir), k)


def customer_reorder_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: distinct orders and order days, first and last day, median days between order days."""
    return retail.customer_reorder_gaps(order_lines(spark, data_dir))


def order_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored line's key, quantity, price and ``line_revenue``."""
    return retail.line_revenues(order_lines(spark, data_dir))


def order_lines_with_status(spark: SparkSession, data_dir: str, status: str = "Shipped") -> DataFrame:
    """The stored lines whose STATUS equals ``status`` exactly."""
    return relational.filter_equals(order_lines(spark, data_dir), "STATUS", status)


def approx_distinct_customers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, customers``: estimated distinct customer names per calendar year."""
    return retail.approx_customers_by_year(order_lines(spark, data_dir))


def daily_revenue_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue counting each distinct exported line once (repeats and re-deliveries dropped)."""
    return retail.daily_totals(retail.distinct_lines(order_lines(spark, data_dir)))


def monthly_revenue_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """``month, PRODUCTLINE, total_sales, lines`` per order month and product line."""
    return retail.monthly_product_line_totals(order_lines(spark, data_dir))


def product_line_mix_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """``COUNTRY, year, PRODUCTLINE, total_sales, share``: what sells in each market."""
    return retail.product_line_mix(order_lines(spark, data_dir))


def late_lines_by_arrival_month(spark: SparkSession, data_dir: str, late_after_days: int = 30) -> DataFrame:
    """``arrival_month, lines, late_lines, late_share`` of lines arriving late."""
    return retail.late_lines_by_arrival_month(order_lines(spark, data_dir), late_after_days)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """``product, also_bought, orders, confidence, lift``: what else is in the orders of every product."""
    return orders.bought_together(order_lines(spark, data_dir))


def order_lines_current(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Every order line once, as last delivered, without those that lack a quantity or price.

    Both kinds are written to the new folder ``target``, by default one in the session's
    shared folder; ``orders.read_quarantine`` gives the lines set aside.
    """
    target = target or fresh_folder(spark, "order-lines-current")
    orders.write_current_lines(order_lines(spark, data_dir), target)
    return orders.read_current_lines(spark, target)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, orders and lines by country, product line and year, with all subtotals and the grand total."""
    return orders.revenue_rollup(order_lines(spark, data_dir))


def customer_order_sessions(spark: SparkSession, data_dir: str, gap_days: int = 30) -> DataFrame:
    """Every customer's bursts of ordering, separated by more than ``gap_days`` days without an order."""
    return customers.order_sessions(order_lines(spark, data_dir), gap_days)


def customer_segments(spark: SparkSession, data_dir: str, segments: int = 5) -> DataFrame:
    """Customers divided by how recently, how often and for how much they ordered."""
    return customers.customer_segments(order_lines(spark, data_dir), segments)


def revenue_forecast_by_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """``PRODUCTLINE, month, forecast``: revenue expected in each of the next twelve months, from trend and season."""
    return forecast.revenue_forecast(order_lines(spark, data_dir), "PRODUCTLINE")


def customer_count_any_period(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, target: str | None = None
) -> DataFrame:
    """``first_day, last_day, customers``: estimated different customers in each period.

    ``periods`` are first and last days; by default every run of whole months in the
    table. The daily summaries are written to the new folder ``target``, by default one in
    the session's shared folder, and later periods can be answered from it with
    ``customers.customers_in_periods``.
    """
    target = target or fresh_folder(spark, "customers-by-day")
    customers.daily_customer_sketches(order_lines(spark, data_dir)).write.parquet(target)
    sketches = spark.read.parquet(target)
    wanted = customers.month_runs(sketches) if periods is None else spark.createDataFrame(periods, "first_day date, last_day date")
    return customers.customers_in_periods(sketches, wanted)


# DuckDB statements stating what the jobs above return, over the ``order_lines``
# table; the tests compare the jobs with them.
ORDER_DAY_SQL = "CAST(try_strptime(ORDERDATE, '%m/%d/%Y %H:%M') AS DATE)"
EXACT_REVENUE_SQL = "QUANTITYORDERED * CAST(PRICEEACH AS DECIMAL(24,8))"

DAILY_REVENUE_SQL = f"""
SELECT {ORDER_DAY_SQL} AS order_date,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
       COUNT(*) AS lines
FROM order_lines GROUP BY 1
"""

REVENUE_BY_YEAR_SQL = f"""
SELECT CAST(year({ORDER_DAY_SQL}) AS INTEGER) AS year,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
       COUNT(*) AS lines
FROM order_lines GROUP BY 1
"""

TOP_DAYS_BY_TOTAL_SQL = f"""
SELECT order_date, total_sales FROM ({DAILY_REVENUE_SQL})
WHERE total_sales IS NOT NULL
ORDER BY total_sales DESC, order_date LIMIT 10
"""

TOP_DAYS_BY_MAX_LINE_SQL = f"""
SELECT * FROM (
  SELECT {ORDER_DAY_SQL} AS order_date, MAX(QUANTITYORDERED * PRICEEACH) AS max_line_sales
  FROM order_lines GROUP BY 1)
WHERE max_line_sales IS NOT NULL
ORDER BY max_line_sales DESC, order_date LIMIT 10
"""

TOP_DAYS_PER_YEAR_SQL = f"""
SELECT year, rank, order_date, total_sales FROM (
  SELECT CAST(year(order_date) AS INTEGER) AS year,
         CAST(row_number() OVER (PARTITION BY year(order_date)
                                 ORDER BY total_sales DESC, order_date) AS INTEGER) AS rank,
         order_date, total_sales
  FROM ({DAILY_REVENUE_SQL}) WHERE total_sales IS NOT NULL)
WHERE rank <= 10
"""

BEST_YEAR_BY_REVENUE_SQL = f"""
SELECT year, total_sales FROM ({REVENUE_BY_YEAR_SQL})
WHERE total_sales IS NOT NULL ORDER BY total_sales DESC, year LIMIT 1
"""

REVENUE_ON_DAY_SQL = f"""
SELECT * FROM ({DAILY_REVENUE_SQL}) WHERE order_date = DATE '{DEFAULT_DAY.isoformat()}'
"""

LARGEST_ORDER_LINE_SQL = """
SELECT * FROM (SELECT *, QUANTITYORDERED * PRICEEACH AS line_revenue FROM order_lines)
WHERE line_revenue IS NOT NULL
ORDER BY line_revenue DESC, ORDERNUMBER, ORDERLINENUMBER, ARRIVED_AT LIMIT 1
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
SELECT * FROM (
  SELECT CUSTOMERNAME, CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
         COUNT(DISTINCT ORDERNUMBER) AS orders
  FROM order_lines GROUP BY 1)
WHERE total_sales IS NOT NULL ORDER BY total_sales DESC, CUSTOMERNAME LIMIT 10
"""

ORDER_LINE_REVENUE_SQL = """
SELECT ORDERNUMBER, ORDERLINENUMBER, ARRIVED_AT, QUANTITYORDERED, PRICEEACH,
       QUANTITYORDERED * PRICEEACH AS line_revenue
FROM order_lines
"""

SHIPPED_ORDER_LINES_SQL = "SELECT * FROM order_lines WHERE STATUS = 'Shipped'"

ORDER_LINES_SQL = "SELECT * FROM order_lines"

DISTINCT_CUSTOMERS_BY_YEAR_SQL = f"""
SELECT CAST(year({ORDER_DAY_SQL}) AS INTEGER) AS year,
       CAST(COUNT(DISTINCT CUSTOMERNAME) AS DOUBLE) AS customers
FROM order_lines GROUP BY 1
"""

_EXPORT_COLUMNS_SQL = ", ".join(retail.EXPORT_COLUMNS)

DAILY_REVENUE_DISTINCT_LINES_SQL = f"""
SELECT {ORDER_DAY_SQL} AS order_date,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
       COUNT(*) AS lines
FROM (SELECT DISTINCT {_EXPORT_COLUMNS_SQL} FROM order_lines) GROUP BY 1
"""

MONTHLY_REVENUE_BY_PRODUCT_LINE_SQL = f"""
SELECT CAST(date_trunc('month', {ORDER_DAY_SQL}) AS DATE) AS month, PRODUCTLINE,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
       COUNT(*) AS lines
FROM order_lines GROUP BY 1, 2
"""

PRODUCT_LINE_MIX_BY_COUNTRY_SQL = f"""
SELECT *, total_sales / NULLIF(SUM(total_sales) OVER (PARTITION BY COUNTRY, year), 0) AS share FROM (
  SELECT COUNTRY, CAST(year({ORDER_DAY_SQL}) AS INTEGER) AS year, PRODUCTLINE,
         CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales
  FROM order_lines GROUP BY 1, 2, 3)
"""

LATE_LINES_BY_ARRIVAL_MONTH_SQL = f"""
SELECT arrival_month, lines, late_lines, late_lines / lines AS late_share FROM (
  SELECT CAST(date_trunc('month', CAST(ARRIVED_AT AS DATE)) AS DATE) AS arrival_month,
         COUNT(*) AS lines,
         COUNT(*) FILTER (WHERE date_diff('day', {ORDER_DAY_SQL}, CAST(ARRIVED_AT AS DATE)) > 30) AS late_lines
  FROM order_lines GROUP BY 1)
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT * FROM (
  SELECT PRODUCTCODE, CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
         COUNT(DISTINCT ORDERNUMBER) AS orders
  FROM order_lines GROUP BY 1)
WHERE total_sales IS NOT NULL ORDER BY total_sales DESC, PRODUCTCODE LIMIT 10
"""

CUSTOMER_REORDER_GAP_SQL = f"""
WITH days AS (
  SELECT DISTINCT CUSTOMERNAME, {ORDER_DAY_SQL} AS day FROM order_lines WHERE {ORDER_DAY_SQL} IS NOT NULL),
gaps AS (
  SELECT CUSTOMERNAME, day,
         date_diff('day', lag(day) OVER (PARTITION BY CUSTOMERNAME ORDER BY day), day) AS gap FROM days),
per_customer AS (
  SELECT CUSTOMERNAME, COUNT(*) AS order_days, min(day) AS first_day, max(day) AS last_day,
         CAST(median(gap) AS DOUBLE) AS median_gap_days
  FROM gaps GROUP BY CUSTOMERNAME),
orders AS (SELECT CUSTOMERNAME, COUNT(DISTINCT ORDERNUMBER) AS orders FROM order_lines GROUP BY CUSTOMERNAME)
SELECT o.CUSTOMERNAME, o.orders, p.order_days, p.first_day, p.last_day, p.median_gap_days
FROM orders o LEFT JOIN per_customer p ON o.CUSTOMERNAME = p.CUSTOMERNAME
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT ORDERNUMBER, PRODUCTCODE FROM order_lines),
     sizes AS (SELECT PRODUCTCODE, COUNT(*) AS n FROM items GROUP BY 1),
     pairs AS (SELECT a.PRODUCTCODE AS product, b.PRODUCTCODE AS also_bought, COUNT(*) AS orders
               FROM items a JOIN items b USING (ORDERNUMBER) WHERE a.PRODUCTCODE <> b.PRODUCTCODE GROUP BY 1, 2)
SELECT product, also_bought, orders, orders / p.n AS confidence,
       orders / p.n / (o.n / (SELECT COUNT(DISTINCT ORDERNUMBER) FROM items)) AS lift
FROM pairs JOIN sizes p ON p.PRODUCTCODE = product JOIN sizes o ON o.PRODUCTCODE = also_bought
"""

LATEST_DELIVERIES_SQL = f"""
SELECT *, {ORDER_DAY_SQL} AS order_date FROM order_lines
QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY ARRIVED_AT DESC) = 1
"""

FIRST_DELIVERIES_SQL = """
SELECT * FROM order_lines
QUALIFY row_number() OVER (PARTITION BY ORDERNUMBER, ORDERLINENUMBER ORDER BY ARRIVED_AT) = 1
"""

ORDER_LINES_CURRENT_SQL = f"""
SELECT * FROM ({LATEST_DELIVERIES_SQL}) WHERE QUANTITYORDERED IS NOT NULL AND PRICEEACH IS NOT NULL
"""

REVENUE_ROLLUP_SQL = f"""
SELECT COUNTRY, PRODUCTLINE, year, grouping(COUNTRY) = 1 AS all_countries,
       grouping(PRODUCTLINE) = 1 AS all_product_lines, grouping(year) = 1 AS all_years,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales,
       COUNT(DISTINCT ORDERNUMBER) AS orders, COUNT(*) AS lines
FROM (SELECT *, CAST(year({ORDER_DAY_SQL}) AS INTEGER) AS year FROM order_lines)
GROUP BY CUBE (COUNTRY, PRODUCTLINE, year)
"""

REVENUE_FORECAST_SQL = f"""
WITH sums AS (SELECT PRODUCTLINE, date_trunc('month', {ORDER_DAY_SQL}) AS m, CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS r
              FROM order_lines GROUP BY 1, 2),
     months AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS t
                FROM (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS m FROM sums)),
     filled AS (SELECT p.PRODUCTLINE, months.m, t, COALESCE(r, 0) AS r FROM (SELECT DISTINCT PRODUCTLINE FROM sums) p CROSS JOIN months
                LEFT JOIN sums s ON s.m = months.m AND s.PRODUCTLINE IS NOT DISTINCT FROM p.PRODUCTLINE),
     centred AS (SELECT *, avg(t) OVER same AS mean_t, avg(r) OVER same AS mean_r FROM filled
                 WINDOW same AS (PARTITION BY PRODUCTLINE, month(m))),
     slopes AS (SELECT PRODUCTLINE, SUM((t - mean_t) * (r - mean_r)) / SUM((t - mean_t) ** 2) AS slope FROM centred
                GROUP BY 1 HAVING COUNT(*) > 12)
SELECT c.PRODUCTLINE, CAST(m + INTERVAL 1 YEAR AS DATE) AS month, mean_r + slope * (t + 12 - mean_t) AS forecast
FROM centred c JOIN slopes s ON s.PRODUCTLINE IS NOT DISTINCT FROM c.PRODUCTLINE
WHERE t > (SELECT max(t) FROM months) - 12
"""

CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH dated AS (SELECT *, {ORDER_DAY_SQL} AS day FROM order_lines),
     marked AS (SELECT *, day - max(day) OVER (PARTITION BY CUSTOMERNAME ORDER BY day
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS gap FROM dated),
     begun AS (SELECT *, max(CASE WHEN gap IS NULL OR gap > 30 THEN day END)
               OVER (PARTITION BY CUSTOMERNAME ORDER BY day) AS first_day FROM marked)
SELECT CUSTOMERNAME, first_day, max(day) AS last_day, COUNT(DISTINCT ORDERNUMBER) AS orders,
       CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE) AS total_sales
FROM begun GROUP BY 1, 2
"""

# The exact counts that the estimates of ``customer_count_any_period`` stand for.
CUSTOMERS_BY_MONTH_RUN_SQL = f"""
WITH dated AS (SELECT CUSTOMERNAME, {ORDER_DAY_SQL} AS day FROM order_lines),
     months AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH)) AS DATE) AS month FROM dated),
     periods AS (SELECT a.month AS first_day, last_day(b.month) AS last_day FROM months a JOIN months b ON a.month <= b.month)
SELECT first_day, last_day, CAST(COUNT(DISTINCT CUSTOMERNAME) AS DOUBLE) AS customers
FROM periods LEFT JOIN dated ON day BETWEEN first_day AND last_day GROUP BY 1, 2
"""

# The three figures that ``customer_segments`` divides customers by.
ORDER_HABITS_SQL = f"""
SELECT CUSTOMERNAME, (SELECT max({ORDER_DAY_SQL}) FROM order_lines) - max({ORDER_DAY_SQL}) AS recency_days,
       COUNT(DISTINCT ORDERNUMBER) AS orders, COALESCE(CAST(SUM({EXACT_REVENUE_SQL}) AS DOUBLE), 0) AS total_sales
FROM order_lines GROUP BY 1
"""
