"""Retail order-line reports: revenue per day, month, year, customer and product,
top-k rankings, distinct-line revenue, late arrivals and customer re-order gaps.

A line's revenue is QUANTITYORDERED times PRICEEACH and its day is the
calendar date written in ORDERDATE. Every stored line counts, including exact
repeats and lines delivered twice. Totals are exact decimal sums returned as
doubles; ties in rankings go to the earlier day, year or name.

All functions take the order-line table and work the same on a batch or a
streaming DataFrame where Structured Streaming supports the operation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.retail import exact_line_revenue, line_revenue, order_day, order_day_prefilter, revenue_total
from ..sources.schemas import ORDER_LINES
from .relational import argmax_row, top_k, top_k_per_group


def line_count():
    """Aggregate: number of rows, whatever their values."""
    return F.count(F.lit(1))


def line_revenues(lines: DataFrame) -> DataFrame:
    """Every line with its key, quantity, price and ``line_revenue``."""
    return lines.select(
        "ORDERNUMBER",
        "ORDERLINENUMBER",
        "ARRIVED_AT",
        "QUANTITYORDERED",
        "PRICEEACH",
        line_revenue().alias("line_revenue"),
    )


def daily_totals(lines: DataFrame) -> DataFrame:
    """``order_date, total_sales, lines`` for every day with at least one line."""
    return lines.groupBy(order_day().alias("order_date")).agg(
        revenue_total().alias("total_sales"), line_count().alias("lines")
    )


def daily_max_line(lines: DataFrame) -> DataFrame:
    """``order_date, max_line_sales``: the largest single-line revenue per day."""
    return lines.groupBy(order_day().alias("order_date")).agg(F.max(line_revenue()).alias("max_line_sales"))


def top_days_by_total(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days with the largest total revenue; days with no revenue are not ranked."""
    totals = daily_totals(lines).where(F.col("total_sales").isNotNull())
    ranked = totals.select("order_date", "total_sales")
    return top_k(ranked, [F.desc("total_sales"), F.asc("order_date")], k)


def top_days_by_max_line(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` days whose largest single line has the highest revenue."""
    best = daily_max_line(lines).where(F.col("max_line_sales").isNotNull())
    return top_k(best, [F.desc("max_line_sales"), F.asc("order_date")], k)


# The top-days report as SQL over the order lines, batch or streaming; the
# placeholders are the aggregate, its output name and k.
TOP_DAYS_SQL = """
SELECT order_date, {measure} AS {name}
FROM (SELECT to_date(try_to_timestamp(ORDERDATE, 'M/d/yyyy H:mm')) AS order_date,
             QUANTITYORDERED, PRICEEACH
      FROM {{lines}})
GROUP BY order_date
HAVING {measure} IS NOT NULL
ORDER BY {name} DESC, order_date
LIMIT {k}
"""

_SQL_MEASURES = {
    "total": ("CAST(SUM(CAST(QUANTITYORDERED AS DECIMAL(10,0)) * CAST(PRICEEACH AS DECIMAL(24,8))) AS DOUBLE)",
              "total_sales"),
    "max_line": ("MAX(CAST(QUANTITYORDERED AS DOUBLE) * PRICEEACH)", "max_line_sales"),
}


def top_days_sql(lines: DataFrame, measure: str = "total", k: int = 10) -> DataFrame:
    """``top_days_by_total`` / ``top_days_by_max_line`` written in SQL over the lines
    as a named relation; it runs on batch and streaming DataFrames alike."""
    expr, name = _SQL_MEASURES[measure]
    text = TOP_DAYS_SQL.format(measure=expr, name=name, k=int(k))
    return lines.sparkSession.sql(text, lines=lines)


def yearly_totals(lines: DataFrame) -> DataFrame:
    """``year, total_sales, lines`` per calendar year of the order day (YEAR_ID is not used)."""
    return lines.groupBy(F.year(order_day()).alias("year")).agg(
        revenue_total().alias("total_sales"), line_count().alias("lines")
    )


def best_year(lines: DataFrame) -> DataFrame:
    """The year with the largest total revenue, a tie going to the earlier year."""
    totals = yearly_totals(lines).select("year", "total_sales")
    return argmax_row(totals, "total_sales", [F.asc("year")])


def top_days_per_year(lines: DataFrame, k: int = 10) -> DataFrame:
    """Within each year, the ``k`` days with the largest total revenue, ranked from 1."""
    days = (
        daily_totals(lines)
        .where(F.col("total_sales").isNotNull())
        .withColumn("year", F.year("order_date"))
    )
    ranked = top_k_per_group(days, ["year"], [F.desc("total_sales"), F.asc("order_date")], k)
    return ranked.select("year", "rank", "order_date", "total_sales")


def revenue_on_day(lines: DataFrame, day: dt.date) -> DataFrame:
    """Total revenue and line count of one day; no row when the day has no line.

    The raw-text prefix test goes into the scan; the exact date test follows.
    """
    on_day = lines.where(order_day_prefilter(day)).where(order_day() == F.lit(day))
    return daily_totals(on_day)


def largest_line(lines: DataFrame) -> DataFrame:
    """The stored line with the largest revenue, all its columns plus ``line_revenue``.

    Ties go to the smallest ORDERNUMBER, then ORDERLINENUMBER, then the
    earliest ARRIVED_AT; exact repeats are interchangeable.
    """
    with_revenue = lines.withColumn("line_revenue", line_revenue())
    return argmax_row(
        with_revenue,
        "line_revenue",
        [F.asc("ORDERNUMBER"), F.asc("ORDERLINENUMBER"), F.asc("ARRIVED_AT")],
    )


def top_by_revenue(lines: DataFrame, key: str, k: int = 10) -> DataFrame:
    """``key, total_sales, orders``: the ``k`` values of ``key`` with the largest total
    revenue and their distinct order counts; ties to the value first by code point.

    Lines are first summed per (key, order), which spreads a key holding a
    large share of all lines over many reducers by order; the second step
    then only adds one partial row per order.
    """
    per_order = lines.groupBy(key, "ORDERNUMBER").agg(F.sum(exact_line_revenue()).alias("order_total"))
    per_key = per_order.groupBy(key).agg(
        F.sum("order_total").cast("double").alias("total_sales"),
        line_count().alias("orders"),
    )
    ranked = per_key.where(F.col("total_sales").isNotNull())
    return top_k(ranked, [F.desc("total_sales"), F.asc(key)], k)


def top_customers(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers (CUSTOMERNAME as stored) with the largest total revenue."""
    return top_by_revenue(lines, "CUSTOMERNAME", k)


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products (PRODUCTCODE) with the largest total revenue."""
    return top_by_revenue(lines, "PRODUCTCODE", k)


def approx_customers_by_year(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct CUSTOMERNAME values per calendar year (HyperLogLog++).

    ``rsd`` is the target relative standard deviation; 0.01 keeps the error
    far inside 5% while each partial sketch stays a few kilobytes.
    """
    return lines.groupBy(F.year(order_day()).alias("year")).agg(
        F.approx_count_distinct("CUSTOMERNAME", rsd).cast("double").alias("customers")
    )


# The export record: every column but the arrival time of its file.
EXPORT_COLUMNS = tuple(f.name for f in ORDER_LINES.fields if f.name != "ARRIVED_AT")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Each distinct exported line once: exact repeats and later re-deliveries of the
    same values collapse into one row, which keeps its earliest ARRIVED_AT.

    The identity is the whole export record (every column but ARRIVED_AT), so
    lines that differ in any value stay apart. Copies are combined in the map
    tasks before the shuffle, so even a line with a huge number of copies
    reaches one reducer as one partial row per task.
    """
    return lines.groupBy(*EXPORT_COLUMNS).agg(F.min("ARRIVED_AT").alias("ARRIVED_AT"))


def monthly_product_line_totals(lines: DataFrame) -> DataFrame:
    """``month, PRODUCTLINE, total_sales, lines``: revenue per calendar month of the
    order day (first day of the month) and product line."""
    month = F.trunc(order_day(), "month").alias("month")
    return lines.groupBy(month, "PRODUCTLINE").agg(revenue_total().alias("total_sales"), line_count().alias("lines"))


def late_lines_by_arrival_month(lines: DataFrame, late_after_days: int = 30) -> DataFrame:
    """``arrival_month, lines, late_lines, late_share``: per calendar month of
    arrival, how many lines arrived more than ``late_after_days`` days after their
    order day. Lines whose day does not parse are not counted as late."""
    arrival = F.to_date("ARRIVED_AT")
    late = F.datediff(arrival, order_day()) > late_after_days
    return lines.groupBy(F.trunc(arrival, "month").alias("arrival_month")).agg(
        line_count().alias("lines"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
    ).withColumn("late_share", F.col("late_lines") / F.col("lines"))


def customer_reorder_gaps(lines: DataFrame) -> DataFrame:
    """``CUSTOMERNAME, orders, order_days, first_day, last_day, median_gap_days``.

    The gap is the number of days between a customer's consecutive distinct
    order days; its median is null for a customer with a single order day.
    Lines without a customer name only have their orders counted.

    Lines are first reduced to one row per order with its distinct days, then
    to one row per customer and day, on the first of which each order is
    counted. So a customer's window holds at most one row per calendar day,
    however many lines it has.
    """
    day = F.when(F.col("CUSTOMERNAME").isNotNull(), order_day())
    orders = lines.groupBy("CUSTOMERNAME", "ORDERNUMBER").agg(F.collect_set(day).alias("days"))
    days = (
        orders.select("CUSTOMERNAME", F.posexplode_outer("days").alias("pos", "day"))
        .groupBy("CUSTOMERNAME", "day")
        .agg(F.count(F.when(F.coalesce("pos", F.lit(0)) == 0, 1)).alias("orders"))
    )
    previous = F.lag("day").over(Window.partitionBy("CUSTOMERNAME").orderBy("day"))
    return (
        days.withColumn("gap", F.datediff("day", previous))
        .groupBy("CUSTOMERNAME")
        .agg(
            F.sum("orders").alias("orders"),
            F.nullif(F.count("day"), F.lit(0)).alias("order_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.median("gap").alias("median_gap_days"),
        )
    )


def product_line_mix(lines: DataFrame) -> DataFrame:
    """``COUNTRY, year, PRODUCTLINE, total_sales, share``: each product line's share of
    the revenue of its country and order year; null without revenue to share."""
    totals = lines.groupBy("COUNTRY", F.year(order_day()).alias("year"), "PRODUCTLINE").agg(revenue_total().alias("total_sales"))
    market = F.sum("total_sales").over(Window.partitionBy("COUNTRY", "year"))
    return totals.withColumn("share", F.col("total_sales") / F.nullif(market, F.lit(0.0)))
