"""Customers over time: bursts of ordering, how many ordered in any period, and segments.

Customers are CUSTOMERNAME values as stored. A line's day is the calendar date in
ORDERDATE; lines without a customer or a readable day are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.retail import exact_line_revenue, order_day
from .clustering import fit_kmeans

# Sketches with 2**14 registers estimate within about 0.8%, and take at most 16 KB a day.
SKETCH_SIZE = 14


def _dated(lines: DataFrame) -> DataFrame:
    return lines.withColumn("day", order_day()).where("CUSTOMERNAME is not null and day is not null")


def order_sessions(lines: DataFrame, gap_days: int = 30) -> DataFrame:
    """``CUSTOMERNAME, first_day, last_day, orders, total_sales``: each customer's bursts of ordering.

    A new one begins where a day with lines comes more than ``gap_days`` after the one
    before. ``orders`` counts distinct orders, and ``total_sales`` is null where no line has
    a revenue.

    Lines are first summed per order and day. Only a customer's distinct days are put
    in order, so even one with a large share of all lines has at most one row per
    calendar day there.
    """
    visits = _dated(lines).groupBy("CUSTOMERNAME", "day", "ORDERNUMBER").agg(F.sum(exact_line_revenue()).alias("revenue"))
    in_order = Window.partitionBy("CUSTOMERNAME").orderBy("day")
    begins = F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > gap_days, F.lit(True))
    days = visits.select("CUSTOMERNAME", "day").distinct().withColumn("begins", F.when(begins, F.col("day")))
    days = days.select("CUSTOMERNAME", "day", F.last("begins", ignorenulls=True).over(in_order).alias("first_day"))
    per_order = (
        visits.join(days, ["CUSTOMERNAME", "day"])
        .groupBy("CUSTOMERNAME", "first_day", "ORDERNUMBER")
        .agg(F.max("day").alias("last_day"), F.sum("revenue").alias("revenue"))
    )
    return per_order.groupBy("CUSTOMERNAME", "first_day").agg(
        F.max("last_day").alias("last_day"), F.count("ORDERNUMBER").alias("orders"), F.sum("revenue").cast("double").alias("total_sales")
    ).select("CUSTOMERNAME", "first_day", "last_day", "orders", "total_sales")


def order_habits(lines: DataFrame) -> DataFrame:
    """``CUSTOMERNAME, recency_days, orders, total_sales``: how recently, how often and for how much.

    ``recency_days`` counts from a customer's last order day to the table's latest one.
    Lines are first summed per order, so a customer with a large share of them is
    spread over many tasks.
    """
    dated = _dated(lines)
    per_order = dated.groupBy("CUSTOMERNAME", "ORDERNUMBER").agg(F.max("day").alias("day"), F.sum(exact_line_revenue()).alias("revenue"))
    latest = dated.select(F.max("day")).scalar()
    return per_order.groupBy("CUSTOMERNAME").agg(
        F.max("day").alias("last_day"), F.count("ORDERNUMBER").alias("orders"), F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("total_sales")
    ).select("CUSTOMERNAME", F.datediff(latest, "last_day").alias("recency_days"), "orders", "total_sales")


def customer_segments(lines: DataFrame, segments: int = 5, restarts: int = 16) -> DataFrame:
    """``order_habits`` with the ``segment`` of each customer, 0 being the one that spends most on average.

    Segments are k-means clusters of the three figures, each scaled to its range. Where
    fewer customers differ there are fewer segments.
    """
    figures = ["recency_days", "orders", "total_sales"]
    fitted = fit_kmeans(order_habits(lines), figures, segments, restarts=restarts)
    assigned = fitted.assignments()
    spending = dict(assigned.groupBy("cluster").agg(F.avg("total_sales")).collect())
    ranked = sorted(spending, key=lambda cluster: (-spending[cluster], cluster))
    number = F.array_position(F.array(*map(F.lit, ranked)), F.col("cluster")) - 1
    return assigned.select("CUSTOMERNAME", *figures, number.cast("int").alias("segment"))


def daily_customer_sketches(lines: DataFrame) -> DataFrame:
    """``day, customers``: one mergeable sketch of the different customers of each order day."""
    return _dated(lines).groupBy("day").agg(F.hll_sketch_agg("CUSTOMERNAME", SKETCH_SIZE).alias("customers"))


def month_runs(sketches: DataFrame) -> DataFrame:
    """``first_day, last_day`` of every run of whole months between the earliest and the latest day."""
    ends = sketches.agg(F.trunc(F.min("day"), "month").alias("low"), F.trunc(F.max("day"), "month").alias("high")).where("low is not null")
    starts = ends.select("high", F.explode(F.expr("sequence(low, high, interval 1 month)")).alias("first_day"))
    return starts.select("first_day", F.explode(F.expr("sequence(first_day, high, interval 1 month)")).alias("month")).select("first_day", F.last_day("month").alias("last_day"))


def customers_in_periods(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """``first_day, last_day, customers``: estimated different customers of each period, from the daily sketches alone.

    A period without orders has 0. Days are merged into months first, so a period
    merges a sketch for each whole month in it and one for each other day.
    """
    month = F.trunc("day", "month")
    monthly = sketches.groupBy(month.alias("day")).agg(F.hll_union_agg("customers").alias("customers"))
    pieces = sketches.select("day", "customers", F.lit(False).alias("whole")).unionByName(monthly.withColumn("whole", F.lit(True)))
    periods = periods.select("first_day", "last_day").distinct()
    days = periods.where("first_day <= last_day").select("first_day", "last_day", F.explode(F.sequence("first_day", "last_day")).alias("day"))
    whole = (month >= F.col("first_day")) & (F.last_day("day") <= F.col("last_day"))
    wanted = days.select("first_day", "last_day", whole.alias("whole"), F.when(whole, month).otherwise(F.col("day")).alias("day")).distinct()
    counted = wanted.join(pieces, ["day", "whole"]).groupBy("first_day", "last_day").agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("n"))
    return periods.join(counted, ["first_day", "last_day"], "left").select("first_day", "last_day", F.coalesce("n", F.lit(0)).cast("double").alias("customers"))
