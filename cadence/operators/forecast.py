"""Forecast of monthly revenue from its trend and season."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.retail import order_day, revenue_total


def monthly_revenue_by(lines: DataFrame, key: str) -> DataFrame:
    """``key, month, revenue`` for every month of the table, with 0 where a key has no revenue."""
    sums = lines.groupBy(key, F.trunc(order_day(), "month").alias("month")).agg(F.coalesce(revenue_total(), F.lit(0.0)).alias("revenue"))
    first, last = (sums.select(end("month")).scalar() for end in (F.min, F.max))
    months = F.explode(F.sequence(first, last, F.expr("interval 1 month")))
    zeros = sums.select(key).distinct().select(key, months.alias("month"), F.lit(0.0).alias("revenue"))
    return sums.where("month is not null").unionAll(zeros).groupBy(key, "month").agg(F.sum("revenue").alias("revenue"))


def revenue_forecast(lines: DataFrame, key: str = "PRODUCTLINE") -> DataFrame:
    """``key, month, forecast`` for the twelve months after the table's last one.

    Each key gets one slope over all months and one level per calendar month, by
    least squares. With the levels free, the slope depends only on how months
    differ from the mean of their own calendar month, so sums per calendar month
    give both. A table of fewer than 13 months shows no slope and gives no rows.
    """
    monthly = monthly_revenue_by(lines, key)
    t = F.months_between("month", monthly.select(F.min("month")).scalar())
    seasons = (
        monthly.select(key, "month", "revenue", t.alias("t"))
        .groupBy(key, F.month("month").alias("season"))
        .agg(
            F.max("month").alias("latest"),
            F.max("t").alias("latest_t"),
            F.avg("t").alias("mean_t"),
            F.avg("revenue").alias("mean_revenue"),
            F.regr_sxy("revenue", "t").alias("sxy"),
            F.regr_sxx("revenue", "t").alias("sxx"),
        )
    )
    of_key = Window.partitionBy(key)
    fitted = seasons.withColumns({"sxy": F.sum("sxy").over(of_key), "sxx": F.sum("sxx").over(of_key)}).where("sxx > 0")
    # the next such month after the table's last one comes a year after the latest seen
    ahead = F.col("latest_t") + 12 - F.col("mean_t")
    return fitted.select(key, F.add_months("latest", 12).alias("month"), (F.col("mean_revenue") + F.col("sxy") / F.col("sxx") * ahead).alias("forecast"))
