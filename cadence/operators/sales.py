"""Yearly sales records (source, year, euros): totals, best year and best record.

Every stored record counts, exact repeats and negative corrections included;
totals are 64-bit integer sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .relational import argmax_row, union_all


def from_sources(records: DataFrame, sources: Sequence[str] | None) -> DataFrame:
    """Records of the named sources (exact names); ``None`` keeps every source."""
    return records if sources is None else records.where(F.col("source").isin(list(sources)))


def year_total(records: DataFrame, year: int, sources: Sequence[str] | None = None) -> DataFrame:
    """``year, sales_sum`` for one year over the chosen sources; no row if it has no record.

    Written in SQL over the records; the year test is pushed into the scan.
    """
    chosen = from_sources(records, sources)
    return chosen.sparkSession.sql(
        "SELECT year, CAST(SUM(euros) AS BIGINT) AS sales_sum "
        "FROM {records} WHERE year = :year GROUP BY year",
        args={"year": year},
        records=chosen,
    )


def totals_by_year(records: DataFrame) -> DataFrame:
    """``year, total_euros, records, sources`` for every year present.

    Summed per (year, source) first, then per year: the first shuffle spreads
    a year over its sources, and the distinct-source count needs no extra pass.
    """
    per_source = records.groupBy("year", "source").agg(
        F.sum("euros").alias("euros"), F.count(F.lit(1)).alias("records")
    )
    return per_source.groupBy("year").agg(
        F.sum("euros").cast("long").alias("total_euros"),
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("sources"),
    )


def best_year(records: DataFrame) -> DataFrame:
    """The year with the largest total, a tie going to the earlier year."""
    totals = records.groupBy("year").agg(F.sum("euros").cast("long").alias("total_euros"))
    return argmax_row(totals, "total_euros", [F.asc("year")])


def best_record(records: DataFrame) -> DataFrame:
    """The record with the largest amount; ties to the earlier year, then the first source name."""
    return argmax_row(records.select("source", "year", "euros"), "euros", [F.asc("year"), F.asc("source")])


def union_sources(records: DataFrame, sources_a: Sequence[str] | None, sources_b: Sequence[str] | None) -> DataFrame:
    """Records of group A followed by records of group B; a source in both appears twice."""
    return union_all(from_sources(records, sources_a), from_sources(records, sources_b))


def source_shares(records: DataFrame) -> DataFrame:
    """``year, source, euros, records, share``: each source's total in a year and its
    share of the year's total (null when the year's total is 0).

    Records are summed per (year, source) first; the year total is a window sum
    over those already-aggregated rows, so each year's shuffle carries one row
    per source rather than every record.
    """
    per_source = records.groupBy("year", "source").agg(
        F.sum("euros").cast("long").alias("euros"), F.count(F.lit(1)).alias("records")
    )
    year_total = F.sum("euros").over(Window.partitionBy("year"))
    share = F.when(year_total != 0, F.col("euros") / year_total)
    return per_source.withColumn("share", share)
