"""Jobs over the ``yearly_sales`` records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import sales as ops
from ..sources.tables import read_table

TABLE = "yearly_sales"

# Year asked for when none is given.
DEFAULT_YEAR = 2019


def yearly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly sales records table."""
    return read_table(spark, data_dir, TABLE)


def sales_year_total(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR, sources: Sequence[str] | None = None
) -> DataFrame:
    """``year, sales_sum`` of one year over the chosen sources (default all)."""
    return ops.year_total(yearly_sales(spark, data_dir), year, sources)


def sales_best_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, total_euros`` of the year with the largest total."""
    return ops.best_year(yearly_sales(spark, data_dir))


def sales_best_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """``source, year, euros`` of the record with the largest amount."""
    return ops.best_record(yearly_sales(spark, data_dir))


def sales_totals_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, total_euros, records, sources`` for every year."""
    return ops.totals_by_year(yearly_sales(spark, data_dir))


def sales_sources_union(
    spark: SparkSession,
    data_dir: str,
    sources_a: Sequence[str] | None = None,
    sources_b: Sequence[str] | None = None,
) -> DataFrame:
    """Records of sources A plus records of sources B; ``None`` means every source."""
    return ops.union_sources(yearly_sales(spark, data_dir), sources_a, sources_b)


def sales_source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """``year, source, euros, records, share`` of every source in every year."""
    return ops.source_shares(yearly_sales(spark, data_dir))


# DuckDB statements stating what the jobs above return, over ``yearly_sales``.
YEAR_TOTAL_SQL = f"""
SELECT year, CAST(SUM(euros) AS BIGINT) AS sales_sum
FROM yearly_sales WHERE year = {DEFAULT_YEAR} GROUP BY year
"""

BEST_YEAR_SQL = """
SELECT year, CAST(SUM(euros) AS BIGINT) AS total_euros
FROM yearly_sales GROUP BY year ORDER BY total_euros DESC, year LIMIT 1
"""

BEST_RECORD_SQL = """
SELECT source, year, euros FROM yearly_sales ORDER BY euros DESC, year, source LIMIT 1
"""

TOTALS_BY_YEAR_SQL = """
SELECT year, CAST(SUM(euros) AS BIGINT) AS total_euros, COUNT(*) AS records,
       COUNT(DISTINCT source) AS sources
FROM yearly_sales GROUP BY year
"""

ALL_SOURCES_TWICE_SQL = """
SELECT source, year, euros FROM yearly_sales
UNION ALL
SELECT source, year, euros FROM yearly_sales
"""

SOURCE_SHARE_SQL = """
SELECT year, source, euros, records,
       CASE WHEN sum(euros) OVER (PARTITION BY year) <> 0
            THEN euros / sum(euros) OVER (PARTITION BY year) END AS share
FROM (SELECT year, source, CAST(SUM(euros) AS BIGINT) AS euros, COUNT(*) AS records
      FROM yearly_sales GROUP BY year, source)
"""
