"""Weather jobs: over the ``weather_history`` table, or over its comma CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import weather as ops
from ..sources.csv import read_csv_inferred
from ..sources.tables import read_table

TABLE = "weather_history"


def weather_csv_load(spark: SparkSession, csv_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Comma CSV with a header; types inferred (station string, date date, measures double),
    or taken from ``schema`` (e.g. ``schemas.WEATHER``) to skip the inference pass."""
    return read_csv_inferred(spark, csv_path, schema=schema)


def weather_yearly_summary(spark: SparkSession, csv_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Yearly summary over all stations, read from the CSV export, ascending by year (null first)."""
    weather = read_csv_inferred(spark, csv_path, schema=schema)
    return ops.yearly_summary(weather).orderBy(F.asc_nulls_first("year"))


def weather_station_yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly summary for every station and year."""
    return ops.yearly_summary(read_table(spark, data_dir, TABLE), keys=["station"])


def weather_global_extremes(
    spark: SparkSession,
    data_dir: str,
    min_column: str = "temperaturemax",
    max_column: str = "temperaturemax",
) -> DataFrame:
    """Whole-table extremes; both default to the maximum temperature column."""
    return ops.global_extremes(read_table(spark, data_dir, TABLE), min_column, max_column)


def weather_with_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every weather row with its integer calendar ``year``."""
    return ops.with_year(read_table(spark, data_dir, TABLE))


def weather_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: years reported, first and last year, rows and the share of complete rows."""
    return ops.station_coverage(read_table(spark, data_dir, TABLE))


def weather_longest_dry_spell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest run of days without precipitation at every station."""
    return ops.longest_dry_spells(read_table(spark, data_dir, TABLE))


def weather_filled_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station's days, each missing measurement filled from the last day that reported it, with its age."""
    return ops.filled_gaps(read_table(spark, data_dir, TABLE))


def monthly_weather_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: hottest maximum, coldest minimum, total precipitation and rows."""
    return ops.monthly_extremes(read_table(spark, data_dir, TABLE))


# DuckDB statements stating what the jobs above return, over ``weather_history``.
_SUMMARY_COLUMNS_SQL = """
       max(temperaturemax) AS max_temperaturemax,
       min(temperaturemin) AS min_temperaturemin,
       count(year(date)) AS records,
       round_even(avg(avgwindspeed), 2) AS avg_windspeed
"""

YEARLY_SUMMARY_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, {_SUMMARY_COLUMNS_SQL}
FROM weather_history GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

STATION_YEARLY_SUMMARY_SQL = f"""
SELECT station, CAST(year(date) AS INTEGER) AS year, {_SUMMARY_COLUMNS_SQL}
FROM weather_history GROUP BY 1, 2
"""

GLOBAL_EXTREMES_SQL = """
SELECT min(temperaturemax) AS min_temperature, max(temperaturemax) AS max_temperature
FROM weather_history
"""

WEATHER_WITH_YEAR_SQL = "SELECT *, CAST(year(date) AS INTEGER) AS year FROM weather_history"

WEATHER_SQL = "SELECT * FROM weather_history"

STATION_COVERAGE_SQL = """
SELECT station, COUNT(DISTINCT year(date)) AS years,
       CAST(min(year(date)) AS INTEGER) AS first_year, CAST(max(year(date)) AS INTEGER) AS last_year,
       COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE date IS NOT NULL AND temperaturemin IS NOT NULL AND temperaturemax IS NOT NULL
                        AND precipitation IS NOT NULL AND avgwindspeed IS NOT NULL) AS complete_rows,
       complete_rows / rows AS complete_share
FROM weather_history GROUP BY station
"""

LONGEST_DRY_SPELL_SQL = """
WITH dry AS (
  SELECT station, date FROM weather_history WHERE date IS NOT NULL
  GROUP BY station, date HAVING MIN(precipitation) = 0 AND MAX(precipitation) = 0
), spells AS (
  SELECT station, MIN(date) AS first_day, MAX(date) AS last_day, CAST(COUNT(*) AS INTEGER) AS days
  FROM (SELECT station, date, date - CAST(ROW_NUMBER() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS spell FROM dry)
  GROUP BY station, spell
)
SELECT * FROM spells QUALIFY ROW_NUMBER() OVER (PARTITION BY station ORDER BY days DESC, first_day) = 1
"""

MONTHLY_EXTREMES_SQL = """
SELECT station, CAST(date_trunc('month', date) AS DATE) AS month,
       max(temperaturemax) AS max_temperaturemax, min(temperaturemin) AS min_temperaturemin,
       sum(precipitation) AS precipitation, COUNT(*) AS days
FROM weather_history WHERE date IS NOT NULL GROUP BY 1, 2
"""

_MEASUREMENTS = {"temperaturemin": "min", "temperaturemax": "max", "precipitation": "max", "avgwindspeed": "max"}

FILLED_GAPS_SQL = f"""
WITH days AS (SELECT station, date, {", ".join(f"{pick}({name}) AS {name}" for name, pick in _MEASUREMENTS.items())}
              FROM weather_history WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT station, date,
       {", ".join(f"last_value({name} IGNORE NULLS) OVER so_far AS {name}" for name in _MEASUREMENTS)},
       {", ".join(f"CAST(date - max(CASE WHEN {name} IS NOT NULL THEN date END) OVER so_far AS INTEGER) AS {name}_age" for name in _MEASUREMENTS)}
FROM days WINDOW so_far AS (PARTITION BY station ORDER BY date)
"""
