"""Weather history summaries: calendar year, yearly extremes and mean wind speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_year(weather: DataFrame, date_col: str = "date") -> DataFrame:
    """Append ``year``, the integer calendar year of ``date_col`` (null for a null date)."""
    return weather.withColumn("year", F.year(F.col(date_col)))


def yearly_summary(weather: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per ``keys`` and calendar year: hottest maximum, coldest minimum, record count
    and mean wind speed rounded half-to-even to 2 places.

    Rows without a date form one group with a null year; ``records`` counts
    non-null years, so it is 0 for that group. One shuffle on (keys, year),
    with partial aggregation before it.
    """
    return (
        with_year(weather)
        .groupBy(*keys, "year")
        .agg(
            F.max("temperaturemax").alias("max_temperaturemax"),
            F.min("temperaturemin").alias("min_temperaturemin"),
            F.count("year").alias("records"),
            F.bround(F.avg("avgwindspeed"), 2).alias("avg_windspeed"),
        )
    )


def filled_gaps(weather: DataFrame) -> DataFrame:
    """One row per station and date, each missing measurement filled from the last day that reported it.

    ``<measurement>_age`` is how many days old the value is, 0 if the day itself has one.
    Both are null before a station's first report. Of several values on one day the
    largest counts, for the minimum temperature the smallest. Rows without a date are
    left out, and dates without rows are not added.
    """
    choose = {"temperaturemin": F.min, "temperaturemax": F.max, "precipitation": F.max, "avgwindspeed": F.max}
    days = weather.where(F.col("date").isNotNull()).groupBy("station", "date").agg(*(pick(name).alias(name) for name, pick in choose.items()))
    so_far = Window.partitionBy("station").orderBy("date")
    reports = {name: F.last(F.when(F.col(name).isNotNull(), F.struct(F.col(name).alias("value"), "date")), ignorenulls=True).over(so_far) for name in choose}
    return days.withColumns(reports).select(
        "station",
        "date",
        *(F.col(name)["value"].alias(name) for name in choose),
        *(F.datediff("date", F.col(name)["date"]).alias(f"{name}_age") for name in choose),
    )


def global_extremes(weather: DataFrame, min_column: str, max_column: str) -> DataFrame:
    """One row: the smallest ``min_column`` and the largest ``max_column``, in one pass."""
    return weather.agg(
        F.min(min_column).cast("double").alias("min_temperature"),
        F.max(max_column).cast("double").alias("max_temperature"),
    )


MEASURES = ("temperaturemin", "temperaturemax", "precipitation", "avgwindspeed")


def station_coverage(weather: DataFrame) -> DataFrame:
    """Per station: ``years`` with at least one dated row, ``first_year``,
    ``last_year``, ``rows``, ``complete_rows`` (date and all four measurements
    present) and ``complete_share``.

    Rows are first counted per (station, year), so a station with a very long
    history is spread over reducers by year before the per-station step.
    """
    complete = F.col("date").isNotNull()
    for m in MEASURES:
        complete = complete & F.col(m).isNotNull()
    per_year = with_year(weather).groupBy("station", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(complete, F.lit(1))).alias("complete_rows")
    )
    return per_year.groupBy("station").agg(
        F.count("year").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("complete_rows").cast("long").alias("complete_rows"),
    ).withColumn("complete_share", F.col("complete_rows") / F.col("rows"))


def monthly_extremes(weather: DataFrame) -> DataFrame:
    """``station, month, max_temperaturemax, min_temperaturemin, precipitation, days``
    per station and calendar month (first day of the month); rows without a date
    are left out, repeated rows count as stored."""
    dated = weather.where(F.col("date").isNotNull())
    return dated.groupBy("station", F.trunc("date", "month").alias("month")).agg(
        F.max("temperaturemax").alias("max_temperaturemax"),
        F.min("temperaturemin").alias("min_temperaturemin"),
        F.sum("precipitation").alias("precipitation"),
        F.count(F.lit(1)).alias("days"),
    )


def longest_dry_spells(weather: DataFrame) -> DataFrame:
    """``station, first_day, last_day, days``: each station's longest run of dry days, the earliest of equals.

    A day is dry if it has a reported precipitation and none above or below zero.
    The window runs over one row per station and dry day.
    """
    reported = F.col("precipitation")
    dry = (
        weather.where("date IS NOT NULL")
        .groupBy("station", "date")
        .agg(F.max(F.abs(reported)).alias("wettest"))
        .where("wettest = 0")
    )
    # consecutive days have the same distance to their rank
    spell = F.date_sub("date", F.row_number().over(Window.partitionBy("station").orderBy("date"))).alias("spell")
    spells = dry.select("station", "date", spell).groupBy("station", "spell").agg(
        F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days")
    )
    longest = F.min(F.struct((-F.col("days")).alias("order"), "first_day", "last_day", "days")).alias("longest")
    return spells.groupBy("station").agg(longest).select("station", "longest.first_day", "longest.last_day", "longest.days")
