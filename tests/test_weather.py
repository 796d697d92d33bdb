import datetime as dt

import pytest

from cadence.operators import weather as ops
from cadence.plans import weather
from cadence.sources.csv import write_csv
from cadence.sources.tables import read_table
from oracle import assert_same_rows, duck

CASES = [
    (weather.weather_station_yearly_summary, weather.STATION_YEARLY_SUMMARY_SQL),
    (weather.weather_global_extremes, weather.GLOBAL_EXTREMES_SQL),
    (weather.weather_with_year, weather.WEATHER_WITH_YEAR_SQL),
    (weather.weather_station_coverage, weather.STATION_COVERAGE_SQL),
    (weather.weather_longest_dry_spell, weather.LONGEST_DRY_SPELL_SQL),
    (weather.weather_filled_gaps, weather.FILLED_GAPS_SQL),
    (weather.monthly_weather_extremes, weather.MONTHLY_EXTREMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_csv_round_trip_and_yearly_summary(spark, request, tmp_path, folder):
    path = request.getfixturevalue(folder)
    out = str(tmp_path / "weather")
    write_csv(read_table(spark, path, weather.TABLE).repartition(3), out)
    loaded = weather.weather_csv_load(spark, out)
    types = [f.dataType.simpleString() for f in loaded.schema]
    assert types == ["string", "date", "double", "double", "double", "double"]
    con = duck(path)
    assert_same_rows(loaded, con, weather.WEATHER_SQL)
    assert_same_rows(weather.weather_yearly_summary(spark, out), con, weather.YEARLY_SUMMARY_SQL, ordered=True)


def test_mean_rounds_half_to_even_and_null_year_counts_zero(spark):
    rows = [
        ("s", dt.date(2010, 1, 1), 1.0, 5.0, 0.0, 0.125),
        ("s", dt.date(2010, 1, 2), 2.0, 7.0, 0.0, 0.125),
        ("s", dt.date(2011, 1, 1), -3.0, 4.0, 0.0, 0.375),
        ("s", dt.date(2011, 6, 1), None, None, 0.0, None),
        ("s", None, 0.5, 9.0, 0.0, 1.0),
    ]
    df = spark.createDataFrame(rows, "station string, date date, temperaturemin double, "
                                     "temperaturemax double, precipitation double, avgwindspeed double")
    got = {r.year: r for r in ops.yearly_summary(df).collect()}
    assert got[2010].avg_windspeed == 0.12 and got[2010].records == 2
    assert got[2011].avg_windspeed == 0.38 and got[2011].min_temperaturemin == -3.0
    assert got[None].records == 0 and got[None].max_temperaturemax == 9.0


def test_global_extremes_take_columns_as_arguments(spark):
    df = spark.createDataFrame([(1.0, 10.0), (-4.0, 3.0), (None, None)], "temperaturemin double, temperaturemax double")
    same = ops.global_extremes(df, "temperaturemax", "temperaturemax").collect()[0]
    split = ops.global_extremes(df, "temperaturemin", "temperaturemax").collect()[0]
    assert (same.min_temperature, same.max_temperature) == (3.0, 10.0)
    assert (split.min_temperature, split.max_temperature) == (-4.0, 10.0)


def test_declared_schema_skips_inference_with_same_rows(spark, odd_dir, tmp_path):
    from cadence.sources.schemas import WEATHER

    out = str(tmp_path / "w")
    write_csv(read_table(spark, odd_dir, weather.TABLE), out)
    assert_same_rows(weather.weather_csv_load(spark, out, schema=WEATHER), duck(odd_dir), weather.WEATHER_SQL)


def test_quotes_and_separators_survive_a_csv_round_trip(spark, tmp_path):
    from cadence.sources.csv import read_csv_typed
    from cadence.sources.schemas import LABELLED_POINTS

    # Made-up labels holding quotes, commas and a doubled quote.
    rows = [(1.0, 2.0, 'say "hi"'), (3.0, None, "a,b"), (None, 4.0, '""')]
    df = spark.createDataFrame(rows, LABELLED_POINTS)
    out = str(tmp_path / "q")
    write_csv(df, out)
    got = sorted(map(tuple, read_csv_typed(spark, out, LABELLED_POINTS, cache=False).collect()), key=str)
    assert got == sorted(rows, key=str)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_extremes_with_the_minimum_column(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = weather.weather_global_extremes(spark, path, min_column="temperaturemin")
    sql = "SELECT min(temperaturemin) AS min_temperature, max(temperaturemax) AS max_temperature FROM weather_history"
    assert_same_rows(got, duck(path), sql, ordered=True)
