import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadence.operators import retail as ops
from cadence.plans import retail as plans
from cadence.sources.csv import read_order_lines_export, write_csv
from cadence.sources.tables import read_table
from cadence.streaming import retail as streams
from oracle import assert_same_rows, duck

PARTS = 4


@pytest.fixture(scope="module")
def arrivals(spark, odd_dir):
    """The odd order lines cut into PARTS arrival-ordered chunks."""
    lines = read_table(spark, odd_dir, plans.TABLE)
    chunk = F.floor(F.percent_rank().over(Window.orderBy("ARRIVED_AT")) * PARTS).cast("int")
    return lines.withColumn("chunk", F.least(chunk, F.lit(PARTS - 1))).cache()


def deliver(arrivals, source, chunks):
    for i in chunks:
        part = arrivals.where(F.col("chunk") == i).drop("chunk").coalesce(1)
        write_csv(part, source, sep=";", mode="append")


def run(start, spark, source, target, checkpoint):
    query = start(spark, source, target, checkpoint)
    query.awaitTermination()
    assert query.exception() is None
    return query


def top_total(s, src, t, c):
    return streams.start_top_days(s, src, t, c, "total")


def top_max(s, src, t, c):
    return streams.start_top_days(s, src, t, c, "max_line")


CASES = [
    (top_total, streams.read_snapshot, plans.TOP_DAYS_BY_TOTAL_SQL),
    (top_max, streams.read_snapshot, plans.TOP_DAYS_BY_MAX_LINE_SQL),
    (streams.start_revenue_by_year, streams.read_snapshot, plans.REVENUE_BY_YEAR_SQL),
    (streams.start_daily_revenue_upsert, streams.read_daily_table, plans.DAILY_REVENUE_SQL),
    (streams.start_ingest, streams.read_ingested, plans.ORDER_LINES_SQL),
    (streams.start_first_deliveries, streams.read_ingested, plans.FIRST_DELIVERIES_SQL),
]


@pytest.mark.parametrize("start,read,sql", CASES, ids=["top_total", "top_max", "by_year", "upsert", "ingest", "first"])
def test_restart_neither_loses_nor_repeats_files(spark, arrivals, odd_dir, tmp_path, start, read, sql):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    deliver(arrivals, source, range(0, 2))
    run(start, spark, source, target, checkpoint)
    deliver(arrivals, source, range(2, PARTS))
    run(start, spark, source, target, checkpoint)
    run(start, spark, source, target, checkpoint)  # nothing new: no change
    assert_same_rows(read(spark, target), duck(odd_dir), sql)


def test_snapshots_do_not_pile_up(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "KEPT_SNAPSHOTS", 3)
    target = tmp_path / "daily"
    schema = "order_date string, total_sales double, lines long"
    write = streams.upsert_by_day(str(target))
    for batch in range(8):
        # one day without a date, one of its own and one that every batch changes
        write(spark.createDataFrame([(None, float(batch), 1), (f"day {batch}", 1.0, 1), ("always", float(batch), 1)], schema), batch)
    assert len(list(target.glob("slot=*"))) == 3
    days = streams.read_daily_table(spark, str(target)).collect()
    assert sorted((r.order_date or "", r.total_sales) for r in days) == sorted([("", 7.0), ("always", 7.0), *((f"day {n}", 1.0) for n in range(8))])
    assert streams.read_snapshot(spark, str(target), 6).count() == 9 and streams.read_snapshot(spark, str(target), 4).count() == 0


def test_replayed_batch_keeps_first_deliveries(spark, arrivals, odd_dir, tmp_path):
    target = str(tmp_path / "lines")
    write = streams.first_deliveries(target)
    for batch in (0, 1, 1, 2, 3, 3):
        write(arrivals.where(F.col("chunk") == batch).drop("chunk"), batch)
    assert_same_rows(streams.read_ingested(spark, target), duck(odd_dir), plans.FIRST_DELIVERIES_SQL)


def test_first_phase_equals_batch_over_delivered_files(spark, arrivals, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    deliver(arrivals, source, range(0, 2))
    run(streams.start_daily_revenue_upsert, spark, source, target, checkpoint)
    batch = ops.daily_totals(read_order_lines_export(spark, source))
    got = sorted(map(tuple, streams.read_daily_table(spark, target).collect()), key=str)
    assert got == sorted(map(tuple, batch.collect()), key=str)


def test_replayed_upsert_batch_leaves_table_unchanged(spark, tmp_path):
    target = str(tmp_path / "daily")
    rows = [("2/20/2004 0:00", 37, 100.0), ("2/20/2004 0:00", 47, 100.0), ("2/21/2004 0:00", 1, 2.5)]
    lines = spark.createDataFrame(rows, "ORDERDATE string, QUANTITYORDERED int, PRICEEACH double")
    batch = ops.daily_totals(lines)
    write = streams.upsert_by_day(target)
    write(batch, 0)
    first = sorted(map(tuple, streams.read_daily_table(spark, target).collect()))
    write(batch, 0)
    assert sorted(map(tuple, streams.read_daily_table(spark, target).collect())) == first
    later = ops.daily_totals(spark.createDataFrame([("2/21/2004 0:00", 2, 2.5)], lines.schema))
    write(later, 1)
    table = streams.read_daily_table(spark, target).collect()
    got = {r.order_date.isoformat(): (r.total_sales, r.lines) for r in table}
    assert got == {"2004-02-20": (8400.0, 2), "2004-02-21": (5.0, 1)}


def test_each_micro_batch_leaves_its_own_snapshot(spark, arrivals, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    first = str(tmp_path / "first")
    deliver(arrivals, first, [0])
    deliver(arrivals, source, [0])
    run(top_total, spark, source, target, checkpoint)
    deliver(arrivals, source, [1])
    run(top_total, spark, source, target, checkpoint)

    def rows(df):
        return [tuple(r) for r in df.collect()]

    history = spark.read.parquet(target).select("batch_id").distinct().collect()
    assert sorted(r.batch_id for r in history) == [0, 1]
    want_first = ops.top_days_by_total(read_order_lines_export(spark, first))
    want_latest = ops.top_days_by_total(read_order_lines_export(spark, source))
    order = [F.desc("total_sales"), F.asc("order_date")]
    assert rows(streams.read_snapshot(spark, target, 0).orderBy(*order)) == rows(want_first)
    assert rows(streams.read_snapshot(spark, target).orderBy(*order)) == rows(want_latest)


@pytest.mark.parametrize("measure", ["total", "max_line"])
def test_sql_formulation_matches_on_batch_and_stream(spark, arrivals, tmp_path, measure):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    deliver(arrivals, source, range(PARTS))
    batch = read_order_lines_export(spark, source)
    api = ops.top_days_by_total(batch) if measure == "total" else ops.top_days_by_max_line(batch)
    want = [tuple(r) for r in api.collect()]
    assert [tuple(r) for r in ops.top_days_sql(batch, measure).collect()] == want
    query = streams.start_top_days(spark, source, target, checkpoint, measure, use_sql=True)
    query.awaitTermination()
    name = api.columns[1]
    got = streams.read_snapshot(spark, target).orderBy(F.desc(name), "order_date")
    assert [tuple(r) for r in got.collect()] == want


def test_ingest_prunes_by_arrival_month(spark, arrivals, tmp_path):
    source, target, checkpoint = (str(tmp_path / n) for n in ("in", "out", "state"))
    deliver(arrivals, source, [0])
    run(streams.start_ingest, spark, source, target, checkpoint)
    table = spark.read.parquet(target)
    month = table.select(F.min("arrival_month")).collect()[0][0]
    one_month = table.where(F.col("arrival_month") == F.lit(month))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrival_month" in plan
    delivered = arrivals.where(F.col("chunk") == 0)
    assert one_month.count() == delivered.where(F.trunc(F.to_date("ARRIVED_AT"), "month") == F.lit(month)).count()


def test_batch_stopped_while_writing_loses_no_day(spark, tmp_path):
    target = tmp_path / "daily"
    schema = "order_date string, total_sales double, lines long"
    write = streams.upsert_by_day(str(target))
    write(spark.createDataFrame([("2004-02-20", 1.0, 1), ("2004-02-21", 2.0, 1)], schema), 0)
    # what a killed writer leaves: its own folder with uncommitted task output
    (target / "slot=1" / "_temporary" / "0").mkdir(parents=True)
    days = lambda: {r.order_date: r.total_sales for r in streams.read_daily_table(spark, str(target)).collect()}
    assert days() == {"2004-02-20": 1.0, "2004-02-21": 2.0}
    write(spark.createDataFrame([("2004-02-21", 5.0, 2)], schema), 1)
    assert days() == {"2004-02-20": 1.0, "2004-02-21": 5.0}
