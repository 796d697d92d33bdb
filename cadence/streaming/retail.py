"""Retail reports kept up to date from a folder that receives ``;`` CSV export files.

Every query reads the folder with Structured Streaming under the declared
order-line schema and keeps its progress and state in ``checkpoint``; a
restart with the same checkpoint resumes after the last committed file, so no
file is lost or counted twice. State holds one row per day (or year) seen, with
no watermark: a late line updates its old day whenever it arrives.

Sinks:

* snapshot -- the complete current result after every micro-batch; readers take the
  latest one, so they never see a half-written result. The target keeps the last
  ``KEPT_SNAPSHOTS``: each micro-batch takes the place of the oldest, so neither the
  table nor a read of it grows with the number of micro-batches;
* upsert   -- the same, where a micro-batch only tells the days it touched and the
  others are carried over from the snapshot before it;
* first    -- order lines that no earlier micro-batch wrote, added as one more partition;
* append   -- raw lines into a Parquet table through the file sink, whose
  commit log makes each file's rows appear exactly once.

``trigger`` is passed to ``DataStreamWriter.trigger``: the default
``{"availableNow": True}`` processes what has arrived and stops; use
``{"processingTime": "5 seconds"}`` for a query that keeps running.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import retail
from ..operators.orders import LINE_KEY
from ..sources.csv import export_reader_options
from ..sources.schemas import ORDER_LINES

AVAILABLE_NOW = {"availableNow": True}
# Results kept by the snapshot and upsert sinks; a reader must finish before this many more are written.
KEPT_SNAPSHOTS = 10


def export_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming order lines from the ``;`` CSV files arriving in ``folder``."""
    reader = spark.readStream.schema(ORDER_LINES).options(**export_reader_options())
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.csv(folder)


def _write_snapshot(result: DataFrame, batch_id: int, target: str, files: int) -> None:
    place = f"{target.rstrip('/')}/slot={batch_id % KEPT_SNAPSHOTS}"
    result.withColumn("batch_id", F.lit(batch_id)).repartition(files).write.mode("overwrite").parquet(place)


def snapshot_by_batch(target: str, files: int = 1) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink: write the micro-batch's complete result as one of the target's snapshots.

    A replayed micro-batch rewrites only its own snapshot, with the same rows.
    The results written this way are bounded (the top k days, one row per
    year), so each snapshot is written as ``files`` file(s). ``repartition``
    rather than ``coalesce``: the stateful aggregation upstream keeps all its
    tasks, and only its small output is moved.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_snapshot(batch, batch_id, target, files)

    return write


def upsert_by_day(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink for ``order_date, total_sales, lines`` rows that replace a day's earlier row.

    Each snapshot has one row for every day seen so far: the micro-batch's own, and the
    others from the snapshot before it. A stop in the middle of a write loses no day, and
    a replay starts from the same earlier snapshot.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        days = batch.withColumn("updated", F.lit(1))
        if batch_id:
            others = batch.sparkSession.read.parquet(target).where(F.col("slot") != batch_id % KEPT_SNAPSHOTS)
            before = _of_batch(others.where(F.col("batch_id") < batch_id))
            days = days.unionByName(before.withColumn("updated", F.lit(0)))
        latest = F.max_by(F.struct("total_sales", "lines"), "updated").alias("latest")
        _write_snapshot(days.groupBy("order_date").agg(latest).select("order_date", "latest.*"), batch_id, target, 1)

    return write


def first_deliveries(target: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink that adds each order line's first delivery as partition ``batch_id=<n>``.

    Of several deliveries in a micro-batch the earliest ARRIVED_AT counts. Lines that an
    earlier micro-batch wrote are left out, however long ago that was: every write reads
    the two key columns of the whole table, but keeps no state that could run out. A
    replayed micro-batch looks at earlier ones only and so writes the same rows again.
    Lines that lack a part of their key are left out.
    """
    rest = [name for name in ORDER_LINES.names if name not in (*LINE_KEY, "ARRIVED_AT")]

    def write(batch: DataFrame, batch_id: int) -> None:
        known_key = " and ".join(f"{name} is not null" for name in LINE_KEY)
        first = F.min(F.struct("ARRIVED_AT", *rest)).alias("first")
        new = batch.where(known_key).groupBy(*LINE_KEY).agg(first)
        if batch_id:
            written = batch.sparkSession.read.parquet(target).where(F.col("batch_id") < batch_id)
            new = new.join(written.select(*LINE_KEY), list(LINE_KEY), "left_anti")
        lines = new.select(*LINE_KEY, "first.*").select(*ORDER_LINES.names)
        lines.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")

    return write


def _start(frame: DataFrame, mode: str, sink, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = frame.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).foreachBatch(sink).start()


def start_top_days(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    measure: str = "total",
    k: int = 10,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    use_sql: bool = False,
) -> StreamingQuery:
    """Running top ``k`` days by total revenue (``measure="total"``) or by largest line
    (``"max_line"``); the target holds the current top ``k`` after every micro-batch.
    With ``use_sql`` the report is the SQL text of ``operators.retail.TOP_DAYS_SQL``
    over the streaming lines as a named relation."""
    lines = export_stream(spark, source, files_per_batch)
    if use_sql:
        top = retail.top_days_sql(lines, measure, k)
    elif measure == "total":
        top = retail.top_days_by_total(lines, k)
    elif measure == "max_line":
        top = retail.top_days_by_max_line(lines, k)
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return _start(top, "complete", snapshot_by_batch(target), checkpoint, trigger)


def start_revenue_by_year(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running ``year, total_sales, lines``; the complete table after every micro-batch."""
    yearly = retail.yearly_totals(export_stream(spark, source, files_per_batch))
    return _start(yearly, "complete", snapshot_by_batch(target), checkpoint, trigger)


def start_daily_revenue_upsert(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``order_date, total_sales, lines`` per day in ``target``.

    In update mode each micro-batch emits only the days it touched, with their
    running totals from state; the sink carries the other days over.
    """
    daily = retail.daily_totals(export_stream(spark, source, files_per_batch))
    return _start(daily, "update", upsert_by_day(target), checkpoint, trigger)


def start_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every line of every arriving file to the Parquet table ``target``, once.

    The table is partitioned by ``arrival_month`` (first day of the month of
    ARRIVED_AT), so reads of a period of arrivals only open that period's
    files while each micro-batch writes few files; the file sink's commit log
    makes each micro-batch's files visible exactly once.
    """
    arrival_month = F.trunc(F.to_date("ARRIVED_AT"), "month")
    lines = export_stream(spark, source, files_per_batch).withColumn("arrival_month", arrival_month)
    return (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("arrival_month")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_first_deliveries(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every order line to ``target`` once, however often the export delivers it.

    Export files must arrive in the order of ARRIVED_AT, as the first delivery written stays.
    """
    return _start(export_stream(spark, source, files_per_batch), "append", first_deliveries(target), checkpoint, trigger)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    """The order lines that an appending stream wrote, with the export's columns only."""
    return spark.read.parquet(target).select(*ORDER_LINES.fieldNames())


def _of_batch(snapshots: DataFrame, batch_id: int | None = None) -> DataFrame:
    """The snapshot of one micro-batch, by default the latest; which one that is gets
    decided by a scalar subquery when the DataFrame runs."""
    wanted = snapshots.select(F.max("batch_id")).scalar() if batch_id is None else F.lit(batch_id)
    return snapshots.where(F.col("batch_id") == wanted).drop("batch_id", "slot")


def read_snapshot(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame:
    """The result after micro-batch ``batch_id``, by default the latest committed one.

    Results older than the last ``KEPT_SNAPSHOTS`` are gone and give no rows.
    """
    return _of_batch(spark.read.parquet(target), batch_id)


def read_daily_table(spark: SparkSession, target: str) -> DataFrame:
    """The upserted per-day table: ``order_date, total_sales, lines``, one row per day."""
    return read_snapshot(spark, target)
