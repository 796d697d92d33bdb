import pytest

from cadence.__main__ import main
from cadence.plans import retail
from oracle import assert_same_rows, duck


def test_runner_writes_a_job_result(spark, sf_dir, tmp_path):
    out = str(tmp_path / "daily")
    assert main(["daily_revenue", sf_dir, out]) == 0
    assert_same_rows(spark.read.parquet(out), duck(sf_dir), retail.DAILY_REVENUE_SQL)
    with pytest.raises(Exception):
        main(["daily_revenue", sf_dir, out])


def test_runner_reads_export_files(spark, odd_dir, tmp_path):
    from cadence.sources.csv import write_csv

    export, out = str(tmp_path / "export"), str(tmp_path / "top")
    write_csv(retail.order_lines(spark, odd_dir).repartition(3), export, sep=";")
    assert main(["retail_top_days_by_total", export, out, "--format", "csv"]) == 0
    got = spark.read.schema("order_date date, total_sales double").option("header", True).csv(out)
    assert_same_rows(got, duck(odd_dir), retail.TOP_DAYS_BY_TOTAL_SQL)
