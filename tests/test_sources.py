"""Files read and written exactly as they are."""

import pytest

from cadence.sources.csv import read_order_lines_export, write_csv
from cadence.sources.schemas import ORDER_LINES


def test_csv_keeps_spaces(spark, tmp_path):
    values = [" Fatal ", "   ", "x ", " y"]
    write_csv(spark.createDataFrame([(v, 1) for v in values], "label string, n int"), f"{tmp_path}/out")
    read = spark.read.option("header", True).csv(f"{tmp_path}/out").collect()
    assert sorted(r.label for r in read) == sorted(values)


def test_export_columns_are_bound_by_name(spark, sf_dir, tmp_path):
    lines = spark.read.parquet(f"{sf_dir}/order_lines.parquet").limit(50)
    write_csv(lines.select(*reversed(ORDER_LINES.names)), f"{tmp_path}/reversed", sep=";")
    read = read_order_lines_export(spark, f"{tmp_path}/reversed")
    assert read.columns == ORDER_LINES.names
    assert sorted(map(str, read.collect())) == sorted(map(str, lines.select(*ORDER_LINES.names).collect()))
    write_csv(lines.withColumnRenamed("STATUS", "STATE_OF_ORDER"), f"{tmp_path}/renamed", sep=";")
    with pytest.raises(Exception, match="(?i)header"):
        read_order_lines_export(spark, f"{tmp_path}/renamed").collect()
