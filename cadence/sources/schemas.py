"""Declared schemas of the inputs, so that no job pays for schema inference."""

from pyspark.sql import types as T

# The 25 columns of the retail order-line export, in file order, plus the
# arrival time of the file that delivered the line.
ORDER_LINES = T.StructType(
    [
        T.StructField("ORDERNUMBER", T.LongType()),
        T.StructField("QUANTITYORDERED", T.IntegerType()),
        T.StructField("PRICEEACH", T.DoubleType()),
        T.StructField("ORDERLINENUMBER", T.IntegerType()),
        T.StructField("SALES", T.DoubleType()),
        T.StructField("ORDERDATE", T.StringType()),
        T.StructField("STATUS", T.StringType()),
        T.StructField("QTR_ID", T.IntegerType()),
        T.StructField("MONTH_ID", T.IntegerType()),
        T.StructField("YEAR_ID", T.IntegerType()),
        T.StructField("PRODUCTLINE", T.StringType()),
        T.StructField("MSRP", T.IntegerType()),
        T.StructField("PRODUCTCODE", T.StringType()),
        T.StructField("CUSTOMERNAME", T.StringType()),
        T.StructField("PHONE", T.StringType()),
        T.StructField("ADDRESSLINE1", T.StringType()),
        T.StructField("ADDRESSLINE2", T.StringType()),
        T.StructField("CITY", T.StringType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("POSTALCODE", T.StringType()),
        T.StructField("COUNTRY", T.StringType()),
        T.StructField("TERRITORY", T.StringType()),
        T.StructField("CONTACTLASTNAME", T.StringType()),
        T.StructField("CONTACTFIRSTNAME", T.StringType()),
        T.StructField("DEALSIZE", T.StringType()),
        T.StructField("ARRIVED_AT", T.TimestampNTZType()),
    ]
)

WEATHER = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("temperaturemin", T.DoubleType()),
        T.StructField("temperaturemax", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("avgwindspeed", T.DoubleType()),
    ]
)

YEARLY_SALES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("euros", T.IntegerType()),
    ]
)

# Labelled 2-D points as read from CSV: bound by position, header names ignored.
LABELLED_POINTS = T.StructType(
    [
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("LABEL", T.StringType()),
    ]
)

POINTS_3D = T.StructType(
    [
        T.StructField("a", T.DoubleType()),
        T.StructField("b", T.DoubleType()),
        T.StructField("c", T.DoubleType()),
    ]
)

REGRESSION_POINTS = T.StructType(
    [
        T.StructField("X", T.DoubleType()),
        T.StructField("label", T.DoubleType()),
    ]
)
