"""Reports over whole orders: products bought together, current order lines and the summary with subtotals.

An order is an ORDERNUMBER; its lines are told apart by ORDERLINENUMBER. The export
delivers some lines again, sometimes with changed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.retail import exact_line_revenue, order_day
from ..sources.schemas import ORDER_LINES
from .retail import line_count

LINE_KEY = ("ORDERNUMBER", "ORDERLINENUMBER")

# Folders of the table that ``write_current_lines`` makes.
CURRENT, QUARANTINE = "current", "quarantine"
CURRENT_LINES = T.StructType([*ORDER_LINES.fields, T.StructField("order_date", T.DateType())])


def bought_together(lines: DataFrame) -> DataFrame:
    """``product, also_bought, orders, confidence, lift`` for every two products that share an order.

    ``confidence`` is the share of the product's orders that also have the other one;
    ``lift`` is how many times larger that is than the other one's share of all
    orders. Each pair appears in both directions. Repeated and re-delivered lines change
    nothing; lines without an order number or a product are left out.

    Pairs are formed inside an order only, from its distinct products, and counted in one
    direction before they are mirrored.
    """
    items = lines.select("ORDERNUMBER", "PRODUCTCODE").where("ORDERNUMBER is not null and PRODUCTCODE is not null").distinct()
    all_orders = items.select(F.count_distinct("ORDERNUMBER")).scalar()
    first, second = items.withColumnRenamed("PRODUCTCODE", "a"), items.withColumnRenamed("PRODUCTCODE", "b")
    pairs = first.join(second, "ORDERNUMBER").where("a < b").groupBy("a", "b").agg(line_count().alias("orders"))
    both_ways = pairs.select("orders", F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("product", "also_bought"))
    sizes = items.groupBy("PRODUCTCODE").agg(line_count().alias("n"))
    confidence = F.col("orders") / F.col("product_orders")
    return (
        both_ways.join(sizes.select(F.col("PRODUCTCODE").alias("product"), F.col("n").alias("product_orders")), "product")
        .join(sizes.select(F.col("PRODUCTCODE").alias("also_bought"), F.col("n").alias("also_orders")), "also_bought")
        .select("product", "also_bought", "orders", confidence.alias("confidence"), (confidence / (F.col("also_orders") / all_orders)).alias("lift"))
    )


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """Of every order line the delivery with the latest ARRIVED_AT, taken whole, with its ``order_date``.

    Lines that lack a part of their key are left out. Deliveries that arrived at the same
    time are ordered by their values, so the choice does not depend on the order of the rows.
    Each task keeps one delivery per line before the shuffle.
    """
    rest = [name for name in ORDER_LINES.names if name not in (*LINE_KEY, "ARRIVED_AT")]
    latest = F.max(F.struct("ARRIVED_AT", *rest)).alias("latest")
    known = lines.where(" and ".join(f"{name} is not null" for name in LINE_KEY))
    chosen = known.groupBy(*LINE_KEY).agg(latest).select(*LINE_KEY, "latest.*")
    return chosen.select(*ORDER_LINES.names, order_day().alias("order_date"))


def write_current_lines(lines: DataFrame, target: str) -> None:
    """Write every order line's latest delivery to the new folder ``target``, split into two tables.

    Lines with a quantity and a price go to the current lines, the others, which have no
    revenue, to the quarantine, even if an earlier delivery was complete. One job
    writes both, so together they hold every line exactly once.
    """
    usable = F.col("QUANTITYORDERED").isNotNull() & F.col("PRICEEACH").isNotNull()
    latest_deliveries(lines).withColumn("part", F.when(usable, CURRENT).otherwise(QUARANTINE)).write.partitionBy("part").parquet(target)


def _read_part(spark: SparkSession, target: str, part: str) -> DataFrame:
    stored = spark.read.schema(T.StructType([*CURRENT_LINES.fields, T.StructField("part", T.StringType())])).parquet(target)
    return stored.where(F.col("part") == part).drop("part")


def read_current_lines(spark: SparkSession, target: str) -> DataFrame:
    """The usable lines that ``write_current_lines`` wrote."""
    return _read_part(spark, target, CURRENT)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """The lines that it set aside."""
    return _read_part(spark, target, QUARANTINE)


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Revenue, orders and lines by every choice of COUNTRY, PRODUCTLINE and order year, from all three to none.

    ``all_countries``, ``all_product_lines`` and ``all_years`` mark the columns that a
    subtotal leaves out, which tells it from the group of lines that have no such value.

    Lines are first summed per order, so the eight groupings expand orders, not lines, and
    each order is counted once per group wherever its lines lie.
    """
    keys = {"COUNTRY": "all_countries", "PRODUCTLINE": "all_product_lines", "year": "all_years"}
    per_order = lines.groupBy("COUNTRY", "PRODUCTLINE", F.year(order_day()).alias("year"), "ORDERNUMBER").agg(
        F.sum(exact_line_revenue()).alias("revenue"), line_count().alias("lines")
    )
    return (
        per_order.cube(*keys)
        .agg(
            *((F.grouping(key) == 1).alias(name) for key, name in keys.items()),
            F.sum("revenue").cast("double").alias("total_sales"),
            F.count_distinct("ORDERNUMBER").alias("orders"),
            F.sum("lines").alias("lines"),
        )
        .select(*keys, *keys.values(), "total_sales", "orders", "lines")
    )
