"""Column expressions of the retail order lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layout of ORDERDATE in the export: unpadded month and day, e.g. 2/7/2004 0:00.
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"

# Prices are summed as exact decimals so that totals do not depend on the order
# in which partial sums meet, and equal totals stay equal for tie-breaking.
PRICE_DECIMAL = "decimal(24,8)"


def col_(c: str | Column) -> Column:
    """A column from a name, or the column itself."""
    return F.col(c) if isinstance(c, str) else c


def line_revenue(qty: str | Column = "QUANTITYORDERED", price: str | Column = "PRICEEACH") -> Column:
    """Quantity times unit price as a double; null when either is null.

    The export's own SALES column is not used: it is computed from the
    uncapped price and so differs whenever the price was capped.
    """
    return col_(qty).cast("double") * col_(price)


def exact_line_revenue(qty: str | Column = "QUANTITYORDERED", price: str | Column = "PRICEEACH") -> Column:
    """Quantity times unit price as a decimal, for exact sums."""
    return col_(qty).cast("decimal(10,0)") * col_(price).cast(PRICE_DECIMAL)


def revenue_total(qty: str | Column = "QUANTITYORDERED", price: str | Column = "PRICEEACH") -> Column:
    """Aggregate: summed revenue as a double, null when no line has a revenue."""
    return F.sum(exact_line_revenue(qty, price)).cast("double")


def order_day(text: str | Column = "ORDERDATE") -> Column:
    """Calendar date of an ORDERDATE text; null when the text does not parse."""
    return F.to_date(F.try_to_timestamp(col_(text), F.lit(ORDER_DATE_FORMAT)))


def order_day_prefilter(day: dt.date, text: str | Column = "ORDERDATE") -> Column:
    """A cheap filter on the raw text that keeps every line of ``day``.

    ``M`` and ``d`` accept one or two digits, so a day can be written in up to
    four ways; all of them are listed. The filter is a set of prefix tests, which
    Parquet scans evaluate against column statistics and dictionaries. It must be
    followed by the exact test on ``order_day``.
    """
    months = {f"{day.month}", f"{day.month:02d}"}
    days = {f"{day.day}", f"{day.day:02d}"}
    prefixes = sorted(f"{m}/{d}/{day.year:04d} " for m in months for d in days)
    cond = None
    for p in prefixes:
        test = col_(text).startswith(p)
        cond = test if cond is None else cond | test
    return cond
