"""Prime factor lists of an integer column and statistics over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.factors import prime_factors


def with_factors(numbers: DataFrame, n_col: str = "n") -> DataFrame:
    """Append ``factors``: ascending prime factors with repeats; [1] for n < 2, null for null."""
    return numbers.withColumn("factors", prime_factors(n_col))


def distinct_primes(factored: DataFrame) -> DataFrame:
    """``p``: every value occurring in some factor list, once, ascending."""
    # the outer form does not filter on the lists' size, which would factorise every number twice
    values = factored.select(F.explode_outer("factors").alias("p"))
    return values.distinct().where("p IS NOT NULL").orderBy("p")


def factor_frequency(factored: DataFrame, weight_col: str | None = None) -> DataFrame:
    """``p, rows, occurrences``: how many numbers contain p, and how often p occurs overall.

    ``weight_col`` says how many numbers share a list, by default one. Each list is first reduced
    to its distinct values with their multiplicity (lists hold at most 31 values),
    so a common factor such as 2 is counted with one partial aggregate per task.
    """
    weight = F.col(weight_col) if weight_col else F.lit(1)
    per_row = factored.select(F.explode_outer(F.array_distinct("factors")).alias("p"), "factors", weight.alias("weight")).where("p IS NOT NULL")
    with_mult = per_row.select("p", "weight", F.size(F.filter("factors", lambda x: x == F.col("p"))).alias("mult"))
    return with_mult.groupBy("p").agg(
        F.sum("weight").cast("long").alias("rows"), F.sum(F.col("mult") * F.col("weight")).cast("long").alias("occurrences")
    )
