"""Prime factorisation jobs over the ``factor_numbers`` table (id, n)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import factors as ops
from ..sources.tables import read_table

TABLE = "factor_numbers"


def prime_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """``id, n, factors`` for every row, repeated values included."""
    return ops.with_factors(read_table(spark, data_dir, TABLE).select("id", "n"))


def distinct_primes(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p``: every value in the factor lists of the non-null numbers, once, ascending."""
    numbers = read_table(spark, data_dir, TABLE).where("n IS NOT NULL").select("n").distinct()
    return ops.distinct_primes(ops.with_factors(numbers))


def prime_factor_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``p, rows, occurrences``: lists containing each factor, and its total count with repeats."""
    numbers = read_table(spark, data_dir, TABLE).where("n IS NOT NULL").groupBy("n").count()
    return ops.factor_frequency(ops.with_factors(numbers), "count")


# DuckDB statements stating what the jobs above return: trial division by every
# integer from 2 while its square fits in what is left of n.
PRIME_FACTORS_SQL = """
WITH RECURSIVE steps(id, rest, p, factors) AS (
    SELECT id, CAST(n AS BIGINT), CAST(2 AS BIGINT), CAST([] AS BIGINT[])
    FROM factor_numbers WHERE n >= 2
  UNION ALL
    SELECT id,
           CASE WHEN rest % p = 0 THEN rest // p ELSE rest END,
           CASE WHEN rest % p = 0 THEN p ELSE p + 1 END,
           CASE WHEN rest % p = 0 THEN list_append(factors, p) ELSE factors END
    FROM steps WHERE rest > 1 AND p * p <= rest
),
done AS (
    SELECT id, CASE WHEN rest > 1 THEN list_append(factors, rest) ELSE factors END AS factors
    FROM steps WHERE NOT (rest > 1 AND p * p <= rest)
)
SELECT t.id, t.n,
       CASE WHEN t.n IS NULL THEN NULL WHEN t.n < 2 THEN [CAST(1 AS BIGINT)] ELSE d.factors END AS factors
FROM factor_numbers t LEFT JOIN done d ON t.id = d.id
"""

DISTINCT_PRIMES_SQL = f"""
SELECT DISTINCT unnest(factors) AS p FROM ({PRIME_FACTORS_SQL}) ORDER BY p
"""

PRIME_FACTOR_FREQUENCY_SQL = f"""
SELECT p, COUNT(DISTINCT id) AS rows, COUNT(*) AS occurrences
FROM (SELECT id, unnest(factors) AS p FROM ({PRIME_FACTORS_SQL}))
GROUP BY p
"""
