"""Generic relational building blocks: ranking, top-k, arg-max and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``.

    ``orderBy().limit()`` plans as ``TakeOrderedAndProject``: every task keeps
    only its own best ``k`` rows, so no full sort or shuffle of the input
    happens. ``order`` must end in a unique key for the result to be unique.
    """
    return df.orderBy(*order).limit(k)


def with_rank(small: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number the rows of an already bounded table 1, 2, ... under ``order``.

    A window without partitioning gathers its input in one task, so this is
    only ever applied to the output of ``top_k`` or to another small table.
    """
    return small.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_ranked(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """``top_k`` with a 1-based rank column."""
    return with_rank(top_k(df, order, k), order, rank_col)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The best ``k`` rows of every group, with their rank inside the group.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each map task sends at most ``k`` rows per group:
    a hot group does not flood one reducer.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def argmax_row(df: DataFrame, value: str | Column, tie_breakers: Sequence[Column] = ()) -> DataFrame:
    """The row with the largest non-null ``value``; ties go to ``tie_breakers`` in order."""
    v = F.col(value) if isinstance(value, str) else value
    return top_k(df.where(v.isNotNull()), [v.desc(), *tie_breakers], 1)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; nulls never match.

    A plain column predicate (rather than a Python lambda) is pushed into the
    Parquet scan as a filter.
    """
    return df.where(F.col(column) == F.lit(value))


def union_all(*frames: DataFrame) -> DataFrame:
    """Bag union by column name: duplicates are kept and multiplicities add."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def group_count_where(df: DataFrame, condition: Column, group: str, count_col: str = "count") -> DataFrame:
    """Rows matching ``condition`` counted per ``group``; groups without a match are absent."""
    return df.where(condition).groupBy(group).agg(F.count(F.lit(1)).alias(count_col))
