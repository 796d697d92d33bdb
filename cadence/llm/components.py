"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import ensure_checkpoint_dir


def _stars(links: DataFrame) -> DataFrame:
    """One round: hang each node's larger, then its smaller neighbours on the smallest one it sees."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("least"))
    joined = large.join(least, "a")
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(joined.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of links ``(a, b)``.

    Links join different nodes, the larger as ``a``. Each round is written to the
    session's checkpoint folder, so no round depends on an executor staying alive.
    Ends when every node hangs on one root that hangs on none.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select("a", "b").checkpoint()
    while True:
        after = _stars(links).checkpoint()
        changed = after.exceptAll(links).unionAll(links.exceptAll(after)).limit(1).count()
        links = after
        if not changed:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
