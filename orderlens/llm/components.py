"""Connected components of a link table, by alternating star contractions.

Every round hangs each node's neighbours on its smallest one, first for larger
neighbours and then for smaller ones, until only stars remain.  Nothing but a
row count and a checksum reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import stored


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    lowest = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(lowest, "a").where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(lowest.select("a", F.col("m").alias("b"))))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable from every linked node but the roots.

    ``links`` has bigint columns ``a`` and ``b``.  Loops and repeated links do no
    harm; nulls link nothing; an empty table gives an empty one.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)).distinct(), "links")
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
