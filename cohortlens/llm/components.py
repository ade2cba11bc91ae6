"""Connected components of a link table, by repeatedly hanging neighbours on the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.common import stored


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node among them and itself.

    With both_ways, a node passes on its larger neighbours; otherwise itself
    and its smaller ones. Links run from the larger node a to the smaller b.
    """
    if both_ways:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        moved = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node that every linked node reaches; roots themselves are left out.

    links has the bigint columns a and b. The table is written after every
    round, and rounds end when no link moves; each round shortens all paths,
    so long chains take few.
    """
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, seen = stored(pairs, "component-links"), None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            return state.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
        state = stored(_hang(_hang(state, True), False), "component-links")
