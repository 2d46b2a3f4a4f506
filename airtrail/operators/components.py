"""Connected components of a link table, by alternating star operations.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest neighbour, until the links form stars. Rounds are joins and
aggregations; between them the links are written to the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtrail.sources.tables import stored


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each node's larger (or smaller) neighbours to its smallest one."""
    ends = F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v"))
    if larger:
        near = links.select(F.explode(F.array(*ends)).alias("l")).select("l.u", "l.v")
    else:
        near = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("least"))
    joined = near.join(least, "u")
    if larger:
        moved = joined.filter("v > u").select(F.col("v").alias("a"), F.least("u", "least").alias("b"))
    else:
        moved = joined.select(F.col("v").alias("a"), F.col("least").alias("b")).unionByName(
            least.select(F.col("u").alias("a"), F.col("least").alias("b"))
        )
    return moved.filter("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and the smallest ``root`` it reaches, for the nodes of ``links`` (``a``, ``b``) that have a smaller one."""
    links = stored(links.select("a", "b").filter("a != b").distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        links = stored(_star(_star(links, larger=True), larger=False), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
