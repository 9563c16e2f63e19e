"""Connected components of large, skewed link tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidata.llm.tables import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of `links` that is not its component's smallest.

    Union-find in rounds over the whole table: every node points to its
    smallest smaller neighbour, its other neighbours are linked to that one,
    and pointers skip to where they lead.  A hub of many links is met as a
    neighbour only, so no task gathers them.  Self links and nulls are ignored.
    """
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).where(F.col(a) != F.col(b)).distinct()
    while True:
        edges = stored(edges, "links")
        lowest = stored(edges.groupBy("node").agg(F.min("parent").alias("component")), "pointers")
        others = edges.join(lowest, "node").where("parent > component").select(F.col("parent").alias("node"), F.col("component").alias("parent"))
        above = lowest.select(F.col("node").alias("component"), F.col("component").alias("_above"))
        skipped = lowest.join(above, "component", "left")
        moved = stored(
            others.withColumn("_moved", F.lit(True)).union(
                skipped.select("node", F.coalesce("_above", "component"), F.col("_above").isNotNull())),
            "moved-links",
        )
        if moved.where("_moved").isEmpty():
            return lowest
        edges = moved.select("node", "parent").distinct()
