"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.sources.storage import new_output_dir, write_table


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a BIGINT, b BIGINT).

    ``component`` is the smallest node reachable. In each round every node joins the
    neighbour, or itself, that a fresh hash ranks first, and the links between the
    nodes joined are all that remains; so a long chain shrinks as fast as a star does.
    Each round is stored, and no group of links is ever gathered.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, new_output_dir(spark, "components"))

    links = stored(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = None
    for turn in range(10_000):
        if links.isEmpty():
            break
        ends = links.select(F.col("a").alias("node"), F.explode(F.array("a", "b")).alias("to")).union(
            links.select(F.col("b").alias("node"), F.explode(F.array("a", "b")).alias("to")))
        joined = stored(ends.groupBy("node").agg(F.min_by("to", F.xxhash64(F.lit(turn), "to")).alias("to")))
        a, b = joined.toDF("a", "to_a"), joined.toDF("b", "to_b")
        links = stored(links.join(a, "a").join(b, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct())
        if found is None:
            found = joined
        else:
            after = joined.toDF("to", "next")
            found = stored(found.join(after, "to", "left").select("node", F.coalesce("next", "to").alias("to")))
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    smallest = found.groupBy("to").agg(F.min("node").alias("component"))
    return stored(found.join(smallest, "to").select("node", "component"))
