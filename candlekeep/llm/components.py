"""Connected components of a graph of links, by passing on the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekeep.llm.texts import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every end of ``links`` (a, b); a component is named by its smallest id.

    Each round takes the smallest name among a node's neighbours, then that name's own name, so
    the rounds grow with the logarithm of the longest path. Rounds are written, not recomputed."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct())
    names = materialize(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")))
    while True:
        near = both.join(names, both["b"] == names["id"]).groupBy("a").agg(F.min("component").alias("near"))
        closer = materialize(
            names.join(near, names["id"] == near["a"]).select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        )
        named = closer.select(F.col("id").alias("of"), F.col("component").alias("name"))
        after = materialize(closer.join(named, closer["component"] == named["of"]).select("id", F.col("name").alias("component"), "before"))
        names = after.select("id", "component")
        if after.where("component != before").isEmpty():
            return names
