"""Connected components of links between ids, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches, as ``id, component``.

    ``links`` has two id columns; their order, repeats and links of an id with
    itself don't matter. An id that is the smallest of its component has no row.
    Rounds of pointing every neighbour first at the smallest id around a larger
    one, then around a smaller one, end when nothing changes; their number
    grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    a, b = (F.col(name) for name in links.columns)
    edges = links.filter(a != b).select(
        F.greatest(a, b).alias("id"), F.least(a, b).alias("to")).distinct().checkpoint()
    state = None
    while state != (state := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to"))).first()):
        around = edges.union(edges.select("to", "id"))
        smallest = around.groupBy("id").agg(F.least("id", F.min("to")).alias("root"))
        edges = (around.join(smallest, "id").filter("to > id")
                 .select(F.col("to").alias("id"), F.col("root").alias("to")).distinct())
        smallest = edges.groupBy("id").agg(F.min("to").alias("root"))
        edges = (edges.join(smallest, "id").filter("to != root").select("to", "root")
                 .union(smallest).distinct().toDF("id", "to").checkpoint())
    return edges.toDF("id", "component")
