"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.storage import stored



def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edge table (a, b); root is the component's smallest node.

    Alternating star contraction: each node hands its neighbours on to the
    smallest one, first the larger neighbours, then the smaller, until every
    edge ends at a root.  The smallest neighbour is a partial aggregation and
    is stored before it is joined back, so Spark can split a hub's edges over
    many tasks.  The number of steps grows with the logarithm of a component.
    """
    links = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")), "smallest-neighbours")
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        outer = stored(larger.where("a != b").distinct(), "outer-stars")

        smallest = stored(outer.groupBy("a").agg(F.min("b").alias("root")), "smallest-neighbours")
        inner = (
            outer.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .unionByName(smallest.select("a", F.col("root").alias("b")))
        )
        contracted = stored(inner.where("a != b").distinct(), "links")
        state = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if contracted.agg(state).first() == links.agg(state).first():
            return contracted.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                contracted.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            )
        links = contracted
