"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwise.llm.workspace import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give every id in ``links`` (``a``, ``b``, both long) the ``root`` its component shares.

    Each round, every node joins the neighbour (or itself) that is first in an
    order made by hashing, and the links are rewritten between the joined
    nodes; a constant part of the nodes goes in each round, so long chains end
    after a logarithmic number of rounds and stars after two. Every step is an
    aggregate with partial sums or a join whose large side can be split, so a
    node with very many links does not gather them in one task. ``root`` is
    one id of the component, not always the smallest.
    """
    spark = links.sparkSession
    links = stored(links.where("a <> b").distinct(), "links")
    merges = []
    while not links.isEmpty():
        order = F.xxhash64("b", F.lit(len(merges)))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = both.groupBy("a").agg(F.min(F.struct(order.alias("at"), "b")).alias("best"))
        own = F.struct(F.xxhash64("a", F.lit(len(merges))).alias("at"), F.col("a").alias("b"))
        merge = stored(near.select(F.col("a").alias("id"), F.least("best", own)["b"].alias("root")), "merge")
        merges.append(merge)
        moved = links.join(merge.toDF("a", "ra"), "a").join(merge.toDF("b", "rb"), "b")
        links = stored(moved.where("ra <> rb").select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "links")
    if not merges:
        return spark.createDataFrame([], "id long, root long")
    roots = merges.pop()
    while merges:
        below = merges.pop().withColumnRenamed("root", "mid")
        above = roots.toDF("mid", "root")
        roots = below.join(above, "mid", "left").select("id", F.coalesce("root", "mid").alias("root"))
    return roots
