"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b), root being the smallest node it reaches.

    In each round every root hooks onto the smallest root it has a link to,
    chains of hooks are followed to their end by doubling, and the links are
    contracted. Each round at least halves the roots that still have links.
    """
    ends = F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    links = scratch.save(links.select(*ends).where("hi <> lo").distinct())
    roots = links.select(F.explode(F.array("hi", "lo")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        hooks = scratch.save(links.groupBy("hi").agg(F.min("lo").alias("to")))
        while True:
            onward = hooks.select(F.col("hi").alias("to"), F.col("to").alias("further"))
            if hooks.join(onward, "to", "left_semi").isEmpty():
                break
            hooks = scratch.save(
                hooks.join(onward, "to", "left").select("hi", F.coalesce("further", "to").alias("to"))
            )
        moved = roots.join(hooks, roots["root"] == hooks["hi"], "left")
        roots = scratch.save(moved.select("node", F.coalesce("to", "root").alias("root")))
        left = links.join(hooks, "hi").select(F.col("to").alias("a"), "lo")
        both = left.join(hooks.select(F.col("hi").alias("lo"), F.col("to").alias("b")), "lo", "left")
        links = scratch.save(
            both.select("a", F.coalesce("b", "lo").alias("b")).select(*ends).where("hi <> lo").distinct()
        )
    return roots
