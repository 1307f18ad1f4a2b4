"""Connected components of a link table by randomised contraction.

In every round each vertex points to the neighbour (or itself) with the least
hash, the hash being new in each round, and links are redrawn between the
vertices pointed to.  The graph shrinks by a constant factor per round on any
shape, so the number of rounds grows with the logarithm of its size, and all
of it stays in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashcast.llm.staging import Staging


def components(links: DataFrame, stage: Staging, name: str = "links") -> DataFrame:
    """``(id, component_id)`` for every id in ``links`` (a, b); component_id is the smallest id reachable.

    Repeated links, links of an id to itself and links in both directions are allowed.
    """
    links = stage.put(f"{name}-0", links.select("a", "b").where("a <> b").distinct())
    pointers, round_ = [], 0
    while not links.isEmpty():
        key = F.xxhash64("id", F.lit(round_))
        both = links.select(F.col("a").alias("src"), F.col("b").alias("id")).union(links.select("b", "a"))
        nearest = both.groupBy("src").agg(F.min(F.struct(key.alias("h"), F.col("id"))).alias("n"))
        own = F.struct(F.xxhash64("src", F.lit(round_)).alias("h"), F.col("src").alias("id"))
        step = nearest.select(F.col("src").alias("id"), F.least("n", own)["id"].alias("to"))
        step = stage.put(f"{name}-to-{round_}", step)
        pointers.append(step)
        redrawn = (
            links.join(step.select(F.col("id").alias("a"), F.col("to").alias("x")), "a")
            .join(step.select(F.col("id").alias("b"), F.col("to").alias("y")), "b")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
            .where("a <> b")
            .distinct()
        )
        round_ += 1
        links = stage.put(f"{name}-{round_}", redrawn)
        stage.drop(f"{name}-{round_ - 1}")
    if not pointers:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    found = pointers[0]
    for step in pointers[1:]:
        later = step.select(F.col("id").alias("to"), F.col("to").alias("next"))
        found = found.join(later, "to", "left").select("id", F.coalesce("next", "to").alias("to"))
    found = stage.put(f"{name}-ends", found)
    stage.drop(*[f"{name}-to-{i}" for i in range(round_)])
    least = found.groupBy("to").agg(F.min("id").alias("component_id"))
    return found.join(least, "to").select("id", "component_id")
