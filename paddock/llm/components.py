"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """For every id in the links (columns ``a`` and ``b``), the smallest id that it reaches: ``id``, ``component``.

    Each round points every id to its smallest neighbour and joins the links of
    ids that now point to the same one, so the links that remain become fewer
    until none is left. Rounds are few, as neighbours' ids are in no order.
    """
    links = staged(links.where("a <> b").select("a", "b").distinct(), "links")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = staged(ids.withColumn("component", F.col("id")), "labels")
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        smallest = staged(smallest, "smallest")
        labels = staged(labels.join(smallest, labels["component"] == smallest["a"], "left")
                        .select("id", F.coalesce("to", "component").alias("component")), "labels")
        one, two = (smallest.select(F.col("a").alias(c), F.col("to").alias(f"to_{c}")) for c in "ab")
        links = staged(links.join(one, "a").join(two, "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    return labels


