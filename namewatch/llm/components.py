"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namewatch.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach.

    ``edges`` has ``a`` and ``b``.  Returns ``node`` and ``component`` for each
    node with an edge to another one.  In each round every node is replaced by
    its smallest neighbour or itself, which shrinks the graph until no edge is
    left; then the replacements are followed.
    """
    edges = written(edges.where("a <> b"), "edges")
    steps = []
    while not steps or not edges.isEmpty():
        ends = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("e")).select("e.*")
        least = written(ends.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("next")),
                        "nodes")
        steps.append(least)
        one, other = (least.select(F.col("node").alias(x), F.col("next").alias(f"next_{x}")) for x in "ab")
        edges = written(edges.join(one, "a").join(other, "b").where("next_a <> next_b")
                        .select(F.least("next_a", "next_b").alias("a"), F.greatest("next_a", "next_b").alias("b"))
                        .distinct(), "edges")

    def follow(found: DataFrame, step: DataFrame) -> DataFrame:
        step = step.select(F.col("node").alias("component"), "next")
        return (found.join(step, "component", "left")
                .select("node", F.coalesce("next", "component").alias("component")))

    return reduce(follow, steps[1:], steps[0].withColumnRenamed("next", "component"))
