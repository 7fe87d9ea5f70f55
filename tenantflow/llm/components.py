"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantflow.llm.tables import settled


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Give every node of an edge the smallest node it can reach: ``node``, ``component``.

    Each pass merges every node into the neighbour that comes first. In two
    passes of three the smallest node does, which ends a star at once; in the
    third the order is drawn by chance, so even a long chain shrinks by a
    constant factor.
    Neighbours are reduced by a minimum, which Spark combines before the
    shuffle; a hub with millions of edges never meets them in one task.
    Edges with a null end and loops are ignored. No edges: no rows.
    """
    live = edges.select(F.col(left).alias("a"), F.col(right).alias("b")) \
        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct()
    live = settled(live)
    label = live.select(F.col("a").alias("node"), F.col("a").alias("at")).limit(0)
    turn = 0
    while not live.isEmpty():
        chance = turn % 3 == 2
        place = lambda c: F.struct((F.xxhash64(F.lit(turn), c) if chance else F.lit(0)).alias("h"), c.alias("n"))
        both = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        into = both.groupBy("a").agg(F.min(place(F.col("b"))).alias("m")) \
            .select("a", F.least("m", place(F.col("a")))["n"].alias("to"))
        into = settled(into)
        if turn == 0:
            label = into.select(F.col("a").alias("node"), F.col("to").alias("at"))
        else:
            label = label.join(into.withColumnRenamed("a", "at"), "at", "left") \
                .select("node", F.coalesce("to", "at").alias("at"))
            label = settled(label)
        live = live.join(into.withColumnRenamed("to", "x"), "a") \
            .join(into.select(F.col("a").alias("b"), F.col("to").alias("y")), "b") \
            .select(F.col("x").alias("a"), F.col("y").alias("b")).where("a <> b").distinct()
        live = settled(live)
        turn += 1
    least = label.groupBy("at").agg(F.min("node").alias("component"))
    return label.join(least, "at").select("node", "component")


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the edges (a, b) within one task, and the smallest node each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while len(a):
        least = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, least)
        np.minimum.at(new, right, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return nodes, nodes[label]
