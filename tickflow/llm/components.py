"""Connected components of a graph given as a frame of edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.session import materialize


def _fingerprint(links: DataFrame):
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()


def least_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node of the edges that reaches a lesser one, and the least node that it reaches.

    It reduces the edges that one task has found, before they are connected with those of others.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    label = np.arange(len(nodes))
    while len(a):
        a, b = label[a], label[b]
        a, b = np.maximum(a, b)[a != b], np.minimum(a, b)[a != b]
        np.minimum.at(label, a, b)
        while (label[label] != label).any():
            label = label[label]
    lesser = label != np.arange(len(nodes))
    return nodes[lesser], nodes[label[lesser]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``a``, ``b``: BIGINT) the least node it reaches.

    Returns ``node``, ``component`` for every node that reaches a lesser one:
    a component's least node and nodes without an edge to another node do
    not appear.  Edges with a null end are ignored.  Each round links the
    lesser neighbours of a node to the least of them, and then lets each link
    skip the node that it points at, until every node points straight at its
    component's least node.  The number of rounds grows with the logarithm of
    the longest path.  A round takes three shuffles, since what the driver keeps
    of plans, stages and tasks adds up over the rounds.  It is written to the
    checkpoint folder, so no lineage builds up and a lost executor costs one
    round at most.
    """
    links = materialize(edges.filter("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct())
    state = _fingerprint(links)
    lesser = Window.partitionBy("v").orderBy("u")
    while True:
        ranked = links.select("v", "u", F.first("u").over(lesser).alias("least"), F.lag("u").over(lesser).alias("previous"))
        stars = ranked.filter("previous is null or previous <> u").select(
            F.when(F.col("u") == F.col("least"), F.col("v")).otherwise(F.col("u")).alias("v"), F.col("least").alias("u")
        )
        target = stars.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("next"))
        links = materialize(stars.join(target, stars.u == target.node, "left").select("v", F.coalesce("next", "u").alias("u")))
        reached = _fingerprint(links)
        if reached == state:
            return links.select(F.col("v").alias("node"), F.col("u").alias("component"))
        state = reached
