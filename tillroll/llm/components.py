"""Connected components of a graph of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import stored

#: Links that one task solves in memory (16 bytes each). More are solved by joins, with the same result.
TASK_LINKS = 4_000_000


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links between ``a`` and ``b``, and the smallest node that each can reach."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    least = np.arange(len(nodes))
    while True:
        before = least.copy()
        np.minimum.at(least, before[a], before[b])
        np.minimum.at(least, before[b], before[a])
        while (least[least] != least).any():
            least = least[least]
        if (least == before).all():
            return nodes, nodes[least]


def _in_one_task(edges: DataFrame) -> DataFrame:
    def solve(batches):
        whole = pa.Table.from_batches(batches, pa.schema([("a", pa.int64()), ("b", pa.int64())]))
        nodes, least = smallest_reachable(whole["a"].to_numpy(), whole["b"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least)], ["node", "component"])

    return edges.coalesce(1).mapInArrow(solve, "node long, component long")


def _by_joins(edges: DataFrame) -> DataFrame:
    """Point the neighbours of each node to the smallest, the larger ones and then the smaller ones, until only stars are left."""
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        larger = stored(both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("_least"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("_least").alias("b"))
        edges = stored(smaller.filter("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), *(F.sum(F.col(c).cast("decimal(38,0)")) for c in "ab")).first()
        if now == before:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = now


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every node in ``links`` (``a``, ``b``, both long).

    Links to itself, repeated and null links change nothing; an empty table
    has no components.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    return _in_one_task(edges) if edges.count() <= TASK_LINKS else _by_joins(edges)
