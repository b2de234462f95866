"""Connected components of an edge table that may be larger than any machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scour.llm.storage import stored


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace edges by links from each node to the smallest node that it is
    connected with by them."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
        if (root == before).all():
            break
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[linked], nodes[root[linked]]


def _contract(batches):
    """Spanning links of the edges of one partition, batch after batch."""
    a, b = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        a, b = spanning_links(np.concatenate([a, batch.column(0).to_numpy()]),
                              np.concatenate([b, batch.column(1).to_numpy()]))
    yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])


def connected(edges: DataFrame) -> DataFrame:
    """Component of every node of ``edges`` (a long, b long; no nulls): columns
    node and root, root being the component's smallest node.

    Alternates two steps until every node has one link, to its component's smallest node. Each links the neighbours of a
    node to its smallest neighbour: first the larger ones, then the smaller ones
    with the node itself. Smallest neighbours are pre-aggregated, so that a node
    with very many links is no single task's work. Before each step every
    partition replaces its own edges by spanning links. An empty edge table gives
    an empty result."""

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(pairs.where("a != b").distinct().mapInArrow(_contract, "a long, b long"), "components")

    def open_nodes(links: DataFrame) -> DataFrame:
        """Nodes with two lower neighbours, or with a lower and a higher one."""
        ends = links.select(F.col("a").alias("node"), F.col("b").alias("low")).union(links.select("b", F.lit(None)))
        return ends.groupBy("node").agg(F.min("low").alias("low"), F.max("low").alias("high"), F.max(F.col("low").isNull()).alias("root")).where(
            "low < high OR low IS NOT NULL AND root")

    links = linked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not open_nodes(links).isEmpty():
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("low"))
        links = linked(both.where("b > a").join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"),
                                                                                         F.col("low").alias("b")))
        down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = down.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        links = linked(down.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("low").alias("b"))
                       .union(least.select("node", "low")))
    roots = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    return roots.union(roots.select("root", "root")).distinct()
