"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.staging import written

# Links that one task contracts: some 50 MB of arrays, whatever the size of the graph.
BLOCK_LINKS = 1 << 20


def smallest_reachable(links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of an array of links (two columns) and for each the smallest node it reaches."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends, root = ends.reshape(-1, 2), np.arange(len(nodes))
    while True:
        roots = root[ends]
        if (roots[:, 0] == roots[:, 1]).all():
            return nodes, nodes[root]
        np.minimum.at(root, roots.max(axis=1), roots.min(axis=1))
        while (root[root] != root).any():
            root = root[root]


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie each node of a block of links to the smallest node that it reaches within the block."""
    links = [np.column_stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()]) for batch in batches]
    if links:
        node, low = smallest_reachable(np.concatenate(links))
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(low)], names=["node", "component"])


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows of."""
    both = links.union(links.select("low", "high")).toDF("node", "next")
    smallest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("low"))
    return (both.filter("next > node").join(smallest, "node")
            .select(F.col("next").alias("high"), "low"))


def _smaller_together(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    others = links.join(smallest, "high").filter("low > least").select(F.col("low").alias("high"), "least")
    return others.union(smallest).toDF("high", "low").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links``, a table of two columns of whole numbers.

    The component is its smallest node.  Blocks of ``BLOCK_LINKS`` links are
    contracted first, each by itself, which settles a graph of one block.  What
    several blocks share is settled by alternating two regroupings that shorten
    all paths until each component is a star around its smallest node; a node
    with very many neighbours is only ever aggregated or joined, never gathered.
    Self-links and nulls are ignored.
    """
    a, b = links.columns
    edges = written(links.filter(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).cast("long").alias("high"), F.least(a, b).cast("long").alias("low"))
                    .distinct(), "links")
    blocks = -(-edges.count() // BLOCK_LINKS)
    stars = written(edges.repartition(max(1, blocks)).mapInArrow(_contracted, "node long, component long"), "components")
    if blocks <= 1:
        return stars
    edges, seen = stars.filter("node != component").toDF("high", "low").distinct(), None
    while True:
        edges = written(_smaller_together(_towards_smallest(edges)), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("low").alias("node")).distinct()
    return written(edges.toDF("node", "component").union(roots.select("node", F.col("node").alias("component"))),
                   "components")
