"""Exact similarity join of documents under the Jaccard distance.

A document is the set of its distinct word shingles; two documents link when
their Jaccard similarity reaches a threshold.  The join works in the metric
space of these sets:

1. *Regions.*  Every single shingle is a pivot, and a document lies nearest to
   the pivots that it contains.  Pivots have one order for all documents, common
   shingles last, and a document's home is the region of its first pivot.  A
   linked document may lack a few of these shingles, so each document is
   replicated over its boundary: as many further regions, in order, as a
   linked document could miss.  Linked documents then always share a region.
2. *Recursion.*  Within a region, documents serve as pivots.  What lies within
   the threshold of a pivot is linked to it and needs no more comparison with
   its own component.  Regions that still hold several components go on to the
   next round with more pivots, until none is left.  Regions that share their
   documents also share their pivots, so that a document meets the same few in
   all of them.  Sizes and parities bound the distance from below and rule out
   most pairs before any set is read: with all shingles dealt to numbered
   buckets, each difference between two sets changes whether one bucket holds an
   odd number.

Equal sets are one node from the start.  Which shingles are common is counted
over all documents and kept in a table of fixed size; it only orders the pivots,
so a collision in it costs time and never a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import text_arrays
from plaudit.llm.components import connected_components
from plaudit.llm.staging import written
from plaudit.session import text_partitions

COMMON_BUCKETS = 1 << 22
# Parities of 256 buckets travel with each document through its regions, as columns of 64 bits.
SKETCH = [f"odd_{i}" for i in range(4)]
# A region with more documents makes its shingle common.
COMMON_DOCUMENTS = 32
# Pivots of a region in the first round, and how many times more in each further one.  A few pivots join most of
# a large group of near copies, which then needs no more comparison within itself.
FIRST_PIVOTS = 4
MORE_PIVOTS = 8


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, sorted distinct shingle hashes) of each text of a batch."""
    for texts in text_arrays.slices(batch.column(1)):
        data = text_arrays.LOWER[texts.data]
        starts, stops, first_word = text_arrays.word_bounds(texts)
        words = text_arrays.word_hashes(data, starts, stops)
        hashes, first = text_arrays.window_hashes(words, first_word, width)
        for i in range(len(first) - 1):
            yield texts.first + i, np.unique(hashes[first[i]:first[i + 1]])


def _home_and_boundary(hashes: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The first pivots of a set in the order of all pivots, as many as a linked set cannot all lack."""
    order = text_arrays.mixed(hashes + np.uint64(1)) >> np.uint64(1)
    order |= common[(order % np.uint64(COMMON_BUCKETS)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    size = len(hashes)
    boundary = size - (percent * size + 99) // 100 + 1 if size else 0
    return np.partition(order, boundary - 1)[:boundary] if boundary < size else order


def _first_pivots(width: int, percent: int):
    def pivots(batches):
        common = np.zeros(COMMON_BUCKETS, dtype=bool)
        for batch in text_arrays.portions(batches):
            found = [_home_and_boundary(hashes, percent, common) for _, hashes in shingle_sets(batch, width)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64))], names=["pivot"])
    return pivots


def common_shingles(texts: DataFrame, width: int, percent: int) -> np.ndarray:
    """Buckets of the shingles that many documents have among their first pivots.

    The table has ``COMMON_BUCKETS`` entries at any input size.
    """
    counts = written(texts.mapInArrow(_first_pivots(width, percent), "pivot long").groupBy("pivot").count()
                     .filter(F.col("count") > COMMON_DOCUMENTS)
                     .select(F.pmod("pivot", F.lit(COMMON_BUCKETS)).alias("bucket")).distinct(), "common").toPandas()
    common = np.zeros(COMMON_BUCKETS, dtype=bool)
    common[counts["bucket"]] = True
    return common


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(v) for v in values])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values).view(np.int64)))


def parities(hashes: np.ndarray) -> np.ndarray:
    """One bit per bucket, set where it holds an odd number of the hashes, in 64-bit words.

    The buckets are a power of two, at least 256 and at least four times as many as the hashes: two
    differences rarely meet in one bucket and cancel out.
    """
    buckets = max(64 * len(SKETCH), 4 << int(len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(buckets - 1)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _describe(width: int, percent: int, common: np.ndarray):
    def describe(batches):
        for batch in text_arrays.portions(batches):
            rows, sizes, prints, sketches, pivots = [], [], [], [], []
            for row, hashes in shingle_sets(batch, width):
                size = len(hashes)
                spread = text_arrays.mixed(hashes + np.uint64(1))
                rows.append(row)
                sizes.append(size)
                prints.append((hashes.sum(dtype=np.uint64), spread.sum(dtype=np.uint64)))
                sketches.append(parities(hashes))
                pivots.append(_home_and_boundary(hashes, percent, common))
            both = np.array(prints, dtype=np.uint64).view(np.int64).reshape(-1, 2)
            folded = np.array([np.bitwise_xor.reduce(words.reshape(-1, len(SKETCH))) for words in sketches],
                              dtype=np.int64).reshape(-1, len(SKETCH))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(rows)),
                pa.array(sizes, pa.int64()),
                pa.array(both[:, 0]), pa.array(both[:, 1]),
                _lists(sketches), _lists(pivots), *(pa.array(column) for column in folded.T),
            ], names=["id", "size", "print_a", "print_b", "parity", "pivots", *SKETCH])
    return describe


def _sets(width: int):
    def sets(batches):
        for batch in text_arrays.portions(batches):
            found = list(shingle_sets(batch, width))
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([row for row, _ in found])),
                                              _lists([hashes for _, hashes in found])], names=["node", "shingles"])
    return sets


def _folded(parity: Column, words: Column) -> Column:
    """Parities over half as many buckets, if there are more than ``words`` 64-bit words of them."""
    return F.when(F.size(parity) > words, F.zip_with(F.slice(parity, F.lit(1), words), F.slice(parity, words + 1, words),
                                                     lambda x, y: x.bitwiseXOR(y))).otherwise(parity)


def _could_link(a_size: Column, b_size: Column, apart: Column, percent: int) -> Column:
    """Sizes and a lower bound of the symmetric difference allow a link (never false for a linked pair)."""
    # With s the sum of sizes and d the size of the symmetric difference, the union is (s + d) / 2.
    return ((100 * F.least(a_size, b_size) >= percent * F.greatest(a_size, b_size))
            & (200 * apart <= (100 - percent) * (a_size + b_size + apart)))


def _parities_apart(a: Column, b: Column) -> Column:
    """In how many buckets the parities of two nodes differ."""
    words = F.least(F.size(a), F.size(b))
    return F.aggregate(F.zip_with(_folded(a, words), _folded(b, words), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                       F.lit(0), lambda total, x: total + x)


def _sketches_match(other: str, percent: int) -> Column:
    """A row's size and sketch allow a link with those in its struct column ``other``."""
    apart = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{other}.{c}"))) for c in SKETCH), F.lit(0))
    return _could_link(F.col("size"), F.col(f"{other}.size"), apart, percent)


class _Space:
    """Nodes (distinct sets) and the means to measure pairs of them."""

    def __init__(self, texts: DataFrame, nodes: DataFrame, pivots: DataFrame, width: int, percent: int):
        self.texts, self.nodes, self.pivots, self.width, self.percent = texts, nodes, pivots, width, percent
        self.sets = None

    def _read_sets(self, wanted: DataFrame) -> DataFrame:
        """Shingle sets of the wanted nodes; texts are read again only for new ones."""
        if self.sets is not None:
            wanted = wanted.join(self.sets.select("node"), "node", "left_anti")
        # Rows that repeat an id and its text give one set, or each pair would be measured once for every two rows.
        found = written(self.texts.join(wanted.withColumnRenamed("node", "id"), "id", "left_semi")
                        .mapInArrow(_sets(self.width), "node long, shingles array<long>").distinct(), "sets")
        self.sets = found if self.sets is None else self.sets.union(found)
        return self.sets

    def near(self, pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) that sizes and parities do not rule out."""
        side = {s: self.nodes.select(F.col("node").alias(s), F.col("size").alias(f"{s}_size"),
                                     F.col("parity").alias(f"{s}_parity")) for s in "ab"}
        return pairs.join(side["a"], "a").join(side["b"], "b").filter(
            _could_link(F.col("a_size"), F.col("b_size"), _parities_apart(F.col("a_parity"), F.col("b_parity")),
                        self.percent)).select("a", "b")

    def links(self, near: DataFrame) -> DataFrame:
        """The pairs (a, b) whose similarity reaches the threshold, measured exactly."""
        near = written(near, "near-pairs")
        if near.isEmpty():
            return near
        sets = self._read_sets(near.select(F.explode(F.array("a", "b")).alias("node")).distinct())
        shared = F.size(F.array_intersect("a_set", "b_set"))
        union = F.size("a_set") + F.size("b_set") - shared
        return written(near.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
                       .filter(100 * shared >= self.percent * union).select("a", "b"), "links")


def _region_members(pivots: DataFrame, nodes: DataFrame) -> DataFrame:
    """Region, node, size, sketch and head of regions with at least two nodes; the head is their first pivot.

    Nearly all regions have a single node.  They go while a row is no more than its
    region and its node; sizes and sketches join what is left.
    """
    placed = pivots.select(F.explode("pivots").alias("region"), "node").repartition(
        text_partitions(nodes.sparkSession), "region")
    heads = (placed.groupBy("region").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                          F.min(F.struct(F.xxhash64("node").alias("rank"), "node")).alias("head"))
             .filter("low < high").select("region", F.col("head.node").alias("head")))
    shared = written(placed.join(heads, "region"), "shared-regions")
    described = nodes.select("node", "size", *SKETCH)
    heads = nodes.select(F.col("node").alias("head"), F.struct("node", "size", *SKETCH).alias("described"))
    return (shared.join(described, "node").join(heads, "head").drop("head").withColumnRenamed("described", "head"))


def _join_regions(space: _Space) -> DataFrame:
    """(node, component) of all nodes that have a link."""
    members = written(_region_members(space.pivots, space.nodes), "regions")
    heads = (members.filter(F.expr("node != head.node") & _sketches_match("head", space.percent))
             .select(F.col("node").alias("a"), F.col("head.node").alias("b")).distinct())
    links = space.links(space.near(heads).groupBy("a").agg(F.min_by("b", F.xxhash64("b")).alias("b")))
    components = connected_components(links)
    members, pivots = members.drop("head"), FIRST_PIVOTS
    while True:
        placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = (placed.groupBy("region").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                              F.max("component").alias("high"))
                 .filter("low < high").select("region", "n"))
        # A node draws one number for all its regions; about as many as wanted are low enough in each.
        turn = F.pmod(F.xxhash64("node", F.lit(pivots)), F.lit(1 << 31)) / (1 << 31) * F.col("n") < pivots
        placed = written(placed.join(mixed, "region").withColumn("is_pivot", turn), "regions")
        if placed.isEmpty():
            return components
        other = placed.filter("is_pivot").select("region", F.struct("node", "component", "size", *SKETCH).alias("pivot"))
        pairs = (placed.join(other, "region")
                 .filter(F.expr("component != pivot.component AND (NOT is_pivot OR node < pivot.node)")
                         & _sketches_match("pivot", space.percent))
                 .select(F.col("node").alias("a"), F.col("pivot.node").alias("b")).distinct())
        found = space.links(space.near(pairs))
        if not found.isEmpty():
            links = links.union(found)
            components = connected_components(links)
        members = placed.filter("NOT is_pivot").select("region", "node", "size", *SKETCH)
        pivots *= MORE_PIVOTS


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar texts.

    Words are lower-cased (A-Z) runs without ASCII white space; a document's set
    holds its distinct runs of ``width`` words, or all its words as one when
    there are fewer.  Documents link when 100 * intersection >= percent * union.

    Returns (id, n_shingles, component_id), one row per input row; the component
    is the smallest id reachable by links.  A document without words has an
    empty set and is a component of its own.  Rows that repeat an id count as
    one document that holds each of their texts.  Other columns are not read.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    common = common_shingles(texts, width, percent)
    described = written(texts.mapInArrow(
        _describe(width, percent, common),
        "id long, size long, print_a long, print_b long, parity array<long>, pivots array<long>, "
        + ", ".join(f"{c} long" for c in SKETCH)), "described")
    prints = ["size", "print_a", "print_b"]
    filled = described.filter("size > 0")
    kept = filled.groupBy(*prints).agg(F.min("id").alias("node"))
    first = filled.join(kept.withColumnRenamed("node", "id"), [*prints, "id"], "left_semi").withColumnRenamed("id", "node")
    nodes = written(first.select("node", "size", "parity", *SKETCH).dropDuplicates(["node", "size"]), "nodes")
    components = _join_regions(_Space(texts, nodes, first.select("node", "pivots"), width, percent))
    classed = kept.join(components, "node", "left").select(
        *prints, F.coalesce("component", "node").alias("component_id"))
    return (described.select("id", *prints).join(classed, prints, "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id")))
