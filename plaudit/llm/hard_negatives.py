"""Hard negatives of labelled vectors by shared candidate lists.

An anchor's positives are the best-scoring other vectors of its label; hard negatives
are vectors of other labels whose score comes close to a positive's.  Scores are inner
products of vectors scaled to whole numbers, so they are exact.

Anchors that point the same way form a cluster and share the work.  With c the cluster's
mean direction and b the largest angle between c and a member, no member can score
higher with a candidate x than |anchor| |x| cos(max(0, angle(c, x) - b)).  Candidates are
sorted by that bound once per cluster, and each member walks down the list until the
bound falls below the worst result it still needs: what it has found by then is certain
to be complete.

Candidates are packed into blocks of bounded size and every cluster meets every block,
each task having its own part of the list.  The best of all parts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.staging import written

BLOCK_ROWS = 4096
# Blocks that share a task's copy of the anchors once there are more blocks than cores.
BLOCKS_PER_TASK = 64
CLUSTER_ANCHORS = 256
# Directions that anchors are grouped by: so many anchors, drawn by the hash of their id.
DIRECTIONS = 64
STEP = 512
# Longer vectors have no exact inner products in double precision.
MAX_LENGTH = 2.0 ** 26

PACKED = "ids array<long>, labels array<long>, vectors binary"


def _scaled(scale: int):
    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            bounds, rows, vectors = lists.offsets.to_numpy(), [], []
            values = np.floor(scale * lists.values.to_numpy(zero_copy_only=False).astype(np.float64))
            for row in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
                vector = values[bounds[row]:bounds[row + 1]]
                # Also false where a component is null or not a number.
                if np.sqrt(vector @ vector) < MAX_LENGTH:
                    rows.append(row)
                    vectors.append(vector.astype(np.int32).tobytes())
            kept = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns[:3], pa.array(vectors, pa.binary())],
                                             names=["id", "label", "is_anchor", "vector"])
    return scaled


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in vectors), dtype=np.int32).reshape(len(vectors), width // 4)


def _packed(number: str):
    def packed(rows: pa.Table) -> pa.Table:
        matrix = _matrix(rows.column("vector").to_pylist())
        return pa.table({number: [rows.column(number)[0].as_py()], "ids": [rows.column("id").to_numpy()],
                         "labels": [rows.column("label").to_numpy()], "vectors": [matrix.tobytes()]})
    return packed


def _lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _units(matrix: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def _nearest_direction(directions: np.ndarray):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch.column(2).to_pylist()).astype(np.float64)
            width = min(matrix.shape[1], directions.shape[1])
            closest = (matrix[:, :width] @ directions[:, :width].T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(closest)], names=["id", "label", "vector", "direction"])
    return nearest


@dataclass
class Vectors:
    """A packed block of vectors."""

    ids: np.ndarray
    labels: np.ndarray
    matrix: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch, row: int, prefix: str) -> Vectors:
        ids, labels = (batch.column(f"{prefix}{name}")[row].values.to_numpy() for name in ("ids", "labels"))
        matrix = np.frombuffer(batch.column(f"{prefix}vectors")[row].as_buffer(), dtype=np.int32)
        return cls(ids, labels, matrix.reshape(len(ids), -1).astype(np.float64))


class Cluster:
    """Anchors that walk their candidate lists together, each with one or more searches.

    A search wants the ``count`` best candidates with scores from ``low`` to ``high``,
    of the anchor's label or of other labels.
    """

    def __init__(self, anchors: Vectors, owner: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same_label: bool):
        order = np.argsort(owner, kind="stable")
        self.anchors, self.order, self.owner = anchors, order, owner[order]
        self.low, self.high, self.count, self.same_label = low[order], high[order], count, same_label
        self.need = self.low.copy()
        self.found = np.zeros((3, 0), dtype=np.int64)   # search, score, id
        self.lengths = _lengths(anchors.matrix)
        units = _units(anchors.matrix, self.lengths)
        centre = units.sum(axis=0)
        self.centre = centre / (np.sqrt(centre @ centre) or 1)
        self.spread = np.arccos(np.clip(units @ self.centre, -1, 1)).max(initial=0)

    def _bounds(self, block: Vectors, width: int) -> np.ndarray:
        """What an anchor of length one can score at most with each candidate."""
        lengths = _lengths(block.matrix)
        away = np.arccos(np.clip(_units(block.matrix, lengths)[:, :width] @ self.centre[:width], -1, 1))
        # A little more than exact, for rounding.
        return lengths * np.cos(np.maximum(0, away - self.spread)) * (1 + 1e-9) + lengths * 1e-7

    def walk(self, block: Vectors) -> None:
        """Go down a block's candidates, best bounds first, as far as any member must."""
        width = min(self.anchors.matrix.shape[1], block.matrix.shape[1])
        bounds = self._bounds(block, width)
        order = np.argsort(-bounds)
        exact = np.float32 if self.lengths.max(initial=0) * _lengths(block.matrix).max(initial=0) < 1 << 24 else np.float64
        ours, theirs = self.anchors.matrix[:, :width].astype(exact), block.matrix[order, :width].astype(exact)
        ids, labels, bounds = block.ids[order], block.labels[order], bounds[order]
        for start in range(0, len(order), STEP):
            reach = self.lengths * bounds[start]
            going = np.unique(self.owner[reach[self.owner] >= self.need])
            if not len(going):
                return
            least = np.full(len(self.lengths), np.inf)
            np.minimum.at(least, self.owner, self.need)
            part = slice(start, start + STEP)
            scores = ours[going] @ theirs[part].T
            row, column = np.nonzero(scores >= least[going, None])
            anchor, score = going[row], scores[row, column].astype(np.int64)
            column += start
            fits = ((self.anchors.labels[anchor] == labels[column]) == self.same_label) & (self.anchors.ids[anchor] != ids[column])
            self._take(anchor[fits], score[fits], ids[column[fits]])

    def _take(self, anchor: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer scores to all searches of their anchors and keep the best."""
        first, last = np.searchsorted(self.owner, anchor), np.searchsorted(self.owner, anchor, side="right")
        offers = [self.found]
        for turn in range(int((last - first).max(initial=0))):
            search = np.minimum(first + turn, len(self.owner) - 1)
            wanted = (first + turn < last) & (score >= self.need[search]) & (score <= self.high[search])
            offers.append(np.stack([search[wanted], score[wanted], ids[wanted]]))
        found = np.concatenate(offers, axis=1)
        found = found[:, np.lexsort((found[2], -found[1], found[0]))]
        place = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
        self.found = found[:, place < self.count]
        full = found[:, place == self.count - 1]
        self.need[full[0]] = full[1]

    def results(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Number of the search as given, its anchor's id, and score and id of each find."""
        search, score, ids = self.found
        return self.order[search], self.anchors.ids[self.owner[search]], score, ids


def _each_cluster(batches: Iterator[pa.RecordBatch], start) -> Iterator[tuple[Cluster, pa.RecordBatch, int]]:
    """Clusters with the batch and row that began them, each after its walk over neighbouring rows' blocks."""
    number = current = None
    for batch in batches:
        for row in range(len(batch)):
            if batch.column("cluster")[row].as_py() != number:
                if current:
                    yield current
                number = batch.column("cluster")[row].as_py()
                current = start(batch, row)
            current[0].walk(Vectors.read(batch, row, ""))
    if current:
        yield current


def _find_positives(count: int):
    def start(batch: pa.RecordBatch, row: int):
        anchors = Vectors.read(batch, row, "anchor_")
        everyone = np.arange(len(anchors.ids))
        limits = np.full(len(everyone), np.inf)
        return Cluster(anchors, everyone, -limits, limits, count, same_label=True), batch.column("cluster")[row].as_py()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster, number in _each_cluster(batches, start):
            _, anchor, score, ids = cluster.results()
            yield pa.RecordBatch.from_arrays([pa.array([number] * len(ids), pa.int64()), *map(pa.array, (anchor, ids, score))],
                                             names=["cluster", "anchor_id", "positive_id", "positive_score"])
    return find


def _find_negatives(count: int, low: int, high: int):
    def start(batch: pa.RecordBatch, row: int):
        anchors, wanted = Vectors.read(batch, row, "anchor_"), batch.column("positives")[row].values
        anchor, positive, score = (wanted.field(i).to_numpy() for i in range(3))
        by_id = np.argsort(anchors.ids)
        owner = by_id[np.searchsorted(anchors.ids, anchor, sorter=by_id)]
        return (Cluster(anchors, owner, -(-low * score // 100).astype(np.float64), (high * score // 100).astype(np.float64),
                        count, same_label=False), positive, score)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster, positive, positive_score in _each_cluster(batches, start):
            search, anchor, score, ids = cluster.results()
            yield pa.RecordBatch.from_arrays(
                list(map(pa.array, (anchor, positive[search], positive_score[search], ids, score))),
                names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
    return find


def _best(rows: DataFrame, keys: list[str], found: str, count: int) -> DataFrame:
    """Rank what the tasks found for each key: higher scores first, then smaller ids."""
    order = Window.partitionBy(*keys).orderBy(F.desc(f"{found}_score"), f"{found}_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def _clusters(anchors: DataFrame) -> DataFrame:
    """Packed anchors of about one direction, ``CLUSTER_ANCHORS`` or so each."""
    sample = anchors.orderBy(F.xxhash64("id"), "id").select("vector").limit(DIRECTIONS).collect()
    directions = _matrix([bytes(row["vector"]) for row in sample] or [b""]).astype(np.float64)
    directions = _units(directions, _lengths(directions))
    placed = written(anchors.mapInArrow(_nearest_direction(directions), "id long, label long, vector binary, direction long"), "anchors")
    # A popular direction is dealt to several clusters.
    parts = placed.groupBy("direction").agg(F.ceil(F.count("*") / CLUSTER_ANCHORS).alias("parts"))
    cluster = F.col("direction") + DIRECTIONS * F.pmod(F.xxhash64("id"), F.col("parts"))
    return (placed.join(parts, "direction").select("id", "label", "vector", cluster.alias("cluster"))
            .groupBy("cluster").applyInArrow(_packed("cluster"), f"cluster long, {PACKED}")
            .toDF("cluster", "anchor_ids", "anchor_labels", "anchor_vectors"))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                        scale: int = 256) -> DataFrame:
    """Hard negatives of every anchor and positive, the closest first.

    Each component x counts as floor(``scale`` * x), and a score is the inner product.
    A positive is one of the anchor's ``positives`` best others of the same label; its
    negatives are the ``negatives`` best of other labels that score from ``low`` to
    ``high`` percent of it.  Ties go to the smaller id.

    Left out are rows with a null id, label or vector, with a component that is null or
    not finite, and with a scaled length of 2**26 or more.  Of rows with the same id one
    counts: the smallest by label, then vector.  A vector that is shorter than others is
    filled up with zeros.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).
    """
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                             F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), F.col(vector_column).alias("vector"))
              .dropna(subset=["id", "label"]))
    rows = written(usable.mapInArrow(_scaled(scale), "id long, label long, is_anchor boolean, vector binary")
                   .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    tasks = max(-(-blocks // BLOCKS_PER_TASK), min(blocks, vectors.sparkSession.sparkContext.defaultParallelism))
    packed = written(rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
                     .groupBy("block").applyInArrow(_packed("block"), f"block long, {PACKED}")
                     .withColumn("task", F.col("block") % tasks), "blocks")
    clusters = written(_clusters(rows.filter("is_anchor").select("id", "label", "vector")), "clusters")

    def met(searching: DataFrame) -> DataFrame:
        everywhere = searching.withColumn("task", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(tasks - 1).cast("long"))))
        return everywhere.join(packed.repartition(tasks, "task"), "task")
    found = met(clusters).mapInArrow(_find_positives(positives), "cluster long, anchor_id long, positive_id long, positive_score long")
    best = _best(found, ["anchor_id"], "positive", positives)
    wanted = best.groupBy("cluster").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("positives"))
    searching = written(clusters.join(wanted, "cluster"), "positives")
    found = met(searching).mapInArrow(_find_negatives(negatives, low, high),
                                      "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (_best(found, ["anchor_id", "positive_id"], "negative", negatives)
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score"))
