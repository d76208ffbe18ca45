"""Removal of lines that several documents share, reversible document by document.

A line's key is the line without ASCII white space at its ends and with A-Z in lower
case.  A key that several documents hold stays only in the one with the smallest id.

``LineIndex`` keeps three tables that change together:

* ``references``: which document holds which key, as 128-bit hashes;
* ``filters``: the keys seen so far, in one cuckoo filter per shard of all hashes;
* ``counts``: the exact number of documents and the smallest id of each shared key.

Keys meet the filter of their shard first.  Most lines stand in one document only and
end there; what the filter has seen before may be shared, or a chance match, and is
counted exactly from the references.  So a new delivery of documents reads exact counts
for its repeated lines only.  Removed documents are taken off the counts, and keys that
no document holds any more leave the filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from plaudit.llm.cuckoo import BUCKETS, CuckooFilter
from plaudit.llm.staging import written
from plaudit.session import text_partitions
from plaudit.sources.commits import CommittedTables

SPACE = b" \t\n\v\f\r"
MIN_CHARS = 10
# Documents without an id count as one that comes after all others.
NO_ID = (1 << 63) - 1
# A shard's filter has room for about twice as many keys in its first table.
KEYS_PER_SHARD = 1 << 14
KEY = ["key_a", "key_b"]


def _schema(*names: str, **others) -> StructType:
    return StructType([StructField(n, LongType()) for n in names] + [StructField(n, t) for n, t in others.items()])


TABLES = {"references": _schema("doc", *KEY, "version"),
          "removals": _schema("doc", "version"),
          "counts": _schema(*KEY, "documents", "first_doc", "version"),
          "filters": _schema("shard", shards=IntegerType(), filter=BinaryType())}


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Hash of a line's key; none for a key of fewer characters."""
    key = line.strip(SPACE).lower()
    # A character takes four bytes at most.
    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _key_arrays(keys: list[bytes]) -> list[pa.Array]:
    halves = np.frombuffer(b"".join(keys), dtype=">i8").astype(np.int64).reshape(-1, 2)
    return [pa.array(halves[:, 0]), pa.array(halves[:, 1])]


def _references(min_chars: int):
    def references(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, keys = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = {line_key(line, min_chars) for line in (text.as_py() or b"").split(b"\n")} - {None}
                docs.extend([doc] * len(found))
                keys.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), *_key_arrays(keys)], names=["doc", *KEY])
    return references


def _met_in_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each key once per batch, with whether several documents of the batch hold it."""
    for batch in batches:
        doc, a, b = (batch.column(i).to_numpy() for i in range(3))
        order = np.lexsort((doc, b, a))
        doc, a, b = doc[order], a[order], b[order]
        starts = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])) if len(a) else order
        ends = np.append(starts[1:], len(a)) - 1
        yield pa.RecordBatch.from_arrays([pa.array(a[starts]), pa.array(b[starts]), pa.array(doc[starts] != doc[ends])],
                                         names=[*KEY, "repeated"])


def _slot(key_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and fingerprint of a key in the filter of its shard."""
    return (key_b >> 16) & (BUCKETS - 1), (key_b & 0xFFFF) % 0xFFFF + 1


def _pass_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take rows (shard, key, repeated, erased, filter), sorted by shard with its filter first.

    Returns the keys that may be shared and, after each shard, its new filter.
    """
    names, shard, current = ["shard", *KEY, "filter"], None, CuckooFilter()

    def saved():
        return pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([None], pa.int64()), pa.array([None], pa.int64()),
                                           pa.array([current.to_bytes()], pa.binary())], names=names)
    for batch in batches:
        shards = batch.column(0).to_numpy()
        cuts = np.flatnonzero(np.diff(shards)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(shards)]):
            if first == last:
                continue
            if shards[first] != shard:
                if shard is not None:
                    yield saved()
                shard, current = int(shards[first]), CuckooFilter()
            part = batch.slice(first, last - first)
            stored = part.column(5).drop_null()
            if len(stored):
                current = CuckooFilter(stored[0].as_py())
                part = part.slice(len(stored))
            a, b = part.column(1).to_numpy(), part.column(2).to_numpy()
            erased = part.column(4).to_numpy(zero_copy_only=False).astype(bool)
            current.forget(*_slot(b[erased]))
            repeated = part.column(3).to_numpy(zero_copy_only=False).astype(bool)
            shared = ~erased
            shared[~erased] = current.meet(*_slot(b[~erased])) | repeated[~erased]
            yield pa.RecordBatch.from_arrays([part.column(0).filter(pa.array(shared)), pa.array(a[shared]), pa.array(b[shared]),
                                              pa.nulls(int(shared.sum()), pa.binary())], names=names)
    if shard is not None:
        yield saved()


def _without_shared(min_chars: int):
    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, shared in zip(batch.column(1), batch.column(2)):
                every = (text.as_py() or b"").split(b"\n")
                kept = every
                if shared.is_valid:
                    a, b = (shared.values.field(name).to_numpy() for name in KEY)
                    keys = set(np.column_stack([a, b]).astype(">i8").view("V16").ravel().tolist())
                    kept = [line for line in every if line_key(line, min_chars) not in keys]
                texts.append(b"\n".join(kept))
                lines.append(len(every))
                dropped.append(len(every) - len(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()),
                 pa.array(dropped, pa.int64())], names=["id", "text", "n_lines", "n_dropped"])
    return without


class LineIndex:
    """The lines of a growing and shrinking set of documents, in a folder that all executors share.

    Documents are known by a whole number; rows with the same one count as one
    document, and rows without one as a single document after all others.  A null text
    is one empty line.  Keys of fewer than ``min_chars`` characters are never shared.
    One writer at a time: a second one fails when it commits.
    """

    def __init__(self, spark: SparkSession, path: str, min_chars: int = MIN_CHARS):
        self.tables = CommittedTables(spark, path, TABLES).create()
        self.min_chars = min_chars

    def _version(self) -> int:
        return len(self.tables.batches("references")) + len(self.tables.batches("removals"))

    def references(self) -> DataFrame:
        """(doc, key_a, key_b, version) of all documents that were not removed since."""
        removed = self.tables.read("removals").groupBy("doc").agg(F.max("version").alias("removed"))
        return (self.tables.read("references").join(removed, "doc", "left")
                .filter("removed IS NULL OR version > removed").drop("removed"))

    def _counts(self, references: DataFrame, keys: DataFrame) -> DataFrame:
        """Exact number of documents and smallest id of each of the given keys, 0 and null for none."""
        counted = references.join(keys, KEY, "left_semi").groupBy(*KEY).agg(
            F.count_distinct("doc").alias("documents"), F.min("doc").alias("first_doc"))
        return (keys.join(counted, KEY, "left").withColumn("documents", F.coalesce("documents", F.lit(0)))
                .withColumn("version", F.lit(self._version())))

    def _filtered(self, keys: DataFrame, shards: int, erased: bool) -> DataFrame:
        """Pass keys (key_a, key_b, repeated) through the filters of their shards."""
        stored = self.tables.read("filters").select("shard", *[F.lit(None).cast("long").alias(k) for k in KEY],
                                                    F.lit(False).alias("repeated"), F.lit(False).alias("erased"), "filter")
        rows = stored.union(keys.select(F.pmod("key_a", F.lit(shards)).alias("shard"), *KEY, "repeated",
                                        F.lit(erased), F.lit(None).cast("binary")))
        return written(rows.repartition(text_partitions(keys.sparkSession), "shard")
                       .sortWithinPartitions("shard", F.isnull("filter"))
                       .mapInArrow(_pass_filters, "shard long, key_a long, key_b long, filter binary"), "filtered")

    def _saved_filters(self, passed: DataFrame, shards: int) -> str:
        return self.tables.write("filters", passed.filter("filter IS NOT NULL")
                                 .select("shard", F.lit(shards).alias("shards"), "filter"))

    def _shards(self, keys: int = 0) -> int:
        """Into how many shards the hashes are dealt: fixed by the first delivery."""
        first = self.tables.read("filters").select("shards").first()
        return first["shards"] if first else -(-keys // KEYS_PER_SHARD) or 1

    def add(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> None:
        """Take in documents; those that are known must be removed first."""
        version, old_filters = self._version() + 1, self.tables.batches("filters")
        texts = documents.select(_document(id_column), F.col(text_column).cast("binary").alias("text"))
        added = self.tables.write("references", texts.mapInArrow(_references(self.min_chars), "doc long, key_a long, key_b long")
                                  .withColumn("version", F.lit(version).cast("long")))
        references = self.tables.read("references", [added])
        shards = self._shards(references.count())
        met = references.select("doc", *KEY).mapInArrow(_met_in_batch, "key_a long, key_b long, repeated boolean")
        passed = self._filtered(met, shards, erased=False)
        maybe_shared = passed.filter("filter IS NULL").select(*KEY).distinct()
        counts = self.tables.write("counts", self._counts(self.references().union(references), maybe_shared))
        self.tables.commit({"references": [added], "counts": [counts], "filters": [self._saved_filters(passed, shards)]},
                           {"filters": old_filters})

    def remove(self, documents: DataFrame, id_column: str = "doc_id") -> None:
        """Take out documents by id, as if they had never been added."""
        version, old_filters, shards = self._version() + 1, self.tables.batches("filters"), self._shards()
        gone = written(documents.select(_document(id_column)).distinct(), "gone")
        removals = self.tables.write("removals", gone.withColumn("version", F.lit(version).cast("long")))
        left = self.references().join(gone, "doc", "left_anti")
        keys = self.references().join(gone, "doc", "left_semi").select(*KEY).distinct()
        counts = self.tables.write("counts", self._counts(left, keys))
        # A fingerprint goes when no key that is left has the same one.
        slot = [F.pmod("key_a", F.lit(shards)).alias("shard"), *_sql_slot()]
        unheld = (self.tables.read("counts", [counts]).filter("documents = 0").select(*KEY, *slot)
                  .join(left.select(*slot), ["shard", "low_bucket", "print"], "left_anti"))
        passed = self._filtered(unheld.select(*KEY, F.lit(False).alias("repeated")), shards, erased=True)
        self.tables.commit({"removals": [removals], "counts": [counts], "filters": [self._saved_filters(passed, shards)]},
                           {"filters": old_filters})

    def shared_lines(self) -> DataFrame:
        """(key_a, key_b, documents, first_doc) of the keys that several documents hold."""
        newest = F.max(F.struct("version", "documents", "first_doc")).alias("newest")
        return (self.tables.read("counts").groupBy(*KEY).agg(newest).select(*KEY, "newest.documents", "newest.first_doc")
                .filter("documents > 1"))

    def deduplicated(self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
        """(id, text, n_lines, n_dropped) of documents of the index, one row per input row.

        ``text`` has lost the lines whose keys another document with a smaller id
        holds; ``n_lines`` counts the lines before.  Other columns are not read.
        """
        lost = (self.references().join(self.shared_lines(), KEY).filter("doc > first_doc")
                .groupBy("doc").agg(F.collect_list(F.struct(*KEY)).alias("shared")))
        texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"),
                                 _document(id_column))
        return (texts.join(lost, "doc", "left").select("id", "text", "shared")
                .mapInArrow(_without_shared(self.min_chars), "id long, text string, n_lines long, n_dropped long")
                .withColumnRenamed("id", id_column))


def _document(id_column: str) -> Column:
    return F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc")


def _sql_slot() -> list[Column]:
    """The lower of a key's two buckets, and its fingerprint, as ``_slot`` and ``other_bucket`` give them."""
    prints = F.col("key_b").bitwiseAND(F.lit(0xFFFF)) % 0xFFFF + 1
    bucket = F.shiftright("key_b", 16).bitwiseAND(F.lit(BUCKETS - 1))
    other = bucket.bitwiseXOR((prints * 0x5BD1).bitwiseAND(F.lit(BUCKETS - 1)))
    return [F.least(bucket, other).alias("low_bucket"), prints.alias("print")]
