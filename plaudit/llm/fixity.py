"""Fixity audit of web archives: find damaged records without comparing all of them.

Every record of an archive (WARC) is hashed, then ranges of offsets are hashed
over the records and ranges in them, up to one root for each archive file.  Two
replicas are equal where their roots are.  Where they differ, only the branches
that differ are followed down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.staging import written

ARCHIVE_IDS = 4096
# Bytes covered by a node of each level below the root; a node has at most 16 ranges below it.
RANGES = (1 << 16, 1 << 20, 1 << 24)


def warc_records(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 body_column: str = "html") -> DataFrame:
    """(archive, id, url, record): each page as a WARC resource record.

    An archive file holds the pages of ``ARCHIVE_IDS`` consecutive ids.  A null
    page or address is written as an empty one.  Pages without an id have an archive
    for each content, with a negative number.
    """
    body = F.coalesce(F.col(body_column), F.lit(""))
    url = F.coalesce(F.col(url_column), F.lit(""))
    number = F.col(id_column).cast("long")
    record = F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:"),
                      F.coalesce(number.cast("string"), F.lit("")),
                      F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                      F.octet_length(body).cast("string"), F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    without_id = -1 - F.shiftrightunsigned(F.xxhash64(url, body), 1)
    return pages.select(F.coalesce(F.floor(number / ARCHIVE_IDS), without_id).alias("archive"), number.alias("id"), url.alias("url"),
                        record.alias("record"))


def hashed_records(records: DataFrame) -> DataFrame:
    """(archive, id, url, offset, length, digest) of every record, in order of id within its archive."""
    leaves = records.select("archive", "id", "url", F.octet_length("record").cast("long").alias("length"),
                            F.sha2("record", 256).alias("digest"))
    before = (Window.partitionBy("archive").orderBy("id", "digest").rowsBetween(Window.unboundedPreceding, -1))
    return leaves.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def _ranges(nodes: DataFrame, size: int | None) -> DataFrame:
    """Hash the nodes in each range of ``size`` bytes, or in each archive, in order of offset."""
    start = F.lit(0).cast("long") if size is None else F.col("offset") - F.col("offset") % size
    return (nodes.select("archive", start.alias("range"), F.struct("offset", "digest").alias("node"))
            .groupBy("archive", "range").agg(F.sort_array(F.collect_list("node")).alias("nodes"))
            .select("archive", F.col("range").alias("offset"), F.sha2(F.to_json("nodes"), 256).alias("digest")))


def _surplus(records: DataFrame, others: DataFrame, touched: DataFrame) -> DataFrame:
    """The records that one side has more often than the other, one row for each that is too many.

    Equal records stand in a row within their archive, so their places follow from the first one.
    """
    key = ["archive", "digest"]
    here = (records.join(touched, key, "left_semi").groupBy(*key)
            .agg(*(F.min(c).alias(c) for c in ("id", "url", "length", "offset")), F.count("*").alias("n")))
    there = others.join(touched, key, "left_semi").groupBy(*key).agg(F.count("*").alias("held"))
    numbered = Window.partitionBy("archive", "id").orderBy("offset")
    return (here.join(there, key, "left").withColumn("held", F.coalesce("held", F.lit(0))).filter("n > held")
            .withColumn("copy", F.explode(F.expr("sequence(held, n - 1)")))
            .withColumn("offset", F.col("offset") + F.col("copy") * F.col("length"))
            .withColumn("turn", F.row_number().over(numbered)))


class HashTree:
    """All levels of one replica, from the roots down to the records."""

    def __init__(self, records: DataFrame):
        self.records = written(hashed_records(records), "records")
        levels = [written(_ranges(self.records, RANGES[0]), "ranges")]
        for size in (*RANGES[1:], None):
            levels.append(written(_ranges(levels[-1], size), "ranges"))
        self.levels = levels[::-1]


def _differing(kept: DataFrame, copy: DataFrame) -> DataFrame:
    """(archive, offset) of the nodes that one side lacks or has with another hash."""
    return (kept.join(copy.withColumnRenamed("digest", "other"), ["archive", "offset"], "full")
            .filter(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "offset"))


def _below(nodes: DataFrame, branches: DataFrame, size: int | None) -> DataFrame:
    """The nodes within the given branches, each of ``size`` bytes or a whole archive."""
    start = F.lit(0).cast("long") if size is None else F.col("offset") - F.col("offset") % size
    return (nodes.withColumn("branch", start)
            .join(branches.withColumnRenamed("offset", "branch"), ["archive", "branch"], "left_semi").drop("branch"))


def damaged_records(kept: HashTree, copy: HashTree) -> DataFrame:
    """Records that ``copy`` has altered, lacks or has in addition to ``kept``.

    Returns (archive, id, url, offset, length, status); place and length are
    those of the kept record, or of the additional one.  A record that only moved,
    because another one before it changed its length, is intact and not listed.
    Equal records are compared by their number, and of several different ones with the
    same id each is matched by its hash.  An altered record without an id counts as
    one missing and one added.
    """
    branches = written(_differing(kept.levels[0], copy.levels[0]), "branches")
    for level, size in enumerate((None, *RANGES[:0:-1]), start=1):
        branches = written(_differing(*(_below(tree.levels[level], branches, size) for tree in (kept, copy))), "branches")
    sides = [_below(tree.records, branches, RANGES[0]) for tree in (kept, copy)]
    # A record may have moved to a branch that is equal elsewhere, so count it among all records of its archive.
    touched = written(sides[0].select("archive", "digest").union(sides[1].select("archive", "digest")).distinct(), "touched")
    lost = written(_surplus(kept.records, copy.records, touched), "lost")
    new = written(_surplus(copy.records, kept.records, touched), "new")
    turn = ["archive", "id", "turn"]
    columns = ["archive", "id", "url", "offset", "length"]
    changed = new.select(*turn, F.lit("altered").alias("status"))
    return (lost.join(changed, turn, "left").select(*columns, F.coalesce("status", F.lit("missing")).alias("status"))
            .union(new.join(lost, turn, "left_anti").select(*columns, F.lit("added"))))
