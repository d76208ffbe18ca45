"""A dataset manifest: one hash tree over all rows, with a proof for every row.

Rows are leaves of their branch (one per language, say), ordered by id; the roots of
the branches, ordered by name, are the leaves of the top tree.  Every ``fanout``
consecutive nodes have as parent the hash of their digests in order, until one node is
left; a run at the end may be shorter, even a single node.  Digests are lower-case hex
text and are hashed as such.

Each branch is cut into aligned blocks of leaves.  A block hashes its own subtree; then
the blocks exchange digests like the wires of a butterfly network.  In every round a
block takes the digests of one partner in each neighbouring group, a group being
``fanout`` times as large as in the round before, and hashes the common ancestor itself.
All members of a group so come to know the same ancestor, and each has gathered its
own proof on the way up: no pass back down the tree is needed.

A row's proof is a list of runs, one per level: the digests of the run, with ``*`` in
the place of the node on the row's own path.  ``folded`` recomputes the root from it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.staging import written
from plaudit.operators.ordering import ordered_positions
from plaudit.session import text_partitions

OWN = "*"
# Levels hashed inside a block: 2 ** 12 leaves at a fanout of two.
BLOCK_LEVELS = 12


def row_digest(*columns: str) -> Column:
    """Digest of a row's values: each `-` if null, else its length in UTF-8 bytes, `:` and the value."""
    parts = [F.coalesce(F.concat(F.octet_length(F.col(c).cast("string")).cast("string"), F.lit(":"), F.col(c).cast("string")),
                        F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda digest, run: F.sha2(F.replace(run, F.lit(OWN), digest), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof in order, as one text."""
    return F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit(""))


def _parents(digests: list[str], fanout: int) -> list[str]:
    return [hashlib.sha256("".join(digests[i:i + fanout]).encode()).hexdigest() for i in range(0, len(digests), fanout)]


def _levels(digests: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """All levels of a block's subtree: up to a single node, or exactly so many above the leaves."""
    tree = [digests]
    while len(tree) <= levels if levels is not None else len(tree[-1]) > 1:
        tree.append(_parents(tree[-1], fanout))
    return tree


def _block_levels(block: pa.Table, levels: int) -> int | None:
    """Blocks of one branch have equal height; the only block of a branch ends at its own root."""
    return levels if block.column("blocks")[0].as_py() > 1 else None


def _in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("position")


def _block_roots(fanout: int, levels: int):
    def root(block: pa.Table) -> pa.Table:
        block = _in_order(block)
        tree = _levels(block.column("leaf").to_pylist(), fanout, _block_levels(block, levels))
        return block.slice(0, 1).select(["branch", "block", "blocks"]).append_column("digest", pa.array(tree[-1]))
    return root


def _row_proofs(fanout: int, levels: int):
    def proofs(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = _in_order(block)
        tree = _levels(block.column("leaf").to_pylist(), fanout, _block_levels(block, levels))
        above, subroot, root = (upper.column(name)[0].as_py() for name in ("proof", "subroot", "root"))

        def proof(i: int) -> Iterator[str]:
            for level in tree[:-1]:
                first = i - i % fanout
                yield "".join(OWN if j == i else level[j] for j in range(first, min(first + fanout, len(level))))
                i //= fanout
        n = len(block)
        return (block.select(["row", "leaf"]).append_column("proof", pa.array([[*proof(i), *above] for i in range(n)],
                                                                              pa.list_(pa.string())))
                .append_column("subroot", pa.array([subroot] * n)).append_column("root", pa.array([root] * n)))
    return proofs


def exchanged(nodes: DataFrame, fanout: int) -> DataFrame:
    """Let the nodes of each tree exchange digests until each knows its root.

    ``nodes`` has (tree, place, size, digest), with places from 0 to size - 1.  Returns
    it with ``proof``, and the root as ``digest``.
    """
    nodes = written(nodes.withColumn("proof", F.array().cast("array<string>")), "nodes")
    largest, group = nodes.agg(F.max("size")).first()[0] or 0, 1
    while group < largest:
        # ``group`` places already share an ancestor; their neighbours' first place tells whether they exist.
        run, digit = F.expr(f"place div {group * fanout}"), F.expr(f"place div {group} % {fanout}")
        offers = (nodes.filter(F.col("size") > group)
                  .select("tree", "place", "size", digit.alias("own"), run.alias("run"),
                          F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("digit"))
                  .filter((F.col("run") * fanout + F.col("digit")) * group < F.col("size"))
                  .withColumn("partner", F.least(F.col("place") + (F.col("digit") - F.col("own")) * group, F.col("size") - 1)))
        digests = nodes.select("tree", F.col("place").alias("partner"), "digest")
        shown = F.when(F.col("digit") == F.col("own"), F.lit(OWN)).otherwise(F.col("digest"))
        runs = (offers.join(digests, ["tree", "partner"]).groupBy("tree", "place")
                .agg(F.sort_array(F.collect_list(F.struct("digit", shown.alias("shown")))).alias("parts"))
                .select("tree", "place", F.array_join("parts.shown", "").alias("run")))
        nodes = written(nodes.join(runs, ["tree", "place"], "left").select(
            "tree", "place", "size",
            F.when(F.isnull("run"), F.col("digest")).otherwise(F.sha2(F.replace("run", F.lit(OWN), "digest"), 256)).alias("digest"),
            F.when(F.isnull("run"), F.col("proof")).otherwise(F.concat("proof", F.array("run"))).alias("proof")), "nodes")
        group *= fanout
    return nodes


def _placed(leaves: DataFrame) -> DataFrame:
    """Add each leaf's position in its branch, and the branch's size, without gathering a branch."""
    spark = leaves.sparkSession
    ranged = written(leaves.repartitionByRange(text_partitions(spark), "branch", "id", "leaf", "row")
                     .sortWithinPartitions("branch", "id", "leaf", "row")
                     .withColumns({"part": F.spark_partition_id(), "line": F.monotonically_increasing_id()}), "ranged")
    runs = ranged.groupBy("branch", "part").agg(F.min("line").alias("first"), F.count("*").alias("n"))
    order = Window.partitionBy("branch")
    before = F.sum("n").over(order.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("n")
    offsets = runs.select("branch", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(order).alias("size"))
    return (ranged.join(offsets, ["branch", "part"])
            .select("row", "branch", "leaf", (F.col("line") + F.col("shift")).alias("position"), "size"))


def manifest(rows: DataFrame, leaf: Column, id_column: str = "doc_id", branch_column: str = "lang", fanout: int = 2,
             block_levels: int = BLOCK_LEVELS, keep: dict[str, Column] | None = None) -> DataFrame:
    """(id, leaf, proof, subroot, root) of every row, and the columns of ``keep``.

    ``leaf`` is the row's digest (see ``row_digest``).  Rows with a null branch form a
    branch of their own, before the others.  A null id comes first in its branch; rows
    with the same id are ordered by digest.  Without rows there is no root and no result.
    """
    kept = {name: column.alias(name) for name, column in (keep or {}).items()}
    own = {"id": F.col(id_column), "leaf": leaf,
           # Sorts like the name itself, with null first.
           "branch": F.coalesce(F.concat(F.lit("="), F.col(branch_column).cast("string")), F.lit(""))}
    hashed = written(rows.select(F.struct(*[column.alias(name) for name, column in own.items()]).alias("own"),
                                 F.struct(F.lit(0).alias("none"), *kept.values()).alias("kept"))
                     .withColumn("row", F.monotonically_increasing_id()), "leaves")
    block_rows = fanout ** block_levels
    blocked = written(_placed(hashed.select("own.*", "row")).select(
        "row", "branch", "leaf", "position", F.expr(f"position div {block_rows}").alias("block"),
        F.ceil(F.col("size") / block_rows).alias("blocks")), "blocked")

    blocks = exchanged(blocked.groupBy("branch", "block").applyInArrow(
        _block_roots(fanout, block_levels), "branch string, block long, blocks long, digest string")
        .toDF("tree", "place", "size", "digest"), fanout)
    branches = ordered_positions(blocks.filter("place = 0").select("tree", "digest"), "tree", text_partitions(rows.sparkSession), "place")
    top = exchanged(branches.select(F.lit("").alias("tree"), "place", F.lit(branches.count()).cast("long").alias("size"), "digest"), fanout)
    above = (branches.select("place", F.col("tree").alias("branch"), F.col("digest").alias("subroot"))
             .join(top.select("place", F.col("digest").alias("root"), F.col("proof").alias("top_proof")), "place"))
    upper = (blocks.select(F.col("tree").alias("branch"), F.col("place").alias("block"), "proof").join(above, "branch")
             .select("branch", "block", F.concat("proof", "top_proof").alias("proof"), "subroot", "root"))
    proofs = (blocked.groupBy("branch", "block").cogroup(upper.groupBy("branch", "block")).applyInArrow(
        _row_proofs(fanout, block_levels), "row long, leaf string, proof array<string>, subroot string, root string"))
    return (proofs.join(hashed.select("row", F.col("own.id").alias(id_column), "kept"), "row")
            .select(id_column, "leaf", "proof", "subroot", "root", *[f"kept.{name}" for name in kept]))
