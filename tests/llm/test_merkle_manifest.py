"""The dataset manifest against a tree hashed in one piece."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from plaudit.llm.merkle_manifest import folded, manifest, row_digest, siblings

SCHEMA = "doc_id long, text string, lang string, leaf string, place long, row int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, fanout):
    """Root of (digest, rows below) nodes; adds each level's siblings to the rows' proofs."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), fanout):
            run = nodes[i:i + fanout]
            for own, (_, rows) in enumerate(run):
                for row in rows:
                    row["siblings"] += "".join(d for j, (d, _) in enumerate(run) if j != own)
            above.append((digest("".join(d for d, _ in run)), [row for _, rows in run for row in rows]))
        nodes = above
    return nodes[0]


def plain(rows, fanout):
    branches = {}
    for doc, text, lang in rows:
        parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc, lang, text)]
        branches.setdefault((lang is not None, (lang or "").encode()), []).append(
            {"id": doc, "leaf": digest("".join(parts)), "siblings": ""})
    tops = []
    for _, leaves in sorted(branches.items()):
        leaves.sort(key=lambda leaf: (leaf["id"] is not None, leaf["id"] or 0, leaf["leaf"]))
        subroot, below = climb([(leaf["leaf"], [leaf]) for leaf in leaves], fanout)
        for leaf in below:
            leaf["subroot"] = subroot
        tops.append((subroot, below))
    root, every = climb(tops, fanout)
    return sorted((r["id"] is not None, r["id"], r["leaf"], r["siblings"], r["subroot"], root) for r in every)


@pytest.mark.parametrize("fanout, block_levels", [(2, 2), (3, 1), (2, 12)])
def test_equals_a_tree_in_one_piece(spark, fanout, block_levels):
    rng = random.Random(fanout)
    langs = ["en"] * 53 + ["de"] * 17 + ["é"] * 9 + ["fr", None, ""]
    rows = [(i * 3 % 101, f"text {rng.random()}" if i % 9 else None, lang) for i, lang in enumerate(langs)]
    rows += [(None, "no id", "en"), rows[3], (rows[3][0], "same id", "en"), (500, "x" * 200_000, "de")]
    df = spark.createDataFrame([(*row, "clash", 1, 1) for row in rows], SCHEMA).repartition(5)
    got = manifest(df, row_digest("doc_id", "lang", "text"), fanout=fanout, block_levels=block_levels,
                   keep={"length": F.length("text")})
    result = got.select("*", siblings(F.col("proof")).alias("siblings"),
                        folded(F.col("leaf"), F.col("proof")).alias("good"),
                        folded(F.sha2("leaf", 256), F.col("proof")).alias("bad")).collect()
    assert sorted((r["doc_id"] is not None, r["doc_id"], r["leaf"], r["siblings"], r["subroot"], r["root"])
                  for r in result) == plain(rows, fanout)
    assert all(r["good"] == r["root"] != r["bad"] for r in result)
    assert {r["length"] for r in result if r["doc_id"] == 500} == {200_000}


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, None, None, "", 0, 0)], SCHEMA)
    row = manifest(one, row_digest("doc_id")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["proof"] == []
    assert manifest(one.limit(0), row_digest("doc_id")).count() == 0
