"""Line deduplication against a plain version, over additions and removals of documents."""

import random
import re

import numpy as np

from plaudit.llm.cuckoo import BUCKETS, CuckooFilter, other_bucket
from plaudit.llm.line_dedup import LineIndex
from plaudit.session import fresh_dir

SCHEMA = "doc_id long, text string, doc int, version int, shared string"


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def plain(rows):
    """(id, text, lines, dropped) of rows (id, text), sorted."""
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 10:
                holders.setdefault(key(line), set()).add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(holders.get(key(line), ())) < 2 or doc == min(holders[key(line)])]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


def made_up(seed, ids):
    rng = random.Random(seed)
    lines = [f"shared line number {i}" for i in range(40)] + ["short", "", "ééééééééé", "éééééééééé", "  Éa b c d e f g "]

    def line(doc):
        text = rng.choice(lines) if rng.random() < 0.4 else f"own line {doc} {rng.random()}"
        return rng.choice([text, text.upper(), f"\t {text} \r"])
    return [(doc, "\n".join(line(doc) for _ in range(rng.randrange(12))) if doc % 17 else None) for doc in ids]


def frame(spark, rows):
    return spark.createDataFrame([(*row, 1, 1, "x") for row in rows], SCHEMA).repartition(3)


def found(index, df):
    return sorted(tuple(r) for r in index.deduplicated(df).collect())


def test_equals_plain_version_while_documents_come_and_go(spark):
    index = LineIndex(spark, fresh_dir(spark, "lines"))
    first, second = made_up(1, range(0, 150)), made_up(2, range(150, 260))
    index.add(frame(spark, first))
    assert found(index, frame(spark, first)) == plain(first)
    index.add(frame(spark, second))
    assert found(index, frame(spark, first + second)) == plain(first + second)
    left = [row for row in first + second if row[0] % 3]
    index.remove(frame(spark, [row for row in first + second if row[0] % 3 == 0]))
    assert found(index, frame(spark, left)) == plain(left)
    back = [row for row in first if row[0] % 6 == 0]
    index.add(frame(spark, back))
    assert found(index, frame(spark, left + back)) == plain(left + back)


def test_odd_documents(spark):
    index = LineIndex(spark, fresh_dir(spark, "lines"))
    empty = spark.createDataFrame([], SCHEMA)
    index.add(empty)
    assert found(index, empty) == []
    long_text = "\n".join(["the same long line", *(f"line of a long text {i}" for i in range(30_000))])
    rows = [(5, long_text), (5, long_text), (7, "the same long line\nother"), (None, "the same long line"), (9, "")]
    index = LineIndex(spark, fresh_dir(spark, "lines"))
    index.add(frame(spark, rows))
    got = index.deduplicated(frame(spark, rows)).collect()
    assert sorted((r["doc_id"] or 99, len(r["text"]), r["n_dropped"]) for r in got) == \
        [(5, len(long_text), 0), (5, len(long_text), 0), (7, 5, 1), (9, 0, 0), (99, 0, 1)]


def test_cuckoo_filter_holds_and_forgets():
    rng = np.random.default_rng(5)
    bucket, prints = rng.integers(0, BUCKETS, 70_000), rng.integers(1, 1 << 16, 70_000)
    # One pair per fingerprint and pair of buckets.
    distinct = np.unique(np.column_stack([np.minimum(bucket, other_bucket(bucket, prints)), prints]), axis=0).T
    held = CuckooFilter()
    held.meet(*distinct)
    held = CuckooFilter(held.to_bytes())
    assert held.holds(*distinct).all() and held.meet(*distinct).all() and len(held.tables) == 3
    assert held.holds(rng.integers(0, BUCKETS, 10_000), rng.integers(1, 1 << 16, 10_000)).mean() < 0.002
    gone = distinct[:, ::2]
    held.forget(*gone)
    assert held.holds(*distinct[:, 1::2]).all() and held.holds(*gone).mean() < 0.002
