"""Hard negatives against a comparison of all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from plaudit.llm import hard_negatives
from plaudit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, block int, task int, id string"


def plain(rows, every, positives=5, negatives=3):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        scaled = [math.floor(256 * x) for x in vector]
        usable.setdefault(vec_id, (label, scaled))
    result = set()
    for anchor, (label, a) in usable.items():
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other == label)
                        for i, (other, v) in usable.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2]][:positives]:
            close = [s for s in scored if not s[2] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            result |= {(anchor, positive, rank + 1, i, -score, -s) for rank, (s, i, _) in enumerate(close[:negatives])}
    return sorted(result)


def made_up(seed, count, width=8):
    """Vectors around a few directions, with exact halves so that ties are common."""
    rng = random.Random(seed)
    centres = [[rng.choice((-1, 0, 1)) for _ in range(width)] for _ in range(5)]
    return [(i, [c / 2 + rng.choice((0, 0, 0.25, -0.25)) for c in rng.choice(centres)], rng.randrange(4)) for i in range(count)]


def mined(spark, rows, every):
    df = spark.createDataFrame([(*row, 1, 1, "x") for row in rows], SCHEMA).repartition(4)
    return sorted(tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % every == 0).collect())


@pytest.mark.parametrize("block, anchors, step", [(4096, 256, 512), (64, 8, 16)])
def test_equals_all_pairs(spark, monkeypatch, block, anchors, step):
    for name, value in (("BLOCK_ROWS", block), ("CLUSTER_ANCHORS", anchors), ("STEP", step), ("DIRECTIONS", 4)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up(3, 500)
    got = mined(spark, rows, 10)
    assert got == plain(rows, 10) and len(got) > 300


def test_odd_vectors(spark):
    rows = made_up(4, 60)
    rows += [(100, None, 1), (None, rows[0][1], 1), (110, rows[0][1], None), (120, [1.0, None] * 4, 1), (130, [math.inf] * 8, 1),
             (140, [math.nan] + [0.0] * 7, 2), (150, [0.0] * 8, 1), (160, [], 2), (170, [5000.0] * 8, 3), (171, [4000.0] * 8, 2),
             (172, [4900.0] * 3, 3), rows[20], rows[20], (180, [-1.0] * 8, 7)]
    assert mined(spark, rows, 10) == plain(rows, 10)
    assert mined(spark, [], 10) == []


def test_members_stop_early():
    """Anchors close together need only the top of the list."""
    import numpy as np
    rng = np.random.default_rng(1)
    near, far = rng.normal(0, 5, (2000, 16)), rng.normal(0, 5, (2000, 16))
    near[:, 0] += 200
    far[:, 1] += 200
    anchors = hard_negatives.Vectors(np.arange(20), np.zeros(20, int), np.floor(near[:20]))
    block = hard_negatives.Vectors(np.arange(4000), np.zeros(4000, int), np.floor(np.vstack([near, far])))
    seen = []
    limits = np.full(20, np.inf)
    cluster = hard_negatives.Cluster(anchors, np.arange(20), -limits, limits, 5, same_label=True)
    take = cluster._take
    cluster._take = lambda anchor, score, ids: (seen.append(len(ids)), take(anchor, score, ids))
    cluster.walk(block)
    assert len(seen) <= 5 and cluster.found.shape[1] == 100
