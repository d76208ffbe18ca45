"""The similarity join against a brute-force comparison of all pairs."""

import random
import re

import pytest

from plaudit.llm import components
from plaudit.llm.jaccard_join import _Space, similar_documents


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1)))


def brute_components(rows, width, percent):
    sets = [(i, shingles(t, width)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {(i, len(s), root(i)) for i, s in sets}


def edited(words, rate, rng):
    return [rng.choice("abcdefgh") * 3 if rng.random() < rate else w for w in words]


def made_up_rows(seed):
    """Made-up texts: chains of edits, exact copies, a passage that many share, odd texts."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = ["", None, "  \t\n ", "One", "one", "two words", "TWO  words", "é É", "é é"]
    passage = [rng.choice(vocabulary) for _ in range(60)]
    for _ in range(8):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([8, 40, 150, 400]))]
        for _ in range(rng.choice([1, 4, 12])):
            texts.append(" ".join(words))
            words = edited(words, rng.choice([0, 0.01, 0.03]), rng)
    for _ in range(25):
        texts.append(" ".join(passage + [rng.choice(vocabulary) for _ in range(rng.randrange(0, 40))]))
    rng.shuffle(texts)
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize(("width", "percent", "seed"), [(3, 90, 1), (5, 80, 2)])
def test_equals_brute_force(spark, width, percent, seed):
    rows = made_up_rows(seed)
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = {tuple(r) for r in similar_documents(df, width=width, percent=percent).collect()}
    assert got == brute_components(rows, width, percent)


def rows_of_step(monkeypatch, step, rows_in):
    """Record how many rows a step of the join takes in, or gives out."""
    counts, original = [], getattr(_Space, step)

    def counted(self, pairs):
        found = original(self, pairs)
        counts.append((pairs if rows_in else found).count())
        return found

    monkeypatch.setattr(_Space, step, counted)
    return counts


def test_near_copies_are_not_compared_with_all_others(spark, monkeypatch):
    # Made-up text with 400 copies, of which many are too far from each other to link.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(400):
        copy = list(words)
        for place in rng.sample(range(150), rng.choice([1, 2, 2, 3])):
            copy[place] = f"x{rng.randrange(10**6)}"
        rows.append((i, " ".join(copy)))
    compared = rows_of_step(monkeypatch, "near", rows_in=True)
    got = {tuple(r) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_components(rows, 5, 80)
    assert sum(compared) < 12 * len(rows)


def test_repeated_rows_are_measured_once(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[1:]))] * 30
    links = rows_of_step(monkeypatch, "links", rows_in=False)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(tuple(r) for r in got) == [(1, 96, 1)] * 30 + [(2, 95, 1)] * 30
    assert sum(links) == 1


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([], "doc_id long, text string, size int, node string, id int")
    assert similar_documents(df).collect() == []
    df = spark.createDataFrame([(1, "a b c", 1, "x", 9), (1, "a b c", 1, "x", 9)],
                               "doc_id long, text string, size int, node string, id int")
    assert [tuple(r) for r in similar_documents(df).collect()] == [(1, 1, 1)] * 2


@pytest.mark.parametrize("block", [1 << 20, 7])
def test_components_of_a_path_a_star_and_a_ring(spark, monkeypatch, block):
    monkeypatch.setattr(components, "BLOCK_LINKS", block)
    path = [(i, i + 1) for i in range(100, 120)]
    star = [(50, i) for i in range(51, 60)]
    ring = [(10, 30), (30, 20), (20, 10)]
    links = spark.createDataFrame(path + star + ring + [(7, 7), (None, 8), (30, 10)], "a long, b long")
    found = {tuple(r) for r in components.connected_components(links).collect()}
    assert found == ({(i, 100) for i in range(100, 121)} | {(i, 50) for i in range(50, 60)}
                     | {(i, 10) for i in (10, 20, 30)})


def test_no_links_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()
