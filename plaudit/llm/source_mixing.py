"""Mix sources to target weights without moving their texts.

Each source is one long run of words, packed into blocks of a fixed length; a
document covers a part of one or more blocks.  The mix is a sequence of output
shards with a fixed number of slots.  How many slots of a shard each source gets
is a multinomial draw by the targets.  The n-th slot of a source, counted over all shards, holds
the block at place n of a pseudorandom permutation of the source's blocks; after
the last block a new permutation begins.  Slots and blocks meet in a join on the
block index, so no source is ever sorted, counted or gathered in one task.

Everything depends on ids, sizes and a seed alone: a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm import text_arrays
from plaudit.llm.staging import written

BLOCK_WORDS = 128
SHARD_SLOTS = 4096
GROUP_ROWS = 4096


@dataclass(frozen=True)
class Source:
    """A source, its words, its target in words, its blocks and the slots that it fills."""

    name: str | None
    size: int
    target: float
    blocks: int
    slots: int


def capped_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = 2) -> list[float]:
    """Share ``total`` by weight, at most ``most`` times each size; the excess goes to the others by weight."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        whole = sum(weights[i] for i in open_)
        for i in open_:
            targets[i] = left * weights[i] / whole
        above = {i for i in open_ if targets[i] > most * sizes[i]}
        if not above:
            break
        for i in above:
            targets[i] = float(most * sizes[i])
        open_ -= above
    return targets


def _sizes(batches):
    for batch in batches:
        counts = [np.diff(text_arrays.word_bounds(texts)[2]) for texts in text_arrays.slices(batch.column(2))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.concatenate(counts))],
                                         names=["id", "source", "size"])


def permuted(places: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map place i of n to another place of n, one to one for each key.

    Four Feistel rounds over the next even number of bits; results beyond n are mapped again.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.uint64) + np.uint64(1)) >> np.uint64(1))
    half = half.astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    places, sizes, keys = places.astype(np.uint64), sizes.astype(np.uint64), keys.astype(np.uint64)
    todo = np.ones(len(places), dtype=bool)
    while todo.any():
        left, right = places[todo] >> half[todo], places[todo] & low[todo]
        for turn in range(4):
            mixed = text_arrays.mixed(right + text_arrays.mixed(keys[todo] + np.uint64(turn + 1)))
            left, right = right, left ^ (mixed & low[todo])
        places[todo] = (left << half[todo]) | right
        todo = places >= sizes
    return places.astype(np.int64)


@dataclass(frozen=True)
class Mix:
    """The sources, the measured documents, and the pieces of documents in each slot.

    ``documents`` has id, source, size, source_no and start (the place of its
    first word in its source; null if it has none); ``pieces`` has source_no, start,
    shard, slot, from_word and n_words.
    """

    sources: list[Source]
    documents: DataFrame
    pieces: DataFrame


def _sources(measured: DataFrame, weights: Sequence[float], percent: int, block_words: int) -> list[Source]:
    totals = {r.source: r.size for r in measured.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    sizes = [totals[name] for name in names]
    targets = capped_targets(sizes, [weights[i % len(weights)] for i in range(len(names))], sum(sizes) * percent / 100)
    sources = []
    for name, size, target in zip(names, sizes, targets):
        blocks = -(-size // block_words)
        sources.append(Source(name, size, target, blocks, round(target * blocks / size) if size else 0))
    return sources


def _placed(measured: DataFrame, names: DataFrame) -> DataFrame:
    """Give every document its start within its source, by running sums in two steps."""
    rows = measured.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    groups = max(1, measured.count() // GROUP_ROWS)
    rows = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    whole = (rows.groupBy("source_no", "group").agg(F.sum("size").alias("size"))
             .select("source_no", "group", F.coalesce(F.sum("size").over(
                 before.partitionBy("source_no").orderBy("group")), F.lit(0)).alias("group_start")))
    within = F.coalesce(F.sum("size").over(before.partitionBy("source_no", "group").orderBy("id", "size")), F.lit(0))
    return (rows.withColumn("within", within).join(whole, ["source_no", "group"])
            .select("id", "source", "size", "source_no",
                    F.when(F.col("size") > 0, F.col("group_start") + F.col("within")).alias("start")))


def _slots(spark, sources: list[Source], shard_slots: int, seed: int) -> DataFrame:
    """(source_no, block, shard, slot) of every slot of the mix."""
    wanted = np.array([s.slots for s in sources], dtype=np.int64)
    total = int(wanted.sum())
    shards = -(-total // shard_slots)
    share = wanted / max(total, 1)

    def draw(frames):
        for frame in frames:
            for shard in frame["id"]:
                counts = np.random.default_rng([seed, shard]).multinomial(min(shard_slots, total - shard * shard_slots), share)
                yield pd.DataFrame({"source_no": np.arange(len(counts)), "shard": shard, "n": counts})

    drawn = spark.range(shards).mapInPandas(draw, "source_no int, shard long, n long")
    plan = spark.createDataFrame([(i, s.slots, s.blocks) for i, s in enumerate(sources)],
                                 "source_no int, slots long, blocks long")
    order = Window.partitionBy("source_no").orderBy("shard")
    ends = F.sum("n").over(order)
    # What a source was drawn too often is left out; what it lacks follows in one last shard.
    lacking = (drawn.groupBy("source_no").agg(F.sum("n").alias("first")).join(F.broadcast(plan), "source_no")
               .filter("first < slots").select("source_no", F.lit(shards).cast("long").alias("shard"), "first",
                                               (F.col("slots") - 1).alias("last"), "blocks"))
    runs = (drawn.withColumn("last", ends - 1).withColumn("first", F.col("last") - F.col("n") + 1)
            .join(F.broadcast(plan), "source_no")
            .select("source_no", "shard", "first", F.least("last", F.col("slots") - 1).alias("last"), "blocks")
            .filter("first <= last").union(lacking))

    @F.pandas_udf("long")
    def block(source: pd.Series, number: pd.Series, blocks: pd.Series) -> pd.Series:
        keys = text_arrays.mixed((source * 1_000_003 + number // blocks + seed).to_numpy().astype(np.uint64))
        return pd.Series(permuted((number % blocks).to_numpy(), blocks.to_numpy(), keys))

    return (runs.select("source_no", "shard", "blocks", F.explode(F.sequence("first", "last")).alias("number"))
            .select("source_no", block("source_no", "number", "blocks").alias("block"), "shard", F.col("number").alias("slot")))


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), percent: int = 150,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, seed: int = 1) -> Mix:
    """Plan a mix of ``percent`` of all words, its sources sharing it by weight.

    Sources in order of their names, null last, take the weights in turn.  No source gives more than
    twice its words, and neither does any document.  A document without words (or
    with a null text) takes no part.  Repeated rows each take part.
    """
    spark = documents.sparkSession
    measured = written(documents.select(F.col(id_column).cast("long").alias("id"),
                                        F.col(source_column).cast("string").alias("source"),
                                        F.col(text_column).alias("text"))
                       .mapInArrow(_sizes, "id long, source string, size long"), "sizes")
    sources = _sources(measured, weights, percent, block_words)
    names = spark.createDataFrame([(i, s.name) for i, s in enumerate(sources)], "source_no int, name string")
    placed = written(_placed(measured, names), "placed")
    first, last = F.col("start"), F.col("start") + F.col("size")
    blocks = (placed.filter("size > 0")
              .select("source_no", "start", "size", F.explode(F.sequence(
                  F.floor(first / block_words), F.floor((last - 1) / block_words))).alias("block"))
              .withColumn("from_word", F.greatest(F.lit(0), F.col("block") * block_words - first))
              .withColumn("n_words", F.least("size", (F.col("block") + 1) * block_words - first) - F.col("from_word")))
    pieces = blocks.drop("size").join(_slots(spark, sources, shard_slots, seed), ["source_no", "block"]).drop("block")
    return Mix(sources, placed, pieces)


def words_taken(mix: Mix, id_column: str = "doc_id") -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes of it."""
    taken = mix.pieces.groupBy("source_no", "start").agg(F.sum("n_words").alias("taken"))
    sources = mix.documents.sparkSession.createDataFrame(
        [(i, s.size, float(s.target)) for i, s in enumerate(mix.sources)],
        "source_no int, source_size long, target double")
    return (mix.documents.join(taken, ["source_no", "start"], "left").join(F.broadcast(sources), "source_no")
            .select(F.col("id").alias(id_column), "size", "source_size", "target",
                    F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def _cut(batches):
    for batch in batches:
        table = pa.Table.from_batches([batch])
        texts, parts = table["text"].to_pylist(), []
        pieces = table["pieces"].to_pylist()
        for row, text in enumerate(texts):
            part = next(text_arrays.slices(pa.array([text])))
            starts, stops, _ = text_arrays.word_bounds(part)
            for piece in pieces[row]:
                end = piece["from_word"] + piece["n_words"]
                parts.append((row, piece["shard"], piece["slot"],
                              part.data[starts[piece["from_word"]]:stops[end - 1]].tobytes().decode("utf-8")))
        rows, shards, slots, cut = zip(*parts) if parts else ((), (), (), ())
        chosen = batch.select(["id", "source"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(shards, pa.int64()), pa.array(slots, pa.int64()), *chosen.columns, pa.array(cut, pa.string())],
            names=["shard", "slot", "source_id", "source", "text"])


def mixed_texts(documents: DataFrame, mix: Mix, id_column: str = "doc_id", text_column: str = "text",
                key_column: str | None = None) -> DataFrame:
    """The mix itself: (shard, slot, id, source, text), one row per piece of a document.

    ``key_column``, by default the id, is the column that the mix was planned with as
    id; rows with the same key must have the same id and text.  A slot holds the pieces
    with its source, shard and slot number.
    """
    pieces = (mix.pieces.join(mix.documents.select("source_no", "start", F.col("id").alias("key"), "source"),
                              ["source_no", "start"])
              .groupBy("key", "source")
              .agg(F.collect_list(F.struct("shard", "slot", "from_word", "n_words")).alias("pieces")))
    return (documents.select(F.col(key_column or id_column).cast("long").alias("key"),
                             F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .dropDuplicates(["key"]).join(pieces, "key").select("id", "source", "text", "pieces")
            .mapInArrow(_cut, "shard long, slot long, source_id long, source string, text string")
            .withColumnRenamed("source_id", id_column))
