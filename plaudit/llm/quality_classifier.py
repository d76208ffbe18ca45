"""Quality classifier on random-indexing word vectors.

Every word has a fixed, sparse random index vector.  A word's meaning vector is
the sum of the index vectors of its neighbours over the sample; words of like
use get like vectors without any matrix factorisation.  The same is done for
word shapes (``Xx``, ``X!``, ``0``), which covers words that the sample lacks.  A
document is the mean of its word vectors, of its shape vectors, and of the
products of neighbouring index vectors, which show repetition.  A network with
one hidden layer turns this into a probability, and a temperature fitted on rows
that the network has not seen keeps it from being over-confident.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import text_arrays
from plaudit.llm.sampling import labelled_sample

WORD_BUCKETS = 1 << 15
SHAPE_BUCKETS = 1 << 10
WIDTH = 16
HIDDEN = 24
EPOCHS = 400
SAMPLE_ROWS = 4_000
SAMPLE_PARTITIONS = 8

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[97:123] = _SHAPES[128:] = ord("x")
_SHAPES[65:91] = ord("X")
_SHAPES[48:58] = ord("0")


def index_vectors(buckets: int, seed: int) -> np.ndarray:
    """One sparse vector of -1, 0 and 1 per bucket, the same at every call."""
    return np.random.default_rng(seed).choice(np.array([-1, 0, 0, 1], dtype=np.float32), (buckets, WIDTH))


WORD_INDEX = index_vectors(WORD_BUCKETS, 1)
SHAPE_INDEX = index_vectors(SHAPE_BUCKETS, 2)


def _buckets(texts: text_arrays.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word bucket and shape bucket of each word, and words before each text."""
    starts, stops, first_word = text_arrays.word_bounds(texts)
    words = text_arrays.word_hashes(texts.data, starts, stops) % np.uint64(WORD_BUCKETS)
    classes = _SHAPES[texts.data]
    kept = np.ones(len(classes), dtype=bool)
    kept[1:] = classes[1:] != classes[:-1]
    kept[starts] = True
    place = np.cumsum(kept)
    shapes = text_arrays.word_hashes(classes[kept], place[starts] - 1, place[stops - 1]) % np.uint64(SHAPE_BUCKETS)
    return words.astype(np.int64), shapes.astype(np.int64), first_word


def _context_sums(buckets: np.ndarray, index: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Sum of the index vectors of the two neighbours on either side, per bucket."""
    total = np.zeros(index.shape)
    for step in (1, 2):
        together = text[step:] == text[:-step]
        left, right = buckets[:-step][together], buckets[step:][together]
        for k in range(index.shape[1]):
            total[:, k] += np.bincount(left, index[right, k], len(index)) + np.bincount(right, index[left, k], len(index))
    return total


def _learn(batches):
    words, shapes = np.zeros(WORD_INDEX.shape), np.zeros(SHAPE_INDEX.shape)
    for batch in batches:
        for texts in text_arrays.slices(batch.column(1)):
            word, shape, first_word = _buckets(texts)
            text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))
            words += _context_sums(word, WORD_INDEX, text)
            shapes += _context_sums(shape, SHAPE_INDEX, text)
    yield pa.RecordBatch.from_arrays([pa.array([words.tobytes()]), pa.array([shapes.tobytes()])], names=["words", "shapes"])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


@dataclass
class WordVectors:
    words: np.ndarray
    shapes: np.ndarray

    def pooled(self, texts: text_arrays.TextSlice) -> np.ndarray:
        """One row per text; zeros for a text without words."""
        word, shape, first_word = _buckets(texts)
        counts = np.diff(first_word)
        rows = np.zeros((len(counts), 3 * WIDTH))
        filled = np.flatnonzero(counts)
        if len(filled):
            index = WORD_INDEX[word]
            beside = np.zeros_like(index)
            beside[:-1] = index[:-1] * index[1:]
            beside[first_word[1:][filled] - 1] = 0
            begins = first_word[:-1][filled]
            for i, vectors in enumerate((self.words[word], self.shapes[shape], beside)):
                rows[filled, i * WIDTH:(i + 1) * WIDTH] = np.add.reduceat(vectors, begins) / counts[filled, None]
        return rows


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature."""

    vectors: WordVectors
    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        logits = _forward(self.weights, (rows - self.centre) / self.spread)[1]
        return 1 / (1 + np.exp(-logits / self.temperature))


def _forward(weights: list[np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(rows @ weights[0] + weights[1])
    return hidden, np.clip(hidden @ weights[2] + weights[3], -30, 30)


def train_network(rows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01,
                  decay: float = 1e-3) -> list[np.ndarray]:
    """Weights of a tanh layer and a logistic output, fitted with Adam."""
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, rows.shape[1] ** -0.5, (rows.shape[1], HIDDEN)), np.zeros(HIDDEN),
               rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, epochs + 1):
        hidden, logits = _forward(weights, rows)
        error = (1 / (1 + np.exp(-logits)) - labels) / len(rows)
        back = np.outer(error, weights[2]) * (1 - hidden ** 2)
        slopes = [rows.T @ back + decay * weights[0], back.sum(axis=0), hidden.T @ error + decay * weights[2],
                  np.array([error.sum()])]
        for i, slope in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * slope
            square[i] = 0.999 * square[i] + 0.001 * slope ** 2
            weights[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return weights


def fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the logits under which the labels are likeliest."""
    options = np.geomspace(0.25, 8, 61)
    signed = np.where(labels > 0, -logits, logits)
    return float(options[np.argmin([np.logaddexp(0, signed / t).mean() for t in options])])


def _pool(vectors: WordVectors):
    def pool(batches):
        for batch in batches:
            rows = np.concatenate([vectors.pooled(texts) for texts in text_arrays.slices(batch.column(1))])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(list(rows), pa.list_(pa.float64()))],
                names=["id", "label", "pooled"])
    return pool


def fit_quality(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents, none from the held-out third.

    A fifth of them only sets the temperature.  Without labelled rows of both
    kinds, every document scores the share of good labels (or a half).
    """
    sample = (labelled_sample(documents, labels, [label_column], rows, id_column, text_column)
              .select("id", "text", F.col(label_column).cast("int").alias("label"))
              .repartition(SAMPLE_PARTITIONS, "id").persist())
    words, shapes = np.zeros(WORD_INDEX.shape), np.zeros(SHAPE_INDEX.shape)
    for part in sample.select("id", "text").mapInArrow(_learn, "words binary, shapes binary").toLocalIterator():
        words += np.frombuffer(part.words).reshape(words.shape)
        shapes += np.frombuffer(part.shapes).reshape(shapes.shape)
    vectors = WordVectors(_unit(words), _unit(shapes))
    table = (sample.mapInArrow(_pool(vectors), "id long, label int, pooled array<double>")
             .toPandas().sort_values("id", kind="stable"))
    sample.unpersist()
    known = table["label"].to_numpy()
    if len(set(known)) < 2:
        share = (known.sum() + 1) / (len(known) + 2)
        flat = [np.zeros((3 * WIDTH, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, np.zeros(3 * WIDTH), np.ones(3 * WIDTH), flat, 1.0)
    pooled = np.stack(table["pooled"])
    centre, spread = pooled.mean(axis=0), pooled.std(axis=0) + 1e-6
    pooled, apart = (pooled - centre) / spread, np.arange(len(pooled)) % 5 == 0
    weights = train_network(pooled[~apart], known[~apart])
    return QualityModel(vectors, centre, spread, weights,
                        fitted_temperature(_forward(weights, pooled[apart])[1], known[apart]))


def _score(model: QualityModel):
    def score(batches):
        for batch in batches:
            rows = np.concatenate([model.vectors.pooled(texts) for texts in text_arrays.slices(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(rows))], names=["id", "score"])
    return score


def score_quality(documents: DataFrame, model: QualityModel, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """(id, score) of every document: the probability that its label is 1.

    Null and empty texts get the score of a document without words.  Other columns are not read.
    """
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_score(model), "id long, score double").withColumnRenamed("id", id_column))
