"""Toxicity categories predicted by a chain of linear classifiers.

Categories are label columns, predicted in the given order.  Each model sees the
marks of a text (words, and beginnings of words, that differ in how often they occur with and
without the label) and the probabilities of all earlier categories.  While
fitting, those probabilities come from models that have not seen the row, so a
later model learns how far an earlier one can be trusted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import text_arrays
from plaudit.llm.sampling import labelled_sample

MARK_BUCKETS = 1 << 18
PREFIX_BYTES = (4, 5, 6, 8)
MARKS = 256
SAMPLE_ROWS = 8_000
FOLDS = 4


def text_marks(texts: text_arrays.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, mark bucket) pairs of a slice; case does not matter."""
    data = text_arrays.LOWER[texts.data]
    starts, stops, first_word = text_arrays.word_bounds(texts)
    letters = ((data >= 97) & (data < 123)) | (data >= 128)
    # Words without the punctuation at their ends.
    reach = np.concatenate([[0], np.cumsum(letters)])
    at = np.flatnonzero(letters)
    filled = reach[stops] > reach[starts]
    text = np.repeat(np.arange(len(first_word) - 1), np.diff(first_word))[filled]
    begins, ends = at[reach[starts[filled]]], at[reach[stops[filled]] - 1] + 1
    marks = [text_arrays.word_hashes(data, begins, ends)]
    for size in PREFIX_BYTES:
        cut = np.minimum(begins + size, ends)
        marks.append(text_arrays.mixed(text_arrays.word_hashes(data, begins, cut) + np.uint64(size)))
    buckets = np.concatenate(marks) % np.uint64(MARK_BUCKETS)
    return np.tile(text, len(marks)), buckets.astype(np.int64)


@dataclass
class CategoryModel:
    """A linear model: the marks that count with their log-odds, and weights for these, earlier categories and a constant."""

    marks: np.ndarray
    odds: np.ndarray
    weights: np.ndarray


@dataclass
class ChainModel:
    categories: list[str]
    models: list[CategoryModel]

    def probabilities(self, texts: text_arrays.TextSlice) -> np.ndarray:
        """One row per text, one column per category."""
        text, buckets = text_marks(texts)
        rows = np.zeros((len(texts.offsets) - 1, 0))
        for model in self.models:
            present = _present(text, buckets, model.marks, len(rows))
            rows = np.column_stack([rows, _probability(present * model.odds, rows, model.weights)])
        return rows


def _present(text: np.ndarray, buckets: np.ndarray, marks: np.ndarray, rows: int) -> np.ndarray:
    place = np.full(MARK_BUCKETS, -1, dtype=np.int32)
    place[marks] = np.arange(len(marks))
    found = place[buckets]
    held = found >= 0
    present = np.zeros((rows, len(marks)), dtype=np.float32)
    present[text[held], found[held]] = 1
    return present


def _logit(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-4, 1 - 1e-4) / (1 - np.clip(p, 1e-4, 1 - 1e-4)))


def _inputs(present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack([present, _logit(earlier), np.ones(len(present))]).astype(np.float32)


def _probability(present: np.ndarray, earlier: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_inputs(present, earlier) @ weights, -30, 30)))


def _fit_linear(rows: np.ndarray, labels: np.ndarray, steps: int = 120, penalty: float = 2e-4) -> np.ndarray:
    """Logistic regression by accelerated gradient descent."""
    weights = ahead = np.zeros(rows.shape[1], dtype=np.float32)
    vector = np.ones(rows.shape[1], dtype=np.float32)
    for _ in range(15):
        vector = rows.T @ (rows @ vector)
        norm = np.linalg.norm(vector)
        vector /= max(norm, 1e-9)
    rate = 4 * len(rows) / max(norm, 1e-9)
    for step in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead, -30, 30))) - labels
        moved = ahead - rate * (rows.T @ error / len(rows) + penalty * ahead)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return weights


def fit_chain(texts: list[text_arrays.TextSlice], labels: np.ndarray, categories: list[str],
              marks: int = MARKS, folds: int = FOLDS) -> ChainModel:
    """Fit one model per category on texts and a 0/1 array with a column per category."""
    pairs, before = [], 0
    for part in texts:
        text, buckets = text_marks(part)
        pairs.append(np.unique((text + before) * MARK_BUCKETS + buckets))
        before += len(part.offsets) - 1
    pairs = np.concatenate(pairs) if pairs else np.zeros(0, dtype=np.int64)
    text, buckets = pairs // MARK_BUCKETS, pairs % MARK_BUCKETS
    fold = np.arange(len(labels)) % folds
    earlier, models = np.zeros((len(labels), 0)), []
    for column in range(len(categories)):
        known = labels[:, column]
        if len(known) < folds or known.min() == known.max():
            # Nothing to tell apart: every text gets the share of the label, 0 without any labels.
            weights = np.zeros(column + 1, dtype=np.float32)
            weights[-1] = _logit(known.mean() if len(known) else 0.0)
            models.append(CategoryModel(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.float32), weights))
            earlier = np.column_stack([earlier, np.full(len(known), known.mean() if len(known) else 0.0)])
            continue
        positive = np.bincount(buckets[known[text] == 1], minlength=MARK_BUCKETS)
        negative = np.bincount(buckets[known[text] == 0], minlength=MARK_BUCKETS)
        share = [(positive + 0.5) / (known.sum() + 1), (negative + 0.5) / ((1 - known).sum() + 1)]
        signal = np.abs(share[0] - share[1]) / np.sqrt(share[0] + share[1])
        signal[positive + negative < 3] = 0
        chosen = np.sort(np.argsort(-signal, kind="stable")[:marks])
        odds = np.log(share[0][chosen] / share[1][chosen]).astype(np.float32)
        present = _present(text, buckets, chosen, len(labels)) * odds
        inputs = _inputs(present, earlier)
        unseen = np.zeros(len(labels))
        for k in range(folds):
            weights = _fit_linear(inputs[fold != k], known[fold != k])
            unseen[fold == k] = _probability(present[fold == k], earlier[fold == k], weights)
        models.append(CategoryModel(chosen, odds, _fit_linear(inputs, known)))
        earlier = np.column_stack([earlier, unseen])
    return ChainModel(categories, models)


def fit_toxicity(documents: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id",
                 text_column: str = "text", rows: int = SAMPLE_ROWS) -> ChainModel:
    """Fit the chain on at most ``rows`` labelled documents, none from the held-out third.

    ``labels`` has a 0/1 column per category; rows with a null among them are left out.
    A category with hardly any labels, or one value only, gets the label's share for all texts.
    """
    sample = labelled_sample(documents, labels, categories, rows, id_column, text_column).toArrow().sort_by("id")
    known = np.column_stack([sample[c].to_numpy() for c in categories]).astype(np.float32)
    return fit_chain(list(text_arrays.slices(sample["text"])), known, categories)


def _classify(model: ChainModel):
    def classify(batches):
        for batch in batches:
            rows = np.concatenate([model.probabilities(texts) for texts in text_arrays.slices(batch.column(1))])
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows.T)], names=["id", *model.categories])
    return classify


def classify_toxicity(documents: DataFrame, model: ChainModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The id of every document and its probability for each category.

    Null and empty texts have no marks and get the probabilities of such a text.  Other columns are not read.
    """
    schema = ", ".join(["id long", *(f"`{c}` double" for c in model.categories)])
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_classify(model), schema).withColumnRenamed("id", id_column))
