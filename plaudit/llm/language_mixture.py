"""Language identification as a mixture of languages within each document.

The model holds, per language, the probability of every run of three letters
(word limits count as letters).  A document is taken as phrases of a few words, each
drawn from one of several languages; expectation-maximisation finds the
proportions under which its phrases are likeliest.  Languages that add less likelihood than a penalty for
having one more are dropped, the weakest first.  One further component, equally
likely for every run of letters, takes the phrases of no known language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import text_arrays
from plaudit.llm.sampling import labelled_sample

UNDETERMINED = "und"
GRAM_BUCKETS = 1 << 16
SAMPLE_ROWS = 10_000
PHRASE_WORDS = 6
STEPS = 12

# ASCII letters in lower case and all bytes of other letters; everything else parts words.
_LETTERS = np.zeros(256, dtype=np.uint32)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(1, 27)
_LETTERS[128:] = np.arange(27, 155)


@dataclass
class LanguageModel:
    """Languages and the log-probability of each letter-run bucket per language, unknown last."""

    languages: list[str]
    log_likelihood: np.ndarray


def letter_runs(texts: text_arrays.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of the run around each letter, start of each phrase in these, phrases before each text."""
    codes = np.concatenate([[0], _LETTERS[texts.data], [0]]).astype(np.uint32)
    edge = np.zeros(len(texts.data) + 1, dtype=bool)
    edge[texts.offsets] = True
    before, after = np.where(edge[:-1], 0, codes[:-2]), np.where(edge[1:], 0, codes[2:])
    at = np.flatnonzero(codes[1:-1])
    runs = (before[at] * 155 + codes[1:-1][at]) * 155 + after[at]
    buckets = (runs.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(16)
    words = np.flatnonzero(before[at] == 0)
    first_word = np.searchsorted(at[words], texts.offsets)
    place = np.arange(len(words)) - np.repeat(first_word[:-1], np.diff(first_word))
    starts = words[place % PHRASE_WORDS == 0]
    return buckets, starts, np.searchsorted(at[starts], texts.offsets)


def _count(languages: list[str]):
    def count(batches):
        totals = np.zeros((len(languages), GRAM_BUCKETS), dtype=np.int64)
        for batch in batches:
            codes = batch.column(2).to_numpy(zero_copy_only=False)
            for texts in text_arrays.slices(batch.column(1)):
                buckets, starts, first_phrase = letter_runs(texts)
                first = np.append(starts, len(buckets))[first_phrase]
                for i in range(len(first) - 1):
                    totals[codes[texts.first + i]] += np.bincount(buckets[first[i]:first[i + 1]],
                                                                  minlength=GRAM_BUCKETS)
        for code in range(len(languages)):
            used = np.flatnonzero(totals[code])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(used), code, dtype=np.int32)), pa.array(used), pa.array(totals[code][used])],
                names=["code", "bucket", "uses"])
    return count


def fit_languages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Count letter runs per language on at most ``rows`` labelled documents.

    Rows of the held-out third and rows with a null label are never read.
    """
    labels = documents.select(id_column, F.col(label_column).alias("label"))
    sample = labelled_sample(documents, labels, ["label"], rows, id_column, text_column)
    languages = sorted(r[0] for r in sample.select("label").distinct().collect())
    numbers = F.array_position(F.array(*map(F.lit, languages)), F.col("label")).cast("int") - 1 if languages else F.lit(0)
    counts = (sample.select("id", "text", numbers.alias("code"))
              .mapInArrow(_count(languages), "code int, bucket long, uses long")
              .groupBy("code", "bucket").agg(F.sum("uses").alias("uses")).toPandas())
    uses = np.zeros((len(languages) + 1, GRAM_BUCKETS))
    uses[counts["code"], counts["bucket"]] = counts["uses"]
    known = np.count_nonzero(uses.sum(axis=0)) + 1
    shares = (uses + 0.1) / (uses.sum(axis=1, keepdims=True) + 0.1 * known)
    shares[-1] = 1 / known
    return LanguageModel(languages, np.log(shares).astype(np.float32))


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values, axis=0, dtype=np.float64)])[first],
                   axis=0)


def proportions(likelihood: np.ndarray, first_phrase: np.ndarray, steps: int = STEPS) -> np.ndarray:
    """Share of each language in each text, from the likelihood of each phrase (scaled per phrase).

    ``first_phrase`` has the number of each text's first phrase, and one entry more.
    """
    counts = np.diff(first_phrase)
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.maximum(counts, 1)[:, None]

    def fitted(shares, steps):
        for _ in range(steps):
            weights = likelihood * shares[text]
            weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-30)
            shares = _per_text(weights, first_phrase) / total
        return shares

    def score(shares):
        phrases = np.log(np.maximum((likelihood * shares[text]).sum(axis=1, keepdims=True), 1e-30))
        return _per_text(phrases, first_phrase)[:, 0] - 0.5 * np.log(total[:, 0] + 1) * (shares > 0).sum(axis=1)

    shares = fitted(np.full((len(counts), likelihood.shape[1]), 1 / likelihood.shape[1]), steps)
    shares = np.where(shares < 1e-3, 0, shares)
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-30)
    best = score(shares)
    for _ in range(likelihood.shape[1] - 1):
        weakest = np.where(shares > 0, shares, np.inf).argmin(axis=1)
        fewer = shares.copy()
        fewer[np.arange(len(fewer)), weakest] = 0
        left = fewer.sum(axis=1, keepdims=True)
        if not (left > 0).any():
            break
        fewer = fitted(fewer / np.maximum(left, 1e-30), 2)
        scored = np.where(left[:, 0] > 0, score(fewer), -np.inf)
        better = scored > best
        if not better.any():
            break
        shares[better], best[better] = fewer[better], scored[better]
    return shares


def has_letter(text: bytes) -> bool:
    """Whether a UTF-8 text has a letter of any script."""
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _predict(model: LanguageModel):
    def predict(batches):
        for batch in batches:
            names, scores = [], []
            for texts in text_arrays.slices(batch.column(1)):
                buckets, starts, first_phrase = letter_runs(texts)
                if len(buckets):
                    logs = np.stack([np.add.reduceat(of_language[buckets], starts)
                                     for of_language in model.log_likelihood], axis=1)
                    likelihood = np.exp(logs - logs.max(axis=1, keepdims=True))
                    totals = _per_text(logs[:, :-1], first_phrase)
                else:
                    likelihood = np.zeros((0, len(model.languages) + 1), dtype=np.float32)
                    totals = np.zeros((len(first_phrase) - 1, len(model.languages)))
                shares = proportions(likelihood, first_phrase)[:, :-1]
                # Where no phrase looks like a known language, the likeliest of them is the nearest.
                nearest = np.where(shares.max(axis=1, initial=0) > 0, shares.argmax(axis=1), totals.argmax(axis=1)
                                   ) if shares.shape[1] else np.zeros(len(shares), dtype=int)
                ascii_letters = np.diff(np.concatenate([[0], np.cumsum(
                    (_LETTERS[texts.data] > 0) & (texts.data < 128))])[texts.offsets])
                for i, share in enumerate(shares):
                    text = texts.data[texts.offsets[i]:texts.offsets[i + 1]]
                    known = len(share) and (ascii_letters[i] or has_letter(text.tobytes()))
                    names.append(model.languages[int(nearest[i])] if known else UNDETERMINED)
                    scores.append(min(1.0, float(share.max())) if known else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])
    return predict


def identify_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every document.

    The score is the main language's share of the document's phrases.  A text that
    is null or has no letter is ``und`` with score 0; a text in no known language
    gets the nearest one with a low score.  Other columns are not read.
    """
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_predict(model), "id long, lang_pred string, score double").withColumnRenamed("id", id_column))
