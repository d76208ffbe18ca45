"""Quality rules on repetition and compressibility.

Counting rules come first: too few words, or too many words in repeated
three-word windows.  What passes is compressed with zstandard, as a whole and in
fixed chunks.  Repetitive text compresses too well and encoded or random text
too badly; how well normal prose compresses depends on its length, so each
length has limits of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import text_arrays


@dataclass(frozen=True)
class Band:
    """Allowed ratio of text bytes to compressed bytes, from ``min_bytes`` of text on."""

    min_bytes: int
    lowest: float
    highest: float


# Prose of any European language lies well within these limits at zstandard level 3.
DOCUMENT_BANDS = (Band(256, 1.05, 3.0), Band(1024, 1.25, 3.2), Band(4096, 1.45, 3.6), Band(32768, 1.6, 4.5),
                  Band(262144, 1.7, 6.0))
# A text is cut into chunks of the largest of these sizes that it fills.
CHUNK_BANDS = (Band(256, 1.12, 5.0), Band(1024, 1.28, 7.0), Band(4096, 1.3, 8.0))
LEVEL = 3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))

SCHEMA = ("id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, lowest_chunk_ratio double, highest_chunk_ratio double")


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    filled = [line for line in text.split(b"\n") if line.strip()]
    return len(filled) - len(set(filled))


def _sums(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def repeated_words(words: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """Per text, the words in three-word windows that occur twice or more in it."""
    counts = np.diff(first_word)
    windows, first_window = text_arrays.window_hashes(words, first_word, 3)
    text = np.repeat(np.arange(len(counts)), np.diff(first_window))
    _, which, uses = np.unique(windows ^ text_arrays.mixed(text.astype(np.uint64) + np.uint64(1)),
                               return_inverse=True, return_counts=True)
    again = np.flatnonzero(uses[which] > 1)
    starts = again + (first_word[:-1] - first_window[:-1])[text[again]]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[starts + i] = True
    return _sums(covered, first_word)


def _within(ratio: float, size: int, bands: Sequence[Band]) -> bool:
    band = max((b for b in bands if b.min_bytes <= size), key=lambda b: b.min_bytes, default=None)
    return band is None or band.lowest <= ratio <= band.highest


def chunk_starts(size: int, chunk: int) -> list[int]:
    """Where the chunks of a text begin; the last one ends with the text and may overlap the one before."""
    starts = list(range(0, size - chunk + 1, chunk))
    return starts + [size - chunk] * (size > chunk and size % chunk > 0)


def _measure(bands: Sequence[Band], chunk_bands: Sequence[Band]):
    def measure(batches):
        compressor = zstandard.ZstdCompressor(level=LEVEL, write_checksum=False)

        def ratio(data) -> float:
            return len(data) / len(compressor.compress(data))

        for batch in batches:
            parts = []
            for texts in text_arrays.slices(batch.column(1)):
                starts, stops, first_word = text_arrays.word_bounds(texts)
                n_words = np.diff(first_word)
                chars = _sums(~text_arrays.SPACE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.offsets)
                repeats = repeated_words(text_arrays.word_hashes(texts.data, starts, stops), first_word)
                failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
                lines, kept, whole, low, high = [], [], [], [], []
                for i in range(len(n_words)):
                    text = texts.data[texts.offsets[i]:texts.offsets[i + 1]].tobytes()
                    band = max((b for b in chunk_bands if b.min_bytes <= len(text)), key=lambda b: b.min_bytes, default=None)
                    chunks = [ratio(text[at:at + band.min_bytes])
                              for at in chunk_starts(len(text), band.min_bytes)] if band else []
                    lines.append(repeated_lines(text))
                    whole.append(ratio(text) if text else None)
                    low.append(min(chunks, default=None))
                    high.append(max(chunks, default=None))
                    kept.append(bool(not failed[i] and _within(whole[-1], len(text), bands)
                                     and all(band.lowest <= r <= band.highest for r in chunks)))
                parts.append(pa.RecordBatch.from_arrays([
                    batch.column(0).slice(texts.first, len(n_words)), pa.array(n_words), pa.array(chars),
                    pa.array(_sums(_SYMBOLS[texts.data], texts.offsets)), pa.array(lines, pa.int64()),
                    pa.array(repeats), pa.array(failed), pa.array(kept), pa.array(whole, pa.float64()),
                    pa.array(low, pa.float64()), pa.array(high, pa.float64())],
                    names=[field.split()[0] for field in SCHEMA.split(", ")]))
            yield from parts
    return measure


def compression_rules(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      bands: Sequence[Band] = DOCUMENT_BANDS, chunk_bands: Sequence[Band] = CHUNK_BANDS) -> DataFrame:
    """Counts, compression ratios and the verdict ``kept`` of every document.

    One row per input row with: n_words (runs without ASCII white space),
    word_chars (code points in words), n_symbols (of ``#*$%&|<>``), n_dup_lines
    (lines with a word that equal an earlier line), n_repeat_words, base_failed,
    kept, the ratio of the whole text and the lowest and highest of its
    chunks, which cover all of it.  Null and empty texts have no words, so they fail; ratios are null
    where there is nothing to compress.  Texts shorter than the first band are
    judged by the counts alone.  Other columns are not read.
    """
    return (documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(_measure(tuple(bands), tuple(chunk_bands)), SCHEMA).withColumnRenamed("id", id_column))
