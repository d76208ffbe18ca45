"""Language resources: sentiment lexicon, modifiers, stop words, lemmas.

Resources are ordinary tables supplied by the caller, so a full lexicon or
lemma list can replace the small ones without code changes.  They are joined
to exploded tokens; Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and falls back to a shuffle join
beyond it, so a large lexicon degrades gracefully instead of failing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass
class Resources:
    lexicon: DataFrame      # token STRING, valence DECIMAL(3,2)
    modifiers: DataFrame    # token STRING, kind STRING, increment DECIMAL(4,3)
    stop_words: DataFrame   # token STRING
    lemmas: DataFrame       # form STRING, lemma STRING
