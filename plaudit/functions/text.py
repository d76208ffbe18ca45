"""Review text cleaning and tokenising as native Spark column expressions.

Java's ``\\w`` and ``\\s`` are ASCII-only by default, so the classes below
spell out the Unicode-aware meaning: a word character is a letter or digit
of any script or ``_``; white space is the ASCII controls tab to carriage
return, the file/group/record/unit separators, NEL and every Unicode space,
line or paragraph separator.  Emoji, variation selectors and zero-width
joiners are neither, so they are removed as punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"\p{L}\p{N}_"
SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Mentions, hashtags and links; unanchored, so they also cut inside words.
HANDLES_AND_LINKS = f"@[{WORD}]+|#[{WORD}]+|http[^{SPACE}]+|www[^{SPACE}]+"
NOT_WORD_OR_SPACE = f"[^{WORD}{SPACE}]"
SPACE_RUN = f"[{SPACE}]+"
WORD_RUN = f"[{WORD}]+"
SURROUNDING_SPACE = f"^[{SPACE}]+|[{SPACE}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_handles_links(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), HANDLES_AND_LINKS, "")


def strip_punctuation(text: Column | str) -> Column:
    return F.regexp_replace(_col(text), NOT_WORD_OR_SPACE, "")


def squeeze_whitespace(text: Column | str) -> Column:
    # After the replacement every run is one ASCII space, which trim removes.
    return F.trim(F.regexp_replace(_col(text), SPACE_RUN, " "))


def strip_space(text: Column | str) -> Column:
    """Remove surrounding Unicode white space (``trim`` only removes ' ')."""
    return F.regexp_replace(_col(text), SURROUNDING_SPACE, "")


def clean_text(text: Column | str) -> Column:
    """Null to '', lower case, drop handles/tags/links, punctuation, squeeze."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return squeeze_whitespace(strip_punctuation(strip_handles_links(lowered)))


def word_tokens(text: Column | str) -> Column:
    """Lower-cased maximal runs of word characters, in order; null gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0),
        F.array().cast("array<string>"))


def space_tokens(text: Column | str) -> Column:
    """Split cleaned text on single spaces; empty or null text gives []."""
    t = _col(text)
    return F.when(F.coalesce(t, F.lit("")) == "", F.array().cast("array<string>")) \
        .otherwise(F.split(t, " "))


def is_blank(text: Column | str) -> Column:
    """True for text that is empty or white space only (null stays null)."""
    return strip_space(_col(text)) == ""
