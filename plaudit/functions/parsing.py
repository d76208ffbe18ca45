"""Parsing of the raw text columns of the export stage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plaudit.functions.text import strip_space

# A plain decimal number: optional sign, digits, optional fraction.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
# Whole when the fraction, if any, is all zeros.
_WHOLE = r"^[+-]?([0-9]+(\.0*)?|\.0+)\z"
# yyyy-MM-dd, optionally a space or 'T' and HH:mm:ss with up to six fraction digits.
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"


def parse_rating(text: Column | str) -> Column:
    """Text rating to INT: a whole decimal number, else null; no range check."""
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    integral = F.regexp_replace(F.regexp_extract(t, r"^([+-]?[0-9]*)", 1), r"^[+-]?\z", "0")
    return F.when(t.rlike(_NUMBER) & t.rlike(_WHOLE), integral.try_cast("int"))


def parse_timestamp(text: Column | str) -> Column:
    """Text date to TIMESTAMP_NTZ in the three accepted layouts, else null.

    The pattern check rejects other layouts; ``try_cast`` then rejects
    impossible dates and times such as February 30th or 24:00:00.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(_TIMESTAMP),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))
