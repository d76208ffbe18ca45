"""Brute-force, row-at-a-time versions of the text rules, for tests only.

They follow the written rules directly in plain Python over pandas frames,
so that the Spark jobs can be compared with an independent computation.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from decimal import Decimal

import regex

WORD = r"[\p{L}\p{N}_]"
SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"


def clean(text):
    t = "" if text is None else str(text).lower()
    t = regex.sub(rf"@{WORD}+|#{WORD}+|http(?:(?!{SPACE}).)+|www(?:(?!{SPACE}).)+", "", t)
    t = regex.sub(rf"(?:(?!{WORD}|{SPACE}).)", "", t)
    t = regex.sub(rf"{SPACE}+", " ", t)
    return t.strip(" ")


def parse_rating(text):
    if text is None:
        return None
    t = regex.sub(rf"^{SPACE}+|{SPACE}+$", "", text)
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", t):
        return None
    d = Decimal(t)
    if d != d.to_integral_value():
        return None
    v = int(d)
    return v if -2**31 <= v < 2**31 else None


def parse_date(text):
    import datetime
    if text is None or not re.fullmatch(
            r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?", text):
        return None
    t = text.replace("T", " ")
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in t else ("%Y-%m-%d %H:%M:%S" if " " in t else "%Y-%m-%d")
    try:
        return datetime.datetime.strptime(t, fmt)
    except ValueError:
        return None


def score(text, lexicon, boosters, negators):
    """(compound, pos, neg, neu) by the lexicon rules, decimal arithmetic."""
    toks = [t for t in ("" if text is None else text).split(" ") if len(t) > 1]
    values = []
    for i, tok in enumerate(toks):
        if tok not in lexicon:
            values.append(Decimal(0))
            continue
        v = Decimal(lexicon[tok])
        for d, scale in ((1, Decimal(1)), (2, Decimal("0.95")), (3, Decimal("0.9"))):
            if i - d < 0:
                continue
            prev = toks[i - d]
            if prev in lexicon:
                continue
            if prev in boosters:
                step = Decimal(boosters[prev]) * scale
                v = v + step if v >= 0 else v - step
            if prev in negators:
                v = v * Decimal("-0.74")
        values.append(v)
    if "but" in toks:
        b = toks.index("but")
        values = [v * Decimal("0.5") if i < b else v * Decimal("1.5") if i > b else v
                  for i, v in enumerate(values)]
    s = float(sum(values, Decimal(0)))
    compound = round(s / math.sqrt(s * s + 15), 4) if values else 0.0
    p = float(sum((v + 1 for v in values if v > 0), Decimal(0)))
    n = float(sum((1 - v for v in values if v < 0), Decimal(0)))
    z = float(sum(1 for v in values if v == 0))
    total = p + n + z
    if total == 0:
        return compound, 0.0, 0.0, 0.0
    return compound, round(p / total, 3), round(n / total, 3), round(z / total, 3)


def label(compound):
    return "POSITIVE" if compound >= 0.05 else "NEGATIVE" if compound <= -0.05 else "NEUTRAL"


def topic_tokens(text, stop, lemmas):
    words = regex.findall(rf"{WORD}+", (text or "").lower())
    return [lemmas.get(w, w) for w in words if len(w) > 2 and w not in stop]


def terms(tokens):
    t = [x for x in tokens if len(x) >= 2]
    return t + [f"{a} {b}" for a, b in zip(t, t[1:])]


def tfidf(docs: dict, min_df=5, max_df=0.85, vocab_df=None, n=None):
    """{id: {term: weight}} for {id: tokens} (non-empty token lists)."""
    counts = {k: Counter(terms(v)) for k, v in docs.items()}
    if vocab_df is None:
        df = Counter(t for c in counts.values() for t in c)
        n = len(counts)
        vocab_df = {t: d for t, d in df.items() if min_df <= d <= max_df * n}
    out = {}
    for k, c in counts.items():
        raw = {t: tf * (math.log((1 + n) / (1 + vocab_df[t])) + 1) for t, tf in c.items() if t in vocab_df}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        out[k] = {t: w / norm for t, w in raw.items()} if norm else {}
    return out, vocab_df, n
