"""Find credentials in texts by known patterns and by novelty.

Three patterns find what looks like a credential by form: an assignment to a
telling name, a cloud access key, a long hexadecimal run.  A fourth search looks
near words such as "bearer" or "signature" for strings that say nothing new to a
reader of code: each candidate is compressed with zstandard, primed with common
identifiers and with the text around the candidate.  A name or path compresses to few new bytes,
a random key does not; what needs nearly as many as a random string of its length and
alphabet is reported.  Keys wrapped over several lines are judged and reported as one.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGN_STEMS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MIN_VALUE = 12
FIELDS = ("kind", "start", "end", "text", "novelty")

# Words near which a random string is likely to be a credential.
SENSITIVE_STEMS = ("passw", "secret", "token", "key", "credential", "auth", "bearer", "signature")
SENSITIVE = re.compile(r"(?ai:passw|secret|token|key|credential|auth|bearer|signature)")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{20,}")
MIXED = re.compile(r"(?=.*[0-9]).*[A-Za-z]")
REACH = 64
# What may stand between the lines of a wrapped key, also in a quoted string.
LINE_BREAK = re.compile(r"[\x20\t]*(?:\r?\n|\\r?(?=n))[\x20\t]*")
LAST_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}(?![^\s\"'\\])")
END_MARK = re.compile(r"\s*-----END")
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", string.digits + string.ascii_lowercase,
             string.digits + string.ascii_uppercase, string.digits + string.ascii_letters + "+/")
SURROUNDINGS = 512
NOVELTY = 0.85

# Common names of code, configuration and web addresses.
IDENTIFIERS = (
    "http://www. https:// localhost:8080 .com/ .org/ /index.html /api/v1/ /usr/local/bin/ /home/user/ application/json "
    "Content-Type Authorization username password configuration connection environment production development "
    "version 1.0.0 2024-01-01T00:00:00 import return function string integer boolean default undefined null true false "
    "getElementById addEventListener toString initialize controller request response session database "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 your_api_key_here changeme example placeholder"
)


@lru_cache(maxsize=1024)
def _random_string(alphabet: str, length: int) -> bytes:
    return "".join(random.Random(length).choices(alphabet, k=length)).encode()


def novelty(value: str, surroundings: str, identifiers: str = IDENTIFIERS) -> float:
    """Share of ``value`` that is new: its added compressed bytes by those of a random string like it."""
    primed = zstandard.ZstdCompressionDict((identifiers + surroundings).encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    data = value.encode("utf-8", "replace")
    characters = set(value) - set("\r\n\t =")
    alphabet = next((a for a in ALPHABETS if characters <= set(a)), ALPHABETS[-1])
    empty = len(compressor.compress(b""))
    needed = min(len(data), len(compressor.compress(_random_string(alphabet, len(data)))) - empty)
    return min(1.0, (len(compressor.compress(data)) - empty) / needed)


def _around(text: str, start: int, end: int) -> str:
    """The text on both sides, without copies of what stands between or of the value that it assigns."""
    value = text[start:end]
    reach = SURROUNDINGS + len(value)
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    for copy in (value, value.rstrip("=").rpartition("=")[2]):
        if len(copy) >= MIN_VALUE:
            before, after = before.replace(copy, " "), after.replace(copy, " ")
    return before[-SURROUNDINGS:] + " " + after[:SURROUNDINGS]


def _wrapped_end(text: str, first: re.Match) -> int:
    """Where the lines end that continue a candidate: all as long as it, the last one perhaps shorter."""
    end, lines, width = first.end(), 1, len(first[0])
    while gap := LINE_BREAK.match(text, end):
        line = CANDIDATE.match(text, gap.end())
        if line and len(line[0]) == width:
            end, lines = line.end(), lines + 1
            continue
        last = LAST_LINE.match(text, gap.end())
        if last and len(last[0]) < width and (lines > 1 or last[0].endswith("=") or END_MARK.match(text, last.end())):
            end = last.end()
        break
    return end


def _merged(spans: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that the spans cover, in order."""
    starts, ends = [], []
    for start, end in sorted(spans):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return starts, ends


def scan(text: str | None) -> list[tuple[str, int, int, str, float]]:
    """(kind, start, end, text, novelty) of each find, in code points, by start and kind."""
    if not text:
        return []
    lowered = text.lower()
    matches = [("access", m, 0) for m in ACCESS.finditer(text)] + [("hex", m, 0) for m in HEX.finditer(text)]
    if any(stem in lowered for stem in ASSIGN_STEMS):
        matches += [("assign", m, 2) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found = [(kind, m.start(), m.end(), m[0], novelty(m[value], _around(text, m.start(), m.end())))
             for kind, m, value in matches]
    if any(stem in lowered for stem in SENSITIVE_STEMS):
        starts, stops = _merged([(m.start(), m.end()) for _, m, _ in matches])
        # Wrapped lines are judged together once, from the first of them.
        ends, at, judged = {m.end() for _, m, _ in matches}, 0, 0
        for m in CANDIDATE.finditer(text):
            if m.start() < at or not MIXED.match(m[0]):
                continue
            # A line right after a find may be the rest of it.
            gap = re.search(r"[\x20\t]*\r?\n[\x20\t]*$", text[max(0, m.start() - REACH):m.start()])
            follows = gap and m.start() - len(gap[0]) in ends
            if not follows and not SENSITIVE.search(text, max(0, m.start() - REACH), m.start()):
                continue
            following = bisect_left(starts, m.end())
            if following and stops[following - 1] > m.start():
                continue
            free = starts[following] if following < len(starts) else len(text)
            wrapped = _wrapped_end(text, m) if m.start() >= judged else m.end()
            judged = max(judged, wrapped)
            for end in sorted({wrapped, m.end()}, reverse=True):
                if end > free:
                    continue
                share = novelty(text[m.start():end], _around(text, m.start(), end))
                if share >= NOVELTY:
                    found.append(("novel", m.start(), end, text[m.start():end], share))
                    ends.add(end)
                    at = end
                    break
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_secrets(documents: DataFrame, text_column: str = "text", into: str = "secrets") -> DataFrame:
    """Add the credentials found in each text as an array of spans.

    A span has its kind, start and end in code points (end exclusive), its text
    and its novelty between 0 and 1.  Finds of one pattern do not overlap; finds of
    different patterns may, but a novel string never overlaps another find.  A null
    or empty text has none.
    """
    @F.pandas_udf("array<struct<kind: string, start: int, end: int, text: string, novelty: double>>")
    def scanned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(FIELDS, find)) for find in scan(text)])

    return documents.withColumn(into, scanned(F.col(text_column)))


def redacted(documents: DataFrame, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in the place of every credential; all else stays as it is."""
    @F.pandas_udf("string")
    def without(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: mask_spans(text, mask))

    return documents.withColumn(text_column, without(F.col(text_column)))


def mask_spans(text: str | None, mask: str) -> str | None:
    """``text`` with each run of overlapping finds replaced by one ``mask``."""
    parts, at = [], 0
    for _, start, end, _, _ in scan(text):
        if start >= at:
            parts += [text[at:start], mask]
        at = max(at, end)
    return text if not parts else "".join(parts) + text[at:]


def _count(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda find: find["kind"] == kind)).cast("long")


def _spans(secrets: str, kinds: tuple[str, ...]) -> Column:
    held = F.filter(secrets, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(held, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_digest(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts and positions of the credentials of every document, without their text.

    ``spans`` lists all finds as kind:start:end by start; ``base_sha256`` is the
    hash of the same list without the novel strings.
    """
    found = find_secrets(documents.select(id_column, F.col(text_column).alias("text")))
    return found.select(
        id_column, *(_count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(_spans("secrets", KINDS[:3]), 256).alias("base_sha256"), _spans("secrets", KINDS).alias("spans"),
        _count("novel").alias("n_novel"))
