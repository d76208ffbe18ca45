"""Find benchmark items in documents, also with other numbers, names or units.

Texts are taken as tokens, and each window of a few tokens becomes a template:
numbers, names and units give way to typed placeholders, all other words stay,
in lower case.  A document holds an item when it holds enough of the item's
template windows, and when the values in the placeholders changed consistently:
what was one name in the item must be one name in the document.

All steps are built-in column functions.  Every two words in a row of a document
are looked up among one pair of plain words from each benchmark window; windows
are compared only where such an anchor was found.  What has no plain words to look
up, such as a sum, is looked up by its exact tokens and must be the same in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.staging import written

WINDOW = 8
MIN_SHARE = 0.5
# Windows up to this number (about 100 MB) are sent to every executor; beyond it, both sides are shuffled.
BROADCAST_WINDOWS = 500_000

# Everything but letters, digits and sentence ends parts tokens.
_BETWEEN = r"[^\p{L}\p{M}\p{N}.!?]+"
_SENTENCE_ENDS = ".!?"
# What parts a word from sentence ends that stand alone, as in "how many ? None".
_BEFORE_LONE_ENDS = r"(?<=[\p{L}\p{M}\p{N}.!?])[^\p{L}\p{M}\p{N}.!?]++(?=[.!?]++(?![\p{L}\p{M}\p{N}]))"
# Scripts that write words without spaces: each character is a token.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_BETWEEN_CHARACTERS = (rf"(?<=[{_UNSPACED}])(?=[\p{{L}}\p{{N}}])"
                       rf"|(?<=[\p{{L}}\p{{M}}\p{{N}}.!?])(?=[{_UNSPACED}&&[\p{{L}}]])")
_NUMBER = r"\p{Nd}"
_NAME = r"^\p{Lu}\p{Ll}"

# Words that name a unit when they follow a number.
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "mg", "g", "kg",
         "ton", "tons", "ounce", "ounces", "pound", "pounds", "ml", "l", "litre", "litres", "liter", "liters", "gallon",
         "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month",
         "months", "year", "years", "cent", "cents", "dollar", "dollars", "euro", "euros", "percent", "degrees")

# Words that begin sentences and are no names, also where the benchmark never has them in lower case.
FIRST_WORDS = ("a", "an", "the", "this", "that", "these", "those", "there", "he", "she", "it", "they", "we", "you", "i",
               "his", "her", "its", "their", "if", "in", "on", "at", "after", "before", "for", "from", "to", "and", "but",
               "then", "how", "what", "when", "where", "which", "who", "whose", "why", "is", "are", "was", "were", "do",
               "does", "did", "can", "each", "every", "all", "some", "find", "calculate")

# Words of German.  It capitalises all nouns, so there a capital does not tell a name.
GERMAN_WORDS = ("der", "die", "das", "dem", "ein", "eine", "einen", "einem", "einer", "und", "ist", "sind", "nicht", "für",
                "wie", "mit", "auf", "von", "zu", "im", "er", "sie", "hat", "wird", "viele")
MIN_GERMAN = 2


def tokens(text: Column) -> Column:
    """Words and numbers of a text, each with the sentence end that follows it, attached or not.

    Only the first token can be empty or have no word, when the text begins so, and
    only the last can be empty.
    """
    joined = F.regexp_replace(text, _BEFORE_LONE_ENDS, "")
    return (F.when(text.rlike(f"[{_UNSPACED}]"), F.split(joined, f"{_BETWEEN}|{_BETWEEN_CHARACTERS}"))
            .otherwise(F.split(joined, _BETWEEN)))


def plain(token: Column) -> Column:
    """A token in lower case, without the sentence ends around it."""
    return F.btrim(F.lower(token), F.lit(_SENTENCE_ENDS))


def _kind(token: Column, before: Column) -> Column:
    """The placeholder of a number, of a unit after a number or of a capitalised word, null for other tokens."""
    return (F.when(token.rlike(_NUMBER), "<number>")
            .when(before.rlike(_NUMBER) & plain(token).isin(*UNITS), "<unit>")
            .when(F.ltrim(token, F.lit(_SENTENCE_ENDS)).rlike(_NAME), "<name>"))


def _templates(items: DataFrame) -> DataFrame:
    """Add ``shape``: the words of each item in lower case, with typed placeholders.

    A capitalised word is a name within a sentence.  At the start of a sentence it is one
    unless the benchmark has it in lower case too, or it is a usual first word, and
    the same item does not use it as a name elsewhere.  In German, which capitalises
    every noun, no word counts as a name.
    """
    starts = F.transform("words", lambda token, i: (i == 0) | F.get("words", i - 1).rlike("[.!?]$"))
    items = items.withColumn("tokens", F.zip_with("words", starts, lambda token, start: F.struct(
        token.alias("token"), start.alias("starts"))))
    capital = F.filter("tokens", lambda t: F.ltrim(t["token"], F.lit(_SENTENCE_ENDS)).rlike(_NAME))
    names = F.transform(F.filter(capital, lambda t: ~t["starts"]), lambda t: plain(t["token"]))
    first = F.array_distinct(F.transform(F.filter(capital, lambda t: t["starts"]), lambda t: plain(t["token"])))
    german = F.size(F.array_intersect(F.transform("words", plain), F.array(*map(F.lit, GERMAN_WORDS)))) >= MIN_GERMAN
    items = written(items.select("item", "item_id", "words", german.alias("german"),
                                 F.array_except(first, names).alias("first")), "items")
    lower = (items.select(F.explode("words").alias("word")).filter(~F.col("word").rlike(r"\p{Lu}"))
             .select(plain(F.col("word")).alias("word")).distinct())
    opening = items.select("item", F.explode("first").alias("word"))
    usual = (opening.join(lower, "word", "left_semi").unionByName(opening.filter(F.col("word").isin(*FIRST_WORDS)))
             .groupBy("item").agg(F.collect_set("word").alias("usual")))

    def typed(token: Column, i: Column) -> Column:
        kind = _kind(token, F.get("words", i - 1))
        common = (kind == "<name>") & (F.col("german") | F.coalesce(F.array_contains("usual", plain(token)), F.lit(False)))
        return F.when(common, plain(token)).otherwise(F.coalesce(kind, plain(token)))
    return items.join(usual, "item", "left").select("item_id", "words", F.transform("words", typed).alias("shape"))


def _anchors(window: int) -> Column:
    """What to look up for the window at ``place`` of ``shape``: one or two structs.

    The longest two plain words in a row serve best, then two around one placeholder.  A
    window without either takes the nearest such pair of its item, and also its own
    longest pair of exact tokens, or its only token.  ``gap`` is the distance of the two.
    """
    place, end = F.col("place"), F.least(F.col("place") + window, F.size("shape"))

    def plain_pair(at: Column) -> Column:
        words = [F.get("shape", at + i) for i in range(3)]
        held = [~F.coalesce(word, F.lit("<")).startswith("<") for word in words]
        gap = F.when(held[0] & held[1], 1).when(held[0] & held[2], 2)
        second = F.when(gap == 1, words[1]).otherwise(words[2])
        outside = F.greatest(place - at, at + gap - end + 1, F.lit(0))
        return F.when(gap.isNotNull(), F.struct(
            (-outside).alias("near"), (-gap).alias("close"), (F.length(words[0]) + F.length(second)).alias("length"),
            (-at).alias("turn"), words[0].alias("first"), second.alias("second")))

    def exact_pair(at: Column) -> Column:
        first, second = plain(F.get("words", at)), plain(F.get("words", at + 1))
        return F.struct((F.length(first) + F.length(second)).alias("length"), (-at).alias("turn"), first.alias("first"),
                        second.alias("second"))

    def anchor(pair: Column, gap: Column, exact: bool) -> Column:
        return F.struct(pair["first"].alias("first"), pair["second"].alias("second"), gap.cast("int").alias("gap"),
                        (-pair["turn"] - place).alias("anchor_at"), F.lit(exact).alias("exact"))

    around = F.sequence(F.greatest(place - 2 * window, F.lit(0)), F.least(end + 2 * window, F.size("shape")) - 1)
    best = F.array_max(F.transform(around, plain_pair))
    own = F.when(end - place > 1, anchor(F.array_max(F.transform(F.sequence(place, end - 2), exact_pair)), F.lit(1), True)
                 ).otherwise(F.struct(plain(F.get("words", place)).alias("first"), F.lit("").alias("second"),
                                      F.lit(0).alias("gap"), F.lit(0).alias("anchor_at"), F.lit(True).alias("exact")))
    return F.array_compact(F.array(F.when(best.isNotNull(), anchor(best, -best["close"], False)),
                                   F.when(best.isNull() | (best["near"] < 0), own)))


def benchmark_windows(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> DataFrame:
    """Template windows of every item, each with one or two anchors by which to look it up.

    An item shorter than ``window`` is one window.
    """
    items = (benchmark.select(F.col(id_column).cast("long").alias("item_id"),
                              F.filter(tokens(F.col(text_column)), lambda t: plain(t) != "").alias("words"))
             .filter(F.size("words") > 0).distinct().withColumn("item", F.xxhash64("item_id", "words")))
    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - window))
    return (_templates(items).withColumn("place", F.explode(starts)).withColumn("anchor", F.explode(_anchors(window)))
            .select("item_id", "place", F.slice("shape", F.col("place") + 1, F.lit(window)).alias("shape"),
                    F.transform(F.slice("words", F.col("place") + 1, F.lit(window)), plain).alias("item_words"), "anchor.*"))


def _anchored(documents: DataFrame, windows: DataFrame, gaps: list[int]) -> DataFrame:
    """(id, hits): where each document has the anchor of which benchmark window."""
    later = [F.slice("words", F.lit(gap + 1), F.size("words")).alias(f"after_{gap}") for gap in gaps if gap]
    ends = [F.struct(F.lit(gap).alias("gap"), (plain(F.col(f"tokens.after_{gap}")) if gap else F.lit("")).alias("second"))
            for gap in gaps]
    pairs = (documents.select("id", tokens(F.col("text")).alias("words"))
             .select("id", F.posexplode_outer(F.arrays_zip(F.col("words").alias("first"), *later)).alias("at", "tokens"))
             .select("id", "at", plain(F.col("tokens.first")).alias("first"), F.explode(F.array(*ends)).alias("end"))
             .select("id", "at", "first", "end.*"))
    return (pairs.join(windows, ["first", "second", "gap"])
            .select("id", F.struct("item_id", "place", "shape", "item_words", "exact",
                                   (F.col("at") - F.col("anchor_at")).alias("start")).alias("hit"))
            .filter("hit.start >= 0").groupBy("id").agg(F.collect_set("hit").alias("hits")))


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
                    min_share: float = MIN_SHARE) -> DataFrame:
    """(id, item id, share, changed) for each document that holds a benchmark item.

    ``share`` is the part of the item's windows found in the document, at least
    ``min_share``; ``changed`` tells whether any number, name or unit differs.
    Null and empty texts on either side match nothing.  Repeated rows count once.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    windows = written(benchmark_windows(benchmark, item_column, item_text_column, window), "windows")
    sent = F.broadcast(windows) if windows.count() <= BROADCAST_WINDOWS else windows
    gaps = sorted(row.gap for row in windows.select("gap").distinct().collect())
    hits = written(_anchored(texts, sent, gaps or [1]), "anchored")
    holders = written(hits.select("id"), "holders")
    # The document's words at each hit, led by the word before them.
    located = F.transform("hits", lambda hit: hit.withField(
        "window", F.slice("words", hit["start"] + 1, F.size(hit["shape"]) + 1)))

    def same(kind: Column, i: Column) -> Column:
        token = F.get("window", i + 1)
        return (plain(token) == F.get("item_words", i)) | (
            ~F.col("exact") & kind.startswith("<") & (_kind(token, F.get("window", i)) == kind))

    slots = F.transform("shape", lambda kind, i: F.when(kind.startswith("<"), F.struct(
        F.get("item_words", i).alias("was"), plain(F.get("window", i + 1)).alias("now"))))
    found = (texts.join(holders, "id", "left_semi").join(hits, "id")
             .select("id", "hits", F.concat(F.array(F.lit(None).cast("string")), tokens(F.col("text"))).alias("words"))
             .select("id", F.explode(located).alias("hit")).select("id", "hit.*")
             .filter(F.forall(F.transform("shape", same), lambda held: held))
             .select("id", "item_id", "place", (F.col("start") - F.col("place")).alias("shift"),
                     F.filter(slots, lambda slot: slot.isNotNull()).alias("slots")))
    # One copy of an item has one shift; it has no more windows than the item.
    copies = (found.groupBy("id", "item_id", "shift")
              .agg(F.collect_set("place").alias("places"),
                   F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"))
              .filter(F.size("slots") == F.size(F.array_distinct("slots.was"))))
    totals = windows.groupBy("item_id").agg(F.count_distinct("place").alias("n_windows"))
    return (copies.select("id", "item_id", F.exists("slots", lambda s: s["was"] != s["now"]).alias("changed"),
                          F.explode("places").alias("place"))
            .groupBy("id", "item_id").agg(F.count_distinct("place").alias("n"), F.min("changed").alias("changed"))
            .join(F.broadcast(totals) if sent is not windows else totals, "item_id")
            .select(F.col("id").alias(id_column), F.col("item_id").alias(item_column),
                    (F.col("n") / F.col("n_windows")).alias("share"), "changed")
            .filter(F.col("share") >= min_share))
