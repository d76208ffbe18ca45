"""Lexicon-and-rules sentiment scoring as a relational Spark job.

Rules, applied to cleaned (lower-case, punctuation-free) text:

1. Tokens are the text split on spaces; one-character tokens are dropped.
   A lexicon token takes its valence, every other token 0.
2. For each lexicon token and distance d = 1, 2, 3 in turn: when the token
   d places earlier exists and is not itself a lexicon word, a booster adds
   its increment scaled by 1, 0.95 or 0.9 toward the sign of the value so
   far, and a negator multiplies the value by -0.74.
3. If 'but' occurs, values before its first occurrence are halved and values
   after it multiplied by 1.5.
4. With s the sum, compound = s / sqrt(s^2 + 15), rounded to four decimals.
5. With P = sum(v + 1) over positive values, N = sum(1 - v) over negative
   values and Z the number of zeros, the positive, negative and neutral
   shares are P, N and Z over P + N + Z, rounded to three decimals.

Capitalisation, punctuation and emoticon rules cannot fire on cleaned text
and are not modelled.

Plan shape: each review's tokens are zipped with their three predecessors in
the row, exploded, and joined to the lexicon and the modifiers by broadcast
hash joins (each a small table joined as it is, never combined by a
shuffle).  Values are computed with decimal arithmetic, so summation order
cannot move a score across a threshold, and summed per review.  When the
input is hash-partitioned on the review id, neither the per-review sum nor
the join back to the review rows shuffles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.labels import sentiment_label, sentiment_numeric
from plaudit.functions.numeric import round_double
from plaudit.functions.text import space_tokens
from plaudit.operators.resources import Resources

# Scale applied to a booster's increment by its distance 1, 2 or 3.
DISTANCE_SCALE = {1: Decimal("1"), 2: Decimal("0.95"), 3: Decimal("0.9")}
NEGATION_SCALAR = Decimal("-0.74")
BEFORE_BUT, AFTER_BUT = Decimal("0.5"), Decimal("1.5")
NORMALISATION_ALPHA = 15.0
VALUE_TYPE = "decimal(24,12)"

def _neighbour_roles(resources: Resources, d: int) -> tuple[DataFrame, DataFrame]:
    """Lexicon membership and modifier role of the token d places earlier."""
    lex = resources.lexicon.select(F.col("token").alias(f"_p{d}"), F.lit(True).alias(f"_lex{d}"))
    mods = resources.modifiers.select(
        F.col("token").alias(f"_p{d}"),
        F.when(F.col("kind") == "booster", F.col("increment").cast(VALUE_TYPE)).alias(f"_inc{d}"),
        (F.col("kind") == "negator").alias(f"_neg{d}"))
    return lex, mods


def token_values(df: DataFrame, id_col: str | list[str], text_col: str, resources: Resources) -> DataFrame:
    """One row per (review, token) with the token's final value ``_v``.

    Reviews without tokens keep one row with null token and value.
    """
    toks = F.filter(space_tokens(F.col(text_col)), lambda t: F.char_length(t) > 1)
    ctx = F.transform(F.col("_toks"), lambda t, i: F.struct(
        i.alias("pos"), t.alias("tok"),
        F.when(i >= 1, F.get(F.col("_toks"), i - 1)).alias("p1"),
        F.when(i >= 2, F.get(F.col("_toks"), i - 2)).alias("p2"),
        F.when(i >= 3, F.get(F.col("_toks"), i - 3)).alias("p3")))
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    exploded = (df.select(*ids, toks.alias("_toks"))
                .select(*ids, (F.array_position("_toks", "but") - 1).alias("_but"),
                        F.explode_outer(ctx).alias("_c"))
                .select(*ids, "_but", "_c.pos", "_c.tok", F.col("_c.p1").alias("_p1"),
                        F.col("_c.p2").alias("_p2"), F.col("_c.p3").alias("_p3")))
    lex = resources.lexicon.select(F.col("token").alias("tok"), F.col("valence").alias("_valence"))
    joined = exploded.join(lex, "tok", "left")
    for d in (1, 2, 3):
        lex_d, mods_d = _neighbour_roles(resources, d)
        joined = joined.join(lex_d, f"_p{d}", "left").join(mods_d, f"_p{d}", "left")

    v = F.col("_valence").cast(VALUE_TYPE)
    joined = joined.withColumn("_v", v)
    for d in (1, 2, 3):
        applies = F.col(f"_p{d}").isNotNull() & F.col(f"_lex{d}").isNull() & F.col("_v").isNotNull()
        step = (F.col(f"_inc{d}") * F.lit(DISTANCE_SCALE[d])).cast(VALUE_TYPE)
        boosted = F.when(applies & F.col(f"_inc{d}").isNotNull(),
                         F.col("_v") + F.when(F.col("_v") >= 0, step).otherwise(-step))\
            .otherwise(F.col("_v")).cast(VALUE_TYPE)
        joined = joined.withColumn("_v", boosted)
        negated = F.when(applies & F.coalesce(F.col(f"_neg{d}"), F.lit(False)),
                         F.col("_v") * F.lit(NEGATION_SCALAR)).otherwise(F.col("_v")).cast(VALUE_TYPE)
        joined = joined.withColumn("_v", negated)
    but = (F.when((F.col("_but") >= 0) & (F.col("pos") < F.col("_but")), F.col("_v") * F.lit(BEFORE_BUT))
           .when((F.col("_but") >= 0) & (F.col("pos") > F.col("_but")), F.col("_v") * F.lit(AFTER_BUT))
           .otherwise(F.col("_v")))
    # Non-lexicon tokens are worth 0; a missing token (no tokens at all) stays null.
    value = F.when(F.col("tok").isNotNull(), F.coalesce(but.cast(VALUE_TYPE), F.lit(0).cast(VALUE_TYPE)))
    return joined.select(*ids, "pos", "tok", value.alias("_v"))


def score_sentiment(df: DataFrame, resources: Resources, id_col: str | list[str],
                    text_col: str = "review") -> DataFrame:
    """Add compound, positive, negative and neutral scores, label and number.

    ``id_col`` (one column or a list) must identify rows.  All input
    columns are kept.  Scores are summed per id and joined back to ``df``;
    pass ``df`` hash-partitioned on the id (and read from a checkpoint or a
    table when it carries columns beyond id and text) so that neither step
    shuffles again.
    """
    ids = [id_col] if isinstance(id_col, str) else list(id_col)
    values = token_values(df.select(*ids, text_col), ids, text_col, resources)
    v = F.col("_v")
    sums = values.groupBy(*ids).agg(
        F.sum(v).alias("_s"),
        F.sum(F.when(v > 0, v + 1)).alias("_pos"),
        F.sum(F.when(v < 0, 1 - v)).alias("_neg"),
        F.count_if(v == 0).alias("_zero"))
    s = F.coalesce(F.col("_s"), F.lit(0)).cast("double")
    compound = round_double(s / F.sqrt(s * s + F.lit(NORMALISATION_ALPHA)), 4)
    p = F.coalesce(F.col("_pos"), F.lit(0)).cast("double")
    n = F.coalesce(F.col("_neg"), F.lit(0)).cast("double")
    z = F.col("_zero").cast("double")
    total = p + n + z

    def share(x):
        return F.when(total > 0, round_double(x / total, 3)).otherwise(F.lit(0.0))
    scores = sums.select(*ids, compound.alias("compound_score"),
                         share(p).alias("positive_score"), share(n).alias("negative_score"),
                         share(z).alias("neutral_score"))
    scored = df.join(scores, ids, "inner")
    label = sentiment_label(F.col("compound_score"))
    return scored.withColumn("sentiment_label", label) \
        .withColumn("sentiment_numeric", sentiment_numeric(F.col("sentiment_label")))
