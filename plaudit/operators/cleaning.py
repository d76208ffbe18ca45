"""Export-stage cleaning: typing, deduplication, null drop, KPI, text.

The order of steps matters: check columns, coerce, deduplicate on the *raw*
text, drop incomplete rows, measure missing data, clean the text, project.
Deduplicating before the null drop means a surviving copy with a bad date
takes its duplicates with it.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.parsing import parse_rating, parse_timestamp
from plaudit.functions.text import clean_text

RAW_COLUMNS = ["review", "rating", "date", "bank", "source"]
# Columns the missing-data KPI counts.
KPI_COLUMNS = ["review", "rating", "date", "bank", "source"]
DEDUP_KEY = ["review", "bank", "rating_value"]
# Reviews are ordered from the latest to the earliest by their distance to this time.
LATEST_TIME = "9999-12-31 00:00:00"


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Stop when a required column is absent."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")
    return df


def tidy_names(headers: list[str]) -> list[str]:
    """Delete header characters outside [a-zA-Z0-9_], then lower-case.

    'Unnamed: 0' becomes 'unnamed0' and 'Compound_Score' 'compound_score'.
    Two headers that normalise to the same name are an error.
    """
    allowed = set(string.ascii_letters + string.digits + "_")
    names = ["".join(filter(allowed.__contains__, header)).lower() for header in headers]
    clashes = sorted({n for n in names if names.count(n) > 1})
    if clashes:
        raise ValueError(f"headers normalise to the same name: {', '.join(clashes)}")
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns as ``tidy_names`` does."""
    return df.toDF(*tidy_names(df.columns))


def project_columns(df: DataFrame, renames: dict[str, str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Rename columns (absent ones ignored), then keep ``keep`` in that order."""
    out = df.withColumnsRenamed({k: v for k, v in (renames or {}).items() if k in df.columns})
    return out.select(*keep) if keep else out


def coerce_types(raw: DataFrame) -> DataFrame:
    """Typed rating (INT) and date (TIMESTAMP_NTZ); null when unparseable."""
    return raw.withColumns({"rating": parse_rating(F.col("rating")),
                            "date": parse_timestamp(F.col("date"))})


def first_per_key(df: DataFrame, key: list[str], order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` value of each key group.

    Nulls in key columns group together.  ``min`` over a struct led by the
    order column picks the whole winning row in one partial + final
    aggregate, so a hot key is reduced on the map side before the shuffle
    and no group is ever gathered into one task.
    """
    others = [c for c in df.columns if c not in key and c != order]
    winner = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_w")
    return df.groupBy(*key).agg(winner).select(
        *[F.col(c) for c in key], F.col(f"_w.{order}").alias(order),
        *[F.col(f"_w.{c}").alias(c) for c in others])


def dedup_exports(raw: DataFrame) -> DataFrame:
    """First export row (smallest export_seq) per raw text, bank and parsed rating."""
    keyed = raw.withColumn("rating_value", parse_rating(F.col("rating")))
    return first_per_key(keyed, DEDUP_KEY, "export_seq").select(raw.columns)


def duplicate_groups(raw: DataFrame) -> DataFrame:
    """Groups of repeated raw reviews that deduplication collapses."""
    keyed = raw.select("export_seq", "review", "bank", parse_rating(F.col("rating")).alias("rating"))
    return keyed.groupBy("review", "bank", "rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("export_seq").alias("kept_export_seq")) \
        .filter(F.col("n_rows") >= 2) \
        .withColumn("dropped", F.col("n_rows") - 1)


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.na.drop(how="any", subset=columns)


def missing_data_kpi(df: DataFrame, columns: list[str] = KPI_COLUMNS,
                     limit_pct: float = 5.0) -> DataFrame:
    """Share of null cells among ``columns``; kpi_met when strictly below limit."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in columns), F.lit(0))
    stats = df.agg(F.count(F.lit(1)).alias("n_rows"), nulls.cast("long").alias("null_cells"))
    pct = F.when(F.col("n_rows") > 0,
                 F.col("null_cells") * 100.0 / (F.col("n_rows") * len(columns)))
    return stats.select("n_rows", "null_cells", pct.alias("missing_pct")) \
        .withColumn("kpi_met", F.coalesce(F.col("missing_pct") < limit_pct, F.lit(False)))


def deduplicated_typed(raw: DataFrame) -> DataFrame:
    """Coerce and deduplicate: the typed export rows that survive dedup."""
    return coerce_types(dedup_exports(raw))


def preprocess(raw: DataFrame, partitions: int | None = None) -> DataFrame:
    """The clean stage: export_seq, bank, source, date, rating, review (cleaned).

    With ``partitions`` the complete rows are hash-partitioned on export_seq
    into that many partitions before the text is cleaned, so cleaning and
    every later per-review step run in parallel on id-partitioned data.
    """
    require_columns(raw, ["export_seq", *RAW_COLUMNS])
    complete = drop_incomplete(deduplicated_typed(raw), ["review", "rating", "date"])
    if partitions:
        complete = complete.repartition(partitions, "export_seq")
    return complete.select("export_seq", "bank", "source", "date", "rating",
                           clean_text(F.col("review")).alias("review"))


def newest_store_reviews(raw: DataFrame) -> DataFrame:
    """One row per store review: its newest fetched version (rows of the raw payload stage)."""
    others = [c for c in raw.columns if c not in ("review_uid", "fetched_at")]
    newest = F.max(F.struct("fetched_at", *others)).alias("_n")
    return raw.groupBy("review_uid").agg(newest).select("review_uid", *[f"_n.{c}" for c in others])


def latest_of_equal_reviews(reviews: DataFrame) -> DataFrame:
    """Of store reviews equal in raw text, bank and rating, the latest, then that with the smallest id.

    Nulls are equal; a review without a date gives way to any other.  One aggregate
    with a partial stage, so a very common text costs a row per task and texts are
    shuffled once.
    """
    key = ["review", "bank", "rating"]
    others = [c for c in reviews.columns if c not in (*key, "date", "review_uid")]
    age = F.lit(LATEST_TIME).cast("timestamp_ntz") - F.col("date")
    first = F.min(F.struct(F.isnull("date").alias("_undated"), age.alias("_age"), "review_uid", "date", *others))
    return reviews.groupBy(*key).agg(first.alias("_w")).select(
        *key, "_w.date", "_w.review_uid", *[f"_w.{c}" for c in others])


def preprocess_store_reviews(raw: DataFrame, partitions: int) -> DataFrame:
    """The clean stage of landed store reviews: review_uid, bank, source, date, rating, review (cleaned)."""
    require_columns(raw, ["review_uid", "fetched_at", *RAW_COLUMNS])
    kept = latest_of_equal_reviews(newest_store_reviews(raw))
    complete = drop_incomplete(kept, ["review", "rating", "date"]).repartition(partitions, "review_uid")
    return complete.select("review_uid", "bank", "source", "date", "rating", clean_text(F.col("review")).alias("review"))
