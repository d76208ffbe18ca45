"""Bank registry lookups and the bank dimension upsert.

The registry (``bank_apps``) and the bank dimension are small, fixed-size
tables; Spark broadcasts them to the review-sized side by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import strip_space

SOURCE_NAME = "Google Play"


def bank_mapping(apps: DataFrame) -> DataFrame:
    """Distinct (bank_code, bank_name, listed_position) of the registry."""
    return apps.select("bank_code", "bank_name", "listed_position").distinct()


def tag_bank(payloads: DataFrame, apps: DataFrame) -> DataFrame:
    """Payload rows of registered apps with the app's bank code as ``bank``."""
    return payloads.join(apps.select("app_id", F.col("bank_code").alias("bank")), "app_id", "inner")


def upsert_banks(banks: DataFrame, apps: DataFrame) -> DataFrame:
    """Registry banks missing from ``banks`` (by exact name), with fresh ids.

    Returns only the new rows: ``app_name`` holds the bank's code and ids
    continue after the largest existing id in ``listed_position`` order.
    Applying the result and upserting again adds nothing.
    """
    start = banks.agg(F.coalesce(F.max("bank_id"), F.lit(0)).alias("m")).scalar()
    missing = bank_mapping(apps).join(banks.select("bank_name"), "bank_name", "left_anti")
    order = Window.orderBy("listed_position", "bank_name", "bank_code")
    return missing.select(
        (start + F.row_number().over(order)).cast("int").alias("bank_id"),
        "bank_name", F.col("bank_code").alias("app_name"))


def upserted_banks(banks: DataFrame, apps: DataFrame) -> DataFrame:
    """The bank dimension after the upsert: existing rows plus new ones."""
    return banks.select("bank_id", "bank_name", "app_name").unionByName(upsert_banks(banks, apps))


def resolve_bank_ids(df: DataFrame, apps: DataFrame, banks: DataFrame) -> DataFrame:
    """Add bank_name (registry name of the code) and bank_id (by that name).

    Matching is exact, case and spaces included; unknown or null codes give
    nulls.
    """
    names = apps.select(F.col("bank_code").alias("bank"), "bank_name").distinct()
    ids = banks.select("bank_name", "bank_id")
    return df.join(names, "bank", "left").join(ids, "bank_name", "left")


def unresolved_codes(exports: DataFrame, apps: DataFrame) -> DataFrame:
    """Raw bank values matching no registry code, with a suggested code.

    The suggestion is the one registry code equal to the value once both are
    lower-cased and stripped; null when none or several match.
    """
    counts = exports.groupBy("bank").agg(F.count(F.lit(1)).alias("n_rows"))
    codes = apps.select(F.col("bank_code")).distinct()
    unknown = counts.join(codes, counts["bank"] == codes["bank_code"], "left_anti")
    normal = codes.groupBy(F.lower(strip_space(F.col("bank_code"))).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("bank_code").alias("_code"))
    keyed = unknown.withColumn("_k", F.lower(strip_space(F.col("bank"))))
    return keyed.join(normal, "_k", "left").select(
        "bank", "n_rows", F.when(F.col("_n") == 1, F.col("_code")).alias("suggested_code"))
