"""CSV stage files keep every value exactly; the texts here are made up."""

from plaudit.plans.export_jobs import csv_stage_round_trip

TRICKY = [
    (1, 'He said "great", then left', "5", "2024-01-01 00:00:00", "VLM", "Google Play"),
    (2, "line one\nline two\r\nline three", "4.0", "", "vlm", None),
    (3, "  leading and trailing  \t", " ", "2024-01-01", "", "google play"),
    (4, "", None, None, None, ""),
    (5, None, "NA", "null", "None", "nan"),
    (6, "comma, semicolon; pipe | tab\there", "five", "yesterday", "X", "Y"),
    (7, "ኢትዮጵያ café 😭❤️👍", "-1", "2024-13-01", "Other", "\\N"),
    (8, '""', '"', "\\", "'", "#"),
]


def test_round_trip_of_export_table(spark, odd_root):
    from plaudit.sources.tables import Tables
    original = Tables(spark, odd_root).review_exports
    assert sorted(csv_stage_round_trip(spark, odd_root).collect()) == sorted(original.collect())
