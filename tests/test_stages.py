"""Stage entry points run in order over a data folder and fail on missing input."""

import os

import pytest

from plaudit.operators.cleaning import normalize_column_names, project_columns


def test_header_normalisation(spark):
    df = spark.createDataFrame([(1, 0.5, "x")], ["Unnamed: 0", "Compound_Score", "review"])
    assert normalize_column_names(df).columns == ["unnamed0", "compound_score", "review"]
    clash = spark.createDataFrame([(1, 2)], ["A-b", "ab"])
    with pytest.raises(ValueError):
        normalize_column_names(clash)
    renamed = project_columns(df, {"review": "review_text", "missing": "x"}, ["review_text", "Unnamed: 0"])
    assert renamed.columns == ["review_text", "Unnamed: 0"]
