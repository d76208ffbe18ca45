"""Tables made of committed batches: appends, crashes, writers at the same time."""

import os

import pytest

from plaudit.session import fresh_dir
from plaudit.sources import files
from plaudit.sources.commits import CommittedTables
from plaudit.sources.latest_state import LatestStateTable
from plaudit.sources.versioned import VersionedTable
from plaudit.plans.payload_jobs import latest_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

PAIR = StructType([StructField("k", LongType()), StructField("v", StringType())])


def _pair(spark, *rows):
    return spark.createDataFrame(rows, PAIR)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_append_writes_only_new_files(spark):
    table = VersionedTable(spark, fresh_dir(spark, "t"), PAIR).create()
    assert _rows(table.read()) == []
    table.append(_pair(spark, (1, "a")))
    before = set(table.read().inputFiles())
    table.append(_pair(spark, (2, None)))
    after = set(table.read().inputFiles())
    assert before < after and _rows(table.read()) == [(1, "a"), (2, None)]


def test_writer_that_dies_while_committing_changes_nothing(spark, monkeypatch):
    table = VersionedTable(spark, fresh_dir(spark, "t"), PAIR).create()
    table.append(_pair(spark, (1, "a")))
    real = files.create_text

    def dies(session, path, text):
        real(session, path, text[:3])
        raise KeyboardInterrupt("stopped")
    monkeypatch.setattr(files, "create_text", dies)
    with pytest.raises(KeyboardInterrupt):
        table.append(_pair(spark, (2, "b")))
    monkeypatch.setattr(files, "create_text", real)
    assert _rows(table.read()) == [(1, "a")]
    table.append(_pair(spark, (3, "c")))
    assert _rows(table.read()) == [(1, "a"), (3, "c")]


def test_publishing_never_overwrites(spark):
    path = fresh_dir(spark, "text") + "/1"
    assert files.publish_text(spark, path, "first")
    assert not files.publish_text(spark, path, "second")
    assert files.read_text(spark, path) == "first"
    assert files.names(spark, path.rsplit("/", 1)[0]) == ["1"]


def test_two_tables_change_together_and_late_appends_stay(spark):
    tables = CommittedTables(spark, fresh_dir(spark, "two"), {"a": PAIR, "b": PAIR}).create()
    tables.commit({"a": [tables.write("a", _pair(spark, (1, "a")))], "b": [tables.write("b", _pair(spark, (1, "b")))]})
    seen = tables.batches("a")
    repaired = tables.write("a", _pair(spark, (1, "mended")))
    tables.commit({"a": [tables.write("a", _pair(spark, (2, "late")))]})     # another writer, meanwhile
    tables.commit({"a": [repaired]}, {"a": seen})
    assert _rows(tables.read("a")) == [(1, "mended"), (2, "late")] and _rows(tables.read("b")) == [(1, "b")]
    with pytest.raises(RuntimeError, match="another writer"):
        tables.commit({"a": []}, {"a": seen})


def test_merge_during_compaction_is_kept(spark, monkeypatch):
    import datetime as dt
    state = LatestStateTable(spark, fresh_dir(spark, "latest"), latest_schema())

    def row(uid, day):   # made-up payload rows
        at = dt.datetime(2024, 1, day)
        return spark.createDataFrame([(uid, "app.a", "AAA", "text", 5, at, 0, None, None, None, at, "b")], latest_schema())
    state.merge(row("u1", 1))
    real = CommittedTables.write

    def slow(self, table, rows):
        monkeypatch.setattr(CommittedTables, "write", real)
        batch = real(self, table, rows)
        state.merge(row("u2", 2))
        return batch
    monkeypatch.setattr(CommittedTables, "write", slow)
    state.compact()
    assert sorted(r["review_uid"] for r in state.read().collect()) == ["u1", "u2"]
    assert len(state.versions.tables.batches("rows")) == 2
