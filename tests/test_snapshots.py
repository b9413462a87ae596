"""Versioned tables: merges that touch few files, reads by version number, purges."""

import os

import pytest
from pyspark.sql import functions as F

from tidewell.operators.merge import merge
from tidewell.operators.snapshots import VersionedTable, VersionGoneError
from tidewell.session import workspace
from tests.conftest import rows_of

SCHEMA = "id INT, name STRING, note STRING"
# Made up for the test: a stored row without a name, one without an id, and an id stored twice.
STORED = [(1, "a", "x"), (2, None, "x"), (3, "c", "x"), (4, "d", "x"), (4, None, "y"), (None, "n", "x")]
CHANGES = [(1, "a2", "new"), (2, "b2", "new"), (4, "d2", "new"), (9, "z", "new"), (None, "m", "new")]
GUARD = "t.name IS NOT NULL"


def at(day: int):
    return F.to_timestamp(F.lit(f"2026-01-{day:02d} 00:00:00"))


@pytest.fixture
def table(spark):
    made = VersionedTable(spark, workspace(spark, "versioned"))
    made.publish(spark.createDataFrame(STORED, SCHEMA).repartitionByRange(4, "id"), published_at=at(1))
    return made


def test_merge_equals_a_whole_rewrite(spark, table):
    source = spark.createDataFrame(CHANGES, SCHEMA)
    done = table.merge(source, "id", matched_if=GUARD)
    assert rows_of(table.read()) == rows_of(merge(spark.createDataFrame(STORED, SCHEMA), source, "id", matched_if=GUARD))
    assert rows_of(table.read(0)) == rows_of(spark.createDataFrame(STORED, SCHEMA))
    assert (done["updated"], done["held"], done["inserted"]) == (2, 2, 2)


def test_untouched_files_stay(spark, table):
    before = set(table.files())
    done = table.merge(spark.createDataFrame([(3, "c2", "new")], SCHEMA), "id", matched_if=GUARD)
    assert done["rewritten"] == 1 and len(before & set(table.files())) == len(before) - 1
    before = set(table.files())
    assert table.merge(spark.createDataFrame([(2, "b2", "new")], SCHEMA), "id", matched_if=GUARD)["rewritten"] == 0
    assert set(table.files()) == before
    table.merge(spark.createDataFrame([], SCHEMA), "id")
    assert set(table.files()) == before


def test_merge_into_an_empty_table(spark):
    table = VersionedTable(spark, workspace(spark, "versioned"))
    table.publish(spark.createDataFrame([], SCHEMA))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame(CHANGES, SCHEMA), "id", matched_if=GUARD)
    assert rows_of(table.read()) == rows_of(spark.createDataFrame(CHANGES, SCHEMA))


def test_purge_frees_old_versions_only(spark, table):
    for day, key in ((2, 1), (10, 3), (20, 4)):
        table.merge(spark.createDataFrame([(key, "changed", "new")], SCHEMA), "id", matched_if=GUARD, published_at=at(day))
    rows = {n: rows_of(table.read(n)) for n in table.readable()}
    first_files = {f.split(":", 1)[1] for f in table.files(0)}
    assert table.purge(at(15)) > 0
    assert table.readable() == [2, 3]
    assert {n: rows_of(table.read(n)) for n in (2, 3)} == {n: rows[n] for n in (2, 3)}
    assert any(not os.path.exists(f) for f in first_files)
    with pytest.raises(VersionGoneError, match="version 0"):
        table.read(0)
    assert table.purge(at(15)) == 0


def test_unfinished_version_is_not_read(spark, table):
    before = rows_of(table.read())
    # Made up for the test: a version whose list was begun and never finished.
    os.makedirs(f"{table.root.split(':', 1)[1]}/versions/version=1")
    assert table.readable() == [0] and rows_of(table.read()) == before
    table.merge(spark.createDataFrame([(1, "a2", "new")], SCHEMA), "id")
    assert table.readable() == [0, 1]
