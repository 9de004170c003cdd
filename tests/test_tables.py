from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from ledgercast.runtime.session import run_concurrently
from ledgercast.sources import tables
from ledgercast.sources.tables import DELETED_COLUMN, DuplicateKeyError, Table
from ledgercast.sources.versions import MissingOutputError, VersionedOutput
from tests.support import frame, rows

SCHEMA = "name string, value int"


@pytest.fixture
def table(spark, folder) -> Table:
    seeded_table = Table(folder / "table", key=["name"])
    seeded_table.replace(
        frame(spark, SCHEMA, [("a", 1), ("", 2), (None, 3)]), covers="june"
    )
    return seeded_table


def test_read_raises_before_create_and_is_empty_after(spark, folder):
    table = Table(folder / "table")
    with pytest.raises(MissingOutputError):
        table.read()
    table.create(frame(spark, SCHEMA, []).schema)
    assert (table.read().dtypes, table.read().count()) == (
        [("name", "string"), ("value", "int")],
        0,
    )


def test_replace_accepts_dataframe_derived_from_same_table(table):
    original_df = table.read()
    table.replace(
        original_df.where("name IS NOT NULL").selectExpr("*", "value * 2 AS doubled")
    )
    assert rows(Table(table.location).read()) == Counter([("a", 1, 2), ("", 2, 4)])
    assert (
        rows(original_df)
        == rows(table.read(version=1))
        == Counter([("a", 1), ("", 2), (None, 3)])
    )


@pytest.mark.parametrize("name", ["b", None])
def test_replace_rejects_duplicate_keys_and_leaves_table_unchanged(spark, table, name):
    with pytest.raises(DuplicateKeyError):
        table.replace(frame(spark, SCHEMA, [(name, 1), (name, 1)]))
    assert (table.version, table.read().count()) == (1, 3)


@pytest.mark.parametrize("write", [Table.replace, Table.append, Table.merge])
def test_failed_write_is_not_committed(spark, table, write):
    value_expr = "IF(id = 99, raise_error('lost'), 0) AS value"
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "CAST(id AS STRING) AS name", value_expr
    )
    with pytest.raises(PySparkException):
        write(table, failing_df, covers="july")
    assert (table.read().count(), table.properties) == (3, {"covers": "june"})


def test_appended_since_returns_rows_added_after_version(spark, table):
    table.append(frame(spark, SCHEMA, [("b", 4)]))
    table.append(frame(spark, SCHEMA, [("c", 5)]))
    assert rows(table.appended_since(1)) == Counter([("b", 4), ("c", 5)])
    assert table.appended_since(3).isEmpty()
    assert table.read().count() == 5


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="holds the columns"):
        table.append(frame(spark, "name string, value double", [("b", 4.0)]))


@pytest.mark.parametrize("rewrite_after", [2, 16])
def test_merge_applies_inserts_updates_and_deletes(
    spark, monkeypatch, table, rewrite_after
):
    monkeypatch.setattr(tables, "MAX_PENDING_MERGES", rewrite_after)
    table.merge(
        frame(
            spark,
            f"{SCHEMA}, {DELETED_COLUMN} boolean",
            [("a", 0, True), (None, 30, False), ("x", 0, True)],
        )
    )
    table.merge(frame(spark, SCHEMA, [("b", 4), (None, None)]), batch=1)
    table.merge(frame(spark, SCHEMA, [("a", 5)]), batch=2)
    assert rows(table.read()) == Counter([("a", 5), ("", 2), (None, None), ("b", 4)])
    assert table.properties == {"covers": "june", "batch": 2}
    assert len(table.record()["changes"]) < rewrite_after
    assert rows(Table(table.location).read()) == rows(table.read())


def test_second_writer_cannot_overwrite_published_version(table):
    with pytest.raises(FileExistsError):
        Table(table.location).publish({}, version=1)


def test_concurrent_readers_see_latest_version(spark, folder):
    output = VersionedOutput(folder)
    for version in range(1, 20):
        output.publish({})
        assert set(run_concurrently(spark, [lambda: output.version] * 8)) == {version}
