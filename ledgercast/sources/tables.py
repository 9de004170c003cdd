"""Versioned Parquet tables with a unique key and atomic overwrite, append and merge."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from ledgercast.functions.keys import quoted
from ledgercast.operators.relational import (
    find_any_row,
    find_duplicate_keys,
    null_safe_anti_join,
    union_all,
)
from ledgercast.runtime.files import Location
from ledgercast.sources.versions import VersionedOutput

DELETED_COLUMN = "_deleted"
_VERSION_COLUMN = "_version"
_CHANGE_FIELDS = (
    StructField(DELETED_COLUMN, BooleanType()),
    StructField(_VERSION_COLUMN, IntegerType()),
)

# Changes are stored separately and applied at read time (merge-on-read); this many merges trigger a compaction.
MAX_PENDING_MERGES = 16


class DuplicateKeyError(ValueError):
    """The rows being written to a table contain duplicate keys."""


class Table(VersionedOutput):
    """A versioned Parquet table. Every write is atomic, and may set ``properties`` in the same commit."""

    def __init__(
        self,
        location: Location,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> None:
        super().__init__(location)
        self.key = list(key)
        self.partition_by = list(partition_by)

    @property
    def properties(self) -> dict[str, Any]:
        """Metadata committed with the rows, such as the load time that they cover."""
        return self.record()["properties"] if self.exists() else {}

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes do not affect the result."""
        return self._rows_of(self.record(version))

    def appended_since(self, version: int, end_version: int | None = None) -> DataFrame:
        """Return the rows appended after ``version``, up to and including ``end_version`` or the current version."""
        record = self.record(end_version)
        previous_folders = set(self.record(version)["rows"]) if version else set()
        new_folders = [
            folder for folder in record["rows"] if folder not in previous_folders
        ]
        return self._scan(new_folders, StructType.fromJson(record["schema"]))

    def keys_merged_since(self, version: int) -> DataFrame:
        """Return the keys whose rows may have changed since ``version``, or all keys if the table was rewritten."""
        current = self.record()
        previous = self.record(version)
        if current["rows"] != previous["rows"]:
            return (
                self.read().select(self.key).union(self.read(version).select(self.key))
            )
        return self._scan(
            current["changes"][len(previous["changes"]) :],
            StructType.fromJson(current["schema"]),
        ).select(self.key)

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(self._new_record(schema, [], {}), 1)

    def replace(
        self,
        rows: DataFrame,
        describe: Callable[[DataFrame], dict[str, Any]] | None = None,
        **properties: Any,
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself, and return the written rows.

        ``describe`` can compute additional properties from the written rows, to be published in the same commit.
        """
        version = self.version + 1
        folders = [self._write(rows)]
        written_df = self._scan(folders, rows.schema)
        if describe:
            properties.update(describe(written_df))
        self.publish(self._new_record(rows.schema, folders, properties), version)
        return written_df

    def append(self, rows: DataFrame, **properties: Any) -> None:
        """Append rows. The caller must ensure that their keys are not already in the table."""
        self.create(rows.schema)
        version, record = self._start_update(rows, properties)
        if record["changes"]:
            raise ValueError(
                f"{self.location} is maintained by merging, so rows cannot be appended"
            )
        record["rows"].append(self._write(rows))
        self.publish(record, version)

    def merge(self, changes: DataFrame, **properties: Any) -> None:
        """Upsert rows by key, and delete those whose ``DELETED_COLUMN`` is true.

        Between compactions only the changes are written, so the cost scales with the batch rather than the table.
        """
        if not self.key:
            raise ValueError(f"{self.location} has no key to merge by")
        if DELETED_COLUMN not in changes.columns:
            changes = changes.withColumn(DELETED_COLUMN, lit(False))
        if not self.exists():
            self.replace(
                changes.where(~col(DELETED_COLUMN)).drop(DELETED_COLUMN), **properties
            )
            return
        version, record = self._start_update(changes.drop(DELETED_COLUMN), properties)
        record["changes"].append(
            self._write(changes.withColumn(_VERSION_COLUMN, lit(version)))
        )
        if len(record["changes"]) >= MAX_PENDING_MERGES:
            record.update(rows=[self._write(self._rows_of(record))], changes=[])
        self.publish(record, version)

    def _start_update(
        self, rows: DataFrame, properties: dict[str, Any]
    ) -> tuple[int, dict[str, Any]]:
        version = self.version
        record = self.record(version)
        expected_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(record["schema"])
        }
        if dict(rows.dtypes) != expected_types:
            raise ValueError(
                f"{self.location} holds the columns {expected_types}, not {dict(rows.dtypes)}"
            )
        record["properties"].update(properties)
        return version + 1, record

    def _write(self, rows: DataFrame) -> str:
        folder = self.location.new_child("rows")
        self._write_files(rows, folder)
        if self.key:
            duplicate = find_any_row(
                find_duplicate_keys(self._scan([folder.name], rows.schema), self.key)
            )
            if duplicate:
                raise DuplicateKeyError(
                    f"{self.location} must be unique by {self.key}, but got {duplicate}"
                )
        return folder.name

    def _write_files(self, rows: DataFrame, folder: Location) -> None:
        rows.write.partitionBy(*self.partition_by).parquet(folder.path)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        paths = [(self.location / folder).path for folder in folders]
        if not paths:
            columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(columns).limit(0)
        if not self.partition_by:
            return self.spark.read.schema(schema).parquet(*paths)
        dfs = [self.spark.read.schema(schema).parquet(path) for path in paths]
        return union_all(dfs).selectExpr(*map(quoted, schema.names))

    def _rows_of(self, record: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(record["schema"])
        key = record["key"]
        base_df = self._scan(record["rows"], schema)
        if not record["changes"]:
            return base_df
        changes_df = self._scan(
            record["changes"], StructType([*schema, *_CHANGE_FIELDS])
        )
        latest_first_window = Window.partitionBy(*key).orderBy(desc(_VERSION_COLUMN))
        upserts_df = changes_df.withColumn(
            "_age", row_number().over(latest_first_window)
        ).where(f"_age = 1 AND NOT {DELETED_COLUMN}")
        return null_safe_anti_join(base_df, changes_df, key).unionByName(
            upserts_df.drop("_age", DELETED_COLUMN, _VERSION_COLUMN)
        )

    def _new_record(
        self, schema: StructType, folders: list[str], properties: dict[str, Any]
    ) -> dict[str, Any]:
        return {
            "key": self.key,
            "rows": folders,
            "changes": [],
            "properties": properties,
            "schema": schema.jsonValue(),
        }
