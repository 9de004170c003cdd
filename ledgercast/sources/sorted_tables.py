"""Sorted tables that use per-file key ranges to look up keys without a full scan."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64
from pyspark.sql.types import StructType

from ledgercast.operators.joins import MAX_BROADCAST_ROWS, shuffle_semi_join, is_small
from ledgercast.operators.ordered import running_totals
from ledgercast.runtime.files import Location
from ledgercast.runtime.scratch import materialize, short_lived_scratch
from ledgercast.sources.tables import Table

# Target number of files per write, subject to these limits on rows per file.
FILES_PER_WRITE = 128
MIN_FILE_ROWS = 5_000
MAX_FILE_ROWS = 1_000_000
# Up to this many keys are pushed down to the Parquet reader as a filter. Larger key sets use a join.
MAX_PUSHED_KEYS = 2_000
# Up to this many files, comparing every key with each file's key range is cheaper than sorting the keys.
MAX_COMPARED_FILES = 256

_SEGMENT_KINDS = ("rows", "changes")
_KEY_RANGE_SCHEMA = (
    "file string, first_key string, last_key string, row_count bigint, bytes bigint"
)
# The file path relative to the table root.
FILE_PATH_EXPR = "substring_index(_metadata.file_path, '/', -2) AS file"


class ScanStats(NamedTuple):
    """Statistics on how much of a table a key lookup scanned.

    *Probed* files are those whose key range covers a lookup key. Probing reads only the key column.
    *Read* files are those that actually contain a lookup key; their rows and bytes are counted in full.
    """

    stored_files: int = 0
    stored_rows: int = 0
    stored_bytes: int = 0
    probed_files: int = 0
    probed_rows: int = 0
    read_files: int = 0
    read_rows: int = 0
    read_bytes: int = 0


class SortedTable(Table):
    """A table whose writes are sorted by ``order``. The first sort column is the lookup key, a non-null string.

    Each write has a small Parquet index with the min and max key of each file. With ``max_files``, a write produces
    at most that many files, and all rows of a key go to the same file. Otherwise the file count scales with the row
    count, and a hot key can span several files. A table that is ``unique`` on its sort columns also supports merges.
    """

    def __init__(
        self,
        location: Location,
        order: Sequence[str],
        max_files: int | None = None,
        unique: bool = False,
    ) -> None:
        if max_files is not None and max_files < 1:
            raise ValueError("At least one file is needed")
        super().__init__(location, order if unique else ())
        self.order = list(order)
        self.max_files = max_files

    def ranges(self, version: int | None = None) -> DataFrame:
        """Return each non-empty ``file`` with its ``first_key``, ``last_key``, ``row_count`` and ``bytes``."""
        record = self.record(version)
        folders = [
            f"{folder}-ranges" for kind in _SEGMENT_KINDS for folder in record[kind]
        ]
        return self._scan(folders, StructType.fromDDL(_KEY_RANGE_SCHEMA))

    def search(
        self, keys: DataFrame, version: int | None = None
    ) -> tuple[DataFrame, ScanStats]:
        """Return the rows whose key is in the single-column DataFrame ``keys``, along with scan statistics."""
        key_column = self.order[0]
        version = version or self.version
        keys = keys.toDF(key_column).dropna().distinct()
        sample_df = keys.orderBy(xxhash64(key_column)).limit(MAX_PUSHED_KEYS + 1)
        # The fraction of the hash space covered by the lowest hashes estimates the fraction of keys sampled.
        fraction_expr = f"max(xxhash64({key_column})) / pow(2, 64) + 0.5"
        sample_keys, sample_fraction = sample_df.selectExpr(
            f"sort_array(collect_list(hex({key_column})))", fraction_expr
        ).first()
        if len(sample_keys) <= MAX_PUSHED_KEYS:
            key_literals = (
                ", ".join(f"CAST(X'{key}' AS STRING)" for key in sample_keys)
                or "CAST(NULL AS STRING)"
            )
            in_range = expr(
                f"exists(array({key_literals}), wanted -> wanted >= first_key AND wanted <= last_key)"
            )
            ranges_df = self.ranges(version).withColumn("in_range", in_range)
            return self._read_matches(
                version,
                ranges_df,
                lambda rows: rows.where(f"{key_column} IN ({key_literals})"),
            )
        ranges_df = _flag_files_in_range(
            self.ranges(version), keys.toDF("key"), sample_keys
        )
        if len(sample_keys) > sample_fraction * MAX_BROADCAST_ROWS:
            return self._read_matches(
                version,
                ranges_df,
                lambda rows: shuffle_semi_join(rows, keys, key_column),
            )
        return self._read_matches(
            version, ranges_df, lambda rows: rows.join(keys, key_column, "left_semi")
        )

    def _read_matches(
        self,
        version: int,
        ranges_df: DataFrame,
        filter_by_keys: Callable[[DataFrame], DataFrame],
    ) -> tuple[DataFrame, ScanStats]:
        record = self.record(version)
        schema = StructType.fromJson(record["schema"])
        total_exprs = (
            "count(*)",
            "coalesce(sum(row_count), 0)",
            "coalesce(sum(bytes), 0)",
        )
        *table_totals, probed_files = ranges_df.selectExpr(
            *total_exprs, "collect_list(struct(*)) FILTER (WHERE in_range)"
        ).first()
        matched_paths = set()
        if probed_files:
            candidates_df = self._scan(
                [row.file for row in probed_files], schema
            ).selectExpr(self.order[0], FILE_PATH_EXPR)
            matched_paths = {
                row.file
                for row in filter_by_keys(candidates_df)
                .select("file")
                .distinct()
                .collect()
            }
        read_files = [row for row in probed_files if row.file in matched_paths]
        scan_counts = [
            count
            for files in (probed_files, read_files)
            for count in (len(files), sum(row.row_count for row in files))
        ]
        kind_by_folder = {
            folder: kind for kind in _SEGMENT_KINDS for folder in record[kind]
        }
        paths_by_kind = {
            kind: [
                row.file
                for row in read_files
                if kind_by_folder[row.file.split("/")[0]] == kind
            ]
            for kind in _SEGMENT_KINDS
        }
        matched_df = filter_by_keys(self._rows_of(record | paths_by_kind)).select(
            schema.names
        )
        return matched_df, ScanStats(
            *table_totals, *scan_counts, sum(row.bytes for row in read_files)
        )

    def _write_files(self, rows: DataFrame, folder: Location) -> None:
        # Materialize large inputs, since counting rows and sampling range bounds would each recompute them.
        with short_lived_scratch():
            self._write_sorted(rows if is_small(rows) else materialize(rows), folder)

    def _write_sorted(self, rows: DataFrame, folder: Location) -> None:
        key_column = self.order[0]
        row_count = max(rows.count(), 1)
        if self.max_files:
            num_files = self.max_files
            partition_columns = [key_column]
        else:
            rows_per_file = min(
                max(row_count / FILES_PER_WRITE, MIN_FILE_ROWS), MAX_FILE_ROWS
            )
            num_files = math.ceil(row_count / rows_per_file)
            partition_columns = self.order
        options = {
            "maxRecordsPerFile": 0,
            "parquet.page.row.count.limit": 2_000,
            f"parquet.bloom.filter.enabled#{key_column}": True,
            f"parquet.bloom.filter.expected.ndv#{key_column}": math.ceil(
                row_count / num_files
            ),
            f"parquet.bloom.filter.fpp#{key_column}": 0.001,
        }
        sorted_df = rows.repartitionByRange(
            num_files, *partition_columns
        ).sortWithinPartitions(*self.order)
        sorted_df.write.options(**options).parquet(folder.path)
        written_df = self._scan([folder.name], rows.schema).selectExpr(
            key_column, FILE_PATH_EXPR, "_metadata.file_size AS bytes"
        )
        agg_exprs = [
            f"min({key_column}) AS first_key",
            f"max({key_column}) AS last_key",
            "count(*) AS row_count",
        ]
        written_df.groupBy("file", "bytes").agg(*map(expr, agg_exprs)).write.parquet(
            f"{folder.path}-ranges"
        )


def stored_rows(table: Table, keys: DataFrame, version: int | None = None) -> DataFrame:
    """Return the table rows matching the single column of ``keys``. Large sorted tables skip non-matching files."""
    df = table.read(version)
    if isinstance(table, SortedTable) and not is_small(df):
        return table.search(keys, version)[0]
    return df.join(keys, keys.columns, "left_semi")


def _flag_files_in_range(
    ranges_df: DataFrame, keys: DataFrame, sample_keys: Sequence[str]
) -> DataFrame:
    """Add ``in_range``. The sorted, hex-encoded ``sample_keys`` resolve most files; check the rest against all keys."""
    ranges_df = ranges_df.where("first_key IS NOT NULL")
    file_ranges = (
        ranges_df.limit(len(sample_keys))
        .selectExpr("collect_list(array(file, hex(first_key), hex(last_key)))")
        .first()[0]
    )
    unmatched_files = {
        file
        for file, first, last in file_ranges
        if bisect_left(sample_keys, first) == bisect_right(sample_keys, last)
    }
    if (
        len(file_ranges) == len(sample_keys)
        or len(unmatched_files) > MAX_COMPARED_FILES
    ):
        return _flag_files_by_sorting(ranges_df, keys)
    if unmatched_files:
        unresolved_df = broadcast(ranges_df.where(col("file").isin(unmatched_files)))
        matched_df = (
            keys.join(unresolved_df, expr("key BETWEEN first_key AND last_key"))
            .select("file")
            .distinct()
        )
        unmatched_files -= {row.file for row in matched_df.collect()}
    return ranges_df.withColumn("in_range", ~col("file").isin(unmatched_files))


def _flag_files_by_sorting(ranges_df: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``in_range`` without a range join: true when more keys are <= ``last_key`` than are < ``first_key``."""
    bounds_df = ranges_df.selectExpr(
        "explode(array(first_key, last_key)) AS key", "0L AS own"
    )
    key_counts_df = (
        keys.selectExpr("key", "1L AS own")
        .unionByName(bounds_df)
        .groupBy("key")
        .agg(expr("sum(own) AS own"))
    )
    cumulative_df = running_totals(
        key_counts_df.withColumn("up_to", col("own")), [], "key", ["up_to"]
    )
    bound_counts_df = cumulative_df.join(bounds_df, "key", "left_semi")
    return (
        ranges_df.join(
            bound_counts_df.selectExpr("key AS first_key", "up_to - own AS before"),
            "first_key",
        )
        .join(bound_counts_df.selectExpr("key AS last_key", "up_to"), "last_key")
        .selectExpr(*ranges_df.columns, "up_to > before AS in_range")
    )
