"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.plans import sql
from ledgercast.sources.schemas import INPUT_TABLES
from ledgercast.sources.versions import VersionedOutput

SOURCE_TABLES = (*INPUT_TABLES, "forecast_uploads")


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


class DuckDBReference:
    """Run the reference SQL definitions in DuckDB against a directory of source tables."""

    def __init__(self, data_dir: str) -> None:
        self.connection = duckdb.connect()
        for table in SOURCE_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            self.connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{file_pattern}')"
            )

    def result(self, name: str) -> pa.Table:
        return self.connection.sql(sql.build_statement(name)).to_arrow_table()

    def frame(self, name: str):
        return self.result(name).to_pandas()


@contextmanager
def options(spark, values: dict[str, str]):
    """Temporarily override Spark session configuration."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def fail_at_batch(monkeypatch, batch_id: int, after_commit: bool) -> None:
    """Fail the job at the first commit of the given batch, before Spark marks the batch as complete."""
    original_publish = VersionedOutput.publish

    def failing_publish(self, record, version=None):
        should_fail = record.get("properties", {}).get("batch") == batch_id
        if after_commit or not should_fail:
            original_publish(self, record, version)
        if should_fail:
            raise InterruptedError

    monkeypatch.setattr(VersionedOutput, "publish", failing_publish)


def drop_half_of_map_outputs(spark) -> int:
    """Simulate executor loss by unregistering half of all shuffle map outputs."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().iterator()
    n_dropped = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, len(shuffle._2().mapStatuses()), 2):
            shuffle._2().removeMapOutput(map_index, shuffle_server_id)
            n_dropped += 1
    tracker.incrementEpoch()
    return n_dropped


def get_bytes_read(spark) -> int:
    """Return the total bytes this JVM has read across all Hadoop file systems."""
    statistics = getattr(
        spark._jvm, "org.apache.hadoop.fs.FileSystem"
    ).getAllStatistics()
    return sum(fs_stats.getBytesRead() for fs_stats in statistics)


def frame(spark, schema: str, values) -> DataFrame:
    """Create a small DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in values]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with options(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
        return (
            df._jdf.queryExecution()
            .executedPlan()
            .treeString(False, False, 1000, False, False)
        )


def rows(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame into a multiset of row tuples, converting array values to tuples."""
    selected_df = df.select(*columns) if columns else df
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in selected_df.collect()
    )


def assert_matches(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring order. Floating-point values are compared with a tolerance."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in expected.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(
            expected.column_names, key=lambda name: name in float_columns
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in expected.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        ):
            is_close = (
                name in float_columns
                and None not in (actual_value, expected_value)
                and math.isclose(actual_value, expected_value, abs_tol=1e-9)
            )
            if actual_value != expected_value and not is_close:
                raise AssertionError(
                    f"{name}: {actual_value!r} != {expected_value!r} in {actual.slice(row_index, 1).to_pylist()}"
                )
