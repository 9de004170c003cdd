"""Read landing folders as streams and apply each micro-batch to a table exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgercast.runtime.scratch import short_lived_scratch
from ledgercast.sources.schemas import get_declared_schema
from ledgercast.sources.tables import Table

# Late data is never dropped, so state never expires. RocksDB lets it grow beyond available memory.
_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count for progress metrics would add a key lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def build_stream_schema(
    table: str, horizons: int, features: Sequence[str] = ()
) -> StructType:
    """Return a source table's declared schema, with ``features`` appended for ``scoring_orders``."""
    schema = get_declared_schema(table, horizons)
    for feature in features if table == "scoring_orders" else ():
        schema.add(feature, "string")
    return schema


def read_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``. Options such as ``maxBytesPerTrigger`` go to the reader."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to ``table``."""
    return table.properties.get("batch", -1) >= batch_id


def start_table_updates(
    table: Table,
    stream_df: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies each micro-batch to ``table``, resuming from its checkpoint.

    ``apply_batch(batch_df, batch_id)`` must commit ``batch=batch_id`` atomically with its changes, so
    that a batch replayed after a restart is detected and not applied twice. ``every`` is the trigger
    interval, such as ``"5 minutes"``. By default the query processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(table, batch_id):
            # The batch must still be evaluated so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch():
            apply_batch(batch_df, batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", (table.location / "_stream").path)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _state_store_defaults(stream_df.sparkSession):
        return writer.start()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults while a query starts and copies the session config."""
    unset_keys = [
        name for name in _STATE_STORE_OPTIONS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _STATE_STORE_OPTIONS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
