"""Test how streaming queries access the state store. The IDs are synthetic."""

from __future__ import annotations

from ledgercast.sources.tables import Table
from ledgercast.streaming.io import start_table_updates, read_stream


def test_state_store_looks_up_each_key_once_per_batch(spark, folder):
    ids_df = spark.range(1_000)
    landing_dir = folder / "landing"
    table = Table(folder / "counts", ["id"])
    ids_df.write.parquet(landing_dir.path)
    counts_df = (
        read_stream(spark, landing_dir.path, ids_df.schema).groupBy("id").count()
    )
    query = start_table_updates(
        table, counts_df, lambda updates_df, batch: table.merge(updates_df, batch=batch)
    )
    query.awaitTermination()
    assert table.read().count() == 1_000
    assert (
        query.recentProgress[0].stateOperators[0].customMetrics["rocksdbGetCount"]
        <= 1_000
    )
