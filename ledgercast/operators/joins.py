"""Many-to-one joins that handle data skew by salting hot keys."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from ledgercast.functions.keys import quoted
from ledgercast.runtime.session import get_shuffle_partitions

HotKeys = Mapping[int, int]
"""Maps the hash of each hot key to its number of salt buckets."""

# A key is hot when it exceeds this fraction of the rows per task in an evenly distributed shuffle.
HOT_KEY_TASK_FRACTION = 0.25
# Salt buckets are assigned to tasks at random, so they must be much smaller than a task to balance the load.
SALT_BUCKET_TASK_FRACTION = 1 / 32
# Keys with fewer rows are not worth salting, however small the table.
MIN_HOT_ROWS = 100
# Only the most frequent keys are salted. Any other key has under 0.1% of the rows, which AQE can split.
MAX_HOT_KEYS = 1_000
# Number of groups used to merge the per-partition sketches in parallel.
SKETCH_GROUPS = 256
# Maximum number of rows of per-group statistics to broadcast.
MAX_BROADCAST_ROWS = 100_000
# Target on-disk input size per task. Compressed columnar data can expand up to 100x when sorted as rows.
STORED_BYTES_PER_TASK = 4 << 20
# Cap the task count to limit scheduler overhead. Larger inputs spill to disk instead.
MAX_TASKS = 100_000


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect skewed keys in a single pass using fixed-size frequent-items sketches.

    The sketches are merged in several groups, so no single task receives one from every input partition.
    """
    top_k_sql = (
        f"approx_top_k({_key_hash_sql(key)}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
    )
    # Include the total row count as a null item, which always ranks first.
    total_count_sql = "array(struct(CAST(NULL AS BIGINT) AS item, count(*) AS count))"
    counts = dict(
        rows.groupBy(spark_partition_id() % SKETCH_GROUPS)
        .agg(expr(f"concat({total_count_sql}, {top_k_sql}) AS counts"))
        .selectExpr("inline(counts)")
        .groupBy("item")
        .agg(expr("sum(count) AS count"))
        .orderBy(desc("count"), "item")
        .take(MAX_HOT_KEYS + 1)
    )
    rows_per_task = counts.pop(None, 0) / get_shuffle_partitions(rows.sparkSession)
    return _compute_salt_buckets(counts, rows_per_task)


def hot_keys_from_counts(
    key_counts: DataFrame, key: Sequence[str], count: str, total: int
) -> HotKeys:
    """Detect skewed keys without a shuffle, given a per-key ``count`` column and the ``total`` row count."""
    candidates = key_counts.where(col(count) > MIN_HOT_ROWS).selectExpr(
        f"{_key_hash_sql(key)} AS item", count
    )
    counts = dict(candidates.orderBy(desc(count), "item").take(MAX_HOT_KEYS))
    return _compute_salt_buckets(
        counts, total / get_shuffle_partitions(key_counts.sparkSession)
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    spread_by: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that is unique by ``key``, salting only the hot keys.

    The salt is a hash of the ``spread_by`` column and the input partition id, which also separates
    duplicate rows across partitions. Unlike a random salt, it is stable across task retries.
    The lookup row for a hot key is replicated once per salt bucket. A frequent null key is salted too.

    Hot keys are detected from ``rows`` unless ``hot`` is given; pass it when a cheaper DataFrame has
    the same keys. It only affects load balancing, never the result.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"A lookup is a left or an inner join, not {how!r}")
    hot = find_hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(table, list(key), how)
    n_buckets = _salt_bucket_count(hot, key)
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(quoted(spread_by), spark_partition_id()), n_buckets)
    )
    replicated = table.withColumn(
        "_salt", explode(sequence(lit(0).cast("bigint"), n_buckets - 1))
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def broadcast_if_small(statistics: DataFrame) -> DataFrame:
    """Eagerly collect narrow per-group statistics and broadcast them if they are small enough.

    Above ``MAX_BROADCAST_ROWS``, the DataFrame is returned unchanged and falls back to a shuffle join.
    """
    head = statistics.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    if head.num_rows > MAX_BROADCAST_ROWS:
        return statistics
    return broadcast(statistics.sparkSession.createDataFrame(head, statistics.schema))


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold.

    At that size, running an extra job to avoid reading the rows costs more than it saves.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def repartition_by_size(
    rows: DataFrame, key: str, size_reference: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the input size to bound memory per task.

    The size is estimated from the source tables of ``size_reference``, which defaults to ``rows``.
    If it is small or unknown, the session's default partition count is used.
    """
    spark = rows.sparkSession
    n_partitions = min(
        math.ceil(
            _estimate_source_bytes(rows if size_reference is None else size_reference)
            / STORED_BYTES_PER_TASK
        ),
        MAX_TASKS,
    )
    if n_partitions <= min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return rows.repartition(key)
    return rows.repartition(max(n_partitions, get_shuffle_partitions(spark)), key)


def shuffle_semi_join(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Semi join ``rows`` on ``key`` using a shuffle hash join, for ``keys`` that are too large to broadcast.

    Ids compress so well that Spark would otherwise broadcast millions. Here each task holds only its partition.
    """
    all_keys = rows.select(key).union(keys.select(key))
    partitioned_rows, partitioned_keys = (
        repartition_by_size(side, key, all_keys) for side in (rows, keys)
    )
    return partitioned_rows.join(
        partitioned_keys.hint("shuffle_hash"), key, "left_semi"
    )


def _estimate_source_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's source tables. Spark's estimate for the full plan is inflated by joins."""
    if rows.isStreaming:
        return 0
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < default_size)


def _compute_salt_buckets(counts: Mapping[int, int], rows_per_task: float) -> HotKeys:
    return {
        key_hash: math.ceil(count / (SALT_BUCKET_TASK_FRACTION * rows_per_task))
        for key_hash, count in counts.items()
        if count > max(MIN_HOT_ROWS, HOT_KEY_TASK_FRACTION * rows_per_task)
    }


def _key_hash_sql(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, key))})"


def _salt_bucket_count(hot: HotKeys, key: Sequence[str]) -> Column:
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot)
    map_entries = ", ".join(
        f"{key_hash}L, {n_buckets}L" for key_hash, n_buckets in hot.items()
    )
    return expr(
        f"IF({_key_hash_sql(key)} IN ({hashes}), map({map_entries})[{_key_hash_sql(key)}], 1L)"
    )
