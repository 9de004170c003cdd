from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgercast.operators import joins, relational
from tests.support import frame, get_physical_plan, rows

PAIRS = [("a", 1), ("b", 2), ("b", 2), ("c", None), (None, 4), (None, 5)]


def test_drops_all_rows_with_duplicate_keys(spark):
    df = frame(spark, "key string, value int", PAIRS)
    assert rows(relational.drop_ambiguous_keys(df, "key")) == Counter(
        [("a", 1), ("c", None)]
    )
    assert rows(relational.find_duplicate_keys(df, ["key"])) == Counter(
        [("b", 2), (None, 2)]
    )


def test_null_safe_joins_match_null_keys(spark):
    df = frame(spark, "key string, value int", PAIRS)
    keys_df = frame(spark, "key string", [("b",), ("b",), (None,)])
    assert rows(relational.null_safe_anti_join(df, keys_df, ["key"])) == Counter(
        [("a", 1), ("c", None)]
    )
    matched_df = relational.null_safe_semi_join(df, keys_df, ["key"])
    assert rows(matched_df) == Counter([("b", 2), ("b", 2), (None, 4), (None, 5)])


def test_drop_duplicate_columns_keeps_first_occurrence(spark):
    df = spark.sql("SELECT 1 AS offer, 2 AS `a.b`, 3 AS OFFER, 4 AS offer")
    assert relational.drop_duplicate_columns(df).first().asDict() == {
        "offer": 1,
        "a.b": 2,
    }


@pytest.fixture
def skewed(spark):
    """Return skewed data: a third of the rows are exact duplicates with one hot key, and a sixth have a null key."""
    return spark.range(60_000, numPartitions=40).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN CAST(id AS STRING) END AS key",
        "IF(id % 3 = 0, 0, id) AS order_id",
    )


@pytest.fixture
def table(spark):
    return spark.range(30_000).selectExpr(
        "IF(id = 0, 'hot', CAST(id AS STRING)) AS key", "id * 2 AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_plain_join(like_a_cluster, skewed, table, how):
    assert rows(joins.salted_join(skewed, table, ["key"], "order_id", how)) == rows(
        skewed.join(table, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(
    like_a_cluster, skewed, table
):
    def max_partition_fraction(joined_df) -> float:
        sizes = rows(
            joined_df.select(spark_partition_id(), col("value") * 0 + 0),
            "SPARK_PARTITION_ID()",
        )
        return max(sizes.values()) / sizes.total()

    assert max_partition_fraction(skewed.join(table, "key", "left")) > 1 / 3
    assert (
        max_partition_fraction(joins.salted_join(skewed, table, ["key"], "order_id"))
        < 0.22
    )


def test_finds_no_hot_keys_in_uniform_or_empty_data(table):
    assert joins.find_hot_keys(table, ["key"]) == {}
    assert joins.find_hot_keys(table.limit(0), ["key"]) == {}


@pytest.mark.parametrize(("limit", "broadcast"), [(30_000, True), (29_999, False)])
def test_broadcasts_only_within_row_limit(
    like_a_cluster, monkeypatch, skewed, table, limit, broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    joined_df = skewed.join(joins.broadcast_if_small(table), "key")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert joined_df.count() == skewed.join(table, "key").count()


def test_sorts_results_by_order_id_and_horizon(spark):
    unsorted_df = frame(
        spark,
        "horizon int, order_id string",
        [(2, "O1"), (1, "O2"), (1, None), (1, "O1")],
    )
    assert relational.sort_by_output_keys(unsorted_df).collect() == [
        (1, None),
        (1, "O1"),
        (2, "O1"),
        (1, "O2"),
    ]
