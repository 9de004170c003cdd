"""Test that results are unchanged when shuffle output is lost and only some tasks are recomputed."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import count

from ledgercast.operators import joins, ordered, sampling
from tests.support import drop_half_of_map_outputs, options

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def salted_lookup(orders):
    return joins.salted_join(
        orders,
        orders.groupBy("account").agg(count("*").alias("orders")),
        ["account"],
        "order_id",
    )


def running_totals(orders):
    return ordered.running_totals(orders, ["account"], "order_id", ["amount"])


def holdout(orders):
    return sampling.draw_holdout(orders, 33, 42, ["account"]).mark(orders, "is_test")


@pytest.mark.parametrize("operator", [salted_lookup, running_totals, holdout])
def test_results_are_deterministic_under_task_recomputation(spark, operator):
    orders = spark.range(20_000, numPartitions=6).repartition(5, "id")
    result = operator(
        orders.selectExpr(
            "concat('O', id) AS order_id", "id % 3 * id % 50 AS account", "id AS amount"
        )
    )
    with options(spark, {"spark.sql.adaptive.enabled": "false"}):
        expected = sorted(result.collect())
        assert drop_half_of_map_outputs(spark) > 0
        assert sorted(result.collect()) == expected
    assert len(expected) == 20_000
