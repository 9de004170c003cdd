"""Test splitting historical data into periods by arrival time. The ledger lines are synthetic."""

from __future__ import annotations

from unittest.mock import Mock

from ledgercast.streaming.replay import replay


def test_replay_writes_each_line_exactly_once_without_sorting(spark, folder):
    lines_df = spark.range(900).selectExpr(
        "id", "timestamp_seconds(id * 86400) AS loaded_at"
    )
    replay({"mobile_ledger": lines_df}, folder, Mock(), 3)
    period_dfs = [
        spark.read.parquet(f"{folder.path}/mobile_ledger/period-{period}")
        for period in range(3)
    ]
    assert [
        line_id
        for df in period_dfs
        for line_id in sorted(row.id for row in df.collect())
    ] == list(range(900))
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(12)
    )
    plans = (
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    )
    write_plans = [
        plan for plan in plans if "WriteFiles" in plan and folder.path in plan
    ]
    assert write_plans and not any("Sort" in plan for plan in write_plans)
