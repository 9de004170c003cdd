"""Check the physical plan properties that the core jobs rely on to scale."""

from __future__ import annotations

import re

import pytest

from ledgercast.plans import losses
from ledgercast.plans.portfolio import Portfolio
from tests.support import get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def find_file_scans(plan: str, table_name: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


def test_account_resolution_uses_one_shuffle_no_joins_and_predicate_pushdown(
    spark, messy
):
    plan = get_physical_plan(Portfolio(spark, messy).order_accounts)
    assert (plan.count("Exchange "), plan.count("Join")) == (1, 0)
    (orders_scan,) = find_file_scans(plan, "scoring_orders")
    assert "GreaterThanOrEqual(recorded_at" in orders_scan
    assert orders_scan.endswith(
        "ReadSchema: struct<order_id:string,recorded_at:timestamp_ntz>"
    )


@pytest.mark.parametrize("job", [losses.top_loss_accounts])
def test_rankings_apply_window_group_limit_before_shuffle(spark, messy, job):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(job(spark, messy)),
    )
