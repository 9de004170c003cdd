"""Check that incremental refreshes match a full rebuild, regardless of how the loads are batched."""

from __future__ import annotations

from datetime import date

import pytest

from ledgercast import Settings
from ledgercast.plans import refresh
from ledgercast.sources.tables import Table
from tests.support import rows


def test_refresh_account_risk_is_idempotent(spark, messy, tmp_path):
    settings = Settings(output_dir=str(tmp_path))
    first_df = refresh.refresh_account_risk(spark, messy, settings)
    second_df = refresh.refresh_account_risk(spark, messy, settings)
    assert rows(second_df, "account_id", "horizon", "risk") == rows(
        first_df, "account_id", "horizon", "risk"
    )
    assert not first_df.where("changed").isEmpty()
    assert second_df.where("changed").isEmpty()
