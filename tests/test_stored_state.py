"""Check that jobs resuming from stored state match the batch result or fail clearly, and process only new data.

All data is synthetic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import DataFrameWriter

from ledgercast import DateWindow, Settings
from ledgercast.operators.forecasts import pack_uploads
from ledgercast.plans import full_run, refresh, streams
from ledgercast.sources.results import ResultTables
from ledgercast.sources.tables import Table
from ledgercast.sources.updates import upsert_uploads
from ledgercast.sources.versions import StaleOutputError
from tests.made_up import write_tables
from tests.support import options, get_physical_plan, rows

LOADED_AT = datetime(2022, 6, 1, 12)
ORDER = {
    "order_id": "O1",
    "account_id": "A1",
    "recorded_at": LOADED_AT,
    "channel": "web",
    "loaded_at": LOADED_AT,
}


def write_source(folder, payments: list[int], num_orders: int = 1) -> str:
    bill = {**ORDER, "bill_date": date(2022, 2, 1), "balance_due": Decimal(0)}
    lines = [{**bill, "total_paid": Decimal(paid)} for paid in payments]
    orders = [ORDER, *[{**ORDER, "order_id": "O2"}] * (num_orders - 1)]
    tables = {
        "scoring_orders": orders,
        "mobile_accounts": [ORDER],
        "mobile_ledger": lines,
    }
    return write_tables(folder, tables, features=["channel"])


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(str(tmp_path / "outputs"), horizons=1)


def test_rows_arriving_at_watermark_are_counted_exactly_once(spark, tmp_path, settings):
    for payments, num_orders in (([30], 1), ([30, 30, 20], 3), ([30, 30, 20], 3)):
        source = write_source(tmp_path / "source", payments, num_orders)
        assert rows(
            refresh.refresh_account_risk(spark, source, settings), "risk"
        ) == Counter([(sum(payments),)])
        encodings_df = refresh.refresh_category_encodings(spark, source, settings)
        assert rows(encodings_df, "row_count", "mean_risk") == Counter(
            [(num_orders, sum(payments))]
        )


def test_stream_ingests_new_source_rows_and_raises_on_deleted_rows(
    spark, tmp_path, settings
):
    for payments in ([30], [30, 30, 20], [30, 30, 20]):
        bills_df = streams.stream_bill_totals(
            spark, write_source(tmp_path / "source", payments), settings, batches=1
        )
        assert rows(bills_df, "line_count", "gains") == Counter(
            [(len(payments), sum(payments))]
        )
    with pytest.raises(StaleOutputError, match="lost rows"):
        streams.stream_bill_totals(
            spark, write_source(tmp_path / "source", [30, 20]), settings, batches=1
        )


def test_run_restarts_on_source_change_but_resumes_after_date_rollover(
    spark, tmp_path, settings, monkeypatch
):
    class NextDay(date):
        @classmethod
        def today(cls) -> date:
            return date.fromordinal(date.today().toordinal() + 1)

    source = write_source(tmp_path / "source", [30])
    settings = replace(settings, label_window=DateWindow(date(2021, 1, 1)))
    assert full_run.run_stages(spark, source, settings, stop_after="order_risk") == [
        "order_risk"
    ]
    monkeypatch.setattr(full_run, "date", NextDay)
    assert full_run.run_stages(spark, source, settings, stop_after="encodings") == [
        "encodings"
    ]
    other_source = write_source(tmp_path / "other", [40])
    assert full_run.run_stages(
        spark, other_source, settings, stop_after="order_risk"
    ) == ["order_risk"]


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that runs an action and reports the largest shuffle, in rows, across all of its writes."""

    def measure_max_shuffle_rows(action) -> float:
        row_counts = [0.0]
        original_parquet = DataFrameWriter.parquet

        def parquet_spy(writer, *args, **kwargs):
            writer._df.collect()
            plan = writer._df._sc._jvm.PythonSQLUtils.explainString(
                writer._df._jdf.queryExecution(), "formatted"
            )
            assert "isFinalPlan=false" not in get_physical_plan(writer._df)
            row_counts.extend(
                map(float, re.findall(r"QueryStage .*rowCount=([0-9.E+]+)", plan))
            )
            original_parquet(writer, *args, **kwargs)

        with monkeypatch.context() as patch, options(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "40k"}
        ):
            patch.setattr(DataFrameWriter, "parquet", parquet_spy)
            action()
        return max(row_counts)

    return measure_max_shuffle_rows


def test_small_forecast_batch_does_not_shuffle_stored_forecasts(
    spark, folder, shuffled_rows
):
    def make_uploads(start: int, stop: int):
        id_exprs = [
            "id AS upload_id",
            "md5(CAST(id % 60000 AS STRING)) AS order_id",
            "'A' AS account_id",
        ]
        value_exprs = [
            "TIMESTAMP_NTZ '2022-01-01' AS uploaded_at",
            "0D AS mtt_rk_01_c",
            "id * 1D AS mtt_rk_01_r",
        ]
        return pack_uploads(
            spark.range(start, stop).selectExpr(*id_exprs, *value_exprs), horizons=1
        )

    results = ResultTables(folder, horizons=1)
    latest = Table(folder / "latest", key=["order_key", "account_key"])
    for load in (results.load, lambda batch_df: upsert_uploads(latest, batch_df)):
        load(make_uploads(0, 50_000))
        assert 0 < shuffled_rows(lambda: load(make_uploads(59_995, 60_005))) <= 100
    assert (
        results.read().count(),
        results.quarantine.read().count(),
        latest.read().count(),
    ) == (50_005, 5, 50_005)


def test_single_new_ledger_line_does_not_shuffle_stored_risks(
    spark, folder, shuffled_rows
):
    accounts = spark.range(50_000).selectExpr(
        "md5(CAST(id AS STRING)) AS account_id", "id"
    )
    exprs = [
        "'fixed' AS ledger",
        "DATE '2022-01-01' AS bill_date",
        "1L AS line_count",
        "id AS gain",
        "0L AS loss",
    ]
    lines = accounts.selectExpr(
        "account_id",
        *exprs,
        "CAST(timestamp_seconds(id) AS TIMESTAMP_NTZ) AS loaded_at",
    )
    table = Table(folder / "risks", key=["account_id"])
    refresh.update_account_risk(
        table, accounts, lines.where("gain < 49999"), horizons=1
    )
    assert (
        0
        < shuffled_rows(
            lambda: refresh.update_account_risk(table, accounts, lines, horizons=1)
        )
        <= 100
    )
    assert table.read().selectExpr("count(*)", "max(risks[0])").first() == (
        50_000,
        49_999,
    )
