"""Check that streaming jobs converge to the batch result despite out-of-order rows and mid-run failures."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgercast import Settings
from ledgercast.operators.billing import LEDGER_AMOUNT_COLUMNS, ledger_lines
from ledgercast.operators.encoding import CATEGORY_KEY, explode_encodings_by_horizon
from ledgercast.plans import streams
from ledgercast.sources.sorted_tables import SortedTable
from ledgercast.sources.tables import Table
from ledgercast.streaming import jobs
from ledgercast.streaming.io import read_stream, build_stream_schema
from tests.made_up import write_tables
from tests.support import get_bytes_read, frame, rows

JOBS = [
    streams.stream_bill_totals,
    streams.stream_account_risk,
    streams.stream_account_resolution,
    streams.stream_category_encodings,
    streams.stream_forecast_exposure,
]


def test_running_stream_applies_late_and_overriding_ledger_lines(spark, folder):
    schemas = {
        ledger: build_stream_schema(f"{ledger}_ledger", horizons=2)
        for ledger in LEDGER_AMOUNT_COLUMNS
    }
    for ledger in LEDGER_AMOUNT_COLUMNS:
        (folder / ledger).make_folder()
    lines = ledger_lines(
        {
            ledger: read_stream(spark, (folder / ledger).path, schemas[ledger])
            for ledger in LEDGER_AMOUNT_COLUMNS
        }
    )
    table = Table(folder / "risks", key=["account_id"])
    accounts = frame(spark, "account_id string", [("A1",), ("A2",)])
    query = jobs.maintain_account_risk(
        table, lines, accounts, Settings(horizons=2), every="100 milliseconds"
    )

    def ingest_and_get_risks(
        ledger: str, account_id: str, month: int, gain: int, loss: int
    ) -> dict:
        line = (
            account_id,
            date(2022, month, 1),
            Decimal(gain),
            Decimal(loss),
            None,
            None,
            None,
        )
        staging_dir = folder.new_child("draft")
        frame(spark, schemas[ledger].toDDL(), [line]).write.parquet(staging_dir.path)
        staging_dir.publish_as(folder / ledger / staging_dir.name)
        query.processAllAvailable()
        return dict(table.read().select("account_id", "risks").collect())

    try:
        assert ingest_and_get_risks("mobile", "A1", 3, -30, 0) == {
            "A1": [3000, 3000],
            "A2": None,
        }
        assert ingest_and_get_risks("mobile", "A1", 4, -30, 100) == {
            "A1": [3000, -4000],
            "A2": None,
        }
        assert ingest_and_get_risks("mobile", "A1", 1, -5, 0) == {
            "A1": [500, 3500],
            "A2": None,
        }
        assert ingest_and_get_risks("fixed", "A1", 9, 0, 7) == {
            "A1": [-700, -700],
            "A2": None,
        }
        assert ingest_and_get_risks("fixed", "unknown", 9, 1, 0) == {
            "A1": [-700, -700],
            "A2": None,
        }
    finally:
        query.stop()


def test_order_micro_batch_reads_small_fraction_of_stored_risks(
    spark, folder, like_a_cluster
):
    risks = SortedTable(folder / "risks", ["account_id"], unique=True)
    key_expr = "md5(CAST(id AS STRING)) AS account_id"
    risks.replace(
        spark.range(300_000).selectExpr(key_expr, "array(100 * id, -100 * id) AS risks")
    )
    # Two orders belong to accounts 1 and 5; the third has no matching account.
    orders = spark.range(1, numPartitions=1).selectExpr(
        "explode(array(1, 5, -1)) AS id"
    )
    orders.selectExpr(
        "concat('O', id) AS order_id", key_expr, "'web' AS channel"
    ).write.parquet((folder / "in").path)
    orders_stream = read_stream(
        spark,
        (folder / "in").path,
        build_stream_schema("scoring_orders", 2, ["channel"]),
    )
    table = Table(folder / "encodings", key=CATEGORY_KEY)
    bytes_before = get_bytes_read(spark)
    jobs.maintain_encodings(
        table, orders_stream, risks, ["channel"], Settings(horizons=2)
    ).awaitTermination()
    assert (
        get_bytes_read(spark) - bytes_before
        < risks.ranges().agg(F.sum("bytes")).first()[0] / 10
    )
    encodings = rows(
        explode_encodings_by_horizon(table.read(), 2),
        "category",
        "horizon",
        "mean_risk",
    )
    assert encodings == Counter([("web", 1, 2.0), ("web", 2, -2.0)])
