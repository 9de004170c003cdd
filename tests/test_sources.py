from __future__ import annotations

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgercast import Settings
from ledgercast.plans import labelling
from ledgercast.runtime.files import Location
from ledgercast.runtime.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from ledgercast.sources.inputs import read_source
from ledgercast.sources.schemas import SchemaError, validate_schema
from ledgercast.sources.warehouse import Warehouse
from tests.made_up import write_tables
from tests.support import frame, rows


def test_validate_schema_reports_all_errors(spark):
    ledger_df = frame(
        spark, "ACCOUNT_ID string, total_paid double, balance_due decimal(12, 2)", []
    )
    with pytest.raises(
        SchemaError,
        match="mobile_ledger: bill_date is missing; total_paid is double, not decimal",
    ):
        validate_schema(ledger_df, "mobile_ledger", horizons=11)


def test_writes_no_output_when_source_schema_is_invalid(spark, tmp_path):
    source = Path(write_tables(tmp_path / "source", {}))
    (source / "fixed_ledger.parquet").write_bytes(
        (source / "mobile_ledger.parquet").read_bytes()
    )
    with pytest.raises(SchemaError, match="fixed_ledger"):
        labelling.label_and_encode_job(
            spark, str(source), Settings(output_dir=str(tmp_path / "output"))
        )
    assert not (tmp_path / "output").exists()


def test_reads_source_from_catalog_table(spark, messy):
    spark.sql("CREATE DATABASE telecom")
    orders_df = read_source(spark, messy, "scoring_orders")
    orders_df.write.saveAsTable("telecom.scoring_orders")
    assert rows(read_source(spark, "catalog:telecom", "scoring_orders")) == rows(
        orders_df
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).path.removeprefix("file:") in file


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    retained_df = materialize(spark.range(3, numPartitions=1))
    with short_lived_scratch():
        (file,) = materialize(retained_df).inputFiles()
    assert not Location(spark, file).exists()
    assert retained_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(
    ("kept", "tasks"), [("true", 5), ("loaded_at = DATE '2022-07-01'", 1), ("false", 1)]
)
def test_partitioned_jdbc_read_returns_each_row_exactly_once(
    spark, messy, warehouse, kept, tasks
):
    orders_df = read_source(spark, messy, "scoring_orders").where(kept)
    orders_df.write.jdbc(warehouse.url, "scoring_orders")
    jdbc_df = read_source(spark, warehouse, "scoring_orders")
    assert jdbc_df.rdd.getNumPartitions() == tasks
    assert rows(jdbc_df) == rows(orders_df)


def test_warehouse_supports_custom_names_and_missing_load_timestamps(
    spark, messy, warehouse
):
    ledger = read_source(spark, messy, "mobile_ledger").select(
        "account_id", "bill_date", "total_paid", "balance_due"
    )
    accounts = read_source(spark, messy, "mobile_accounts").drop("loaded_at")
    ledger.toDF("ACCT", "BILLED", "PAID", "DUE").write.jdbc(warehouse.url, "invoices")
    accounts.toDF("ORDER_ID", "ACCOUNT_ID").write.jdbc(warehouse.url, "mobile_accounts")
    view = "SELECT acct AS account_id, billed AS bill_date, paid AS total_paid, due AS balance_due FROM invoices"
    assert rows(
        read_source(
            spark, replace(warehouse, views={"mobile_ledger": view}), "mobile_ledger"
        )
    ) == rows(ledger)
    with pytest.raises(ValueError, match="splits"):
        read_source(spark, warehouse, "mobile_accounts")
    predicates = {
        "mobile_accounts": [
            "LENGTH(order_id) < 4",
            "LENGTH(order_id) >= 4",
            "order_id IS NULL",
        ]
    }
    assert rows(
        read_source(spark, replace(warehouse, splits=predicates), "mobile_accounts")
    ) == rows(accounts)


def test_warehouse_repr_hides_credentials():
    # Dummy password, used only in this test.
    assert "hunter" not in repr(
        Warehouse("jdbc:example://host?password=hunter", {"password": "hunter"})
    )
