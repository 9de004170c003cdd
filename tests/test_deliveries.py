"""Test weekly loads, catalog tables and the sorted export. The forecasts built by these tests are synthetic."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace
from datetime import date, datetime
from itertools import pairwise
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from ledgercast import Settings
from ledgercast.operators.forecasts import pack_uploads
from ledgercast.plans import deliveries, labelling
from ledgercast.sources import sorted_tables
from ledgercast.sources.named_tables import CatalogTables
from ledgercast.sources.outputs import OutputStore
from ledgercast.sources.results import ResultTables
from ledgercast.sources.sorted_tables import ScanStats, SortedTable, stored_rows
from ledgercast.sources.tables import DELETED_COLUMN
from ledgercast.sources.versions import StaleOutputError
from tests.made_up import write_tables
from tests.support import (
    DuckDBReference,
    assert_matches,
    get_bytes_read,
    get_data_dir,
    frame,
    rows,
)


@pytest.fixture
def settings(tmp_path) -> Settings:
    return Settings(
        str(tmp_path / "it's out"), horizons=1, namespace=f"test_{uuid4().hex}"
    )


def uploads(
    spark,
    id_range: range,
    order_id_expr: str = "md5(CAST(id AS STRING))",
    horizons: int = 1,
):
    id_exprs = [
        "id AS upload_id",
        "TIMESTAMP_NTZ '2022-01-01' AS uploaded_at",
        f"{order_id_expr} AS order_id",
        "'A' AS account_id",
    ]
    score_exprs = [
        f"hash({order_id_expr}, {h}) / 7 AS mtt_rk_{h:02d}_{kind}"
        for h in range(1, horizons + 1)
        for kind in "cr"
    ]
    return pack_uploads(
        spark.range(id_range.start, id_range.stop).selectExpr(*id_exprs, *score_exprs),
        horizons,
    )


def test_weekly_loads_are_logged_once_despite_failure_rerun_and_late_upload(
    spark, tmp_path, settings, monkeypatch
):
    def write_source(*extra_records) -> str:
        records = [
            (1, "O1", 1),
            (2, "o1 ", 1),
            (8, "O1", 0),
            (8, "O2", 1),
            (8, "O2", 1),
            (8, None, 1),
            (9, "o2", 0),
        ]
        records += extra_records
        columns = ("upload_id", "uploaded_at", "order_id", "mtt_rk_01_c")
        upload_rows = (
            (upload_id, datetime(2023, 1, day, 23), *rest)
            for upload_id, (day, *rest) in enumerate(records)
        )
        return write_tables(
            tmp_path / "source",
            {"forecast_uploads": [dict(zip(columns, row)) for row in upload_rows]},
        )

    settings = replace(settings, namespace=None)
    outputs = OutputStore(spark, settings)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(deliveries, "_log_loads", lambda *_: 1 / 0)
        deliveries.append_weekly_forecasts(spark, write_source(), settings)
    first_week = (date(2023, 1, 2), 5, 1, 2, 1, 1, 2, 2)
    second_week = (date(2023, 1, 9), 1, 0, 0, 1, 0, 1, 2)
    assert rows(
        deliveries.append_weekly_forecasts(spark, write_source(), settings)
    ) == Counter([first_week, second_week])
    assert rows(
        outputs.table("weekly_loads").read(), "stored_rows", "read_rows"
    ) == Counter([(1, 1), (6, 5)])
    after_late_upload = deliveries.append_weekly_forecasts(
        spark, write_source((10, "O3", 1)), settings
    )
    assert rows(after_late_upload) == Counter(
        [first_week, (date(2023, 1, 9), 2, 1, 0, 1, 0, 1, 3)]
    )
    assert len(outputs.results.log.record()["rows"]) == 4
    assert rows(outputs.results.quarantine.read(), "upload_id") == Counter(
        [(2,), (5,), (6,)]
    )
    assert rows(outputs.results.read(), "order_id") == Counter(
        [("O1",), ("O2",), ("O3",)]
    )


def test_small_load_scans_small_fraction_of_large_log(spark, folder):
    results = ResultTables(folder, horizons=11)
    results.stage(uploads(spark, range(300_000), horizons=11))
    bytes_before = get_bytes_read(spark)
    results.stage(
        uploads(
            spark,
            range(900_000, 900_006),
            "md5(CAST(id - 600003 AS STRING))",
            horizons=11,
        )
    )
    bytes_read, (log_df, metadata) = get_bytes_read(
        spark
    ) - bytes_before, results.logged_in(results.log.version)
    scan_stats = ScanStats(**metadata["reading"])
    assert (
        rows(log_df, "status") == Counter({("repeat",): 3, ("inserted",): 3})
        and metadata["stored_keys"] == 300_003
    )
    assert (
        scan_stats.read_files <= 3
        and scan_stats.probed_files <= 6
        and scan_stats.stored_files == 60
    )
    assert max(bytes_read, scan_stats.read_bytes) < scan_stats.stored_bytes / 12


@pytest.mark.parametrize("pushed", [0, 100])
def test_search_returns_exact_key_matches_across_appends(
    spark, folder, monkeypatch, pushed
):
    monkeypatch.setattr(sorted_tables, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(sorted_tables, "MIN_FILE_ROWS", 50)
    edge_case_keys = ["", " ", "it's", "\\", "${x}", "é", "\U0001f4f1", "￮"]
    records = [
        (key, n)
        for n, key in enumerate(
            [f"K{n:03d}" for n in range(0, 600, 2)] + ["hot"] * 150 + edge_case_keys
        )
    ]
    table = SortedTable(folder / "sorted", ["key", "n"])
    for batch in (records[::2], [], records[1::2]):
        table.append(frame(spark, "key string, n int", batch))
    file_ranges = table.ranges().collect()
    assert max(file.row_count for file in file_ranges) < 75
    for lookup_keys in (
        ["K000", "K301", "K598", "hot", None, *edge_case_keys],
        ["K301", "A"],
        [],
    ):
        matched_df, scan_stats = table.search(
            frame(spark, "key string", [(key,) for key in lookup_keys * 2])
        )
        assert rows(matched_df) == Counter(
            row for row in records if row[0] in lookup_keys
        )
        non_null_keys = set(lookup_keys) - {None}
        candidate_files = [
            file
            for file in file_ranges
            if any(file.first_key <= key <= file.last_key for key in non_null_keys)
        ]
        assert (
            len(matched_df.inputFiles())
            == scan_stats.read_files
            <= scan_stats.probed_files
            == len(candidate_files)
        )


def test_search_reflects_merged_changes_and_prunes_files(
    spark, folder, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(sorted_tables, "MIN_FILE_ROWS", 100)
    table = SortedTable(folder / "merged", ["key"], unique=True)
    table.replace(
        spark.range(1_000, 2_000).selectExpr("CAST(id AS STRING) AS key", "0 AS n")
    )
    for changes in (
        [("1001", 1, False), ("1002", 1, True), ("1900", 1, False)],
        [("1001", 2, False)],
    ):
        table.merge(
            frame(spark, f"key string, n int, {DELETED_COLUMN} boolean", changes)
        )
    matched_df = stored_rows(
        table, frame(spark, "key string", [("1001",), ("1002",), ("1003",)])
    )
    assert rows(matched_df) == Counter([("1001", 2), ("1003", 0)])
    assert (len(matched_df.inputFiles()), table.ranges().count()) == (3, 12)


def test_catalog_tables_expose_only_completed_loads(spark, settings, monkeypatch):
    def get_row_counts() -> list[int]:
        return [
            spark.table(f"{settings.namespace}.forecast_{name}").count()
            for name in ("amount", "class")
        ]

    results = OutputStore(spark, settings).results
    results.create()
    assert get_row_counts() == [0, 0]
    results.load(uploads(spark, range(5)))
    assert get_row_counts() == [5, 5]
    results.stage(uploads(spark, range(3, 9)))
    results.deliver_amounts()
    # The first attempt fails before the class table is committed, and the second before the catalog is updated.
    for target, method_name in (
        (results.classes, "publish"),
        (CatalogTables, "show_loads"),
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(target, method_name, lambda *_: 1 / 0)
            results.deliver_classes()
        assert get_row_counts() == [9, 5]
    OutputStore(spark, settings).results.deliver()
    assert get_row_counts() == [9, 9]
    with pytest.raises(StaleOutputError, match="another namespace"):
        OutputStore(spark, replace(settings, output_dir=None)).results.create()


def test_publish_is_idempotent_and_new_horizon_updates_same_table(
    spark, messy, settings
):
    table_names = (
        "forecast_class",
        "forecast_amount",
        "forecast_quarantine",
        "order_risk",
        "encodings",
    )

    def publish_and_collect() -> list[Counter]:
        result = deliveries.publish_catalog_tables(spark, messy, settings)
        return [
            rows(result),
            *(
                rows(spark.newSession().table(f"{settings.namespace}.{name}"))
                for name in table_names
            ),
        ]

    first_run = publish_and_collect()
    assert publish_and_collect() == first_run and all(first_run)
    assert first_run[-1] == rows(
        labelling.LabelledPortfolio(spark, messy, settings).encodings.read()
    )
    extended_df = labelling.add_horizon_to_risk_table(spark, messy, settings)
    assert rows(spark.table(f"{settings.namespace}.order_risk")) == rows(extended_df)


def test_export_is_globally_sorted_and_lookup_reads_one_file(spark, messy, tmp_path):
    generated_dir = get_data_dir("sf0.01")
    settings = Settings(str(tmp_path))
    for source_dir, num_files in ((messy, 3), (generated_dir, 8)):
        export_df = deliveries.export_sorted_forecasts(
            spark, source_dir, settings, num_files
        )
        assert_matches(
            export_df.drop("file_no").toArrow(),
            DuckDBReference(source_dir).result("sorted_forecasts"),
        )
        paths = [path.removeprefix("file://") for path in export_df.inputFiles()]
        ids_per_file = sorted(
            pq.read_table(path)["order_id"].to_pylist() for path in paths
        )
        exported_rows = [
            (row.file_no, row.order_id)
            for row in export_df.orderBy("position").collect()
        ]
        assert exported_rows == [
            (file_no, order_id)
            for file_no, order_ids in enumerate(ids_per_file, 1)
            for order_id in order_ids
        ]
        assert (
            len(ids_per_file) == num_files
            and max(map(len, ids_per_file)) < len(exported_rows) / 2
        )
        assert all(
            prev_ids[-1] < next_ids[0] for prev_ids, next_ids in pairwise(ids_per_file)
        )
    order_id = ids_per_file[3][-1]
    matched_df = deliveries.find_exported_forecasts(
        spark, settings, [order_id, "no such order"]
    )
    assert rows(matched_df) == rows(
        export_df.where(export_df.order_id == order_id).drop("position", "file_no")
    )
    assert len(matched_df.inputFiles()) == 1


@pytest.mark.parametrize(
    "job",
    [
        deliveries.append_weekly_forecasts,
        deliveries.publish_catalog_tables,
        deliveries.export_sorted_forecasts,
    ],
)
def test_empty_sources_produce_empty_output(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path, {}), Settings(horizons=1)).collect() == []
