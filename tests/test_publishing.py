from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from ledgercast.functions.dates import in_window
from ledgercast.functions.keys import RESULT_KEY
from ledgercast.operators.forecasts import get_latest_uploads, pack_uploads
from ledgercast.sources.results import InconsistentResultsError, ResultTables
from ledgercast.sources.tables import Table
from ledgercast.sources.updates import upsert_uploads
from tests.support import frame, rows

NAN = float("nan")
UPLOADS = [
    (5, 1, "o1 ", "a1", 1.0, -9.5),
    (6, 1, "O1", "A1", 0.0, 3.0),
    (1, 2, "O1", "A1  ", 1.0, -9.5),
    (2, 1, "O2", None, NAN, 0.0),
    (3, 3, "o2", None, None, -0.0),
    (4, 3, "O2", "", 0.0, 1.0),
    (7, 2, None, "A1", 0.0, 1.0),
    (8, 1, "O3", "A3" + " " * 49, 0.0, 1.0),
    (9, 2, "O3", "A3", 0.0, 2.0),
]
EXPECTED_STATUSES = {
    5: "inserted",
    6: "conflict",
    1: "repeat",
    2: "inserted",
    3: "repeat",
}
EXPECTED_STATUSES |= {4: "inserted", 7: "invalid", 8: "invalid", 9: "inserted"}
EXPECTED_STORED_ROWS = Counter(
    [
        ("o1 ", "a1", 1, -9.5),
        ("O2", None, None, 0),
        ("O2", "", 0, 1),
        ("O3", "A3", 0, 2),
    ]
)


def uploads(spark, *days: int):
    schema = (
        "upload_id bigint, uploaded_at timestamp_ntz, order_id string, account_id string, "
        "mtt_rk_01_c double, mtt_rk_01_r double"
    )
    records = [
        (upload_id, datetime(2022, 1, day), *rest)
        for upload_id, day, *rest in UPLOADS
        if day in days
    ]
    return pack_uploads(frame(spark, schema, records), horizons=1)


@pytest.mark.parametrize("batches", [[(1, 2, 3)], [(1,), (), (2, 3)]])
def test_load_is_idempotent_and_independent_of_batching(spark, folder, batches):
    results = ResultTables(folder, horizons=1)
    for days in batches:
        results.load(uploads(spark, *days))
    assert (
        dict(results.log.read().select("upload_id", "status").collect())
        == EXPECTED_STATUSES
    )
    assert rows(results.read()) == EXPECTED_STORED_ROWS
    assert rows(results.quarantine.read(), "upload_id") == Counter([(6,), (7,), (8,)])
    results.load(uploads(spark, 1, 2, 3))
    assert rows(results.read()) == EXPECTED_STORED_ROWS


def test_next_load_completes_second_table_after_interrupted_write(spark, folder):
    interrupted = ResultTables(folder, horizons=1)
    interrupted.stage(uploads(spark, 1))
    interrupted.deliver_amounts()
    with pytest.raises(InconsistentResultsError):
        interrupted.verify()
    resumed = ResultTables(folder, horizons=1)
    resumed.load(uploads(spark, 2, 3))
    assert rows(resumed.read()) == EXPECTED_STORED_ROWS


@pytest.mark.parametrize("days", [(1, 2, 3), (3, 1, 2, 1)])
def test_upsert_keeps_latest_upload_regardless_of_batch_order(spark, folder, days):
    table = Table(folder / "latest", key=RESULT_KEY)
    for day in days:
        upsert_uploads(table, get_latest_uploads(uploads(spark, day)))
    assert rows(table.read(), "upload_id") == Counter([(1,), (3,), (4,), (9,)])
