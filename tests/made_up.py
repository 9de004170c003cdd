"""Source tables for the tests. All orders, accounts, notes and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ledgercast.functions.horizons import horizon_column_names
from ledgercast.streaming.io import build_stream_schema
from tests.support import SOURCE_TABLES

# Deliberate edge cases: mixed case, whitespace, Unicode normalization forms, delimiters and null-like strings.
CATEGORIES = {
    "channel": ["web", "web", "web", "Web", "web ", "shop", "phone", "", None],
    "offer": ["Café", "Café", "max", "mini", "duo", "\U0001f4f1", "￮", None],
    "device_model": ["one", "two", "a/b=c", None, None, None],
    "payment_method": ["card", "card", "debit", "debit", "cash", None],
    "age_band": ["18-24", "25-34", "65+", "   ", None],
    "postcode": [f"Z{number}" for number in range(40)],
    "email_domain": ["one.example", "two.example", "NULL", "n/a"],
    "seller_code": [None] * 100 + [f"S{number}" for number in range(150)],
    "promo_code": [None],
    "order_note": [None] * 12
    + ['ring; say "hi"\nthen wait', "it's 100%", "x" * 8000 + "a", "x" * 8000 + "b"],
}
FEATURES = list(CATEGORIES)

# Timestamps at, and one microsecond before, the default window boundaries and cutoffs.
BOUNDARY_TIMESTAMPS = [
    boundary + timedelta(microseconds=offset)
    for boundary in (
        datetime(2021, 6, 1),
        datetime(2021, 9, 1),
        datetime(2022, 7, 1),
        datetime(2023, 1, 1),
    )
    for offset in (-1, 0)
]


def write_tables(
    output_dir: Path, tables: dict[str, list[dict]], features=FEATURES
) -> str:
    """Write the seven source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name in SOURCE_TABLES:
        schema = to_arrow_schema(build_stream_schema(name, 11, features))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(seed: int = 7, n_orders: int = 700) -> dict[str, list[dict]]:
    """Generate tables with nulls, duplicates, malformed and oversized IDs, late rows, cycles and key skew.

    A single hot account holds about a third of the data.
    """
    rng = random.Random(seed)
    account_ids = [f"A{number}" for number in range(n_orders // 4)] + ["", "ä"]

    def maybe_null(value, null_rate: float = 0.03):
        return None if rng.random() < null_rate else value

    def perturb_key(key: str) -> str | None:
        variants = [key, key.lower(), key + "  ", " " + key, None]
        return rng.choices(variants, [92, 2, 2, 1, 3])[0]

    def random_account_id() -> str:
        return "RESELLER" if rng.random() < 1 / 3 else rng.choice(account_ids)

    def random_timestamp() -> datetime:
        if rng.random() < 0.08:
            return rng.choice(BOUNDARY_TIMESTAMPS)
        return datetime(2021, 3, 1) + timedelta(seconds=rng.randrange(760 * 86_400))

    def random_amount(low: int, high: int) -> Decimal:
        return Decimal(rng.randrange(low * 100, high * 100)) / 100

    tables: dict[str, list[dict]] = {name: [] for name in SOURCE_TABLES}

    def add_row(table: str, **row) -> None:
        for _ in range(1 if rng.random() < 0.96 else 2):
            tables[table].append({**row, "loaded_at": random_timestamp()})

    order_ids = [f"O{number}" for number in range(n_orders)] + [
        "",
        "ö" * 255,
        "ö" * 256,
    ]
    for order_id in order_ids:
        account_id = rng.choices([random_account_id(), "L" * 50, "L" * 51], [98, 1, 1])[
            0
        ]
        placed_at = random_timestamp()
        categories = {name: rng.choice(values) for name, values in CATEGORIES.items()}
        client_id = rng.choice(
            [f"C{account_id}", f"C{account_id}", None, f"A{rng.randrange(n_orders)}"]
        )
        ids = {
            "order_id": perturb_key(order_id),
            "account_id": perturb_key(account_id),
            "client_id": client_id,
        }
        add_row(
            "scoring_orders", **ids, recorded_at=maybe_null(placed_at), **categories
        )
        add_row(
            "ecom_orders",
            order_id=perturb_key(order_id),
            recorded_at=maybe_null(placed_at - timedelta(days=rng.choice([0, 30]))),
        )
        for _ in range(rng.choice([0, 0, 1, 1, 1, 2])):
            current_id, original_id = (
                rng.choice([order_id, order_id, None, rng.choice(order_ids[:60])])
                for _ in range(2)
            )
            owner_id = rng.choices(
                [perturb_key(account_id), random_account_id(), None], [8, 1, 1]
            )[0]
            add_row(
                "fixed_access",
                current_order_id=current_id,
                order_id=original_id,
                account_id=owner_id,
            )
        if rng.random() < 0.7:
            add_row(
                "mobile_accounts",
                order_id=perturb_key(order_id),
                account_id=perturb_key(account_id),
            )
        scores = _scores(rng)
        for _ in range(rng.choice([0, 1, 1, 1, 1, 2, 3])):
            ids = {
                "order_id": perturb_key(order_id),
                "account_id": perturb_key(account_id),
            }
            uploaded_at = datetime(2021, 9, 5, 23, 59) + timedelta(
                days=rng.randrange(30) * 20
            )
            tables["forecast_uploads"].append(
                {**ids, "uploaded_at": uploaded_at, **scores}
            )
            scores = scores if rng.random() < 0.6 else _scores(rng)
    for replaced_id, current_id in [
        ("R1", "R2"),
        ("R2", "R3"),
        ("R3", "R1"),
        ("R0", "R1"),
    ]:
        add_row(
            "fixed_access",
            current_order_id=current_id,
            order_id=replaced_id,
            account_id=None,
        )
    rng.shuffle(tables["forecast_uploads"])
    for upload_id, upload in enumerate(tables["forecast_uploads"]):
        upload["upload_id"] = upload_id

    mobile_ledger = ("mobile_ledger", "total_paid", "balance_due", -1)
    fixed_ledger = ("fixed_ledger", "amount_billed", "amount_unsettled", 1)
    for account_id in [*account_ids, "RESELLER", "NO ORDERS"]:
        unpaid_rate, null_rate = rng.choice([0, 0.1, 0.7]), rng.choice(
            [0.02] * 8 + [0.6, 1]
        )
        ledgers = rng.choices(
            [[], [mobile_ledger], [fixed_ledger], [mobile_ledger, fixed_ledger]],
            [1, 4, 3, 2],
        )[0]
        if account_id == "RESELLER":
            null_rate, ledgers = 0.02, [mobile_ledger]
        for table, gain_col, loss_col, sign in ledgers:
            opened_on = date(2020, 6, 1) + timedelta(days=rng.randrange(700))
            for line_index in range(
                1500 if account_id == "RESELLER" else rng.randrange(1, 40)
            ):
                amounts = {
                    gain_col: maybe_null(sign * random_amount(-10, 60), null_rate / 2),
                    loss_col: maybe_null(
                        (
                            random_amount(-10, 150)
                            if rng.random() < unpaid_rate
                            else Decimal(0)
                        ),
                        null_rate,
                    ),
                }
                bill_date = maybe_null(
                    opened_on + timedelta(days=30 * rng.randrange(20)), 0.01
                )
                line_key = {
                    "bill_ref_no": maybe_null(rng.randrange(900)),
                    "line_no": maybe_null(line_index % 5),
                }
                add_row(
                    table,
                    account_id=perturb_key(account_id),
                    bill_date=bill_date,
                    **line_key,
                    **amounts,
                )
    return tables


def _scores(rng: random.Random) -> dict[str, float | None]:
    def maybe_edge_case(value: float) -> float | None:
        return (
            value
            if rng.random() < 0.95
            else rng.choice([None, float("nan"), float("-inf"), -0.0, 0.0, 0.5])
        )

    class_scores = {
        name: maybe_edge_case(float(rng.random() < 0.3))
        for name in horizon_column_names(11, "_c")
    }
    return class_scores | {
        name: maybe_edge_case(rng.randrange(-400, 800) / 4)
        for name in horizon_column_names(11, "_r")
    }
