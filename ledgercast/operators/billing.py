"""Aggregate invoice lines into bills, and compute each account's risk per horizon from its earliest bills.

Lines are always aggregated into bills before any grouping by account. A window partitioned by account
therefore sees at most one row per ledger and calendar day, however many lines the account has.

An *account risk* DataFrame has one row per account: the ``ledger`` used for its labels, its ``bill_count``
capped at the last horizon, and ``risks``, an array of cents by horizon. Negative values are losses.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    first,
    last,
    row_number,
    struct,
    xxhash64,
)

from ledgercast.functions.amounts import cents_to_decimal, from_cents, net_amount
from ledgercast.functions.horizons import (
    horizon_element,
    horizon_array,
    explode_horizons,
)
from ledgercast.functions.keys import SORT_HASH, hash_prefixed_key
from ledgercast.operators import bill_batches
from ledgercast.operators.bloom import apply_bloom_filter
from ledgercast.operators.joins import is_small, repartition_by_size
from ledgercast.operators.relational import union_all
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.workers import distribute_package

# The (gain, loss) columns of each ledger, in ascending order of precedence. An account that is billed
# in several ledgers is labelled from the highest-precedence one only.
LEDGER_AMOUNT_COLUMNS = {
    "mobile": ("total_paid", "balance_due"),
    "fixed": ("amount_billed", "amount_unsettled"),
}

_PRECEDENCE_SQL = f"CASE ledger {' '.join(f'WHEN {name!r} THEN {precedence}' for precedence, name in enumerate(LEDGER_AMOUNT_COLUMNS))} END"
_LEDGER_NAME_SQL = (
    f"get(array({', '.join(map(repr, LEDGER_AMOUNT_COLUMNS))}), precedence) AS ledger"
)


def ledger_lines(ledgers: Mapping[str, DataFrame]) -> DataFrame:
    """Union the lines of several ledgers into a common schema, with signed ``gain`` and ``loss`` in cents."""
    return union_all(
        lines.selectExpr(
            f"'{ledger}' AS ledger",
            "account_id",
            "bill_date",
            "1L AS line_count",
            f"CAST({LEDGER_AMOUNT_COLUMNS[ledger][0]} * 100 AS BIGINT) AS gain",
            f"CAST({LEDGER_AMOUNT_COLUMNS[ledger][1]} * 100 AS BIGINT) AS loss",
            *(name for name in lines.columns if name.lower() == "loaded_at"),
        )
        for ledger, lines in ledgers.items()
    )


def sum_bills(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate lines into one bill per ledger, account and date. Sums are signed, so bills can be re-aggregated."""
    sum_exprs = (
        expr(f"sum({name}) AS {name}") for name in ("line_count", "gain", "loss")
    )
    return lines.groupBy("account_id", *group_cols, "ledger", "bill_date").agg(
        *sum_exprs
    )


def with_bill_amounts(bills: DataFrame) -> DataFrame:
    """Replace the signed sums with decimal ``gains``, ``losses`` and ``net``.

    Credits have already been netted against charges at this point.
    """
    cents = {
        "gains": F.abs("gain"),
        "losses": F.abs("loss"),
        "net": net_amount(col("gain"), col("loss")),
    }
    return bills.withColumns(
        {name: cents_to_decimal(value) for name, value in cents.items()}
    ).drop("gain", "loss")


def number_bills(bills: DataFrame) -> DataFrame:
    """Add ``bill_no``, the row number within each account and ledger, ordered by date with nulls first.

    The result is partitioned by account only, so that joins on the account need no further shuffle.
    """
    return repartition_by_size(bills, "account_id").withColumn(
        "bill_no", row_number().over(_bill_date_window())
    )


def with_running_risk(numbered_bills: DataFrame) -> DataFrame:
    """Add ``running_risk``: cumulative gains minus cumulative losses per account and ledger, each ignoring nulls."""
    running_window = _bill_date_window()
    running_risk = F.sum(F.abs("gain")).over(running_window) - F.sum(
        F.abs("loss")
    ).over(running_window)
    return numbered_bills.withColumn("running_risk", cents_to_decimal(running_risk))


def label_bills(
    bills: DataFrame,
    horizons: int,
    group_cols: Sequence[str] = (),
    size_reference: DataFrame | None = None,
) -> DataFrame:
    """Return the bills used for labels: each account's earliest bills in its highest-precedence ledger.

    Bills already partitioned by account with :func:`repartition_by_size` and the same ``size_reference``
    are not shuffled again.
    """
    ranked = _rank_for_labels(
        bills.where("account_id IS NOT NULL"), group_cols, size_reference
    )
    return ranked.where(f"bill_no <= {horizons} AND NOT overwritten").drop(
        "overwritten"
    )


def compute_cumulative_risks(
    numbered_bills: DataFrame,
    horizons: int,
    group_cols: Sequence[str] = (),
    *extra_aggs: Column,
) -> DataFrame:
    """Compute total gains minus total losses over bills 1 to h, per account and ledger, for every horizon h.

    An account with fewer bills than horizons carries its last total forward. The two sums ignore nulls
    independently, so a bill with a null gain still contributes its loss.
    """
    risk_template = "sum(IF(bill_no <= {horizon}, abs(gain), NULL)) - sum(IF(bill_no <= {horizon}, abs(loss), NULL))"
    earliest_bills = numbered_bills.where(f"bill_no <= {horizons}")
    return earliest_bills.groupBy("account_id", *group_cols, "ledger").agg(
        expr("max(bill_no) AS bill_count"),
        horizon_array(risk_template, horizons).alias("risks"),
        *extra_aggs,
    )


def prefilter_lines_by_accounts(
    accounts: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``accounts`` and ``lines``, with a Bloom filter dropping nearly all other accounts' lines on read.

    Ledgers of a few megabytes are not filtered: shuffling them is faster than waiting to materialize the accounts.
    """
    if is_small(lines):
        return accounts, lines
    accounts = materialize(accounts)
    return accounts, apply_bloom_filter(lines, accounts, "account_id")


def account_risk(accounts: DataFrame, lines: DataFrame, horizons: int) -> DataFrame:
    """Add the account risk columns to ``accounts``, which must be unique by ``account_id``.

    The exact join runs last, when both sides have one row per account, and can spill to disk.
    """
    accounts, lines = prefilter_lines_by_accounts(accounts, lines)
    risks = with_risks(
        accounts,
        compute_cumulative_risks(label_bills(sum_bills(lines), horizons), horizons),
    )
    return risks.withColumn(
        "risks", coalesce("risks", horizon_array("CAST(NULL AS BIGINT)", horizons))
    )


def with_risks(accounts: DataFrame, risks: DataFrame) -> DataFrame:
    """Left join ``risks`` onto ``accounts``. Accounts without bills get a ``bill_count`` of 0."""
    return accounts.join(risks, "account_id", "left").withColumn(
        "bill_count", expr("coalesce(bill_count, 0)")
    )


def explode_risk_by_horizon(risks: DataFrame, horizons: int) -> DataFrame:
    """Explode to one row per horizon, with the number of ``bills`` used, ``risk`` and ``risk_cents``."""
    return explode_horizons(risks, horizons).withColumns(
        {
            "bills": expr("least(coalesce(bill_count, 0), horizon)"),
            "risk_cents": horizon_element("risks"),
            "risk": from_cents(horizon_element("risks")),
        }
    )


def weight_by_resolved_orders(df: DataFrame, horizons: int) -> DataFrame:
    """Multiply ``risks`` by ``resolved_orders``, using decimals because a reseller's sums overflow a ``bigint``."""
    weighted_risks = horizon_array(
        "CAST(risks[{index}] AS DECIMAL(38, 0)) * resolved_orders", horizons
    )
    return df.withColumn("risks", weighted_risks)


def aggregate_candidate_bills(lines: DataFrame, horizons: int) -> DataFrame:
    """Pre-aggregate lines within each partition for :func:`merge_bills_into_histories`.

    Bills that cannot be among an account's earliest are pruned. Each task aggregates one bounded chunk of
    lines at a time and nothing is shuffled, so a bill may be split across several partial rows.
    """
    distribute_package(lines.sparkSession)
    partial_bills = _select_partial_bills(lines)
    aggregated = partial_bills.mapInArrow(
        partial(bill_batches.sum_runs, horizons=horizons), partial_bills.schema
    )
    return aggregated.selectExpr(
        "account_id", _LEDGER_NAME_SQL, *bill_batches.BILL_COLUMNS
    )


def merge_bills_into_histories(
    new_bills: DataFrame, histories: DataFrame | None, horizons: int
) -> DataFrame:
    """Merge ``new_bills`` into the existing ``histories`` of the same accounts and return the updated histories.

    A *history* is an account risk row that also stores the signed sums of its ``label_bills``. This is all
    the state that incremental updates need: lines only ever add bills, so a bill that has moved beyond the
    last horizon, or whose ledger was superseded, never counts again. Processed lines are never re-read.
    A new bill may be split across several partial rows.
    """
    distribute_package(new_bills.sparkSession)
    partial_bills = _select_partial_bills(new_bills)
    if histories is not None:
        partial_bills = partial_bills.unionByName(
            _select_partial_bills(
                histories.selectExpr("account_id", "ledger", "inline(label_bills)")
            )
        )
    partitioned = repartition_by_size(partial_bills, "account_id").withColumn(
        SORT_HASH, xxhash64("account_id")
    )
    dtypes = dict(partial_bills.dtypes)
    bill_fields = ", ".join(
        f"{name}: {dtypes[name]}" for name in bill_batches.BILL_COLUMNS
    )
    agg_fields = (
        f"bill_count int, risks array<bigint>, label_bills array<struct<{bill_fields}>>"
    )
    output_schema = f"account_id {dtypes['account_id']}, precedence int, {agg_fields}"
    sorted_bills = partitioned.sortWithinPartitions(SORT_HASH)
    updated = sorted_bills.mapInArrow(
        partial(bill_batches.histories, horizons=horizons), output_schema
    )
    return updated.selectExpr(
        "account_id", _LEDGER_NAME_SQL, "bill_count", "risks", "label_bills"
    )


def compute_risks_as_of(
    accounts: DataFrame, lines: DataFrame, as_of_dates: Sequence[date], horizons: int
) -> DataFrame:
    """Compute point-in-time risks of ``accounts`` from the lines loaded on or before each ``as_of`` date.

    Rows with a null ``as_of`` use all lines. The ledgers are read and shuffled once: lines are aggregated
    by the first snapshot that includes them, and only those aggregates are replicated to later snapshots.
    """
    date_literals = [f"DATE '{day.isoformat()}'" for day in sorted(set(as_of_dates))]
    first_snapshot_sql = " + ".join(
        f"CAST(CAST(loaded_at AS DATE) > {day} AS INT)" for day in date_literals
    )
    snapshots_sql = f"slice(array({', '.join(date_literals)}, NULL), days_missed + 1, {len(date_literals) + 1})"
    accounts, lines = prefilter_lines_by_accounts(accounts, lines)
    partial_bills = sum_bills(
        lines.withColumn("days_missed", expr(first_snapshot_sql)), ["days_missed"]
    )
    snapshot_bills = (
        repartition_by_size(partial_bills, "account_id", lines)
        .join(accounts, "account_id", "left_semi")
        .withColumn("as_of", explode(expr(snapshots_sql)))
    )
    return compute_cumulative_risks(
        label_bills(sum_bills(snapshot_bills, ["as_of"]), horizons, ["as_of"], lines),
        horizons,
        ["as_of"],
    )


def compute_risks_from_order_dates(
    order_dates: DataFrame, bills: DataFrame, horizons: int
) -> DataFrame:
    """Compute risks over the bills dated on or after each distinct ``account_id, ordered_on``.

    Order dates and bills are unioned into one timeline per account. Each bill collects up to ``horizons``
    bills starting with itself, and each order date is backfilled with the next bill's list. This avoids
    joining every order date to all of the account's bills.
    """
    account_window = Window.partitionBy(*hash_prefixed_key("account_id"))
    bill_events = bills.where("account_id IS NOT NULL").selectExpr(
        "*", "bill_date AS day", "true AS is_bill"
    )
    order_events = order_dates.selectExpr(
        "account_id", "ordered_on AS day", "false AS is_bill"
    )
    events = repartition_by_size(union_all([bill_events, order_events]), "account_id")
    timeline = events.withColumns(
        {
            "label_ledger": F.max(expr(_PRECEDENCE_SQL)).over(account_window),
            "first_order": F.min(expr("IF(is_bill, NULL, day)")).over(account_window),
        }
    )
    lookahead_window = (
        Window.partitionBy(*hash_prefixed_key("account_id"), "is_bill")
        .orderBy("day")
        .rowsBetween(0, horizons - 1)
    )
    backfill_window = account_window.orderBy(desc("day"), desc("is_bill")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    subsequent_bills = (
        timeline.where(
            f"NOT is_bill OR ({_PRECEDENCE_SQL} = label_ledger AND day >= first_order)"
        )
        .withColumn(
            "ahead",
            collect_list(struct("ledger", "gain", "loss")).over(lookahead_window),
        )
        .withColumn(
            "ahead",
            last(expr("IF(is_bill, ahead, NULL)"), ignorenulls=True).over(
                backfill_window
            ),
        )
        .where("NOT is_bill")
        .selectExpr(
            "account_id", "day AS ordered_on", "posexplode(ahead) AS (place, bill)"
        )
        .selectExpr("account_id", "ordered_on", "place + 1 AS bill_no", "bill.*")
    )
    return compute_cumulative_risks(subsequent_bills, horizons, ["ordered_on"])


def with_bill_dispositions(
    bills: DataFrame, accounts: DataFrame, horizons: int
) -> DataFrame:
    """Add each bill's ``disposition``: whether it counts toward the labels of ``accounts``, or why it is excluded."""
    resolved_accounts = accounts.selectExpr("account_id", "true AS resolved")
    disposition_sql = f"""
        CASE WHEN account_id IS NULL THEN 'no_account'
             WHEN resolved IS NULL THEN 'unresolved'
             WHEN overwritten THEN 'overwritten'
             WHEN bill_no > {horizons} THEN 'beyond_horizon'
             ELSE 'counted' END
    """
    return (
        _rank_for_labels(bills)
        .join(resolved_accounts, "account_id", "left")
        .withColumn("disposition", expr(disposition_sql))
    )


def _select_partial_bills(bills: DataFrame) -> DataFrame:
    keyed_bills = bills.where("account_id IS NOT NULL")
    return keyed_bills.selectExpr(
        "account_id", f"{_PRECEDENCE_SQL} AS precedence", *bill_batches.BILL_COLUMNS
    )


def _bill_date_window() -> WindowSpec:
    return Window.partitionBy(*hash_prefixed_key("account_id"), "ledger").orderBy(
        asc_nulls_first("bill_date")
    )


def _rank_for_labels(
    bills: DataFrame,
    group_cols: Sequence[str] = (),
    size_reference: DataFrame | None = None,
) -> DataFrame:
    """Rank each account's bills by ledger precedence, then date, flagging superseded ledgers as ``overwritten``."""
    rank_window = (
        Window.partitionBy(*hash_prefixed_key("account_id"), *group_cols)
        .orderBy(desc("_precedence"), asc_nulls_first("bill_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_overwritten = ~first("ledger").over(rank_window).eqNullSafe(col("ledger"))
    rank_cols = {
        "bill_no": row_number().over(rank_window),
        "overwritten": is_overwritten,
    }
    partitioned = repartition_by_size(bills, "account_id", size_reference)
    return (
        partitioned.withColumn("_precedence", expr(_PRECEDENCE_SQL))
        .withColumns(rank_cols)
        .drop("_precedence")
    )
