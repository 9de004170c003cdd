"""The append-only class and amount tables that store forecast results."""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgercast.functions.horizons import (
    AMOUNT_SUFFIX,
    CLASS_SUFFIX,
    horizon_column_names,
)
from ledgercast.functions.keys import RESULT_KEY, result_key_columns
from ledgercast.operators.forecasts import (
    INSERTED,
    REJECTED_STATUSES,
    REPEAT,
    exclude_recorded_uploads,
    pivot_scores,
    with_statuses,
)
from ledgercast.operators.relational import find_any_row
from ledgercast.runtime.files import Location
from ledgercast.runtime.scratch import materialize, short_lived_scratch
from ledgercast.runtime.session import run_concurrently
from ledgercast.sources.named_tables import CatalogTables
from ledgercast.sources.sorted_tables import ScanStats, SortedTable
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import VersionedOutput

logger = logging.getLogger(__name__)

_ID_COLUMNS = ["order_id", "account_id"]
# Inserted rows are logged under their order key, and all other uploads under their upload ID. A load then never
# scans the many retries of a single key, and new upload IDs fall outside the key ranges of existing files.
_UPLOAD_ID_KEY_EXPR = "concat(' ', lpad(upload_id, 20, '0'))"
_LOG_KEY_EXPR = f"IF(status = '{INSERTED}', order_key, coalesce({_UPLOAD_ID_KEY_EXPR}, order_key, ' ')) AS log_key"
_LOOKUP_KEYS_EXPR = f"explode(array(IF(valid OR upload_id IS NULL, coalesce(order_key, ' '), NULL), {_UPLOAD_ID_KEY_EXPR}))"


class InconsistentResultsError(RuntimeError):
    """The two result tables have mismatched or duplicate keys."""


def build_result_schema(horizons: int, suffix: str) -> StructType:
    """Build a schema with the ID columns and one score column per horizon."""
    id_fields = [StructField(name, StringType()) for name in _ID_COLUMNS]
    return StructType(
        id_fields
        + [
            StructField(name, DoubleType())
            for name in horizon_column_names(horizons, suffix)
        ]
    )


class ResultTables:
    """Two result tables that must stay consistent, although they cannot be written in one transaction.

    Each load is first validated and appended to the write-ahead ``log``, which permanently assigns one row to
    each key. Each table then copies its columns from the log and checkpoints the log version it reached. After
    a failure, the lagging table catches up from the same log rows, regardless of what the next load contains.

    The log is sorted, so a load reads only the log files that contain one of its keys. If ``names`` is given,
    each table's committed loads are registered in the SQL catalog.
    """

    def __init__(
        self, folder: Location, horizons: int, catalog: CatalogTables | None = None
    ) -> None:
        self.horizons, self.names = horizons, catalog
        self.log = SortedTable(folder / "forecast_log", ["log_key", "account_key"])
        self.amounts = Table(folder / "forecast_amount")
        self.classes = Table(folder / "forecast_class")
        self.quarantine = Table(folder / "forecast_quarantine")
        self._verified = VersionedOutput(folder / "forecast_log" / "verified")

    def create(self) -> None:
        """Create the result tables if they do not exist."""
        self.amounts.create(build_result_schema(self.horizons, AMOUNT_SUFFIX))
        self.classes.create(build_result_schema(self.horizons, CLASS_SUFFIX))
        self.show()

    def show(self, *tables: Table) -> None:
        """Register the committed loads of these tables, by default all of them, if a catalog is configured."""
        for table in tables or (self.amounts, self.classes, self.quarantine):
            if self.names and table.exists():
                self.names.show_loads(table)

    def load(self, uploads_df: DataFrame) -> None:
        """Append new keys, skip identical rows, and quarantine invalid and conflicting ones."""
        self.stage(uploads_df)
        self.deliver()

    def deliver(self) -> None:
        """Apply pending log rows to both result tables and the quarantine, then verify consistency."""
        run_concurrently(
            self.log.spark,
            [self.deliver_amounts, self.deliver_classes, self.deliver_refusals],
        )
        self.verify()

    def stage(self, uploads_df: DataFrame, **properties: Any) -> None:
        """Validate uploads against all previous loads, and append those not yet logged to the log with their status."""
        logged_horizons = self.log.properties.get("horizons", self.horizons)
        if logged_horizons != self.horizons:
            raise ValueError(
                f"The result tables hold {logged_horizons} horizons, not {self.horizons}"
            )
        self.create()
        with short_lived_scratch():
            existing_df, scan_stats = None, ScanStats()
            if self.log.exists():
                uploads_df = materialize(uploads_df)
                matched_df, scan_stats = self.log.search(
                    uploads_df.selectExpr(_LOOKUP_KEYS_EXPR)
                )
                if scan_stats.read_files:
                    matched_df = materialize(matched_df)
                    existing_df = matched_df.where(col("status") == INSERTED)
                    uploads_df = materialize(
                        exclude_recorded_uploads(uploads_df, matched_df)
                    )
                if (
                    properties.items() <= self.log.properties.items()
                    and uploads_df.isEmpty()
                ):
                    return
            # Rescoring a window duplicates all its forecasts, so log duplicates only for staged uploads (with an upload ID).
            should_log = (col("status") != REPEAT) | isnotnull("upload_id")
            entries_df = materialize(
                with_statuses(uploads_df, existing_df)
                .where(should_log)
                .selectExpr("*", _LOG_KEY_EXPR)
            )
            key_count = (
                self.log.properties.get("stored_keys", 0)
                + entries_df.where(col("status") == INSERTED).count()
            )
            self.log.append(
                entries_df,
                horizons=self.horizons,
                stored_keys=key_count,
                reading=scan_stats._asdict(),
                **properties,
            )

    def logged_in(self, version: int) -> tuple[DataFrame, dict[str, Any]]:
        """Return the uploads appended in a log version and its properties, including ``stored_keys`` and ``reading``."""
        return (
            self.log.appended_since(version - 1, version),
            self.log.record(version)["properties"],
        )

    def inserted_since(self, version: int) -> DataFrame:
        """Return the uploads that inserted a new key after the given log version."""
        inserted_df = self.log.appended_since(version).where(col("status") == INSERTED)
        return inserted_df.drop("status", "was_stored", "log_key")

    def deliver_amounts(self) -> None:
        """Append pending log rows to the amount table."""
        self._deliver(
            self.amounts,
            [INSERTED],
            [*_ID_COLUMNS, *horizon_column_names(self.horizons, AMOUNT_SUFFIX)],
        )

    def deliver_classes(self) -> None:
        """Append pending log rows to the class table."""
        self._deliver(
            self.classes,
            [INSERTED],
            [*_ID_COLUMNS, *horizon_column_names(self.horizons, CLASS_SUFFIX)],
        )

    def deliver_refusals(self) -> None:
        """Append the invalid and conflicting rows to the quarantine, with their status."""
        previous_version = self.quarantine.version
        self._deliver(self.quarantine, list(REJECTED_STATUSES), ["*"])
        if rejected_count := self.quarantine.appended_since(previous_version).count():
            logger.warning(
                "Refused %d forecasts; they are in %s",
                rejected_count,
                self.quarantine.location,
            )

    def verify(self, from_start: bool = False) -> None:
        """Check that both tables received the same keys, without duplicates, since the last check or ``from_start``."""
        start_versions = (
            self._verified.record()
            if self._verified.exists() and not from_start
            else {"amounts": 0, "classes": 0}
        )
        current_versions = {
            "amounts": self.amounts.version,
            "classes": self.classes.version,
        }
        if current_versions == start_versions:
            return
        amounts_df = self.amounts.appended_since(start_versions["amounts"]).selectExpr(
            *_ID_COLUMNS, "true AS is_amount"
        )
        classes_df = self.classes.appended_since(start_versions["classes"]).selectExpr(
            *_ID_COLUMNS, "false AS is_amount"
        )
        mismatch = find_any_row(
            amounts_df.unionByName(classes_df)
            .withColumns(result_key_columns())
            .groupBy(*RESULT_KEY)
            .agg(
                expr("count_if(is_amount) AS amount_rows"),
                expr("count_if(NOT is_amount) AS class_rows"),
            )
            .where("amount_rows != 1 OR class_rows != 1")
        )
        if mismatch:
            raise InconsistentResultsError(
                f"The result tables disagree, for instance on {mismatch}"
            )
        self._verified.publish(current_versions)

    def read(self) -> DataFrame:
        """Join both tables, returning the ID columns, then the class columns, then the amount columns."""
        amounts_df = self.amounts.read().withColumnsRenamed(
            {name: f"_{name}" for name in _ID_COLUMNS}
        )
        join_condition = expr("order_id = _order_id AND account_id <=> _account_id")
        return (
            self.classes.read()
            .join(amounts_df, join_condition)
            .drop("_order_id", "_account_id")
        )

    def _deliver(self, table: Table, statuses: list[str], columns: list[str]) -> None:
        applied_version = table.properties.get("log_version", 0)
        log_version = self.log.version
        if applied_version < log_version:
            pending_df = self.log.appended_since(applied_version).where(
                col("status").isin(statuses)
            )
            wide_df = pivot_scores(
                pending_df,
                self.horizons,
                ["upload_id", "uploaded_at", *_ID_COLUMNS, "status"],
            )
            table.append(wide_df.select(*columns), log_version=log_version)
        self.show(table)
