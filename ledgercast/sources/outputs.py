"""The layout of the output folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgercast.runtime.files import Location
from ledgercast.runtime.scratch import get_checkpoint_folder
from ledgercast.settings import Settings
from ledgercast.sources.named_tables import CatalogTables
from ledgercast.sources.reports import CsvReport
from ledgercast.sources.results import ResultTables
from ledgercast.sources.tables import Table


class OutputStore:
    """The stored outputs under ``settings.output_dir``, or under a new shared folder if that is not set."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        if settings.output_dir:
            self.folder = Location(spark, settings.output_dir)
        else:
            self.folder = get_checkpoint_folder(spark).new_child("ledgercast-output")
        self.names = (
            CatalogTables(settings.namespace, self.folder / "catalog")
            if settings.namespace
            else None
        )
        self.results = ResultTables(self.folder, settings.horizons, self.names)

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        return Table(self.folder / name, key, partition_by)

    def report(self, name: str) -> CsvReport:
        return CsvReport(self.folder / "reports" / name)

    def show(self, *tables: Table) -> None:
        """Register the current version of these fully overwritten tables in the catalog, if a namespace is set."""
        for table in tables if self.names else ():
            if table.exists():
                self.names.show_current(table)
