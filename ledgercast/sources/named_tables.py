"""Register stored tables in the session's SQL catalog for SQL-only consumers.

Tables are registered as external tables over existing Parquet folders, so no data is copied and a folder becomes
visible only once it is complete. Nothing is ever dropped, and catalog objects with another owner are not modified.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql.types import StructType

from ledgercast.functions.keys import quoted
from ledgercast.runtime.files import Location
from ledgercast.sources.tables import Table
from ledgercast.sources.versions import StaleOutputError

_OWNER_PROPERTY = "ledgercast.output"


class CatalogTables:
    """Registers tables in one namespace. Methods are idempotent, so a rerun recovers from a crash or a new catalog."""

    def __init__(self, namespace: str, folder: Location) -> None:
        self.spark = folder.spark
        self.namespace = ".".join(map(quoted, namespace.split(".")))
        self._folder = folder

    def name(self, table: Table, suffix: str = "") -> str:
        """Return the table's quoted, namespace-qualified SQL name."""
        return f"{self.namespace}.{quoted(table.location.name + suffix)}"

    def show_loads(self, table: Table) -> None:
        """Register an append-only table. Each append is a partition, with ``load_no`` starting at 1."""
        name, record = self.name(table), table.record()
        columns_ddl = (
            f"{StructType.fromJson(record['schema']).toNullable().toDDL()}, load_no INT"
        )
        self._create(
            table, name, columns_ddl, ["load_no"], self._folder / table.location.name
        )
        existing_partitions = {
            partition
            for (partition,) in self.spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        missing_partitions = [
            f"PARTITION (load_no = {load_no}) LOCATION {_to_sql_literal((table.location / folder).uri)}"
            for load_no, folder in enumerate(record["rows"], 1)
            if f"load_no={load_no}" not in existing_partitions
        ]
        if missing_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(missing_partitions)}"
            )

    def show_current(self, table: Table) -> None:
        """Register version N of a fully overwritten table as ``<name>_vN``, and atomically point a view at it."""
        version = table.version
        view_name = self.name(table)
        versioned_name = self.name(table, f"_v{version}")
        record = table.record(version)
        (folder,) = record["rows"]
        schema = StructType.fromJson(record["schema"]).toNullable()
        self._create(
            table,
            versioned_name,
            schema.toDDL(),
            table.partition_by,
            table.location / folder,
        )
        if table.partition_by:
            self.spark.sql(f"ALTER TABLE {versioned_name} RECOVER PARTITIONS")
        self._is_ours(table, view_name)
        query = f"SELECT {', '.join(map(quoted, schema.names))} FROM {versioned_name}"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} {_owner_properties_clause(table)} AS {query}"
        )

    def _create(
        self,
        table: Table,
        name: str,
        columns_ddl: str,
        partition_by: list[str],
        location: Location,
    ) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {_to_sql_literal(self._folder.uri)}"
        )
        if not self._is_ours(table, name):
            location.make_folder()
            partition_clause = (
                f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
            )
            storage_clause = f"USING parquet {partition_clause} LOCATION {_to_sql_literal(location.uri)}"
            self.spark.sql(
                f"CREATE TABLE {name} ({columns_ddl}) {storage_clause} {_owner_properties_clause(table)}"
            )

    def _is_ours(self, table: Table, name: str) -> bool:
        """Return whether ``name`` is registered for this table. Raise if it refers to any other object."""
        if not self.spark.catalog.tableExists(name):
            return False
        if dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(
            _OWNER_PROPERTY
        ) != _owner_hash(table):
            raise StaleOutputError(
                f"{name} is not the table in {table.location}; give the job another namespace"
            )
        return True


def _owner_hash(table: Table) -> str:
    """Hash the table URI, because Spark redacts property values that look like secrets, as some paths do."""
    return sha256(table.location.uri.encode()).hexdigest()


def _owner_properties_clause(table: Table) -> str:
    return f"TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{_owner_hash(table)}')"


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
