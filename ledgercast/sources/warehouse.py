"""JDBC access to a SQL warehouse: parallel reads, parallel writes and transactions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """JDBC connection settings and operations for a SQL warehouse.

    Attributes:
        url: The JDBC URL. It must be reachable from every executor, with the driver jar on the classpath.
        options: Spark JDBC options and connection properties, such as ``user`` and ``password``.
        connections: Number of concurrent connections per read or write.
        views: ``SELECT`` statements for source tables that the warehouse stores under different names.
        splits: Partition predicates per source table, one for each task. Every row must match
            exactly one. Required when no time column distributes the rows evenly.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    views: Mapping[str, str] = field(default_factory=dict)
    splits: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table in parallel, partitioned by its ``splits`` or else by equal ranges of a time column.

        Spark pushes subsequent filters and projections down to the warehouse.
        """
        predicates = list(self.splits.get(table) or self._time_spans(spark, table))
        df = spark.read.jdbc(
            self.url,
            self._relation(table),
            predicates=predicates,
            properties=self._spark_options(),
        )
        return df.toDF(*(name.lower() for name in df.columns))

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Run a query in the warehouse. A single task reads the result, so it should be small."""
        return (
            spark.read.format("jdbc")
            .options(url=self.url, query=sql, **self._spark_options())
            .load()
        )

    def count(self, spark: SparkSession, table: str) -> int:
        """Return a table's row count, computed in the warehouse."""
        return int(
            self.query(
                spark, f"SELECT COUNT(*) AS n FROM {self._relation(table)}"
            ).first()[0]
        )

    def append(self, rows: DataFrame, table: str) -> None:
        """Append rows to a table in parallel batches. Not idempotent: a retried task inserts duplicates."""
        writer = rows.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, table, mode="append", properties=self._spark_options())

    def create(
        self, spark: SparkSession, table: str, columns: str, index: str | None = None
    ) -> None:
        """Create a table if it does not exist, with an optional single-column index."""
        with self._transaction(spark) as jdbc_statement:
            if not _table_exists(jdbc_statement, table):
                jdbc_statement.executeUpdate(f"CREATE TABLE {table} ({columns})")
                if index:
                    jdbc_statement.executeUpdate(
                        f"CREATE INDEX {table}_index ON {table} ({index})"
                    )

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute SQL statements in the warehouse in a single transaction."""
        with self._transaction(spark) as jdbc_statement:
            for statement in statements:
                jdbc_statement.execute(statement)

    def _relation(self, table: str) -> str:
        return f"({self.views[table]}) {table}" if table in self.views else table

    def _time_spans(self, spark: SparkSession, table: str) -> list[str]:
        relation = self._relation(table)
        columns = spark.read.jdbc(
            self.url, relation, properties=self._spark_options()
        ).dtypes
        time_columns = [
            name for name, dtype in columns if dtype.startswith(("date", "timestamp"))
        ]
        if not time_columns:
            raise ValueError(
                f"{table} has no time column to split its rows on, so it needs an entry in splits"
            )
        column = (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(time_columns[-1])
        )
        lower, upper = self.query(
            spark, f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {relation}"
        ).first()
        steps = range(1, self.connections) if lower != upper else ()
        return _build_partition_predicates(
            column,
            sorted(
                {lower + (upper - lower) * step / self.connections for step in steps}
            ),
        )

    def _spark_options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "fetchsize": "10000",
            "batchsize": "10000",
            **self.options,
        }

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _build_partition_predicates(column: str, bounds: Sequence[date]) -> list[str]:
    """Build predicates that partition a time column at ``bounds``, so that every row matches exactly one."""
    literals = [
        f"{{{'ts' if isinstance(bound, datetime) else 'd'} '{bound}'}}"
        for bound in bounds
    ]
    if not literals:
        return ["1 = 1"]
    range_predicates = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(literals)
    ]
    return [
        f"{column} < {literals[0]} OR {column} IS NULL",
        *range_predicates,
        f"{column} >= {literals[-1]}",
    ]


def _table_exists(statement, table: str) -> bool:
    connection = statement.getConnection()
    metadata = connection.getMetaData()
    return any(
        metadata.getTables(None, connection.getSchema(), name, None).next()
        for name in (table, table.upper())
    )
