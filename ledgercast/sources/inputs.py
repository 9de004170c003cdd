"""Read source tables from a folder, the catalog or a SQL warehouse."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from ledgercast.operators.relational import drop_duplicate_columns
from ledgercast.settings import DEFAULT_SETTINGS
from ledgercast.sources.schemas import validate_schema
from ledgercast.sources.warehouse import Warehouse

Source = str | Warehouse
"""A folder that holds ``<table>.parquet``, ``catalog:<database>``, a JDBC URL, or a ``Warehouse``."""

CATALOG_PREFIX = "catalog:"


def get_source_identifier(source: Source) -> str:
    """Return the source's identifier for stored metadata. JDBC URLs are hashed because they may contain a password."""
    identifier = (
        source.url if isinstance(source, Warehouse) else str(source).rstrip("/")
    )
    return (
        f"jdbc:{sha256(identifier.encode()).hexdigest()[:16]}"
        if identifier.startswith("jdbc:")
        else identifier
    )


def read_source(
    spark: SparkSession,
    source: Source,
    table: str,
    horizons: int = DEFAULT_SETTINGS.horizons,
) -> DataFrame:
    """Read a source table and validate that it has the required columns and types."""
    if isinstance(source, str) and source.startswith("jdbc:"):
        source = Warehouse(source)
    if isinstance(source, Warehouse):
        df = source.read(spark, table)
    elif str(source).startswith(CATALOG_PREFIX):
        df = spark.table(f"{source.removeprefix(CATALOG_PREFIX)}.{table}")
    else:
        df = spark.read.parquet(f"{source}/{table}.parquet")
    df = drop_duplicate_columns(df)
    validate_schema(df, table, horizons)
    return df
