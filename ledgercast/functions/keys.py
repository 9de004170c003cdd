"""Key normalization, key validation and column name quoting."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    length,
    lit,
    octet_length,
    rtrim,
    translate,
    upper,
    when,
)

# Maximum lengths of the key columns in the result tables, in characters.
ORDER_ID_WIDTH = 255
ACCOUNT_ID_WIDTH = 50

RESULT_KEY = ("order_key", "account_key")
SORT_HASH = "_sort_hash"

# Normalized ids never end in a space, so a space is a safe sentinel for null accounts in a plain equi-join.
_NULL_ACCOUNT_KEY = " "


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def fold_key(column: Column | str) -> Column:
    """Normalize an id by trimming trailing spaces and uppercasing ASCII letters."""
    trimmed = rtrim(column)
    is_ascii = octet_length(column) == length(column)
    # translate() does a map lookup per character, so use it only for ids with non-ASCII characters to preserve.
    return when(is_ascii, upper(trimmed)).otherwise(
        translate(trimmed, ascii_lowercase, ascii_uppercase)
    )


def hash_prefixed_key(column: str) -> tuple[Column, Column]:
    """Return ``(hash, id)`` for use as a window partition key or a sort-based aggregation key.

    Spark sorts on an eight-byte key prefix and compares full rows only on ties. Ids often share a
    prefix, while hashes rarely do. The resulting groups are the same as with the id alone.
    """
    return expr(f"xxhash64({column}) AS {SORT_HASH}"), col(column)


def result_key_columns() -> dict[str, Column]:
    """Return a forecast's unique key columns: both ids normalized, with null accounts treated as equal."""
    return {
        "order_key": fold_key("order_id"),
        "account_key": coalesce(fold_key("account_id"), lit(_NULL_ACCOUNT_KEY)),
    }


def key_validation_error() -> Column:
    """Return an error code if a row's ids violate the result table constraints, or null if they are valid."""
    return (
        when(isnull("order_id"), "no_order_id")
        .when(length("order_id") > ORDER_ID_WIDTH, "order_id_too_long")
        .when(length("account_id") > ACCOUNT_ID_WIDTH, "account_id_too_long")
    )
