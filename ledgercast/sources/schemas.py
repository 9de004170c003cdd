"""Expected schemas of the source tables, and schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ledgercast.functions.horizons import (
    AMOUNT_SUFFIX,
    CLASS_SUFFIX,
    horizon_column_names,
)

_STRING_TYPE = StringType()
_TIMESTAMP_TYPE = TimestampNTZType()
_MONEY_TYPE = DecimalType(18, 2)


def _ledger(gain_column: str, loss_column: str) -> dict[str, DataType]:
    return {
        "account_id": _STRING_TYPE,
        "bill_date": DateType(),
        gain_column: _MONEY_TYPE,
        loss_column: _MONEY_TYPE,
        "bill_ref_no": LongType(),
        "line_no": IntegerType(),
        "loaded_at": _TIMESTAMP_TYPE,
    }


_TABLE_COLUMNS = {
    "scoring_orders": {
        "order_id": _STRING_TYPE,
        "account_id": _STRING_TYPE,
        "client_id": _STRING_TYPE,
        "recorded_at": _TIMESTAMP_TYPE,
        "loaded_at": _TIMESTAMP_TYPE,
    },
    "ecom_orders": {"order_id": _STRING_TYPE, "recorded_at": _TIMESTAMP_TYPE},
    "fixed_access": {
        "current_order_id": _STRING_TYPE,
        "order_id": _STRING_TYPE,
        "account_id": _STRING_TYPE,
        "loaded_at": _TIMESTAMP_TYPE,
    },
    "mobile_accounts": {
        "order_id": _STRING_TYPE,
        "account_id": _STRING_TYPE,
        "loaded_at": _TIMESTAMP_TYPE,
    },
    "mobile_ledger": _ledger("total_paid", "balance_due"),
    "fixed_ledger": _ledger("amount_billed", "amount_unsettled"),
    "forecast_uploads": {
        "upload_id": LongType(),
        "uploaded_at": _TIMESTAMP_TYPE,
        "order_id": _STRING_TYPE,
        "account_id": _STRING_TYPE,
    },
}

# Used by audits, refreshes and streams, but not required for labelling, training or forecasting.
_OPTIONAL_COLUMNS = {"client_id", "loaded_at", "bill_ref_no", "line_no"}

ORDER_TABLES = ("scoring_orders", "ecom_orders", "fixed_access", "mobile_accounts")
INPUT_TABLES = (*ORDER_TABLES, "mobile_ledger", "fixed_ledger")


class SchemaError(ValueError):
    """A source table is missing a required column, or has a column of the wrong type."""


def get_declared_schema(table: str, horizons: int) -> StructType:
    """Return the declared schema of a source table. Orders may also have any number of feature columns."""
    columns = dict(_TABLE_COLUMNS[table])
    if table == "forecast_uploads":
        score_columns = horizon_column_names(
            horizons, CLASS_SUFFIX
        ) + horizon_column_names(horizons, AMOUNT_SUFFIX)
        columns.update(dict.fromkeys(score_columns, DoubleType()))
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_arrival_column(table: str) -> str:
    """Return the name of a source table's arrival timestamp column."""
    return {"ecom_orders": "recorded_at", "forecast_uploads": "uploaded_at"}.get(
        table, "loaded_at"
    )


def validate_schema(df: DataFrame, table: str, horizons: int) -> None:
    """Raise a :class:`SchemaError` listing all missing required columns and type mismatches, if there are any."""
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in get_declared_schema(table, horizons):
        actual = actual_types.get(field.name)
        if actual is None and field.name not in _OPTIONAL_COLUMNS:
            errors.append(f"{field.name} is missing")
        elif actual is not None and not _is_compatible_type(actual, field.dataType):
            errors.append(
                f"{field.name} is {actual.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    if declared == _TIMESTAMP_TYPE:
        return isinstance(actual, (TimestampNTZType, TimestampType, DateType))
    if declared == _MONEY_TYPE:
        return isinstance(actual, DecimalType) and actual.scale <= 2
    if isinstance(declared, IntegralType):
        return isinstance(actual, IntegralType)
    return actual == declared
