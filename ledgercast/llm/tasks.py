"""Helpers for applying vectorized functions to DataFrame text columns in size-bounded Arrow batches."""

from __future__ import annotations

import ctypes
import gc
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.keys import quoted
from ledgercast.runtime.workers import distribute_package

# Intermediate arrays are dozens of times larger than the input text, so the batch size bounds task memory.
BATCH_BYTES = 1 << 20


def sanitize_text(column: str, keep_null: bool = False) -> Column:
    """Cast a column to string and replace invalid UTF-8 with U+FFFD. Nulls become empty unless ``keep_null`` is set."""
    text = make_valid_utf8(col(quoted(column)).cast("string"))
    return text if keep_null else coalesce(text, lit(""))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def map_texts(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    input_cols: Sequence[Column],
    result_ddl: str,
    keep: Sequence[str],
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each batch and return the ``keep`` columns followed by the ``result_ddl`` columns.

    ``batch_fn`` receives one Arrow array per input column and returns one sequence per result column. Batches are
    sized by the first input column. A result column replaces any ``keep`` column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    keep_cols = [
        col(quoted(name)) for name in keep if name.lower() not in result_schema.names
    ]
    schema = StructType([*df.select(*keep_cols).schema, *result_schema])
    result_types = to_arrow_schema(result_schema).types
    output_names = schema.names
    first_input_idx = len(keep_cols)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, first_input_idx, batch_bytes):
            values = map(
                _to_arrow, batch_fn(*batch.columns[first_input_idx:]), result_types
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:first_input_idx], *values], output_names
            )

    aliased_inputs = (
        column.alias(f"_input_{i}") for i, column in enumerate(input_cols)
    )
    return map_batches(
        df.select(*keep_cols, *aliased_inputs), process_partition, schema
    )


def map_batches(
    df: DataFrame, partition_fn: Callable, schema: StructType | str
) -> DataFrame:
    """Distribute this package to the executors and apply ``partition_fn`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)

    def run_task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory()
        yield from partition_fn(batches)

    return df.mapInArrow(run_task, schema)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: int | str, max_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_size`` bytes or list elements of ``column``. Rows are never split."""
    for batch in batches:
        values = batch.column(column)
        sizes = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in split_ranges_by_size(
            sizes.fill_null(0).to_numpy(), max_size
        ):
            yield batch.slice(start, stop - start)


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose sizes sum to at most ``max_size``. An oversized item gets its own range."""
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(
                np.searchsorted(
                    end_offsets, end_offsets[start] - sizes[start] + max_size, "right"
                )
            ),
        )
        yield start, stop
        start = stop


def _release_memory() -> None:
    """Free memory left by earlier jobs in this reused Python worker, such as the caches of an unused tokenizer.

    Vectorized code allocates too few Python objects to trigger the cyclic garbage collector on its own.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    # malloc_trim is specific to glibc, which is also the only C library that retains this much freed memory.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def _to_arrow(values: Sequence, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
