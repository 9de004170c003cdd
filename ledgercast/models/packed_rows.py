"""Model inputs packed into one row per order and expanded by horizon only inside the task that uses them.

Spark serializes rows and array elements to Python one at a time, which costs more than the tree computation.
Each category's encodings for all horizons are therefore serialized to bytes once, and each order carries the
encodings of all its features in a single binary value.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    concat,
    get,
    lit,
    transform,
)

from ledgercast.functions.amounts import SIGNS, from_cents, log_magnitude, loss_label
from ledgercast.functions.horizons import horizon_array
from ledgercast.models.trees import as_matrix
from ledgercast.operators.encoding import (
    CATEGORY_KEY,
    LOSS_RATE,
    MEAN_RISK,
    Encoder,
    encoded_arrays,
)
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.operators.sampling import SampleCutoffs
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.workers import distribute_package

PACKED_COLUMNS = {LOSS_RATE: "_loss_rates", MEAN_RISK: "_mean_risks"}
_NO_GROUP = -1


@dataclass(frozen=True)
class PackedLayout:
    """Describes how to unpack orders into each model's input rows.

    Attributes:
        groups: The group key of each model. The first element is the horizon.
        scalers: The centers and scales of the label and each feature, for groups that are scaled.
        is_test: True selects holdout rows, False selects training rows, and None selects all rows.
    """

    horizons: int
    features: int
    groups: Sequence[tuple]
    scalers: Mapping[tuple, np.ndarray]
    is_test: bool | None = None

    def spread(self, batch: pa.RecordBatch) -> Iterator[GroupRows]:
        """Unpack a batch of orders and yield the rows of each non-empty group."""
        encodings = unpack_encodings(batch["encodings"], self.features, self.horizons)
        group_ids, labels, test_flags = (
            batch[name]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, self.horizons)
            .T
            for name in ("places", "labels", "is_test")
        )
        if self.is_test is not None:
            group_ids = np.where(test_flags == self.is_test, group_ids, _NO_GROUP)
        for group_id, group in enumerate(self.groups):
            horizon_index = group[0] - 1
            if len(indices := np.flatnonzero(group_ids[horizon_index] == group_id)):
                matrix = encodings[horizon_index].take(indices, axis=1)
                group_labels = labels[horizon_index, indices]
                if group in self.scalers:
                    centers, scales = self.scalers[group]
                    matrix = (matrix - centers[1:, None]) / scales[1:, None]
                    group_labels = (group_labels - centers[0]) / scales[0]
                yield GroupRows(
                    group_id,
                    indices,
                    matrix,
                    group_labels,
                    test_flags[horizon_index, indices],
                )


class GroupRows(NamedTuple):
    """One group's rows. ``place`` is the group index, and ``orders`` holds the row indices in the source batch."""

    place: int
    orders: np.ndarray
    matrix: np.ndarray
    labels: np.ndarray
    is_test: np.ndarray


class PackedRows(NamedTuple):
    """One row per ``order_id``, with ``encodings`` and per-horizon ``places`` (group indices), ``labels`` and ``is_test``.

    If ``one_holdout`` is set, all horizons share a train/test split, so orders can be filtered before encoding.
    """

    orders: DataFrame
    layout: PackedLayout
    one_holdout: bool = False

    def only(self, is_test: bool) -> PackedRows:
        """Return the holdout rows if ``is_test`` is true, otherwise the training rows."""
        orders = (
            self.orders.where(array_contains("is_test", is_test))
            if self.one_holdout
            else self.orders
        )
        return self._replace(
            orders=orders, layout=replace(self.layout, is_test=is_test)
        )


def pack_classifier_rows(
    orders: DataFrame, encoder: Encoder, features: Sequence[str]
) -> PackedRows:
    """Pack per-horizon loss labels and loss-rate encodings for orders with a non-null ``is_test``."""
    layout = PackedLayout(
        encoder.horizons,
        len(features),
        list(product(range(1, encoder.horizons + 1))),
        {},
    )
    packed_df = pack_encodings(
        orders.where("is_test IS NOT NULL"), encoder, {LOSS_RATE: features}
    ).select(
        "order_id",
        col(PACKED_COLUMNS[LOSS_RATE]).alias("encodings"),
        lit(list(range(encoder.horizons))).alias("places"),
        array(
            *(
                loss_label(risk).cast("double")
                for risk in _risk_columns(encoder.horizons)
            )
        ).alias("labels"),
        array_repeat("is_test", encoder.horizons).alias("is_test"),
    )
    return PackedRows(packed_df, layout, one_holdout=True)


def pack_regressor_rows(
    orders: DataFrame,
    scalers: DataFrame,
    holdout_cutoffs: SampleCutoffs,
    encoder: Encoder,
    features: Sequence[str],
) -> PackedRows:
    """Pack log-magnitude labels and mean-risk encodings for non-null risks, grouped and scaled by horizon and sign."""
    groups = list(product(range(1, encoder.horizons + 1), SIGNS))
    risks = _risk_columns(encoder.horizons)
    group_ids = [
        coalesce((risk < 0).cast("int") + index * len(SIGNS), lit(_NO_GROUP))
        for index, risk in enumerate(risks)
    ]
    packed_df = pack_encodings(orders, encoder, {MEAN_RISK: features}).select(
        "order_id",
        col(PACKED_COLUMNS[MEAN_RISK]).alias("encodings"),
        array(*group_ids).alias("places"),
        # The lambda excludes this projection from whole-stage code generation, which would produce a single method
        # too large for the JVM to compile.
        transform("risks", lambda cents: log_magnitude(from_cents(cents))).alias(
            "labels"
        ),
        holdout_cutoffs.flags(groups, group_ids).alias("is_test"),
    )
    return PackedRows(
        packed_df,
        PackedLayout(
            encoder.horizons,
            len(features),
            groups,
            read_scalers(scalers, groups, features),
        ),
    )


def read_scalers(
    scalers: DataFrame, groups: Sequence[tuple], features: Sequence[str]
) -> dict[tuple, np.ndarray]:
    """Collect a row of centers and a row of scales per horizon and sign, with the target first and then each feature."""
    scaler_params = {
        row[:3]: row[3:]
        for row in scalers.select(
            *REGRESSOR_GROUP, "col_name", "center", "scale"
        ).collect()
    }
    return {
        group: np.array([scaler_params[*group, name] for name in [TARGET, *features]]).T
        for group in groups
    }


def pack_encodings(
    orders: DataFrame,
    encoder: Encoder,
    features_by_encoding: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Encode the orders, packing the features of each encoding type into its binary column in ``PACKED_COLUMNS``."""
    horizons = encoder.horizons
    all_features = list(dict.fromkeys(chain(*features_by_encoding.values())))

    def as_bytes(arrays: pa.Array) -> pa.Array:
        buffer = pa.py_buffer(as_matrix(arrays, horizons).T.tobytes())
        return pa.Array.from_buffers(
            pa.binary(8 * horizons), len(arrays), [None, buffer]
        ).cast(pa.binary())

    distribute_package(orders.sparkSession)
    binary_cols = (
        arrow_udf(as_bytes, "binary")(encoding).alias(encoding)
        for encoding in features_by_encoding
        if features_by_encoding[encoding]
    )
    lookup_df = encoder.table.where(col("feature").isin(all_features)).select(
        *CATEGORY_KEY, *binary_cols
    )
    encoded_df = replace(
        encoder, table=materialize(lookup_df, partition_by=["feature"])
    ).encode(orders, all_features)
    for encoding, features in features_by_encoding.items():
        feature_bytes = (
            coalesce(column, lit(bytes(8 * horizons)))
            for column in encoded_arrays(features, encoding)
        )
        encoded_df = encoded_df.withColumn(
            PACKED_COLUMNS[encoding], concat(lit(b""), *feature_bytes)
        )
    return encoded_df


def unpack_encodings(packed: pa.Array, num_features: int, horizons: int) -> np.ndarray:
    """Unpack one of the ``PACKED_COLUMNS`` into a matrix per horizon. Null and unseen categories decode to 0."""
    if not num_features or not len(packed):
        return np.zeros((horizons, num_features, len(packed)))
    width = num_features * horizons
    fixed_width = packed.cast(pa.binary(8 * width))
    values = np.frombuffer(
        fixed_width.buffers()[1],
        np.float64,
        len(fixed_width) * width,
        8 * width * fixed_width.offset,
    )
    return values.reshape(len(fixed_width), num_features, horizons).T.copy()


def _risk_columns(horizons: int) -> list[Column]:
    return [from_cents(get("risks", index)) for index in range(horizons)]
