"""Check that the trees receive one packed row per order, with the same values as one row per order and horizon."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgercast import ModelSize, Settings
from ledgercast.models import boosting
from ledgercast.models.packed_rows import (
    PackedRows,
    pack_classifier_rows,
    pack_regressor_rows,
    unpack_encodings,
)
from ledgercast.models.store import ROLES
from ledgercast.plans import training
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from tests.support import get_physical_plan, rows


@pytest.fixture(scope="module")
def portfolio(spark, messy) -> Portfolio:
    return Portfolio(
        spark,
        messy,
        Settings(horizons=3, classifier=ModelSize(1, 1), regressor=ModelSize(1, 1)),
    )


def spread(packed: PackedRows) -> Counter:
    row_counts = Counter()
    for batch in packed.orders.toArrow().to_batches(max_chunksize=37):
        for group_index, row_indices, matrix, labels, is_test in packed.layout.spread(
            batch
        ):
            for order_id, *values in zip(
                batch["order_id"].take(row_indices).to_pylist(),
                labels,
                is_test,
                *matrix,
            ):
                row_counts[order_id, *packed.layout.groups[group_index], *values] += 1
    return row_counts


def test_training_and_prediction_read_one_row_per_order(portfolio, monkeypatch):
    plans, original_stored_blocks = [], boosting.StoredBlocks

    def stored_blocks_spy(blocks, **kwargs):
        plans.append(get_physical_plan(blocks))
        return original_stored_blocks(blocks, **kwargs)

    monkeypatch.setattr(boosting, "StoredBlocks", stored_blocks_spy)
    trained = training.train(portfolio, ROLES, reports=False)
    assert plans
    plans += [get_physical_plan(result.predictions) for result in trained.values()]
    assert not any("Generate" in plan for plan in plans)


def test_packed_rows_match_per_horizon_rows(portfolio):
    inputs = portfolio.encoder, portfolio.selected_features
    classifier_split = training.split_classifier_orders(portfolio)
    regressor_split = training.split_regressor_orders(portfolio, materialize)
    for packed, per_horizon_df in [
        (
            pack_classifier_rows(classifier_split, *inputs),
            training.build_classifier_matrix(*inputs, classifier_split),
        ),
        (
            pack_regressor_rows(*regressor_split, *inputs),
            training.build_regressor_matrix(*inputs, regressor_split),
        ),
    ]:
        all_rows = rows(per_horizon_df)
        holdout_rows = rows(per_horizon_df.where("is_test"))
        assert 0 < holdout_rows.total() < all_rows.total()
        assert spread(packed) == all_rows
        assert spread(packed.only(is_test=True)) == holdout_rows
        assert spread(packed.only(is_test=False)) == all_rows - holdout_rows


@pytest.mark.parametrize("features", [0, 2])
def test_sliced_arrow_array_unpacks_to_one_matrix_per_horizon(features):
    values = np.arange(5.0 * features * 3).reshape(5, features, 3)
    packed_encodings = pa.array([order.tobytes() for order in values], pa.binary())
    assert np.array_equal(
        unpack_encodings(packed_encodings.slice(1, 3), features, 3), values[1:4].T
    )
