"""Test that training data is scanned once and serialized compactly. All data is synthetic."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest

from ledgercast.models.binning import Block, read_blocks
from ledgercast.models.boosting import TrainingSpec, fit_boosted_trees
from tests.test_boosting import FEATURES, MODEL_SIZE, make_synthetic_orders


def test_fit_scans_input_once(spark):
    orders = make_synthetic_orders(spark, 600, 12)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = orders.mapInArrow(count_rows, orders.schema)
    (fitted,) = fit_boosted_trees(
        [
            TrainingSpec(
                instrumented_df,
                (),
                [()],
                FEATURES,
                "target",
                False,
                replace(MODEL_SIZE, trees=1),
            )
        ],
        seed=1,
    )
    assert rows_read.value == fitted.models[()].trees[0].nodes["row_count"][0] == 600


@pytest.mark.parametrize(
    "labels, scores, row_bytes", [([0, 1], [0.5, 0.5], 4), ([0, 1.5], [0.5, 2], 19)]
)
def test_class_labels_and_constant_scores_are_stored_compactly(
    labels, scores, row_bytes
):
    block = Block(
        7,
        True,
        np.arange(3_000).astype(np.uint8).reshape(3, -1),
        *np.tile([labels, scores], 500),
    )
    (decoded,) = read_blocks([block.as_batch()])
    assert all(np.array_equal(*pair) for pair in zip(decoded, block, strict=True))
    assert block.as_batch().nbytes // 1_000 == row_bytes
