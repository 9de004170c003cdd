"""Tests that orders are lazily exploded by horizon for training, in generated code small enough to JIT-compile."""

from __future__ import annotations

import re

from ledgercast.models import boosting
from ledgercast.models.scoring import group_index
from ledgercast.models.training import regressor_problem
from ledgercast.plans import training
from ledgercast.plans.portfolio import Portfolio
from ledgercast.runtime.scratch import materialize
from tests.support import frame, options, get_physical_plan

JIT_METHOD_SIZE_LIMIT = 8_000


def test_regressor_rows_are_not_materialized_and_codegen_fits_jit_limit(spark, messy):
    portfolio = Portfolio(spark, messy)
    train_df = training.prepare_regressor_training_rows(portfolio, materialize)[
        0
    ].where("NOT is_test")
    with options(spark, {"spark.sql.adaptive.enabled": "false"}):
        problem = regressor_problem(
            train_df, portfolio.selected_features, portfolio.settings
        )
        examples_df = boosting._select_examples(problem, 0, 1)
        codegen_output = spark._jvm.PythonSQLUtils.explainString(
            examples_df._jdf.queryExecution(), "codegen"
        )
    assert "Generate" in get_physical_plan(examples_df)
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output)))
        < JIT_METHOD_SIZE_LIMIT
    )


def test_group_index_is_null_for_unlisted_groups(spark):
    expected_rows = [
        (2, "NEG", 0),
        (1, "POS", 1),
        (2, "POS", 2),
        (1, "NEG", None),
        (3, "POS", None),
        (1, None, None),
    ]
    index_col = group_index(["horizon", "sign"], [row[:2] for row in expected_rows[:3]])
    indexed_df = frame(
        spark, "horizon bigint, sign string, place int", expected_rows
    ).withColumn("place", index_col)
    assert set(map(tuple, indexed_df.collect())) == set(expected_rows)
