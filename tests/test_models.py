"""Train one set of models in a full run, then check every job that uses stored models against it."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql.functions import pandas_udf

from ledgercast import DateWindow, Settings
from ledgercast.models.store import StoredModels
from ledgercast.models.trees import LEAF, BoostedTrees
from ledgercast.operators.categories import MissingFeatureError
from ledgercast.plans import full_run, streams, training
from ledgercast.plans.labelling import LabelledPortfolio
from tests.made_up import FEATURES, write_tables
from tests.support import (
    DuckDBReference,
    get_data_dir,
    fail_at_batch,
    options,
    get_physical_plan,
    rows,
)

KEY_COLUMNS = ["order_id", "horizon"]
TWO_HORIZON_SETTINGS = Settings(horizons=2)
JIT_METHOD_SIZE_LIMIT = 8000


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def holdout_size(row_count: int) -> int:
    return -(-33 * row_count // 100)


def balanced_recalls(predictions: pd.DataFrame) -> pd.Series:
    is_correct = predictions.predicted_class == predictions.is_loss
    return (
        is_correct.groupby([predictions.horizon, predictions.is_loss])
        .mean()
        .groupby("horizon")
        .mean()
    )


def score_by_tree_traversal(model: BoostedTrees, feature_values: pd.Series) -> float:
    """Score a single order by traversing each tree from root to leaf."""
    score = model.base_score
    for tree in model.trees:
        nodes = {node["node"]: node for node in tree.nodes}
        node_id = 1
        while (node := nodes[node_id])["feature"] != LEAF:
            node_id = 2 * node_id + int(
                feature_values.iloc[node["feature"]] >= node["threshold"]
            )
        score += node["leaf_value"]
    return score


@pytest.fixture(scope="module")
def source() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def expected(source) -> DuckDBReference:
    return DuckDBReference(source)


@pytest.fixture(scope="module")
def settings(tmp_path_factory) -> Settings:
    return Settings(output_dir=str(tmp_path_factory.mktemp("outputs")))


@pytest.fixture(scope="module")
def run(spark, source, settings) -> dict:
    return {
        row.output: row
        for row in full_run.full_scoring_run(spark, source, settings).collect()
    }


@pytest.fixture(scope="module")
def portfolio(spark, source, settings, run) -> LabelledPortfolio:
    return LabelledPortfolio(spark, source, settings)


@pytest.fixture(scope="module")
def forecasts(portfolio) -> pd.DataFrame:
    """Return the result tables unpivoted to one row per order and horizon."""
    wide_pdf = to_pandas(portfolio.outputs.results.read())
    return pd.concat(
        wide_pdf[["order_id"]].assign(
            horizon=horizon,
            predicted_class=wide_pdf[f"mtt_rk_{horizon:02d}_c"],
            predicted_amount=wide_pdf[f"mtt_rk_{horizon:02d}_r"],
        )
        for horizon in range(1, 12)
    )


def test_new_forecast_window_reuses_models_but_other_settings_invalidate_them(
    spark, messy, folder
):
    autumn = DateWindow(date(2021, 9, 1), date(2021, 12, 31))
    spring = DateWindow(date(2021, 12, 1), date(2022, 5, 31))
    autumn_settings = Settings(folder.path, horizons=1, forecast_window=autumn)
    spring_settings = replace(autumn_settings, forecast_window=spring)
    stages = full_run.run_stages(spark, messy, autumn_settings)
    assert (
        full_run.run_stages(spark, messy, spring_settings)
        == stages[stages.index("scoring") :]
    )
    portfolios = [
        LabelledPortfolio(spark, messy, settings)
        for settings in (autumn_settings, spring_settings)
    ]
    expected_ids = rows(portfolios[0].forecast_orders, "order_id") | rows(
        portfolios[1].forecast_orders, "order_id"
    )
    assert rows(portfolios[0].outputs.results.read(), "order_id") == expected_ids
    mobile_only = replace(spring_settings, ledgers=("mobile",))
    assert full_run.run_stages(spark, messy, mobile_only, stop_after="order_risk") == [
        "order_risk"
    ]
    assert full_run.run_stages(spark, messy, mobile_only, stop_after="encodings") == [
        "encodings"
    ]


def test_scores_all_horizons_in_one_pass_without_exploding_rows(portfolio, capsys):
    model = training.load_or_train_model(portfolio)
    plan = get_physical_plan(
        model.forecast_packed(portfolio.orders, portfolio.encoder, ["order_id"])
    )
    assert not re.search("Exchange hashpartitioning|Generate|Aggregate", plan)
    assert plan.count("scoring_orders") == plan.count("ArrowEvalPython") == 1
    with options(portfolio.spark, {"spark.sql.adaptive.enabled": "false"}):
        model.forecast_packed(
            portfolio.orders, portfolio.encoder, ["order_id"]
        ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_SIZE_LIMIT
    )
    with pytest.raises(MissingFeatureError, match="offer"):
        model.forecast(portfolio.orders.drop("offer"), portfolio.encoder)


def test_streaming_scoring_is_exactly_once_and_matches_batch(
    spark, source, settings, forecasts, expected, monkeypatch
):
    for batch_id, after_commit in ((1, True), (2, False)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            fail_at_batch(patch, batch_id, after_commit)
            streams.stream_order_scoring(spark, source, settings)
    streamed = to_pandas(streams.stream_order_scoring(spark, source, settings))
    order_ids = (
        expected.frame("order_categories")
        .query("recorded_at >= '2021-09-01'")
        .order_id.dropna()
    )
    assert sorted(streamed[KEY_COLUMNS].itertuples(index=False, name=None)) == sorted(
        product(set(order_ids), range(1, 12))
    )
    unique_order_forecasts = forecasts[
        forecasts.order_id.map(order_ids.value_counts()) == len(FEATURES)
    ]
    assert len(
        unique_order_forecasts.merge(streamed.astype({"predicted_class": float}))
    ) == len(unique_order_forecasts)


class PandasModel(Transformer):
    """Stub for a third-party model that is applied through a pandas UDF."""

    def _transform(self, dataset):
        return dataset.withColumn(
            "prediction", pandas_udf(lambda offer: offer.clip(-5, 5), "double")("offer")
        )


def test_stored_model_set_can_mix_trees_and_transformers(portfolio, forecasts, folder):
    model = training.load_or_train_model(portfolio)
    model_store = StoredModels(folder / "mixed")
    always_loss = SQLTransformer(statement="SELECT *, 1 AS prediction FROM __THIS__")
    model_store.save(
        replace(
            model.classifiers, models={**model.classifiers.models, (1,): always_loss}
        )
    )
    mixed_model = replace(model, classifiers=StoredModels(folder / "mixed").load())
    actual = to_pandas(
        mixed_model.forecast_packed(
            portfolio.forecast_orders, portfolio.encoder, ["order_id"]
        )
    )
    joined = actual.merge(forecasts.query("horizon == 11"), "outer")
    assert (
        set(joined.classes.str[0]) == {1}
        and (joined.amounts.str[10] == joined.predicted_amount).all()
    )
