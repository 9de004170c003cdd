"""Two-stage scoring: predict whether an order makes a loss, then the size of its gain or loss.

A *model* is either :class:`BoostedTrees` or any ``Transformer`` that adds a numeric ``prediction`` column. A
transformer receives its inputs both as one column per feature and as the ``features`` vector.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, get, lit, zip_with

from ledgercast.functions.amounts import (
    SIGNS,
    regressor_branch,
    finite_or_null,
    round_amount,
    signed_amount,
)
from ledgercast.functions.horizons import horizon_element, explode_horizons
from ledgercast.functions.keys import quoted
from ledgercast.models.packed_rows import (
    PACKED_COLUMNS,
    PackedRows,
    pack_encodings,
    read_scalers,
    unpack_encodings,
)
from ledgercast.models.trees import BoostedTrees, as_lists, as_matrix
from ledgercast.operators.encoding import LOSS_RATE, MEAN_RISK, Encoder, encoded_columns
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.operators.relational import union_all
from ledgercast.operators.scaling import attach_scalers, scale_column, unscale_column
from ledgercast.runtime.scratch import materialize
from ledgercast.runtime.workers import distribute_package

Model = BoostedTrees | Transformer

# Maximum number of tree nodes (64 bytes each) per broadcast. Models beyond this limit are applied in further batches.
MAX_BROADCAST_NODES = 2_000_000


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array in the given order, replacing null and non-finite values with 0."""
    values = (
        finite_or_null(expr(f"CAST({quoted(name)} AS DOUBLE)")) for name in features
    )
    return F.array(*(coalesce(value, lit(0.0)) for value in values)).cast(
        "array<double>"
    )


def raw_feature_array(features: Sequence[str]) -> Column:
    """Like :func:`feature_array`, but leave invalid values for :func:`as_matrix` to replace a batch at a time."""
    return F.array(
        *(expr(f"CAST({quoted(name)} AS DOUBLE)") for name in features)
    ).cast("array<double>")


def group_index(by: Sequence[str], groups: Sequence[tuple]) -> Column:
    """Return the index in ``groups`` of each row's ``by`` values, or null if there is no match.

    Each column is referenced only once. A branch per group would duplicate the column's expression and make the
    generated method too large for the JVM to compile.
    """
    distinct_values = [list(dict.fromkeys(values)) for values in zip(*groups)]
    offset_sql = "0"
    for name, values in zip(by, distinct_values, strict=True):
        offset_sql = f"({offset_sql}) * {len(values) + 1} + array_position(array({', '.join(map(repr, values))}), {name})"
    index_by_group = {
        tuple(group): str(index) for index, group in reversed(list(enumerate(groups)))
    }
    lookup_table = (
        index_by_group.get(group, "NULL")
        for group in product(*([None, *values] for values in distinct_values))
    )
    return expr(f"get(array({', '.join(lookup_table)}), CAST({offset_sql} AS INT))")


@dataclass(frozen=True)
class ModelGroup:
    """Models keyed by the values of the ``by`` columns, all using the same ``features`` in the same order."""

    by: tuple[str, ...]
    features: tuple[str, ...]
    models: Mapping[tuple, Model]

    @property
    def is_boosted(self) -> bool:
        return all(isinstance(model, BoostedTrees) for model in self.models.values())

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the prediction of the model for each row's group."""

        def apply_models(model_batch: ModelGroup, batch_df: DataFrame) -> DataFrame:
            if model_batch.is_boosted:
                return batch_df.withColumn(
                    output_col,
                    model_batch._through_trees(batch_df, BoostedTrees.predict, 1)[0],
                )
            return model_batch._through_transformers(batch_df, output_col)

        return self._in_turns(df, apply_models)

    def predict_packed(
        self, packed_rows: PackedRows, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``keep``, ``by``, ``label``, ``is_test`` and ``prediction`` for each order and boosted model."""
        orders = packed_rows.orders.select(
            *keep, "encodings", "places", "labels", "is_test"
        )
        layout = packed_rows.layout
        added_dtypes = {
            "_model": "int",
            "label": "double",
            "is_test": "boolean",
            "prediction": "double",
        }
        output_dtypes = dict(orders.select(*keep).dtypes) | added_dtypes

        def apply_models(key_batch: Sequence[tuple]) -> DataFrame:
            models_bc = _broadcast_models(
                orders,
                {layout.groups.index(group): self.models[group] for group in key_batch},
            )

            def predict_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    for (
                        model_index,
                        row_indices,
                        matrix,
                        labels,
                        is_test,
                    ) in layout.spread(batch):
                        if model := models_bc.value.get(model_index):
                            key_arrays = [
                                *(batch[name].take(row_indices) for name in keep),
                                np.full(len(row_indices), model_index, np.int32),
                            ]
                            yield pa.record_batch(
                                [*key_arrays, labels, is_test, model.predict(matrix)],
                                list(output_dtypes),
                            )

            return orders.mapInArrow(
                predict_partition, ", ".join(map(" ".join, output_dtypes.items()))
            )

        predictions = union_all(
            map(
                apply_models,
                _batch_keys_for_broadcast(
                    {group: model.node_count for group, model in self.models.items()}
                ),
            )
        )
        key_cols = (
            lit(list(values))[col("_model")].alias(name)
            for name, values in zip(self.by, zip(*layout.groups))
        )
        return predictions.select(*keep, *key_cols, "label", "is_test", "prediction")

    def explain(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the :meth:`BoostedTrees.explain` array from the model for each row's group."""

        def apply_models(model_batch: ModelGroup, batch_df: DataFrame) -> DataFrame:
            return batch_df.withColumn(
                output_col,
                model_batch._through_trees(
                    batch_df, BoostedTrees.explain, len(self.features) + 2
                ),
            )

        return self._in_turns(df, apply_models)

    def summarize(
        self,
        df: DataFrame,
        columns: Sequence[Column],
        summary_fn: Callable[..., pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Compute partial aggregates per model and Arrow batch, returning the ``by`` columns followed by ``schema``.

        ``summary_fn`` receives the boosted trees, the batch's feature matrix, and one array for each of ``columns``.
        """

        def apply_models(model_batch: ModelGroup, batch_df: DataFrame) -> DataFrame:
            models_bc = _broadcast_models(batch_df, list(model_batch.models.values()))
            num_features = len(self.features)
            groups = list(model_batch.models)

            def summarize_partition(
                batches: Iterable[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    model_indices = batch[0].to_numpy()
                    matrix = as_matrix(batch[1], num_features)
                    arrays = [
                        column.to_numpy(zero_copy_only=False)
                        for column in batch.columns[2:]
                    ]
                    for model_index in np.unique(model_indices):
                        row_indices = np.flatnonzero(model_indices == model_index)
                        summary = summary_fn(
                            models_bc.value[model_index],
                            matrix[:, row_indices],
                            *(array[row_indices] for array in arrays),
                        )
                        yield summary.add_column(
                            0, "_model", pa.array(np.full(len(summary), model_index))
                        )

            input_cols = [
                column.alias(f"_{index}")
                for index, column in enumerate([feature_array(self.features), *columns])
            ]
            indexed_df = batch_df.select(
                group_index(self.by, groups).alias("_model"), *input_cols
            )
            summaries = indexed_df.where("_model IS NOT NULL").mapInArrow(
                summarize_partition, f"_model int, {schema}"
            )
            key_cols = (
                lit(list(values))[col("_model")].alias(name)
                for name, values in zip(self.by, zip(*groups))
            )
            return summaries.select(*key_cols, "*").drop("_model")

        return self._in_turns(df, apply_models)

    def _in_turns(
        self, df: DataFrame, apply_fn: Callable[[ModelGroup, DataFrame], DataFrame]
    ) -> DataFrame:
        """Batch the models by type and broadcast size, apply each batch to its matching rows, and union the results."""
        node_counts_by_type: dict[bool, dict[tuple, int]] = {}
        for group, model in self.models.items():
            node_counts_by_type.setdefault(isinstance(model, BoostedTrees), {})[
                group
            ] = _count_nodes(model)
        key_batches = [
            key_batch
            for node_counts in node_counts_by_type.values()
            for key_batch in _batch_keys_for_broadcast(node_counts)
        ]
        if len(key_batches) == 1:
            return apply_fn(self, df)
        df = materialize(df, partition_by=self.by)
        return union_all(
            materialize(
                apply_fn(
                    replace(
                        self, models={group: self.models[group] for group in key_batch}
                    ),
                    df.where(
                        " OR ".join(
                            _group_predicate_sql(self.by, group) for group in key_batch
                        )
                    ),
                )
            )
            for key_batch in key_batches
        )

    def _through_trees(
        self, df: DataFrame, method: Callable, num_outputs: int
    ) -> Column:
        """Apply ``method`` of each row's boosted model, giving ``num_outputs`` values (null if no model matches)."""
        models_bc = _broadcast_models(df, list(self.models.values()))
        num_features = len(self.features)

        def run(group_indices: pa.Array, feature_values: pa.Array) -> pa.Array:
            model_indices = group_indices.fill_null(-1).to_numpy()
            matrix = as_matrix(feature_values, num_features)
            results = np.full((len(model_indices), num_outputs), np.nan)
            for model_index in np.unique(model_indices[model_indices >= 0]):
                row_indices = np.flatnonzero(model_indices == model_index)
                results[row_indices] = method(
                    models_bc.value[model_index], matrix.take(row_indices, axis=1)
                ).reshape(len(row_indices), num_outputs)
            return as_lists(results)

        return arrow_udf(run, "array<double>")(
            group_index(self.by, list(self.models)), raw_feature_array(self.features)
        )

    def _through_transformers(self, df: DataFrame, output_col: str) -> DataFrame:
        """Chain all transformers in one projection and select each row's prediction with a ``CASE`` expression.

        Catalyst inlines each model into its branch, so the input is scanned once and only one model runs per row.
        """
        routes_by_model_id: dict[int, tuple[Transformer, list[str]]] = {}
        for group, model in self.models.items():
            routes_by_model_id.setdefault(id(model), (model, []))[1].append(
                _group_predicate_sql(self.by, group)
            )
        transformed_df = df.withColumn(
            "features", array_to_vector(feature_array(self.features))
        )
        passthrough_cols = list(map(quoted, transformed_df.columns))
        branches = []
        for index, (model, conditions) in enumerate(routes_by_model_id.values()):
            transformed_df = model.transform(transformed_df).selectExpr(
                *passthrough_cols, f"CAST(prediction AS DOUBLE) AS _model{index}"
            )
            passthrough_cols.append(f"_model{index}")
            branches.append(f"WHEN {' OR '.join(conditions)} THEN _model{index}")
        # The lambda keeps the CASE out of whole-stage code generation, which would put all models into one
        # method too large for the JVM to compile and make scoring several times slower.
        prediction_sql = (
            f"transform(array(0), once -> CASE {' '.join(branches)} END)[0]"
        )
        return transformed_df.selectExpr(
            *map(quoted, df.columns), f"{prediction_sql} AS {output_col}"
        )


def predict_classes(df: DataFrame, classifiers: ModelGroup) -> DataFrame:
    """Add ``predicted_class`` (1 for a loss, otherwise 0) to a DataFrame of loss-rate features."""
    predictions = classifiers.predict(df, "predicted_class")
    return predictions.withColumn(
        "predicted_class", expr("CAST(predicted_class AS INT)")
    )


def score_with_prefix(
    model: TwoStageModel, orders: DataFrame, encoder: Encoder, prefix: str
) -> DataFrame:
    """Return each order's forecast as ``<prefix>_class`` and ``<prefix>_amount`` arrays, to join on ``order_id``."""
    return model.forecast_packed(orders, encoder, ["order_id"]).selectExpr(
        "order_id",
        f"CAST(classes AS ARRAY<INT>) AS {prefix}_class",
        f"amounts AS {prefix}_amount",
    )


def explode_scores_by_horizon(scores_df: DataFrame, horizons: int) -> DataFrame:
    """Explode joined :func:`score_with_prefix` results to one row per order and horizon, repeating other columns."""
    value_dtypes = scores_df.drop("order_id").dtypes
    value_cols = (
        horizon_element(name).alias(name) if dtype.startswith("array") else name
        for name, dtype in value_dtypes
    )
    return explode_horizons(scores_df, horizons).select(
        "order_id", "horizon", *value_cols
    )


@dataclass(frozen=True)
class TwoStageModel:
    """A classifier per horizon, and a regressor with its scalers per horizon and sign.

    The classifier uses unscaled loss rates. The predicted class alone selects the regressor, which uses mean
    risks scaled as they were in training. An order's scores depend only on its own features.
    """

    classifiers: ModelGroup
    regressors: ModelGroup
    scalers: DataFrame

    @property
    def is_boosted(self) -> bool:
        return self.classifiers.is_boosted and self.regressors.is_boosted

    def score(
        self, orders: DataFrame, encoder: Encoder, keep: Sequence[str] = ("order_id",)
    ) -> DataFrame:
        """Return ``predicted_class``, ``branch``, ``log_amount`` and ``predicted_amount`` per order and horizon."""
        if self.is_boosted:
            scored_df = explode_horizons(
                self._score_on_one_row(orders, encoder), encoder.horizons
            ).withColumns(
                {
                    "predicted_class": horizon_element("_classes").cast("int"),
                    "log_amount": horizon_element("_log_amounts"),
                }
            )
        else:
            scored_df = self._score_by_horizon(orders, encoder, keep)
        branch = regressor_branch(col("predicted_class"))
        amount = signed_amount(col("log_amount"), branch).alias("predicted_amount")
        return scored_df.select(
            *keep,
            "horizon",
            "predicted_class",
            branch.alias("branch"),
            "log_amount",
            amount,
        )

    def forecast(
        self, orders: DataFrame, encoder: Encoder, keep: Sequence[str] = ("order_id",)
    ) -> DataFrame:
        """Run :meth:`score` and round the amounts to whole cents for publishing."""
        return self.score(orders, encoder, keep).withColumn(
            "predicted_amount", round_amount(col("predicted_amount"))
        )

    def forecast_packed(
        self, orders: DataFrame, encoder: Encoder, key_cols: Sequence[str]
    ) -> DataFrame:
        """Return one row per order, unique by ``key_cols``, with ``classes`` and rounded ``amounts`` for all horizons.

        Boosted trees need only a projection. Transformers score one row per horizon, so those rows are regrouped.
        """
        if not self.is_boosted:
            scores = expr(
                "sort_array(collect_list(struct(horizon, predicted_class, predicted_amount))) AS _scores"
            )
            grouped_df = (
                self.forecast(orders, encoder, key_cols).groupBy(*key_cols).agg(scores)
            )
            classes_sql = "CAST(_scores.predicted_class AS ARRAY<DOUBLE>) AS classes"
            return grouped_df.selectExpr(
                *key_cols, classes_sql, "_scores.predicted_amount AS amounts"
            )
        amounts = (
            round_amount(
                signed_amount(
                    get("_log_amounts", index), regressor_branch(get("_classes", index))
                )
            )
            for index in range(encoder.horizons)
        )
        scored_df = self._score_on_one_row(orders, encoder)
        return scored_df.select(
            *key_cols,
            col("_classes").alias("classes"),
            F.array(*amounts).alias("amounts"),
        )

    @property
    def _features(self) -> list[str]:
        return list(
            dict.fromkeys([*self.classifiers.features, *self.regressors.features])
        )

    @cached_property
    def _shipped(self) -> list[Broadcast]:
        """One broadcast per batch, mapping each horizon to its classifier and per-class regressors and scalers."""
        groups = [
            (horizon, sign) for (horizon,) in self.classifiers.models for sign in SIGNS
        ]
        scalers = read_scalers(self.scalers, groups, self.regressors.features)
        models_by_horizon, node_counts = {}, {}
        for (horizon,), classifier in self.classifiers.models.items():
            regressors = [self.regressors.models[horizon, sign] for sign in SIGNS]
            scaler_stats = [scalers[horizon, sign] for sign in SIGNS]
            models_by_horizon[horizon] = (
                classifier,
                list(zip(regressors, scaler_stats, strict=True)),
            )
            node_counts[horizon] = sum(map(_count_nodes, [classifier, *regressors]))
        return [
            _broadcast_models(
                self.scalers,
                {horizon: models_by_horizon[horizon] for horizon in key_batch},
            )
            for key_batch in _batch_keys_for_broadcast(node_counts)
        ]

    def _score_on_one_row(self, orders: DataFrame, encoder: Encoder) -> DataFrame:
        """Add ``_classes`` and ``_log_amounts`` arrays indexed by horizon, with nulls for horizons without a model."""
        horizons = encoder.horizons
        rate_features = self.classifiers.features
        mean_features = self.regressors.features
        packed_df = pack_encodings(
            orders, encoder, {LOSS_RATE: rate_features, MEAN_RISK: mean_features}
        )
        for batch_index, models_bc in enumerate(self._shipped):
            scores = _make_two_stage_udf(
                models_bc, len(rate_features), len(mean_features), horizons
            )(PACKED_COLUMNS[LOSS_RATE], PACKED_COLUMNS[MEAN_RISK])
            if batch_index:
                packed_df = materialize(packed_df)
                scores = zip_with(
                    "_scores", scores, lambda old, new: coalesce(old, new)
                )
            packed_df = packed_df.withColumn("_scores", scores)
        slice_starts = {"_classes": 1, "_log_amounts": horizons + 1}
        return packed_df.withColumns(
            {
                name: F.slice("_scores", start, horizons)
                for name, start in slice_starts.items()
            }
        )

    def _score_by_horizon(
        self, orders: DataFrame, encoder: Encoder, keep: Sequence[str]
    ) -> DataFrame:
        features = self._features
        exploded_df = explode_horizons(
            encoder.encode(orders, features), encoder.horizons
        )
        mean_cols = {
            f"_mean_{name}": column
            for name, column in encoded_columns(features, MEAN_RISK).items()
        }
        encoded_df = exploded_df.withColumns(
            encoded_columns(features, LOSS_RATE) | mean_cols
        )
        input_df = encoded_df.selectExpr(
            *map(quoted, [*keep, "horizon", *features, *mean_cols])
        )
        classified_df = predict_classes(input_df, self.classifiers).withColumn(
            "sign", regressor_branch(col("predicted_class"))
        )
        input_df = attach_scalers(
            classified_df,
            self.scalers,
            [TARGET, *self.regressors.features],
            REGRESSOR_GROUP,
        ).withColumns(
            {
                name: scale_column(name, expr(quoted(f"_mean_{name}")))
                for name in self.regressors.features
            }
        )
        predictions = self.regressors.predict(input_df, "_scaled_amount")
        return predictions.withColumn(
            "log_amount", unscale_column(TARGET, col("_scaled_amount"))
        )


def _make_two_stage_udf(
    models_bc: Broadcast, num_rate_features: int, num_mean_features: int, horizons: int
) -> Callable[..., Column]:
    """Build a UDF that maps packed loss rates and mean risks to an array of all classes, then all log amounts."""

    def run(loss_rates: pa.Array, mean_risks: pa.Array) -> pa.Array:
        rates = unpack_encodings(loss_rates, num_rate_features, horizons)
        means = unpack_encodings(mean_risks, num_mean_features, horizons)
        classes, log_amounts = scores = np.full((2, horizons, len(loss_rates)), np.nan)
        for horizon, (classifier, branches) in models_bc.value.items():
            classes[horizon - 1] = classifier.predict(rates[horizon - 1])
            for predicted_class, (regressor, (centers, scales)) in enumerate(branches):
                row_indices = np.flatnonzero(classes[horizon - 1] == predicted_class)
                scaled_features = (
                    means[horizon - 1].take(row_indices, axis=1) - centers[1:, None]
                ) / scales[1:, None]
                log_amounts[horizon - 1, row_indices] = (
                    regressor.predict(scaled_features) * scales[0] + centers[0]
                )
        return as_lists(scores.reshape(2 * horizons, len(loss_rates)).T)

    return arrow_udf(run, "array<double>")


def _broadcast_models(df: DataFrame, models: object) -> Broadcast:
    distribute_package(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(models)


def _batch_keys_for_broadcast(node_counts: Mapping[Hashable, int]) -> list[list]:
    """Split the keys into consecutive batches within ``MAX_BROADCAST_NODES``. An oversized key gets its own batch."""
    key_batches = [[]]
    remaining_capacity = MAX_BROADCAST_NODES
    for key, node_count in node_counts.items():
        if node_count > remaining_capacity and key_batches[-1]:
            key_batches = [*key_batches, []]
            remaining_capacity = MAX_BROADCAST_NODES
        key_batches[-1].append(key)
        remaining_capacity -= node_count
    return key_batches


def _count_nodes(model: Model) -> int:
    return (
        model.node_count
        if isinstance(model, BoostedTrees)
        else getattr(model, "totalNumNodes", 0)
    )


def _group_predicate_sql(by: Sequence[str], group: tuple) -> str:
    return f"({' AND '.join(['true', *(f'{name} = {value!r}' for name, value in zip(by, group, strict=True))])})"
