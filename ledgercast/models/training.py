"""Training specs and fitting helpers for the loss classifiers and amount regressors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from ledgercast.functions.amounts import SIGNS
from ledgercast.models.boosting import TrainingSpec, fit_boosted_trees
from ledgercast.models.scoring import ModelGroup
from ledgercast.operators.labels import REGRESSOR_GROUP, TARGET
from ledgercast.settings import ModelSize, Settings


def classifier_problem(
    training: DataFrame,
    features: Sequence[str],
    settings: Settings,
    horizons: Sequence[int] = (),
) -> TrainingSpec:
    """Build the training spec for one ``is_loss`` classifier per horizon. Defaults to all horizons."""
    groups = list(product(horizons or range(1, settings.horizons + 1)))
    return TrainingSpec(
        training, ("horizon",), groups, features, "is_loss", True, settings.classifier
    )


def regressor_problem(
    training: DataFrame,
    features: Sequence[str],
    settings: Settings,
    horizons: Sequence[int] = (),
) -> TrainingSpec:
    """Build the training spec for one ``target`` regressor per horizon and sign. Defaults to all horizons."""
    groups = list(product(horizons or range(1, settings.horizons + 1), SIGNS))
    return TrainingSpec(
        training, REGRESSOR_GROUP, groups, features, TARGET, False, settings.regressor
    )


def fit_classifiers(
    training: DataFrame, features: Sequence[str], settings: Settings
) -> ModelGroup:
    """Fit the classifiers for all horizons, for jobs that do not need regressors."""
    return fit_boosted_trees(
        [classifier_problem(training, features, settings)], settings.seed
    )[0]


def fit_classifiers_by_size(
    training: DataFrame,
    features: Sequence[str],
    sizes: Sequence[ModelSize],
    settings: Settings,
) -> ModelGroup:
    """Fit one classifier per model size on the same training data, keyed by ``trees`` and ``depth``."""
    model_groups = fit_boosted_trees(
        [
            TrainingSpec(training, (), [()], features, "is_loss", True, size)
            for size in sizes
        ],
        settings.seed,
    )
    models = {
        (size.trees, size.depth): group.models[()]
        for size, group in zip(sizes, model_groups, strict=True)
    }
    return ModelGroup(("trees", "depth"), tuple(features), models)
