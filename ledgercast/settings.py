"""Configuration shared by all jobs."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace
from datetime import date
from typing import Any


@dataclass(frozen=True)
class DateWindow:
    """An inclusive date range from ``start`` to ``end``. Without an ``end``, the window extends to today."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"The window ends on {self.end}, before it starts on {self.start}"
            )


@dataclass(frozen=True)
class ModelSize:
    """Size and regularisation hyperparameters of a gradient-boosted tree model.

    With G and H the sums of the loss gradients and Hessians over a node's rows, a leaf's value is
    ``-learning_rate * G / (H + l2)``. Split gain is the children's total G^2 / (H + l2) minus the parent's.

    Attributes:
        min_gain: Minimum gain required to split a node.
        min_leaf_rows: Minimum number of training rows on each side of a split.
        min_leaf_share: The same minimum as a fraction of all rows, which caps the leaf count at any data size.
        bins: Maximum number of histogram bins per feature.
        validation_percent: Percentage of training rows reserved for early stopping. With 0, all trees are grown.
        patience: Stop early after this many consecutive trees without validation improvement, and discard them.
            The first ``1 / learning_rate`` trees are always kept.
    """

    trees: int
    depth: int
    learning_rate: float = 0.1
    l2: float = 1.0
    min_gain: float = 0.5
    min_leaf_rows: int = 20
    min_leaf_share: float = 0.002
    bins: int = 64
    validation_percent: int = 0
    patience: int = 10

    def __post_init__(self) -> None:
        if self.trees < 1 or not 1 <= self.depth <= 30 or not 2 <= self.bins <= 256:
            raise ValueError(
                "A model needs at least one tree, a depth of 1 to 30, and 2 to 256 bins"
            )
        if self.learning_rate <= 0 or min(self.l2, self.min_gain) < 0:
            raise ValueError(
                "learning_rate must be positive, and neither l2 nor min_gain negative"
            )


@dataclass(frozen=True)
class Settings:
    """Job settings: date windows, horizon count, model hyperparameters and output location.

    Attributes:
        output_dir: Root directory for stored outputs. If unset, each job writes to a new directory under
            ``spark.checkpoint.dir``, so jobs share stored outputs only when it is set.
        horizons: Number of horizons. Risk is computed after 1, 2, ..., ``horizons`` bills.
        label_window: Orders recorded in this window are resolved to accounts and provide the labels.
        forecast_window: Orders recorded in this window are scored.
        ledgers: The ledgers to read.
        ignore_id_case: Normalise the case of source ids on read, to match a case-insensitive warehouse.
        ignore_category_case: Normalise the case of order categories in the same way.
        excluded_features: String columns of the orders to exclude from the features, in addition to the ids.
        cardinality_limit: Models use only features with cardinality strictly below this limit.
        outlier_bound: Classifiers skip orders this many interquartile ranges from the median risk.
        holdout_percent: Percentage of rows held out from each model for evaluation.
        seed: Random seed for sampling, holdout splits and tree fitting.
        train_on_samples: Train on ``classifier_sample`` orders and on ``regressor_sample`` orders
            per horizon and sign, instead of on every labelled order.
        namespace: If set, the result tables, the risk table and the encodings are also registered
            in this namespace of the session's SQL catalog.
    """

    output_dir: str | None = None
    horizons: int = 11
    label_window: DateWindow = DateWindow(date(2021, 6, 1), date(2022, 12, 31))
    forecast_window: DateWindow = DateWindow(date(2021, 9, 1), date(2022, 12, 31))
    ledgers: tuple[str, ...] = ("mobile", "fixed")
    ignore_id_case: bool = False
    ignore_category_case: bool = False
    excluded_features: tuple[str, ...] = ()
    cardinality_limit: int = 1_000_000
    outlier_bound: float = 5.0
    holdout_percent: int = 33
    seed: int = 42
    train_on_samples: bool = False
    classifier_sample: int = 10_000
    regressor_sample: int = 2_500
    classifier: ModelSize = ModelSize(trees=10, depth=6, learning_rate=0.3)
    regressor: ModelSize = ModelSize(trees=10, depth=6, learning_rate=0.3)
    namespace: str | None = None

    def __post_init__(self) -> None:
        if self.horizons < 1:
            raise ValueError("horizons must be at least 1")
        if not 0 <= self.holdout_percent <= 100:
            raise ValueError("holdout_percent must lie between 0 and 100")
        if not self.ledgers:
            raise ValueError("At least one ledger is needed")

    def with_full_size_models(self) -> Settings:
        """Return a copy of these settings with large, regularised models that use early stopping."""
        full_size = ModelSize(
            trees=250, depth=20, min_leaf_share=0.005, validation_percent=10
        )
        return replace(
            self, classifier=full_size, regressor=replace(full_size, trees=500)
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the settings as a JSON-serialisable dict."""
        return json.loads(json.dumps(asdict(self), default=date.isoformat))

    @classmethod
    def from_dict(cls, values: dict[str, Any]) -> Settings:
        """Build settings from a dict of JSON values, using defaults for missing keys."""
        parsed = dict(values)
        for name in parsed.keys() & {"label_window", "forecast_window"}:
            bounds = {
                bound: date.fromisoformat(iso_date)
                for bound, iso_date in parsed[name].items()
                if iso_date
            }
            parsed[name] = DateWindow(**bounds)
        for name in parsed.keys() & {"classifier", "regressor"}:
            parsed[name] = ModelSize(**parsed[name])
        for name in parsed.keys() & {"ledgers", "excluded_features"}:
            parsed[name] = tuple(parsed[name])
        return cls(**parsed)


DEFAULT_SETTINGS = Settings()
