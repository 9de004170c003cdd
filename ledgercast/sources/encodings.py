"""Encoding storage: one row per feature and category, one column per horizon and encoding type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from ledgercast.functions.horizons import (
    LOSS_RATE_SUFFIX,
    pack_horizons,
    unpack_horizons,
)
from ledgercast.operators.categories import Feature, feature_position, measure_features
from ledgercast.operators.encoding import (
    CATEGORY_KEY,
    LOSS_RATE,
    MEAN_RISK,
    Encoder,
    with_encodings,
)
from ledgercast.runtime.files import Location
from ledgercast.sources.tables import Table


class EncodingStore(Table):
    """Encodings partitioned by feature. The feature order and sizes are committed together with the rows."""

    def __init__(self, location: Location) -> None:
        super().__init__(location, key=CATEGORY_KEY, partition_by=["feature"])

    def save(
        self, totals_df: DataFrame, features: Sequence[str], horizons: int
    ) -> DataFrame:
        """Compute encodings from category totals, overwrite the table, and return the written rows."""
        wide_df = with_encodings(totals_df, horizons).select(
            "feature",
            feature_position(features),
            "category",
            *unpack_horizons(MEAN_RISK, horizons),
            *unpack_horizons(LOSS_RATE, horizons, LOSS_RATE_SUFFIX),
        )
        return self.replace(
            wide_df,
            describe=lambda written_df: {
                "features": list(map(asdict, measure_features(written_df, features)))
            },
            horizons=horizons,
        )

    def encoder(self, version: int | None = None) -> Encoder:
        """Build an ``Encoder`` from the given version, by default the current one."""
        version = version or self.version
        properties = self.record(version)["properties"]
        horizons = properties["horizons"]
        encodings_df = self.read(version).select(
            *CATEGORY_KEY,
            pack_horizons(horizons).alias(MEAN_RISK),
            pack_horizons(horizons, LOSS_RATE_SUFFIX).alias(LOSS_RATE),
        )
        return Encoder(
            encodings_df,
            tuple(Feature(**feature) for feature in properties["features"]),
            horizons,
            version,
        )
