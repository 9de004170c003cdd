from __future__ import annotations

from collections import Counter

import pytest
from ledgercast.operators import categories, encoding
from tests.support import frame, get_physical_plan, rows

FEATURES = ["channel", "zip.code"]
SCHEMA = "order_id string, channel string, `zip.code` string"


@pytest.fixture(scope="module")
def encoder(spark):
    labelled_rows = [
        ("O1", "web", "Z1", [100, -300]),
        ("O2", "web", None, None),
        ("O3", "", "Z2", [0, 50]),
    ]
    totals = encoding.category_totals(
        frame(spark, f"{SCHEMA}, risks array<bigint>", labelled_rows), FEATURES, 2
    )
    return encoding.Encoder.of(encoding.with_encodings(totals, 2), FEATURES, 2)


def collect_encoded_rows(encoded_df) -> Counter:
    unpivoted_df = encoding.unpivot_encodings(encoded_df, FEATURES, 2).where(
        "horizon = 2"
    )
    return rows(
        unpivoted_df.select(
            "order_id",
            "kind",
            "channel",
            "`zip.code`",
            encoding.unseen_features(FEATURES),
        )
    )


def test_discovers_only_non_id_string_columns_as_features(spark):
    orders = frame(
        spark,
        "ORDER_ID string, b string, price double, client_id string, A string, skip string",
        [],
    )
    assert categories.discover_features(orders, excluded=["SKIP"]) == ["b", "A"]


def test_rejects_feature_with_reserved_column_name(spark):
    orders = frame(spark, "order_id string, Sign string, category string", [])
    with pytest.raises(ValueError, match="Sign"):
        categories.discover_features(orders)
    assert categories.discover_features(orders, excluded=["sign"]) == ["category"]


def test_null_counts_as_a_category(encoder):
    assert [(feature.name, feature.cardinality) for feature in encoder.features] == [
        ("channel", 2),
        ("zip.code", 3),
    ]
    assert encoder.selected(cardinality_limit=3) == ["channel"]


@pytest.mark.parametrize(("budget", "broadcasts"), [(10_000, 2), (400, 1), (0, 0)])
def test_null_and_unseen_categories_encode_to_zero_with_either_join_strategy(
    spark, like_a_cluster, encoder, budget, broadcasts
):
    orders = frame(
        spark,
        SCHEMA,
        [("N1", "web", None), ("N2", "Web", "Z2")] + [("N3", "", "Z9")] * 500,
    )
    encoded_df = encoder.encode(orders, FEATURES, budget)
    assert get_physical_plan(encoded_df).count("BroadcastHashJoin") == broadcasts
    assert collect_encoded_rows(encoded_df) == Counter(
        {
            ("N1", "loss_rate", 1, 0, 0): 1,
            ("N1", "mean_risk", -1.5, 0, 0): 1,
            ("N2", "loss_rate", 0, 0, 1): 1,
            ("N2", "mean_risk", 0, 0.5, 1): 1,
            ("N3", "loss_rate", 0, 0, 1): 500,
            ("N3", "mean_risk", 0.5, 0, 1): 500,
        }
    )


def test_features_resolve_to_first_case_insensitive_column_match(spark, encoder):
    canonical_df = spark.sql(
        "SELECT 'N1' AS order_id, 'web' AS channel, 'Z1' AS `zip.code`"
    )
    mixed_case_df = spark.sql(
        "SELECT 'Z1' AS `ZIP.Code`, 'web' AS CHANNEL, '' AS channel, 'N1' AS order_id"
    )
    assert collect_encoded_rows(
        encoder.encode(mixed_case_df, FEATURES)
    ) == collect_encoded_rows(encoder.encode(canonical_df, FEATURES))


def test_rejects_orders_with_missing_feature_column(spark, encoder):
    with pytest.raises(categories.MissingFeatureError, match="zip.code"):
        encoder.encode(spark.sql("SELECT 'N1' AS order_id, 'web' AS channel"), FEATURES)
