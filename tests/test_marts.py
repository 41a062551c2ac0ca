"""Tests for the marts on a small synthetic dataset with hand-calculated expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortwise.errors import DataQualityError
from cohortwise.operators import cohorts, payback, quality
from cohortwise.plans import checks, reports, views
from cohortwise.plans.layers import Layers
from tests.small_shop import JANUARY, OCTOBER, TABLES
from tests.support import assert_rows_equal, at, collect_rows, write_tables


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers.from_parquet(spark, data_dir)


def test_payback_mart(layers):
    meta = (JANUARY, "meta_ads")
    creators = (OCTOBER, "creator_network")
    direct = (OCTOBER, "direct")
    expected = [
        (*meta, 0, 3, 3, 1, 74, 74, 33.33, 24.67, -25.99, 0.74, "Unrecovered Capital"),
        (
            *meta,
            1,
            3,
            1,
            0.3333,
            65,
            139,
            33.33,
            46.33,
            39.01,
            1.39,
            "Breakeven / Recovered",
        ),
        (
            *meta,
            3,
            3,
            1,
            0.3333,
            130,
            269,
            33.33,
            89.67,
            169.01,
            2.69,
            "Profitable Compounding",
        ),
        (*creators, 0, 1, 1, 1, 48, 48, 48, 48, 0, 1, "Breakeven / Recovered"),
        (*direct, 0, 1, 1, 1, 60, 60, 0, 60, 60, None, "Organic / Pure Profit"),
    ]
    assert sorted(collect_rows(layers.payback_mart)) == expected


def test_survival_input(layers):
    assert sorted(collect_rows(layers.survival_input)) == [
        ("C1", "meta_ads", True, JANUARY, 100, 0.1, 2, 185, Decimal("3.01"), 1),
        ("C2", "meta_ads", True, JANUARY, 80, 0.0, 2, 117, Decimal("0.00"), 1),
        ("C3", "meta_ads", True, JANUARY, 60, 0.2, 1, -33, Decimal("0.99"), 1),
        ("C4", "direct", False, OCTOBER, 90, 0.0, 1, 60, Decimal("0.99"), 0),
        ("C5", "creator_network", False, OCTOBER, 40, 0.25, 2, 48, Decimal("0.00"), 1),
    ]


def test_fact_counts_calendar_months_and_whole_days(layers):
    columns = [
        "cohort_month_index",
        "customer_order_sequence",
        "days_since_prior_order",
    ]
    assert sorted(collect_rows(layers.fact.select("order_id", *columns))) == [
        ("O01", 0, 1, 0),
        ("O02", 3, 2, 91),
        ("O03", 0, 1, 0),
        ("O04", 1, 2, 0),
        ("O05", 0, 1, 0),
        ("O06", 0, 1, 0),
        ("O07", 0, 1, 0),
        ("O08", 0, 2, 0),
    ]


def test_heatmap_distinguishes_inactive_from_unobserved_months(layers):
    heatmap = payback.retention_heatmap(layers.framed_mart, horizon=4)
    rates = {row[1]: row[3:] for row in collect_rows(heatmap)}
    assert rates["meta_ads"] == (1, 0.3333, 0, 0.3333, 0)
    assert rates["direct"] == (1, 0, 0, None, None)


def test_earlier_cutoff_changes_churn_labels(spark, data_dir):
    survival_input = Layers.from_parquet(
        spark, data_dir, at("2025-04-30")
    ).survival_input
    assert collect_rows(
        survival_input.filter("event_churned_e = 1").select("customer_id")
    ) == [("C3",)]


def test_cohorts_can_be_keyed_by_any_registration_column(layers):
    activity = cohorts.cohort_activity(layers.buyer_months, ["country_code"])
    us_activity = activity.filter("country_code = 'US'").select(
        "cohort_month", "period_net_margin"
    )
    assert sorted(collect_rows(us_activity)) == [
        (JANUARY, 55),
        (JANUARY, 130),
        (OCTOBER, 48),
    ]


def test_activity_aggregated_from_fact_matches_activity_layer(layers):
    assert_rows_equal(
        collect_rows(cohorts.aggregate_fact_activity(layers.fact)),
        collect_rows(layers.activity),
    )


def test_payback_mart_is_unchanged_by_duplicated_and_repartitioned_input(layers):
    def read_with_duplicates(name):
        df = layers.table(name)
        return df if name == "raw_channel_spend" else df.union(df).repartition(5)

    assert_rows_equal(
        collect_rows(Layers(read_with_duplicates).payback_mart),
        collect_rows(layers.payback_mart),
    )


def test_staging_casts_string_input_to_expected_types(layers):
    def read_as_strings(name):
        df = layers.table(name)
        return df.select(*[F.col(column).cast("string") for column in df.columns])

    string_layers = Layers(read_as_strings)
    assert_rows_equal(collect_rows(string_layers.fact), collect_rows(layers.fact))
    assert_rows_equal(collect_rows(string_layers.spend), collect_rows(layers.spend))


def test_mart_checks_detect_injected_violations(layers):
    quality.require(quality.check_marts(layers.payback_mart, layers.survival_input))
    invalid_mart = layers.payback_mart.withColumns(
        {
            "retention_rate": F.col("retention_rate") * 2,
            "cumulative_margin_ltv": F.nullif("cumulative_margin_ltv", F.lit(60.0)),
            "cohort_starting_customers": F.col("cohort_starting_customers") - 1,
        }
    )
    invalid_survival_input = layers.survival_input.withColumn(
        "event_churned_e", F.when(F.col("event_churned_e") == 1, 2)
    )
    message = "retention_bounds: 3, cumulative_not_null: 1, cohort_size_positive: 2, surv.*: 4"
    with pytest.raises(DataQualityError, match=message):
        quality.require(quality.check_marts(invalid_mart, invalid_survival_input))


def test_orphan_keys_are_reported(spark, data_dir):
    timestamp = at("2025-05-05")
    assert collect_rows(checks.orphan_keys(spark, data_dir)) == [
        ("C9", 1, 1, timestamp, timestamp)
    ]


def test_register_views_replaces_existing_views(spark, layers, tmp_path):
    names = views.register_views(layers)
    assert spark.sql("SELECT * FROM mart_customer_survival_input").count() == 5
    views.register_views(Layers.from_parquet(spark, write_tables(tmp_path)))
    assert [spark.table(name).count() for name in names] == [0] * 8


def test_rollup_returns_total_row_for_empty_input(spark, tmp_path):
    rollup = reports.channel_type_rollup(spark, write_tables(tmp_path))
    assert collect_rows(rollup) == [("total", None, None, None, None, 0, 0, 0, 0)]
