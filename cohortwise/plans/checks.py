"""Data quality queries for the raw tables, marts and projections."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models import kaplan_meier
from cohortwise.operators import quality, reconciliation, staging, valuation
from cohortwise.operators.skew import spread_out
from cohortwise.plans import planning
from cohortwise.plans.layers import Layers
from cohortwise.sources.tables import read_table

_RAW_KEYS = {"raw_customers": "customer_id", "raw_orders": "order_id"}


def _union_with_label(label_col: str, tables: dict[str, DataFrame]) -> DataFrame:
    labelled_dfs = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def _load_flagged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.flag_order_violations(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_customers"),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a duplicate customer id or order id."""
    reports = [
        quality.check_unique_keys(read_table(spark, data_dir, name), key)
        for name, key in _RAW_KEYS.items()
    ]
    return quality.union_reports(*reports)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders with no matching customer, and the customer ids they reference."""
    return quality.check_foreign_keys(_load_flagged_orders(spark, data_dir))


def check_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders that violate each of the five amount validation rules."""
    return quality.check_order_amounts(read_table(spark, data_dir, "raw_orders"))


def check_order_after_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw orders whose timestamp is not at or after the customer's signup."""
    return quality.check_order_after_signup(_load_flagged_orders(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and order ids, from both exact duplicates and conflicting rows."""
    duplicates_by_table = {
        name: reconciliation.repeated_keys(read_table(spark, data_dir, name), key)
        for name, key in _RAW_KEYS.items()
    }
    return _union_with_label("source_table", duplicates_by_table)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer ids that appear in ``raw_orders`` but not in ``raw_customers``."""
    return reconciliation.find_orphan_keys(
        read_table(spark, data_dir, "raw_orders"),
        read_table(spark, data_dir, "raw_customers"),
    )


def reconcile_order_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's order rows from the raw table through to the fact table."""
    layers = Layers.from_parquet(spark, data_dir)
    deduped_orders = staging.deduplicate_orders(
        layers.staged_orders, through="gross_order_value"
    )
    return reconciliation.reconcile_order_layers(
        layers.table("raw_orders"), deduped_orders, layers.staged_customers
    )


def check_cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three data quality checks on the payback mart."""
    return quality.check_cohort_mart(Layers.from_parquet(spark, data_dir).payback_mart)


def check_survival_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the durations and event indicators in the churn dataset."""
    return quality.check_survival_input(
        Layers.from_parquet(spark, data_dir).survival_input
    )


def check_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four data quality checks on the marts and report the observed ranges."""
    layers = Layers.from_parquet(spark, data_dir)
    return quality.check_marts(layers.payback_mart, layers.survival_input)


def check_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that planned, estimated and observed retention stays in [0, 1] and never increases."""
    layers = Layers.from_parquet(spark, data_dir)
    segments = spread_out(
        planning.usable_segments(spark, data_dir), planning.SEGMENT_KEYS
    )
    planned_curves = valuation.survival_curves(segments, planning.SEGMENT_KEYS)
    estimated_curves = kaplan_meier.kaplan_meier_curves(
        kaplan_meier.life_table(layers.survival_input)
    )
    reports = {
        "planned": quality.check_survival_curves(planned_curves, planning.SEGMENT_KEYS),
        "kaplan_meier": quality.check_survival_curves(estimated_curves),
        "cohort_retention": quality.check_survival_curves(
            layers.framed_retention,
            ["cohort_month"],
            "cohort_month_index",
            "retention_rate",
        ),
    }
    return _union_with_label("curve_family", reports)


def check_dcf_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment projections whose discounted value exceeds their nominal value."""
    return quality.check_dcf_bound(planning.dcf_ltv_projections(spark, data_dir))
