"""Assign each raw row an outcome: published, or the reason it is quarantined."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.text import lower_label, upper_label
from cohortwise.operators.quality import (
    ORDER_VIOLATIONS,
    profile_order_keys,
    flag_order_violations,
)
from cohortwise.operators.skew import flag_keys, flag_repeats, nulls_last
from cohortwise.operators.staging import ORDER_PRECEDENCE
from cohortwise.sources.scratch import materialize

PUBLISHED = "published"

_DEDUP_CANDIDATE = "contested"


def _with_outcome(
    checked_rows: DataFrame,
    duplicate_keys: DataFrame,
    key: str,
    precedence: Sequence[Column],
) -> DataFrame:
    """Replace ``fault`` with ``outcome``, ranking only valid rows with a duplicate key.

    Rows are materialized partitioned by outcome, so filters on it benefit from partition pruning.
    """
    outcome_if_valid = F.when(F.col("in_doubt"), _DEDUP_CANDIDATE).otherwise(PUBLISHED)
    classified = flag_keys(checked_rows, duplicate_keys, key, "in_doubt").select(
        *checked_rows.drop("fault").columns,
        F.coalesce("fault", outcome_if_valid).alias("outcome")
    )
    materialized = materialize(classified, "triage", "outcome", compression="zstd")
    is_dedup_candidate = F.col("outcome") == _DEDUP_CANDIDATE
    ranked = flag_repeats(materialized.filter(is_dedup_candidate), [key], precedence)
    dedup_outcome = F.when(F.col("is_repeat"), "repeated").otherwise(PUBLISHED)
    resolved = materialize(
        ranked.withColumn("outcome", dedup_outcome).drop("is_repeat"), "repeats"
    )
    return materialized.filter(~is_dedup_candidate).unionByName(resolved)


def classify_orders(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Add ``outcome``: the first violation, or ``published`` or ``repeated`` for valid orders."""
    duplicate_keys, hot_keys = profile_order_keys(raw_orders)
    first_violation = F.coalesce(
        *[F.when(F.col(name), name) for name in ORDER_VIOLATIONS]
    ).alias("fault")
    checked_orders = flag_order_violations(raw_orders, raw_customers, hot_keys).select(
        *raw_orders.columns, first_violation
    )
    return _with_outcome(
        checked_orders, duplicate_keys, "order_id", nulls_last(*ORDER_PRECEDENCE)
    )


def classify_customers(raw_customers: DataFrame) -> DataFrame:
    """Add ``outcome``, publishing the raw form of the customer record that staging would keep."""
    precedence = [
        F.asc_nulls_last("signup_timestamp"),
        lower_label(F.col(CHANNEL_COL)).asc_nulls_last(),
        upper_label(F.col("country_code")).asc_nulls_last(),
        *nulls_last(CHANNEL_COL, "country_code"),
    ]
    duplicate_keys = (
        raw_customers.groupBy("customer_id").count().filter(F.col("count") > 1)
    )
    violation = F.when(F.col("customer_id").isNull(), "null_customer_id")
    checked_customers = raw_customers.withColumn("fault", violation)
    return _with_outcome(
        checked_customers,
        materialize(duplicate_keys, "customer-ids"),
        "customer_id",
        precedence,
    )
