"""Data quality checks. Each returns a report of ``check_name, rows_checked, violations``.

All rules for a table are evaluated in a single pass, counting violations instead of failing fast.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS
from cohortwise.errors import DataQualityError
from cohortwise.functions.money import TOTAL_TYPE
from cohortwise.functions.numeric import cast_or_fail
from cohortwise.operators.skew import HOT_ROWS, get_most_frequent_keys, lookup_join
from cohortwise.sources.scratch import materialize

REPORT_COLUMNS = ("check_name", "rows_checked", "violations")
ORDER_VIOLATIONS = ("null_order_id", "unknown_customer", "bad_amount", "bad_time")

# Increases in a survival curve up to this size are treated as floating-point error.
MONOTONICITY_TOLERANCE = 1e-12


def _build_check(
    name: str, violations: Column, rows_checked: Column | None = None, **metrics: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        (F.count("*") if rows_checked is None else rows_checked).alias("rows_checked"),
        violations.alias("violations"),
        *[metric.alias(metric_name) for metric_name, metric in metrics.items()],
    )


def _build_range_check(name: str, column: str, is_invalid: Column) -> Column:
    min_value = F.min(column).cast("double")
    max_value = F.max(column).cast("double")
    return _build_check(
        name, F.count_if(is_invalid), lowest=min_value, highest=max_value
    )


def _run_checks(rows: DataFrame, *checks: Column) -> DataFrame:
    return rows.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def union_reports(*reports: DataFrame) -> DataFrame:
    """Union check reports, keeping only the standard report columns."""
    return reduce(
        DataFrame.unionByName, [report.select(*REPORT_COLUMNS) for report in reports]
    )


def require(report: DataFrame) -> None:
    """Raise ``DataQualityError`` if any checks failed, listing each with its violation count."""
    failed_checks = report.filter(F.col("violations") > 0).collect()
    if failed_checks:
        summary = ", ".join(
            f"{row.check_name}: {row.violations}" for row in failed_checks
        )
        raise DataQualityError(f"checks failed ({summary})")


def amount_violations() -> dict[str, Column]:
    """Return the violation condition for each raw amount rule. Nulls and NaNs are violations."""
    gross, discount, cogs, refund = (
        F.nanvl(name, F.lit(None))
        for name in (
            "gross_order_value",
            "discount_amount",
            "cogs_amount",
            "refund_amount",
        )
    )
    rules = {
        "gross_positive": gross > 0,
        "discount_not_negative": discount >= 0,
        "discount_within_gross": discount <= gross,
        "refund_within_gross": refund <= gross,
        "cogs_not_negative": cogs >= 0,
    }
    return {name: ~is_valid.eqNullSafe(True) for name, is_valid in rules.items()}


def profile_order_keys(raw_orders: DataFrame) -> tuple[DataFrame, list]:
    """Return duplicate order IDs with counts, and hot customer IDs, from one scan of the keys."""
    ids = F.array(*[F.col(name).cast("string") for name in ("order_id", "customer_id")])
    key_counts = (
        raw_orders.select(F.posexplode(ids).alias("kind", "id"))
        .groupBy("kind", "id")
        .count()
    )
    is_order_id = F.col("kind") == 0
    frequent_keys = key_counts.filter(
        F.col("count") >= F.when(is_order_id, 2).otherwise(HOT_ROWS)
    )
    frequent_keys = materialize(frequent_keys, "order-ids")
    duplicate_keys = frequent_keys.filter(is_order_id).select(
        F.col("id").alias("order_id"), "count"
    )
    return duplicate_keys, get_most_frequent_keys(
        frequent_keys.filter(~is_order_id), "id", HOT_ROWS
    )


def flag_order_violations(
    raw_orders: DataFrame, raw_customers: DataFrame, hot: Sequence | None = None
) -> DataFrame:
    """Add the flags ``null_order_id``, ``unknown_customer``, ``bad_amount`` and ``bad_time``."""
    signups = (
        raw_customers.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min("signup_timestamp").alias("signed_up"),
            F.lit(True).alias("registered"),
        )
    )
    is_registered = F.col("registered").isNotNull()
    is_after_signup = F.col("order_timestamp") >= F.col("signed_up")
    return lookup_join(raw_orders, signups, "customer_id", "left", hot).select(
        *raw_orders.columns,
        F.col("order_id").isNull().alias("null_order_id"),
        (~is_registered).alias("unknown_customer"),
        reduce(or_, amount_violations().values()).alias("bad_amount"),
        (is_registered & ~is_after_signup.eqNullSafe(True)).alias("bad_time"),
    )


def _customer_exists_check(**metrics: Column) -> Column:
    return _build_check("customer_exists", F.count_if("unknown_customer"), **metrics)


def _order_after_signup_check() -> Column:
    rows_checked = F.count_if(~F.col("unknown_customer"))
    return _build_check("order_after_signup", F.count_if("bad_time"), rows_checked)


def _amount_checks() -> list[Column]:
    return [
        _build_check(name, F.count_if(is_invalid))
        for name, is_invalid in amount_violations().items()
    ]


def check_unique_keys(rows: DataFrame, key: str) -> DataFrame:
    """Count duplicate rows beyond the first for each key, treating nulls as a single key."""
    total_rows = F.zeroifnull(F.sum("count"))
    return _run_checks(
        rows.groupBy(key).count(),
        _build_check(f"{key}_unique", total_rows - F.count("*"), total_rows),
    )


def check_foreign_keys(flagged_orders: DataFrame) -> DataFrame:
    """Count orders with no matching customer, and the distinct customer IDs they reference."""
    missing_customers = F.count_distinct(
        F.when(F.col("unknown_customer"), F.col("customer_id"))
    )
    return _run_checks(
        flagged_orders, _customer_exists_check(missing_customers=missing_customers)
    )


def check_order_amounts(raw_orders: DataFrame) -> DataFrame:
    """Count the violations of each of the five amount rules."""
    return _run_checks(raw_orders, *_amount_checks())


def check_order_after_signup(flagged_orders: DataFrame) -> DataFrame:
    """Count orders from known customers that predate signup or lack either timestamp."""
    return _run_checks(flagged_orders, _order_after_signup_check())


def audit_raw(raw_customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Run all nine integrity checks on the raw data in two passes over the orders."""
    duplicate_keys, hot_keys = profile_order_keys(raw_orders)
    duplicate_count = duplicate_keys.agg(F.sum(F.col("count") - 1)).first()[0] or 0
    uniqueness_check = _build_check(
        "order_id_unique", F.lit(duplicate_count).cast("long")
    )
    # Evaluate the amount rules before the join so the amount columns are not shuffled.
    violation_flags = amount_violations()
    flagged_orders = flag_order_violations(
        raw_orders.withColumns(violation_flags), raw_customers, hot_keys
    )
    amount_checks = [_build_check(name, F.count_if(name)) for name in violation_flags]
    return union_reports(
        check_unique_keys(raw_customers, "customer_id"),
        _run_checks(
            flagged_orders,
            uniqueness_check,
            _customer_exists_check(),
            *amount_checks,
            _order_after_signup_check(),
        ),
    )


def count_daily_violations(flagged_orders: DataFrame) -> DataFrame:
    """Count orders per day by violation type. An order can have several violations."""
    return flagged_orders.groupBy(
        F.col("order_timestamp").cast("date").alias("order_date")
    ).agg(
        F.count("*").alias("order_rows"),
        *[
            F.count_if(violation).alias(f"{violation}s")
            for violation in ORDER_VIOLATIONS
        ],
        F.count_if(~reduce(or_, map(F.col, ORDER_VIOLATIONS))).alias("clean_rows"),
    )


def check_order_dates(order_fact: DataFrame, date_dim: DataFrame) -> DataFrame:
    """Count the orders whose date is missing from the date dimension."""
    daily_counts = order_fact.groupBy(
        F.col("order_timestamp").cast("date").alias("day")
    ).count()
    calendar_dates = date_dim.select("calendar_date").distinct()
    unmatched_count = F.zeroifnull(
        F.sum(F.when(F.col("calendar_date").isNull(), F.col("count")))
    )
    return _run_checks(
        daily_counts.join(
            calendar_dates, F.col("day") == F.col("calendar_date"), "left"
        ),
        _build_check(
            "order_date_exists", unmatched_count, F.zeroifnull(F.sum("count"))
        ),
    )


def check_cohort_mart(mart: DataFrame) -> DataFrame:
    """Run the three payback mart checks, reporting the min and max of each checked column."""
    has_null_margin = (
        F.col("cumulative_net_margin").isNull()
        | F.col("cumulative_margin_ltv").isNull()
    )
    size_col = "cohort_starting_customers"
    return _run_checks(
        mart,
        _build_range_check(
            "retention_bounds", "retention_rate", ~F.col("retention_rate").between(0, 1)
        ),
        _build_range_check(
            "cumulative_not_null", "cumulative_net_margin", has_null_margin
        ),
        _build_range_check("cohort_size_positive", size_col, F.col(size_col) <= 0),
    )


def check_survival_input(subjects: DataFrame) -> DataFrame:
    """Check that durations are not negative and events are 0 or 1. Nulls pass."""
    is_invalid = (F.col("observed_duration_t") < 0) | ~F.col("event_churned_e").isin(
        0, 1
    )
    return _run_checks(
        subjects,
        _build_range_check("survival_bounds", "observed_duration_t", is_invalid),
    )


def check_marts(payback_mart: DataFrame, survival_input: DataFrame) -> DataFrame:
    """Run all four checks on the marts, whether newly built or read from storage."""
    return check_cohort_mart(payback_mart).unionByName(
        check_survival_input(survival_input)
    )


def check_survival_curves(
    curves: DataFrame,
    curve_keys: Sequence[str] = CHANNEL_KEYS,
    month_col: str = "tenure_month_t",
    value: str = "survival_probability_s_t",
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Count, per ``keys``, curve points outside [0, 1] and month-over-month increases."""
    partition_cols = list(dict.fromkeys([*curve_keys, *keys]))
    previous_value = F.lag(value).over(
        Window.partitionBy(*partition_cols).orderBy(month_col)
    )
    count_cols = ["points", "out_of_bounds", "rises"]
    return (
        curves.withColumn(
            "rises", F.col(value) - previous_value > MONOTONICITY_TOLERANCE
        )
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("points"),
            F.count_if(~F.col(value).between(0, 1).eqNullSafe(True)).alias(
                "out_of_bounds"
            ),
            F.count_if("rises").alias("rises"),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("curves"),
            *[F.sum(name).alias(name) for name in count_cols],
            F.count_if(F.col("out_of_bounds") + F.col("rises") > 0).alias(
                "failing_curves"
            ),
        )
    )


def check_dcf_bound(
    projection: DataFrame,
    segment_col: str = "segment_id",
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Count, per ``keys``, the months in which discounted value exceeds nominal value."""
    discounted = F.col("cumulative_dcf_ltv")
    nominal = F.col("cumulative_undiscounted_ltv")
    exceeds_nominal = discounted > nominal
    return projection.groupBy(*keys).agg(
        F.count("*").alias("rows_checked"),
        F.count_if(exceeds_nominal).alias("violations"),
        F.count_distinct(F.when(exceeds_nominal, F.col(segment_col))).alias(
            "violating_segments"
        ),
        F.min(F.when(exceeds_nominal, F.col("forecast_month_t"))).alias(
            "earliest_violation_month"
        ),
        cast_or_fail(
            F.max(F.when(exceeds_nominal, discounted - nominal)),
            TOTAL_TYPE,
            "largest_excess",
        ),
    )


def check_valuation(
    curves: DataFrame, projection: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Check the invariants of survival curves and projections, each identified by ``keys``.

    Discounting also reduces losses, so the DCF bound applies only until the first negative margin
    after month 0.
    """
    total_points = F.zeroifnull(F.sum("points"))
    curve_report = _run_checks(
        check_survival_curves(curves, keys, keys=()),
        _build_check(
            "survival_in_unit_interval",
            F.zeroifnull(F.sum("out_of_bounds")),
            total_points,
        ),
        _build_check(
            "survival_never_rises", F.zeroifnull(F.sum("rises")), total_points
        ),
    )
    is_future_loss = (F.col("forecast_month_t") > 0) & (
        F.col("expected_period_margin") < 0
    )
    running_loss_count = F.count_if(is_future_loss).over(
        Window.partitionBy(*keys).orderBy("forecast_month_t")
    )
    exceeds_nominal = F.col("cumulative_dcf_ltv") > F.col("cumulative_undiscounted_ltv")
    bound_report = _run_checks(
        projection.withColumn("losses", running_loss_count).filter(
            F.col("losses") == 0
        ),
        _build_check("discounted_within_nominal", F.count_if(exceeds_nominal)),
    )
    return union_reports(curve_report, bound_report)
