"""The retention and payback mart and its dashboard views.

Values stay exact decimals until the last step, and derived metrics use the rounded values shown in
the output, so every row can be checked by hand. Windows run over one row per month of cohort age.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cohortwise.defaults import (
    CHANNEL_KEYS,
    HORIZON_MONTHS,
    PROFITABLE_MULTIPLE,
    STUDY_CUTOFF,
)
from cohortwise.functions.dates import timestamp_literal, months_apart
from cohortwise.functions.finance import (
    is_paid_back,
    classify_payback,
    ltv_to_cac_ratio,
)
from cohortwise.functions.money import (
    TOTAL_TYPE,
    coalesce_total,
    rounded_ratio,
    sum_money,
)
from cohortwise.functions.numeric import safe_divide
from cohortwise.operators.acquisition import allocate_spend

AGE = "cohort_month_index"
SIZE = "cohort_starting_customers"


def _age_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy("cohort_month", *keys).orderBy(AGE)


def build_cohort_matrix(
    activity: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add cohort size and acquisition cost to each activity row, dropping rows with null keys.

    Every customer is active in their first month, so the size is read from the age 0 row to
    avoid a second pass over the orders.
    """
    activity_with_size = activity.dropna(subset=list(keys)).select(
        "cohort_month",
        *keys,
        AGE,
        F.first("active_retained_customers").over(_age_window(keys)).alias(SIZE),
        "active_retained_customers",
        coalesce_total("period_net_margin").alias("period_net_margin"),
    )
    return allocate_spend(activity_with_size, spend, SIZE, keys).drop(
        "total_marketing_spend"
    )


def retention_rate(matrix: DataFrame) -> DataFrame:
    """Add the share of the cohort that ordered in the month. The rate need not be monotonic."""
    share = rounded_ratio(F.col("active_retained_customers"), F.col(SIZE), 4)
    return matrix.withColumn("retention_rate", share.cast("double"))


def cumulative_margin(
    matrix: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Add the cohort's cumulative net margin. Refunds can make it decrease."""
    running_total = F.sum("period_net_margin").over(_age_window(keys))
    return matrix.withColumn("cumulative_net_margin", running_total.cast(TOTAL_TYPE))


def cumulative_margin_ltv(matrix: DataFrame) -> DataFrame:
    """Add the cumulative net margin per starting customer."""
    ltv = rounded_ratio(F.col("cumulative_net_margin"), F.col(SIZE), 2)
    return matrix.withColumn("cumulative_margin_ltv", ltv.cast(TOTAL_TYPE))


def capital_recovery(matrix: DataFrame) -> DataFrame:
    """Add the cumulative net margin minus the cohort's total acquisition cost."""
    balance = F.col("cumulative_net_margin") - (
        F.col(SIZE) * F.col("channel_cac")
    ).cast(TOTAL_TYPE)
    return matrix.withColumn("net_capital_recovery_dollars", balance.cast("double"))


def ltv_to_cac(matrix: DataFrame) -> DataFrame:
    """Add the LTV-to-CAC ratio, which is null unless CAC is positive."""
    cac = F.col("channel_cac")
    ratio = F.when(cac > 0, rounded_ratio(F.col("cumulative_margin_ltv"), cac, 2))
    return matrix.withColumn("cumulative_ltv_to_cac_ratio", ratio.cast("double"))


def payback_status(
    matrix: DataFrame, multiple: float = PROFITABLE_MULTIPLE
) -> DataFrame:
    """Add the payback status based on cumulative LTV and CAC."""
    status = classify_payback(
        F.col("cumulative_margin_ltv"), F.col("channel_cac"), multiple
    )
    return matrix.withColumn("payback_status", status)


def cohort_retention_payback(
    activity: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute cohort retention, cumulative margin and CAC payback for each month with orders."""
    return (
        build_cohort_matrix(activity, spend, keys)
        .transform(retention_rate)
        .transform(cumulative_margin, keys)
        .transform(cumulative_margin_ltv)
        .transform(capital_recovery)
        .transform(ltv_to_cac)
        .transform(payback_status)
        .select(
            "cohort_month",
            *keys,
            AGE,
            SIZE,
            "active_retained_customers",
            "retention_rate",
            "period_net_margin",
            "cumulative_net_margin",
            F.col("channel_cac").cast("double"),
            F.col("cumulative_margin_ltv").cast("double"),
            "net_capital_recovery_dollars",
            "cumulative_ltv_to_cac_ratio",
            "payback_status",
        )
    )


def densify_cohort_matrix(
    mart: DataFrame,
    cutoff: datetime = STUDY_CUTOFF,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return the mart with a row for every age up to the earlier of the horizon and cutoff month.

    Months without orders get zero activity and forward-filled cumulative values.
    """
    last_age = F.least(
        F.lead(AGE).over(_age_window(keys)) - 1,
        months_apart(F.col("cohort_month"), timestamp_literal(cutoff)),
        F.lit(horizon),
    )
    is_gap_month = F.col("framed_age") > F.col(AGE)
    zero_filled_cols = {
        name: F.when(is_gap_month, F.lit(0).cast(mart.schema[name].dataType)).otherwise(
            F.col(name)
        )
        for name in ("active_retained_customers", "retention_rate", "period_net_margin")
    }
    return (
        mart.withColumn("last_age", last_age)
        .filter(F.col(AGE) <= F.col("last_age"))
        .withColumn("framed_age", F.explode(F.sequence(AGE, "last_age")))
        .withColumns({**zero_filled_cols, AGE: F.col("framed_age")})
        .select(*mart.columns)
    )


def retention_heatmap(
    dense_matrix: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Pivot retention to one row per cohort and one column per age; unobserved ages are null."""
    ages = list(range(horizon + 1))
    return (
        dense_matrix.groupBy("cohort_month", *keys, SIZE)
        .pivot(AGE, ages)
        .agg(F.max("retention_rate"))
        .withColumnsRenamed({str(age): f"month_{age:02d}" for age in ages})
    )


def channel_payback_curve(
    dense_matrix: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute size-weighted LTV and CAC at each age across the cohorts that have reached it."""
    customers = F.sum(SIZE)
    cost = sum_money(
        (F.col(SIZE) * F.col("channel_cac").cast(TOTAL_TYPE)).cast(TOTAL_TYPE)
    )
    ltv = F.col("cumulative_ltv")
    ratio = F.col("ltv_to_cac_ratio")
    channel_window = Window.partitionBy(*keys).orderBy(AGE)
    return (
        dense_matrix.groupBy(*keys, AGE)
        .agg(
            F.count("*").alias("cohorts"),
            customers.alias("customers"),
            safe_divide(sum_money("cumulative_net_margin"), customers).alias(
                "cumulative_ltv"
            ),
            safe_divide(cost, customers).alias("weighted_cac"),
        )
        .withColumn("ltv_to_cac_ratio", ltv_to_cac_ratio(ltv, F.col("weighted_cac")))
        .withColumns(
            {
                "marginal_ltv": ltv - F.lag(ltv).over(channel_window),
                "marginal_ltv_to_cac": ratio - F.lag(ratio).over(channel_window),
            }
        )
    )


def extrapolate_cohort_matrix(
    dense_matrix: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Extrapolate recent cohorts to the age of their channel's oldest cohort to forecast payback.

    Unobserved months are imputed with the median margin per customer of older cohorts at that
    age. The median keeps an outlier, such as a wholesale account, from skewing the forecast.
    ``dense_matrix`` is read three times, so pass a materialized table.
    """
    margin_per_customer = safe_divide(F.col("period_net_margin"), F.col(SIZE))
    median_margins = dense_matrix.groupBy(*keys, AGE).agg(
        F.median(margin_per_customer).alias("typical")
    )
    observed_margins = dense_matrix.select(
        "cohort_month", *keys, AGE, margin_per_customer.alias("observed")
    )
    cumulative_ltv = F.sum(F.coalesce("observed", "typical")).over(_age_window(keys))
    return (
        dense_matrix.filter(F.col(AGE) == 0)
        .select("cohort_month", *keys, "channel_cac")
        .join(median_margins, list(keys))
        .join(observed_margins, ["cohort_month", *keys, AGE], "left")
        .select(
            "cohort_month",
            *keys,
            AGE,
            F.col("observed").isNull().alias("is_projected"),
            "channel_cac",
            cumulative_ltv.alias("cumulative_ltv"),
            ltv_to_cac_ratio(cumulative_ltv, F.col("channel_cac")).alias(
                "ltv_to_cac_ratio"
            ),
        )
    )


def payback_horizon(mart: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Return the age at which each cohort first recovered its CAC and whether payback reversed."""
    is_recovered = is_paid_back(F.col("cumulative_margin_ltv"), F.col("channel_cac"))
    first_recovered = F.min(F.when(is_recovered, F.col(AGE)))
    last_unrecovered = F.max(F.when(~is_recovered, F.col(AGE)))
    return mart.groupBy("cohort_month", *keys, "channel_cac").agg(
        first_recovered.alias("payback_month"),
        F.coalesce(last_unrecovered > first_recovered, F.lit(False)).alias(
            "payback_reversed"
        ),
        F.max(AGE).alias("latest_index"),
        F.max_by("cumulative_margin_ltv", AGE).alias("latest_ltv"),
    )
