"""Assign each marketing channel a portfolio role and a recommended action."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, PROFITABLE_MULTIPLE
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.functions.numeric import safe_divide
from cohortwise.operators.budget import scaled_margin

MIN_CUSTOMERS = 100
GROWTH_PERCENT = 25
DISCOUNT_CAP = 0.15

# A repeat rate below this fraction of the portfolio rate marks a channel as high churn.
HIGH_CHURN_INDEX = 0.85

CAP_DISCOUNTS = "cap first-order discounts"
PAY_ON_REPEAT = "pay on second orders"


def buyer_quality(subjects: DataFrame, keys: Sequence[str] = CHANNEL_KEYS) -> DataFrame:
    """Compute each channel's repeat rate, its index to the portfolio and deep-discount penalty."""
    is_deep_discount = F.coalesce(
        F.col("m0_discount_share") > DISCOUNT_CAP, F.lit(False)
    )
    # These unpartitioned windows run on aggregated data, with only one row per key.
    portfolio_rate = F.expr("sum(repeaters) OVER () / sum(customers) OVER ()")

    def mean_margin(condition: Column) -> Column:
        return safe_divide(
            sum_money_or_zero(F.when(condition, F.col("lifetime_margin_total"))),
            F.count_if(condition),
        )

    return (
        subjects.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("customers"),
            F.count_if(F.col("lifetime_orders_count") > 1).alias("repeaters"),
            (mean_margin(~is_deep_discount) - mean_margin(is_deep_discount)).alias(
                "deep_discount_penalty"
            ),
        )
        .withColumn("repeat_rate", F.col("repeaters") / F.col("customers"))
        .withColumn("repeat_index", safe_divide(F.col("repeat_rate"), portfolio_rate))
    )


def _recommendation_struct(
    role: str, action: str, budget_change_percent: int = 0
) -> Column:
    return F.struct(
        F.lit(role).alias("portfolio_role"),
        F.lit(action).alias("recommended_action"),
        F.lit(budget_change_percent).alias("budget_change_percent"),
    )


def _choose_recommendation(min_customers: int) -> Column:
    """Apply the first matching rule. Low CAC without repeat orders does not justify more budget."""
    ltv_to_cac = F.col("dcf_ltv_to_cac_ratio")
    repeat_index = F.col("repeat_index")
    is_unpaid = F.col("total_spend") <= 0
    is_unproven = (F.col("customers") < min_customers) | F.col("dcf_ltv").isNull()
    should_scale = (ltv_to_cac >= PROFITABLE_MULTIPLE) & (repeat_index >= 1)
    return (
        F.when(
            (F.col("customers") == 0) & ~is_unpaid,
            _recommendation_struct("no return", "stop spending", -100),
        )
        .when(is_unproven, _recommendation_struct("unproven", "gather more data"))
        .when(
            is_unpaid & (repeat_index >= 1),
            _recommendation_struct("core asset", "invest in unpaid reach"),
        )
        .when(
            is_unpaid,
            _recommendation_struct("repeat baseline", "re-engage existing buyers"),
        )
        .when(ltv_to_cac < 1, _recommendation_struct("unrecovered", PAY_ON_REPEAT))
        .when(
            repeat_index < HIGH_CHURN_INDEX,
            _recommendation_struct("high churn", PAY_ON_REPEAT),
        )
        .when(
            should_scale,
            _recommendation_struct("growth engine", "scale budget", GROWTH_PERCENT),
        )
        .when(
            F.col("deep_discount_penalty") > 0,
            _recommendation_struct("recovered", CAP_DISCOUNTS),
        )
        .otherwise(_recommendation_struct("recovered", "hold budget"))
    )


def portfolio_capital_actions(
    scorecard: DataFrame,
    subjects: DataFrame,
    spend: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    min_customers: int = MIN_CUSTOMERS,
) -> DataFrame:
    """Recommend an action for every channel with buyers or spend, and estimate its impact.

    ``expected_value_change`` is the discounted value gained from the budget change under
    diminishing returns, net of its cost. ``second_order_payout`` is the current CAC, capped at
    LTV, divided by the repeat rate. A channel with fewer buyers than ``min_customers`` is
    classified as unproven.
    """
    channel_spend = (
        spend.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(sum_money_or_zero("marketing_spend").alias("total_spend"))
    )
    action = F.col("advice.recommended_action")
    budget_change = F.col("advice.budget_change_percent") / 100
    total_ltv = F.zeroifnull("dcf_ltv") * F.col("customers")
    net_gain = (
        scaled_margin(total_ltv, 1 + budget_change)
        - total_ltv
        - F.col("total_spend") * budget_change
    )
    capped_cac = F.greatest(F.least("blended_cac", "dcf_ltv"), F.lit(0.0))
    payout = F.when(
        action == PAY_ON_REPEAT, safe_divide(capped_cac, F.col("repeat_rate"))
    )
    return (
        buyer_quality(subjects, keys)
        .join(channel_spend, list(keys), "full")
        .join(scorecard, list(keys), "left")
        .fillna(0, ["customers", "total_spend"])
        .withColumn("advice", _choose_recommendation(min_customers))
        .select(
            *keys,
            "customers",
            "total_spend",
            "blended_cac",
            "dcf_ltv",
            "dcf_ltv_to_cac_ratio",
            "payback_month",
            "repeat_rate",
            "deep_discount_penalty",
            "advice.*",
            net_gain.alias("expected_value_change"),
            F.when(action == CAP_DISCOUNTS, DISCOUNT_CAP).alias("discount_cap"),
            payout.alias("second_order_payout"),
        )
    )
