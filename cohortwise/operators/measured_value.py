"""Valuation based on observed orders rather than manually entered assumptions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import ANNUAL_RATE, CHANNEL_KEYS, CHANNEL_COL, HORIZON_MONTHS
from cohortwise.functions.finance import discount_factor
from cohortwise.functions.money import coalesce_total, sum_money, sum_money_or_zero
from cohortwise.functions.numeric import array_sum, safe_divide
from cohortwise.operators import valuation
from cohortwise.operators.acquisition import monthly_channel_cac
from cohortwise.operators.cohorts import cohort_sizes
from cohortwise.operators.payback import AGE, SIZE
from cohortwise.operators.skew import join_dimension
from cohortwise.operators.valuation import MONTH
from cohortwise.sources.scratch import materialize


def channel_economics(
    activity: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute a plan's ``m0``, ``aov_margin`` and ``cac`` from cohort activity and spend."""
    is_first_month = F.col(AGE) == 0
    is_later_month = F.col(AGE) > 0
    margin = F.col("period_net_margin")
    customers = F.sum(F.when(is_first_month, F.col("active_retained_customers")))
    later_orders = F.zeroifnull(
        F.sum(F.when(is_later_month, F.col("orders_with_margin")))
    )
    return (
        activity.unionByName(
            spend.select(*keys, "marketing_spend"), allowMissingColumns=True
        )
        .dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            customers.alias("customers"),
            safe_divide(
                sum_money_or_zero(F.when(is_first_month, margin)), customers
            ).alias("m0"),
            later_orders.alias("later_orders"),
            F.zeroifnull(
                safe_divide(sum_money(F.when(is_later_month, margin)), later_orders)
            ).alias("aov_margin"),
            safe_divide(sum_money_or_zero("marketing_spend"), customers).alias("cac"),
        )
        .filter(F.col("customers") > 0)
    )


def empirical_dcf_ltv(
    activity: DataFrame,
    curves: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Discount the observed margin per active customer at each age, weighted by survival."""
    margins = activity.groupBy(*keys, F.col(AGE).alias(MONTH)).agg(
        safe_divide(
            sum_money("period_net_margin"), F.sum("active_retained_customers")
        ).alias("observed")
    )
    survival = F.col("survival_probability_s_t")
    mean_margin = F.zeroifnull("observed")
    return (
        curves.select(*keys, F.col("tenure_month_t").alias(MONTH), survival)
        .join(margins, [*keys, MONTH], "left")
        .withColumns(
            {
                "mean_margin": mean_margin,
                "expected_period_margin": mean_margin * survival,
            }
        )
        .transform(valuation.discount_cash_flows, annual_rate)
        .transform(valuation.cumulative_projection, keys)
        .drop("observed", "discount_factor")
    )


def fitted_dcf_projections(
    decay: DataFrame,
    economics: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Project LTV from a fitted Weibull decay and observed unit economics."""
    plans = decay.select(*keys, "shape", "base_rate", "hazard_mult").join(
        economics, list(keys)
    )
    return valuation.dcf_ltv_projections(
        plans, keys, horizon, annual_rate, rate=F.col("base_rate"), shape=F.col("shape")
    )


def customer_residual_value(
    subjects: DataFrame,
    spend: DataFrame,
    plans: DataFrame,
    horizon: int = HORIZON_MONTHS,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Value each customer as realized margin minus CAC plus the channel plan's residual DCF.

    Survival is conditional on current tenure, so the expected value is computed once per
    channel and tenure. ``subjects`` is read three times, so pass a materialized table.
    """
    monthly_cac = materialize(
        monthly_channel_cac(cohort_sizes(subjects), spend), "costs"
    )
    tenure = F.col("observed_duration_t").cast("double")
    discounted_residual_months = array_sum(
        F.sequence(F.lit(1), F.lit(horizon), F.lit(1)),
        lambda offset: F.exp(
            F.col("hazard_so_far") - valuation.plan_hazard(tenure + offset)
        )
        * discount_factor(offset, annual_rate),
    )
    join_keys = [CHANNEL_COL, "observed_duration_t"]
    expected_residuals = materialize(
        subjects.select(*join_keys)
        .distinct()
        .join(plans, CHANNEL_COL)
        .withColumn("hazard_so_far", valuation.plan_hazard(tenure))
        .select(
            *join_keys,
            (F.col("aov_margin") * discounted_residual_months).alias("expected"),
        ),
        "residuals",
    )
    residual = F.when(F.col("event_churned_e") == 1, 0.0).otherwise(F.col("expected"))
    net_value = (
        F.col("realized_margin") - F.col("allocated_cac") + F.col("residual_dcf")
    )
    return (
        join_dimension(subjects, monthly_cac, [CHANNEL_COL, "cohort_month"])
        .transform(join_dimension, expected_residuals, join_keys)
        .select(
            "customer_id",
            CHANNEL_COL,
            coalesce_total("lifetime_margin_total").alias("realized_margin"),
            F.zeroifnull("channel_cac").alias("allocated_cac"),
            residual.alias("residual_dcf"),
        )
        .withColumn("net_customer_value", net_value)
    )


def plan_vs_actual_ltv(
    dense_matrix: DataFrame, projection: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compare each cohort's actual LTV with its plan's undiscounted LTV at the same age."""
    planned = projection.select(
        *keys,
        F.col(MONTH).alias(AGE),
        F.col("cumulative_undiscounted_ltv").alias("planned_ltv"),
    )
    actual_ltv = safe_divide(F.col("cumulative_net_margin"), F.col(SIZE))
    return dense_matrix.join(planned, [*keys, AGE]).select(
        "cohort_month",
        *keys,
        AGE,
        actual_ltv.alias("actual_ltv"),
        "planned_ltv",
        (F.col("planned_ltv") - actual_ltv).alias("ltv_shortfall"),
        safe_divide(actual_ltv, F.col("planned_ltv")).alias("plan_attainment"),
    )
