"""Channel valuation from fitted retention decay and observed margins, as of today or a past cutoff."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import ANNUAL_RATE, CHANNEL_COL
from cohortwise.functions.dates import timestamp_literal, months_apart
from cohortwise.functions.finance import discount_factor, ltv_to_cac_ratio
from cohortwise.functions.money import sum_money
from cohortwise.functions.numeric import safe_divide
from cohortwise.models.kaplan_meier import DURATION, EVENT, life_table
from cohortwise.models.weibull import fit_weibull
from cohortwise.operators import cohorts, lifetimes, measured_value
from cohortwise.operators.payback import AGE
from cohortwise.operators.valuation import MONTH
from cohortwise.sources.schemas import STAGED_SPEND
from cohortwise.sources.scratch import materialize
from cohortwise.sources.tables import create_local_df

# Number of monthly cohorts after the cutoff used to backtest a projection.
TEST_MONTHS = 3

_ACTIVE = "active_retained_customers"
_CUSTOMER_MONTH_KEYS = ("customer_id", CHANNEL_COL, "cohort_month", AGE)


def build_activity_and_life_table(
    buyer_months: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Build cohort activity and the life table in one pass over ``buyer_months``.

    Activity is also grouped by duration and event, so its rows at age 0 give the subject counts.
    """
    months = lifetimes.attach_lifetimes_to_months(buyer_months, cutoff)
    keys = [CHANNEL_COL, DURATION, EVENT]
    aggregated = cohorts.cohort_activity(months, keys).select(
        *keys, AGE, _ACTIVE, "orders_with_margin", "period_net_margin"
    )
    activity = materialize(aggregated, "activity")
    return activity, life_table(activity.filter(F.col(AGE) == 0), weight=F.col(_ACTIVE))


def project_channel_value(
    activity: DataFrame,
    decay: DataFrame,
    spend: DataFrame,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Project discounted lifetime value for each channel that has a fitted ``decay``."""
    economics = measured_value.channel_economics(activity, spend)
    return measured_value.fitted_dcf_projections(
        decay, economics, annual_rate=annual_rate
    )


def split_months_at_cutoffs(
    customers: DataFrame, orders: DataFrame, cutoffs: Sequence[datetime]
) -> DataFrame:
    """Aggregate orders by customer and month, split at each cutoff so all cutoffs share one aggregation."""
    cutoffs_passed = sum(
        (F.col("order_timestamp") > timestamp_literal(cutoff)).cast("int")
        for cutoff in cutoffs
    )
    partial_months = cohorts.aggregate_customer_months(
        orders.withColumn("passed", F.lit(cutoffs_passed)), carry=["passed"]
    )
    metric_cols = (
        "first_in_month",
        "last_in_month",
        *cohorts.PERIOD_COUNTS,
        "period_net_margin",
    )
    return cohorts.attach_cohorts_to_months(partial_months, customers).select(
        *_CUSTOMER_MONTH_KEYS, *metric_cols
    )


def _merge_partial_months(partial_months: DataFrame) -> DataFrame:
    return (
        partial_months.repartition("customer_id")
        .groupBy(*_CUSTOMER_MONTH_KEYS)
        .agg(
            F.min("first_in_month").alias("first_in_month"),
            F.max("last_in_month").alias("last_in_month"),
            *[F.sum(name).alias(name) for name in cohorts.PERIOD_COUNTS],
            sum_money("period_net_margin").alias("period_net_margin"),
        )
    )


def compute_realised_activity(partial_months: DataFrame) -> DataFrame:
    """Compute cohort activity from the full output of ``split_months_at_cutoffs``, ignoring cutoffs."""
    return cohorts.cohort_activity(_merge_partial_months(partial_months))


def backtest(
    partial_months: DataFrame,
    realised: DataFrame,
    cutoff: datetime,
    today: datetime,
    annual_rate: float,
) -> DataFrame:
    """Compare channel value projected from orders up to ``cutoff`` with the next cohorts' actuals.

    The horizon is limited to the months observed for the youngest test cohort as of ``today``.
    Returns no rows if no customer had churned. Raises ``FitError`` if the decay has no finite fit.
    """
    training_months = _merge_partial_months(
        partial_months.filter(F.col("last_in_month") <= timestamp_literal(cutoff))
    )
    activity, table = build_activity_and_life_table(training_months, cutoff)
    decay = fit_weibull(table)
    empty_spend = create_local_df(partial_months.sparkSession, [], STAGED_SPEND)
    projection = project_channel_value(activity, decay, empty_spend, annual_rate)
    observed_months = months_apart(
        timestamp_literal(cutoff).cast("date"), timestamp_literal(today).cast("date")
    )
    months_after_cutoff = months_apart(
        timestamp_literal(cutoff).cast("date"), F.col("cohort_month")
    )

    customer_count = F.zeroifnull(F.sum(F.when(F.col(AGE) == 0, F.col(_ACTIVE))))
    discounted_margin = F.col("period_net_margin") * discount_factor(
        F.col(AGE), annual_rate
    )
    cumulative_margin = F.zeroifnull(
        F.sum(F.when(F.col(AGE) <= F.col(MONTH), discounted_margin))
    )
    attainment = ltv_to_cac_ratio(F.col("actual_dcf_ltv"), F.col("projected_dcf_ltv"))
    return (
        projection.filter(F.col(MONTH) <= observed_months - TEST_MONTHS)
        .join(decay, CHANNEL_COL)
        .join(
            realised.filter(months_after_cutoff.between(1, TEST_MONTHS)),
            CHANNEL_COL,
            "left",
        )
        .groupBy(
            timestamp_literal(cutoff).cast("date").alias("cutoff_date"),
            CHANNEL_COL,
            MONTH,
            F.col("customers").alias("fitted_customers"),
            "churned_customers",
            F.col("cumulative_dcf_ltv").alias("projected_dcf_ltv"),
        )
        .agg(
            customer_count.alias("test_customers"),
            safe_divide(cumulative_margin, customer_count).alias("actual_dcf_ltv"),
        )
        .withColumn("attainment", attainment)
    )
