"""Customer-level prediction models, trained on historical data and scored on a later period.

Every scoring function also returns a ``baseline`` column with a simple heuristic prediction.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL, INACTIVE_DAYS, STUDY_CUTOFF
from cohortwise.functions.dates import (
    MICROS_PER_DAY,
    days_interval,
    timestamp_literal,
    micros_between,
)
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.functions.numeric import safe_divide, integer_divide
from cohortwise.models.regression import CLIPPED_SHARE, clip, coarse_percentile, fit_glm
from cohortwise.operators.skew import join_dimension
from cohortwise.sources.scratch import materialize

ORDER_FEATURES = ("log_value", "discount_share")
EARLY_FEATURES = (*ORDER_FEATURES, "log_orders", "last_seen")
HISTORY_FEATURES = (
    *ORDER_FEATURES,
    "idle_share",
    "log_idle",
    "log_tenure",
    "log_orders",
    "log_recent_orders",
    "log_missed_orders",
)

TARGET_CAP_QUANTILE = 0.995


def _order_features() -> dict[str, Column]:
    discount_share = F.zeroifnull(
        safe_divide(F.col("discount_amount"), F.col("gross_order_value"))
    )
    return {
        "log_value": F.log1p("gross_order_value"),
        "discount_share": clip(discount_share, 0.0, 1.0),
    }


def build_churn_examples(
    customers: DataFrame,
    orders: DataFrame,
    snapshot: datetime,
    inactive_days: int = INACTIVE_DAYS,
) -> DataFrame:
    """Build examples for customers active at the snapshot (``period`` 0) and each earlier period end.

    Periods are ``inactive_days`` long, so all snapshots share one aggregation of the orders.
    Features use the periods to date, and ``churned`` is 1 if the next period has no order.
    """
    period_micros = inactive_days * MICROS_PER_DAY
    offset = micros_between(timestamp_literal(snapshot), F.col("order_timestamp"))
    order_period = integer_divide(
        offset + F.pmod(-offset, period_micros), period_micros
    )
    customer_window = Window.partitionBy("customer_id").orderBy("ordered_in")
    history = (
        orders.groupBy("customer_id", order_period.alias("ordered_in"))
        .agg(
            F.count("*").alias("recent"),
            F.min(offset).alias("first"),
            F.max(offset).alias("last"),
            *[F.sum(value).alias(name) for name, value in _order_features().items()],
        )
        .join(customers, "customer_id")
        .withColumns(
            {
                "ordered_next": F.lead("ordered_in").over(customer_window),
                "first": F.min("first").over(customer_window),
                "orders": F.sum("recent").over(customer_window),
                **{name: F.sum(name).over(customer_window) for name in ORDER_FEATURES},
            }
        )
    )
    period = F.col("period")
    next_order_period = F.col("ordered_next")
    recency = period * period_micros - F.col("last")
    tenure = period * period_micros - F.col("first")
    # A customer who orders exactly at the end of a period still counts as active one period later.
    return (
        history.withColumn(
            "period", F.explode(F.array("ordered_in", F.col("ordered_in") + 1))
        )
        .filter(
            (period <= 0)
            & (recency <= period_micros)
            & ~next_order_period.eqNullSafe(period)
        )
        .select(
            "customer_id",
            CHANNEL_COL,
            period,
            (~next_order_period.eqNullSafe(period + 1)).cast("int").alias("churned"),
            *[(F.col(name) / F.col("orders")).alias(name) for name in ORDER_FEATURES],
            (recency / period_micros).alias("idle_share"),
            F.log1p(recency / MICROS_PER_DAY).alias("log_idle"),
            F.log1p(tenure / MICROS_PER_DAY).alias("log_tenure"),
            F.log("orders").alias("log_orders"),
            F.log("recent").alias("log_recent_orders"),
            F.log1p(recency / (tenure + period_micros / 3) * F.col("orders")).alias(
                "log_missed_orders"
            ),
        )
    )


def predict_churn(
    examples: DataFrame, clipped_share: float = CLIPPED_SHARE
) -> DataFrame:
    """Predict churn at the snapshot, training on earlier periods whose labels were known by then."""
    examples = materialize(examples, "churn-examples")
    train_df = examples.filter(F.col("period") < 0)
    model = fit_glm(
        train_df, F.col("churned"), HISTORY_FEATURES, "binomial", clipped_share
    )
    scored = model.predict(examples.filter(F.col("period") == 0), "churn_probability")
    baseline = F.col("idle_share").alias("baseline")
    return scored.select(
        "customer_id", CHANNEL_COL, "churned", "churn_probability", baseline
    )


def build_new_buyer_examples(
    order_histories: DataFrame,
    reorder_days: int = INACTIVE_DAYS,
    early_days: int = 30,
    year_days: int = 365,
) -> DataFrame:
    """Build one row per buyer with first-order features, early-activity features and labels."""
    age = F.col("order_timestamp") - F.col("first_order_timestamp")
    is_first = F.col("customer_order_sequence") == 1
    is_early = age < days_interval(early_days)
    margin = F.col("gross_contribution_margin")
    return order_histories.groupBy(
        "customer_id", CHANNEL_COL, "first_order_timestamp"
    ).agg(
        *[
            F.max(F.when(is_first, value)).alias(name)
            for name, value in _order_features().items()
        ],
        F.log(F.count_if(is_early)).alias("log_orders"),
        (
            F.max(F.when(is_early, integer_divide(age, days_interval(1)))) / early_days
        ).alias("last_seen"),
        F.bool_or(~is_first & (age <= days_interval(reorder_days)))
        .cast("int")
        .alias("reordered"),
        sum_money_or_zero(F.when(is_early, margin)).alias("early_margin"),
        sum_money_or_zero(F.when(age < days_interval(year_days), margin)).alias(
            "first_year_margin"
        ),
    )


def _train_test_split(
    examples: DataFrame, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    materialized = materialize(examples, "buyer-examples")
    is_train = F.col("first_order_timestamp") < timestamp_literal(train_before)
    return materialized.filter(is_train), materialized.filter(~is_train)


def predict_second_order(
    examples: DataFrame,
    train_before: datetime,
    cutoff: datetime = STUDY_CUTOFF,
    reorder_days: int = INACTIVE_DAYS,
    clipped_share: float = CLIPPED_SHARE,
) -> DataFrame:
    """Predict test-set reorders from first-order features, with the channel's reorder rate as baseline.

    ``reordered`` is null for buyers whose ``reorder_days`` window extends past the cutoff.
    """
    train_df, test_df = _train_test_split(examples, train_before)
    model = fit_glm(
        train_df, F.col("reordered"), ORDER_FEATURES, "binomial", clipped_share
    )
    scored = model.predict(test_df, "reorder_probability")
    channel_rates = train_df.groupBy(CHANNEL_COL).agg(
        F.avg("reordered").alias("channel_share")
    )
    overall_rate = F.lit(train_df.agg(F.avg("reordered")).first()[0]).cast("double")
    is_observed = F.col("first_order_timestamp") + days_interval(
        reorder_days
    ) <= timestamp_literal(cutoff)
    return join_dimension(scored, channel_rates, [CHANNEL_COL]).select(
        "customer_id",
        CHANNEL_COL,
        F.when(is_observed, F.col("reordered")).alias("reordered"),
        "reorder_probability",
        F.coalesce("channel_share", overall_rate).alias("baseline"),
    )


def predict_first_year_margin(
    examples: DataFrame,
    train_before: datetime,
    observed_before: datetime,
    target_cap_quantile: float = TARGET_CAP_QUANTILE,
    clipped_share: float = CLIPPED_SHARE,
) -> DataFrame:
    """Predict test-set first-year margin as early margin plus a remainder modelled on early activity.

    Remaining gains and losses are modelled separately, so the remainder can be positive or negative.
    Training targets are clipped at ``target_cap_quantile``.

    The baseline adds a constant: the mean training remainder, with values capped at the 99th
    percentile. ``first_year_margin`` is null for first orders at or after ``observed_before``.
    """
    train_df, test_df = _train_test_split(examples, train_before)
    remaining_margin = (F.col("first_year_margin") - F.col("early_margin")).cast(
        "double"
    )
    target_cap, baseline_cap = train_df.agg(
        F.expm1(
            coarse_percentile(F.log1p(F.abs(remaining_margin)), target_cap_quantile)
        ),
        F.percentile_approx(remaining_margin, 0.99),
    ).first()
    for name, amount in (("gain", remaining_margin), ("loss", -remaining_margin)):
        model = fit_glm(
            train_df,
            clip(amount, 0.0, target_cap),
            EARLY_FEATURES,
            "poisson",
            clipped_share,
        )
        test_df = model.predict(test_df, name)
    mean_remaining_margin = (
        train_df.agg(F.avg(F.least(remaining_margin, F.lit(baseline_cap)))).first()[0]
        or 0.0
    )
    is_observed = F.col("first_order_timestamp") < timestamp_literal(observed_before)
    return test_df.select(
        "customer_id",
        CHANNEL_COL,
        "early_margin",
        F.when(is_observed, F.col("first_year_margin")).alias("first_year_margin"),
        (F.col("early_margin") + F.col("gain") - F.col("loss")).alias(
            "predicted_margin"
        ),
        (F.col("early_margin") + mean_remaining_margin).alias("baseline"),
    )
