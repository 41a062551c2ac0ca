"""Marketing budgets under diminishing returns: margin grows as a power of spend."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, SPEND_ELASTICITY
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.functions.numeric import safe_divide
from cohortwise.operators.acquisition import monthly_channel_cac

BUDGET_PERCENTS = (50, 75, 100, 125, 150, 200)


def scaled_margin(
    margin: Column, spend_factor: Column, elasticity: float = SPEND_ELASTICITY
) -> Column:
    """Return the projected margin when spend is multiplied by ``spend_factor``."""
    return margin.cast("double") * F.pow(spend_factor, elasticity)


def aggregate_spend_and_margin(
    cohorts: DataFrame, spend: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Sum spend and margin per channel from cohort totals and spend records."""
    combined = cohorts.select(*keys, "cohort_margin").unionByName(
        spend.select(*keys, "marketing_spend"), allowMissingColumns=True
    )
    return (
        combined.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            sum_money_or_zero("marketing_spend").alias("base_spend"),
            sum_money_or_zero("cohort_margin").alias("base_margin"),
        )
    )


def spend_response(
    cohorts: DataFrame,
    spend: DataFrame,
    budget_percents: Sequence[int] = BUDGET_PERCENTS,
    keys: Sequence[str] = CHANNEL_KEYS,
    elasticity: float = SPEND_ELASTICITY,
) -> DataFrame:
    """Simulate each channel's margin and marginal return on ad spend (ROAS) at scaled budgets."""
    base_spend = F.col("base_spend")
    base_margin = F.col("base_margin")
    spend_factor = F.col("budget_percent") / 100
    new_spend = base_spend * spend_factor
    new_margin = F.when(
        base_spend > 0, scaled_margin(base_margin, spend_factor, elasticity)
    )
    return (
        aggregate_spend_and_margin(cohorts, spend, keys)
        .withColumn("budget_percent", F.explode(F.lit(list(budget_percents))))
        .select(
            *keys,
            "budget_percent",
            base_spend,
            base_margin,
            new_spend.alias("simulated_spend"),
            new_margin.alias("simulated_margin"),
            safe_divide(new_margin - base_margin, new_spend - base_spend).alias(
                "marginal_roas"
            ),
        )
    )


def reallocate_budget(
    cohorts: DataFrame,
    spend: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    elasticity: float = SPEND_ELASTICITY,
) -> DataFrame:
    """Reallocate monthly budgets to maximize margin across channels with positive spend and margin.

    At the optimum all marginal returns are equal. For a response curve a * x^e, each
    channel's share is proportional to a^(1 / (1 - e)), so no solver is needed.
    """
    if not 0 < elasticity < 1:
        raise ValueError("a unique optimum needs an elasticity between 0 and 1")
    base_spend = F.col("base_spend")
    base_margin = F.col("base_margin")
    month_window = Window.partitionBy("cohort_month")
    efficiency = base_margin / F.pow(base_spend, elasticity)
    weight = F.pow(
        efficiency / F.max(efficiency).over(month_window), 1 / (1 - elasticity)
    )
    budget = F.sum(base_spend).over(month_window)
    optimal_margin = scaled_margin(
        base_margin, F.col("optimal_spend") / base_spend, elasticity
    )
    return (
        monthly_channel_cac(cohorts, spend, keys)
        .select(
            "cohort_month",
            *keys,
            F.col("total_marketing_spend").alias("base_spend"),
            F.col("cohort_margin").alias("base_margin"),
        )
        .filter((base_spend > 0) & (base_margin > 0))
        .withColumn("weight", weight)
        .withColumn(
            "optimal_spend",
            budget * F.col("weight") / F.sum("weight").over(month_window),
        )
        .withColumn("optimal_margin", optimal_margin)
        .withColumn(
            "marginal_roas",
            elasticity * F.sum("optimal_margin").over(month_window) / budget,
        )
        .drop("weight")
    )
