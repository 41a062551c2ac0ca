"""Stress tests of plans under different cost-of-capital and margin scenarios.

Only totals are reported, so monthly values stay in an array instead of being exploded into rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, HORIZON_MONTHS
from cohortwise.functions.finance import discount_factor, ltv_to_cac_ratio
from cohortwise.functions.numeric import array_sum, is_finite, iterate
from cohortwise.operators.skew import get_shuffle_partitions, spread_out
from cohortwise.operators.valuation import plan_hazard

# Floating-point tolerance: a total this close to the acquisition cost counts as paid back.
PAYBACK_TOLERANCE = 1e-9
MAX_INLINE_SCENARIOS = 1000
NEWTON_STEPS = 20
NEWTON_TOLERANCE = 1e-10


def _future_months(horizon: int) -> Column:
    return F.sequence(F.lit(1), F.lit(horizon), F.lit(1))


def _future_margins(horizon: int) -> Column:
    """Return an array of a plan's expected margins for months 1 to ``horizon``."""
    return F.transform(
        _future_months(horizon),
        lambda month: F.exp(-plan_hazard(month)) * F.col("aov_margin"),
    )


def _cross_join_scenarios(
    plans: DataFrame, scenarios: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cross join plans with scenarios, inlining small sets and replicating large ones per shard."""
    if scenarios.count() <= MAX_INLINE_SCENARIOS:
        return plans.select(
            "*", F.inline(scenarios.agg(F.collect_list(F.struct("*"))).scalar())
        )
    num_shards = get_shuffle_partitions(plans)
    replicated_scenarios = scenarios.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    )
    sharded_plans = plans.withColumn("shard", F.pmod(F.hash(*keys), F.lit(num_shards)))
    return sharded_plans.join(replicated_scenarios, "shard").drop("shard")


def scenario_valuation(
    plans: DataFrame,
    scenarios: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute each plan's LTV and payback for each valid hurdle rate and margin multiplier pair."""
    hurdle_rate, multiplier, cac = map(
        F.col, ("wacc_hurdle_rate", "margin_multiplier", "cac")
    )
    discount_factors = F.transform(
        _future_months(horizon), lambda month: discount_factor(month, hurdle_rate)
    )
    valid_scenarios = scenarios.filter(
        is_finite(hurdle_rate) & is_finite(multiplier) & (hurdle_rate > -1)
    )

    def discount_margin(month: Column | int) -> Column:
        return F.element_at("margins", month) * F.element_at("factors", month)

    def update_balance(balance: Column, month: Column) -> Column:
        """Return the unrecovered CAC after ``month``, or the negated payback month if recovered."""
        cash_flow = discount_margin(month) * multiplier
        return (
            F.when(balance <= 0, balance)
            .when(cash_flow >= balance, -month)
            .otherwise(balance - cash_flow)
        )

    initial_balance = F.when(
        cac > 0, cac - PAYBACK_TOLERANCE - F.col("m0") * multiplier
    )
    payback_month = F.aggregate(
        _future_months(horizon),
        F.greatest(initial_balance, F.lit(0.0)),
        update_balance,
        lambda balance: F.when(balance <= 0, -balance).cast("int"),
    )
    # Unroll the sum so that it uses codegen; F.aggregate over the arrays would be interpreted.
    dcf_ltv = sum(map(discount_margin, range(1, horizon + 1)), F.col("m0")) * multiplier
    return (
        spread_out(plans, keys)
        .withColumn("margins", _future_margins(horizon))
        .withColumn(
            "nominal",
            F.aggregate("margins", "m0", lambda total, margin: total + margin),
        )
        .transform(
            _cross_join_scenarios,
            valid_scenarios.withColumn("factors", discount_factors),
            keys,
        )
        .withColumn("dcf_ltv", dcf_ltv)
        .select(
            *keys,
            "param_id",
            (F.col("nominal") * multiplier).alias("nominal_ltv"),
            "dcf_ltv",
            ltv_to_cac_ratio(F.col("dcf_ltv"), cac).alias("dcf_ltv_to_cac_ratio"),
            payback_month.alias("dcf_payback_month"),
        )
    )


def capital_at_risk(
    valuations: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Aggregate valuations by scenario and key. Requires ``planned_customers`` and ``cac`` columns.

    Capital at risk is the unrecovered acquisition cost of loss-making plans. It is not offset by
    the surplus of profitable plans.
    """
    planned_customers = F.col("planned_customers")
    cac = F.col("cac")
    dcf_ltv = F.col("dcf_ltv")
    return valuations.groupBy("param_id", *keys).agg(
        F.count("*").alias("segments"),
        F.count_if(F.col("dcf_payback_month").isNull()).alias("unrecovered_segments"),
        F.sum(planned_customers * cac).alias("acquisition_cost"),
        F.sum(planned_customers * (dcf_ltv - cac)).alias("net_present_value"),
        F.sum(planned_customers * F.greatest(cac - dcf_ltv, F.lit(0.0))).alias(
            "capital_at_risk"
        ),
    )


def _solve_discount_factor(target_pv: Column, margins: Column) -> Column:
    """Solve for the monthly discount factor that gives ``margins`` the present value ``target_pv``.

    ``margins`` holds the future margins in reverse month order. Log present value is convex and
    nearly linear in the log of the factor, so Newton's method in log space descends from 1 to the
    root in a few iterations, however small the root is. The job fails if the factor is still
    decreasing at the last iteration, rather than returning an unconverged result.
    """

    def make_pair(first: Column, second: Column) -> Column:
        return F.struct(first.alias("first"), second.alias("second"))

    def is_decreasing(state: Column) -> Column:
        return state["second"] > state["first"] * (1 + NEWTON_TOLERANCE)

    def get_root_or_raise(state: Column) -> Column:
        convergence_error = F.raise_error(
            f"a break-even rate did not converge in {NEWTON_STEPS} steps"
        )
        return F.when(is_decreasing(state), convergence_error).otherwise(state["first"])

    def newton_step(state: Column) -> Column:
        factor = state["first"]

        def accumulate_pv(acc: Column, margin: Column) -> Column:
            pv = (acc["first"] + margin) * factor
            return make_pair(pv, acc["second"] * factor + pv)

        def update_factor(acc: Column) -> Column:
            pv, time_weighted_pv = acc["first"], acc["second"]
            return make_pair(
                factor * F.pow(target_pv / pv, pv / time_weighted_pv), factor
            )

        next_state = F.aggregate(
            margins, make_pair(F.lit(0.0), F.lit(0.0)), accumulate_pv, update_factor
        )
        return F.when(is_decreasing(state), next_state).otherwise(state)

    return iterate(
        make_pair(F.lit(1.0), F.lit(2.0)), newton_step, NEWTON_STEPS, get_root_or_raise
    )


def breakeven_hurdle_rate(
    plans: DataFrame, keys: Sequence[str] = CHANNEL_KEYS, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Compute each plan's break-even cost of capital (internal rate of return), if one exists."""
    cac = F.col("cac")
    initial_margin = F.col("m0")
    margins = F.col("margins")
    outcome = (
        F.when(cac <= 0, "no_cost")
        .when(initial_margin >= cac, "immediate")
        .when(
            initial_margin + array_sum(margins, lambda margin: margin) <= cac, "never"
        )
        .otherwise("solved")
    )
    has_unrecovered_cac = (cac > 0) & (initial_margin < cac)
    growth_factor = F.when(
        F.col("outcome") == "solved",
        1 / _solve_discount_factor(cac - initial_margin, margins),
    )
    return (
        spread_out(plans, keys)
        .withColumn(
            "margins", F.when(has_unrecovered_cac, F.reverse(_future_margins(horizon)))
        )
        .withColumn("outcome", outcome)
        .withColumn("growth", growth_factor)
        .select(
            *keys,
            "outcome",
            (F.col("growth") - 1).alias("monthly_rate"),
            (F.col("growth") ** 12 - 1).alias("annual_rate"),
        )
    )
