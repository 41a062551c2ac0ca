"""Covariate, channel and customer reports and goodness-of-fit diagnostics for a fitted Cox model."""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, HORIZON_MONTHS
from cohortwise.functions.numeric import cast_or_fail, search_sorted
from cohortwise.models.cox import NUMERIC_COVARIATES, SINGULARITY_THRESHOLD, CoxModel
from cohortwise.models.kaplan_meier import DURATION, EVENT
from cohortwise.operators.order_statistics import compute_concordance, with_score_bands
from cohortwise.operators.skew import spread_out
from cohortwise.sources.tables import create_local_df


def neg_log2_p_value(z: float) -> float:
    """Return -log2 of the two-sided normal p-value. The result is finite for every z."""
    x = abs(z) / math.sqrt(2)
    if x < 25:
        return abs(math.log2(math.erfc(x)))
    # erfc is close to underflow here, and its asymptotic expansion is accurate enough.
    series = 1 - 1 / (2 * x**2) + 3 / (4 * x**4) - 15 / (8 * x**6)
    return (x**2 + math.log(x * math.sqrt(math.pi) / series)) / math.log(2)


def cox_hazard_summary(spark: SparkSession, model: CoxModel) -> DataFrame:
    """Return each covariate's coefficient, hazard ratio and Wald test, or nulls if it was constant."""
    results = {}
    for name, coef, std_error in zip(model.fitted, model.coef, model.standard_errors()):
        neg_log2_p = neg_log2_p_value(coef / std_error)
        results[name] = (coef, np.exp(coef), std_error, 2.0**-neg_log2_p, neg_log2_p)
    return create_local_df(
        spark,
        [(name, *results.get(name, [None] * 5)) for name in model.covariates],
        """covariate string, coef double, hazard_ratio_exp_coef double, se_coef double, p double,
        neg_log2_p double""",
    )


def cox_proportionality_check(spark: SparkSession, model: CoxModel) -> DataFrame:
    """Run a score test on each covariate for an effect that varies linearly with tenure.

    The interaction term is the covariate times t, so its derivatives are the fitted per-duration
    terms weighted by t. No further pass over the subjects is needed.
    """
    terms = model.likelihood
    scores = terms.times @ terms.gradients
    base_info, cross_info, interaction_info = (
        np.tensordot(terms.times**power, terms.informations, 1) for power in range(3)
    )
    efficient_info = np.diag(
        interaction_info - cross_info @ np.linalg.solve(base_info, cross_info)
    )
    tolerances = SINGULARITY_THRESHOLD * np.diag(
        np.tensordot(terms.times**2, terms.second_moments, 1)
    )
    results = {
        name: (score**2 / information, score / information / scale)
        for name, score, information, tolerance, scale in zip(
            model.fitted, scores, efficient_info, tolerances, model.scales
        )
        if information > tolerance
    }
    return create_local_df(
        spark,
        [(name, *results.get(name, [None] * 2)) for name in model.covariates],
        "covariate string, chi_square double, drift_per_month double",
    )


def cox_adjusted_curves(
    design: DataFrame,
    model: CoxModel,
    keys: Sequence[str] = CHANNEL_KEYS,
    averaged_cols: Sequence[str] = NUMERIC_COVARIATES,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Compute each group's survival curve with ``averaged_cols`` held at their overall means.

    The baseline cumulative hazard column refers to a subject whose covariates are all 0.
    """
    means = dict(zip(model.fitted, model.means.tolist()))
    mean_literals = {
        name: F.lit(mean) for name, mean in means.items() if name in averaged_cols
    }
    indicators = [name for name in model.fitted if name not in averaged_cols]
    hazard = model.cumulative_hazard(F.col("tenure_month_t"))
    return (
        design.select(*keys, *indicators)
        .distinct()
        .withColumns(mean_literals)
        .withColumn("tenure_month_t", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
        .select(
            *keys,
            "tenure_month_t",
            (hazard * math.exp(model.score_at(0.0))).alias(
                "baseline_cumulative_hazard"
            ),
            F.exp(-hazard * F.exp(model.score())).alias("adjusted_survival"),
        )
    )


def cox_customer_risk(
    design: DataFrame,
    model: CoxModel,
    keys: Sequence[str] = CHANNEL_KEYS,
    months_ahead: int = 3,
) -> DataFrame:
    """Compute each active customer's relative risk and churn probability within ``months_ahead``."""
    tenure, score = F.col(DURATION), model.score()
    hazard_increment = model.cumulative_hazard(
        tenure + months_ahead
    ) - model.cumulative_hazard(tenure)
    return design.filter(F.col(EVENT) == 0).select(
        "customer_id",
        *keys,
        tenure,
        F.exp(score - model.score_at(model.means)).alias("risk_multiplier"),
        F.abs(F.expm1(-hazard_increment * F.exp(score))).alias(
            f"churn_probability_{months_ahead}m"
        ),
    )


def cox_concordance(
    design: DataFrame, model: CoxModel, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute the exact Harrell's C-index per group over all comparable pairs of fitted subjects.

    Each subject gets an exit rank: odd for each churn time, and the next even number for subjects
    censored from then on. A churned subject is comparable with every subject of higher rank.
    Two ranks first differ in exactly one bit, so pairs partition into one stratum per bit and
    shared prefix. All case-control pairs in a stratum are comparable, so running sums count them.
    """
    churn_times = model.likelihood.times.tolist()
    bit_positions = list(range(max(1, (2 * len(churn_times)).bit_length())))
    exit_rank = 2 * search_sorted(F.col(DURATION).cast("double"), churn_times) - F.col(
        EVENT
    )
    is_control = F.getbit("exit", "bit") == 1
    strata = (
        with_score_bands(design.withColumn("score", model.score()))
        .groupBy(*keys, "band", "score", DURATION, EVENT)
        .count()
        .transform(spread_out, [*keys, "band"])
        .withColumn("exit", exit_rank)
        .withColumn("bit", F.explode(F.lit(bit_positions)))
        .filter(is_control | (F.col(EVENT) == 1))
        .withColumns(
            {
                "prefix": F.expr("shiftright(exit, bit + 1)"),
                "cases": F.when(is_control, 0).otherwise(F.col("count")),
                "controls": F.when(is_control, F.col("count")).otherwise(0),
            }
        )
    )
    return (
        design.groupBy(*keys)
        .agg(F.count("*").alias("customers"))
        .join(compute_concordance(strata, keys, ["bit", "prefix"]), list(keys), "left")
        .select(
            *keys,
            "customers",
            cast_or_fail(F.zeroifnull("pairs"), "bigint", "comparable_pairs"),
            "concordance",
        )
    )
