"""Survival analysis queries: Kaplan-Meier, Weibull and Cox models of churn."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import CHANNEL_KEYS, CHANNEL_COL
from cohortwise.models import cox, cox_reports, weibull
from cohortwise.models import kaplan_meier as product_limit
from cohortwise.plans.layers import Layers
from cohortwise.sources.scratch import materialize

COHORT_KEYS = ("cohort_month", CHANNEL_COL)


def _build_life_table(
    spark: SparkSession, data_dir: str, keys: tuple = CHANNEL_KEYS
) -> DataFrame:
    return product_limit.life_table(Layers.from_parquet(spark, data_dir).subjects, keys)


def _fit_cox_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, cox.CoxModel]:
    subjects = Layers.from_parquet(spark, data_dir).survival_input
    design_matrix = materialize(cox.cox_design_matrix(subjects), "cox-design")
    return design_matrix, cox.fit_cox(design_matrix)


def kaplan_meier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's Kaplan-Meier table, with one row per observed duration."""
    return product_limit.kaplan_meier(_build_life_table(spark, data_dir))


def kaplan_meier_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's survival at months 0 to 24, with 95% confidence bounds."""
    return product_limit.kaplan_meier_curves(_build_life_table(spark, data_dir))


def cohort_survival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival milestones and median and mean lifetime by cohort and channel."""
    return product_limit.survival_summary(
        _build_life_table(spark, data_dir, COHORT_KEYS), COHORT_KEYS
    )


def channel_logrank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a log-rank test of each channel's survival against all other channels combined."""
    return product_limit.logrank_test(_build_life_table(spark, data_dir))


def fit_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull survival model with a shared shape and a per-channel hazard."""
    return weibull.fit_weibull(_build_life_table(spark, data_dir))


def fit_weibull_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate Weibull curve per cohort and channel to show drift in retention decay."""
    return weibull.fit_weibull_per_group(
        _build_life_table(spark, data_dir, COHORT_KEYS), COHORT_KEYS
    )


def weibull_fit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the Weibull curve used to value each channel with its Kaplan-Meier estimate."""
    life_table = materialize(_build_life_table(spark, data_dir), "life-table")
    return weibull.compare_fit_to_kaplan_meier(
        weibull.fit_weibull(life_table), product_limit.kaplan_meier_curves(life_table)
    )


def cox_design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Cox design matrix of first-order covariates and channel indicators."""
    return cox.cox_design_matrix(
        Layers.from_parquet(spark, data_dir).survival_input
    ).drop(CHANNEL_COL)


def cox_hazard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each covariate's hazard ratio and statistical significance."""
    _, model = _fit_cox_model(spark, data_dir)
    return cox_reports.cox_hazard_summary(spark, model)


def cox_adjusted_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute channel survival curves adjusted for first-order value and discount."""
    return cox_reports.cox_adjusted_curves(*_fit_cox_model(spark, data_dir))


def cox_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active customer's relative churn risk and three-month churn probability."""
    return cox_reports.cox_customer_risk(*_fit_cox_model(spark, data_dir))


def cox_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Cox model's concordance index within each channel."""
    return cox_reports.cox_concordance(*_fit_cox_model(spark, data_dir))


def cox_proportionality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the proportional hazards assumption for each covariate."""
    _, model = _fit_cox_model(spark, data_dir)
    return cox_reports.cox_proportionality_check(spark, model)
