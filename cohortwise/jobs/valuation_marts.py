"""Jobs that export survival curves and LTV projections, from plans or from fitted models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import ANNUAL_RATE, CHANNEL_KEYS, CHANNEL_COL
from cohortwise.jobs import marts
from cohortwise.models import channel_value, cox, cox_reports, kaplan_meier, weibull
from cohortwise.operators import cohorts, quality, valuation
from cohortwise.operators.skew import spread_out
from cohortwise.plans.planning import SEGMENT_KEYS, usable_segments
from cohortwise.sources import schemas
from cohortwise.sources.exports import publish, read_export
from cohortwise.sources.scratch import materialize, create_scratch_dir

CURVES_TABLE = "mart_survival_curves"
PROJECTIONS_TABLE = "mart_dcf_ltv_projections"
HAZARDS_TABLE = "mart_cox_hazard_summary"

_SUMMARY_METRICS = (
    "survival_probability_s_t",
    "ci_lower_bound",
    "ci_upper_bound",
    "cumulative_undiscounted_ltv",
    "cumulative_dcf_ltv",
)


def _join_curves_to_projections(
    curves: DataFrame, projections: DataFrame, keys: Sequence[str], *extra_metrics: str
) -> DataFrame:
    """Join curves to projections on ``keys`` and ``month_t``, treating null keys as equal."""

    def with_join_key(df: DataFrame, month_col: str) -> DataFrame:
        return df.withColumn(
            "point", F.struct(*keys, F.col(month_col).alias("month_t"))
        )

    return (
        with_join_key(curves, "tenure_month_t")
        .join(with_join_key(projections, "forecast_month_t"), "point")
        .select("point.*", *_SUMMARY_METRICS, *extra_metrics)
    )


def _export_plans(
    plans: DataFrame, keys: Sequence[str], folder: str, annual_rate: float
) -> None:
    curves = valuation.survival_curves(spread_out(plans, keys), keys)
    projections = valuation.dcf_ltv_projections(plans, keys, annual_rate=annual_rate)
    publish(
        {
            CURVES_TABLE: curves,
            PROJECTIONS_TABLE: valuation.round_projection(projections),
        },
        folder,
    )


def export_standard_valuation(
    spark: SparkSession, output_dir: str, annual_rate: float = ANNUAL_RATE
) -> DataFrame:
    """Export curves and projections for the standard channel plans only.

    Returns one scorecard row per channel from the export.
    """
    _export_plans(
        valuation.standard_plans(spark), CHANNEL_KEYS, output_dir, annual_rate
    )
    exported = read_export(
        spark, output_dir, PROJECTIONS_TABLE, schemas.DCF_PROJECTIONS
    )
    return valuation.channel_scorecard(exported)


def export_valuation_marts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Export curves and projections for every usable segment and standard channel plan.

    Standard plans have a null ``segment_id``. Returns summary metrics from both exports.
    """
    output = output_dir or create_scratch_dir(spark, "valuation-marts")
    segments = usable_segments(spark, data_dir)
    standard = valuation.standard_plans(spark)
    plans = segments.unionByName(standard, allowMissingColumns=True)
    _export_plans(plans, SEGMENT_KEYS, output, annual_rate)
    return _join_curves_to_projections(
        read_export(
            spark, output, CURVES_TABLE, f"segment_id bigint, {schemas.SURVIVAL_CURVES}"
        ),
        read_export(
            spark,
            output,
            PROJECTIONS_TABLE,
            f"segment_id bigint, {schemas.DCF_PROJECTIONS}",
        ),
        SEGMENT_KEYS,
        "dcf_ltv_to_cac_ratio",
        "dcf_payback_flag",
    )


def fit_survival_marts(
    spark: SparkSession,
    marts_dir: str,
    output_dir: str,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Fit the Kaplan-Meier, Cox and Weibull models to exported marts, and value each channel.

    Nothing is exported if a fit or a check fails. Returns summary metrics from the three exports.
    """
    subjects = materialize(
        marts.read_mart(spark, marts_dir, marts.SURVIVAL_TABLE), "subjects"
    )
    activity = cohorts.aggregate_fact_activity(
        marts.read_mart(spark, marts_dir, marts.FACT_TABLE)
    )
    spend = marts.read_mart(spark, marts_dir, marts.SPEND_TABLE)

    life_table = kaplan_meier.life_table(subjects)
    curves = materialize(kaplan_meier.kaplan_meier_curves(life_table), "curves")
    hazards = cox_reports.cox_hazard_summary(
        spark, cox.fit_cox(cox.cox_design_matrix(subjects))
    )
    weibull_fit = weibull.fit_weibull(life_table)
    projections = materialize(
        channel_value.project_channel_value(activity, weibull_fit, spend, annual_rate),
        "values",
    )

    quality.require(quality.check_valuation(curves, projections, CHANNEL_KEYS))
    hazards_export = hazards.withColumnsRenamed(
        {"se_coef": "se(coef)", "neg_log2_p": "-log2(p)"}
    )
    publish(
        {
            CURVES_TABLE: curves,
            HAZARDS_TABLE: hazards_export,
            PROJECTIONS_TABLE: projections,
        },
        output_dir,
    )
    return summarise_survival_marts(spark, output_dir)


def summarise_survival_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's fitted survival and LTV by month, with its Cox hazard ratio."""
    hazards = read_export(spark, folder, HAZARDS_TABLE, schemas.COX_EXPORT)
    monthly_metrics = _join_curves_to_projections(
        read_export(spark, folder, CURVES_TABLE, schemas.SURVIVAL_CURVES),
        read_export(spark, folder, PROJECTIONS_TABLE, schemas.DCF_PROJECTIONS),
        CHANNEL_KEYS,
        "allocated_cac",
    )
    indicator = F.concat(F.lit(f"{CHANNEL_COL}_"), F.col(CHANNEL_COL))
    is_baseline = F.col(CHANNEL_COL) == cox.CHANNEL_LEVELS[0]
    hazard_ratio = F.when(is_baseline, 1.0).otherwise(F.col("hazard_ratio_exp_coef"))
    return monthly_metrics.join(
        hazards, indicator == F.col("covariate"), "left"
    ).select(*monthly_metrics.columns, hazard_ratio.alias("cox_hazard_ratio"))
