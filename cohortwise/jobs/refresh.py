"""End-to-end pipeline from raw tables to channel valuations, resumable between stages."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import ANNUAL_RATE, CHANNEL_COL, HORIZON_MONTHS, STUDY_CUTOFF
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.jobs import marts
from cohortwise.jobs.raw_data import quarantine_and_publish_raw
from cohortwise.models import kaplan_meier
from cohortwise.operators import acquisition, cohorts, measured_value
from cohortwise.sources.exports import publish, read_export
from cohortwise.sources.folders import Folder
from cohortwise.sources.scratch import create_scratch_dir

STAGES = ("validate", "build", "value")

_log = logging.getLogger(__name__)
_CHANNEL_LTV_SCHEMA = """
    acquisition_channel_id string, forecast_month_t int, survival_probability_s_t double,
    mean_margin double, expected_period_margin double, discounted_period_margin double,
    cumulative_undiscounted_ltv double, cumulative_dcf_ltv double
"""
_CHANNEL_CAC_SCHEMA = """
    acquisition_channel_id string, acquired_customers bigint, total_spend decimal(18,2),
    blended_cac double
"""


def export_channel_valuations(
    spark: SparkSession,
    marts_dir: str,
    output_dir: str,
    annual_rate: float = ANNUAL_RATE,
) -> None:
    """Export each channel's observed lifetime value and its blended acquisition cost."""
    subjects = marts.read_mart(spark, marts_dir, marts.SURVIVAL_TABLE)
    activity = cohorts.aggregate_fact_activity(
        marts.read_mart(spark, marts_dir, marts.FACT_TABLE)
    )
    spend = marts.read_mart(spark, marts_dir, marts.SPEND_TABLE)
    curves = kaplan_meier.kaplan_meier_curves(kaplan_meier.life_table(subjects))
    ltv = measured_value.empirical_dcf_ltv(activity, curves, annual_rate=annual_rate)
    exports = {
        "empirical_dcf_ltv": ltv,
        "blended_cac": acquisition.blended_cac(cohorts.cohort_sizes(subjects), spend),
    }
    publish(exports, output_dir)


def _record_or_validate_settings(run: Folder, settings: str) -> None:
    """Record a new run's settings, or raise if a resumed run's settings differ."""
    settings_file = run / "_settings"
    if not settings_file.exists():
        settings_file.write_bytes(settings.encode())
    elif (recorded := settings_file.read_bytes().decode()) != settings:
        raise ValueError(
            f"{run.path} was started with {recorded}; use a new folder for {settings}"
        )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    stop_after: str = STAGES[-1],
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> list[str]:
    """Run the stages not yet marked complete in ``run_dir``, and return their names.

    A stage is marked complete only after all its outputs are written, so an interrupted or failed
    stage is rerun before any downstream stage starts. New input or settings need a new ``run_dir``.
    """
    _record_or_validate_settings(
        Folder(spark, run_dir), f"cutoff {cutoff} and rate {float(annual_rate)}"
    )
    marts_dir = f"{run_dir}/marts"
    stage_runners = {
        "validate": lambda: quarantine_and_publish_raw(spark, data_dir, run_dir),
        "build": lambda: marts.build_marts(
            spark, f"{run_dir}/published", marts_dir, cutoff
        ),
        "value": lambda: export_channel_valuations(
            spark, marts_dir, f"{run_dir}/valuation", annual_rate
        ),
    }
    executed_stages = []
    for stage in STAGES[: STAGES.index(stop_after) + 1]:
        marker = Folder(spark, run_dir) / "_finished" / stage
        if marker.is_complete() and not executed_stages:
            _log.info("stage %s is already finished", stage)
            continue
        stage_runners[stage]()
        marker.mark_complete()
        executed_stages.append(stage)
    return executed_stages


def summarise_run(spark: SparkSession, run_dir: str) -> DataFrame:
    """Summarise a completed run per channel: customers, orders, margin, CAC and LTV."""
    ltv = read_export(
        spark, f"{run_dir}/valuation", "empirical_dcf_ltv", _CHANNEL_LTV_SCHEMA
    )
    cac = read_export(spark, f"{run_dir}/valuation", "blended_cac", _CHANNEL_CAC_SCHEMA)
    horizon_ltv = ltv.filter(F.col("forecast_month_t") == HORIZON_MONTHS).select(
        CHANNEL_COL, "cumulative_undiscounted_ltv", "cumulative_dcf_ltv"
    )
    return (
        marts.read_mart(spark, f"{run_dir}/marts", marts.SURVIVAL_TABLE)
        .groupBy(CHANNEL_COL)
        .agg(
            F.count("*").alias("customers"),
            F.sum("event_churned_e").alias("churned_customers"),
            F.sum("lifetime_orders_count").alias("orders"),
            sum_money_or_zero("lifetime_margin_total").alias("total_margin"),
        )
        .join(cac.select(CHANNEL_COL, "blended_cac"), CHANNEL_COL)
        .join(horizon_ltv, CHANNEL_COL)
    )


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    run_dir: str,
    cutoff: datetime = STUDY_CUTOFF,
    annual_rate: float = ANNUAL_RATE,
) -> DataFrame:
    """Validate raw data, build the marts and value the channels, resuming an interrupted run."""
    run_stages(spark, data_dir, run_dir, cutoff=cutoff, annual_rate=annual_rate)
    return summarise_run(spark, run_dir)


def full_refresh_with_restart(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: stop the refresh after the build stage, then resume it."""
    run_dir = run_dir or create_scratch_dir(spark, "refresh")
    run_stages(spark, data_dir, run_dir, stop_after="build")
    return full_refresh(spark, data_dir, run_dir)
