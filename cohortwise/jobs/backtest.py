"""Backtest the valuation against customers acquired after historical cutoffs."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cohortwise.defaults import ANNUAL_RATE, BACKTEST_CUTOFFS, STUDY_CUTOFF
from cohortwise.errors import FitError
from cohortwise.models import channel_value
from cohortwise.plans.layers import Layers
from cohortwise.sources.scratch import materialize, workspace
from cohortwise.sources.tables import create_local_df

_log = logging.getLogger(__name__)
_RESULT_SCHEMA = """
    cutoff_date date, acquisition_channel_id string, forecast_month_t int, fitted_customers bigint,
    churned_customers bigint, projected_dcf_ltv double, test_customers bigint,
    actual_dcf_ltv double, attainment double
"""


def backtest_channel_valuation(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = BACKTEST_CUTOFFS,
    annual_rate: float = ANNUAL_RATE,
    today: datetime = STUDY_CUTOFF,
) -> DataFrame:
    """Value the channels as of earlier cutoffs, and compare with the next three months' cohorts.

    Orders are read once for all cutoffs. A cutoff with no churn or no finite fit produces no rows
    and logs a warning.
    """
    layers = Layers.from_parquet(spark, data_dir)
    result = create_local_df(spark, [], _RESULT_SCHEMA)
    with workspace(spark, "backtest") as scratch:
        split_months = scratch.table(
            channel_value.split_months_at_cutoffs(
                layers.customers, layers.orders, cutoffs
            )
        )
        realised = scratch.table(channel_value.compute_realised_activity(split_months))
        for cutoff in sorted(set(cutoffs)):
            try:
                backtest_df = channel_value.backtest(
                    split_months, realised, cutoff, today, annual_rate
                )
            except FitError as exc:
                _log.warning("no valuation as of %s: %s", cutoff, exc)
                continue
            backtest_df = scratch.table(backtest_df)
            if backtest_df.isEmpty():
                _log.warning(
                    "no valuation as of %s: no churn, or no month to compare", cutoff
                )
            result = result.unionByName(backtest_df)
        return materialize(result, "backtest")
