"""Incremental maintenance of the payback mart from order changes.

Each cell sums customer contributions derived from their monthly totals. A batch subtracts each
affected customer's old contribution and adds the new one. This lets customers change cohort and
avoids rereading historical orders, even for an account that appears in every batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators import cohorts, payback, quality, staging
from cohortwise.operators.revisions import classify_change, diff_rows
from cohortwise.operators.skew import matching
from cohortwise.sources.schemas import PAYBACK_MART
from cohortwise.sources.scratch import workspace

CELL_KEYS = ("cohort_month", CHANNEL_COL, "cohort_month_index")
CUSTOMER_MONTH_KEYS = ("customer_id", "order_month")

_CUSTOMER_MONTH_SCHEMA = """
    customer_id string, order_month date, total_orders bigint, period_net_margin decimal(18,2)
"""
_TRACKED_COLS = (
    "active_retained_customers",
    "cumulative_net_margin",
    "channel_cac",
    "payback_status",
)
_RESTATEMENT_LOG_SCHEMA = """
    cohort_month date, acquisition_channel_id string, cohort_month_index int, change_type string,
    old_active_retained_customers bigint, new_active_retained_customers bigint,
    old_cumulative_net_margin decimal(18,2), new_cumulative_net_margin decimal(18,2),
    old_channel_cac double, new_channel_cac double,
    old_payback_status string, new_payback_status string,
    old_digest bigint, new_digest bigint, restated_in int
"""


def _apply_deltas(
    existing_df: DataFrame,
    retractions_df: DataFrame,
    additions_df: DataFrame,
    keys: Sequence[str],
    count_col: str,
) -> DataFrame:
    """Compute existing - retractions + additions per key for ``count_col`` and the net margin."""

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(
            *keys, count_col, "period_net_margin", F.lit(sign).alias("sign")
        )

    return (
        with_sign(existing_df, 1)
        .union(with_sign(retractions_df, -1))
        .union(with_sign(additions_df, 1))
        .groupBy(*keys)
        .agg(
            F.sum(F.col("sign") * F.col(count_col)).alias(count_col),
            sum_money_or_zero(F.col("sign") * F.col("period_net_margin")).alias(
                "period_net_margin"
            ),
        )
    )


class PaybackStore:
    """Store for the published payback mart, its restatement log and monthly customer totals.

    Registrations are assumed to be static; rebuild the store when a customer's channel changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        raw_customers: DataFrame,
        raw_spend: DataFrame,
    ):
        self.mart = StoredTable(spark, f"{store}/payback_mart", PAYBACK_MART, CELL_KEYS)
        self.log = StoredTable(spark, f"{store}/restatements", _RESTATEMENT_LOG_SCHEMA)
        self.months = StoredTable(
            spark,
            f"{store}/customer_months",
            _CUSTOMER_MONTH_SCHEMA,
            CUSTOMER_MONTH_KEYS,
            TableLayout("customer_id"),
        )
        self.registrations = staging.stage_customers(raw_customers)
        self.spend = staging.stage_channel_spend(raw_spend)

    def apply(
        self, batch_id: int, old_orders_df: DataFrame, new_orders_df: DataFrame
    ) -> None:
        """Replace the old order versions with the new ones and publish the updated mart."""
        if batch_id <= self.mart.last_batch():
            return
        additions_df = cohorts.aggregate_customer_months(new_orders_df)
        if batch_id == 0:
            self.months.write(0, additions_df)
            self._publish(0, self._activity(self.months.read(0), self.registrations))
            return

        with workspace(self.months.spark, "payback-batch") as scratch:
            retractions_df = scratch.table(
                cohorts.aggregate_customer_months(old_orders_df).select(
                    *self.months.columns
                )
            )
            affected_keys_df = retractions_df.select("customer_id").union(
                new_orders_df.select("customer_id")
            )
            before_df = scratch.table(
                self.months.lookup(affected_keys_df, "customer_id", batch_id - 1)
            )
            registrations_df = scratch.table(
                matching(self.registrations, affected_keys_df, "customer_id")
            )
            after_df = scratch.table(
                _apply_deltas(
                    before_df,
                    retractions_df,
                    additions_df,
                    CUSTOMER_MONTH_KEYS,
                    "total_orders",
                )
            )
            self.months.write(
                batch_id,
                after_df.exceptAll(before_df),
                removed=F.col("total_orders") == 0,
            )

            old_activity_df = self._activity(before_df, registrations_df)
            new_activity_df = self._activity(
                after_df.filter(F.col("total_orders") != 0), registrations_df
            )
            count_col = "active_retained_customers"
            cells_df = _apply_deltas(
                self.mart.read(batch_id - 1),
                old_activity_df,
                new_activity_df,
                CELL_KEYS,
                count_col,
            )
            self._publish(batch_id, cells_df.filter(F.col(count_col) != 0))

    def net_restatements(self) -> DataFrame:
        """Return one row per cell that differs from its first publication; the log has history."""
        agg_exprs = [
            agg_func(f"{version}_{col_name}", "restated_in").alias(
                f"{version}_{col_name}"
            )
            for col_name in (*_TRACKED_COLS, "digest")
            for version, agg_func in (("old", F.min_by), ("new", F.max_by))
        ]
        old_digest = F.col("old_digest")
        new_digest = F.col("new_digest")
        changes_df = (
            self.log.read()
            .groupBy(*CELL_KEYS)
            .agg(*agg_exprs)
            .filter(~old_digest.eqNullSafe(new_digest))
        )
        metric_cols = [
            f"{version}_{col_name}"
            for col_name in _TRACKED_COLS
            for version in ("old", "new")
        ]
        return changes_df.select(
            *CELL_KEYS,
            classify_change(old_digest, new_digest).alias("change_type"),
            *metric_cols,
        )

    @staticmethod
    def _activity(
        customer_months_df: DataFrame, registrations_df: DataFrame
    ) -> DataFrame:
        customers_df = staging.deduplicate_customers(registrations_df)
        return cohorts.cohort_activity(
            cohorts.attach_cohorts_to_months(customer_months_df, customers_df)
        )

    def _publish(self, batch_id: int, activity_df: DataFrame) -> None:
        """Validate the updated mart, log its restatements and write only the changed cells."""
        with workspace(self.mart.spark, "payback-mart") as scratch:
            mart_df = scratch.table(
                payback.cohort_retention_payback(activity_df, self.spend)
            )
            quality.require(quality.check_cohort_mart(mart_df))
            if batch_id == 0:
                self.mart.write(0, mart_df, like=mart_df)
                return
            changes_df = scratch.table(
                diff_rows(self.mart.read(batch_id - 1), mart_df, CELL_KEYS)
            )
            log_cols = {
                f"{version}_{col_name}": F.col(version)[col_name]
                for version in ("old", "new")
                for col_name in _TRACKED_COLS
            }
            for version in ("old", "new"):
                digest = F.xxhash64(F.to_json(version))
                log_cols[f"{version}_digest"] = F.when(
                    F.col(version).isNotNull(), digest
                )
            log_df = changes_df.withColumns(
                {**log_cols, "restated_in": F.lit(batch_id)}
            )
            self.log.write(batch_id, log_df, like=changes_df)
            cells_df = changes_df.select(*CELL_KEYS, "change_type", "new.*")
            self.mart.write(
                batch_id,
                cells_df,
                removed=F.col("change_type") == "deleted",
                like=changes_df,
            )
