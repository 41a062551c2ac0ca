"""Temporary views that expose the models to analysts working in SQL."""

from pyspark.sql import DataFrame, SparkSession

from cohortwise.plans.layers import Layers

# Month column of each staging view; all other views use cohort_month.
_STAGING_MONTH_COLUMNS = {
    "stg_customers": "signup_month",
    "stg_orders": "order_month",
    "stg_channel_spend": "spend_month",
}


def register_views(layers: Layers) -> list[str]:
    """Create or replace the eight model views in the session, and return their names."""
    views = {
        "stg_customers": layers.staged_customers,
        "stg_orders": layers.staged_orders,
        "stg_channel_spend": layers.spend,
        "int_customer_cohort_assignments": layers.assignments,
        "int_order_transactions_sequenced": layers.fact,
        "int_monthly_channel_cac": layers.monthly_cac,
        "mart_cohort_retention_payback": layers.payback_mart,
        "mart_customer_survival_input": layers.survival_input,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def named_model_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the model views, and count the rows of each by month."""
    count_queries = [f"""
        SELECT '{name}' AS view_name, {_STAGING_MONTH_COLUMNS.get(name, "cohort_month")} AS period_month,
            count(*) AS row_count
        FROM {name} GROUP BY period_month
        """ for name in register_views(Layers.from_parquet(spark, data_dir))]
    return spark.sql("UNION ALL".join(count_queries))
