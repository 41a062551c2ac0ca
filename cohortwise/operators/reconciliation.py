"""Diagnostics for failed checks: duplicate keys, orphan keys and rows dropped between layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.dates import month_start
from cohortwise.functions.money import sum_money, to_amount, sum_money_or_zero
from cohortwise.operators.skew import matching
from cohortwise.operators.staging import is_stageable_order
from cohortwise.sources.scratch import materialize


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each duplicate key with its total and distinct row counts."""
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("versions"))
        .filter(F.col("copies") > 1)
    )


def _get_known_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").distinct().withColumn("known", F.lit(True))


def find_orphan_keys(raw_orders: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """Summarize the orders of each customer ID that has no matching customer record."""
    referenced_ids = raw_orders.select("customer_id").dropna().distinct()
    orphan_ids = materialize(
        referenced_ids.join(
            _get_known_customer_ids(raw_customers), "customer_id", "anti"
        ),
        "orphans",
    )
    return (
        matching(raw_orders, orphan_ids, "customer_id")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_rows"),
            F.count_distinct("order_id").alias("distinct_orders"),
            F.min("order_timestamp").alias("first_order_timestamp"),
            F.max("order_timestamp").alias("last_order_timestamp"),
        )
    )


def reconcile_order_layers(
    raw_orders: DataFrame, resolved_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile raw orders with the order fact by month, counting rows dropped at each step."""
    is_stageable = is_stageable_order()
    raw_totals = raw_orders.groupBy(
        month_start(F.col("order_timestamp")).alias("order_month")
    ).agg(
        F.count("*").alias("raw"),
        F.count_if(is_stageable).alias("staged"),
        F.count(F.when(is_stageable, F.col("order_timestamp"))).alias("dated"),
        sum_money(F.when(is_stageable, to_amount("gross_order_value"))).alias(
            "staged_gross"
        ),
    )
    resolved_totals = (
        resolved_orders.groupBy("customer_id", "order_month")
        .agg(
            F.count("*").alias("orders"), sum_money("gross_order_value").alias("gross")
        )
        .join(_get_known_customer_ids(customers), "customer_id", "left")
        .groupBy("order_month")
        .agg(
            F.sum("orders").alias("resolved"),
            F.sum(F.when(F.col("known"), F.col("orders"))).alias("fact"),
            sum_money(F.when(F.col("known"), F.col("gross"))).alias("fact_gross"),
        )
    )
    layers = ("raw", "staged", "dated", "resolved", "fact")
    row_counts = {layer: F.zeroifnull(F.sum(layer)) for layer in layers}
    return (
        raw_totals.unionByName(resolved_totals, allowMissingColumns=True)
        .groupBy("order_month")
        .agg(
            row_counts["raw"].alias("raw_rows"),
            (row_counts["raw"] - row_counts["staged"]).alias("dropped_in_staging"),
            (row_counts["staged"] - row_counts["dated"]).alias("undated"),
            (row_counts["dated"] - row_counts["resolved"]).alias("repeated"),
            (row_counts["resolved"] - row_counts["fact"]).alias("without_customer"),
            row_counts["fact"].alias("fact_rows"),
            sum_money_or_zero("staged_gross").alias("staged_gross"),
            sum_money_or_zero("fact_gross").alias("fact_gross"),
        )
    )
