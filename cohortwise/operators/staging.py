"""Staging layer: type casting, normalisation and deduplication of the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.dates import month_start
from cohortwise.functions.money import AMOUNT_LIMIT, TOTAL_TYPE, to_amount
from cohortwise.functions.text import lower_label, upper_label
from cohortwise.operators.skew import keep_first, nulls_last, store_first
from cohortwise.sources.schemas import INPUTS

AMOUNTS = ("gross_order_value", "discount_amount", "cogs_amount", "refund_amount")

# Deduplication keeps the first row per id, sorted by these columns in ascending order.
CUSTOMER_PRECEDENCE = ("signup_timestamp", CHANNEL_COL, "country_code")
ORDER_PRECEDENCE = ("order_timestamp", "customer_id", *AMOUNTS, "order_status")


def cast_to_schema(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Cast columns with inferred or string types to the table's expected schema."""
    casts = {
        field.name: F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(INPUTS[table_name])
        if raw_df.schema[field.name].dataType != field.dataType
    }
    return raw_df.withColumns(casts) if casts else raw_df


def stage_customers(raw_df: DataFrame) -> DataFrame:
    """Drop customers with a null id, add the signup month, and normalise channel and country."""
    typed_df = cast_to_schema(raw_df, "raw_customers")
    return typed_df.filter(F.col("customer_id").isNotNull()).select(
        "customer_id",
        "signup_timestamp",
        month_start(F.col("signup_timestamp")).alias("signup_month"),
        lower_label(F.col(CHANNEL_COL)).alias(CHANNEL_COL),
        upper_label(F.col("country_code")).alias("country_code"),
    )


def is_stageable_order() -> Column:
    """Return whether a raw order has an id and a positive gross value below ``AMOUNT_LIMIT``."""
    gross_value = F.col("gross_order_value")
    return (
        F.col("order_id").isNotNull() & (gross_value > 0) & (gross_value < AMOUNT_LIMIT)
    )


def staged_order_columns() -> list[Column]:
    """Return the column expressions that map a raw order to the staging schema."""
    return [
        F.col("order_id"),
        F.col("customer_id"),
        F.col("order_timestamp"),
        month_start(F.col("order_timestamp")).alias("order_month"),
        *[to_amount(name).alias(name) for name in AMOUNTS],
        lower_label(F.col("order_status")).alias("order_status"),
    ]


def stage_orders(raw_df: DataFrame) -> DataFrame:
    """Stage orders that have an id and a positive gross value.

    Amounts have cent precision; invalid amounts become null.
    """
    typed_df = cast_to_schema(raw_df, "raw_orders")
    return typed_df.filter(is_stageable_order()).select(*staged_order_columns())


def clean_bookings(raw_df: DataFrame) -> DataFrame:
    """Normalise spend records' channels and cast amounts to cent precision, keeping null dates."""
    return cast_to_schema(raw_df, "raw_channel_spend").select(
        "spend_month",
        lower_label(F.col(CHANNEL_COL)).alias(CHANNEL_COL),
        to_amount("marketing_spend").alias("marketing_spend"),
    )


def stage_channel_spend(raw_df: DataFrame) -> DataFrame:
    """Return cleaned marketing spend records with a non-null ``spend_month``."""
    return clean_bookings(raw_df.filter(F.col("spend_month").isNotNull()))


def deduplicate_customers(staged_df: DataFrame, store: bool = False) -> DataFrame:
    """Keep the earliest registration per customer. Set ``store`` to materialize the result."""
    dedup_fn = store_first if store else keep_first
    return dedup_fn(staged_df, ["customer_id"], nulls_last(*CUSTOMER_PRECEDENCE))


def deduplicate_orders(
    staged_df: DataFrame, through: str = "order_status", store: bool = False
) -> DataFrame:
    """Drop rows with a null timestamp and keep the first per order id by ``ORDER_PRECEDENCE``.

    Precedence columns after ``through`` only break ties and cannot affect the earlier ones. They
    are dropped so that callers that do not need them avoid reading and shuffling them. Set
    ``store`` to materialize the result.
    """
    dedup_fn = store_first if store else keep_first
    num_sort_cols = ORDER_PRECEDENCE.index(through) + 1
    dated_df = staged_df.filter(F.col("order_timestamp").isNotNull()).drop(
        *ORDER_PRECEDENCE[num_sort_cols:]
    )
    deduped_df = dedup_fn(
        dated_df, ["order_id"], nulls_last(*ORDER_PRECEDENCE[:num_sort_cols])
    )
    # Recomputing the month is cheaper than shuffling it.
    return deduped_df.withColumn("order_month", month_start(F.col("order_timestamp")))


def order_economics(orders: DataFrame) -> DataFrame:
    """Add net revenue and contribution margin. Nulls propagate and values are not clamped."""
    net_revenue = (
        F.col("gross_order_value") - F.col("discount_amount") - F.col("refund_amount")
    )
    return orders.withColumns(
        {
            "net_order_revenue": net_revenue.cast(TOTAL_TYPE),
            "gross_contribution_margin": (net_revenue - F.col("cogs_amount")).cast(
                TOTAL_TYPE
            ),
        }
    )
