"""Dashboard tables: calendar and channel aggregates, and purchase behaviour metrics."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, CHANNEL_COL
from cohortwise.functions.dates import calendar_attributes
from cohortwise.functions.money import TOTAL_TYPE, to_cents, sum_money_or_zero
from cohortwise.functions.numeric import safe_divide, integer_divide
from cohortwise.operators.order_statistics import median_amount
from cohortwise.operators.skew import join_dimension
from cohortwise.sources.scratch import materialize

_CENTS_TYPE = "decimal(14,0)"


def aggregate_by_customer_attributes(
    customers: DataFrame,
    orders: DataFrame,
    measures: dict[str, Column],
    keys: Sequence[str] = CHANNEL_KEYS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum order measures by the customer columns ``keys`` and the order columns ``within``.

    Pre-aggregating per customer avoids join skew and yields the distinct ``customers`` count.
    """
    return (
        orders.groupBy("customer_id", *within)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
        .join(customers, "customer_id")
        .groupBy(*keys, *within)
        .agg(
            F.count("*").alias("customers"),
            *[F.sum(name).alias(name) for name in measures],
        )
    )


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def with_channel_type(df: DataFrame, channels: DataFrame) -> DataFrame:
    """Add ``channel_name`` and ``channel_type``; both are null for unmatched channels."""
    channel_lookup = channels.select(CHANNEL_COL, "channel_name", "channel_type")
    joined = join_dimension(df, channel_lookup, [CHANNEL_COL])
    return joined.select(*df.columns, "channel_name", "channel_type")


def channel_type_rollup(
    customers: DataFrame, orders: DataFrame, channels: DataFrame
) -> DataFrame:
    """Roll up totals by channel type, channel and country, with the level given by ``grain``."""
    measures = {
        "orders": F.lit(1),
        "net_revenue": F.col("net_order_revenue"),
        "margin": F.col("gross_contribution_margin"),
    }
    country_totals = aggregate_by_customer_attributes(
        customers, orders, measures, [CHANNEL_COL, "country_code"]
    )
    agg_exprs = [
        F.zeroifnull(F.sum("orders")).alias("orders"),
        F.zeroifnull(F.sum("customers")).alias("customers"),
        sum_money_or_zero("net_revenue").alias("net_revenue"),
        sum_money_or_zero("margin").alias("margin"),
    ]
    grain = (
        F.when(F.grouping("channel_type") == 1, "total")
        .when(F.grouping(CHANNEL_COL) == 1, "type")
        .when(F.grouping("country_code") == 1, "channel")
        .otherwise("country")
    )
    channel_name = F.when(F.grouping(CHANNEL_COL) == 0, F.max("channel_name"))
    rollup_totals = (
        with_channel_type(country_totals, channels)
        .rollup("channel_type", CHANNEL_COL, "country_code")
        .agg(grain.alias("grain"), channel_name.alias("channel_name"), *agg_exprs)
    )
    # A rollup of empty input has no grand total row, so union in a placeholder.
    empty_total = orders.sparkSession.range(1).select(F.lit("total").alias("grain"))
    return (
        rollup_totals.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "channel_type", CHANNEL_COL, "channel_name", "country_code")
        .agg(*agg_exprs)
    )


def calendar_summary(
    activity: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Sum cohort activity by calendar month. Disjoint cohorts make customer counts additive."""
    active_customers = F.col("active_retained_customers")
    attributes = calendar_attributes(F.col("order_month"))
    return (
        activity.withColumn(
            "order_month", F.add_months("cohort_month", "cohort_month_index")
        )
        .withColumns(attributes)
        .groupBy("order_month", *keys, *attributes)
        .agg(
            F.sum("total_orders").alias("orders"),
            F.sum(active_customers).alias("active_customers"),
            F.sum(
                active_customers * _indicator(F.col("cohort_month_index") == 0)
            ).alias("new_customers"),
            sum_money_or_zero("period_gross_revenue").alias("gross_order_value"),
            sum_money_or_zero("period_discounts").alias("discount_amount"),
            sum_money_or_zero("period_net_margin").alias("gross_contribution_margin"),
        )
    )


def date_dimension(order_fact: DataFrame) -> DataFrame:
    """Build a date dimension with one row per day from the first to the last order date."""
    order_date = F.col("order_timestamp").cast("date")
    return (
        order_fact.agg(
            F.min(order_date).alias("first_day"),
            F.datediff(F.max(order_date), F.min(order_date)).alias("span"),
        )
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "span")))
        .select(F.date_add("first_day", "offset").alias("calendar_date"))
        .withColumns(calendar_attributes(F.col("calendar_date")))
    )


def daily_sales(
    order_fact: DataFrame, date_dim: DataFrame, channels: DataFrame
) -> DataFrame:
    """Aggregate sales for every day in the date dimension, zero-filling days without orders."""
    amount_cols = ["gross_order_value", "discount_amount", "gross_contribution_margin"]
    agg_exprs = [sum_money_or_zero(name).alias(name) for name in amount_cols]
    channel_totals = order_fact.groupBy(
        F.col("order_timestamp").cast("date").alias("calendar_date"), CHANNEL_COL
    ).agg(F.count("*").alias("orders"), *agg_exprs)
    unlisted_channel_orders = F.when(F.col("channel_name").isNull(), F.col("orders"))
    return (
        date_dim.join(
            with_channel_type(channel_totals, channels), "calendar_date", "left"
        )
        .groupBy(*date_dim.columns)
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            F.zeroifnull(F.sum(unlisted_channel_orders)).alias(
                "unlisted_channel_orders"
            ),
            *agg_exprs,
        )
    )


def channel_profile(
    customers: DataFrame, orders: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute per-channel customer share, order value stats and discount, refund and COGS rates."""
    gross_cents = to_cents(F.col("gross_order_value"))
    cogs_cents = to_cents(F.col("cogs_amount"))
    measures = {
        "orders": F.lit(1),
        "cents": gross_cents,
        "squares": gross_cents.cast(_CENTS_TYPE) * gross_cents.cast(_CENTS_TYPE),
        "discounted": _indicator(F.col("discount_amount") > 0),
        "refunded": _indicator(F.col("refund_amount") > 0),
        "cogs_cents": cogs_cents,
        "costed_cents": F.when(cogs_cents.isNotNull(), gross_cents),
    }
    totals = aggregate_by_customer_attributes(customers, orders, measures, keys)
    order_count = F.col("orders").cast("double")
    total_cents = F.col("cents").cast("double")
    # Center the sum of squares on the mean truncated to whole cents. This is exact and avoids
    # catastrophic cancellation when values are large and close together.
    truncated_mean = integer_divide(F.col("cents"), F.col("orders"))
    remainder = F.col("cents") % F.col("orders")
    shifted_sum_squares = F.col("squares") - truncated_mean.cast(_CENTS_TYPE) * (
        F.col("cents") + remainder
    )
    sum_squared_deviations = (
        shifted_sum_squares.cast("double") - remainder / order_count * remainder
    )
    # The unpartitioned window is safe because it runs on the totals, with one row per key.
    return totals.select(
        *keys,
        "customers",
        "orders",
        safe_divide(F.col("customers"), F.expr("sum(customers) OVER ()")).alias(
            "customer_share"
        ),
        (total_cents / order_count / 100).alias("mean_order_value"),
        (F.sqrt(safe_divide(sum_squared_deviations, order_count - 1)) / 100).alias(
            "stddev_order_value"
        ),
        (F.col("discounted") / order_count).alias("discount_frequency"),
        (F.col("refunded") / order_count).alias("refund_frequency"),
        safe_divide(F.col("cogs_cents"), F.col("costed_cents")).alias("cogs_ratio"),
    )


def margin_waterfall(
    customers: DataFrame,
    orders: DataFrame,
    spend: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Build each channel's waterfall from gross sales to margin after marketing, exact to the cent.

    Orders with a missing amount have no margin, so their gross is deducted as ``unpriced_sales``.
    """
    has_margin = F.col("gross_contribution_margin").isNotNull()
    measures = {
        "gross_sales": F.col("gross_order_value"),
        "unpriced_sales": F.when(~has_margin, F.col("gross_order_value")),
        "discounts": F.when(has_margin, F.col("discount_amount")),
        "refunds": F.when(has_margin, F.col("refund_amount")),
        "cost_of_goods": F.when(has_margin, F.col("cogs_amount")),
        "contribution_margin": F.col("gross_contribution_margin"),
    }
    margin_after_marketing = F.col("contribution_margin") - F.col("marketing_spend")
    return (
        aggregate_by_customer_attributes(customers, orders, measures, keys)
        .unionByName(spend.select(*keys, "marketing_spend"), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *[
                sum_money_or_zero(name).alias(name)
                for name in (*measures, "marketing_spend")
            ]
        )
        .withColumn("margin_after_marketing", margin_after_marketing.cast(TOTAL_TYPE))
    )


def repeat_purchase_ladder(
    order_fact: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute customer count, repeat rate and mean days to next order per order sequence number.

    Avoids a window, whose partitions would grow with the longest order history. Instead, each order
    counts at its own sequence number and as a repeat purchase at the previous one.
    """
    is_repeat = F.col("step_down") == 1
    order_sequence = (F.col("customer_order_sequence") - F.col("step_down")).alias(
        "customer_order_sequence"
    )
    return (
        order_fact.withColumn("step_down", F.explode(F.lit([0, 1])))
        .filter(F.col("customer_order_sequence") > F.col("step_down"))
        .groupBy(*keys, order_sequence)
        .agg(
            F.count_if(~is_repeat).alias("customers"),
            F.count_if(is_repeat).alias("repeat_customers"),
            safe_divide(F.count_if(is_repeat), F.count_if(~is_repeat)).alias(
                "repeat_rate"
            ),
            F.avg(F.when(is_repeat, F.col("days_since_prior_order"))).alias(
                "mean_days_to_next"
            ),
        )
    )


def refund_by_discount_depth(
    customers: DataFrame,
    orders: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    threshold: float = 0.20,
) -> DataFrame:
    """Compute full and partial refund rates by discount depth; deep means ``threshold`` or more."""
    gross, discount, refund = map(
        F.col, ("gross_order_value", "discount_amount", "refund_amount")
    )
    discount_depth = (
        F.when(discount.isNull() | (gross == 0), "unknown")
        .when(discount >= gross * F.lit(Decimal(str(threshold))), "deep")
        .otherwise("shallow")
    )
    measures = {
        "orders": F.lit(1),
        "full_refunds": _indicator((refund > 0) & (refund >= gross)),
        "partial_refunds": _indicator((refund > 0) & (refund < gross)),
    }
    labelled_orders = orders.withColumn("discount_depth", discount_depth)
    return aggregate_by_customer_attributes(
        customers, labelled_orders, measures, keys, ["discount_depth"]
    ).select(
        *keys,
        "discount_depth",
        *measures,
        (F.col("full_refunds") / F.col("orders")).alias("full_refund_rate"),
        (F.col("partial_refunds") / F.col("orders")).alias("partial_refund_rate"),
    )


def ltv_by_first_discount(
    subjects: DataFrame, keys: Sequence[str] = CHANNEL_KEYS, cap_percent: int = 15
) -> DataFrame:
    """Compute repeat rate, churn rate and lifetime margin by first-order discount band."""
    discount_share = F.col("m0_discount_share")
    discount_band = (
        F.when(discount_share.isNull(), "unknown")
        .when(discount_share <= 0, "none")
        .when(discount_share <= cap_percent / 100, f"up_to_{cap_percent}")
        .otherwise(f"over_{cap_percent}")
    )
    group_cols = [*keys, "discount_band"]
    frequencies = subjects.groupBy(
        *keys,
        discount_band.alias("discount_band"),
        F.col("lifetime_margin_total").alias("amount"),
    ).agg(
        F.count("*").alias("count"),
        F.count_if(F.col("lifetime_orders_count") > 1).alias("repeated"),
        F.sum("event_churned_e").alias("churned"),
    )
    frequencies = materialize(frequencies, "margin-frequencies")
    customer_count = F.sum("count")
    amount = F.col("amount")
    customers_with_margin = F.sum(F.when(amount.isNotNull(), F.col("count")))
    summary = frequencies.groupBy(*group_cols).agg(
        customer_count.alias("customers"),
        (F.sum("repeated") / customer_count).alias("repeat_rate"),
        (F.sum("churned") / customer_count).alias("churn_rate"),
        safe_divide(F.sum(amount * F.col("count")), customers_with_margin).alias(
            "mean_lifetime_margin"
        ),
    )
    medians = median_amount(frequencies, group_cols).select(
        F.struct(*group_cols).alias("group"),
        F.col("median").alias("median_lifetime_margin"),
    )
    return summary.join(medians, F.struct(*group_cols) == F.col("group"), "left").drop(
        "group"
    )
