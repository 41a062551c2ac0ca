"""Acquisition channels derived from the UTM tags of landing URLs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_COL
from cohortwise.functions.finance import ltv_to_cac_ratio
from cohortwise.functions.money import sum_money_or_zero
from cohortwise.functions.numeric import safe_divide
from cohortwise.functions.text import lower_label
from cohortwise.functions.urls import decode_query_value, extract_query_parameter
from cohortwise.operators.skew import detect_hot_keys, join_dimension, lookup_join

UTM_TAGS = ("utm_source", "utm_medium")
UNTAGGED_CHANNEL = "direct"

# Supported attribution models.
RECORDED = "recorded"
TOUCH_MODELS = ("first_touch", "last_touch", "linear")


def _extract_raw_tags(visits: DataFrame, url_col: str) -> DataFrame:
    """Extract the raw UTM tags and drop the URL to reduce shuffle size."""
    return visits.withColumns(
        {tag: extract_query_parameter(F.col(url_col), tag) for tag in UTM_TAGS}
    ).drop(url_col)


def _apply_rules(visits: DataFrame, rules: DataFrame) -> DataFrame:
    """Normalize tags and add the channel, preferring rules with a medium, then the lowest id."""
    deduped_rules = rules.groupBy(*UTM_TAGS).agg(
        F.min_by(CHANNEL_COL, "rule_id").alias("exact")
    )
    fallback_rules = deduped_rules.filter(F.col("utm_medium").isNull()).select(
        "utm_source", F.col("exact").alias("fallback")
    )
    is_untagged = F.col("utm_source").isNull() & F.col("utm_medium").isNull()
    channel = F.when(is_untagged, UNTAGGED_CHANNEL).otherwise(
        F.coalesce("exact", "fallback")
    )
    return (
        visits.withColumns(
            {tag: lower_label(decode_query_value(F.col(tag))) for tag in UTM_TAGS}
        )
        .replace("", None, list(UTM_TAGS))
        .transform(join_dimension, deduped_rules, UTM_TAGS)
        .transform(join_dimension, fallback_rules, ["utm_source"])
        .select(*visits.columns, channel.alias(CHANNEL_COL))
    )


def attribute_utm(
    visits: DataFrame, rules: DataFrame, url_col: str = "landing_url"
) -> DataFrame:
    """Deduplicate visits and add their UTM tags and channel; unmatched tags get a null channel."""
    return _apply_rules(_extract_raw_tags(visits, url_col).distinct(), rules)


def _get_pre_signup_visits(
    customers: DataFrame, visits: DataFrame, url_col: str
) -> DataFrame:
    """Return each customer's distinct visits at or before signup, with raw UTM tags."""
    identified_visits = visits.filter(F.col("customer_id").isNotNull())
    signups = customers.select("customer_id", "signup_timestamp")
    deduped_visits = _extract_raw_tags(identified_visits, url_col).distinct()
    joined = lookup_join(
        deduped_visits,
        signups,
        "customer_id",
        hot=detect_hot_keys(visits, "customer_id"),
    )
    return joined.filter(F.col("visit_timestamp") <= F.col("signup_timestamp"))


def first_touch_channel(
    customers: DataFrame,
    visits: DataFrame,
    rules: DataFrame,
    url_col: str = "landing_url",
) -> DataFrame:
    """Compare each customer's recorded channel with their first touch at or before signup."""
    first_visits = (
        _get_pre_signup_visits(customers, visits, url_col)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("touches"),
            F.min(F.struct("visit_timestamp", "visit_id", *UTM_TAGS)).alias("first"),
        )
        .select("customer_id", "touches", "first.*")
    )
    return (
        customers.select("customer_id", F.col(CHANNEL_COL).alias("recorded_channel"))
        .join(_apply_rules(first_visits, rules), "customer_id", "left")
        .select(
            "customer_id",
            "recorded_channel",
            F.zeroifnull("touches").alias("touches"),
            F.col("visit_id").alias("first_visit_id"),
            F.col(CHANNEL_COL).alias("first_touch_channel"),
            (F.col("recorded_channel") == F.col(CHANNEL_COL)).alias("channels_agree"),
        )
    )


def compute_touch_credits(
    customers: DataFrame,
    visits: DataFrame,
    rules: DataFrame,
    url_col: str = "landing_url",
) -> DataFrame:
    """Compute first-touch, last-touch and linear credit per customer and ``touched`` channel.

    Visits are pre-aggregated by channel to keep window partitions small for frequent visitors.
    """
    sort_key = F.struct("visit_timestamp", "visit_id")
    customer_window = Window.partitionBy("customer_id")
    return (
        _apply_rules(_get_pre_signup_visits(customers, visits, url_col), rules)
        .groupBy("customer_id", F.col(CHANNEL_COL).alias("touched"))
        .agg(
            F.count("*").alias("n"),
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
        )
        .select(
            "customer_id",
            "touched",
            (F.col("first") == F.min("first").over(customer_window))
            .cast("double")
            .alias("first_touch"),
            (F.col("last") == F.max("last").over(customer_window))
            .cast("double")
            .alias("last_touch"),
            (F.col("n") / F.sum("n").over(customer_window)).alias("linear"),
        )
    )


def attributed_unit_economics(
    buyers: DataFrame, credits: DataFrame, spend: DataFrame
) -> DataFrame:
    """Compute customers, margin, CAC and LTV per channel and attribution model.

    Buyers missing from the ``compute_touch_credits`` output fall back to their recorded channel.
    Channels with recorded buyers or spend appear under every model, so totals match across models.
    """

    def build_credit(model: str, channel: Column, share: Column) -> Column:
        return F.struct(
            F.lit(model).alias("model"),
            channel.alias(CHANNEL_COL),
            share.alias("credit"),
        )

    def aggregate_credits(model: str) -> Column:
        share = F.when(F.col("model") == model, F.col("credit"))
        return F.struct(
            F.lit(model).alias("attribution_model"),
            F.zeroifnull(F.sum(share)).alias("attributed_customers"),
            F.zeroifnull(F.sum(share * F.col("lifetime_margin_total"))).alias(
                "attributed_margin"
            ),
        )

    touch_channel = F.when(F.col("linear").isNull(), F.col(CHANNEL_COL)).otherwise(
        F.col("touched")
    )
    model_credits = [
        # A buyer has one row per touched channel; weighting by first touch counts them exactly once.
        build_credit(
            RECORDED, F.col(CHANNEL_COL), F.coalesce("first_touch", F.lit(1.0))
        ),
        *[
            build_credit(model, touch_channel, F.coalesce(model, F.lit(1.0)))
            for model in TOUCH_MODELS
        ],
    ]
    is_recorded = F.col(CHANNEL_COL).isNotNull() & F.bool_or(F.col("model") == RECORDED)
    customers = F.col("attributed_customers")
    cac = safe_divide(F.col("total_spend"), customers)
    ltv = safe_divide(F.col("attributed_margin"), customers)
    channel_spend = spend.dropna(subset=[CHANNEL_COL]).withColumn(
        "model", F.lit(RECORDED)
    )
    return (
        buyers.join(credits, "customer_id", "left")
        .select("lifetime_margin_total", F.inline(F.array(*model_credits)))
        .unionByName(channel_spend, allowMissingColumns=True)
        .groupBy(CHANNEL_COL)
        .agg(
            F.array(*map(aggregate_credits, (RECORDED, *TOUCH_MODELS))).alias("models"),
            sum_money_or_zero("marketing_spend").alias("total_spend"),
            is_recorded.alias("on_record"),
        )
        .select("*", F.inline("models"))
        .filter(F.col("on_record") | (customers > 0))
        .select(
            "attribution_model",
            CHANNEL_COL,
            customers,
            "attributed_margin",
            "total_spend",
        )
        .withColumns(
            {"cac": cac, "ltv": ltv, "ltv_to_cac_ratio": ltv_to_cac_ratio(ltv, cac)}
        )
    )
