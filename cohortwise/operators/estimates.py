"""Distinct counts, quantiles, heavy hitters and confidence intervals from bounded-size summaries."""

import math
from collections.abc import Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.defaults import CHANNEL_KEYS, STUDY_CUTOFF, STUDY_START
from cohortwise.functions.money import to_cents
from cohortwise.functions.numeric import safe_divide, integer_divide
from cohortwise.operators.skew import spread_out

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
SKETCH_BITS = 14
PERCENTILE_RANKS = (10, 25, 50, 75, 90, 99)
QUANTILE_ACCURACY = 2000
SKETCHES_PER_MERGE = 512


def rolling_active_customers(
    customers: DataFrame,
    orders: DataFrame,
    window_days: int = 90,
    start: date = STUDY_START,
    end: date = STUDY_CUTOFF,
    keys: Sequence[str] = CHANNEL_KEYS,
) -> DataFrame:
    """Count orders and distinct customers for each day over the trailing ``window_days`` days.

    Each order day starts an active interval that lasts until the customer's next order day or
    the window expires. A customer's intervals never overlap, so a running sum of start and end
    deltas is exact, and cheaper than merging daily sketches for every window.
    """
    day = F.col("day")
    expiry = day + window_days
    interval_end = F.least(
        expiry, F.lead(day).over(Window.partitionBy("customer_id").orderBy(day))
    )

    def build_delta(
        event_day: Column, order_delta: Column | int, customer_delta: int
    ) -> Column:
        return F.struct(
            F.greatest(event_day, F.lit(0)).alias("day"),
            F.lit(order_delta).cast("long").alias("orders"),
            F.lit(customer_delta).alias("customers"),
        )

    deltas = F.array(
        build_delta(day, F.col("count"), 1),
        build_delta(F.col("handover"), 0, -1),
        build_delta(expiry, -F.col("count"), 0),
    )
    day_window = Window.partitionBy(*keys).orderBy(day)
    start_date = F.lit(start.isoformat()).cast("date")
    end_offset = end.toordinal() - start.toordinal()
    rolling_orders_col = f"orders_{window_days}d"
    return (
        orders.withColumn(
            "day", F.datediff(F.col("order_timestamp").cast("date"), start_date)
        )
        .groupBy("customer_id", day)
        .count()
        .withColumn("handover", interval_end)
        .join(customers, "customer_id")
        .select(*keys, F.inline(deltas))
        .groupBy(*keys, day)
        .agg(F.sum("orders").alias("orders"), F.sum("customers").alias("customers"))
        .withColumns(
            {
                rolling_orders_col: F.sum("orders").over(day_window),
                "active_customers": F.sum("customers").over(day_window),
                "until": F.least(F.lead(day).over(day_window) - 1, F.lit(end_offset)),
            }
        )
        .filter((F.col(rolling_orders_col) > 0) & (day <= F.col("until")))
        .withColumn("day", F.explode(F.sequence(day, "until")))
        .select(
            F.date_add(start_date, day).alias("activity_date"),
            *keys,
            rolling_orders_col,
            "active_customers",
        )
    )


def monthly_buyer_sketches(
    customer_months: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Compute each month's order count and a mergeable HyperLogLog sketch of its buyers."""
    return customer_months.groupBy("order_month", *keys).agg(
        F.sum("total_orders").alias("orders"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_BITS).alias("buyers"),
    )


def active_customer_rollup(
    sketches: DataFrame, keys: Sequence[str] = CHANNEL_KEYS
) -> DataFrame:
    """Estimate distinct buyers per month, quarter, year and overall by merging monthly sketches."""
    period_starts = {
        grain: F.trunc("order_month", grain) for grain in ("month", "quarter", "year")
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in {**period_starts, "all": F.lit(None).cast("date")}.items()
    ]
    return (
        sketches.select(F.inline(F.array(*periods)), *keys, "orders", "buyers")
        .groupBy("grain", "period_start", *keys)
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("active_customers"),
        )
    )


def quantiles(
    rows: DataFrame,
    metrics: dict[str, Column],
    keys: Sequence[str] = CHANNEL_KEYS,
    ranks: Sequence[int] = PERCENTILE_RANKS,
) -> DataFrame:
    """Estimate each metric's percentiles, ignoring nulls, with rank error <= 1 / QUANTILE_ACCURACY."""
    levels = [rank / 100 for rank in ranks]
    return (
        rows.withColumns(
            {name: value.cast("double") for name, value in metrics.items()}
        )
        .unpivot(list(keys), list(metrics), "metric", "value")
        .filter(F.col("value").isNotNull())
        .groupBy(*keys, "metric")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", levels, QUANTILE_ACCURACY).alias("values"),
        )
        .select("*", F.explode(F.map_from_arrays(F.lit(list(ranks)), "values")))
        .select(
            *keys,
            "metric",
            F.col("key").alias("percentile_rank"),
            "value_count",
            F.col("value").alias("approx_value"),
        )
    )


def find_heavy_hitters(orders: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all customers with at least ``min_share`` of the rows, and none below half of that.

    Frequent-item sketches are built in one scan and merged in two stages without shuffling orders.
    An n-item sketch has an error below 3.5 / n of the row count, here ``min_share`` / 8.
    """
    max_items_tracked = F.lit(math.ceil(28 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Group by a constant so empty input yields no rows; a global merge of zero sketches would fail.
    return (
        orders.filter(F.col("customer_id").isNotNull())
        .groupBy(integer_divide(F.spark_partition_id(), SKETCHES_PER_MERGE))
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_rows",
        )
        .toDF("customer_id", "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def _poisson_draw(random_bits: Column) -> Column:
    """Draw a Poisson(1) count from 64 uniformly random bits by inverse transform sampling."""
    uniform = random_bits / 2.0**64 + 0.5
    thresholds = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum((uniform > threshold).cast("int") for threshold in thresholds)


def bootstrap_ltv_intervals(
    subjects: DataFrame,
    keys: Sequence[str] = CHANNEL_KEYS,
    confidence: float = 0.95,
    num_replicates: int = 2000,
    num_blocks: int = 4096,
    min_customers: int = 100,
) -> DataFrame:
    """Compute mean lifetime margin with percentile bootstrap bounds (null for small groups).

    Customers are hashed into blocks, and each replicate weights the block totals with Poisson
    draws (Chamandy et al., 2012). All customers are included, but the resampling cost does not
    grow with their count. Hash-based draws and sums in cents keep the bounds deterministic.
    """
    block_totals = (
        subjects.dropna(subset=list(keys))
        .groupBy(*keys, F.pmod(F.xxhash64("customer_id"), num_blocks).alias("block"))
        .agg(
            F.count("*").alias("customers"),
            F.zeroifnull(F.sum(to_cents(F.col("lifetime_margin_total")))).alias(
                "cents"
            ),
        )
    )
    # Replicate 0 is the original, unweighted sample.
    is_original = F.col("replicate") == 0
    weight = F.when(is_original, 1).otherwise(
        _poisson_draw(F.xxhash64("block", "replicate"))
    )
    tail_prob = (1 - confidence) / 2
    customer_count = F.max(F.when(is_original, F.col("customers")))
    mean = safe_divide(F.col("cents"), F.col("customers") * 100)
    bounds = F.when(
        customer_count >= min_customers,
        F.percentile(F.when(~is_original, mean), [tail_prob, 1 - tail_prob]),
    )
    return (
        spread_out(block_totals, ["block"])
        .withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(num_replicates))))
        .withColumn("weight", weight)
        .groupBy(*keys, "replicate")
        .agg(
            *[
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in ("customers", "cents")
            ]
        )
        .groupBy(*keys)
        .agg(
            customer_count.alias("customers"),
            F.max(F.when(is_original, mean)).alias("mean_ltv"),
            bounds[0].alias("ci_lower_bound"),
            bounds[1].alias("ci_upper_bound"),
        )
    )
