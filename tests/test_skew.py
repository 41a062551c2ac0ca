"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import re
import statistics
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cohortwise.operators import order_fact, order_statistics, quality, quarantine, skew
from cohortwise.operators.slices import SLICE
from cohortwise.plans import marts, planning, steps
from cohortwise.plans.layers import Layers
from cohortwise.sources.tables import create_local_df
from cohortwise.sql_statements import get_statement
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    order,
    get_physical_plan,
    collect_rows,
    setting,
    write_tables,
)


@pytest.mark.parametrize("slice_rows", [1, 40])
def test_fact_is_independent_of_slice_boundaries(
    spark, shop_dir, monkeypatch, slice_rows
):
    monkeypatch.setattr("cohortwise.operators.slices.SLICES_PER_PARTITION", 400)
    layers = Layers.from_parquet(spark, shop_dir)
    layers.slices = order_fact.build_history_slices(
        layers.table("raw_orders"), slice_rows
    )
    assert layers.slices.cuts
    assert_matches_sql(layers.fact, shop_dir, get_statement("fact_order_transactions"))


def test_hot_key_orders_with_same_timestamp_are_split_evenly(spark, tmp_path):
    start = at("2024-11-29")
    hot_orders = [order(f"F{i}", "marketplace", start) for i in range(3000)]
    other_orders = [
        order(f"R{i}", f"C{i % 1500}", start + timedelta(hours=i)) for i in range(6000)
    ]
    customers = [
        (name, start, "direct", "US")
        for name in {row[1] for row in hot_orders + other_orders}
    ]
    data_dir = write_tables(
        tmp_path, raw_customers=customers, raw_orders=hot_orders + other_orders
    )

    layers = Layers.from_parquet(spark, data_dir)
    layers.slices = order_fact.build_history_slices(
        layers.staged_orders, min_slice_rows=300
    )
    sequenced_df = order_fact.with_order_sequence(layers.orders, layers.slices)
    max_slice_rows = (
        sequenced_df.groupBy("customer_id", SLICE)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_rows < 700
    assert {boundary["key"] for boundary in layers.slices.cuts} == {"marketplace"}
    assert_matches_sql(layers.fact, data_dir, get_statement("fact_order_transactions"))


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.expr(
        "CASE WHEN id % 6 IN (1, 2) THEN 'hot' WHEN id % 6 > 0 THEN string(id) END"
    )
    return spark.range(3000, numPartitions=12).select(key.alias("key"), "id")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_local_df(
        spark, [("hot", 1), ("3", 2), (None, 3)], "key string, value int"
    )
    hot_keys = skew.detect_hot_keys(skewed, "key", hot_rows=300)
    assert hot_keys == ["hot"]
    joined_df = skew.lookup_join(skewed, lookup_df, "key", how, [*hot_keys, "4"])
    assert_rows_equal(
        collect_rows(joined_df), collect_rows(skewed.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("broadcast_keys", [0, 10**6])
def test_matching_equals_semi_join_with_and_without_broadcast(
    skewed, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    keys_df = skewed.filter("id < 400")
    matched_df = skew.matching(skewed, keys_df, "key")
    assert_rows_equal(
        collect_rows(matched_df),
        collect_rows(skewed.join(keys_df.select("key"), "key", "semi")),
    )


def test_salted_join_distributes_hot_key_and_scans_input_once(spark, skewed, capsys):
    lookup_df = create_local_df(spark, [("hot", 1)], "key string, value int").hint(
        "merge"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "12"):
            joined_df = skew.lookup_join(skewed, lookup_df, "key", hot=["hot"])
            assert (
                get_physical_plan(joined_df, capsys).split("\n\n")[0].count("Range")
                == 1
            )
            partition_ids_df = joined_df.select(F.spark_partition_id().alias("task"))
            partition_sizes = collect_rows(partition_ids_df.groupBy("task").count())
    assert max(count for _, count in partition_sizes) < 400


def test_join_dimension_result_is_independent_of_broadcast(skewed, monkeypatch):
    df = skewed.withColumn("parity", F.col("id") % 2)
    dimension_df = df.filter("id < 50").groupBy("key", "parity").count()
    expected = collect_rows(skew.join_dimension(df, dimension_df, ["key", "parity"]))
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    assert_rows_equal(
        collect_rows(skew.join_dimension(df, dimension_df, ["key", "parity"])), expected
    )


def test_hot_key_duplicates_are_flagged_across_multiple_partitions(spark, skewed):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        flagged_df = skew.flag_repeats(skewed, ["key"], [F.desc("id")])
        rows = collect_rows(flagged_df.withColumn("task", F.spark_partition_id()))
    assert len(rows) == 3000
    first_rows = [
        (key, row_id) for key, row_id, is_duplicate, _ in rows if not is_duplicate
    ]
    assert_rows_equal(first_rows, collect_rows(skewed.groupBy("key").agg(F.max("id"))))
    assert len({partition_id for key, _, _, partition_id in rows if key == "hot"}) == 3


def test_only_small_tables_are_broadcast(spark, capsys):
    large_df = spark.range(10**9)
    lookup_df = spark.range(2_000_000).filter("id % 100000 = 0")
    assert "Broadcast" in get_physical_plan(
        large_df.join(skew.broadcast_if_small(lookup_df, 20), "id"), capsys
    )
    assert "Broadcast" not in get_physical_plan(
        large_df.join(skew.broadcast_if_small(lookup_df, 19), "id"), capsys
    )


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(0)
    group_specs = [
        ("one", 1, 9),
        ("apart", 2, 10**7),
        ("tied", 500, 3),
        (None, 401, 10**5),
    ]
    groups = {
        name: [Decimal(rng.randint(-max_cents, max_cents)) / 100 for _ in range(size)]
        for name, size, max_cents in group_specs
    }
    rows = [
        (name, amount)
        for name, amounts in groups.items()
        for amount in [*amounts, None]
    ]
    df = create_local_df(
        spark, [*rows, ("empty", None)], "name string, amount decimal(18,2)"
    )
    medians_df = order_statistics.median_amount(
        df.groupBy("name", "amount").count(), ["name"]
    )
    expected = {
        name: float(statistics.median(amounts)) for name, amounts in groups.items()
    }
    assert dict(collect_rows(medians_df)) == expected


def test_payback_mart_scans_each_table_once_with_pruning_and_pushdown(
    spark, small_dir, capsys
):
    plan = get_physical_plan(marts.cohort_retention_payback(spark, small_dir), capsys)
    assert plan.count("ReadSchema") == 3
    assert "order_status" not in plan
    assert "GreaterThan(gross_order_value,0.0)" in plan
    assert plan.count("row_number(), 1, Partial") == 2


def test_cohort_assignment_prunes_cogs_column(spark, small_dir, capsys):
    assert "cogs_amount" not in get_physical_plan(
        marts.assign_cohorts(spark, small_dir), capsys
    )


def test_planning_queries_do_not_shuffle_after_explode(spark, small_dir, capsys):
    assert "Exchange" not in get_physical_plan(
        planning.survival_curves(spark, small_dir), capsys
    )
    plan_tree = get_physical_plan(
        planning.dcf_ltv_projections(spark, small_dir), capsys
    ).split("\n\n")[0]
    assert plan_tree.count("Exchange") == 1 and plan_tree.index(
        "Generate"
    ) < plan_tree.index("Exchange")


@pytest.mark.parametrize(("slice_rows", "in_last_plan"), [(40, 0), (10**6, 1)])
def test_fact_deduplicates_orders_once(
    spark, small_dir, capsys, slice_rows, in_last_plan
):
    layers = Layers.from_parquet(spark, small_dir)
    layers.slices = order_fact.build_history_slices(
        layers.table("raw_orders"), slice_rows
    )
    assert bool(layers.slices.cuts) != bool(in_last_plan)
    assert (
        get_physical_plan(layers.fact, capsys).count(
            "GreaterThan(gross_order_value,0.0)"
        )
        == in_last_plan
    )


def test_attach_cohorts_does_not_sequence_orders(spark, small_dir, capsys):
    plan = get_physical_plan(steps.attach_cohorts(spark, small_dir), capsys)
    assert "_salt" in plan
    assert not [
        line for line in plan.splitlines() if "windowspec" in line and "order_" in line
    ]


def test_audit_scans_orders_once_after_counting_ids(spark, small_dir, capsys):
    read_table = Layers.from_parquet(spark, small_dir).table
    plan = get_physical_plan(
        quality.audit_raw(read_table("raw_customers"), read_table("raw_orders")), capsys
    )
    assert plan.count("raw_orders.parquet") == 1


def test_quarantine_ranks_only_duplicate_ids(spark, small_dir, monkeypatch):
    ranked_ids = []

    def spy_flag_repeats(df, *args):
        ranked_ids.extend(collect_rows(df.select("order_id")))
        return skew.flag_repeats(df, *args)

    monkeypatch.setattr(quarantine, "flag_repeats", spy_flag_repeats)
    read_table = Layers.from_parquet(spark, small_dir).table
    quarantine.classify_orders(read_table("raw_orders"), read_table("raw_customers"))
    duplicates_df = (
        read_table("raw_orders").groupBy("order_id").count().filter("count > 1")
    )
    assert ranked_ids and set(ranked_ids) <= set(
        collect_rows(duplicates_df.select("order_id"))
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_store_first_keeps_top_ranked_row_per_key(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    rows = [("a", 2), ("a", 1), ("a", 1), ("b", None), (None, 4), (None, 3)]
    df = create_local_df(spark, rows, "key string, value int")
    deduplicated_df = skew.store_first(df, ["key"], skew.nulls_last("value"))
    assert_rows_equal(collect_rows(deduplicated_df), [("a", 1), ("b", None), (None, 3)])


def test_many_duplicate_keys_leave_most_unique_rows_unshuffled(spark, monkeypatch):
    ranked_rows = []
    original_keep_first = skew.keep_first

    def spy_keep_first(df, keys, precedence):
        ranked_rows.extend(collect_rows(df.select("key", "value")))
        return original_keep_first(df, keys, precedence)

    monkeypatch.setattr(skew, "keep_first", spy_keep_first)
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 50)
    first_rows = [(None, 1), *[(f"K{i}", 1) for i in range(5000)]]
    duplicate_rows = [(key, 2) for key, _ in first_rows[:400]]
    df = create_local_df(spark, duplicate_rows + first_rows, "key string, value int")
    deduplicated_df = skew.store_first(df, ["key"], skew.nulls_last("value"))
    assert_rows_equal(collect_rows(deduplicated_df), first_rows)
    # Unique keys that share a bucket with a duplicate key are also ranked, but remain unchanged.
    assert 2 * len(duplicate_rows) < len(ranked_rows) < 1500


def test_materialized_layers_rank_only_duplicate_ids(spark, tmp_path, monkeypatch):
    ranked_ids = []
    original_keep_first = skew.keep_first

    def spy_keep_first(df, keys, precedence):
        ranked_ids.extend(collect_rows(df.select(*keys)))
        return original_keep_first(df, keys, precedence)

    monkeypatch.setattr(skew, "keep_first", spy_keep_first)
    orders = [order(f"O{i}", "C1", "2024-01-02") for i in range(5)]
    data_dir = write_tables(
        tmp_path, raw_orders=[*orders, order("O0", "C2", "2024-01-01")]
    )
    deduplicated_df = Layers.from_parquet(spark, data_dir).pinned().orders
    assert ranked_ids == [("O0",), ("O0",)]
    expected = [("O0", "C2"), *[row[:2] for row in orders[1:]]]
    assert_rows_equal(
        collect_rows(deduplicated_df.select("order_id", "customer_id")), expected
    )


def test_slicing_reuses_materialized_orders(spark, shop_dir):
    layers = Layers.from_parquet(spark, shop_dir).pinned()
    assert layers.slices.rows_stored
    layers.slices = order_fact.build_history_slices(layers.orders, 40).of_stored_rows()
    assert layers.slices.cuts
    materialized_files = {*layers.orders.inputFiles(), *layers.customers.inputFiles()}
    assert set(layers.fact.inputFiles()) == materialized_files
    assert_matches_sql(layers.fact, shop_dir, get_statement("fact_order_transactions"))


@pytest.mark.parametrize("slice_rows", [40, 10**6])
def test_sort_partitions_scale_with_order_count(
    spark, shop_dir, monkeypatch, capsys, slice_rows
):
    monkeypatch.setattr(skew, "ROWS_PER_SORT", 200)
    layers = Layers.from_parquet(spark, shop_dir).pinned()
    layers.slices = order_fact.build_history_slices(
        layers.orders, slice_rows
    ).of_stored_rows()
    sequenced_df = order_fact.with_order_sequence(layers.orders, layers.slices)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput (.*)", get_physical_plan(sequenced_df, capsys)
    )
    assert sum("gross_order_value" in columns for columns in shuffle_inputs) == 1
    partition_ids = [
        row[-1]
        for row in collect_rows(sequenced_df.withColumn("task", F.spark_partition_id()))
    ]
    assert len(partition_ids) / len(set(partition_ids)) <= 200
    assert_matches_sql(layers.fact, shop_dir, get_statement("fact_order_transactions"))


def test_fact_does_not_shuffle_derived_columns(spark, small_dir, capsys):
    plan = get_physical_plan(
        Layers.from_parquet(spark, small_dir).pinned().fact, capsys
    )
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert "gross_order_value" in shuffle_inputs
    assert not re.search(
        "order_month|net_order_revenue|gross_contribution_margin", shuffle_inputs
    )


def test_audit_does_not_shuffle_amounts(spark, small_dir, capsys):
    read_table = Layers.from_parquet(spark, small_dir).table
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_physical_plan(
            quality.audit_raw(read_table("raw_customers"), read_table("raw_orders")),
            capsys,
        )
    shuffle_inputs = " ".join(re.findall(r"\) Exchange\nInput (.*)", plan))
    assert (
        "order_timestamp" in shuffle_inputs
        and "gross_order_value" not in shuffle_inputs
    )


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_flag_keys_marks_matches_and_preserves_all_rows(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(skew, "BROADCAST_KEYS", broadcast_keys)
    df = create_local_df(spark, [("a",), ("a",), ("b",), (None,)], "key string")
    keys_df = create_local_df(spark, [("a",), ("c",), (None,)], "key string")
    flagged_df = skew.flag_keys(df, keys_df, "key", "listed")
    assert_rows_equal(
        collect_rows(flagged_df), [("a", True), ("a", True), ("b", None), (None, None)]
    )
