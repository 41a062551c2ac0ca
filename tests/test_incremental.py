"""Tests that streaming and revision jobs match batch results across failures and replays."""

import random
import re
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from cohortwise.incremental import backlog
from cohortwise.incremental.order_book import OrderBook
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.operators.order_lines import ORDER_COLUMNS
from cohortwise.operators.revisions import split_backlog
from cohortwise.operators.staging import stage_orders
from cohortwise.sources.schemas import INPUTS, PAYBACK_MART, RAW_TABLES
from cohortwise.sources.tables import read_table
from cohortwise.sql_statements import get_statement
from cohortwise.streaming import runs
from cohortwise.streaming.base import read_input_stream
from cohortwise.streaming.customers import ActivitySpells
from cohortwise.streaming.orders import OrderIngest
from tests.support import (
    assert_matches_sql,
    at,
    inject_invalid_retention,
    concurrently,
    create_input_df,
    order,
    get_physical_plan,
    collect_rows,
    get_selected_names,
    arrow_to_tuples,
    write_table,
    write_tables,
)

# Maps each streaming job to the last table it writes in a micro-batch.
LAST_TABLES = {
    "stream_order_ingest": "staged_orders",
    "stream_order_checks": "daily_checks",
    "stream_daily_channel_margin": "daily_channel_margin",
    "stream_customer_lifetimes": "customer_lifetimes",
    "stream_activity_spells": "activity_spells",
    "stream_signup_conversion": "conversions",
    "stream_cohort_payback": "payback_mart",
}


@pytest.fixture(scope="module")
def stopping():
    """Yield a helper that injects and expects a failure before or after a table's batch write."""
    original_write = StoredTable.write
    pending_failures = {}

    def write_with_failure(table, batch_id, *args, **kwargs):
        when = pending_failures.pop((table.folder.path, batch_id), None)
        if when != "before":
            original_write(table, batch_id, *args, **kwargs)
        if when:
            raise InterruptedError("stopped for the test")

    def expect_failure(when, table_path, batch_id):
        pending_failures[str(table_path), batch_id] = when
        errors = (InterruptedError, StreamingQueryException)
        return pytest.raises(errors, match="stopped for the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, "write", write_with_failure)
        yield expect_failure


def read_shuffled_rows(shop_dir, name):
    rows = arrow_to_tuples(pq.read_table(f"{shop_dir}/{name}.parquet"))
    return random.Random(name).sample(rows, len(rows))


@pytest.fixture(scope="module")
def troubled_streams(request, spark, shop_dir, tmp_path_factory, stopping):
    """Yield a future of each stream's result after three shuffled batches, two interrupted."""
    root = tmp_path_factory.mktemp("streams")

    def run_with_failures(name):
        static_tables = {
            table: read_shuffled_rows(shop_dir, table) for table in RAW_TABLES
        }
        streamed_tables = {"raw_orders": static_tables.pop("raw_orders")}
        if name == "stream_signup_conversion":
            streamed_tables["raw_customers"] = static_tables.pop("raw_customers")
        data_dir = write_tables(root / name / "data", **static_tables)
        store = root / name / "store"
        run = partial(getattr(runs, name), spark, data_dir, str(store))

        def write_input_batch(part):
            for table, rows in streamed_tables.items():
                write_table(
                    f"{data_dir}/{table}.parquet/late-{part}.parquet",
                    table,
                    rows[part::3],
                )

        write_input_batch(0)
        run()
        for batch_id, when in enumerate(("before", "after"), 1):
            write_input_batch(batch_id)
            with stopping(when, store / LAST_TABLES[name], batch_id):
                run()
        return run()

    with concurrently(run_with_failures, get_selected_names(request)) as futures:
        yield futures


def test_late_order_merges_two_activity_spells(spark, tmp_path):
    first = at("2024-01-01")
    middle = at("2024-03-31")
    last = at("2024-06-29")
    data_dir = write_tables(
        tmp_path, raw_orders=[order("A", "C", first), order("B", "C", last)]
    )
    job = ActivitySpells(spark, str(tmp_path / "store"))
    assert job.run(read_input_stream(spark, data_dir, "raw_orders")).count() == 2

    for i in range(2):
        late_path = f"{data_dir}/raw_orders.parquet/late-{i}.parquet"
        write_table(late_path, "raw_orders", [order("M", "C", middle)])
    spells = job.run(
        read_input_stream(spark, data_dir, "raw_orders", files_per_batch=1)
    )
    assert collect_rows(spells) == [("C", first, last, 3, True)]
    assert job.table.last_batch() == 2 and job.table.written_in(2).isEmpty()


def test_mart_is_not_published_when_checks_fail(spark, tmp_path, monkeypatch):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("C", None, "direct", None)],
        raw_orders=[order("A", "C", "2024-01-01")],
    )
    inject_invalid_retention(monkeypatch)
    with pytest.raises(StreamingQueryException, match="retention_bounds: 1"):
        runs.stream_cohort_payback(spark, data_dir, str(tmp_path / "store"))
    assert not (tmp_path / "store" / "payback_mart").exists()


def test_handles_out_of_order_and_duplicate_revisions(spark, shop_dir, tmp_path):
    book = OrderBook(spark, str(tmp_path))
    book.load(read_table(spark, shop_dir, "raw_orders"))
    revisions = read_table(spark, shop_dir, "order_revisions")
    reversed_batches = [
        revisions.filter(f"pmod(revision_id, 3) = {part}") for part in (2, 1, 0)
    ]
    for batch_id, batch_df in enumerate([*reversed_batches, revisions], 1):
        book.apply(batch_id, batch_df)
    assert book.table.written_in(4).isEmpty()
    assert_matches_sql(book.orders(), shop_dir, get_statement("merge_order_revisions"))


def test_split_backlog_preserves_all_revisions(spark, shop_dir):
    revisions = read_table(spark, shop_dir, "order_revisions")
    batches = split_backlog(revisions, 5)
    assert sum(batch_df.count() for batch_df, _ in batches) == revisions.count()
    assert split_backlog(revisions.limit(0), 2) == []
    assert split_backlog(revisions, 3, finished=batches[-1][1]) == []

    incomplete_df = revisions.filter("revision_id % 7 != 3")
    replayed_batches = split_backlog(
        revisions, 2, finished=split_backlog(incomplete_df, 1)[-1][1]
    )
    assert (
        sum(batch_df.count() for batch_df, _ in replayed_batches) == revisions.count()
    )


def list_batch_ids(table_dir):
    return sorted(
        int(batch_dir.name.split("-")[2]) for batch_dir in table_dir.iterdir()
    )


def test_fact_refresh_resumes_from_failed_batch(spark, small_dir, tmp_path, stopping):
    refresh = partial(
        backlog.refresh_order_fact, spark, small_dir, str(tmp_path), batches=3
    )
    for table in ("orders", "order_fact"):
        with stopping("before", tmp_path / table, 2):
            refresh()
        assert list_batch_ids(tmp_path / table) == [0, 1]

    for _ in range(2):
        assert_matches_sql(refresh(), small_dir, get_statement("refresh_order_fact"))
        for table in ("orders", "order_fact"):
            assert list_batch_ids(tmp_path / table) == [0, 1, 2, 3]
    initial_count, *incremental_counts = (
        pq.read_table(f).num_rows for f in sorted(tmp_path.glob("order_fact/*"))
    )
    assert 0 < sum(incremental_counts) < initial_count / 2


def make_refund_revision(revision_id, order_id, timestamp, amount):
    revision = dict(
        zip(ORDER_COLUMNS, order(order_id, "marketplace", timestamp, refund=amount))
    )
    revision |= {
        "revision_id": revision_id,
        "revised_at": at("2025-01-01"),
        "is_deleted": False,
    }
    return [
        revision[name] for name in StructType.fromDDL(INPUTS["order_revisions"]).names
    ]


def test_late_refund_rewrites_only_affected_order(spark, tmp_path):
    start = at("2024-01-01")
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("marketplace", start, "direct", "US")],
        raw_orders=[
            order(f"O{n}", "marketplace", start + timedelta(hours=n))
            for n in range(500)
        ],
        order_revisions=[make_refund_revision(1, "O0", start, 10.0)],
    )
    fact = backlog.refresh_order_fact(spark, data_dir, f"{tmp_path}/store")
    assert_matches_sql(fact, data_dir, get_statement("refresh_order_fact"))
    batch_dirs = sorted(tmp_path.glob("store/order_fact/*"))
    assert [pq.read_table(batch_dir).num_rows for batch_dir in batch_dirs] == [500, 1]


def test_successive_backlogs_yield_one_net_restatement_per_cohort_cell(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[("marketplace", None, "direct", "US")],
        raw_orders=[order("A", "marketplace", "2024-01-01")],
    )
    margins = []
    for revision_id, amount in enumerate([10.0, 30.0, 0.0], 1):
        path = f"{data_dir}/order_revisions.parquet/late-{revision_id}.parquet"
        write_table(
            path,
            "order_revisions",
            [make_refund_revision(revision_id, "A", "2024-01-01", amount)],
        )
        restatements = backlog.restate_cohort_payback(
            spark, data_dir, f"{tmp_path}/store"
        )
        margins.append([row[6:8] for row in collect_rows(restatements)])
    assert margins == [[(100, 90)], [(100, 70)], []]
    assert list_batch_ids(tmp_path / "store" / "restatements") == [1, 2, 3]


def test_order_ingest_prunes_partitions_to_incoming_months(spark, tmp_path, capsys):
    job = OrderIngest(spark, str(tmp_path))
    orders = [order(f"O{month}", "C", f"2024-0{month}-05") for month in range(1, 7)]
    job.apply(create_input_df(spark, "raw_orders", orders), 0)
    stored_df = job._earlier_versions(
        stage_orders(create_input_df(spark, "raw_orders", orders[2:3])), 1
    )
    assert re.search(
        r"PartitionFilters: .*order_month.*2024-03-01",
        get_physical_plan(stored_df, capsys),
    )
    assert collect_rows(stored_df.select("order_id")) == [("O3",)]
