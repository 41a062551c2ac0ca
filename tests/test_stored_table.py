"""Test StoredTable upserts, deletes, batch replays, interrupted writes and compaction."""

import random
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortwise.incremental import parts, stored_table
from cohortwise.incremental.parts import TableLayout
from cohortwise.incremental.stored_table import StoredTable
from cohortwise.sources.tables import create_local_df
from tests.support import (
    assert_rows_equal,
    concurrently,
    get_physical_plan,
    collect_rows,
    setting,
)

SCHEMA = "key string, value int"


def write(table, batch_id, rows):
    table.write(
        batch_id,
        create_local_df(table.spark, rows, SCHEMA),
        removed=F.col("value").isNull(),
    )


def get_scanned_dirs(rows):
    return {re.search(r"batches-[^/]+", path)[0] for path in rows.inputFiles()}


@pytest.mark.parametrize(
    "layout", [TableLayout(), TableLayout("key")], ids=["plain", "bucketed"]
)
def test_upserts_and_deletes_match_expected_snapshots(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr(stored_table, "MERGE_EVERY", 2)
    monkeypatch.setattr(parts, "BUCKET_ROWS", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], layout)
    rng, state, snapshots = random.Random(3), {}, []
    for batch_id in range(8):
        changes = {
            key: rng.choice([None, 1, 2]) for key in rng.sample([None, *"abcdef"], 4)
        }
        write(table, batch_id, changes.items())
        state = {key: value for key, value in (state | changes).items() if value}
        snapshots.append(state)
        upserted_rows = [row for row in changes.items() if row[1]]
        assert_rows_equal(collect_rows(table.written_in(batch_id)), upserted_rows)

    lookup_df = create_local_df(spark, [("b", 1), ("a", 1), ("a", None)], SCHEMA)

    def check_as_of(batch_id):
        rows = snapshots[batch_id].items()
        assert_rows_equal(collect_rows(table.read(batch_id)), rows)
        key_matches = [row for row in rows if row[0] in ("a", "b")]
        assert_rows_equal(
            collect_rows(table.lookup(lookup_df, "key", batch_id)), key_matches
        )
        value_matches = [row for row in rows if row[1] == 1]
        assert_rows_equal(
            collect_rows(table.lookup(lookup_df, "value", batch_id)), value_matches
        )

    with concurrently(check_as_of, range(len(snapshots))) as futures:
        for future in futures.values():
            future.result()

    assert len(get_scanned_dirs(table.read())) == 4
    expired_dirs = tuple(f"file://{path}/" for path in table.superseded(since=5))
    assert len(expired_dirs) == 5
    for batch_id in (5, 6, 7):
        assert not [
            path
            for path in table.read(batch_id).inputFiles()
            if path.startswith(expired_dirs)
        ]

    table.compact()
    assert_rows_equal(collect_rows(table.read()), state.items())
    assert len(get_scanned_dirs(table.read())) == 1


def test_unkeyed_table_appends_batches_idempotently(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MERGE_EVERY", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty() and table.last_batch() == -1
    for batch_id in (0, 1, 1, 2, 0, 2):
        write(table, batch_id, [("a", 1)])
    assert collect_rows(table.read()) == [("a", 1)] * 3


def test_interrupted_batch_preserves_last_committed_state(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    write(table, 0, [("a", 1)])
    failing_df = spark.range(1).select(
        F.lit("a").alias("key"), F.raise_error("stop").cast("int")
    )
    with pytest.raises(PySparkException):
        table.write(1, failing_df.toDF("key", "value"))
    # Simulate partial output from a writer that was killed mid-write.
    partial_dir = tmp_path / "batches-00000001-00000001-killed"
    partial_dir.mkdir()
    (partial_dir / "part-0.parquet").write_bytes(b"half a file")

    assert collect_rows(table.read()) == [("a", 1)]
    write(table, 1, [("a", 2)])
    assert collect_rows(table.read()) == [("a", 2)]


@pytest.fixture
def crowded(spark, tmp_path, monkeypatch):
    """Build a keyed table with a third of its rows under one hot lookup key, then delete a few rows."""
    monkeypatch.setattr(parts, "BUCKET_ROWS", 100)
    layout = TableLayout("key", crowded=True)
    table = StoredTable(spark, f"{tmp_path}/a store", SCHEMA, ["key", "value"], layout)
    rows = [("hot" if i % 3 == 0 else f"K{i // 2}", i) for i in range(3000)]
    table.write(0, create_local_df(spark, rows, SCHEMA))
    table.write(1, create_local_df(spark, rows[:10], SCHEMA), removed=True)
    return table, rows


def get_shuffle_keys(plan):
    return set(re.findall(r"hashpartitioning\((\w+)", plan))


def test_small_key_sets_use_plain_broadcast_joins(spark, crowded, capsys):
    table, rows = crowded
    keys = {"hot", "absent", "K7", "K700"}
    keys_df = create_local_df(spark, [(key,) for key in [*keys, None]], "key string")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = table.lookup(keys_df, "key", through=0)
        snapshot_df = table.read()
        for df, join_type in ((matched_df, "LeftSemi"), (snapshot_df, "LeftAnti")):
            plan = get_physical_plan(df, capsys)
            assert re.search(f"BroadcastHashJoin .*{join_type}", plan)
            assert "_slot" not in plan and "K700" not in plan
        assert_rows_equal(
            collect_rows(matched_df), [row for row in rows if row[0] in keys]
        )
        assert_rows_equal(collect_rows(snapshot_df), rows[10:])


def test_bucketed_joins_do_not_shuffle_stored_rows(spark, crowded, monkeypatch, capsys):
    monkeypatch.setattr(parts, "BROADCAST_KEYS", 0)
    table, rows = crowded
    keys = {"hot", "absent", *[f"K{i}" for i in range(0, 1500, 7)]}
    keys_df = (
        create_local_df(spark, [(key,) for key in keys], "asked string")
        .distinct()
        .toDF("key")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        matched_df = table.lookup(keys_df, "key", through=0)
        snapshot_df = table.read()
        for plan in (
            get_physical_plan(matched_df, capsys),
            get_physical_plan(snapshot_df, capsys),
        ):
            assert plan.count("Bucketed: true") == 1
            assert "_other_slot" in get_shuffle_keys(
                plan
            ) and "_slot" not in get_shuffle_keys(plan)
        assert_rows_equal(
            collect_rows(matched_df), [row for row in rows if row[0] in keys]
        )
        assert_rows_equal(collect_rows(snapshot_df), rows[10:])


def test_rewritten_history_is_read_with_equi_joins_only(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(parts, "BUCKET_ROWS", 100)
    monkeypatch.setattr(parts, "BROADCAST_KEYS", 0)
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["key", "value"], TableLayout("key", crowded=True)
    )
    history = [("long, but not hot", i) for i in range(200)]
    unchanged_rows = [(None, 1), ("K0", None), *[(f"K{i}", i) for i in range(3000)]]
    deleted_rows = [(None, 2), ("K1", None), *history[150:]]
    table.write(
        0, create_local_df(spark, unchanged_rows + history[:150] + deleted_rows, SCHEMA)
    )
    table.write(1, create_local_df(spark, [*history[50:], ("new", 0)], SCHEMA))
    table.write(2, create_local_df(spark, deleted_rows, SCHEMA), removed=True)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        snapshot_df = table.read()
        assert set(
            re.findall(r"Join condition: (.*)", get_physical_plan(snapshot_df, capsys))
        ) <= {"None"}
        assert_rows_equal(
            collect_rows(snapshot_df), [*unchanged_rows, *history[:150], ("new", 0)]
        )


def test_lookup_handles_small_batch_with_large_key_set(spark, crowded, monkeypatch):
    monkeypatch.setattr(parts, "BROADCAST_KEYS", 0)
    table, rows = crowded
    assert_rows_equal(
        collect_rows(table.lookup(create_local_df(spark, rows, SCHEMA), "key")),
        rows[10:],
    )


def test_hot_key_is_distributed_across_buckets(crowded):
    rows_per_file_df = (
        crowded[0].read(0).filter("key = 'hot'").groupBy(F.input_file_name()).count()
    )
    assert max(count for _, count in collect_rows(rows_per_file_df)) < 400


def test_accumulated_changes_are_compacted_into_initial_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "FOLD_ROWS", 0)
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], TableLayout("key"))
    dir_counts = []
    for batch_id, keys in enumerate(["abcdef", "ab", "cg"]):
        write(table, batch_id, [(key, batch_id) for key in keys])
        dir_counts.append(len(get_scanned_dirs(table.read())))
    assert dir_counts == [1, 2, 1]
    assert dict(collect_rows(table.read())) == dict(
        zip("abcdefg", [1, 1, 2, 0, 0, 0, 2])
    )
    assert sorted(collect_rows(table.written_in(2))) == [("c", 2), ("g", 2)]
