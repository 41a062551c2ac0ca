"""Test readers, writers and scratch storage with synthetic and deliberately malformed files."""

from collections import Counter
from itertools import count
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cohortwise.sources import exports, scratch
from cohortwise.sources.folders import Folder
from cohortwise.sources.schemas import INPUTS
from cohortwise.sources.tables import create_local_df
from cohortwise.sources.text_lines import read_lines
from tests import awkward_rows
from tests.support import assert_rows_equal, create_input_df, collect_rows, setting


@pytest.mark.parametrize("name", awkward_rows.TABLES)
def test_csv_round_trips_exactly(spark, tmp_path, name):
    rows = awkward_rows.TABLES[name]
    exports.publish({name: create_input_df(spark, name, rows)}, str(tmp_path))
    loaded_df = exports.read_export(spark, str(tmp_path), name, INPUTS[name])
    assert_rows_equal(collect_rows(loaded_df), rows, tolerance=0)


def test_multiline_csv_leaves_other_files_splittable(spark, tmp_path):
    schema = "file string, id int, text string"
    expected = []
    (tmp_path / "in").mkdir()
    for name, text in (("plain", 'a, "b"'), ("notes", "line\nbreak")):
        rows = [(name, *row) for row in enumerate([text, "", None, " "] * 100)]
        exports.write_mart(
            create_local_df(spark, rows, schema).coalesce(1), f"{tmp_path}/{name}"
        )
        (part_file,) = (tmp_path / name).glob("*.csv")
        (tmp_path / "in" / f"{name}.csv").write_bytes(part_file.read_bytes())
        expected += rows
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        loaded_df = exports.read_raw_csv(
            spark, f"{tmp_path}/in", schema, multiline="note*"
        )
        actual = collect_rows(loaded_df.withColumn("task", F.spark_partition_id()))
    assert_rows_equal([row[:3] for row in actual], expected)
    partitions_per_file = Counter(
        name for name, _ in {(row[0], row[3]) for row in actual}
    )
    assert partitions_per_file["notes"] == 1 < partitions_per_file["plain"]


def test_exports_limit_rows_per_file_and_load_lazily(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 100)
    exports.publish({"table": spark.range(1000, numPartitions=1)}, str(tmp_path))
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "opening")
    loaded_df = exports.read_export(spark, str(tmp_path), "table", "id bigint")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (len(loaded_df.inputFiles()), loaded_df.count(), get_job_ids("opening")) == (
        10,
        1000,
        [],
    )


@pytest.mark.parametrize("moves_done", range(6))
def test_interrupted_commit_leaves_exports_consistent(spark, tmp_path, moves_done):
    def get_row_counts():
        dfs = [
            exports.read_export(spark, str(tmp_path), name, "id bigint")
            for name in "ab"
        ]
        return [df.count() for df in dfs]

    exports.publish({name: spark.range(1) for name in "ab"}, str(tmp_path))
    original_move = Folder.move_to
    move_counter = count()

    def move_or_interrupt(folder, target):
        if next(move_counter) == moves_done:
            raise InterruptedError
        original_move(folder, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move_to", move_or_interrupt)
        exports.publish({name: spark.range(2) for name in "ab"}, str(tmp_path))
    # The first move publishes the commit record.
    expected = [2, 2] if moves_done else [1, 1]
    assert get_row_counts() == expected
    exports.recover_pending_commits(spark, str(tmp_path))
    assert [
        spark.read.csv(f"{tmp_path}/{name}", header=True).count() for name in "ab"
    ] == expected


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "spend.csv").write_text(
        "month,channel,spend\n2024-01-01,direct,1.5\n,,\n"
    )
    inferred_df = exports.read_raw_csv(spark, str(tmp_path / "spend.csv"))
    assert inferred_df.dtypes == [
        ("month", "date"),
        ("channel", "string"),
        ("spend", "double"),
    ]


@pytest.mark.parametrize(
    "text", ["b,a\n1,2\n", "a,b\n1,two\n"], ids=["header", "value"]
)
def test_read_export_raises_on_schema_mismatch(spark, tmp_path, text):
    (tmp_path / "numbers.csv").write_text(text)
    with pytest.raises((Py4JJavaError, PySparkException)):
        exports.read_export(spark, str(tmp_path), "numbers", "a int, b int").collect()


def test_failed_publish_preserves_existing_exports(spark, tmp_path):
    exports.publish({"first": spark.range(1), "second": spark.range(1)}, str(tmp_path))
    failing_df = spark.range(1).select(F.raise_error("stop").cast("long").alias("id"))
    with pytest.raises(PySparkException):
        exports.publish({"first": spark.range(5), "second": failing_df}, str(tmp_path))
    assert exports.read_export(spark, str(tmp_path), "first", "id bigint").count() == 1


def test_replaced_export_is_backed_up(spark, tmp_path):
    for num_rows in (3, 1):
        exports.publish({"table": spark.range(num_rows)}, str(tmp_path), "parquet")
    (backup_dir,) = tmp_path.glob("_replaced/*/table")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 1
    assert spark.read.parquet(str(backup_dir)).count() == 3


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    files = {name: [f"{name} {i}" * (i % 4) for i in range(400)] for name in "ab"}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        actual = collect_rows(read_lines(spark, str(tmp_path)))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert (
        sorted((path[-1], line_number, text) for _, path, line_number, text in actual)
        == expected
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(path.startswith(checkpoint_uri) for path in materialized_df.inputFiles())


def test_workspace_cleans_up_only_its_own_tables(spark):
    with pytest.raises(InterruptedError), scratch.workspace(spark, "test") as workspace:
        temp_df = workspace.table(spark.range(3))
        materialized_df = scratch.materialize(temp_df, "numbers")
        raise InterruptedError
    assert not [path for path in temp_df.inputFiles() if Folder(spark, path).exists()]
    assert materialized_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
