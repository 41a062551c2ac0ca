"""Shared test helpers for building small tables and comparing results."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.operators import payback
from cohortwise.sources.schemas import INPUTS
from cohortwise.sources.tables import create_local_df
from cohortwise.sql_statements import get_statement


def get_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def at(text):
    return datetime.fromisoformat(text)


def order(
    order_id,
    customer_id,
    timestamp,
    gross=100.0,
    discount=0.0,
    cogs=0.0,
    refund=0.0,
    status="ok",
):
    """Build a raw order row."""
    timestamp = at(timestamp) if isinstance(timestamp, str) else timestamp
    return (order_id, customer_id, timestamp, gross, discount, cogs, refund, status)


def create_input_df(spark, name, rows):
    """Create a DataFrame from rows using the schema of the input table ``name``."""
    return create_local_df(spark, rows, INPUTS[name])


def create_subjects_df(spark, rows, covariates=()):
    """Create a DataFrame of survival subjects from (channel, duration, event, *covariates) rows."""
    schema = "acquisition_channel_id string, observed_duration_t decimal(18,2), event_churned_e int"
    decimal_rows = [
        (channel, Decimal(f"{duration:.2f}"), *rest)
        for channel, duration, *rest in rows
    ]
    return create_local_df(
        spark, decimal_rows, schema + "".join(f", {name} double" for name in covariates)
    )


@contextmanager
def concurrently(function, names):
    """Run ``function(name)`` in a thread pool and yield the futures, keyed by name.

    On tiny inputs Spark spends most of its time planning, which uses one core per query.
    """
    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(function, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_names(request):
    """Return the ``name`` parameters of the selected tests that use the current fixture."""
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [item.callspec.params["name"] for item in dependent_tests]


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_physical_plan(df, capsys):
    """Return the formatted physical plan: the tree, a blank line, then per-node details."""
    df.explain("formatted")
    return capsys.readouterr().out


def inject_invalid_retention(monkeypatch):
    """Patch the payback mart to report an out-of-range retention rate."""
    monkeypatch.setattr(
        payback, "retention_rate", lambda df: df.selectExpr("*", "2d retention_rate")
    )


def collect_rows(df):
    """Collect a DataFrame's rows as tuples."""
    return arrow_to_tuples(df.toArrow())


def write_table(path, name, rows):
    """Write rows as one Parquet file with the schema of the input table ``name``."""
    schema = to_arrow_schema(StructType.fromDDL(INPUTS[name]))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir``; omitted tables are written empty."""
    for name in INPUTS:
        write_table(
            f"{data_dir}/{name}.parquet/part-0.parquet", name, tables.get(name, [])
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run self-contained SQL in DuckDB over the tables in ``data_dir``; return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUTS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def fetch_sql_rows(data_dir, name):
    """Run a packaged SQL statement and return its rows as dictionaries."""
    return run_sql(data_dir, get_statement(name)).to_pylist()


def arrow_to_tuples(table):
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order: floats within ``tolerance``, other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual, expected):
        rows_match = all(
            _values_match(*pair, tolerance) for pair in zip(left, right, strict=True)
        )
        assert rows_match, f"\n     got {left}\nexpected {right}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, data_dir, sql):
    """Assert that a DataFrame or Arrow table has the columns, types and rows of self-contained SQL."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql)
    columns = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], set(columns[0]) ^ set(columns[1])
    assert_rows_equal(arrow_to_tuples(actual), arrow_to_tuples(expected))
