"""Test data and helpers for small corpus tables. All texts, messages and addresses are synthetic."""

import random
import re
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortwise.llm.tables import CORPUS_TABLES
from cohortwise.sources.tables import create_local_df
from cohortwise.sql_statements import get_statement
from tests.support import assert_rows_equal, arrow_to_tuples

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document row size lot copies copy score predicted fingerprint group spans start position "
    "term word n host path rule verdict targets address vector leaves message parent link depth "
    "text_hash origin part file key count target _place"
).split()

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=500):
    """Generate a string of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "One"),
    (9005, "  ÄPFEL İki Straße\u00a0ΣΑΣ \u2003 日本語 😀\x00nul\x1fend\n\n"),
    (9006, generate_text("long", 30_000)),
    (9007, "x" * 100_000),
    (9008, generate_text("repeated row", 80)),
    (9008, generate_text("repeated row", 80)),
    (9008, generate_text("repeated id", 80)),
    (None, generate_text("no id", 80)),
    (None, None),
    (-(2**63), generate_text("lowest id", 60)),
    (2**63 - 1, generate_text("highest id", 60)),
]


def add_conflicting_columns(df):
    """Add extra columns to check that operators tolerate collisions with their internal names."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows):
    return add_conflicting_columns(
        create_local_df(spark, rows, "doc_id bigint, text string")
    )


def read_rows(data_dir, table_name):
    return arrow_to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, ddl in CORPUS_TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), Path(data_dir, f"{name}.parquet")
        )
    return str(data_dir)


def assert_matches_statement(result_df, data_dir, statement_name):
    with duckdb.connect() as connection:
        for table in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(get_statement(statement_name)))
    actual = result_df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(arrow_to_tuples(actual), arrow_to_tuples(expected))


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its component using label propagation."""
    labels = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for left, right in edges:
            if labels[left] != labels[right]:
                labels[left] = labels[right] = min(labels[left], labels[right])
                changed = True
    return labels
