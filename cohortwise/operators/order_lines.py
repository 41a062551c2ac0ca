"""Parse raw order CSV lines into cleaned, typed columns while retaining invalid records."""

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.fields import (
    parse_amount,
    parse_timestamp,
    split_fields,
    unquote,
)
from cohortwise.functions.text import lower_label

# Maps each amount column to its source text field.
AMOUNT_FIELDS = {
    "gross_order_value": "gross_text",
    "discount_amount": "discount_text",
    "cogs_amount": "cogs_text",
    "refund_amount": "refund_text",
}
FIELDS = (
    "order_id",
    "customer_id",
    "timestamp_text",
    *AMOUNT_FIELDS.values(),
    "status_text",
)
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_timestamp",
    *AMOUNT_FIELDS,
    "order_status",
)
LOADED = "loaded"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def split_order_csv(lines: DataFrame) -> DataFrame:
    """Add ``line_kind`` (blank, malformed, header or record) and a record's eight text fields."""
    fields = F.col("fields")
    line_kind = (
        F.when(F.col("line_text").isin("", _BYTE_ORDER_MARK), "blank")
        .when(~F.size(fields).eqNullSafe(len(FIELDS)), "malformed")
        .when(F.get(fields, 0) == FIELDS[0], "header")
        .otherwise("record")
    )
    is_record = F.col("line_kind") == "record"
    text_cols = {
        name: F.when(is_record, F.get(fields, index))
        for index, name in enumerate(FIELDS)
    }
    line = F.regexp_replace("line_text", f"^{_BYTE_ORDER_MARK}", "")
    # Splitting inside a generator blocks predicate pushdown, which would otherwise
    # re-evaluate the split for every field referenced by a downstream filter.
    return (
        lines.withColumn(
            "fields", F.explode(F.array(F.transform(split_fields(line), unquote)))
        )
        .withColumn("line_kind", line_kind)
        .withColumns(text_cols)
        .drop("fields")
    )


def sanitize_amounts(
    rows: DataFrame, columns: Mapping[str, str] = AMOUNT_FIELDS
) -> DataFrame:
    """Parse currency strings into amount columns and count the unparseable values per row."""
    unparseable_flags = [
        (F.col(text_col).isNotNull() & F.col(amount_col).isNull()).cast("int")
        for amount_col, text_col in columns.items()
    ]
    amounts = {
        amount_col: parse_amount(F.col(text_col))
        for amount_col, text_col in columns.items()
    }
    return rows.withColumns(amounts).withColumn(
        "unparseable_count", reduce(add, unparseable_flags)
    )


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed columns with a validation ``outcome``, skipping blanks and headers."""
    has_invalid_timestamp = (
        F.col("timestamp_text").isNotNull() & F.col("order_timestamp").isNull()
    )
    outcome = (
        F.when(F.col("line_kind") == "malformed", "malformed")
        .when(F.col("order_id").isNull(), "null_order_id")
        .when(has_invalid_timestamp, "bad_timestamp")
        .when(F.col("unparseable_count") > 0, "bad_amount")
        .when(F.col("gross_order_value") > 0, LOADED)
        .otherwise("gross_not_positive")
    )
    return (
        split_order_csv(lines)
        .filter(F.col("line_kind").isin("record", "malformed"))
        .transform(sanitize_amounts)
        .withColumn("order_timestamp", parse_timestamp(F.col("timestamp_text")))
        .withColumn("order_status", lower_label(F.col("status_text")))
        .select(*lines.columns, outcome.alias("outcome"), *ORDER_COLUMNS)
    )
