"""Strict parsers for raw text: CSV fields, currency strings and timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.money import AMOUNT_TYPE

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_CURRENCY_PATTERN = "[$€£ \N{NO-BREAK SPACE}]|USD"
_NUMBER_PATTERN = r"^-?(?:[0-9]{1,3}(?:,[0-9]{3})++|[0-9]++)(?:\.[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes; null if a quote is unclosed or misplaced."""
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_CSV_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        quoted_fields,
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Empty fields become null, whether quoted or not."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def parse_amount(text: Column) -> Column:
    """Parse a currency string such as ``$1,234.50``; null if it is invalid or ambiguous."""
    stripped = F.regexp_replace(text, _CURRENCY_PATTERN, "")
    return F.replace(
        F.regexp_extract(stripped, _NUMBER_PATTERN, 0), F.lit(",")
    ).try_cast(AMOUNT_TYPE)


def parse_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with a space or ``T`` separator; null if it is invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
