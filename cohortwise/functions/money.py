"""Exact arithmetic for monetary amounts.

Nearly every plan applies ``to_amount`` and ``sum_money`` to a dozen columns. They are written as
SQL strings, which need one JVM call where the Column API would need over a hundred.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"
TOTAL_TYPE = "decimal(18,2)"

# Smallest absolute value that overflows AMOUNT_TYPE after rounding.
AMOUNT_LIMIT = 9_999_999_999.995


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a decimal amount."""
    return (cents.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast(TOTAL_TYPE)


def _cents_to_decimal_sql(cents_sql: str, decimal_type: str) -> str:
    return f"CAST(CAST({cents_sql} AS decimal(18,0)) * 0.01 AS {decimal_type})"


def to_amount(col_name: str) -> Column:
    """Round a double's decimal representation to cents, half away from zero: 1.005 becomes 1.01.

    NaN, infinite and out-of-range values become null. Comparing with the double nearest to the
    half cent rounds the same way as a decimal cast, without converting each value to a string.
    """
    abs_sql = f"abs(`{col_name}`)"
    floor_sql = f"floor({abs_sql} * 100)"
    cents_sql = f"({floor_sql} + int({abs_sql} >= (2 * {floor_sql} + 1) / 200)) * int(signum(`{col_name}`))"
    return F.expr(
        f"CASE WHEN {abs_sql} < {AMOUNT_LIMIT}d THEN {_cents_to_decimal_sql(cents_sql, AMOUNT_TYPE)} END"
    )


def sum_money(amount: Column | str) -> Column:
    """Sum amounts exactly; null if all are null. Integer cents sum faster than wide decimals."""
    if isinstance(amount, str):
        return F.expr(
            _cents_to_decimal_sql(f"sum(bigint(`{amount}` * 100))", TOTAL_TYPE)
        )
    return from_cents(F.sum(to_cents(amount)))


def coalesce_total(total: Column | str) -> Column:
    """Replace a null total with 0."""
    return F.coalesce(total, F.lit(0).cast(TOTAL_TYPE))


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum amounts exactly, returning 0 if all are null."""
    return coalesce_total(sum_money(amount))


def rounded_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide counts or amounts exactly and round half away from zero; null on division by zero."""
    return F.round(
        F.try_divide(numerator.cast(TOTAL_TYPE), denominator.cast(TOTAL_TYPE)), decimals
    )
