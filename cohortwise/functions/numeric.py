"""Floating-point and integer helpers."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(value: Column) -> Column:
    """False for NaN and the infinities, null for null."""
    return F.abs(value) < float("inf")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """The unrounded quotient as a double; null over 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Integer division toward zero, exact for every bigint and interval."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_double(value: Column, places: int) -> Column:
    """Round a computed double for output, without the detour through text that ``round`` takes."""
    scale = 10.0**places
    # Adding zero turns -0.0 into 0.0.
    rounded = F.rint(value * scale) / scale + 0.0
    return F.when(F.abs(value) < 2**52 / scale, rounded).otherwise(value)


def cast_or_fail(value: Column, data_type: str, name: str) -> Column:
    """The column ``name`` as a narrower type. A value that does not fit fails the job."""
    narrowed = value.try_cast(data_type)
    failure = F.raise_error(f"{name} is too large for the type {data_type}")
    return (
        F.when(value.isNotNull() & narrowed.isNull(), failure)
        .otherwise(narrowed)
        .alias(name)
    )


def nested_literal(value: list | dict, data_type: str) -> Column:
    """A nested Python value as one literal, however many elements it has."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def search_sorted(
    value: Column, cuts: Sequence, element_type: str = "double"
) -> Column:
    """How many of the ascending ``cuts`` are at most ``value``, by binary search."""
    if not cuts:
        return F.lit(0)
    table = nested_literal(list(cuts), f"array<{element_type}>")
    strides = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]

    def advance(passed: Column, stride: Column) -> Column:
        reached = passed + stride
        return F.when(F.get(table, reached - 1) <= value, reached).otherwise(passed)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def iterate(
    start: Column,
    step: Callable[[Column], Column],
    times: int,
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Apply ``step`` to its own result ``times`` times, then ``finish``, in every row."""
    rounds = F.sequence(F.lit(1), F.lit(times))
    return F.aggregate(rounds, start, lambda state, _: step(state), finish)


def array_sum(items: Column | str, term: Callable[[Column], Column]) -> Column:
    """The sum of ``term`` over the elements of an array."""
    return F.aggregate(items, F.lit(0.0), lambda total, item: total + term(item))


def bisect(
    rising: Callable[[Column], Column], low: Column, high: Column, steps: int = 48
) -> Column:
    """The root of a rising function between two bounds, separately in every row."""

    def halve(bracket: Column) -> Column:
        width = bracket["width"] / 2
        middle = bracket["low"] + width
        new_low = F.when(rising(middle) < 0, middle).otherwise(bracket["low"])
        return F.struct(new_low.alias("low"), width.alias("width"))

    return iterate(
        F.struct(low.alias("low"), (high - low).alias("width")), halve, steps
    )["low"]
