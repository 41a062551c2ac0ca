"""Tests for column expressions on synthetic, often deliberately malformed values."""

import math
from bisect import bisect_right
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortwise.functions import dates, fields, money, numeric, text, urls
from cohortwise.sources.tables import create_local_df
from tests.support import at


def evaluate_expression(spark, expression, values, data_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_maps(spark, expression, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_expression(spark, expression, cases, data_type)))
        == cases
    )


def convert_amounts(spark, values):
    return evaluate_expression(
        spark, lambda _: money.to_amount("value"), values, "double"
    )


def spelled_cents(value):
    if not math.isfinite(value) or abs(value) >= 1e11:
        return None
    rounded = Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return rounded if abs(rounded) < 10**10 else None


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.floats() | st.integers(-(10**13), 10**13).map(lambda n: n / 1000),
        min_size=50,
    )
)
def test_amount_rounding_uses_decimal_representation(spark, values):
    assert convert_amounts(spark, values) == list(map(spelled_cents, values))


def test_amount_rounding_at_half_cent_boundaries(spark):
    midpoints = [
        (2 * cents + 1) / 200
        for cents in [*range(-3000, 3000), *range(10**12 - 99, 10**12)]
    ]
    values = [
        math.nextafter(midpoint, target)
        for midpoint in midpoints
        for target in (-math.inf, midpoint, math.inf)
    ]
    assert convert_amounts(spark, values) == list(map(spelled_cents, values))


def test_rounded_ratio_rounds_half_away_from_zero(spark):
    cases = {
        Decimal("2.01"): Decimal("1.01"),
        Decimal("-2.01"): Decimal("-1.01"),
        None: None,
    }
    assert_maps(
        spark,
        lambda total: money.rounded_ratio(total, F.lit(2), 2),
        cases,
        money.TOTAL_TYPE,
    )
    assert_maps(
        spark,
        lambda count: money.rounded_ratio(F.lit(1), count, 2),
        {0: None},
        "bigint",
    )


def test_round_double_preserves_large_values_and_normalizes_negative_zero(spark):
    rounded = evaluate_expression(
        spark, lambda x: numeric.round_double(x, 2), [1.239, -1e-3, 1e308], "double"
    )
    assert list(map(repr, rounded)) == ["1.24", "0.0", "1e+308"]


def test_search_sorted_matches_bisect_right(spark):
    values = [step / 2 for step in range(-2, 40)]
    for count in (0, 1, 2, 7, 8, 17):
        boundaries = [float(boundary) for boundary in range(count)]
        ranks = evaluate_expression(
            spark,
            lambda x, boundaries=boundaries: numeric.search_sorted(x, boundaries),
            values,
            "double",
        )
        assert ranks == [bisect_right(boundaries, value) for value in values]


def test_lower_label_trims_unicode_spaces_but_not_tabs(spark):
    cases = {
        "\N{NO-BREAK SPACE} ÉTÉ\N{EM SPACE}": "été",
        "A b\t": "a b\t",
        "  ": "",
        None: None,
    }
    assert_maps(spark, text.lower_label, cases)


def test_elapsed_time_ignores_daylight_saving(spark):
    start = dates.timestamp_literal(at("2024-03-09 02:30"))
    cases = {
        at("2024-03-10 02:30"): dates.MICROS_PER_DAY,
        at("2024-03-09 02:29:59.999999"): -1,
    }
    assert_maps(
        spark, lambda end: dates.micros_between(start, end), cases, "timestamp_ntz"
    )


def test_csv_fields(spark):
    cases = {
        'a,"b,""c""",,""': ["a", 'b,"c"', None, None],
        ',"x"': [None, "x"],
        " a ": [" a "],
        'a,"open': None,
        'a,"b" ': None,
        'in"side': None,
    }
    assert_maps(
        spark,
        lambda line: F.transform(fields.split_fields(line), fields.unquote),
        cases,
    )


def test_currency_strings(spark):
    valid_amounts = {
        "$1,234,567.50": "1234567.50",
        "USD 5": "5",
        "-£0.005": "-0.01",
        "7.1 €": "7.10",
    }
    invalid_amounts = [
        "12,50",
        "(8.00)",
        "1.5e2",
        "$",
        ".5",
        "usd5",
        "1,23,456",
        "10000000000",
        "5\n",
    ]
    cases = {raw: Decimal(amount) for raw, amount in valid_amounts.items()}
    assert_maps(spark, fields.parse_amount, cases | dict.fromkeys(invalid_amounts))


def test_parse_timestamp_requires_valid_complete_timestamps(spark):
    invalid_timestamps = [
        "2023-02-29 10:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "0000-01-01 00:00:00",
    ]
    cases = {"2024-02-29T23:59:59": at("2024-02-29 23:59:59")} | dict.fromkeys(
        invalid_timestamps
    )
    assert_maps(spark, fields.parse_timestamp, cases)


def test_query_parameters(spark):
    cases = {
        "/?a=1&tag=x%C3%A9+y&tag=z": "xé y",
        "/?tag=%2541": "%41",
        "/?tag=50%off+now": "50%off+now",
        "/?tag=%FF+x": "%FF+x",
        "/?tag&tag=x": "",
        "/?next=/b?tag=x": "",
        "/#?tag=x": "",
        None: None,
    }
    assert_maps(
        spark,
        lambda url: urls.decode_query_value(urls.extract_query_parameter(url, "tag")),
        cases,
    )
