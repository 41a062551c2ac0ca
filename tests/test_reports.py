"""Test reports on the small shop dataset against values calculated by hand from their definitions."""

import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from cohortwise.cli import get_commands
from cohortwise.operators import stress
from cohortwise.plans import checks, marts, planning, reports, value
from tests.small_shop import JANUARY, OCTOBER, TABLES
from tests.support import (
    concurrently,
    order,
    get_physical_plan,
    collect_rows,
    get_selected_names,
    write_tables,
)

META = "meta_ads"
CREATORS = "creator_network"
DIRECT = "direct"
GOOGLE = "google_ads"
FEBRUARY, APRIL, MAY, JUNE, DECEMBER = (
    date(2025, month, 1) for month in (2, 4, 5, 6, 12)
)


def direct_channel_survival(months):
    return math.exp(-((0.38 * 0.78 * months) ** 0.82))


RESIDUAL_VALUE = sum(
    28
    * direct_channel_survival(0.99 + k)
    / direct_channel_survival(0.99)
    * 1.12 ** (-k / 12)
    for k in range(1, 25)
)

# Maps each query to (row count, key column count, some or all expected rows). At a 12% annual
# rate, the one-month discount factor is 0.9906004 and the 24-month annuity factor is 21.37322.
EXPECTED = {
    # C6 signs up exactly at the start of February and has no orders.
    "acquisition_grid": (
        48,
        2,
        [(JANUARY, META, 3), (JANUARY, GOOGLE, 0), (FEBRUARY, GOOGLE, 1)],
    ),
    "blended_cac": (
        4,
        1,
        [
            (META, 3, 100, 100 / 3),
            (GOOGLE, 0, 500, None),
            (CREATORS, 1, 48, 48),
            (DIRECT, 1, 0, 0),
        ],
    ),
    "unallocated_spend": (
        2,
        3,
        [
            (FEBRUARY, GOOGLE, "no_acquisitions", 1, 500),
            (None, DIRECT, "no_month", 1, 10),
        ],
    ),
    "spend_response": (
        24,
        2,
        [
            (META, 200, 100, 269, 200, 484.8727, 2.158727),
            (META, 100, 100, 269, 100, 269, None),
            (DIRECT, 50, 0, 60, 0, None, None),
            (GOOGLE, 50, 500, 0, 250, 0, 0),
        ],
    ),
    "channel_payback_curve": (
        18,
        2,
        [
            (META, 0, 1, 3, 74 / 3, 33.33, 74 / 99.99, None, None),
            (META, 1, 1, 3, 139 / 3, 33.33, 139 / 99.99, 65 / 3, 65 / 99.99),
            (META, 2, 1, 3, 139 / 3, 33.33, 139 / 99.99, 0, 0),
            (DIRECT, 1, 1, 1, 60, 0, None, 0, None),
        ],
    ),
    # The creator_network cohort breaks even exactly.
    "payback_horizon": (
        3,
        2,
        [
            (JANUARY, META, 33.33, 1, False, 3, 89.67),
            (OCTOBER, CREATORS, 48, 0, False, 0, 48),
            (OCTOBER, DIRECT, 0, 0, False, 0, 60),
        ],
    ),
    # C2 places one order an hour before February starts and one exactly on the month boundary.
    "calendar_summary": (
        5,
        2,
        [
            (JANUARY, META, "January", 1, 1, 2025, 3, 3, 3, 240, 22, 74),
            (FEBRUARY, META, "February", 2, 1, 2025, 1, 1, 0, 100, 0, 65),
            (APRIL, META, "April", 4, 2, 2025, 1, 1, 0, 200, 0, 130),
            (OCTOBER, CREATORS, "October", 10, 4, 2025, 2, 1, 1, 90, 10, 48),
        ],
    ),
    "channel_profile": (
        3,
        1,
        [
            (META, 3, 5, 0.6, 108, 2920**0.5, 0.4, 0.2, 0.35),
            (DIRECT, 1, 1, 0.2, 90, None, 0, 0, 1 / 3),
            (CREATORS, 1, 2, 0.2, 45, 50**0.5, 0.5, 0, 32 / 90),
        ],
    ),
    "repeat_purchase_ladder": (
        5,
        2,
        [
            (META, 1, 3, 2, 2 / 3, 45.5),
            (META, 2, 2, 0, 0, None),
            (CREATORS, 1, 1, 1, 1, 0),
        ],
    ),
    # O05 has a discount of exactly 20% and a refund equal to its gross value.
    "refund_by_discount_depth": (
        5,
        2,
        [(META, "deep", 1, 1, 0, 1, 0), (META, "shallow", 4, 0, 0, 0, 0)],
    ),
    # At the end of December, C4 has been inactive for exactly 90 days and C5 for one second longer.
    "monthly_churn_snapshots": (
        18,
        2,
        [
            (JANUARY, META, 3, 0, 3, 0, 0),
            (APRIL, META, 2, 1, 0, 1, 0),
            (MAY, META, 1, 2, 0, 1, 0),
            (DECEMBER, DIRECT, 1, 0, 0, 0, 0),
            (DECEMBER, CREATORS, 0, 1, 0, 1, 0),
        ],
    ),
    # 9 April is the last day whose rolling window includes the 10 January order.
    "approx_rolling_active_customers": (
        182 + 90 + 90,
        2,
        [
            (date(2025, 4, 9), META, 4, 3),
            (date(2025, 4, 10), META, 3, 2),
            (date(2025, 4, 12), META, 4, 3),
        ],
    ),
    # C1 has two visits tied for first touch, one at signup and one a second after signup.
    "first_touch_channel": (
        6,
        1,
        [
            ("C1", META, 3, 1, META, True),
            ("C2", META, 1, 5, None, None),
            ("C6", GOOGLE, 0, None, None, None),
        ],
    ),
    "attributed_unit_economics": (
        19,
        2,
        [
            ("recorded", META, 3, 269, 100, 100 / 3, 269 / 3, 2.69),
            ("recorded", GOOGLE, 0, 0, 500, None, None, None),
            ("first_touch", META, 2, 152, 100, 50, 76, 1.52),
            ("first_touch", None, 1, 117, 0, 0, 117, None),
            ("last_touch", DIRECT, 2, 245, 0, 0, 122.5, None),
            ("linear", GOOGLE, 1 / 3, 185 / 3, 500, 1500, 185, 185 / 1500),
        ],
    ),
    "reconcile_order_layers": (
        6,
        1,
        [
            (FEBRUARY, 2, 1, 0, 0, 0, 1, 100, 100),
            (MAY, 1, 0, 0, 0, 1, 0, 70, 0),
            (JUNE, 1, 1, 0, 0, 0, 0, 0, 0),
            (OCTOBER, 4, 0, 0, 1, 0, 3, 181, 180),
        ],
    ),
    "repeated_keys": (1, 2, [("raw_orders", "O07", 2, 2)]),
    "cohort_survival_summary": (
        3,
        2,
        [
            (JANUARY, META, 3, 3, 1 / 3, 0, 0, 0.99, 0.99 * 2 / 3 + 2.02 / 3),
            (OCTOBER, DIRECT, 1, 0, 1, 1, 1, None, 24),
            (OCTOBER, CREATORS, 1, 1, 0, 0, 0, 0, 0),
        ],
    ),
    "discounting_gap": (
        75,
        2,
        [
            (META, 0, 10, 100, 100, 0, 0),
            (META, 1, 10, 120, 119.812008, 0.187992, 0.0187992),
            (DIRECT, 1, 5, 145, 145.046998, -0.046998, -0.0093996),
        ],
    ),
    # Without discounting, segment 1 breaks even exactly in month 2. Scenario 3 is invalid.
    "scenario_valuation": (
        6,
        2,
        [
            (1, 1, META, 58, 58, 58 / 14, 2),
            (1, 2, META, 29, 26.37322, 26.37322 / 14, 10),
            (2, 2, DIRECT, 3, 4.31339, None, 0),
            (3, 1, "radio", 1, 1, 0.2, None),
        ],
    ),
    "check_dcf_bound": (
        3,
        1,
        [
            (DIRECT, 25, 24, 1, 1, 2.63),
            (META, 25, 0, 0, None, None),
            ("radio", 25, 0, 0, None, None),
        ],
    ),
    "channel_economics": (
        3,
        1,
        [
            (META, 3, 74 / 3, 2, 97.5, 100 / 3),
            (CREATORS, 1, 48, 0, 0, 48),
            (DIRECT, 1, 60, 0, 0, 0),
        ],
    ),
    "customer_residual_value": (
        5,
        1,
        [
            ("C1", META, 185, 33.33, 0, 151.67),
            ("C4", DIRECT, 60, 0, RESIDUAL_VALUE, 60 + RESIDUAL_VALUE),
            ("C5", CREATORS, 48, 48, 0, 0),
        ],
    ),
    "plan_vs_actual_ltv": (
        18,
        3,
        [
            (JANUARY, META, 0, 74 / 3, 38, 40 / 3, 74 / 114),
            (OCTOBER, DIRECT, 0, 60, 44, -16, 60 / 44),
        ],
    ),
    "margin_waterfall": (
        4,
        1,
        [
            (META, 540, 0, 22, 60, 189, 269, 100, 169),
            (GOOGLE, 0, 0, 0, 0, 0, 0, 500, -500),
            (CREATORS, 90, 0, 10, 0, 32, 48, 48, 0),
        ],
    ),
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by-hand"), **TABLES)


@pytest.fixture(scope="module")
def report_runs(request, spark, data_dir):
    def run_report(name):
        rows = collect_rows(get_commands()[name](spark, data_dir))
        return [
            tuple(float(x) if isinstance(x, Decimal) else x for x in row)
            for row in rows
        ]

    with concurrently(run_report, get_selected_names(request)) as futures:
        yield futures


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(report_runs, name):
    expected_count, num_keys, expected = EXPECTED[name]
    rows = report_runs[name].result()
    actual_by_key = {row[:num_keys]: row[num_keys:] for row in rows}
    assert len(rows) == len(actual_by_key) == expected_count
    for row in expected:
        assert actual_by_key[row[:num_keys]] == pytest.approx(row[num_keys:])


def test_capital_at_risk_counts_only_unrecovered_cost(spark, data_dir):
    undiscounted_df = planning.scenario_capital_at_risk(spark, data_dir).filter(
        "param_id = 1"
    )
    columns = [
        "acquisition_channel_id",
        "acquisition_cost",
        "net_present_value",
        "capital_at_risk",
    ]
    expected = [(DIRECT, 0, 30, 0), (META, 140, 440, 0), ("radio", 10, -8, 8)]
    assert sorted(collect_rows(undiscounted_df.select(*columns))) == expected


def test_latest_cohort_is_extrapolated_from_older_cohorts(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_customers=[
            (customer_id, None, DIRECT, None) for customer_id in ("old", "new")
        ],
        raw_orders=[
            order("A", "old", "2025-10-01", 100),
            order("B", "old", "2025-11-30", 40),
            order("C", "new", "2025-12-31", 9),
        ],
    )
    matrix_rows = sorted(collect_rows(marts.completed_cohort_matrix(spark, data_dir)))
    assert [(row[2], row[3], row[5]) for row in matrix_rows] == [
        *[(0, False, 100), (1, False, 140), (2, False, 140)],
        *[(0, False, 9), (1, True, 49), (2, True, 49)],
    ]


def test_stddev_avoids_catastrophic_cancellation(spark, tmp_path):
    amounts = {
        "close": [9_999_999.99, 10_000_000.00, 10_000_000.01],
        "largest": [9_999_999_999.98, 9_999_999_999.99],
        "equal": [1_234_567.89] * 7,
        "single": [5.0],
    }
    data_dir = write_tables(
        tmp_path,
        raw_customers=[(name, None, name, None) for name in amounts],
        raw_orders=[
            order(f"{name}{i}", name, "2025-01-01", gross)
            for name, values in amounts.items()
            for i, gross in enumerate(values)
        ],
    )
    stddevs = {
        row[0]: row[5] for row in collect_rows(reports.channel_profile(spark, data_dir))
    }
    assert (stddevs.pop("equal"), stddevs.pop("single")) == (0, None)
    assert stddevs == pytest.approx(
        {"close": 0.01, "largest": 0.01 / 2**0.5}, rel=1e-12
    )


def test_discounting_gap_keeps_precision_with_large_initial_margin(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, valuation_segments=[(1, META, 1000, 0, 0, 1e12, 0.01, 0)]
    )
    gaps = {
        row[1]: row[5]
        for row in collect_rows(planning.discounting_gap(spark, data_dir))
    }
    assert gaps[0] == 0
    assert gaps[1] == pytest.approx(10 * (1 - 1.12 ** (-1 / 12)), rel=1e-12)


def test_dcf_bound_check_raises_when_excess_overflows(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, valuation_segments=[(1, META, 1, 0, 0, 0, -1e20, 0)]
    )
    with pytest.raises(PySparkException, match="largest_excess is too large"):
        checks.check_dcf_bound(spark, data_dir).collect()


def test_breakeven_rate_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(stress, "NEWTON_STEPS", 2)
    with pytest.raises(PySparkException, match="did not converge"):
        planning.breakeven_hurdle_rate(spark, data_dir).collect()


def test_capital_actions_respect_min_customers(spark, data_dir, capsys):
    for min_customers, is_unproven in ((4, True), (3, False)):
        actions_df = value.portfolio_capital_actions(
            spark, data_dir, min_customers=min_customers
        )
        roles = dict(
            collect_rows(actions_df.select("acquisition_channel_id", "portfolio_role"))
        )
        assert (roles[META] == "unproven") == is_unproven
    assert "raw_orders" not in get_physical_plan(actions_df, capsys)
