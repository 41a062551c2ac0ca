"""Tests for batch job exports and for preserving existing output when a job fails."""

import csv
import gzip
import re
from datetime import date, timedelta
from pathlib import Path

import pytest

from cohortwise import cli
from cohortwise.errors import DataQualityError, FitError
from cohortwise.jobs import (
    backtest,
    ledger,
    marts,
    order_files,
    raw_data,
    refresh,
    star_schema,
    valuation_marts,
)
from cohortwise.models import kaplan_meier
from cohortwise.operators import skew
from cohortwise.plans import survival, value
from cohortwise.sources import schemas
from cohortwise.sources.exports import publish, read_export
from cohortwise.sources.tables import read_table
from cohortwise.sql_statements import get_statement
from cohortwise.streaming import runs
from tests import small_shop
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    inject_invalid_retention,
    order,
    get_physical_plan,
    collect_rows,
    fetch_sql_rows,
    write_tables,
)

CLEAN_TABLES = {
    "raw_customers": [("C1", at("2024-01-01"), "direct", "NA")],
    "raw_orders": [order("O1", "C1", "2024-01-01"), order("O2", "C1", "2024-01-04")],
    "raw_channel_spend": [(date(2024, 1, 1), "direct", 5.0)],
}

# (order ID, month) pairs in the CSV input: O1 is also exported, O3 is duplicated, O4 is deleted.
FILE_ORDERS = [("O1", 10), ("O3", 12), ("O3", 11), ("O4", 10)]


def read_raw_export(spark, export_dir, name, extra_ddl=""):
    return read_export(spark, str(export_dir), name, schemas.INPUTS[name] + extra_ddl)


def read_csv_rows(table_dir):
    text = "".join(part.read_text() for part in sorted(table_dir.glob("*.csv")))
    return list(csv.reader(text.splitlines()))


@pytest.fixture(scope="module")
def marts_dir(spark, shop_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("marts")
    raw = {name: read_table(spark, shop_dir, name) for name in schemas.RAW_TABLES}
    publish(raw, f"{root}/in")
    marts.build_marts(spark, f"{root}/in", f"{root}/out")
    return f"{root}/out"


def test_raw_data_is_exported_only_if_audit_passes(spark, shop_dir, tmp_path):
    output = tmp_path / "out"
    clean_audit = raw_data.audit_and_export_raw(
        spark, write_tables(tmp_path, **CLEAN_TABLES), str(output)
    )
    assert [row[2:] for row in collect_rows(clean_audit)] == [(0, True)] * 9

    dirty_audit = raw_data.audit_and_export_raw(spark, shop_dir, str(output))
    assert all(
        violations and not exported
        for _, _, violations, exported in collect_rows(dirty_audit)
    )
    for name, rows in CLEAN_TABLES.items():
        assert_rows_equal(collect_rows(read_raw_export(spark, output, name)), rows)


def test_every_raw_row_is_either_published_or_quarantined(spark, shop_dir, tmp_path):
    raw_data.quarantine_and_publish_raw(
        spark, write_tables(tmp_path, **CLEAN_TABLES), str(tmp_path)
    )
    raw_data.quarantine_and_publish_raw(spark, shop_dir, str(tmp_path))
    for name in ("raw_customers", "raw_orders"):
        published_df = read_raw_export(spark, tmp_path / "published", name)
        quarantined_df = read_raw_export(
            spark, tmp_path / "quarantine", name, ", reason string"
        )
        assert quarantined_df.filter("reason IS NULL OR reason = 'published'").isEmpty()
        all_rows = collect_rows(published_df.union(quarantined_df.drop("reason")))
        assert_rows_equal(
            all_rows, collect_rows(read_table(spark, shop_dir, name)), tolerance=0
        )


@pytest.mark.parametrize(
    ("mart", "query"),
    [
        (marts.FACT_TABLE, "fact_order_transactions"),
        (marts.PAYBACK_TABLE, "cohort_retention_payback"),
        (marts.SURVIVAL_TABLE, "customer_survival_input"),
        (marts.SPEND_TABLE, "stage_channel_spend"),
    ],
)
def test_marts_built_from_csv(spark, shop_dir, marts_dir, mart, query):
    assert_matches_sql(
        marts.read_mart(spark, marts_dir, mart), shop_dir, get_statement(query)
    )


def test_fitted_marts_match_query_results(spark, shop_dir, marts_dir, tmp_path):
    summary = valuation_marts.fit_survival_marts(spark, marts_dir, str(tmp_path))
    for name, schema, query in (
        (
            valuation_marts.CURVES_TABLE,
            schemas.SURVIVAL_CURVES,
            survival.kaplan_meier_curves,
        ),
        (
            valuation_marts.PROJECTIONS_TABLE,
            schemas.DCF_PROJECTIONS,
            value.fitted_dcf_projections,
        ),
        (
            valuation_marts.HAZARDS_TABLE,
            schemas.COX_EXPORT,
            survival.cox_hazard_summary,
        ),
    ):
        exported = collect_rows(read_export(spark, str(tmp_path), name, schema))
        assert_rows_equal(exported, collect_rows(query(spark, shop_dir)))

    header = ",".join(read_csv_rows(tmp_path / valuation_marts.HAZARDS_TABLE)[0])
    assert header == "covariate,coef,hazard_ratio_exp_coef,se(coef),p,-log2(p)"
    ratios = dict(
        collect_rows(summary.select("acquisition_channel_id", "cox_hazard_ratio"))
    )
    assert (ratios["creator_network"], ratios["reversal"]) == (1, None)
    assert ("acquisition_channel_id_direct", ratios["direct"]) in [
        (r[0], r[2]) for r in exported
    ]


def test_nothing_is_exported_when_fit_fails(spark, tmp_path):
    refresh.run_stages(
        spark, write_tables(tmp_path, **CLEAN_TABLES), str(tmp_path), stop_after="build"
    )
    with pytest.raises(FitError):
        valuation_marts.fit_survival_marts(
            spark, f"{tmp_path}/marts", f"{tmp_path}/fitted"
        )
    assert not (tmp_path / "fitted").exists()


def test_valuation_rerun_overwrites_exports(spark, shop_dir, tmp_path):
    output = tmp_path / "not" / "yet" / "there"
    assert (
        valuation_marts.export_valuation_marts(spark, shop_dir, str(output)).count()
        > 125
    )
    rerun = valuation_marts.export_valuation_marts(
        spark, write_tables(tmp_path), str(output)
    )
    assert rerun.count() == 125
    first_month = ",direct,0,1.0,44.0,1.0,44.0,44.0,44.0,0.0,,1,1"
    assert first_month.split(",") in read_csv_rows(
        output / valuation_marts.PROJECTIONS_TABLE
    )


def test_standard_valuation_exports_without_input_data(spark, tmp_path):
    scorecard = valuation_marts.export_standard_valuation(spark, str(tmp_path))
    expected_row = (
        "google_ads",
        46.0,
        1,
        103.81,
        101.44,
        101.44 / 46,
        "Profitable Compounding",
    )
    assert expected_row in collect_rows(scorecard)
    curve_point = "direct,12,0.059,0.0213,0.0966"
    assert curve_point.split(",") in read_csv_rows(
        tmp_path / valuation_marts.CURVES_TABLE
    )


def test_refresh_resumes_from_failed_stage(spark, tmp_path):
    data_dir = write_tables(tmp_path, **CLEAN_TABLES)
    run_dir = tmp_path / "run"
    with pytest.MonkeyPatch.context() as patch, pytest.raises(DataQualityError):
        inject_invalid_retention(patch)
        refresh.run_stages(spark, data_dir, str(run_dir))
    assert not (run_dir / "marts").exists() and not (run_dir / "valuation").exists()

    # Simulate partial output left by an interrupted export.
    partial_dir = run_dir / "marts" / marts.SURVIVAL_TABLE
    partial_dir.mkdir(parents=True)
    (partial_dir / "part-0.csv").write_text("half a line")

    assert refresh.run_stages(spark, data_dir, str(run_dir)) == ["build", "value"]
    assert refresh.run_stages(spark, data_dir, str(run_dir)) == []
    summary = refresh.full_refresh(spark, data_dir, str(run_dir))
    assert collect_rows(summary) == [("direct", 1, 1, 2, 200, 5, 200, 200)]


def test_bulk_csv_exports_have_headers_and_default_to_gzip(spark, tmp_path):
    def read_gzipped_rows(table_dir):
        text = b"".join(
            gzip.decompress(part.read_bytes()) for part in table_dir.glob("*.csv.gz")
        )
        return set(map(tuple, csv.reader(text.decode().splitlines())))

    refresh.run_stages(
        spark, write_tables(tmp_path, **CLEAN_TABLES), str(tmp_path), stop_after="build"
    )
    fact = read_gzipped_rows(tmp_path / "marts" / marts.FACT_TABLE)
    for rows in (read_gzipped_rows(tmp_path / "published" / "raw_orders"), fact):
        assert sorted(row[0] for row in rows) == ["O1", "O2", "order_id"]

    marts.build_marts(
        spark, f"{tmp_path}/published", f"{tmp_path}/plain", compression="none"
    )
    assert set(map(tuple, read_csv_rows(tmp_path / "plain" / marts.FACT_TABLE))) == fact


def test_star_schema_tables_are_replaced_only_if_checks_pass(spark, shop_dir, tmp_path):
    def publish_from(data_dir):
        return star_schema.publish_star_schema(
            spark, data_dir, f"{tmp_path}/star", "dashboards"
        )

    assert publish_from(shop_dir).count() > 700
    daily_df = publish_from(write_tables(tmp_path / "clean", **CLEAN_TABLES))
    assert [row.orders for row in daily_df.orderBy("calendar_date").collect()] == [
        1,
        0,
        0,
        1,
    ]

    duplicates_dir = write_tables(
        tmp_path / "bad", dim_scenario_params=[(1, 0.1, 1.0), (1, 0.2, 1.0)]
    )
    with pytest.raises(DataQualityError, match="param_id_unique: 1"):
        publish_from(duplicates_dir)
    assert spark.sql("SELECT * FROM dashboards.fact_order_transactions").count() == 2


def test_existing_managed_table_is_not_overwritten(spark, shop_dir):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.dim_date")
    with pytest.raises(ValueError, match="not an external table"):
        star_schema.publish_star_schema(spark, shop_dir, database="occupied")
    assert spark.table("occupied.dim_date").count() == 3


def test_reloading_order_files_appends_only_new_lines(spark, tmp_path):
    # Synthetic input file with one intentionally truncated line.
    csv_path = tmp_path / "orders.csv"
    lines = ["order_id,b,c,d,e,f,g,h", *['A,C,,"$1,200.00",,,, Paid'] * 2, 'B,C,"cut']
    csv_path.write_text("\r\n".join(lines))
    order_files.load_text_files(spark, str(csv_path), f"{tmp_path}/store")
    csv_path.write_text("\r\n".join([*lines, "D,C,,0,,,,"]))
    order_files.load_text_files(spark, str(csv_path), f"{tmp_path}/store")

    store = order_files.OrderFileStore(spark, f"{tmp_path}/store")
    loaded_df = store.orders.read().select(
        "line_number", "gross_order_value", "order_status"
    )
    assert sorted(collect_rows(loaded_df)) == [(2, 1200, "paid"), (3, 1200, "paid")]
    assert sorted(row[2:] for row in collect_rows(store.quarantine.read())) == [
        (4, 'B,C,"cut', "malformed"),
        (5, "D,C,,0,,,,", "gross_not_positive"),
    ]


def test_cli_builds_marts_from_single_csv_files(spark, tmp_path):
    for name, rows in CLEAN_TABLES.items():
        header = read_table(spark, write_tables(tmp_path / "empty"), name).columns
        with open(tmp_path / f"{name}.csv", "w", newline="") as file:
            csv.writer(file).writerows([header, *rows])
    args = [str(tmp_path), f"{tmp_path}/marts", "--cutoff", "2024-02-01"]
    assert cli.main(["build_marts", *args, "--save", f"{tmp_path}/summary"]) == 0
    (summary,) = read_csv_rows(tmp_path / "summary")[1:]
    assert summary[:7] == ["2024-01-01", "direct", "2", "200.00", "1", "0", "0.10"]


def test_cli_exits_nonzero_when_check_fails(spark, shop_dir, tmp_path):
    assert (
        cli.main(["check_order_amounts", write_tables(tmp_path, **CLEAN_TABLES)]) == 0
    )
    assert cli.main(["check_order_amounts", shop_dir]) == 1


def test_mart_summary_reports_latest_month_per_cohort(spark, tmp_path):
    data_dir = write_tables(tmp_path, **small_shop.TABLES)
    publish(
        {name: read_table(spark, data_dir, name) for name in schemas.RAW_TABLES},
        data_dir,
    )
    summary = marts.build_marts(spark, data_dir, f"{tmp_path}/marts", multiline="")
    assert {row[1]: row[7:] for row in collect_rows(summary)} == {
        "meta_ads": (3, 33.33, 89.67, "Profitable Compounding"),
        "creator_network": (1, 48, 48, "Breakeven / Recovered"),
        "direct": (1, 0, 60, "Organic / Pure Profit"),
    }


def test_mart_summary_uses_hash_aggregation_for_orders_and_customers(
    spark, marts_dir, capsys
):
    plan = get_physical_plan(marts.summarise_marts(spark, marts_dir), capsys).split(
        "\n\n"
    )[0]
    assert len(re.findall(r"HashAggregate.*\n.*Scan csv", plan)) == 2


def test_mart_job_increases_then_restores_shuffle_partitions(
    spark, tmp_path, monkeypatch
):
    partition_counts = []

    def record_partitions_and_fail(checks):
        partition_counts.append(skew.get_shuffle_partitions(checks))
        raise DataQualityError("stopped")

    orders = [order(f"O{number}", "C1", "2024-01-01") for number in range(9)]
    data_dir = write_tables(tmp_path, **CLEAN_TABLES | {"raw_orders": orders})
    publish(
        {name: read_table(spark, data_dir, name) for name in schemas.RAW_TABLES},
        data_dir,
    )
    monkeypatch.setattr(skew, "ROWS_PER_SORT", 2)
    monkeypatch.setattr(marts.quality, "require", record_partitions_and_fail)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    with pytest.raises(DataQualityError, match="stopped"):
        marts.build_marts(spark, data_dir, f"{tmp_path}/marts")
    assert partition_counts == [5]
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions


def test_cutoff_and_rate_propagate_through_refresh_and_stream(spark, tmp_path):
    orders = [order("O1", "C1", "2024-12-01"), order("O2", "C1", "2025-12-15")]
    data_dir = write_tables(tmp_path, **CLEAN_TABLES | {"raw_orders": orders})
    cutoff = at("2026-06-30")
    (default_row,) = refresh.full_refresh(
        spark, data_dir, f"{tmp_path}/usual"
    ).collect()
    (custom_row,) = refresh.full_refresh(
        spark, data_dir, f"{tmp_path}/later", cutoff, 0.25
    ).collect()
    assert (default_row.churned_customers, custom_row.churned_customers) == (0, 1)
    ltv_values = (default_row.cumulative_dcf_ltv, custom_row.cumulative_dcf_ltv)
    assert ltv_values == pytest.approx((100 + 100 / 1.12, 100 + 100 / 1.25))
    with pytest.raises(ValueError, match="use a new folder"):
        refresh.full_refresh(spark, data_dir, f"{tmp_path}/usual", cutoff)
    assert (
        runs.stream_customer_lifetimes(spark, data_dir, cutoff=cutoff)
        .first()
        .event_churned_e
    )


def test_valuation_tables_support_natural_join_and_survive_failed_rerun(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path, **small_shop.TABLES)
    args = (spark, data_dir, f"{tmp_path}/star", "valued")
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(star_schema.publish_valuation_tables(*args))
    }
    curves = {
        row[:2]: row[2:]
        for row in collect_rows(survival.kaplan_meier_curves(spark, data_dir))
    }
    projections = {
        row[:2]: row
        for row in collect_rows(value.fitted_dcf_projections(spark, data_dir))
    }
    assert len(actual) == 4 * 25
    assert actual["google_ads", 0] == (True, "Google", *[None] * 7, 0, 0)
    assert actual["direct", 0] == (False, None, None, 1, 1, 1, None, None, None, 1, 60)
    key = ("meta_ads", 3)
    metrics = (*curves[key], *[projections[key][column] for column in (2, 4, 7)])
    assert actual[key] == pytest.approx((True, "Meta", "social", *metrics, 1, 130))

    original = kaplan_meier.kaplan_meier_curves
    monkeypatch.setattr(
        kaplan_meier, "kaplan_meier_curves", lambda df: original(df).union(original(df))
    )
    with pytest.raises(DataQualityError, match="mart_survival_curves_unique: 75"):
        star_schema.publish_valuation_tables(*args)
    for mart in star_schema.MART_MONTH_COLS:
        join_sql = (
            f"SELECT * FROM valued.{mart} NATURAL JOIN valued.dim_acquisition_channel"
        )
        assert spark.sql(join_sql).count() == 25


def test_ledger_source_precedence_is_revision_then_export_then_file(spark, tmp_path):
    lines = [
        f"{order_id},C1,2023-{month}-01 00:00:00,7,0,0,0,ok"
        for order_id, month in FILE_ORDERS
    ]
    revised_order = order("O2", "C1", "2024-01-04", refund=30.0)
    data_dir = write_tables(
        tmp_path / "all",
        **CLEAN_TABLES,
        order_csv_lines=[
            (n, "made-up.csv", n, line) for n, line in enumerate(lines, 1)
        ],
        order_revisions=[
            (1, at("2024-02-01"), False, *revised_order),
            (2, at("2024-02-01"), True, "O4", *[None] * 7),
        ],
    )
    ledger_df = ledger.consolidate_order_ledger(spark, data_dir, str(tmp_path))
    december = date(2023, 12, 1)
    assert sorted((*row[:2], *row[9:11]) for row in collect_rows(ledger_df)) == [
        ("O1", "export", 100, december),
        ("O2", "revision", 70, december),
        ("O3", "file", 7, december),
    ]
    rerun = ledger.consolidate_order_ledger(
        spark, write_tables(tmp_path, **CLEAN_TABLES), str(tmp_path)
    )
    assert collect_rows(rerun.select("cohort_month")) == [(date(2024, 1, 1),)] * 2


def test_backtest_fits_only_on_orders_up_to_cutoff(spark, shop_dir, tmp_path, caplog):
    cutoff, rate = at("2025-03-15 12:00"), 0.2
    backtest_df = backtest.backtest_channel_valuation(
        spark, shop_dir, [at("1900-01-01"), cutoff], rate
    )
    assert "no valuation as of 1900-01-01" in caplog.text

    fact = fetch_sql_rows(shop_dir, "fact_order_transactions")
    raw = {
        name: collect_rows(read_table(spark, shop_dir, name))
        for name in schemas.RAW_TABLES
    }
    raw["raw_orders"] = [
        row for row in raw["raw_orders"] if row[2] and row[2] <= cutoff
    ]
    projections = value.fitted_dcf_projections(
        spark, write_tables(tmp_path, **raw), cutoff, rate
    )
    expected = []
    for row in projections.filter("forecast_month_t <= 6").collect():
        channel, month, projected = row[0], row[1], row.cumulative_dcf_ltv
        channel_orders = [
            order for order in fact if order["acquisition_channel_id"] == channel
        ]
        order_events = sorted(
            (o["order_timestamp"], o["customer_id"]) for o in channel_orders
        )
        last_seen = {
            customer: time for time, customer in order_events if time <= cutoff
        }
        churned_count = sum(
            cutoff - time > timedelta(days=90) for time in last_seen.values()
        )
        holdout = [
            o
            for o in channel_orders
            if date(2025, 4, 1) <= o["cohort_month"] <= date(2025, 6, 1)
        ]
        buyer_count = len({o["customer_id"] for o in holdout})
        discounted_margin = sum(
            float(o["gross_contribution_margin"] or 0) * (1 + rate) ** (-age / 12)
            for o in holdout
            if (age := o["cohort_month_index"]) <= month
        )
        actual = discounted_margin / buyer_count if buyer_count else None
        attainment = actual / projected if buyer_count and projected > 0 else None
        metrics = (
            len(last_seen),
            churned_count,
            projected,
            buyer_count,
            actual,
            attainment,
        )
        expected.append((cutoff.date(), channel, month, *metrics))
    assert_rows_equal(collect_rows(backtest_df), expected, tolerance=1e-7)


def test_every_command_is_documented():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE)) == sorted(
        cli.get_commands()
    )
