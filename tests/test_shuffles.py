"""Tests that large jobs minimise shuffles and scans and stay correct on edge cases. All data is synthetic."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import (
    PREVIOUS_NOON,
    write_input_tables,
    create_df,
    make_metadata_snapshot,
    record,
    make_snapshot,
    staged,
)
from tests.support import assert_tables_equal, to_sorted_rows
from workgauge.datasets import CPI, MARKET_ID, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.operators import data_tests, validation
from workgauge.plans import export, rebuild
from workgauge.plans.catalog import STAGING, Catalog
from workgauge.queries.quality import check_not_null
from workgauge.queries.warehouse import import_report_model
from workgauge.sources import scratch, sizes
from workgauge.sources.warehouse import Draft

FINAL, PROVISIONAL = "Definitief", "Voorlopig"
STATUS_METADATA = [
    make_metadata_snapshot(
        101,
        CPI,
        {
            **{f"2020MM{month_num:02d}": FINAL for month_num in (2, 3, 5, 7, 12)},
            "2020MM06": PROVISIONAL,
            "2020MM08": "Unknown",
            "2021MM01": FINAL,
            "2020KW02": PROVISIONAL,
            "2020KW03": PROVISIONAL,
            "2020JJ00": FINAL,
        },
    ),
    make_metadata_snapshot(
        102, CPI, {"2020MM02": PROVISIONAL, "2020MM04": PROVISIONAL}
    ),
]


def prices(snapshot_id, *period_keys, listed_in=101, **overrides):
    records = [record(CPI, key, 100.0, 2.0) for key in period_keys]
    return make_snapshot(
        snapshot_id, CPI, records, periods_snapshot_id=listed_in, **overrides
    )


def run_validation(spark, *snapshots):
    return validation.validate_snapshots(
        create_df(spark, "raw_snapshots", [*STATUS_METADATA, *snapshots]),
        validation.get_default_start_periods(),
    )


@pytest.fixture
def plan_of(capsys):
    def explain_df(df) -> str:
        capsys.readouterr()
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain_df


def test_records_are_shuffled_by_snapshot_only(spark, plan_of):
    plan = plan_of(run_validation(spark, prices(1, "2020MM02")))
    assert plan.count("Exchange hashpartitioning(snapshot_id") == 1
    assert not re.search(
        r"(Join \[|Exchange hashpartitioning\()periods_snapshot_id, source_period", plan
    )


def test_status_applies_only_to_periods_listed_in_metadata(spark):
    quarterly_records = [
        record(VACANCIES, key, 300.0) for key in ("2020KW03", "2020KW02")
    ]
    result_df = run_validation(
        spark,
        prices(
            1,
            "2021MM01",
            "2020MM07",
            "2020MM06",
            "2020MM05",
            "2019MM01",
            "2020MM03",
            "2020MM12",
        ),
        prices(2, "2020MM01"),
        prices(3, "2020MM03", "2020MM04"),
        prices(4, "2020MM07", "2020MM08"),
        prices(5, "2020MM09"),
        prices(6, "2021MM02"),
        make_snapshot(
            7,
            VACANCIES,
            quarterly_records,
            periods_snapshot_id=101,
            table_id=CPI.table_id,
        ),
    )
    assert to_sorted_rows(
        result_df,
        "snapshot_id",
        "source_period",
        "source_status",
        "rule",
        "record_number",
    ) == [
        (1, "2020MM03", FINAL, None, None),
        (1, "2020MM05", FINAL, None, None),
        (1, "2020MM06", PROVISIONAL, None, None),
        (1, "2020MM07", FINAL, None, None),
        (1, "2020MM12", FINAL, None, None),
        (1, "2021MM01", FINAL, None, None),
        (2, None, None, "missing_metadata", 1),
        (3, None, None, "missing_metadata", 2),
        (4, None, None, "unknown_status", 2),
        (5, None, None, "missing_metadata", 1),
        (6, None, None, "missing_metadata", 1),
        (7, "2020KW02", PROVISIONAL, None, None),
        (7, "2020KW03", PROVISIONAL, None, None),
    ]


def test_snapshots_with_duplicate_or_null_ids_use_their_own_metadata(spark):
    result_df = run_validation(
        spark,
        prices(1, "2020MM03"),
        prices(1, "2020MM02", "2020MM04", listed_in=102),
        *[prices(2, "2020MM02")] * 2,
        prices(None, "2020MM06"),
        prices(3, "2020MM02", listed_in=None),
        prices(4, None),
        prices(5, listed_in=102),
    )
    assert to_sorted_rows(
        result_df, "snapshot_id", "source_period", "source_status", "rule"
    ) == [
        (None, "2020MM06", PROVISIONAL, None),
        (1, "2020MM02", PROVISIONAL, None),
        (1, "2020MM03", FINAL, None),
        (1, "2020MM04", PROVISIONAL, None),
        *[(2, None, None, "duplicate_period")] * 2,
        (3, None, None, "no_metadata"),
        (4, None, None, "bad_period"),
        (5, None, None, "no_period_in_scope"),
    ]


def test_join_with_small_snapshot_list_does_not_shuffle_staging_rows(
    spark, warehouse, monkeypatch, plan_of
):
    original_write_all, plans = Draft.write_all, []

    def spy_write_all(draft, tables, *args):
        plans.extend(plan_of(df) for name, df in tables.items() if name in STAGING)
        return original_write_all(draft, tables, *args)

    def make_unemployment_snapshot(snapshot_id, rate, **overrides):
        return make_snapshot(
            snapshot_id,
            UNEMPLOYMENT,
            [record(UNEMPLOYMENT, "2015MM01", 760.0, rate)],
            **overrides,
        )

    monkeypatch.setattr(Draft, "write_all", spy_write_all)
    snapshots = [
        make_unemployment_snapshot(1, 1.0),
        make_unemployment_snapshot(2, 2.0),
        make_unemployment_snapshot(3, 3.0, retrieved_at_utc=PREVIOUS_NOON),
        make_unemployment_snapshot(4, 400.0),
        make_unemployment_snapshot(5, 5.0, market_id=None),
        prices(6, "2020MM02", retrieved_at_utc=PREVIOUS_NOON),
    ]
    rebuild.rebuild_warehouse(
        create_df(spark, "raw_snapshots", [*STATUS_METADATA, *snapshots]), warehouse
    )
    assert len(plans) == len(STAGING) and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )
    assert to_sorted_rows(
        warehouse.read(UNEMPLOYMENT.table), MARKET_ID, "unemployment_rate_pct"
    ) == [(1, 2.0)]
    assert to_sorted_rows(warehouse.read(CPI.table), MARKET_ID, "period") == [
        (1, date(2020, 2, 1))
    ]


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory):
    """Markets with a superseded delivery, copies, nulls and missing sources, and rows without a market."""

    def generate_history(market, unemployed=300.0, inflation=2.0):
        for month_start, quarter_end, vacancies in (
            ("2024-03-01", "2024-03-31", 150.0),
            ("2024-06-01", "2024-06-30", 180.0),
        ):
            yield staged(UNEMPLOYMENT, month_start, unemployed, 4.0, market=market)
            yield staged(VACANCIES, quarter_end, vacancies, market=market)
            yield staged(WAGES, month_start, 110.0, 3.0, market=market)
            yield staged(CPI, month_start, 105.0, inflation, market=market)

    return write_input_tables(
        tmp_path_factory.mktemp("deliveries"),
        *generate_history(1),
        staged(UNEMPLOYMENT, "2023-01-01", None, None, at=PREVIOUS_NOON),
        *[*generate_history(2, unemployed=None, inflation=None)] * 2,
        *generate_history(None, unemployed=None),
        staged(VACANCIES, "2024-03-31", None, market=3),
    )


def test_report_model_selects_deliveries_and_computes_tightness_once(
    spark, deliveries, monkeypatch, plan_of
):
    original_parquet = DataFrameWriter.parquet
    original_import = export.import_extracts
    written_dfs = []
    extracts = {}

    def spy_parquet(writer, path):
        written_dfs.append(writer._df)
        return original_parquet(writer, path)

    def spy_import_extracts(folder):
        extracts.update(original_import(folder))
        return extracts

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(export, "import_extracts", spy_import_extracts)
    result_df = import_report_model(spark, deliveries)
    plans = "".join(map(plan_of, written_dfs))
    assert len(
        re.findall(r"Join \[market_id, retrieved_at_utc\].*LeftSemi", plans)
    ) == len(STAGING)
    assert plans.count("lag(unfilled_vacancies_thousands") == 1
    assert to_sorted_rows(
        result_df, MARKET_ID, "calendar_rows", "headline_rows", "unrelated_quarters"
    ) == [
        (1, 4, 1, 0),
        (2, 4, 1, 0),
        (3, 0, 0, 1),
    ]
    assert_tables_equal(
        extracts["headline_kpis"],
        Catalog.of_deliveries(spark, deliveries)["dashboard_kpis"],
    )


def test_not_null_check_shuffles_once_per_staging_table(
    spark, deliveries, monkeypatch, plan_of
):
    original_materialize = scratch.materialize
    written_dfs = []

    def spy_materialize(df, *args):
        written_dfs.append(df)
        return original_materialize(df, *args)

    monkeypatch.setattr(scratch, "materialize", spy_materialize)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", 10)
    result_df = check_not_null(spark, deliveries)
    plans = [
        plan
        for plan in map(plan_of, [*written_dfs, result_df])
        if "latest_rows" not in plan
    ]
    assert re.findall(r"Exchange hashpartitioning\((.*?), \d+\),", "".join(plans)) == [
        MARKET_ID
    ] * len(STAGING)
    assert not spark.catalog.listTables(pattern="workgauge_*")
    null_counts = to_sorted_rows(result_df)
    assert {market for _, _, market, _ in null_counts} == {2, 3}
    assert (UNEMPLOYMENT.table, "unemployed_thousands", 2, 2) in null_counts
    assert null_counts == to_sorted_rows(
        data_tests.count_null_measures(Catalog.of_deliveries(spark, deliveries))
    )
