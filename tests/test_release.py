"""Tests for loading a new release from landed pages into staging tables. Invalid downloads are synthetic."""

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import NOON, create_df, append_to_table, month, page, record, staged
from tests.support import to_sorted_rows
from workgauge.cli import main
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.operators.inventory import build_series_inventory
from workgauge.operators.loading import parse_lines
from workgauge.plans import release
from workgauge.queries.ingestion import refresh_from_downloads
from workgauge.sources import sizes, staging_csv


def make_download_page(
    request_id, market_id, offset_hours, entries, dataset=CPI, **overrides
):
    envelope = {
        "market_id": market_id,
        "table_id": dataset.table_id,
        "fetched_at": NOON + timedelta(hours=offset_hours),
    }
    return page(request_id, request_id, "start", entries, **envelope, **overrides)


def write_release(input_dir):
    cpi_records = [
        record(CPI, "2020MM02", 90.5, 0.0001),
        record(CPI, "2020JJ00", 91.0, 2.0),
    ]
    statuses = [{"Key": "2020MM02", "Status": "Voorlopig"}]
    landed_pages = [
        make_download_page(1, 1, 1, cpi_records),
        make_download_page(2, 1, 1, cpi_records),
        make_download_page(3, 1, 2, cpi_records, link="lost"),
        make_download_page(4, 1, 3, [record(CPI, "2020MM02", -1, 2.0)]),
        make_download_page(5, 2, 0, cpi_records),
        make_download_page(6, 3, 1, cpi_records),
        make_download_page(
            7, 4, 1, [record(UNEMPLOYMENT, "2015MM01", 760, 8.3)], UNEMPLOYMENT
        ),
        make_download_page(8, 1, 1, statuses, resource_name="Periods"),
    ]
    append_to_table(input_dir, "api_pages", landed_pages)
    append_to_table(
        input_dir, "request_links", [(1, 8), (2, 8), (4, 8), (5, 8), (6, 404)]
    )
    append_to_table(
        input_dir,
        CPI.table,
        [
            staged(CPI, "2020-01-01", 88.2, 1.8, market=market)
            for market in (1, 2, 2, 3)
        ],
    )
    for dataset in (UNEMPLOYMENT, VACANCIES, WAGES):
        append_to_table(input_dir, dataset.table, [])
    return str(input_dir)


def test_only_newer_accepted_download_overwrites_market(spark, tmp_path):
    result_df = refresh_from_downloads(spark, write_release(tmp_path))
    assert to_sorted_rows(
        result_df,
        "dataset",
        "market_id",
        "source_period",
        "second_measure",
        "status",
        "request_id",
    ) == [
        ("cpi", 1, "2020MM02", 0.0001, "provisional", 2),
        ("cpi", 2, "2020MM01", 1.8, "final", None),
        ("cpi", 3, "2020MM01", 1.8, "final", None),
        ("unemployment", 4, "2015MM01", 8.3, None, 7),
    ]


def test_update_reports_rejections_and_is_idempotent(spark, warehouse, tmp_path):
    command = [
        "update",
        "--tables",
        write_release(tmp_path),
        "--warehouse",
        warehouse.root,
    ]
    assert main(command) == 0
    assert to_sorted_rows(warehouse.read(release.REJECTED)) == [
        (3, "missing_page"),
        (4, "out_of_range"),
        (6, "no_metadata"),
    ]
    assert to_sorted_rows(
        warehouse.read(release.LOADED), "market_id", "request_id", "row_count"
    ) == [(1, 2, 1), (4, 7, 1)]
    (csv_path,) = Path(warehouse.path("cpi_market_files")).rglob("*.csv")
    assert csv_path.read_text().splitlines()[0] == ",".join(CPI.columns)

    first_run_rows = to_sorted_rows(warehouse.read(CPI.table))
    assert main(command) == 0
    assert (
        to_sorted_rows(warehouse.read(CPI.table)) == first_run_rows
        and warehouse.read(release.LOADED).isEmpty()
    )


def make_cpi_history_df(spark, markets, **overrides):
    rows = [
        staged(
            CPI,
            month(2020, month_num),
            90.0 + market,
            float(month_num),
            market=market,
            **overrides
        )
        for market in markets
        for month_num in range(1, 2 + market % 4)
    ]
    return (
        create_df(spark, CPI.table, rows)
        .withColumn("file_id", 1000 - F.col("market_id"))
        .repartition(5)
    )


@pytest.mark.parametrize(("lines_per_bundle", "bundles"), [(1000, 1), (40, 4)])
def test_market_rows_round_trip_through_shared_csv_files(
    spark, tmp_path, monkeypatch, lines_per_bundle, bundles
):
    monkeypatch.setattr(staging_csv, "LINES_PER_BUNDLE", lines_per_bundle)
    monkeypatch.setattr(sizes, "ROWS_PER_TASK", lines_per_bundle)
    cpi_df = make_cpi_history_df(spark, range(-10, 50))
    lines_df = staging_csv.write_market_files(cpi_df, CPI, str(tmp_path))
    assert [path.read_text().splitlines()[0] for path in tmp_path.rglob("*.csv")] == [
        ",".join(CPI.columns)
    ] * bundles
    assert to_sorted_rows(
        parse_lines(lines_df, CPI), *cpi_df.columns
    ) == to_sorted_rows(cpi_df)


def test_csv_bundle_index_mismatch_raises(spark, tmp_path):
    lines_df = staging_csv.write_market_files(
        make_cpi_history_df(spark, [1, 2], source_status="two\nlines"),
        CPI,
        str(tmp_path),
    )
    with pytest.raises(Exception, match="does not match its index"):
        lines_df.collect()


def test_inventory_distinguishes_totals_from_near_totals_and_detects_gaps(spark):
    entries = [
        record(CPI, key, 90.0, 2.0)
        for key in ("2020MM11", "2021MM02", "2021MM02", "2020JJ00", "2020MM13")
    ]
    entries += [
        record(CPI, "2020KW01", "90", ExpenditureCategories=code)
        for code in ("T001112", 7)
    ]
    inventory_df = build_series_inventory(
        create_df(spark, "api_pages", [make_download_page(1, 1, 0, entries)])
    )
    assert to_sorted_rows(inventory_df.drop("request_id", "market_id", "table_id")) == [
        ("", "quarter", "breakdown", 1, 2, "2020KW01", "2020KW01", 1, 0),
        ("T001112", "quarter", "near_total", 1, 2, "2020KW01", "2020KW01", 1, 0),
        ("T001112  ", "invalid", "total", 1, 0, None, None, None, None),
        ("T001112  ", "month", "total", 3, 0, "2020MM11", "2021MM02", 2, 2),
        ("T001112  ", "year", "total", 1, 0, "2020JJ00", "2020JJ00", 1, 0),
    ]
