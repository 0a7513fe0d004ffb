"""End-to-end CLI tests, from raw API pages to report extracts."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import (
    NOON,
    make_csv_file,
    append_to_table,
    month,
    page,
    record,
    staged,
)
from tests.support import to_sorted_rows
from workgauge.cli import main
from workgauge.datasets import (
    CPI,
    DATASETS,
    REAL_WAGE_GROWTH,
    TIGHTNESS,
    UNEMPLOYMENT,
    VACANCIES,
    WAGES,
)

SOURCE_RECORDS = {
    UNEMPLOYMENT: [("2026MM06", 400.0, 3.9), ("2026MM07", 404.0, 4.0)],
    VACANCIES: [("2026KW02", 374.8)],
    WAGES: [("2026MM01", 128.7, 4.3), ("2026MM02", 129.0, 4.5)],
    CPI: [("2026MM01", 99.99, 2.4), ("2026MM02", 101.02, 2.4)],
}


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args, status=0):
        assert (
            main([*map(str, args), "--warehouse", warehouse.root]) == status
        ), capsys.readouterr()
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_runs_end_to_end(run, warehouse, tmp_path, capsys):
    pages = []
    for dataset, rows in SOURCE_RECORDS.items():
        statuses = [{"Key": key, "Status": "Definitief"} for key, *_ in rows]
        for resource, records in (
            ("TypedDataSet", [record(dataset, *row) for row in rows]),
            ("Periods", statuses),
        ):
            envelope = {
                "table_id": dataset.table_id,
                "resource_name": resource,
                "fetched_at": NOON.isoformat(),
            }
            pages.append(page(len(pages), len(pages), "start", records, **envelope))
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages/all.jsonl").write_text("\n".join(map(json.dumps, pages)))
    (tmp_path / "years.sql").write_text(
        "SELECT calendar_year, months_observed FROM analytics.agg_wages_prices_annual;"
    )

    assert "written\t8" in run("fetch", "--pages", tmp_path / "pages")
    for step, message in (
        ("transform", "staged {} rows"),
        ("load", "loaded {} rows of 1 markets"),
    ):
        commands = [
            [step, dataset.name, "--warehouse", warehouse.root] for dataset in DATASETS
        ]
        with ThreadPoolExecutor() as executor:
            assert list(executor.map(main, commands)) == [0] * 4
        stdout = capsys.readouterr().out
        assert (stdout.count(message.format(2)), stdout.count(message.format(1))) == (
            3,
            1,
        )
    assert run("check-quality").count("True") == 24
    assert "dashboard_kpis\t1\t1" in run("build-marts")
    assert run("test-marts").count("True") == 63
    assert "1\t2026\t2\t4.4\t2.4\t1.95\t2\tFalse" in run("summary", "real-wages")
    assert (
        run("sql", tmp_path / "years.sql")
        == "calendar_year\tmonths_observed\n2026\t2\n"
    )
    assert "exported 1 rows of 2 columns" in run(
        "export", "--sql", tmp_path / "years.sql"
    )
    assert "headline_kpis\t1\t17\t1\t0" in run("export")
    assert to_sorted_rows(
        warehouse.read("extract_headline_kpis"), TIGHTNESS, REAL_WAGE_GROWTH
    ) == [(93.7, 2.0508)]


def test_reads_single_national_series_from_individual_files(run, tmp_path):
    envelope = {"table_id": VACANCIES.table_id, "retrieved_at_utc": NOON.isoformat()}
    snapshots = {
        tmp_path
        / "figures.json": {**envelope, "rows": [record(VACANCIES, "2026KW02", 374.8)]},
        tmp_path
        / "periods.json": {
            **envelope,
            "resource": "Periods",
            "rows": [{"Key": "2026KW02", "Status": "Voorlopig"}],
        },
    }
    for path, snapshot in snapshots.items():
        path.write_text(json.dumps(snapshot, indent=2))
    assert "staged 1 rows" in run(
        "transform", "vacancies", "--snapshots", *snapshots, "--market-id", 1
    )
    (tmp_path / "staged.csv").write_text(
        make_csv_file(1, VACANCIES, [staged(VACANCIES, "2015-03-31", 130.0)])[
            "csv_text"
        ]
    )
    assert "2015-03-31 to 2015-03-31" in run(
        "load", "vacancies", "--files", tmp_path / "staged.csv", "--market-id", 1
    )
    assert "1\t2015\t1\t130.0\t130.0\t130.0\tFalse" in run("summary", "vacancies")


def test_explicit_metadata_takes_precedence_and_staged_csv_loads_via_files_option(
    run, warehouse, tmp_path
):
    envelope = {"table_id": VACANCIES.table_id, "retrieved_at_utc": NOON.isoformat()}
    snapshots = {
        "figures.json": {**envelope, "rows": [record(VACANCIES, "2026KW02", 374.8)]},
        "nearest.json": {
            **envelope,
            "resource": "Periods",
            "rows": [{"Key": "2026KW02", "Status": "Voorlopig"}],
        },
        "named.json": {
            "table_id": VACANCIES.table_id,
            "rows": [{"Key": "2026KW02", "Status": "Definitief"}],
        },
    }
    (tmp_path / "raw").mkdir()
    for filename, snapshot in snapshots.items():
        (tmp_path / "raw" / filename).write_text(json.dumps(snapshot))
    metadata_args = ["--period-metadata", tmp_path / "raw/named.json"]
    run(
        "transform",
        "vacancies",
        "--snapshots",
        tmp_path / "raw",
        *metadata_args,
        "--market-id",
        4
    )
    run(
        "load",
        "vacancies",
        "--files",
        *warehouse.current().folders("vacancies_staging_csv")
    )
    assert to_sorted_rows(warehouse.read(VACANCIES.table), "market_id", "status") == [
        (4, "final")
    ]


def test_fetch_options_filter_codes_and_select_fields(run, warehouse, tmp_path):
    records = [
        record(UNEMPLOYMENT, "2026MM06", 400.0, 3.9),
        record(UNEMPLOYMENT, "2026MM06", 190.0, 4.1, Sex="4000"),
    ]
    append_to_table(
        tmp_path,
        "api_pages",
        [page(1, 1, "start", records, table_id=UNEMPLOYMENT.table_id)],
    )
    assert "breakdown\t1" in run("inventory", "--tables", tmp_path)
    selection_args = [
        "--series",
        "unemployment",
        "--code",
        "Sex=4000",
        "--field",
        "SeasonallyAdjusted_8",
    ]
    assert "need --series" in run(
        "fetch", "--tables", tmp_path, *selection_args[2:], status=2
    )
    run("fetch", "--tables", tmp_path, *selection_args)
    ((snapshot_json,),) = to_sorted_rows(warehouse.read("snapshots"))
    expected_record = {
        "Sex": "4000",
        "Age": "52052   ",
        "Periods": "2026MM06",
        "SeasonallyAdjusted_8": 4.1,
    }
    assert json.loads(snapshot_json)["rows"] == [expected_record]


def test_failed_checks_exit_with_status_one(run, warehouse, tmp_path):
    append_to_table(
        tmp_path,
        CPI.table,
        [staged(CPI, "2020-01-01", 88.2, 1.8), staged(CPI, "2020-03-01", 88.4, 1.6)],
    )
    assert "failed checks: cpi.missing_months" in run(
        "check-quality", "--only", "cpi", "--tables", tmp_path, status=1
    )
    assert to_sorted_rows(warehouse.read("cpi_offending_rows"), "period") == [
        (month(2020, 2),)
    ]
    assert to_sorted_rows(
        warehouse.read("quality_verdicts"), "market_id", "passed"
    ) == [(1, False)]
    (tmp_path / "own.sql").write_text(
        "SELECT 'too_low' AS check_name, count(*) AS failed_rows FROM staging.cpi_monthly"
    )
    assert "too_low\t2\t1\tFalse" in run(
        "check-quality", "--sql", tmp_path / "own.sql", "--tables", tmp_path, status=1
    )


def test_invalid_input_exits_with_status_two(run, tmp_path):
    append_to_table(tmp_path, "api_pages", [page(1, 1, "start", [])])
    assert "no snapshot was written" in run("fetch", "--tables", tmp_path, status=2)
    run("fetch", "--tables", tmp_path, "--allow-empty")
    assert "no CSV was published" in run("transform", "cpi", status=2)
    assert "has not been published" in run("build-marts", status=2)
    assert "--tables" in run("refresh", status=2)


def test_incremental_and_streaming_commands_publish_their_tables(
    run, samples, warehouse
):
    for command in (
        ["refresh"],
        ["merge", "wages"],
        ["stream", "cpi"],
        ["stream", "fetch-monitor"],
        ["quarantine"],
    ):
        run(*command, "--tables", samples / "sf0.001")
    assert "area_under_roc" in run(
        "forecast", "--first", "2026-01-01", "--tables", samples / "sf0.001"
    )
    expected_tables = {
        "wage_price_mart",
        "wages_merged",
        "cpi_monthly",
        "fetch_monitor",
        "quarantined_records",
        "unemployment_forecasts",
    }
    assert expected_tables < set(warehouse.current())
