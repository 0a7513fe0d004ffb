"""Test loading of staging CSV files. The invalid lines are synthetic."""

from datetime import date, timedelta

import pytest

from tests.builders import NOON, make_csv_file, make_csv_line, create_df, staged
from tests.support import to_sorted_rows
from workgauge.datasets import UNEMPLOYMENT, WAGE_INDEX, WAGES
from workgauge.errors import NotFound
from workgauge.plans.load import load_files
from workgauge.sources.staging_csv import read_csv_folder
from workgauge.sources.warehouse import Draft

JANUARY = staged(WAGES, "2020-01-01", 99.1, None)
FEBRUARY = staged(WAGES, "2020-02-01", 99.2, None)
LATER = NOON + timedelta(hours=1)


def load(spark, warehouse, *files):
    return load_files(create_df(spark, "staging_files", list(files)), WAGES, warehouse)


def test_load_is_idempotent(spark, warehouse):
    for _ in range(2):
        result = load(
            spark, warehouse, make_csv_file(7, WAGES, [FEBRUARY, "", JANUARY])
        )
        assert to_sorted_rows(warehouse.read(WAGES.table)) == [
            (*row.values(), 7) for row in (JANUARY, FEBRUARY)
        ]
        assert to_sorted_rows(result.markets) == [
            (1, 7, 2, date(2020, 1, 1), date(2020, 2, 1))
        ]


def test_rejects_invalid_files_and_preserves_existing_rows(spark, warehouse):
    load(
        spark,
        warehouse,
        make_csv_file(1, WAGES, [JANUARY, FEBRUARY]),
        make_csv_file(2, WAGES, [JANUARY, FEBRUARY], market=2),
    )
    invalid_cases = {
        "no_data_lines": [],
        "malformed_lines": [JANUARY, make_csv_line(WAGES, FEBRUARY)[:20]],
        "null_lines": [{**JANUARY, "source_table_id": None}],
        "check_lines": [{**JANUARY, WAGE_INDEX: 0}],
        "duplicate_dates": [JANUARY, {**JANUARY, "source_period": "other"}],
        "duplicate_source_periods": [
            JANUARY,
            {**FEBRUARY, "source_period": "2020MM01"},
        ],
    }
    files = [
        make_csv_file(10 + index, WAGES, lines, landed_at=LATER)
        for index, lines in enumerate(invalid_cases.values())
    ]
    result = load(
        spark,
        warehouse,
        *files,
        make_csv_file(20, WAGES, [FEBRUARY], market=2, landed_at=LATER)
    )
    assert to_sorted_rows(result.rejected, "file_id", "reason") == list(
        enumerate(invalid_cases, start=10)
    )
    assert to_sorted_rows(result.table, "market_id", "source_period", "file_id") == [
        (1, "2020MM01", 1),
        (1, "2020MM02", 1),
        (2, "2020MM02", 20),
    ]


def test_stale_file_does_not_overwrite_newer_data(spark, warehouse):
    load(spark, warehouse, make_csv_file(1, WAGES, [FEBRUARY], landed_at=LATER))
    result = load(
        spark,
        warehouse,
        make_csv_file(2, WAGES, [JANUARY]),
        make_csv_file(3, WAGES, [JANUARY], market=2),
    )
    assert to_sorted_rows(result.table, "market_id", "file_id") == [(1, 1), (2, 3)]
    assert to_sorted_rows(result.markets, "file_id") == [(3,)]


def test_interrupted_load_preserves_existing_table(spark, warehouse, monkeypatch):
    def interrupt_publish(draft):
        raise KeyboardInterrupt

    load(spark, warehouse, make_csv_file(1, WAGES, [JANUARY]))
    monkeypatch.setattr(Draft, "publish", interrupt_publish)
    with pytest.raises(KeyboardInterrupt):
        load(spark, warehouse, make_csv_file(2, WAGES, [FEBRUARY]))
    assert to_sorted_rows(warehouse.read(WAGES.table), "file_id") == [(1,)]


def test_reads_csv_files_from_folder(spark, warehouse, tmp_path):
    row = staged(UNEMPLOYMENT, "2015-01-01", 760.0, 8.3)
    (tmp_path / "csv/market_id=4").mkdir(parents=True)
    for path in ("csv/market_id=4/a.csv", "csv/national.csv"):
        (tmp_path / path).write_text(
            make_csv_file(0, UNEMPLOYMENT, [row])["csv_text"],
            encoding="utf-8-sig",
            newline="",
        )
    loaded_df = load_files(
        read_csv_folder(spark, str(tmp_path / "csv"), UNEMPLOYMENT, market_id=1),
        UNEMPLOYMENT,
        warehouse,
    ).table
    assert to_sorted_rows(loaded_df, *row) == [
        tuple({**row, "market_id": market}.values()) for market in (1, 4)
    ]
    with pytest.raises(NotFound, match="absent"):
        read_csv_folder(spark, str(tmp_path / "absent"), UNEMPLOYMENT)
