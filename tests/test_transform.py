"""Tests for raw snapshot validation. The invalid records are synthetic."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests import awkward
from tests.builders import (
    NOON,
    create_df,
    make_metadata_snapshot,
    record,
    make_snapshot,
)
from tests.support import assert_tables_equal, run_reference_sql, to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.errors import InvalidInput
from workgauge.operators import validation
from workgauge.operators.frames import union_all
from workgauge.operators.records import profile_fields
from workgauge.plans.transform import (
    QUARANTINE,
    get_csv_table_name,
    quarantine_records,
    transform_snapshots,
)
from workgauge.sources.scratch import materialize
from workgauge.sources.snapshots import from_json_lines, read_snapshot_files
from workgauge.sources.tables import read_table

MONTH_STATUSES = {"2020MM01": "Definitief", "2026MM08": "Voorlopig"}
METADATA = [
    make_metadata_snapshot(
        101,
        VACANCIES,
        {"2015KW01": "Definitief", "2026KW02": "Voorlopig", "2016KW01": "Unknown"},
    ),
    make_metadata_snapshot(102, WAGES, MONTH_STATUSES),
    make_metadata_snapshot(103, CPI, MONTH_STATUSES),
    make_metadata_snapshot(104, CPI, [{"Key": "2020MM01", "Status": "Definitief"}] * 2),
    make_metadata_snapshot(105, CPI, {**MONTH_STATUSES, "2001MM01": ""}),
]
DEFAULT_METADATA_IDS = {UNEMPLOYMENT: 105, VACANCIES: 101, WAGES: 102, CPI: 103}
CPI_RECORDS = [("2020MM01", 88.2, 1.8)]

ACCEPTED_RECORDS = {
    UNEMPLOYMENT: [
        ("2014MM12", "ignored", None),
        ("2014MM12", -1, 0),
        ("2015MM01", 760, 8.3),
    ],
    VACANCIES: [("2014KW04", 120.0), ("2026KW02", 374.8), ("2015KW01", 0)],
    WAGES: [("2020MM01", 99.1, None), ("2026MM08", 130.9, 100)],
    CPI: [("2009MM12", 79.1, None), *CPI_RECORDS, ("2026MM08", 104.36, 3.3)],
}

# Each case is (rule, failing record number, dataset, records, envelope overrides).
REJECTED_CASES = [
    ("duplicate_period", 2, UNEMPLOYMENT, [("2015MM01", 760.0, 8.3)] * 2, {}),
    (
        "duplicate_period",
        2,
        UNEMPLOYMENT,
        [("2015MM01", 760.0, 8.3), ("2015MM01", "x", 8.3)],
        {},
    ),
    ("bad_period", 1, UNEMPLOYMENT, [("2015MM13", 760.0, 8.3)], {}),
    ("out_of_range", 1, UNEMPLOYMENT, [("2015MM01", 760.0, 101.0), ("x", 1, 1)], {}),
    ("bad_type", 1, UNEMPLOYMENT, [("2015MM01", -1, True)], {}),
    ("missing_metadata", 1, VACANCIES, [("2017KW01", 130.0)], {}),
    ("unknown_status", 1, VACANCIES, [("2016KW01", 130.0)], {}),
    ("table_id_mismatch", None, VACANCIES, [], {"table_id": "OTHER"}),
    (
        "wrong_dimension",
        1,
        WAGES,
        [record(WAGES, "2001MM01", 99.1, None, Version="A045601   ")],
        {},
    ),
    (
        "wrong_dimension",
        1,
        WAGES,
        [record(WAGES, "2020MM01", 99.1, None, Version="A045600")],
        {},
    ),
    ("out_of_range", 1, WAGES, [("2020MM01", 0, None)], {}),
    ("out_of_range", 1, WAGES, [("2020MM01", 99.1, -100)], {}),
    ("bad_type", 1, WAGES, [("2020MM01", 99.1, "4.0")], {}),
    (
        "wrong_dimension",
        1,
        CPI,
        [record(CPI, "2020MM01", 88.2, 1.8, ExpenditureCategories="CPI010000")],
        {},
    ),
    ("bad_type", 1, CPI, [("2020MM01", 88.2, None)], {}),
    ("out_of_range", 1, CPI, [("2020MM01", 0, 1.8)], {}),
    ("not_object", 2, CPI, [*CPI_RECORDS, "[]"], {}),
    ("no_period_in_scope", None, CPI, [("2019MM12", 88.0, 1.8)], {}),
    ("no_period_in_scope", None, CPI, [], {"records": None}),
    ("no_table_id", None, CPI, CPI_RECORDS, {"table_id": ""}),
    ("no_retrieval_time", None, CPI, CPI_RECORDS, {"retrieved_at_utc": None}),
    ("no_metadata", None, CPI, CPI_RECORDS, {"periods_snapshot_id": 999}),
    ("duplicate_key", None, CPI, CPI_RECORDS, {"periods_snapshot_id": 104}),
    ("bad_metadata_record", None, CPI, CPI_RECORDS, {"periods_snapshot_id": 105}),
]


def figures(snapshot_id, dataset, rows, **overrides):
    records = [record(dataset, *row) if isinstance(row, tuple) else row for row in rows]
    return make_snapshot(
        snapshot_id,
        dataset,
        records,
        **{"periods_snapshot_id": DEFAULT_METADATA_IDS[dataset], **overrides},
    )


def make_snapshots_df(spark, *snapshots):
    return create_df(spark, "raw_snapshots", [*METADATA, *snapshots])


@pytest.fixture(scope="module")
def verdicts(spark):
    rejected = [
        figures(snapshot_id, dataset, rows, **overrides)
        for snapshot_id, (*_, dataset, rows, overrides) in enumerate(REJECTED_CASES)
    ]
    accepted = [
        figures(50 + i, *case) for i, case in enumerate(ACCEPTED_RECORDS.items())
    ]
    return materialize(
        validation.validate_snapshots(
            make_snapshots_df(spark, *rejected, *accepted),
            validation.get_default_start_periods(),
        )
    )


def test_rejected_snapshots_report_first_failing_rule(verdicts):
    rejections = to_sorted_rows(
        validation.get_rejections(verdicts), "snapshot_id", "rule", "record_number"
    )
    assert rejections == [
        (snapshot_id, rule, record_number)
        for snapshot_id, (rule, record_number, *_) in enumerate(REJECTED_CASES)
    ]


@pytest.mark.parametrize(
    ("dataset", "expected"),
    [
        (UNEMPLOYMENT, [(date(2015, 1, 1), "2015MM01", 760.0, 8.3)]),
        (
            VACANCIES,
            [
                (date(2015, 3, 31), "2015KW01", 0.0, "final", "Definitief", False),
                (
                    date(2026, 6, 30),
                    "2026KW02",
                    374.8,
                    "provisional",
                    "Voorlopig",
                    True,
                ),
            ],
        ),
        (
            WAGES,
            [
                (
                    date(2020, 1, 1),
                    "2020MM01",
                    99.1,
                    None,
                    "final",
                    "Definitief",
                    False,
                ),
                (
                    date(2026, 8, 1),
                    "2026MM08",
                    130.9,
                    100.0,
                    "provisional",
                    "Voorlopig",
                    True,
                ),
            ],
        ),
        (
            CPI,
            [
                (date(2020, 1, 1), "2020MM01", 88.2, 1.8, "final", "Definitief", False),
                (
                    date(2026, 8, 1),
                    "2026MM08",
                    104.36,
                    3.3,
                    "provisional",
                    "Voorlopig",
                    True,
                ),
            ],
        ),
    ],
)
def test_accepted_snapshots_become_staging_rows_with_provenance(
    verdicts, dataset, expected
):
    rows = to_sorted_rows(
        validation.get_accepted_rows(verdicts, dataset), *dataset.columns
    )
    assert rows == [(*row, dataset.table_id, NOON) for row in expected]


def test_validation_of_multi_row_snapshots_matches_reference_sql(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "RECORDS_PER_BLOCK", 4)
    awkward.write_tables(tmp_path, seed=3)
    snapshots_df = read_table(spark, str(tmp_path), "raw_snapshots")
    chunk_dfs = [
        snapshots_df.withColumns(
            {
                "records": F.slice("records", offset + 1, length),
                "records_before": F.lit(offset),
            }
        )
        for offset, length in ((0, 3), (3, 100))
    ]
    validated_df = materialize(
        validation.validate_snapshots(
            union_all(chunk_dfs), validation.get_default_start_periods()
        )
    )
    assert_tables_equal(
        validation.get_rejections(validated_df),
        run_reference_sql(tmp_path, "rejected_snapshots"),
    )
    assert_tables_equal(
        validation.get_accepted_rows(validated_df, WAGES),
        run_reference_sql(tmp_path, "transform_wages"),
    )
    violations_df = validation.record_violations(
        union_all(chunk_dfs), validation.get_default_start_periods()
    )
    assert_tables_equal(violations_df, run_reference_sql(tmp_path, "record_violations"))


def test_staging_csv_has_header_iso_dates_and_empty_fields_for_nulls(spark, warehouse):
    snapshots_df = make_snapshots_df(
        spark, figures(1, WAGES, ACCEPTED_RECORDS[WAGES]), figures(2, WAGES, [])
    )
    result = transform_snapshots(snapshots_df, WAGES, warehouse)
    (table_dir,) = warehouse.current().folders(get_csv_table_name(WAGES))
    (part_file,) = Path(table_dir).glob("*.csv")
    assert part_file.read_text(encoding="utf-8").splitlines()[:2] == [
        ",".join(["snapshot_id", "market_id", *WAGES.columns]),
        "1,1,2020-01-01,2020MM01,99.1,,final,Definitief,false,85663ENG,2026-09-09T12:00:00.000000Z",
    ]
    assert (result.row_count, result.rejected_count) == (2, 1)
    assert_tables_equal(warehouse.read(get_csv_table_name(WAGES)), result.rows)
    assert_tables_equal(warehouse.read("wages_rejected_snapshots"), result.rejected)


def test_start_period_is_configurable_and_empty_output_is_not_published(
    spark, warehouse
):
    snapshots_df = make_snapshots_df(
        spark, figures(1, UNEMPLOYMENT, [("2014MM12", 700.0, 7.5)])
    )
    with pytest.raises(InvalidInput, match="2014KW01"):
        transform_snapshots(snapshots_df, UNEMPLOYMENT, warehouse, "2014KW01")
    assert transform_snapshots(snapshots_df, UNEMPLOYMENT, warehouse).row_count == 0
    assert get_csv_table_name(UNEMPLOYMENT) not in warehouse.current()
    assert (
        transform_snapshots(snapshots_df, UNEMPLOYMENT, warehouse, "2014MM12").row_count
        == 1
    )


def test_strict_quarantine_writes_all_invalid_records_and_raises_for_first(
    spark, warehouse
):
    snapshots_df = make_snapshots_df(
        spark,
        figures(8, CPI, ["17"]),
        figures(7, CPI, [*CPI_RECORDS, *CPI_RECORDS, None]),
    )
    with pytest.raises(InvalidInput, match="record 2 of snapshot 7: duplicate_period"):
        quarantine_records(snapshots_df, warehouse, strict=True)
    assert to_sorted_rows(
        warehouse.read(QUARANTINE), "snapshot_id", "record_number"
    ) == [(7, 2), (7, 3), (8, 1)]


def test_duplicate_json_key_is_profiled_once_per_record(spark):
    profile_df = profile_fields(
        create_df(
            spark,
            "raw_snapshots",
            [make_snapshot(1, CPI, ['{"a": 1, "A": null, "a": "x", "a": ""}'])],
        )
    )
    assert to_sorted_rows(profile_df, "field_name", "json_type", "record_count") == [
        ("A", "null", 1),
        ("a", "string", 1),
    ]


def test_snapshot_files_are_matched_to_nearest_metadata_by_retrieval_time(
    spark, warehouse, tmp_path
):
    def write_snapshot(name, resource, rows, offset_days):
        retrieved_at = (NOON + timedelta(days=offset_days)).isoformat()
        document = {
            "table_id": CPI.table_id,
            "resource": resource,
            "retrieved_at_utc": retrieved_at,
            "rows": rows,
        }
        (raw_dir / f"{name}.json").write_text(json.dumps(document, indent=2))

    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    write_snapshot(
        "early periods", "Periods", [{"Key": "2020MM01", "Status": "Voorlopig"}], 1
    )
    write_snapshot(
        "late periods", "Periods", [{"Key": "2020MM01", "Status": "Definitief"}], 30
    )
    for offset_days in (0, 2, 29, 40):
        write_snapshot(
            f"prices {offset_days}",
            "TypedDataSet",
            [record(CPI, *CPI_RECORDS[0])],
            offset_days,
        )
    (raw_dir / "cut off.json").write_text('{"table_id": "86141ENG", "rows": [')

    result = transform_snapshots(
        read_snapshot_files(spark, [str(raw_dir)], CPI, market_id=5), CPI, warehouse
    )
    statuses = [
        row[1:]
        for row in to_sorted_rows(
            result.rows, "retrieved_at_utc", "market_id", "status"
        )
    ]
    assert statuses == [
        (5, "provisional"),
        (5, "provisional"),
        (5, "final"),
        (5, "final"),
    ]
    assert to_sorted_rows(result.rejected, "rule") == [("unreadable",)]


def test_from_json_lines_preserves_record_text_for_all_json_types(spark):
    records = ['{"b":1,"a":[{}]}', "{}", '"{}"', "[1]", "17", "null"]
    documents_df = create_df(
        spark, "value string", [(f'{{"rows": [{", ".join(records)}]}}',)]
    )
    assert to_sorted_rows(from_json_lines(documents_df), "records") == [(records,)]
