"""Tests for reading snapshots from files. Malformed documents and records are synthetic."""

import json
from datetime import timedelta

from pyspark.sql import functions as F

from tests.builders import NOON, create_df, page, record, make_snapshot
from tests.support import to_sorted_rows
from workgauge.datasets import CPI, UNEMPLOYMENT
from workgauge.operators import pages, validation
from workgauge.operators.records import profile_fields
from workgauge.sources.snapshots import from_json_lines, read_snapshot_files

START_PERIODS = validation.get_default_start_periods([UNEMPLOYMENT])


def part(snapshot_id, offset, count, total_count, **extra_fields):
    period_keys = [
        f"{2015 + i // 12}MM{i % 12 + 1:02d}" for i in range(offset, offset + count)
    ]
    envelope = {
        "snapshot_id": snapshot_id,
        "table_id": UNEMPLOYMENT.table_id,
        "retrieved_at_utc": NOON.isoformat(),
    }
    rows = [
        record(UNEMPLOYMENT, key, 700.0, 7.5, **extra_fields) for key in period_keys
    ]
    return json.dumps(
        {**envelope, "row_count": total_count, "records_before": offset, "rows": rows}
    )


def summary(snapshots_df):
    return to_sorted_rows(
        validation.summarise_snapshots(
            validation.validate_snapshots(snapshots_df, START_PERIODS)
        ),
        "rule",
        "row_count",
    )


def test_part_larger_than_128_mib_is_read_completely(spark, tmp_path):
    (tmp_path / "large.jsonl").write_text(
        part(1, 0, 120, 132, Note="x" * 1_150_000) + "\n" + part(1, 120, 12, 132)
    )
    assert summary(read_snapshot_files(spark, [str(tmp_path)])) == [(None, 132)]


def test_missing_duplicate_and_truncated_parts_are_rejected_with_reasons(
    spark, tmp_path
):
    complete_parts = [part(1, 0, 3, 5), part(1, 3, 2, 5)]
    incomplete_parts = [part(2, 3, 2, 5)]
    duplicate_parts = [part(3, 2, 2, 4)] * 2
    truncated_parts = [part(4, 0, 3, 5)[:-9], part(4, 3, 2, 5)]
    (tmp_path / "parts.jsonl").write_text(
        "\n".join(complete_parts + incomplete_parts + duplicate_parts + truncated_parts)
    )
    (tmp_path / "cut off.json").write_text(part(5, 0, 3, 3)[:50])
    (tmp_path / "other.json").write_text('{"table_id": "X", "rows": []}')
    snapshots_df = read_snapshot_files(spark, [str(tmp_path)])
    expected_reasons = ["incomplete"] * 3 + ["unknown_table"] + ["unreadable"] * 2
    assert summary(snapshots_df) == [
        (None, 5),
        *[(reason, 0) for reason in expected_reasons],
    ]
    quarantined_df = validation.record_violations(snapshots_df, START_PERIODS).filter(
        "record_number = 0"
    )
    assert to_sorted_rows(quarantined_df, "violation") == [
        (reason,) for reason in expected_reasons
    ]


def test_large_pages_are_archived_in_smaller_parts(spark, monkeypatch):
    monkeypatch.setattr(pages, "BYTES_PER_PART", 1000)
    urls = ["start", "a", "b", None]
    entries = [{"Note": "x" * 1000}]
    pages_df = create_df(
        spark,
        "api_pages",
        [page(i, 1, urls[i], entries, urls[i + 1]) for i in range(3)],
    )
    parts_df = pages.assemble_snapshots(pages_df, pages.follow_pagination(pages_df))
    assert to_sorted_rows(parts_df, "records_before", "row_count") == [
        (0, 3),
        (1, 3),
        (2, 3),
    ]


def test_data_snapshots_use_metadata_nearest_in_time_unless_explicitly_linked(spark):
    def make_document(snapshot_id, seconds, resource="TypedDataSet", rows=({},)):
        retrieved_at = (NOON + timedelta(seconds=seconds)).isoformat()
        envelope = {
            "snapshot_id": snapshot_id,
            "table_id": CPI.table_id,
            "retrieved_at_utc": retrieved_at,
        }
        return (json.dumps({**envelope, "resource": resource, "rows": rows}),)

    documents = [
        make_document(100 + seconds, seconds, "Periods")
        for seconds in (0, 40, 3540, 3601)
    ]
    documents += [make_document(99, 5, "Periods", rows=[])]
    documents += [
        make_document(i, seconds)
        for i, seconds in enumerate((5, 20, 21, 3599, 9000, -9000, 5))
    ]
    links_df = create_df(spark, "request_links", [(0, None), (6, 3701)])
    paired_df = from_json_lines(
        create_df(spark, "value string", documents), links=links_df
    ).filter(F.col("snapshot_id") < 7)
    expected = [100, 100, 140, 3701, 3701, 100, 3701]
    assert to_sorted_rows(paired_df, "snapshot_id", "periods_snapshot_id") == list(
        enumerate(expected)
    )


def test_json_parsing_is_strict_and_independent_of_session_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    valid_record = json.dumps(record(UNEMPLOYMENT, "2015MM01", 760.0, 8.3))
    malformed_records = [
        valid_record + suffix
        for suffix in ('],"x":[1', '],"x":[{}', "]}}", ']},"x":{"":[', ",{}")
    ]
    snapshots_df = create_df(
        session, "raw_snapshots", [make_snapshot(1, UNEMPLOYMENT, malformed_records)]
    )
    assert to_sorted_rows(
        validation.record_violations(snapshots_df, START_PERIODS), "violation"
    ) == [("not_object",)] * len(malformed_records)

    nested_record = r'{"a":1,"b":{"x":1,"x":2},"c":"{\"","d":[],"e":false}'
    profile_df = profile_fields(
        create_df(
            session,
            "raw_snapshots",
            [make_snapshot(1, CPI, [nested_record, *malformed_records])],
        )
    )
    expected_types = ["number", "object", "string", "array", "boolean"]
    assert to_sorted_rows(profile_df, "field_name", "json_type") == list(
        zip("abcde", expected_types)
    )
