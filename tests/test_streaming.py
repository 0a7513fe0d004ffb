"""Tests that streaming output matches batch output regardless of arrival order, micro-batching and restarts."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import awkward
from tests.builders import append_to_table
from tests.support import assert_tables_equal, run_reference_sql, to_sorted_rows
from workgauge.datasets import CPI, VACANCIES, WAGES
from workgauge.queries.streams import stream_ingest_pages
from workgauge.session import CLUSTER_SETTINGS
from workgauge.sources.tables import stream_table
from workgauge.sources.warehouse import Draft, Warehouse
from workgauge.streaming import deliveries, pages

# Maps each query name to its streaming job, input tables and output table.
JOBS = {
    "stream_fetch_monitor": (pages.monitor_fetches, ["api_pages"], pages.FETCH_MONITOR),
    "stream_refresh_cpi": (
        lambda stream_df, warehouse: deliveries.refresh_staging(
            stream_df, CPI, warehouse
        ),
        [CPI.table],
        CPI.table,
    ),
    "stream_real_wage_growth": (
        deliveries.track_real_wages,
        [WAGES.table, CPI.table],
        deliveries.LIVE_REAL_WAGES,
    ),
    "stream_final_revision_alerts": (
        deliveries.alert_on_revised_finals,
        [VACANCIES.table],
        deliveries.REVISION_ALERTS,
    ),
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(source_dir, seed=1)
    return source_dir


def split_into_random_thirds(source_dir, table_name):
    table = pq.read_table(source_dir / f"{table_name}.parquet")
    shuffled_indices = random.Random(10).sample(range(table.num_rows), table.num_rows)
    return [table.take(shuffled_indices[start::3]) for start in range(3)]


def parse_valid_entries(body: str | None) -> list | None:
    try:
        payload = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(payload, dict) or not isinstance(payload.get("value"), list):
        return None
    has_valid_links = all(
        isinstance(payload.get(key), str | None)
        for key in ("@odata.nextLink", "odata.nextLink")
    )
    return (
        payload["value"]
        if has_valid_links
        and all(isinstance(entry, dict) for entry in payload["value"])
        else None
    )


def assert_flattened(records_df, landed_pages: list[dict]):
    expected = [
        (
            page["page_id"],
            entry_number,
            entry["Periods"] if isinstance(entry.get("Periods"), str) else None,
            entry,
        )
        for page in sorted(landed_pages, key=lambda page: page["page_id"])
        for entry_number, entry in enumerate(
            parse_valid_entries(page["body"]) or [], start=1
        )
    ]
    actual = to_sorted_rows(
        records_df, "page_id", "entry_number", "source_period", "record_text"
    )
    assert [(*row[:3], json.loads(row[3])) for row in actual] == expected


@pytest.mark.parametrize("name", JOBS)
def test_stream_handles_out_of_order_data_and_failure_after_publish(
    spark, source, warehouse, tmp_path, monkeypatch, name
):
    job, input_tables, output_table = JOBS[name]
    batches_by_table = {
        table: split_into_random_thirds(source, table) for table in input_tables
    }
    original_publish = Draft.publish

    def append_batch_and_run(batch_index):
        for table in input_tables:
            append_to_table(tmp_path, table, batches_by_table[table][batch_index])
        job(
            *[stream_table(spark, str(tmp_path), table) for table in input_tables],
            warehouse,
        ).awaitTermination()

    def publish_then_fail(draft):
        original_publish(draft)
        raise RuntimeError("stopped before the offsets were committed")

    append_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped before"
    ):
        patch.setattr(Draft, "publish", publish_then_fail)
        append_batch_and_run(1)
    append_batch_and_run(2)
    assert_tables_equal(warehouse.read(output_table), run_reference_sql(source, name))


def test_running_stream_processes_one_new_file_per_micro_batch(
    spark, source, warehouse, tmp_path
):
    first_batch, *remaining_batches = split_into_random_thirds(source, CPI.table)
    append_to_table(tmp_path, CPI.table, first_batch)
    stream_df = stream_table(spark, str(tmp_path), CPI.table, files_per_batch=1)
    query = deliveries.refresh_staging(stream_df, CPI, warehouse, every="1 second")
    try:
        query.processAllAvailable()
        for batch_index, batch in enumerate(remaining_batches):
            # Write outside the watched directory, then hard-link, so the stream never reads a partial file.
            pq.write_table(
                batch, batch_path := tmp_path / f"late-{batch_index}.parquet"
            )
            (tmp_path / f"{CPI.table}.parquet" / batch_path.name).hardlink_to(
                batch_path
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert warehouse.current().number == 3
    assert_tables_equal(
        warehouse.read(CPI.table), run_reference_sql(source, "stream_refresh_cpi")
    )


def test_state_is_recovered_after_restart_with_cluster_settings(
    spark, source, tmp_path
):
    session = spark.newSession()
    for key, value in CLUSTER_SETTINGS.items():
        session.conf.set(key, value)
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    for batch in split_into_random_thirds(source, VACANCIES.table):
        append_to_table(tmp_path, VACANCIES.table, batch)
        stream_df = stream_table(session, str(tmp_path), VACANCIES.table)
        deliveries.alert_on_revised_finals(stream_df, warehouse).awaitTermination()
    assert_tables_equal(
        warehouse.read(deliveries.REVISION_ALERTS),
        run_reference_sql(source, "stream_final_revision_alerts"),
    )


def test_every_page_is_flattened_or_quarantined_exactly_once(
    spark, source, warehouse, tmp_path
):
    for batch in split_into_random_thirds(source, "api_pages"):
        append_to_table(tmp_path, "api_pages", batch)
        pages.ingest_pages(
            stream_table(spark, str(tmp_path), "api_pages"), warehouse
        ).awaitTermination()
    landed_pages = pq.read_table(source / "api_pages.parquet").to_pylist()
    assert_flattened(pages.read_raw_records(warehouse), landed_pages)
    quarantined_rows = to_sorted_rows(
        pages.read_quarantined_pages(warehouse), "page_id", "body", "fault"
    )
    invalid_pages = [
        (page["page_id"], page["body"])
        for page in landed_pages
        if parse_valid_entries(page["body"]) is None
    ]
    assert [row[:2] for row in quarantined_rows] == invalid_pages
    expected_reasons = {
        "not_a_json_object",
        "value_is_not_a_list",
        "entry_is_not_an_object",
        "link_is_not_text",
    }
    assert {reason for *_, reason in quarantined_rows} == expected_reasons


def test_sample_pages_are_flattened(spark, samples):
    sample_dir = samples / "sf0.01"
    assert_flattened(
        stream_ingest_pages(spark, str(sample_dir)),
        pq.read_table(sample_dir / "api_pages.parquet").to_pylist(),
    )
