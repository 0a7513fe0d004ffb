"""Builders for test rows and tables. All values are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import DATASETS, Dataset
from workgauge.sources.tables import SCHEMAS

NOON = datetime(2026, 9, 9, 12, tzinfo=UTC)
PREVIOUS_NOON = NOON - timedelta(days=1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def arrow(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. `schema` is a DDL string or the name of an input table."""
    columns = dict(
        column.split(" ") for column in SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(arrow(schema, rows))


def append_to_table(data_dir: Path, name: str, rows: list | pa.Table) -> None:
    """Append rows to an input table as a new Parquet part file."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(rows if isinstance(rows, pa.Table) else arrow(name, rows), part_path)


def write_input_tables(data_dir: Path, *rows: dict, **other_tables: list) -> str:
    """Write the four staging tables (routing `rows` by `source_table_id`) and `other_tables`. Return the directory."""
    for dataset in DATASETS:
        append_to_table(
            data_dir,
            dataset.table,
            [row for row in rows if row["source_table_id"] == dataset.table_id],
        )
    for name, table in other_tables.items():
        append_to_table(data_dir, name, table)
    return str(data_dir)


def month(year: int, number: int) -> date:
    """Return the first day of a month. A `number` above 12 rolls over into later years."""
    return date(year + (number - 1) // 12, (number - 1) % 12 + 1, 1)


def quarter_end(year: int, quarter: int) -> date:
    return month(year, quarter * 3 + 1) - timedelta(days=1)


def period_key(dataset: Dataset, day: date) -> str:
    return f"{day.year}{dataset.grain.code}{(day.month - 1) // dataset.grain.months + 1:02d}"


def staged(
    dataset: Dataset,
    day: date | str,
    *measures,
    market=1,
    at=NOON,
    status="final",
    **overrides,
) -> dict:
    """Build a staging row."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    values = {
        dataset.date: day,
        "source_period": period_key(dataset, day),
        **{
            measure.column: value
            for measure, value in zip(dataset.measures, measures, strict=True)
        },
        "status": status,
        "source_status": "Voorlopig" if status == "provisional" else "Definitief",
        "is_provisional": status == "provisional",
        "source_table_id": dataset.table_id,
        "retrieved_at_utc": at,
        **overrides,
    }
    return {"market_id": market, **{name: values[name] for name in dataset.columns}}


def record(dataset: Dataset, key, *measures, **overrides) -> dict:
    """Build a raw observation record for the dataset's total series."""
    measure_values = {
        measure.field: value for measure, value in zip(dataset.measures, measures)
    }
    return {**dataset.dimensions, "Periods": key, **measure_values, **overrides}


def make_snapshot(
    snapshot_id: int, dataset: Dataset, records: list | None, /, **overrides
) -> dict:
    """Build a snapshot of observations. Dict records are serialized to JSON; other records are used as is."""
    json_records = records and [
        json.dumps(entry) if isinstance(entry, dict) else entry for entry in records
    ]
    return {
        "snapshot_id": snapshot_id,
        "market_id": 1,
        "dataset": dataset.name,
        "resource_name": "TypedDataSet",
        "table_id": dataset.table_id,
        "retrieved_at_utc": NOON,
        "periods_snapshot_id": None,
        "row_count": len(records or []),
        "records": json_records,
        **overrides,
    }


def make_metadata_snapshot(
    snapshot_id: int, dataset: Dataset, statuses: dict | list, /, **overrides
) -> dict:
    """Build a period metadata snapshot from a key-to-status mapping or a list of records."""
    if isinstance(statuses, dict):
        statuses = [{"Key": key, "Status": status} for key, status in statuses.items()]
    return make_snapshot(
        snapshot_id,
        dataset,
        statuses,
        **{"market_id": None, "resource_name": "Periods", **overrides},
    )


def page(
    page_id: int, request_id: int, url: str, entries: list, link=None, **overrides
) -> dict:
    """Build an API response page. The URL "start" marks the first page of a request."""
    body = (
        {"value": entries}
        if link is None
        else {"value": entries, "@odata.nextLink": link}
    )
    return {
        "page_id": page_id,
        "request_id": request_id,
        "market_id": 1,
        "table_id": "86141ENG",
        "resource_name": "TypedDataSet",
        "url": url,
        "is_first": url == "start",
        "fetched_at": NOON,
        "body": json.dumps(body),
        **overrides,
    }


def make_csv_line(dataset: Dataset, row: dict) -> str:
    values = [
        row[name].isoformat() if isinstance(row[name], date) else row[name]
        for name in dataset.columns
    ]
    return ",".join("" if value is None else str(value) for value in values)


def make_csv_file(
    file_id: int, dataset: Dataset, lines: list, market=1, landed_at=NOON
) -> dict:
    """Build a staging file record from staging rows or preformatted CSV lines."""
    csv_lines = [
        ",".join(dataset.columns),
        *[
            make_csv_line(dataset, line) if isinstance(line, dict) else line
            for line in lines
        ],
    ]
    return {
        "file_id": file_id,
        "market_id": market,
        "dataset": dataset.name,
        "landed_at": landed_at,
        "csv_text": "".join(f"{line}\r\n" for line in csv_lines),
    }
