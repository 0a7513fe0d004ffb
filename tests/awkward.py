"""Generate small input tables made up mostly of edge cases. All data, including the corrupt records, is synthetic."""

import itertools
import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from tests.builders import (
    NOON,
    make_csv_file,
    make_csv_line,
    append_to_table,
    make_metadata_snapshot,
    month,
    page,
    period_key,
    quarter_end,
    record,
    make_snapshot,
    staged,
)
from workgauge.datasets import DATASETS, VACANCIES, Dataset

MARKET_IDS = range(1, 25)
ONE_MICROSECOND = timedelta(microseconds=1)

# Values covering rounding ties, range boundaries and out-of-range inputs.
SAMPLE_VALUES = [
    1.005,
    2.675,
    0.125,
    2.4,
    2.5,
    28.0,
    60.0,
    4.1,
    4.15,
    0.0005,
    3.2,
    8.0,
    16.0,
    99.95,
]
EDGE_CASE_VALUES = [None, 0.0, -0.0, -1.005, -99.9, -100.0, -120.0, 100.0, 100.1, 999.9]

# Retrieval timestamps at and around the jobs' split and lookback cutoffs.
TIMESTAMPS = [
    datetime(*day, tzinfo=UTC) + offset
    for day in [(2024, 12, 1), (2025, 2, 1), (2026, 4, 1), (2026, 9, 10), (2026, 10, 1)]
    for offset in (-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND)
]

INVALID_JSON_OBJECTS = [
    None,
    "null",
    "17",
    '"{}"',
    "[]",
    '[{"Periods":"2024MM01"}]',
    '{"Periods":',
    "",
    "{} x",
    "{}{}",
]
INVALID_PERIOD_KEYS = [
    "2024MM13",
    "0000MM01",
    "2024MM01\n",
    "２０24MM01",
    "2024mm01",
    "2024JJ00",
    "2024KW05",
    202401,
    None,
    "",
]
INVALID_CSV_FIELDS = [
    "",
    '""',
    "NaN",
    "inf",
    '"1,5"',
    " 1",
    "1e999",
    "2023-02-29",
    "maybe",
    "Final",
    "-100",
    'a"b',
    '"open',
    "1e1",
]


def write_tables(data_dir: Path, seed: int = 0) -> None:
    """Write all eleven input tables."""
    rng = random.Random(seed)
    for dataset in DATASETS:
        rows = _generate_staging_rows(rng, dataset)
        append_to_table(data_dir, dataset.table, rows[::2])
        append_to_table(data_dir, dataset.table, rows[1::2])
    jobs = [
        {**row, "filled_jobs_thousands": _random_value(rng)}
        for row in _generate_staging_rows(rng, VACANCIES, copies=False)
    ]
    append_to_table(data_dir, "filled_jobs_quarterly", jobs + jobs[::7])
    append_to_table(data_dir, "api_pages", _generate_pages(rng))
    append_to_table(data_dir, "raw_snapshots", _generate_snapshots(rng))
    append_to_table(data_dir, "staging_files", _generate_files(rng))

    sectors = ["S01   ", "S01   ", "S01", "SALL  ", "unknown", None]
    weights = [None, 0.0, -1.0, 0.25, 1.5, 1.5, 40.0]
    markets = [
        (
            market_id,
            rng.choice([None, 3, 3, 3, 4, 5, 6, 7, 99]),
            rng.choice(sectors),
            None,
            rng.choice(weights),
            rng.choice(
                [
                    None,
                    None,
                    market_id,
                    market_id + 1,
                    market_id + 1,
                    market_id - 2,
                    999,
                ]
            ),
        )
        for market_id in [*MARKET_IDS[2:], 30]
    ]
    append_to_table(data_dir, "markets", markets)
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 6, 7: 98}
    append_to_table(
        data_dir,
        "areas",
        [
            (area, parent, "town" if area % 2 else None, None, None)
            for area, parent in parents.items()
        ],
    )
    years = [None, [], [None], [2024], [2024, 2024, 2025], [2023, None], [1999]]
    filters = itertools.product(
        [*MARKET_IDS[::2], 999],
        years,
        [None, "Negative", "Non-negative", "negative", ""],
    )
    append_to_table(
        data_dir,
        "report_selections",
        [(i, *selection) for i, selection in enumerate(filters)],
    )


def _random_value(rng: random.Random) -> float | None:
    return rng.choice(EDGE_CASE_VALUES if rng.random() < 0.15 else SAMPLE_VALUES)


def _period_dates(dataset: Dataset, start_month: int, end_month: int) -> list:
    if dataset is VACANCIES:
        return [
            quarter_end(2023, number)
            for number in range(start_month // 3 + 1, end_month // 3 + 1)
        ]
    return [month(2023, number) for number in range(start_month + 1, end_month + 1)]


def _generate_staging_rows(
    rng: random.Random, dataset: Dataset, copies: bool = True
) -> list[dict]:
    rows = []
    for market_id in MARKET_IDS:
        values_by_date = {}
        for retrieved_at in rng.sample(
            TIMESTAMPS,
            len(TIMESTAMPS) if market_id == 1 else rng.choice([0, 1, 2, 3, 3, 5]),
        ):
            days = _period_dates(dataset, rng.randrange(8), rng.choice([9, 30, 36, 40]))
            shifted_days = [
                day - timedelta(days=rng.choice([1, 1, 15, 31]))
                for day in days
                if rng.random() < 0.1
            ]
            for day in sorted(
                {day for day in days if rng.random() < 0.92} | set(shifted_days)
            ):
                if day not in values_by_date or rng.random() < 0.3:
                    values_by_date[day] = [_random_value(rng) for _ in dataset.measures]
                status = rng.choice(
                    ["final"] * 12 + ["provisional"] * 5 + ["Final", "final ", ""]
                )
                overrides = rng.choice(
                    [{}] * 30 + [{"source_table_id": "X"}, {"is_provisional": True}]
                )
                row = staged(
                    dataset,
                    day,
                    *values_by_date[day],
                    market=market_id,
                    at=retrieved_at,
                    status=status,
                    **overrides,
                )
                rows += [row] * rng.choice([1] * 15 + [2, 3] * copies)
    rng.shuffle(rows)
    return rows


def _generate_records(rng: random.Random, dataset: Dataset) -> list[dict]:
    keys = [
        f"2009{dataset.grain.code}01",
        *[period_key(dataset, day) for day in _period_dates(dataset, 0, 12)],
    ]
    return [record(dataset, key, *rng.choices(SAMPLE_VALUES, k=2)) for key in keys]


def _corrupt_record(rng: random.Random, dataset: Dataset, valid_record: dict) -> dict:
    field = rng.choice(dataset.measures).field
    dimension = rng.choice([*dataset.dimensions, "Note"])
    return rng.choice(
        [
            {**valid_record, "Periods": rng.choice(INVALID_PERIOD_KEYS)},
            {**valid_record, "Periods": f"2023{dataset.grain.code}02"},
            {
                **valid_record,
                field: rng.choice(
                    [*EDGE_CASE_VALUES, "1.5", True, [1], {"value": 1}, 10**20]
                ),
            },
            {
                **valid_record,
                dimension: rng.choice(
                    [None, 7, valid_record.get(dimension, "").strip()]
                ),
            },
            {name: value for name, value in valid_record.items() if name != field},
            {**valid_record, "periods": "x", "naïve.name": {"Periods": []}},
        ]
    )


def _generate_snapshots(rng: random.Random) -> list[dict]:
    snapshots, ids = [], itertools.count(1)
    for dataset in DATASETS:
        periods = [
            {
                "Key": raw_record["Periods"],
                "Status": rng.choice(["Definitief", "Voorlopig"]),
            }
            for raw_record in _generate_records(rng, dataset)[1:]
        ]
        metadata_snapshots = [
            make_metadata_snapshot(next(ids), dataset, periods),
            make_metadata_snapshot(
                next(ids), dataset, periods, dataset="other", resource_name="Notes"
            ),
            make_metadata_snapshot(
                next(ids),
                dataset,
                [*periods, {"Key": "2023JJ00", "Status": "Geraamd"}],
                retrieved_at_utc=None,
            ),
            make_metadata_snapshot(next(ids), dataset, periods[1:], row_count=None),
            make_metadata_snapshot(
                next(ids), dataset, [{**periods[0], "Status": None}, *periods]
            ),
            make_metadata_snapshot(next(ids), dataset, [*periods, periods[0]]),
            make_metadata_snapshot(
                next(ids), dataset, [*periods, rng.choice(INVALID_JSON_OBJECTS)]
            ),
            make_metadata_snapshot(next(ids), dataset, periods, table_id=None),
            make_metadata_snapshot(next(ids), dataset, []),
        ]
        metadata_ids = [
            snapshot["snapshot_id"]
            for snapshot in metadata_snapshots[:3] * 8 + metadata_snapshots
        ] + [None, 99_999]
        snapshots += metadata_snapshots
        for _ in range(90):
            records = _generate_records(rng, dataset)
            for i in rng.sample(range(len(records)), rng.choice([0, 0, 0, 1, 1, 3])):
                corrupted = _corrupt_record(rng, dataset, records[i])
                records[i] = (
                    rng.choice(INVALID_JSON_OBJECTS)
                    if rng.random() < 0.2
                    else corrupted
                )
            overrides = {
                "market_id": rng.choice([None, *MARKET_IDS[:8]]),
                "periods_snapshot_id": rng.choice(metadata_ids),
                "retrieved_at_utc": rng.choice([None, *TIMESTAMPS[:3] * 6]),
                "table_id": rng.choice(
                    [dataset.table_id] * 20 + [None, "", 'X, "old"']
                ),
            }
            snapshot_records = rng.choice(
                [records] * 15
                + [records[::-1], records[:2] + records[3:], records[:1], [], None]
            )
            snapshots.append(
                make_snapshot(next(ids), dataset, snapshot_records, **overrides)
            )
    return snapshots


def _generate_pages(rng: random.Random) -> list[dict]:
    pages, ids = [], itertools.count(1)
    for request_id in range(120):
        dataset, num_pages = rng.choice(DATASETS), rng.choice([1, 1, 2, 3, 7])
        urls = ["start", *[f"page {number}" for number in range(1, num_pages)]]
        for url, next_link in zip(urls, [*urls[1:], None]):
            for _ in range(rng.choice([1] * 12 + [0, 2, 2, 3])):
                entries = rng.choices(
                    _generate_records(rng, dataset), k=rng.randrange(4)
                )
                entries = [
                    rng.choice([entry, _corrupt_record(rng, dataset, entry)])
                    for entry in entries
                ]
                edge_case_bodies = [
                    {
                        "value": entries,
                        "@odata.nextLink": "",
                        "odata.nextLink": next_link,
                    },
                    {
                        "value": entries,
                        "odata.nextLink": rng.choice([*urls, "lost", 3, False]),
                    },
                    {
                        "value": entries,
                        "@odata.nextLink": next_link,
                        "odata.nextLink": [],
                    },
                    {"value": [*entries, rng.choice([None, 1, "{}", []])]},
                    {"value": rng.choice([None, {}, "[]"])},
                    {"Value": entries},
                ]
                body = rng.choice(
                    [
                        *map(json.dumps, edge_case_bodies),
                        rng.choice(INVALID_JSON_OBJECTS),
                        "<p>café</p>",
                    ]
                )
                overrides = {
                    "table_id": rng.choice([dataset.table_id] * 9 + ["X"]),
                    "fetched_at": NOON - ONE_MICROSECOND * rng.randrange(2),
                    **rng.choice(
                        [{}] * 16
                        + [{"body": body}] * 3
                        + [{"is_first": url != "start"}]
                    ),
                }
                pages.append(
                    page(next(ids), request_id, url, entries, next_link, **overrides)
                )
    return pages


def _generate_files(rng: random.Random) -> list[dict]:
    files = []
    for file_id in range(400):
        dataset = rng.choice(DATASETS)
        rows = [
            staged(dataset, day, *rng.choices(SAMPLE_VALUES, k=len(dataset.measures)))
            for day in _period_dates(dataset, 0, 6)
        ]
        lines = [make_csv_line(dataset, row) for row in rows]
        fields = lines[0].split(",")
        fields[rng.randrange(len(fields))] = rng.choice(INVALID_CSV_FIELDS)
        quoted_line = ",".join(f'"{field}"' for field in lines[0].split(","))
        lines[0] = rng.choice(
            [
                lines[0],
                quoted_line,
                lines[1],
                "",
                " ",
                f"{lines[0]},",
                *[",".join(fields)] * 6,
            ]
        )
        file = make_csv_file(
            file_id,
            dataset,
            lines,
            rng.choice([*MARKET_IDS[::2], 40]),
            rng.choice(TIMESTAMPS[:2]),
        )
        text = file["csv_text"]
        text_variants = [text] * 8 + [
            text.replace("\r", ""),
            text.rstrip(),
            f"\n{text}",
            text.splitlines()[0],
            "",
            None,
        ]
        files.append(
            {
                **file,
                "csv_text": rng.choice(text_variants),
                "dataset": rng.choice([dataset.name] * 20 + ["jobs"]),
            }
        )
    return files
