"""Run the jobs from a shell or a scheduler.

Each command reads from the location given in its options, or falls back to the upstream step's output
in the warehouse. The exit status is 0 on success, 1 if checks failed and 2 if the input was rejected.
"""

import argparse
import sys
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import (
    CPI,
    DATASETS,
    MARKET_ID,
    UNEMPLOYMENT,
    VACANCIES,
    WAGES,
    Dataset,
)
from workgauge.errors import ChecksFailed, InvalidInput, WorkgaugeError
from workgauge.operators import data_tests, inventory, loading, marts, summaries
from workgauge.operators.pages import TOTALS, SeriesSlice
from workgauge.plans import (
    build,
    export,
    fetch,
    forecast,
    gate,
    incremental,
    load,
    rebuild,
    sql_report,
    transform,
)
from workgauge.plans.catalog import MODELS, STAGING, Catalog
from workgauge.plans.release import refresh_from_downloads
from workgauge.session import build_session, get_running_session
from workgauge.sources import files
from workgauge.sources.pages import read_page_folder
from workgauge.sources.report_folder import ReportFolder
from workgauge.sources.scratch import materialize, removing_own_results
from workgauge.sources.snapshots import read_snapshot_files
from workgauge.sources.staging_csv import read_landed_lines, read_transformed_lines
from workgauge.sources.tables import read_table, stream_table
from workgauge.sources.warehouse import Warehouse
from workgauge.streaming import deliveries as delivery_streams
from workgauge.streaming import pages as page_streams

Options = argparse.Namespace

_DATASETS = {dataset.name: dataset for dataset in DATASETS}

# Stream name -> (job, input tables).
_STREAMS = {
    "ingest-pages": (page_streams.ingest_pages, ["api_pages"]),
    "fetch-monitor": (page_streams.monitor_fetches, ["api_pages"]),
    "real-wages": (delivery_streams.track_real_wages, [WAGES.table, CPI.table]),
    "revision-alerts": (delivery_streams.alert_on_revised_finals, [VACANCIES.table]),
}

# Annual summary name -> (aggregation function, input table).
_SUMMARIES = {
    "unemployment": (summaries.unemployment_by_year, UNEMPLOYMENT.table),
    "vacancies": (summaries.vacancies_by_year, VACANCIES.table),
    "wages": (summaries.wages_by_year, WAGES.table),
    "cpi": (summaries.prices_by_year, CPI.table),
    "real-wages": (marts.agg_wages_prices_annual, "fct_wages_prices"),
    "labour-market": (summaries.labour_market_by_year, "fct_labour_market_periodic"),
    "tightness": (summaries.tightness_by_year, "fct_vacancies"),
}

_OPTIONS = {
    "dataset": {"choices": _DATASETS},
    "summary": {"choices": _SUMMARIES},
    "query": {"metavar": "FILE", "help": "a read-only query"},
    "stream": {
        "choices": [*_STREAMS, *_DATASETS],
        "help": "a job, or a dataset whose staging table to keep current",
    },
    "--tables": {"metavar": "DIR", "help": "folder of input tables"},
    "--pages": {"metavar": "DIR", "help": "folder of landed JSON pages"},
    "--snapshots": {
        "metavar": "PATH",
        "nargs": "+",
        "help": "JSON snapshots of figures and metadata, or folders",
    },
    "--files": {"metavar": "PATH", "help": "a staging CSV file, or a folder of them"},
    "--market-id": {"type": int, "help": "the market of files that do not name one"},
    "--totals-only": {
        "action": "store_true",
        "help": "keep only the total series of unfiltered tables",
    },
    "--series": {
        "choices": _DATASETS,
        "help": "the dataset that --code and --field are for; others keep their total",
    },
    "--code": {
        "metavar": "DIMENSION=CODE",
        "action": "append",
        "help": "keep this code instead of the total's",
    },
    "--field": {
        "action": "append",
        "help": "keep only these fields besides period and codes; may be repeated",
    },
    "--period-metadata": {
        "metavar": "FILE",
        "help": "the metadata snapshot that goes with --snapshots",
    },
    "--output": {
        "metavar": "DIR",
        "help": "keep each extract at the fixed path DIR/<name>",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "also archive downloads without rows",
    },
    "--start-period": {"help": "first period to keep, like 2020MM01 or 2015KW01"},
    "--strict": {"action": "store_true", "help": "fail on the earliest bad record"},
    "--only": {
        "choices": _DATASETS,
        "action": "append",
        "help": "check only this dataset; may be repeated",
    },
    "--test": {"action": "store_true", "help": "publish only if all data tests pass"},
    "--sql": {"metavar": "FILE", "help": "a read-only query"},
    "--name": {"default": "report", "help": "name of the extract made from --sql"},
    "--run-id": {"help": "give a stopped run's id to resume it"},
    "--every": {"help": 'keep running at this interval, like "1 minute"'},
    "--first": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of the first month to forecast",
    },
}


def fetch_command(options: Options, warehouse: Warehouse) -> None:
    """Archive complete downloads as raw snapshots."""
    slices = _slices(options) or (TOTALS if options.totals_only else ())
    outcomes_df = fetch.fetch_snapshots(
        _read_pages(options, warehouse), warehouse, options.allow_empty, slices
    )
    _print_rows(
        outcomes_df.groupBy("outcome")
        .agg(F.count("*").alias("requests"))
        .orderBy("outcome")
    )
    if fetch.filter_archivable_requests(outcomes_df, options.allow_empty).isEmpty():
        raise InvalidInput(
            "no download was complete and had rows, so no snapshot was written"
        )


def inventory_command(options: Options, warehouse: Warehouse) -> None:
    """Publish an inventory of the downloaded series with their codes, period ranges and gaps."""
    draft = warehouse.draft()
    series_df = draft.write(
        "source_series",
        inventory.build_series_inventory(_read_pages(options, warehouse)),
    )
    draft.publish()
    _print_rows(
        series_df.groupBy("table_id", "series_kind")
        .count()
        .orderBy("table_id", "series_kind")
    )


def update_command(options: Options, warehouse: Warehouse) -> None:
    """Load landed pages into the four staging tables, keeping existing rows where a download fails."""
    has_links = options.tables and files.exists(
        warehouse.spark, f"{options.tables}/request_links.parquet"
    )
    links_df = _table(options, warehouse, "request_links") if has_links else None
    initial_tables = _load_catalog(options, warehouse) if options.tables else None
    result = refresh_from_downloads(
        _read_pages(options, warehouse),
        warehouse,
        links_df,
        initial_tables,
        _slices(options) or TOTALS,
    )
    _print_rows(
        result.refused.groupBy("reason")
        .agg(F.count("*").alias("downloads"))
        .orderBy("reason")
    )
    counts_df = result.loaded.groupBy("dataset").agg(
        F.count("*").alias("markets"), F.sum("row_count").alias("rows")
    )
    _print_rows(counts_df.orderBy("dataset"))


def transform_command(options: Options, warehouse: Warehouse) -> None:
    """Validate a dataset's raw snapshots and publish staging CSV."""
    dataset = _DATASETS[options.dataset]
    snapshots_df = _read_snapshots(options, warehouse, dataset, options.period_metadata)
    result = transform.transform_snapshots(
        snapshots_df, dataset, warehouse, options.start_period
    )
    _print_rows(
        result.rejected.groupBy("rule")
        .agg(F.count("*").alias("rejected_snapshots"))
        .orderBy("rule")
    )
    if not result.row_count:
        raise InvalidInput("no snapshot was accepted, so no CSV was published")
    print(f"staged {result.row_count} rows")


def quarantine_command(options: Options, warehouse: Warehouse) -> None:
    """Quarantine invalid raw records with their rejection reasons."""
    violations_df = transform.quarantine_records(
        _read_snapshots(options, warehouse), warehouse, options.strict
    )
    _print_rows(
        violations_df.groupBy("dataset", "violation")
        .count()
        .orderBy("dataset", "violation")
    )


def load_command(options: Options, warehouse: Warehouse) -> None:
    """Refresh a staging table from each market's latest valid CSV file."""
    spark = warehouse.spark
    dataset = _DATASETS[options.dataset]
    if options.files:
        lines_df = read_landed_lines(spark, options.files, dataset, options.market_id)
    elif options.tables:
        lines_df = loading.data_lines(_table(options, warehouse, "staging_files"))
    else:
        lines_df = read_transformed_lines(
            spark,
            warehouse.current().folders(transform.get_csv_table_name(dataset)),
            dataset,
        )
    initial_df = (
        _load_catalog(options, warehouse)[dataset.table] if options.tables else None
    )
    result = load.load_lines(lines_df, dataset, warehouse, initial_df)
    _print_rows(
        result.rejected.groupBy("reason")
        .agg(F.count("*").alias("rejected_files"))
        .orderBy("reason")
    )
    market_count, row_count, first_period, last_period = result.markets.agg(
        F.count("*"), F.sum("row_count"), F.min("first_period"), F.max("last_period")
    ).first()
    if not market_count:
        raise InvalidInput("no file could be loaded, so the table keeps its rows")
    print(
        f"loaded {row_count} rows of {market_count} markets, {first_period} to {last_period}"
    )


def check_quality_command(options: Options, warehouse: Warehouse) -> None:
    """Run the data quality suites, or the checks in a SQL file, and fail if any check fails."""
    tables = _load_catalog(options, warehouse)
    if options.sql:
        totals_df = gate.check_custom_report(
            sql_report.run_sql_file(warehouse.spark, options.sql, tables), warehouse
        )
    else:
        datasets = [_DATASETS[name] for name in options.only or _DATASETS]
        totals_df = gate.check_quality(
            {dataset: tables.as_delivered(dataset.table) for dataset in datasets},
            warehouse,
        )
    _print_rows(totals_df.orderBy("check_name"))
    gate.require_passed(totals_df)


def build_marts_command(options: Options, warehouse: Warehouse) -> None:
    """Build and publish the eight models."""
    summary_df = build.build_marts(
        _load_catalog(options, warehouse).pinned(), warehouse, options.test
    )
    counts_df = summary_df.groupBy("model").agg(
        F.count("*").alias("markets"), F.sum("row_count").alias("rows")
    )
    _print_rows(counts_df.orderBy("model"))


def test_marts_command(options: Options, warehouse: Warehouse) -> None:
    """Run the declared data tests on the published models, and fail if any test fails."""
    staging = _load_catalog(options, warehouse)
    release = warehouse.current()
    tables = {name: staging.as_delivered(name) for name in STAGING} | {
        name: release[name] for name in MODELS
    }
    report_df = materialize(
        data_tests.report(tables, staging.partitions_as_delivered())
    )
    _print_rows(report_df.orderBy("table_name", "test_name"))
    build.require_tests_passed(report_df)


def sql_command(options: Options, warehouse: Warehouse) -> None:
    """Print the result of a read-only SQL file."""
    _print_rows(
        sql_report.run_sql_file(
            warehouse.spark, options.query, _load_catalog(options, warehouse)
        )
    )


def summary_command(options: Options, warehouse: Warehouse) -> None:
    """Print an annual summary per market."""
    summarise, table_name = _SUMMARIES[options.summary]
    _print_rows(
        summarise(_load_catalog(options, warehouse)[table_name]).orderBy(
            MARKET_ID, "calendar_year"
        )
    )


def export_command(options: Options, warehouse: Warehouse) -> None:
    """Export the four report datasets, or the result of a SQL file, as CSV."""
    tables = _load_catalog(options, warehouse)
    target = (
        ReportFolder(warehouse.spark, options.output) if options.output else warehouse
    )
    if options.sql:
        report_df = sql_report.run_sql_file(warehouse.spark, options.sql, tables)
        result = export.export_result(report_df, options.name, target)
        print(
            f"exported {result.row_count} rows of {result.column_count} columns: {result.folder}"
        )
        return
    _print_rows(
        export.export_extracts(tables.materialize(export.EXTRACTS.values()), target)
    )
    for name in export.EXTRACTS:
        print(f"{name}:", export.get_extract_folder(name, target))


def rebuild_command(options: Options, warehouse: Warehouse) -> None:
    """Rebuild the staging tables, quality report, models and extracts from raw snapshots."""
    headlines_df = rebuild.rebuild_warehouse(
        _read_snapshots(options, warehouse), warehouse, options.run_id
    )
    _print_rows(
        headlines_df.agg(
            F.count("*").alias("markets"),
            F.count_if(F.col("checks_failed") > 0).alias("held_back"),
        )
    )


def refresh_command(options: Options, warehouse: Warehouse) -> None:
    """Incrementally refresh the wage and price mart for markets with new deliveries."""
    wages_df, cpi_df = (
        _table(options, warehouse, dataset.table) for dataset in (WAGES, CPI)
    )
    incremental.refresh_wage_price_mart(wages_df, cpi_df, warehouse, track_files=True)


def merge_command(options: Options, warehouse: Warehouse) -> None:
    """Upsert a dataset's deliveries into its table of current values."""
    dataset = _DATASETS[options.dataset]
    incremental.merge_revisions(
        _table(options, warehouse, dataset.table), dataset, warehouse
    )


def forecast_command(options: Options, warehouse: Warehouse) -> None:
    """Forecast unemployment and tightening, and print evaluation metrics against published actuals."""
    tables = _load_catalog(options, warehouse)
    _print_rows(
        forecast.forecast_unemployment(
            tables[UNEMPLOYMENT.table], options.first, warehouse
        )[1].orderBy("period")
    )
    _print_rows(
        forecast.predict_tightening(tables["fct_vacancies"], options.first, warehouse)[
            1
        ]
    )


def stream_command(options: Options, warehouse: Warehouse) -> None:
    """Start or resume a streaming job."""
    spark = warehouse.spark
    folder = _tables_folder(options)
    if dataset := _DATASETS.get(options.stream):
        stream_df = stream_table(spark, folder, dataset.table)
        query = delivery_streams.refresh_staging(
            stream_df, dataset, warehouse, options.every
        )
    else:
        job, input_tables = _STREAMS[options.stream]
        query = job(
            *[stream_table(spark, folder, name) for name in input_tables],
            warehouse,
            options.every,
        )
    query.awaitTermination()


# Command name -> (handler, options in addition to --warehouse and --tables).
_COMMANDS: Mapping[str, tuple[Callable[[Options, Warehouse], None], list[str]]] = {
    "fetch": (
        fetch_command,
        ["--pages", "--totals-only", "--series", "--code", "--field", "--allow-empty"],
    ),
    "inventory": (inventory_command, ["--pages"]),
    "update": (update_command, ["--pages", "--series", "--code", "--field"]),
    "transform": (
        transform_command,
        [
            "dataset",
            "--snapshots",
            "--period-metadata",
            "--market-id",
            "--start-period",
        ],
    ),
    "quarantine": (quarantine_command, ["--snapshots", "--market-id", "--strict"]),
    "load": (load_command, ["dataset", "--files", "--market-id"]),
    "check-quality": (check_quality_command, ["--only", "--sql"]),
    "build-marts": (build_marts_command, ["--test"]),
    "test-marts": (test_marts_command, []),
    "sql": (sql_command, ["query"]),
    "summary": (summary_command, ["summary"]),
    "export": (export_command, ["--sql", "--name", "--output"]),
    "rebuild": (rebuild_command, ["--snapshots", "--market-id", "--run-id"]),
    "refresh": (refresh_command, []),
    "merge": (merge_command, ["dataset"]),
    "forecast": (forecast_command, ["--first"]),
    "stream": (stream_command, ["stream", "--every"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. Clean up scratch data if this call started the session."""
    parser = argparse.ArgumentParser(prog="workgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--warehouse",
            required=True,
            metavar="DIR",
            help="where tables are published",
        )
        for option in [*options, "--tables"]:
            subparser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    has_existing_session = get_running_session() is not None
    spark = build_session()
    try:
        with nullcontext() if has_existing_session else removing_own_results(spark):
            options.run(options, Warehouse(spark, options.warehouse))
    except WorkgaugeError as error:
        print(error, file=sys.stderr)
        return 1 if isinstance(error, ChecksFailed) else 2
    return 0


def _tables_folder(options: Options) -> str:
    if not options.tables:
        raise InvalidInput("this command has no input; name a folder with --tables")
    return options.tables


def _table(options: Options, warehouse: Warehouse, name: str) -> DataFrame:
    return read_table(warehouse.spark, _tables_folder(options), name)


def _load_catalog(options: Options, warehouse: Warehouse) -> Catalog:
    if options.tables:
        return Catalog.of_deliveries(warehouse.spark, options.tables)
    return Catalog(warehouse.current())


def _read_pages(options: Options, warehouse: Warehouse) -> DataFrame:
    if options.pages:
        return read_page_folder(warehouse.spark, options.pages)
    return _table(options, warehouse, "api_pages")


def _slices(options: Options) -> list[SeriesSlice]:
    """Return `TOTALS` with --code and --field applied to the --series dataset, or an empty list without --series."""
    code_pairs = [code.split("=", 1) for code in options.code or ()]
    if any(len(pair) != 2 for pair in code_pairs) or (
        (code_pairs or options.field) and not options.series
    ):
        raise InvalidInput(
            "--code takes DIMENSION=CODE, and both it and --field need --series"
        )
    if not options.series:
        return []
    total_slice = SeriesSlice.total_of(_DATASETS[options.series])
    custom_slice = replace(
        total_slice,
        codes={**total_slice.codes, **dict(code_pairs)},
        kept_fields=options.field,
    )
    return [custom_slice if series == total_slice else series for series in TOTALS]


def _read_snapshots(
    options: Options,
    warehouse: Warehouse,
    dataset: Dataset | None = None,
    period_metadata: str | None = None,
) -> DataFrame:
    if options.snapshots:
        return read_snapshot_files(
            warehouse.spark,
            options.snapshots,
            dataset,
            options.market_id,
            period_metadata,
        )
    if period_metadata:
        raise InvalidInput("--period-metadata needs --snapshots")
    return (
        _table(options, warehouse, "raw_snapshots")
        if options.tables
        else fetch.read_archived_snapshots(warehouse)
    )


def _print_rows(df: DataFrame) -> None:
    """Print tab-separated rows, holding one partition in driver memory at a time."""
    print(*df.columns, sep="\t")
    for row in df.toLocalIterator():
        print(*["" if value is None else value for value in row], sep="\t")
