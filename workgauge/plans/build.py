"""Build, test and publish the eight models."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workgauge.datasets import MARKET_ID
from workgauge.operators import data_tests
from workgauge.operators.frames import union_with_label
from workgauge.plans.catalog import (
    BASE_MODELS,
    DEPENDENT_MODELS,
    MODELS,
    STAGING,
    Catalog,
)
from workgauge.plans.gate import require_passed
from workgauge.sources.warehouse import Draft, Warehouse


def write_models(
    draft: Draft, staging: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write all models to a draft and return them with the staging tables. Dependent models read the base models' files."""
    tables = {name: staging[name] for name in STAGING}
    catalog = staging if isinstance(staging, Catalog) else Catalog(tables)
    base_models = draft.write_all({name: catalog.derive(name) for name in BASE_MODELS})
    updated_catalog = catalog.with_stored(base_models)
    return (
        tables
        | base_models
        | draft.write_all(
            {name: updated_catalog.derive(name) for name in DEPENDENT_MODELS}
        )
    )


def build_marts(
    staging: Mapping[str, DataFrame], warehouse: Warehouse, test: bool = False
) -> DataFrame:
    """Publish all models together, and return each model's row count and date range per market.

    Each staging table is resolved from `staging` once, so all models read the same files. With `test`,
    any failing data test aborts the build before anything is published.
    """
    draft = warehouse.draft()
    tables = write_models(draft, staging)
    if test:
        require_tests_passed(
            data_tests.report(tables, Catalog(tables).partitions_as_delivered())
        )
    return summarise_models(draft.publish())


def require_tests_passed(report: DataFrame) -> None:
    """Raise `ChecksFailed` if any test in a `data_tests.report` failed."""
    require_passed(report, F.concat_ws(".", "table_name", "test_name"))


def summarise_models(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and the first and last date per model and market."""
    dates_by_model = {
        name: tables[name].select(MARKET_ID, F.expr(model.date).alias("date"))
        for name, model in MODELS.items()
    }
    return (
        union_with_label(dates_by_model, "model")
        .groupBy("model", MARKET_ID)
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
