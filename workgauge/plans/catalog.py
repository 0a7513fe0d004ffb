"""Catalog of the staging tables, the eight models and their dependencies."""

from collections import ChainMap
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from workgauge.datasets import CPI, DATASETS, MARKET_ID, UNEMPLOYMENT, VACANCIES, WAGES
from workgauge.errors import NotFound
from workgauge.operators import marts
from workgauge.operators.deliveries import (
    SelectedDeliveries,
    select_latest_deliveries,
    retrieved_before,
)
from workgauge.session import run_concurrently
from workgauge.sources import sizes
from workgauge.sources.scratch import materialize, materialize_all
from workgauge.sources.tables import read_table

STAGING = {dataset.table: dataset for dataset in DATASETS}


@dataclass(frozen=True)
class Model:
    """A derived table, defined by its operator, its input tables and a SQL expression for each row's date.

    If `shuffles` is set, the operator shuffles all its input rows and is also passed a partition count.
    """

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    date: str
    shuffles: bool = False


# Models that depend only on staging tables.
BASE_MODELS = {
    "dim_month": Model(marts.dim_month, tuple(STAGING), "month_start"),
    "fct_wages_prices": Model(
        marts.fct_wages_prices, (WAGES.table, CPI.table), "period", shuffles=True
    ),
    "fct_vacancies": Model(
        marts.fct_vacancies,
        (VACANCIES.table, UNEMPLOYMENT.table),
        "quarter_end",
        shuffles=True,
    ),
    "fct_labour_market_periodic": Model(
        marts.fct_labour_market_periodic,
        (UNEMPLOYMENT.table, WAGES.table, CPI.table),
        "period",
        shuffles=True,
    ),
    "dashboard_monthly_trends": Model(
        marts.dashboard_monthly_trends, tuple(STAGING), "period", shuffles=True
    ),
}

# Models that also depend on base models.
DEPENDENT_MODELS = {
    "agg_wages_prices_annual": Model(
        marts.agg_wages_prices_annual,
        ("fct_wages_prices",),
        "make_date(calendar_year, 1, 1)",
    ),
    "dashboard_quarterly_tightness": Model(
        marts.dashboard_quarterly_tightness, ("fct_vacancies",), "quarter_end"
    ),
    "dashboard_kpis": Model(
        marts.dashboard_kpis,
        (UNEMPLOYMENT.table, "fct_vacancies", "fct_wages_prices"),
        "unemployment_period",
    ),
}

MODELS = {**BASE_MODELS, **DEPENDENT_MODELS}


class Catalog(Mapping[str, DataFrame]):
    """Mapping of staging table and model names to DataFrames. Tables that are not stored are derived on first access."""

    def __init__(
        self,
        stored: Mapping[str, DataFrame],
        load_deliveries: Callable[[str], SelectedDeliveries] | None = None,
        num_buckets: int | None = None,
    ):
        self._stored = ChainMap({}, stored)
        self._delivered = load_deliveries and cache(load_deliveries)
        self._buckets = num_buckets
        self._derived: dict[str, DataFrame] = {}
        self._counted: dict[str, int] = {}

    @classmethod
    def of_deliveries(
        cls, spark: SparkSession, folder: str, cutoff: datetime | None = None
    ) -> "Catalog":
        """Create a catalog from each market's latest delivery in `folder`, optionally the latest before `cutoff`."""

        def load_deliveries(name: str) -> SelectedDeliveries:
            deliveries = read_table(spark, folder, name)
            return select_latest_deliveries(
                retrieved_before(deliveries, cutoff) if cutoff else deliveries
            )

        return cls({}, load_deliveries)

    def as_delivered(self, name: str) -> DataFrame:
        """Return a staging table before deduplication, as the data quality checks require."""
        return self._delivered(name).rows if self._delivered else self[name]

    def materialize(self, names: Iterable[str]) -> "Catalog":
        """Materialize the named tables so that later lookups reuse them, and return this catalog."""
        missing = {name: self[name] for name in names if name not in self._stored}
        self._stored.update(materialize_all(missing, self._buckets))
        return self

    def with_stored(self, tables: Mapping[str, DataFrame]) -> "Catalog":
        """Return a catalog that reads the given tables instead of deriving them."""
        return Catalog(ChainMap(dict(tables), self._stored), self._delivered)

    def pinned(self) -> "Catalog":
        """Return a catalog with the latest deliveries materialized, for jobs that read them several times.

        This needs no shuffle. Deduplication happens later, in the shuffle each model already needs for its joins.
        """
        if not self._delivered:
            return self

        def materialize_deliveries(name: str) -> SelectedDeliveries:
            return replace(
                self._delivered(name), rows=materialize(self.as_delivered(name))
            )

        return Catalog(
            {},
            run_concurrently(
                SparkSession.active(),
                {name: partial(materialize_deliveries, name) for name in STAGING},
            ).get,
        )

    def bucketed(self) -> "Catalog":
        """Return a catalog that co-partitions all tables by market and buckets the ones it materializes.

        Staging tables are then shuffled once, for deduplication, and downstream models need no further shuffle.
        """
        spark = SparkSession.active()
        row_counts = run_concurrently(
            spark, {name: partial(self._row_count, name) for name in STAGING}
        )
        num_buckets = (
            sizes.estimate_partitions(sum(row_counts.values()))
            or spark.sparkContext.defaultParallelism
        )
        return Catalog(self._stored, self._delivered, num_buckets)

    def derive(self, name: str) -> DataFrame:
        """Build a table from its inputs, even if it is already stored."""
        if name in STAGING and self._delivered:
            return self._delivered(name).without_copies(
                STAGING[name].date, self._buckets
            )
        if name not in MODELS:
            raise NotFound(f"table {name} has not been published")
        model = MODELS[name]
        if self._delivered:
            # Finding a table's latest deliveries triggers a Spark job, so resolve all upstream tables concurrently.
            run_concurrently(
                SparkSession.active(),
                {
                    table: partial(self._delivered, table)
                    for table in _get_upstream_staging_tables(name)
                },
            )
        if name == "dashboard_kpis" and "fct_vacancies" not in self._stored:
            unemployment = self.thinned(UNEMPLOYMENT.table)
            if "dashboard_quarterly_tightness" in self._stored:
                # This table has every quarterly value the KPIs need, so reuse it instead of recomputing tightness.
                latest_tightness = marts.get_last_two_quarters(
                    self._by_market("dashboard_quarterly_tightness")
                )
            else:
                latest_vacancies = marts.get_last_two_quarters(
                    self._by_market(VACANCIES.table)
                )
                latest_tightness = marts.fct_vacancies(
                    latest_vacancies, unemployment, self.partitions(UNEMPLOYMENT.table)
                )
            return model.build(unemployment, latest_tightness, self["fct_wages_prices"])
        if name == "dashboard_kpis":
            return model.build(
                self.thinned(UNEMPLOYMENT.table),
                *map(self._by_market, model.inputs[1:]),
            )
        if model.shuffles:
            return model.build(
                *map(self.thinned, model.inputs),
                partitions=self.partitions(*model.inputs),
            )
        return model.build(*map(self.thinned, model.inputs))

    def partitions(self, *names: str, other_rows: int = 0) -> int | None:
        """Return the partition count for shuffling these tables together. A model may be sized by its sources' rows."""
        return self._buckets or sizes.estimate_partitions(
            sum(map(self._row_count, names)) + other_rows
        )

    def partitions_as_delivered(self) -> dict[str, int | None]:
        """Return the partition count of each table that is safe to shuffle by market before deduplication."""
        oversized_tables = [
            name
            for name in STAGING
            if self._delivered and self._delivered(name).swollen
        ]
        return {
            name: self.partitions(name) for name in self if name not in oversized_tables
        }

    def thinned(self, name: str) -> DataFrame:
        """Return a table for use as a model input. Models deduplicate in their own shuffle, which saves one in staging."""
        if self._delivered and name in STAGING and name not in self._stored:
            return self._delivered(name).thinned(STAGING[name].date)
        return self[name]

    def _by_market(self, name: str) -> DataFrame:
        """Repartition a large table by market, for steps that would otherwise buffer a task's entire decompressed input."""
        return sizes.repartition_if_large(
            self.thinned(name), self.partitions(name), MARKET_ID
        )

    def _row_count(self, name: str) -> int:
        if self._delivered:
            return sum(
                self._delivered(table).row_count
                for table in _get_upstream_staging_tables(name)
            )
        if name in MODELS and name not in self._stored:
            return sum(map(self._row_count, MODELS[name].inputs))
        if name not in self._counted:
            self._counted[name] = self[name].count()
        return self._counted[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._stored:
            return self._stored[name]
        if name not in self._derived:
            self._derived[name] = self.derive(name)
        return self._derived[name]

    def __contains__(self, name: object) -> bool:
        return name in STAGING or name in MODELS

    def __iter__(self) -> Iterator[str]:
        return iter([*STAGING, *MODELS])

    def __len__(self) -> int:
        return len(STAGING) + len(MODELS)


def _get_upstream_staging_tables(name: str) -> set[str]:
    """Return the staging tables that a table depends on, directly or transitively."""
    return (
        {name}
        if name in STAGING
        else set().union(*map(_get_upstream_staging_tables, MODELS[name].inputs))
    )
