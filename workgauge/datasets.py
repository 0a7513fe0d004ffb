"""Definitions of the four statistical datasets that drive every job."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from workgauge.functions.periods import MONTH, QUARTER, Grain

MARKET_ID = "market_id"
RETRIEVED_AT = "retrieved_at_utc"

# Source API names for the two resources and for the period field of a data record.
DATA_RESOURCE = "TypedDataSet"
METADATA_RESOURCE = "Periods"
PERIOD_FIELD = "Periods"

# Publication statuses and the mapping from source status labels.
FINAL, PROVISIONAL = "final", "provisional"
STATUSES = {"Definitief": FINAL, "Voorlopig": PROVISIONAL}

# The sector code for the whole economy. Codes are fixed-width, so trailing spaces are significant.
ALL_SECTORS_CODE = "SALL  "

# Measure column names.
UNEMPLOYED = "unemployed_thousands"
UNEMPLOYMENT_RATE = "unemployment_rate_pct"
OPEN_VACANCIES = "unfilled_vacancies_thousands"
WAGE_INDEX = "hourly_cao_wage_index_2020"
WAGE_GROWTH = "hourly_cao_wage_yoy_pct"
PRICE_INDEX = "cpi_index_2025"
INFLATION = "cpi_inflation_yoy_pct"
FILLED_JOBS = "filled_jobs_thousands"
REAL_WAGE_GROWTH = "real_wage_growth_pct"
TIGHTNESS = "vacancies_per_100_unemployed"


@dataclass(frozen=True)
class ValueRange:
    """The range of valid finite values for a measure. A finite `high` is always inclusive."""

    low: float
    high: float = math.inf
    includes_low: bool = True

    def holds(self, column: str) -> Column:
        """Return whether the column's value is in range, or null for a null value."""
        value = F.col(column)
        meets_lower_bound = value >= self.low if self.includes_low else value > self.low
        return meets_lower_bound & (
            value <= self.high if math.isfinite(self.high) else value < self.high
        )


COUNT_RANGE = ValueRange(0)
PERCENT_RANGE = ValueRange(0, 100)
INDEX_RANGE = ValueRange(0, includes_low=False)
GROWTH_RANGE = ValueRange(-100, 100, includes_low=False)


@dataclass(frozen=True)
class Measure:
    """A numeric column with its source field and valid range."""

    column: str
    field: str
    range: ValueRange
    required: bool = True


@dataclass(frozen=True, eq=False)
class Dataset:
    """A source table, the total series selected from it and the target staging table."""

    name: str
    table: str
    table_id: str
    grain: Grain
    start_period: str
    dimensions: Mapping[str, str]
    measures: tuple[Measure, ...]
    has_status: bool = True
    snapshots_keep_dimensions: bool = True

    @property
    def date(self) -> str:
        """The name of the date column."""
        return self.grain.date_column

    @property
    def columns(self) -> dict[str, str]:
        """The staging schema for a single market, as an ordered mapping of column names to SQL types."""
        status_columns = {
            "status": "string",
            "source_status": "string",
            "is_provisional": "boolean",
        }
        return {
            self.date: "date",
            "source_period": "string",
            **{measure.column: "double" for measure in self.measures},
            **(status_columns if self.has_status else {}),
            "source_table_id": "string",
            RETRIEVED_AT: "timestamp",
        }


# Table IDs, dimension codes for the totals and field names match those published by the source.
UNEMPLOYMENT = Dataset(
    name="unemployment",
    table="unemployment_monthly",
    table_id="80590ENG",
    grain=MONTH,
    start_period="2015MM01",
    dimensions={"Sex": "T001038", "Age": "52052   "},
    measures=(
        Measure(UNEMPLOYED, "SeasonallyAdjusted_6", COUNT_RANGE),
        Measure(UNEMPLOYMENT_RATE, "SeasonallyAdjusted_8", PERCENT_RANGE),
    ),
    has_status=False,
    snapshots_keep_dimensions=False,
)
VACANCIES = Dataset(
    name="vacancies",
    table="vacancies_quarterly",
    table_id="84545ENG",
    grain=QUARTER,
    start_period="2015KW01",
    dimensions={},
    measures=(
        Measure(OPEN_VACANCIES, "VacanciesSeasonallyAdjustedUnfilled_1", COUNT_RANGE),
    ),
)
WAGES = Dataset(
    name="wages",
    table="wages_monthly",
    table_id="85663ENG",
    grain=MONTH,
    start_period="2020MM01",
    dimensions={
        "CaoSector": "T001020",
        "SectorBranchesSIC2008": "T001081",
        "Version": "A045600   ",
    },
    measures=(
        Measure(WAGE_INDEX, "HourlyCaoWagesInclSpecialPayments_4", INDEX_RANGE),
        Measure(
            WAGE_GROWTH,
            "HourlyCaoWagesInclSpecialPayments_11",
            GROWTH_RANGE,
            required=False,
        ),
    ),
)
CPI = Dataset(
    name="cpi",
    table="cpi_monthly",
    table_id="86141ENG",
    grain=MONTH,
    start_period="2020MM01",
    dimensions={"ExpenditureCategories": "T001112  "},
    measures=(
        Measure(PRICE_INDEX, "CPI_1", INDEX_RANGE),
        Measure(INFLATION, "AnnualRateOfChangeCPI_5", GROWTH_RANGE),
    ),
)

DATASETS = (UNEMPLOYMENT, VACANCIES, WAGES, CPI)
