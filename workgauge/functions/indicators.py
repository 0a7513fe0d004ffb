"""Column expressions for economic indicators. Rates are in percent: 4.0 means four percent."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from workgauge.functions.columns import is_true
from workgauge.functions.exact import rounded_ratio

# Labels for the quarterly change in tightness and for the sign of real wage growth.
TIGHTER = "tighter"
LOOSER = "looser"
UNCHANGED = "unchanged"
NOT_AVAILABLE = "not_available"
NON_NEGATIVE = "Non-negative"
NEGATIVE = "Negative"


def real_growth_terms(wage_growth: Column, inflation: Column) -> tuple[Column, Column]:
    """Return the numerator and denominator of real wage growth. The denominator is null if inflation <= -100."""
    return (wage_growth - inflation) * 100, F.when(inflation > -100, inflation + 100)


def tightness_terms(vacancies: Column, unemployed: Column) -> tuple[Column, Column]:
    """Return the numerator and denominator of vacancies per 100 unemployed."""
    return vacancies * 100, unemployed


def real_wage_growth(
    wage_growth: Column | str, inflation: Column | str, places: int | None = 4
) -> Column:
    """Return inflation-adjusted wage growth, or null if inflation is -100 or lower."""
    return rounded_ratio(real_growth_terms, wage_growth, inflation, places=places)


def either_provisional() -> Column:
    """Return `is_provisional`, true if a month's wage or CPI value is provisional. Null flags count as false."""
    return is_true(F.col("wage_is_provisional") | F.col("cpi_is_provisional")).alias(
        "is_provisional"
    )


def tightness(vacancies: Column | str, unemployed: Column | str) -> Column:
    """Return vacancies per 100 unemployed to two decimal places, or null if `unemployed` is zero."""
    return rounded_ratio(tightness_terms, vacancies, unemployed, places=2)


def percent_change(
    current: Column | str, previous: Column | str, places: int | None = None
) -> Column:
    """Return the percent change from `previous`, or null if `previous` is zero. Round only if `places` is given."""
    if places is None:
        return (F.try_divide(current, previous) - 1) * 100
    return rounded_ratio(
        lambda curr, prev: ((curr - prev) * 100, prev), current, previous, places=places
    )


def tightness_direction(current: Column, previous: Column) -> Column:
    """Label a change in tightness. The label is `NOT_AVAILABLE` only if the previous value is null."""
    return (
        F.when(previous.isNull(), NOT_AVAILABLE)
        .when(current > previous, TIGHTER)
        .when(current < previous, LOOSER)
        .otherwise(UNCHANGED)
    )


def real_wage_direction(real_growth: Column) -> Column:
    """Label real wage growth by its sign. Zero is non-negative, and null stays null."""
    return F.when(real_growth >= 0, NON_NEGATIVE).when(real_growth < 0, NEGATIVE)
