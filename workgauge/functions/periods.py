"""Monthly and quarterly period helpers: source key parsing, period dates and ordinals."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from workgauge.errors import InvalidInput

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


@dataclass(frozen=True)
class Grain:
    """A publication frequency.

    A month is represented by its first day. A quarter is represented by its last day, because
    quarterly figures are snapshots taken at the end of the quarter.
    """

    name: str
    code: str
    numbers: str
    months: int
    date_column: str

    @property
    def key_pattern(self) -> str:
        """Regex for a full source key, such as 2021MM07 or 2021KW03."""
        return f"(?!0000)[0-9]{{4}}{self.code}(?:{self.numbers})"

    def require_key(self, key: str) -> str:
        """Return `key`, or raise `InvalidInput` if it is not a valid period key for this grain."""
        if not re.fullmatch(self.key_pattern, key):
            raise InvalidInput(
                f"{key!r} is not a {self.name} key like 2020{self.code}01"
            )
        return key

    def decode(self, key: Column) -> Column:
        """Parse a source key into its period date, or null if the key is invalid for this grain."""
        year = key.substr(1, 4).try_cast("int")
        period_number = key.substr(7, 2).try_cast("int")
        return F.when(
            key.rlike(rf"\A{self.key_pattern}\z"), self._date(year, period_number)
        )

    def ordinal(self, date: Column | str) -> Column:
        """Return the ordinal of the period containing `date`. Consecutive periods differ by one."""
        period_number = F.month(date) if self.months == 1 else F.quarter(date)
        return F.year(date) * (12 // self.months) + period_number - 1

    def date_of(self, ordinal: Column) -> Column:
        """Convert a period ordinal to its period date."""
        periods_per_year = 12 // self.months
        return self._date(
            (ordinal / periods_per_year).cast("int"), ordinal % periods_per_year + 1
        )

    def span(self, start_date: Column | str, end_date: Column | str) -> Column:
        """Count the periods from `start_date` to `end_date`, inclusive."""
        return (self.ordinal(end_date) - self.ordinal(start_date) + 1).cast("long")

    def on_boundary(self, date: Column | str) -> Column:
        """Check whether `date` is its period's date: month start or quarter end, depending on the grain."""
        if self.months == 1:
            return F.dayofmonth(date) == 1
        return (F.month(date) % self.months == 0) & (
            F.dayofmonth(F.date_add(date, 1)) == 1
        )

    def _date(self, year: Column, period_number: Column) -> Column:
        if self.months == 1:
            return F.make_date(year, period_number, F.lit(1))
        return F.last_day(F.make_date(year, period_number * self.months, F.lit(1)))


MONTH = Grain(
    "month", code="MM", numbers="0[1-9]|1[0-2]", months=1, date_column="period"
)
QUARTER = Grain(
    "quarter", code="KW", numbers="0[1-4]", months=3, date_column="quarter_end"
)


def calendar_year(date: Column | str) -> Column:
    """Derive the `calendar_year` column from a date."""
    return F.year(date).cast("long").alias("calendar_year")


def calendar_quarter(date: Column | str) -> Column:
    """Derive the `calendar_quarter` column (1 to 4) from a date."""
    return F.quarter(date).cast("long").alias("calendar_quarter")


def month_number(date: Column | str) -> Column:
    """Derive the `month_number` column (1 to 12) from a date."""
    return F.month(date).cast("long").alias("month_number")


def year_month(date: str) -> Column:
    """Derive the `year_month` column (e.g. 2021-07) from a date."""
    return F.col(date).cast("string").substr(1, 7).alias("year_month")


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / MICROS_PER_DAY).cast("int")
    )
