"""Exact decimal arithmetic on published figures.

Figures are stored as doubles but represent published decimal values: 4.1 means exactly 4.1.
Their means and ratios often fall on a rounding tie, where floating-point error or summation order
would determine the last digit. These expressions round the exact decimal result, half away
from zero, so the output does not depend on how the data is partitioned.

Decimal division is ten times slower than double division, so it runs only for results near a tie.
Values are never truncated to fit a decimal: those exceeding its precision or scale fall back to doubles.
"""

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Above this magnitude, in units of the last decimal place, a double has no fractional precision left to round.
_MAX_ROUNDABLE = 1e15


def exact(figure: Column | str, precision: int = 30, scale: int = 10) -> Column:
    """Cast a double to its printed decimal value, returning null if that exceeds the precision or scale."""
    decimal = _to_column(figure).try_cast(f"decimal({precision},{scale})")
    return F.when(decimal.cast("double") == _to_column(figure), decimal)


def rounded_quotient(
    estimate: Column, numerator: Column, denominator: Column, places: int
) -> Column:
    """Round the quotient of two exact numbers, given its double approximation `estimate`."""
    scaled = estimate * float(10**places)
    nearest, magnitude = F.rint(scaled), F.abs(scaled)
    is_near_tie = (F.abs(scaled - nearest) + magnitude * 1e-7 > 0.499) & (
        magnitude < _MAX_ROUNDABLE
    )
    # Truncating to one extra digit is sufficient for rounding half away from zero.
    tenths = F.call_function(
        "div", numerator * 10 ** (places + 1), F.when(denominator != 0, denominator)
    )
    rounded_units = F.call_function(
        "div", tenths + F.when(scaled < 0, -5).otherwise(5), F.lit(10)
    )
    # Adding zero turns -0.0 into 0.0.
    return (
        F.coalesce(F.when(is_near_tie, rounded_units.cast("double")), nearest)
        / float(10**places)
        + 0.0
    )


def rounded_ratio(
    terms_func: Callable[..., tuple[Column, Column]],
    *figures: Column | str,
    places: int | None,
) -> Column:
    """Round a ratio of figures. `terms_func` maps the figures to a numerator and a denominator.

    The result is null if a figure is null or the denominator is zero, and unrounded if `places` is None.
    """
    estimate = F.try_divide(*terms_func(*map(_to_column, figures)))
    return (
        estimate
        if places is None
        else rounded_quotient(estimate, *terms_func(*map(exact, figures)), places)
    )


def round_half_up(figure: Column | str, places: int) -> Column:
    """Round a figure half up based on its decimal representation: 1.005 becomes 1.01."""
    return F.round(figure, places)


def rounded_difference(left: Column | str, right: Column | str, places: int) -> Column:
    """Round `left - right`."""
    return rounded_ratio(lambda a, b: (a - b, F.lit(1)), left, right, places=places)


def decimal_sum(figure: Column | str) -> Column:
    """Aggregate to a decimal sum with scale 18, or null if its magnitude is 1e14 or more.

    This scale exceeds the number of decimal places a double has near any rounding tie.
    """
    main_sum, residual_sum = _split_precision_sum(_to_column(figure))
    return main_sum.try_cast("decimal(23,9)") + residual_sum.try_cast("decimal(24,18)")


def rounded_mean(figure: Column | str, places: int) -> Column:
    """Aggregate to the rounded mean of the non-null values, or null if there are none."""
    return rounded_quotient(F.avg(figure), decimal_sum(figure), F.count(figure), places)


def exact_sum(figure: Column | str) -> Column:
    """Aggregate to the exact sum, returned as a double that can be used in further exact sums."""
    main_sum, residual_sum = _split_precision_sum(_to_column(figure))
    return F.coalesce(main_sum.cast("double") + residual_sum, F.sum(figure))


def exact_mean(figure: Column | str) -> Column:
    """Aggregate to the unrounded mean of the non-null values, or null if there are none."""
    return F.try_divide(exact_sum(figure), F.count(figure))


def exact_difference(left: Column | str, right: Column | str) -> Column:
    """Return `left - right` as a double using decimal arithmetic: 4.3 - 4.1 is 0.2, not 0.20000000000000018."""
    return F.coalesce(
        (exact(left) - exact(right)).cast("double"),
        _to_column(left) - _to_column(right),
    )


def exact_multiple(figure: Column, factor: int) -> Column:
    """Return `figure * factor` as a double using decimal arithmetic: 0.1 * 3 is 0.3."""
    return F.coalesce((exact(figure) * factor).cast("double"), figure * factor)


def _split_precision_sum(figure: Column) -> tuple[Column, Column]:
    """Return the exact sum to nine decimal places and, as a double, the sum of the residuals (usually zero).

    Integer parts and billionths are summed as primitive types, which is five times faster than summing decimals.
    """
    integer_part = F.rint(figure)
    fractional_part = figure.try_cast("decimal(36,21)") - integer_part.try_cast(
        "decimal(15,0)"
    )
    # At 1e6 and above, floating-point error reaches the ninth decimal place.
    use_fast_path = (F.abs(figure) < 1e6) & (F.rint(figure * 1e9) / 1e9 == figure)
    billionths = F.rint(
        F.when(use_fast_path, figure - integer_part).otherwise(
            F.zeroifnull(fractional_part.cast("double"))
        )
        * 1e9
    )
    billionths = billionths.try_cast("int")
    billionth = F.lit(Decimal("0.000000001"))
    residual = F.when(F.abs(figure) < 4e-10, figure).otherwise(
        (fractional_part - billionths * billionth).cast("double")
    )
    main_sum = (
        F.sum(integer_part).try_cast("decimal(20,0)")
        + F.try_sum(billionths) * billionth
    )
    return main_sum, F.sum(F.when(use_fast_path, 0.0).otherwise(F.zeroifnull(residual)))


def _to_column(figure: Column | str) -> Column:
    return F.col(figure) if isinstance(figure, str) else figure
