"""Helpers for combining column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def first_matching_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose condition is true, or null if none matches."""
    (name, condition), *remaining_rules = rules.items()
    return reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]),
        remaining_rules,
        F.when(condition, name),
    )


def all_matching_rules(rules: Mapping[str, Column]) -> Column:
    """Return an array with the names of all rules whose condition is true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )


def lookup(mapping: Mapping[str, str], key: Column) -> Column:
    """Look up `key` in a small literal map, returning null if it is not found."""
    return F.try_element_at(
        F.create_map(*[F.lit(text) for entry in mapping.items() for text in entry]), key
    )


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(expr), func), 0)


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expression once per row. Use the result as a top-level column of a projection.

    Catalyst inlines a plain alias into every filter that it pushes below the projection, which would
    parse the same text many times. A generator's output acts as a barrier to predicate pushdown.
    """
    return F.explode(F.array(expr))
