"""Helpers for reusing the result of an expensive expression without re-evaluating it."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines a projected expression into the filter. Spark cannot push the
    filter below the generator, which avoids, for example, parsing a document twice.
    """
    return explode(array(value))
