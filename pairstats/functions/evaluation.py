"""Helpers that stop the optimizer from evaluating expensive expressions repeatedly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, arrays_zip, explode, inline


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row. Only valid as a top-level column in a ``select``.

    Predicate pushdown moves a filter below a projection by inlining the projected expression at
    every reference. Wrapping an expensive expression in a generator blocks that pushdown.
    """
    return explode(array(expression))


def explode_once(array_col: Column | str) -> Column:
    """Return one row per element, like ``explode``, without recomputing an expensive array.

    Spark infers a filter on the array size before an ``explode``, which evaluates the array again.
    """
    return inline(arrays_zip(array_col))
