"""Helpers that prevent repeated evaluation of expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, explode


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not recompute ``expr``.

    Spark pushes a filter below a projection by inlining the projected expression. It cannot inline
    a generator, so the expression is wrapped in a single-element array and exploded.
    """
    return explode(array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``expr`` once and pass the result to ``func``.

    Inside a higher-order function's lambda, ``expr`` would otherwise be evaluated per element.
    """
    return aggregate(array(), expr, lambda acc, _: acc, func)
