"""Label ladders, guarded ratios and defaults."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(steps: Sequence[tuple[Column, object]], default: object | None = None) -> Column:
    """First-match-wins ``CASE WHEN`` chain.

    A NULL condition falls through to the next step; ``default`` (if given)
    applies when no step matches.
    """
    if not steps:
        raise ValueError("a ladder needs at least one step")
    cond, value = steps[0]
    expr = F.when(cond, value)
    for cond, value in steps[1:]:
        expr = expr.when(cond, value)
    return expr if default is None else expr.otherwise(default)


def flag(cond: Column) -> Column:
    """A boolean that is never NULL: an unknown condition is false."""
    return F.coalesce(cond, F.lit(False))


def ratio_or(numerator: Column, denominator: Column, fallback: object | None) -> Column:
    """``numerator / denominator`` when the denominator is positive, else ``fallback``.

    With ANSI mode on, dividing by zero raises, so the guard is required;
    ``fallback=None`` yields NULL.
    """
    guarded = F.when(denominator > 0, numerator / denominator)
    return guarded if fallback is None else guarded.otherwise(fallback)


def zero_if_null(c: Column, data_type: str) -> Column:
    """Replace NULL by zero while keeping the column's declared type."""
    return F.coalesce(c, F.lit(0).cast(data_type)).cast(data_type)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` is true (NULL counts as false)."""
    return F.count_if(flag(cond))
