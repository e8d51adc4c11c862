"""Label builders: threshold bands and set-membership categories.

Both return a single ``Column`` built from ``when`` chains, so they stay inside
whole-stage code generation.  The first matching rule wins; a NULL input
fails every comparison and therefore falls to the default label, unless a
separate ``null_label`` is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucketize(col: Column | str, bounds: Sequence[float], labels: Sequence[str],
              default: str, null_label: str | None = None) -> Column:
    """Label ``col`` by the first bound it is strictly below.

    ``bucketize(price, [50, 150, 300], ["Budget", "Mid-range", "Premium"], "Luxury")``
    gives Budget below 50, Mid-range below 150, Premium below 300, else Luxury.
    """
    if len(bounds) != len(labels):
        raise ValueError("bounds and labels must have the same length")
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    if null_label is not None:
        expr = F.when(c.isNull(), F.lit(null_label))
    for bound, label in zip(bounds, labels):
        expr = (F.when(c < F.lit(bound), F.lit(label)) if expr is None
                else expr.when(c < F.lit(bound), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def bucketize_at_least(col: Column | str, bounds: Sequence[float], labels: Sequence[str],
                       default: str) -> Column:
    """Label ``col`` by the first bound it reaches (``>=``), checked in the given order."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for bound, label in zip(bounds, labels):
        expr = (F.when(c >= F.lit(bound), F.lit(label)) if expr is None
                else expr.when(c >= F.lit(bound), F.lit(label)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def map_categories(col: Column | str, groups: Sequence[tuple[Sequence[str], str]],
                   default: str) -> Column:
    """Label ``col`` by exact, case-sensitive membership in the first matching value set."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for values, label in groups:
        cond = c.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def sort_by_category(col: Column | str, sequence: Sequence[str]) -> Column:
    """Position of ``col`` in ``sequence`` (0-based), for ordering by a label list."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, value in enumerate(sequence):
        expr = F.when(c == value, F.lit(i)) if expr is None else expr.when(c == value, F.lit(i))
    return F.lit(len(sequence)) if expr is None else expr.otherwise(F.lit(len(sequence)))
