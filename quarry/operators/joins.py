"""Join helpers with an explicit size check before broadcasting.

A side is broadcast only after counting at most ``max_rows + 1`` of its rows
proves it small; otherwise the join is left to Spark's planner (sort-merge or
shuffled hash join, with adaptive execution re-planning at run time and
splitting skewed partitions).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage

DEFAULT_BROADCAST_ROWS = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_in_parts(rows: DataFrame, found: DataFrame, key: str, of_key: str, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Left join of ``found`` to ``rows`` on the numbers ``key`` = ``of_key`` without ever moving ``rows``.

    For wide rows, such as whole texts, which a shuffle join would write to disk
    once or twice.  A ``found`` of more than ``max_rows`` rows is cut into
    ranges of about that size, and each is broadcast to the rows of its range.
    Files without keys of a range are skipped where ``rows`` is stored by key.
    ``found`` is read several times, so it should be stored.
    """
    parts = max(1, -(-found.count() // max_rows))
    shares = [n / parts for n in range(1, parts)]
    cuts = sorted({*found.select(F.percentile_approx(of_key, shares)).first()[0]}) if shares else []

    def within(column: str, n: int) -> Column:
        if n == 0:
            return F.col(column).isNull() | (F.col(column) <= cuts[0])
        above = F.col(column) > cuts[n - 1]
        return above & (F.col(column) <= cuts[n]) if n < len(cuts) else above

    ranges = [(rows, found)] if not cuts else [
        (rows.where(within(key, n)), found.where(within(of_key, n))) for n in range(len(cuts) + 1)]
    return reduce(DataFrame.unionAll, [
        some.join(F.broadcast(match), F.col(key) == F.col(of_key), "left") for some, match in ranges])


def small_aggregate(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Compute the aggregate ``df`` once, then broadcast it if it is small.

    Joined back to the rows it came from, a broadcast aggregate leaves them where
    they are, so a group with a third of all rows is never shuffled to one task.
    """
    return bounded_broadcast(cut_lineage(df), max_rows)


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Join condition matching ``cols`` with NULL equal to NULL."""
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond
