"""Generic relational operators: profiles, tagged unions, shares and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_counts(df: DataFrame, name_col: str = "column_name",
                   value_col: str = "missing") -> DataFrame:
    """Missing values per column in one pass: NULL, or the empty string for text.

    A single aggregate of ``count_if`` columns (partial aggregation, one row
    per task) is unpivoted into one row per column.
    """
    aggs = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, T.StringType):
            missing = missing | (c == F.lit(""))
        aggs.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], [f.name for f in df.schema.fields], name_col, value_col)


def union_tagged(frames: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Concatenate frames by column name, each tagged with its label in ``tag_col``."""
    out = None
    for label, frame in frames.items():
        tagged = frame.withColumn(tag_col, F.lit(label))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def share_of_total(counts: DataFrame, count_col: str, pct_col: str = "percentage",
                   places: int = 2) -> DataFrame:
    """Add ``100 * count / total`` rounded half up, where total sums ``count_col``.

    Meant for an already aggregated table (one row per group): the total is a
    window over the small aggregate, not over the raw rows.
    """
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(pct_col, F.round(F.lit(100.0) * F.col(count_col) / total, places))


def percent(part: Column | str, whole: Column | str, places: int = 2) -> Column:
    """``100 * part / whole`` rounded half up; NULL when ``whole`` is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return F.round(F.try_divide(F.lit(100.0) * p, w), places)


def round1(col: Column) -> Column:
    """Round half up to one decimal place."""
    return F.round(col, 1)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (distributed top-k), optionally numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    if position_col is None:
        return top
    # The window sees only the k rows kept by the top-k.
    return top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def dataset_summary(df: DataFrame, distinct: Mapping[str, str], total_label: str = "Total Records",
                    range_label: str | None = None, range_col: str | None = None) -> DataFrame:
    """(metric, text value) rows from one aggregate: the row count, exact distinct
    counts of non-NULL values, and optionally ``min - max`` of one column."""
    aggs = [F.count(F.lit(1)).cast("string").alias(total_label)]
    aggs += [F.count_distinct(c).cast("string").alias(label) for label, c in distinct.items()]
    if range_label and range_col:
        aggs.append(F.concat(F.min(range_col).cast("string"), F.lit(" - "),
                             F.max(range_col).cast("string")).alias(range_label))
    wide = df.agg(*aggs)
    return wide.unpivot([], wide.columns, "metric", "value")


def range_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """One row counting, per named rule, the rows where the rule's test is true
    (NULL counts as no violation)."""
    return df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
