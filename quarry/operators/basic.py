"""General-purpose DataFrame operators.

Small, composable transforms used by the jobs and available to callers.  Each
is built from built-in expressions, so it stays inside whole-stage code
generation; none collects data to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import as_date, as_timestamp, parse_date
from quarry.functions.text import char_length, first_item, item_count, list_items
from quarry.operators.joins import bounded_broadcast
from quarry.operators.sequence import distributed_ranks, neighbour_values, ordered_sequence


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


# ------------------------------------------------ projections and filters

def project(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Pick columns or aliased expressions."""
    return df.select(*cols)


def derive(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add or replace columns in one projection."""
    return df.withColumns(exprs)


def rename_drop(df: DataFrame, renames: Mapping[str, str] | None = None,
                drops: Sequence[str] = ()) -> DataFrame:
    """Rename columns, then drop columns."""
    out = df.withColumnsRenamed(dict(renames or {}))
    return out.drop(*drops) if drops else out


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows where ``predicate`` is true (NULL drops the row)."""
    return df.where(predicate)


def filter_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``col`` is one of ``values``."""
    return df.where(F.col(col).isin(list(values)))


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Case-sensitive SQL ``LIKE`` (``%`` any run, ``_`` one character)."""
    return df.where(F.col(col).like(pattern))


def filter_substring(df: DataFrame, col: str, prefix: str | None = None,
                     contains: str | None = None) -> DataFrame:
    """Keep rows starting with ``prefix`` and/or containing ``contains`` (literal text)."""
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & F.col(col).startswith(prefix)
    if contains is not None:
        cond = cond & F.col(col).contains(contains)
    return df.where(cond)


def filter_regex(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Keep rows where the Java regex matches anywhere (anchor it for a full match)."""
    return df.where(F.col(col).rlike(pattern))


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose ``cols`` are not NULL and, for text columns, not empty."""
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if types.get(c) == "string":
            present = present & (F.col(c) != "")
        cond = cond & present
    return df.where(cond)


def flat_map(df: DataFrame, array_expr: Column, alias: str = "value") -> DataFrame:
    """One row per element of ``array_expr`` (e.g. ``array(x, x * 2)``)."""
    return df.select("*", F.explode(array_expr).alias(alias))


def explode_list(df: DataFrame, col: str, sep: str = ",", alias: str = "item") -> DataFrame:
    """One row per trimmed item of a delimited string; a NULL string gives no row."""
    return df.select("*", F.explode(list_items(col, sep)).alias("__item")) \
        .withColumn(alias, F.trim("__item")).drop("__item")


def fill_missing(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column default for NULL; empty strings stay."""
    return df.fillna(dict(defaults))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; a value that does not convert becomes NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


# -------------------------------------------------------------- joins

def join_inner(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Equi-join on shared column names (one key column out) or on an expression."""
    return left.join(right, on, "inner")


def join_left(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Keep unmatched left rows."""
    return left.join(right, on, "left")


def join_right(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Keep unmatched right rows."""
    return left.join(right, on, "right")


def lookup_with_default(df: DataFrame, dim: DataFrame, left_key: str, right_key: str,
                        defaults: Mapping[str, object], max_rows: int = 100_000) -> DataFrame:
    """Left lookup into a small dimension (broadcast after a size check); misses get defaults."""
    d = bounded_broadcast(dim, max_rows)
    joined = df.join(d, df[left_key] == d[right_key], "left")
    cols = [df[c] for c in df.columns]
    looked = [F.coalesce(d[c], F.lit(v)).alias(c) for c, v in defaults.items()]
    return joined.select(*cols, *looked)


def count_children(parent: DataFrame, child: DataFrame, parent_key: str, child_key: str,
                   count_col: str = "child_count", id_col: str | None = None) -> DataFrame:
    """Children per parent row, zero included: children are counted per key first."""
    counted = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("__k")).agg(
        (F.count(id_col) if id_col else F.count(F.lit(1))).alias(count_col))
    joined = parent.join(counted, parent[parent_key] == counted["__k"], "left")
    return joined.select(*[parent[c] for c in parent.columns],
                         F.coalesce(counted[count_col], F.lit(0)).cast("long").alias(count_col))


def attach_group_stats(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Join per-group aggregates back to every row; NULL keys get NULL statistics."""
    stats = df.groupBy(*keys).agg(*aggs)
    return df.join(stats, list(keys), "left")


def above_group_average(df: DataFrame, keys: Sequence[str], value: str,
                        avg_col: str = "group_avg") -> DataFrame:
    """Rows strictly above their group's mean (NULL keys excluded), with that mean."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    means = df.where(cond).groupBy(*keys).agg(F.avg(value).alias(avg_col))
    return df.join(means, list(keys)).where(F.col(value) > F.col(avg_col))


def group_max_rows(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows equal to their group's maximum (ties kept; NULL keys and values excluded)."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    tops = df.where(cond).groupBy(*keys).agg(F.max(value).alias("__max"))
    return df.join(tops, list(keys)).where(F.col(value) == F.col("__max")).drop("__max")


def rows_in_large_groups(df: DataFrame, key: str) -> DataFrame:
    """Rows whose (non-NULL) key has more rows than the mean key (semi join)."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
    mean = counts.select(F.avg("__n")).scalar()
    return df.join(counts.where(F.col("__n") > mean).select(key), key, "left_semi")


# ----------------------------------------------------------- aggregates

def count_rows(df: DataFrame) -> DataFrame:
    """One-row row count."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def aggregate_all(df: DataFrame, aggs: Sequence[Column]) -> DataFrame:
    """One-row aggregate over the whole table."""
    return df.agg(*aggs)


def aggregate_by(df: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column]) -> DataFrame:
    """Aggregates per key (partial aggregation before the shuffle)."""
    return df.groupBy(*keys).agg(*aggs)


def aggregate_having(df: DataFrame, keys: Sequence[Column | str], aggs: Sequence[Column],
                     predicate: Column) -> DataFrame:
    """Aggregates per key, keeping groups where ``predicate`` holds."""
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def count_distinct_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct counts of several columns per key (NULL ignored)."""
    return df.groupBy(*keys).agg(*[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def conditional_counts(df: DataFrame, keys: Sequence[str], conditions: Mapping[str, Column]) -> DataFrame:
    """One count column per condition (NULL counts as false)."""
    return df.groupBy(*keys).agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n)
                                   for n, c in conditions.items()])


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value (NULL a value), most frequent first."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("count")).orderBy(F.col("count").desc(), col)


def approx_median(df: DataFrame, keys: Sequence[str], col: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median per key; always a value of the group."""
    return df.groupBy(*keys).agg(F.percentile_approx(col, 0.5, accuracy).alias(f"median_{col}"))


def stddev_by(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Sample standard deviation per key; NULL for a single row."""
    return df.groupBy(*keys).agg(F.stddev_samp(col).alias(f"stddev_{col}"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove exact duplicates."""
    return df.distinct()


def dedupe_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key."""
    return df.dropDuplicates(list(keys))


def category_histogram(df: DataFrame, keys: Sequence[str], col: str, labels: Sequence[str],
                       alias: str = "histogram") -> DataFrame:
    """Per group, a map from each label to its row count, zeros included."""
    hist = F.map_from_arrays(F.array(*[F.lit(x) for x in labels]),
                             F.array(*[F.count_if(F.col(col) == x) for x in labels]))
    return df.groupBy(*keys).agg(hist.alias(alias))


# -------------------------------------------------------------- windows

def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column], alias: str = "row_number"
                ) -> DataFrame:
    """1-based position within each group, distributed by range so that a
    large group is not numbered in a single task."""
    return ordered_sequence(df, order, keys, position_col=alias)


def rank_rows(df: DataFrame, keys: Sequence[str], orders: Mapping[str, tuple[str, bool]]) -> DataFrame:
    """One rank column per ordering: ``orders`` maps an output column to
    (order column, descending).  Ranks leave gaps after ties and put NULLs
    last; each is computed from the group's distinct values, so a large group
    is never ranked in a single task."""
    out = df
    for alias, (col, descending) in orders.items():
        out = distributed_ranks(out, col, descending, keys, rank_col=alias, dense_col=None)
    return out


def lag_lead(df: DataFrame, keys: Sequence[str], order: Sequence[Column], col: str, default=0) -> DataFrame:
    """Previous and next value of ``col`` in the group, ``default`` at the edges
    (positions and joins instead of a window per group)."""
    return neighbour_values(df, order, keys, col, f"prev_{col}", f"next_{col}", default)


def partition_counts(df: DataFrame, key_sets: Mapping[str, Sequence[str]]) -> DataFrame:
    """Group size on each row, for several groupings, via aggregate-and-join."""
    out = df
    for name, keys in key_sets.items():
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
        cond = None
        ren = {k: f"__pc_{i}" for i, k in enumerate(keys)}
        sizes = sizes.withColumnsRenamed(ren)
        for k in keys:
            e = F.col(k).eqNullSafe(F.col(ren[k]))
            cond = e if cond is None else cond & e
        out = out.join(sizes, cond, "left").drop(*ren.values())
    return out


def period_change(df: DataFrame, keys: Sequence[str], period: Column, alias: str = "period") -> DataFrame:
    """Rows per (period, keys), the previous existing period's count (0 first) and the change."""
    agg = df.groupBy(period.alias(alias), *keys).agg(F.count(F.lit(1)).alias("count"))
    prev = F.lag("count", 1, 0).over(Window.partitionBy(*keys).orderBy(alias))
    return agg.withColumns({"previous": prev, "change": F.col("count") - prev})


def cumulative_share(df: DataFrame, keys: Sequence[str], period: str, places: int = 2) -> DataFrame:
    """Per (period, keys): count, running count and running percentage of the keys' total."""
    agg = df.groupBy(period, *keys).agg(F.count(F.lit(1)).alias("count"))
    run = Window.partitionBy(*keys).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("count").over(run)
    total = F.sum("count").over(Window.partitionBy(*keys))
    return agg.withColumns({"cumulative_count": cum,
                            "cumulative_percentage": F.round(F.lit(100.0) * cum / total, places)})


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The row with the greatest ``order`` per key, NULL lowest (``max_by``; map-side reduced)."""
    row = F.struct(*[F.col(c) for c in df.columns])
    best = df.groupBy(*keys).agg(F.max_by(row, F.struct(order.isNotNull().alias("known"), order.alias("at"))).alias("__r"))
    return best.select("__r.*")


# --------------------------------------------------- sorts, limits, sets

def sort_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort (range-partitioned by Spark)."""
    return df.orderBy(*order)


def limit_rows(df: DataFrame, n: int, order: Sequence[Column] | None = None) -> DataFrame:
    """First ``n`` rows, in ``order`` when given (otherwise any ``n`` rows)."""
    return (df.orderBy(*order) if order else df).limit(n)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    alias: str = "rank") -> DataFrame:
    """Best ``k`` rows per group; Spark limits each group before the shuffle."""
    ranked = df.withColumn(alias, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col(alias) <= k)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Concatenate by position, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.union(d)
    return out


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


# ------------------------------------------------------ scalar features

def string_features(df: DataFrame, col: str) -> DataFrame:
    """Length in characters, upper case, lower case and trimmed text."""
    c = F.col(col)
    return df.withColumns({f"{col}_length": char_length(c), f"{col}_upper": F.upper(c),
                           f"{col}_lower": F.lower(c), f"{col}_trimmed": F.trim(c)})


def concat_labels(df: DataFrame, alias: str, parts: Sequence[Column | str], sep: str | None = None) -> DataFrame:
    """With ``sep``, join parts skipping NULLs; without, concatenate (NULL if any part is)."""
    cols = [_c(p) for p in parts]
    return df.withColumn(alias, F.concat_ws(sep, *cols) if sep is not None else F.concat(*cols))


def list_features(df: DataFrame, col: str, sep: str = ",") -> DataFrame:
    """First trimmed item and item count of a delimited string (NULL for NULL)."""
    return df.withColumns({f"first_{col}": first_item(col, sep), f"{col}_count": item_count(col, sep)})


def numeric_features(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Arithmetic columns (use ``try_divide`` for division by zero as NULL)."""
    return df.withColumns(dict(exprs))


def for_each_row(df: DataFrame, fn: Callable) -> None:
    """Call ``fn`` on every row on the executors (side effects only)."""
    df.foreach(fn)


def number_rows_global(df: DataFrame, order: Sequence[Column], alias: str = "row_number") -> DataFrame:
    """1-based position over the whole table in ``order``, computed by range
    partitioning instead of a single-task window."""
    return ordered_sequence(df, order, position_col=alias)


def running_total(df: DataFrame, order: Sequence[Column], col: str, keys: Sequence[str] = (),
                  alias: str = "running_total", position_col: str = "position") -> DataFrame:
    """Cumulative sum of non-NULL ``col`` in ``order`` (ROWS frame), per ``keys`` or
    over the whole table, with each row's position; distributed by range."""
    return ordered_sequence(df, order, keys, value_col=col, position_col=position_col, running_col=alias)


def to_dates(df: DataFrame, cols: Sequence[str], fmt: str = "yyyy-MM-dd") -> DataFrame:
    """Parse text columns to dates in place; text that does not fit becomes NULL."""
    return df.withColumns({c: parse_date(c, fmt) for c in cols})


def tenure(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """Days from ``col`` to ``as_of``, ``col`` + 365 days, its year and month, and a
    ``MMMM yyyy`` label (English month name)."""
    d = F.col(col)
    return df.withColumns({"days_employed": F.datediff(as_date(as_of), d),
                           "first_anniversary": F.date_add(d, 365),
                           "hire_year": F.year(d), "hire_month": F.month(d),
                           "formatted_hire_date": F.date_format(d, "MMMM yyyy")})


def stamp_audit(df: DataFrame, now: dt.datetime | None = None, version: str = "v1.0") -> DataFrame:
    """Add ``created_at`` and ``updated_at`` (``now``, or the query time) and
    ``processing_version``."""
    ts = as_timestamp(now)
    return df.withColumns({"created_at": ts, "updated_at": ts, "processing_version": F.lit(version)})


def year_features(df: DataFrame, col: str, as_of: dt.date) -> DataFrame:
    """``decade`` (year divided by 10, truncated, times 10) and ``content_age``
    (year of ``as_of`` minus the year)."""
    y = F.col(col)
    return df.withColumns({"decade": (y / 10).cast("int") * 10, "content_age": F.lit(as_of.year) - y})
