"""Positions and running sums in a total order, without a single-task window.

``row_number().over(Window.orderBy(...))`` and a running ``sum`` over an
unpartitioned (or hot-keyed) window move every row of the table (or of the
hot group) into one task.  ``ordered_sequence`` computes the same columns in
three distributed steps:

1. range-partition the rows on (group keys, order keys) and sort each range;
   a hot group spans many ranges instead of landing in one task;
2. one vectorised pass per range (``mapInArrow``) numbers the rows and sums
   the value locally, restarting at each group boundary;
3. per range, the totals of the group that continues into the next ranges are
   summed into offsets.  Only the first group of a range can continue an
   earlier one, so the offset table has at most one row per range: its size
   is bounded by the number of partitions, which is what makes broadcasting
   it safe.

The locally numbered rows are checkpointed to the shared checkpoint folder,
so the offsets and the final join read them once and a lost executor does not
force the sort to be redone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import cut_lineage

_PID = "__seq_pid"
_KEY = "__seq_key"
_VAL = "__seq_val"
_LPOS = "__seq_lpos"
_LSUM = "__seq_lsum"
_LCNT = "__seq_lcnt"
_ROW = "__seq_row"
_EDGE = "__seq_edge"
_PREV = "__seq_prev"
_NEXT = "__seq_next"


def _local_numbering_fn():
    """The per-range numbering function for ``mapInArrow``.

    It is built inside a function so that it is shipped to the Python workers
    by value: the workers need numpy and pyarrow, not this package.
    """
    key_col, val_col = _KEY, _VAL
    names = (_PID, _LPOS, _LSUM, _LCNT)

    def local_numbering(batches):
        """Number rows and sum values within each group, for one sorted range."""
        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        last_key = None
        carry_pos = 0
        carry_sum = 0.0
        carry_cnt = 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            keys = batch.column(key_col).to_numpy(zero_copy_only=False)
            raw = batch.column(val_col)
            vals = raw.to_numpy(zero_copy_only=False).astype("float64", copy=True)
            present = ~np.asarray(raw.is_null().to_numpy(zero_copy_only=False), dtype=bool)
            vals[~present] = 0.0

            new = np.empty(n, dtype=bool)
            new[0] = last_key is None or keys[0] != last_key
            if n > 1:
                new[1:] = keys[1:] != keys[:-1]
            idx = np.arange(n)
            starts = np.maximum.accumulate(np.where(new, idx, 0))
            continuing = np.cumsum(new) == 0

            csum = np.cumsum(vals)
            ccnt = np.cumsum(present.astype("int64"))
            lpos = (idx - starts + 1).astype("int64")
            lsum = csum - (csum - vals)[starts]
            lcnt = ccnt - (ccnt - present.astype("int64"))[starts]
            lpos[continuing] += carry_pos
            lsum[continuing] += carry_sum
            lcnt[continuing] += carry_cnt

            last_key = keys[-1]
            carry_pos, carry_sum, carry_cnt = int(lpos[-1]), float(lsum[-1]), int(lcnt[-1])
            yield (batch
                   .append_column(names[0], pa.array(np.full(n, pid, dtype="int32")))
                   .append_column(names[1], pa.array(lpos))
                   .append_column(names[2], pa.array(lsum))
                   .append_column(names[3], pa.array(lcnt)))

    return local_numbering


def ordered_sequence(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                     value_col: str | None = None, position_col: str = "position",
                     running_col: str | None = None) -> DataFrame:
    """Add a 1-based ``position`` within each group in ``order_by`` order.

    With ``value_col`` and ``running_col``, also add the running sum of the
    non-NULL values of ``value_col`` from the group's first row to this one
    (NULL while no value has been seen), like
    ``sum(value).over(w.rowsBetween(unboundedPreceding, currentRow))``.
    Rows that tie on every sort key get consecutive positions in an
    unspecified order, as with ``row_number``.  Group boundaries inside a
    range are found from a 64-bit hash of the group columns, compared between
    neighbouring rows of the sorted range.
    """
    group_cols = list(partition_by)
    key = F.xxhash64(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0).cast("long")
    value = F.col(value_col).cast("double") if value_col else F.lit(None).cast("double")
    prepared = df.withColumns({_KEY: key, _VAL: value})

    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    ranged = prepared.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = T.StructType(prepared.schema.fields + [
        T.StructField(_PID, T.IntegerType(), False),
        T.StructField(_LPOS, T.LongType(), False),
        T.StructField(_LSUM, T.DoubleType(), False),
        T.StructField(_LCNT, T.LongType(), False),
    ])
    local = cut_lineage(ranged.mapInArrow(_local_numbering_fn(), schema))

    # Totals of each (range, group); then, per group, the sum over earlier ranges.
    per_range = local.groupBy(_PID, *group_cols).agg(
        F.max(_LPOS).alias("n"),
        F.max_by(_LSUM, _LPOS).alias("s"),
        F.max_by(_LCNT, _LPOS).alias("c"),
    )
    earlier = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"__seq_g{i}" for i, c in enumerate(group_cols)}
    offsets = (per_range
               .select(F.col(_PID).alias("__seq_opid"),
                       *[F.col(c).alias(renamed[c]) for c in group_cols],
                       F.sum("n").over(earlier).alias("off_n"),
                       F.sum("s").over(earlier).alias("off_s"),
                       F.sum("c").over(earlier).alias("off_c"))
               .where(F.col("off_n").isNotNull()))
    # At most one continuing group per range: bounded by the partition count.
    offsets = F.broadcast(offsets)

    cond = F.col(_PID) == F.col("__seq_opid")
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(renamed[c]))
    joined = local.join(offsets, cond, "left")
    position = (F.col(_LPOS) + F.coalesce(F.col("off_n"), F.lit(0))).alias(position_col)
    result_cols = [F.col(c) for c in df.columns] + [position]
    if running_col:
        total_cnt = F.col(_LCNT) + F.coalesce(F.col("off_c"), F.lit(0))
        running = F.when(total_cnt > 0,
                         F.col(_LSUM) + F.coalesce(F.col("off_s"), F.lit(0.0))).alias(running_col)
        result_cols.append(running)
    return joined.select(*result_cols)


def distributed_ranks(df: DataFrame, order_col: str, descending: bool = True,
                      partition_by: Sequence[str] = (), rank_col: str = "rank",
                      dense_col: str | None = "dense_rank") -> DataFrame:
    """``rank`` and ``dense_rank`` by ``order_col`` (NULLs last) without a global window.

    Rows are counted per (group, value) first; only these value rows are
    numbered by the distributed sequence operator, with a running sum of the
    counts.  A value's dense rank is its position, and its rank is the running
    count of rows up to and including the value, minus its own count, plus
    one.  The ranks are joined back on (group, value), NULL matching NULL.
    The input is materialised first: a floating-point sum that was computed
    again in another row order would no longer equal its value.
    """
    df = cut_lineage(df)
    group_cols = list(partition_by)
    order = F.col(order_col).desc_nulls_last() if descending else F.col(order_col).asc_nulls_last()
    counts = df.groupBy(*group_cols, order_col).agg(F.count(F.lit(1)).alias("__rk_n"))
    ranked = ordered_sequence(counts, [order], group_cols, value_col="__rk_n",
                              position_col="__rk_dense", running_col="__rk_run")
    keys = [*group_cols, order_col]
    ren = {c: f"__rk_{i}" for i, c in enumerate(keys)}
    values = ranked.select(*[F.col(c).alias(ren[c]) for c in keys],
                           (F.col("__rk_run") - F.col("__rk_n") + 1).cast("long").alias(rank_col),
                           *([F.col("__rk_dense").alias(dense_col)] if dense_col else []))
    cond = None
    for c in keys:
        e = F.col(c).eqNullSafe(F.col(ren[c]))
        cond = e if cond is None else cond & e
    return df.join(values, cond, "left").drop(*ren.values())


def _linking_fn():
    """The per-range function of ``neighbour_rows`` for ``mapInArrow``, shipped by value like the one above."""
    key_col, row_col = _KEY, _ROW
    names = (_PID, _EDGE, _PREV, _NEXT)

    def link(batches):
        """Give each row of one sorted range the rows before and after it, if they are of its group."""
        from itertools import chain

        import numpy as np
        import pyarrow as pa
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        before = batch = None
        for after in chain((b for b in batches if b.num_rows), [None]):
            if batch is not None:
                n, first = batch.num_rows, 0 if before is None else 1
                near = [part for part in (before and before.slice(before.num_rows - 1), batch, after and after.slice(0, 1))
                        if part is not None]
                rows = pa.concat_arrays([part.column(row_col) for part in near])
                keys = np.concatenate([part.column(key_col).to_numpy() for part in near])
                apart = np.concatenate([[True], keys[1:] != keys[:-1], [True]])  # a row from the one before it
                at = np.arange(first, first + n)
                edge = np.full(n, -1, dtype="int32")
                if after is None:
                    edge[-1] = 1
                if before is None:
                    edge[0] = 0
                columns = (pa.array(np.full(n, pid, dtype="int32")), pa.array(edge),
                           rows.take(pa.array(at - 1, mask=apart[at])), rows.take(pa.array(at + 1, mask=apart[at + 1])))
                linked = batch
                for name, column in zip(names, columns, strict=True):
                    linked = linked.append_column(name, column)
                yield linked
                before = batch
            batch = after

    return link


def neighbour_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str], cols: Sequence[str],
                   prev_col: str, next_col: str) -> DataFrame:
    """Add the ``cols`` of the previous and the next row within each group as structs, NULL where there is no such row.

    The rows are sorted once, in ranges, so a very large group is spread over
    many tasks.  Only the first and the last row of a range have a neighbour
    elsewhere: at most two rows per range are exchanged and broadcast.
    """
    group_cols = list(partition_by)
    key = F.xxhash64(*[F.col(c) for c in group_cols]) if group_cols else F.lit(0).cast("long")
    prepared = df.withColumns({_KEY: key, _ROW: F.struct(*cols)})
    sort_keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    ranged = prepared.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    row_type = prepared.schema[_ROW].dataType
    schema = T.StructType(prepared.schema.fields + [
        T.StructField(_PID, T.IntegerType(), False), T.StructField(_EDGE, T.IntegerType(), False),
        T.StructField(_PREV, row_type), T.StructField(_NEXT, row_type)])
    local = cut_lineage(ranged.mapInArrow(_linking_fn(), schema))

    edges = local.where(F.col(_EDGE) >= 0).select(_PID, _EDGE, _KEY, _ROW)
    ranges = Window.orderBy(_PID, _EDGE)  # over two rows per range

    def beyond(shift) -> Column:
        other = shift(F.struct(_PID, _KEY, _ROW)).over(ranges)
        return F.when((other[_PID] != F.col(_PID)) & (other[_KEY] == F.col(_KEY)), other[_ROW])

    found = edges.select(F.col(_PID).alias("__seq_opid"), F.col(_EDGE).alias("__seq_oedge"),
                         beyond(F.lag).alias("__seq_oprev"), beyond(F.lead).alias("__seq_onext"))
    joined = local.join(F.broadcast(found), (F.col(_PID) == F.col("__seq_opid")) & (F.col(_EDGE) == F.col("__seq_oedge")), "left")
    return joined.select(*df.columns, F.coalesce(_PREV, "__seq_oprev").alias(prev_col),
                         F.coalesce(_NEXT, "__seq_onext").alias(next_col))


def neighbour_values(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str], value_col: str,
                     prev_col: str, next_col: str, default=None) -> DataFrame:
    """Add the previous and next row's ``value_col`` within each group, like
    ``lag`` / ``lead``; ``default`` where there is no such row (a neighbour's
    NULL value stays NULL)."""
    rows = neighbour_rows(df, order_by, partition_by, [value_col], _PREV, _NEXT)
    value = lambda row: F.when(F.col(row).isNull(), F.lit(default)).otherwise(F.col(row)[value_col])
    return rows.select(*df.columns, value(_PREV).alias(prev_col), value(_NEXT).alias(next_col))
