"""Slowly changing dimension (type 2) version history.

A version starts at an entity's first snapshot and at every snapshot whose
tracked attributes differ (NULL equal to NULL) from the snapshot before it,
which, by construction, is the current version's.  Versions are closed by the
start of the next one.

Snapshots are sorted once, in ranges, and each one is compared with the one
before it; the versions that remain find their successors the same way.  No
window is partitioned by the entity, so an entity with a very large number of
snapshots is spread over many tasks instead of one.

``merge_history`` folds new snapshots into an existing history: entities with
no new snapshot keep their versions untouched (anti join), and only the
touched entities are rebuilt, from their earlier snapshots where those are given
and else from their versions, plus the new snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequence import neighbour_rows


def build_history(snapshots: DataFrame, key: str, attrs: Sequence[str], ts: str) -> DataFrame:
    """Versions (key, attrs, valid_from, valid_to, is_current) from raw snapshots."""
    attrs = list(attrs)
    order = [F.col(ts).asc()] + [F.col(a).asc_nulls_first() for a in attrs]
    linked = neighbour_rows(snapshots.select(key, *attrs, ts), order, [key], attrs, "__before", "__after")
    same = F.col("__before").isNotNull()
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col("__before")[a])
    versions = linked.where(~same).select(key, *attrs, F.col(ts).alias("valid_from"))

    vorder = [F.col("valid_from").asc()] + [F.col(a).asc_nulls_first() for a in attrs]
    out = neighbour_rows(versions, vorder, [key], ["valid_from"], "__before", "__after")
    return out.select(key, *attrs, "valid_from", F.col("__after.valid_from").alias("valid_to"),
                      F.col("__after").isNull().alias("is_current"))


def merge_history(history: DataFrame, snapshots: DataFrame, key: str, attrs: Sequence[str],
                  ts: str, earlier: DataFrame | None = None) -> DataFrame:
    """History of all snapshots: those behind ``history`` plus ``snapshots``.

    A version stands for its first snapshot only.  That is enough while new
    snapshots are later than all earlier ones.  A late snapshot can split a
    version, so it needs ``earlier``, the snapshots behind ``history``.
    """
    touched = snapshots.select(key).distinct()
    untouched = history.join(touched, key, "left_anti")
    seen = history.withColumn(ts, F.col("valid_from")) if earlier is None else earlier
    affected = seen.join(touched, key, "left_semi").select(key, *attrs, ts)
    rebuilt = build_history(affected.unionByName(snapshots.select(key, *attrs, ts)), key, attrs, ts)
    return untouched.unionByName(rebuilt)
