"""Shuffle documents uniformly into shards whose row counts differ by one at most.

The rows fall into groups by a hash of their key.  A random matrix says how
many rows each group sends to each shard: its rows sum to the group sizes, its
columns to the exact shard sizes, and it is drawn from the hypergeometric law
that a uniform shuffle of all rows would follow.  Each group then permutes its
rows and cuts them by its line of the matrix; each shard permutes what it
receives.  No task ever holds a whole shard.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 1024
BLOCKS = 256
NUMPY_LIMIT = 10**9  # numpy draws from smaller populations only


def log_falling(size: int, taken: float) -> np.longdouble:
    """log(size! / (size - taken)! / size**taken), by Stirling's series, whose error is far below a double's."""
    left = size - taken
    if left < 1000:
        return np.longdouble(math.lgamma(size + 1) - math.lgamma(left + 1) - taken * math.log(size))
    rest = lambda m: 1 / (12 * np.longdouble(m)) - 1 / (360 * np.longdouble(m) ** 3)
    return -(np.longdouble(left) + 0.5) * np.log1p(-np.longdouble(taken) / size) - taken + rest(size) - rest(left)


def hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows taken without replacement are ``good`` ones, for populations of any size.

    Large populations are drawn from by rejection: a draw with replacement is
    accepted by how much likelier it is without.
    """
    if not draws or not good or not bad:
        return min(good, draws)
    if max(good, bad) < NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, draws))
    if 2 * draws > good + bad:  # the rows left behind are fewer
        return good - hypergeometric(rng, good, bad, good + bad - draws)
    gain = lambda k: log_falling(good, k) + log_falling(bad, draws - k)
    most = gain(draws * (good / (good + bad)))
    while True:
        k = int(rng.binomial(draws, good / (good + bad)))
        if k <= good and draws - k <= bad and math.log(1 - rng.random()) <= gain(k) - most:
            return k


def communication_matrix(group_sizes: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows sent from each group to each shard, as a uniform shuffle would send them."""
    total = sum(group_sizes)
    room = np.full(shards, total // shards, dtype=np.int64)
    room[:total % shards] += 1
    rng = np.random.default_rng(seed)
    matrix = np.zeros((len(group_sizes), shards), dtype=np.int64)
    for i, size in enumerate(group_sizes):
        left, rest = size, int(room.sum())
        for j in range(shards):
            rest -= int(room[j])
            k = hypergeometric(rng, int(room[j]), rest, left)
            matrix[i, j] = k
            left -= k
        room -= matrix[i]
    return matrix


def shuffle_into_shards(rows: DataFrame, key: str, shards: int, seed: int = 29) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The place of a row follows from ``seed``, its key and its other columns,
    so reruns agree; rows that are equal in every column are interchangeable.
    NULL keys form one more key.  An empty table stays empty.
    """
    taken = {c.lower() for c in rows.columns}
    if taken & {"shard", "slot"}:
        raise ValueError("the input already has a column named shard or slot")
    names = {c: f"in_{i}" for i, c in enumerate(rows.columns)}
    own = rows.select(*[F.col(f"`{c}`").alias(n) for c, n in names.items()])
    every = [F.col(n) for n in names.values()]
    keyed = own.withColumns({
        "sender": F.pmod(F.xxhash64(F.col(names[key]), F.lit(seed)), F.lit(GROUPS)).cast("int"),
        "first_draw": F.xxhash64(*every, F.lit(seed + 1)),
        "second_draw": F.xxhash64(*every, F.lit(seed + 2)),
    })
    counts = {r["sender"]: r["count"] for r in keyed.groupBy("sender").count().collect()}  # GROUPS rows at most
    matrix = communication_matrix([counts.get(g, 0) for g in range(GROUPS)], shards, seed)
    edges = F.split(F.lit(",".join(map(str, matrix.cumsum(axis=1).ravel()))), ",").cast("array<bigint>")

    place = F.row_number().over(Window.partitionBy("sender").orderBy("first_draw", names[key])) - 1
    line = F.slice(edges, F.col("sender") * F.lit(shards) + 1, F.lit(shards))
    sent = keyed.withColumn("place", place).withColumn(
        "shard", F.size(F.filter(line, lambda edge: edge <= F.col("place"))).cast("int"))

    # The order within a shard is that of second_draw; its leading part names a block.
    sent = sent.withColumn("block", F.shiftrightunsigned("second_draw", 64 - BLOCKS.bit_length() + 1).cast("int"))
    sizes = sent.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select(  # shards * BLOCKS rows at most
        F.col("shard").alias("of_shard"), F.col("block").alias("of_block"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy("second_draw", names[key])) - 1
    return (sent.withColumn("within", within)
            .join(starts, (F.col("shard") == F.col("of_shard")) & (F.col("block") == F.col("of_block")))
            .select(*[F.col(n).alias(c) for c, n in names.items()], "shard",
                    (F.col("start") + F.col("within")).cast("long").alias("slot")))
