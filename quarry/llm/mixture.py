"""Mix sources to target weights by Pareto order sampling.

Each source gets a target number of words from its weight.  A source whose
target exceeds its size is repeated: every document is taken as many whole
times as the ratio allows, and the remainder is a sample without replacement.
That sample orders the documents by random odds divided by inclusion odds
(``u / (1 - u)`` over ``p / (1 - p)``) and takes the first ones until the
remainder's words are reached, so its size is fixed by the target instead of
varying with independent coin flips.  Longer documents of a source have a higher
inclusion chance; weighted by size, the chances of a source average its ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.joins import small_aggregate
from quarry.operators.sequence import ordered_sequence
from quarry.session import cut_lineage

HALF_LEAN = 500  # words at which a document's lean, from 0 to 1, is a half
WORDS = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words per source from a table (source, source_size).

    Sources take the weights in turn, ordered by code point with NULL last,
    and share the words of all sources by weight.  No target exceeds
    ``max_repeats`` times its source's size; what a capped source can't take is
    shared again among the others until none is above its cap.  The table has
    one row per source, so its global windows are small.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", turn).withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    # A source is capped when its cap per unit of weight is below the common
    # share; in this order the capped ones come first.
    binding = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = binding.rowsBetween(Window.unboundedPreceding, -1)
    after = binding.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    shared = (weighed
              .withColumn("share", (F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(after))
              .withColumn("free_share", F.when(F.col("share") * F.col("weight") <= F.col("cap"), F.col("share"))))
    level = F.max("free_share").over(whole)
    return shared.select("source", "source_size", F.coalesce(
        F.least(level * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: float = 3,
                seed: int = 17) -> DataFrame:
    """How often each document is taken so that the sources meet their weights.

    Returns (doc_id, size, source_size, target, copies, taken) with one row per
    input row.  ``size`` is the number of words; NULL and empty texts have size
    0 and are taken 0 times.  A NULL source is a source of its own.  Repeated
    rows are drawn independently of one another.  The draw depends only on
    ``seed``, doc_id and the text, so reruns agree.  Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)).alias("draw"))
    sized = cut_lineage(sized)
    lean = F.col("size") / (F.col("size") + F.lit(HALF_LEAN))
    sizes = cut_lineage(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), (F.sum(F.col("size") * lean) / F.nullif(F.sum("size"), F.lit(0))).alias("mean_lean")))
    targets = (source_targets(sizes.drop("mean_lean"), weights, max_repeats).withColumnRenamed("source", "of_source")
               .join(sizes.select(F.col("source").alias("lean_source"), "mean_lean"),
                     F.col("of_source").eqNullSafe(F.col("lean_source"))).drop("lean_source"))
    joined = (sized.join(small_aggregate(targets), F.col("source").eqNullSafe(F.col("of_source")), "left").drop("of_source")
              .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                          .otherwise(F.lit(0.0)))
              .withColumn("whole", F.floor(F.col("ratio") + F.lit(1e-12)))
              .withColumn("chance", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0))))
    uniform = (F.pmod(F.col("draw"), F.lit(1 << 40)) + F.lit(0.5)) / F.lit(float(1 << 40))
    # Two leans differ by less than 1, so every chance stays between 0 and 1.
    own = F.col("chance") + F.least(F.col("chance"), 1 - F.col("chance")) * (lean - F.col("mean_lean"))
    odds = (uniform / (1 - uniform)) / (own / (1 - own))
    ranked = ordered_sequence(
        joined.withColumn("odds", F.when(F.col("chance") > 0, odds)),
        [F.col("odds").asc_nulls_last(), F.col("draw"), F.col("doc_id")], ["source"],
        value_col="size", position_col="position", running_col="running")
    # Up to the document whose words bring the sum closest to the remainder.
    wanted = F.col("chance") * F.col("source_size")
    drawn = (F.col("chance") > 0) & (F.col("running") - F.col("size") / 2 <= wanted)
    copies = F.when(F.col("size") == 0, F.lit(0)).otherwise(F.col("whole") + drawn.cast("long")).cast("long")
    return ranked.select("doc_id", "size", "source_size", "target", copies.alias("copies"),
                         (copies * F.col("size")).alias("taken"))
