"""Word frequencies over a text column.

Texts are split with JVM expressions and exploded; counting is a regular
aggregation, so frequent words are pre-counted in every task before the
shuffle and no text is truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_count(df: DataFrame, col: str) -> DataFrame:
    """Split lower-cased text at every single space; every piece (empty ones and
    attached punctuation included) is a word.  NULL texts contribute nothing."""
    words = df.where(F.col(col).isNotNull()).select(
        F.explode(F.split(F.lower(F.col(col)), " ", -1)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_filtered(df: DataFrame, col: str, min_len: int = 4) -> DataFrame:
    """Split lower-cased text into runs of ASCII word characters ``[a-z0-9_]``; keep
    words of at least ``min_len`` characters.  Any other character separates words."""
    words = df.where(F.col(col).isNotNull()).select(
        F.explode(F.split(F.lower(F.col(col)), "[^a-z0-9_]+", -1)).alias("word"))
    return (words.where(F.length("word") >= min_len)
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))
