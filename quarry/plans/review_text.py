"""Review text jobs: exact de-duplication of bronze rows and word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.words import word_count, word_count_filtered
from quarry.session import read_table


def distinct_reviews(bronze: DataFrame) -> DataFrame:
    """Each distinct bronze review row once, comparing every column (lineage too).

    ``distinct`` is an aggregation on all columns: redelivered copies are
    removed map-side before the shuffle.
    """
    return bronze.distinct()


def distinct_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return distinct_reviews(read_table(spark, root, "reviews"))


DISTINCT_REVIEWS_SQL = "SELECT DISTINCT * FROM reviews"


def word_count_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count(read_table(spark, root, "reviews"), "comments")


WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(lower(comments), ' ')) AS word FROM reviews WHERE comments IS NOT NULL)
GROUP BY word
"""


def word_count_filtered_job(spark: SparkSession, root: str) -> DataFrame:
    return word_count_filtered(read_table(spark, root, "reviews"), "comments")


WORD_COUNT_FILTERED_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(comments), '[^a-z0-9_]+')) AS word
      FROM reviews WHERE comments IS NOT NULL)
WHERE length(word) >= 4
GROUP BY word
"""
