"""Guest reviews for analysts who must not learn who wrote them.

Reviewer ids become pseudonyms by keyed hashing, and the reviewer's own names
disappear from the comments.  The key never enters the query plan, which
Spark shows and logs, nor the stored table.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import read_table, table_path
from quarry.sources.tables import replace_table

# Session setting that holds the key; Spark hides settings with "secret" in their name.
SECRET_SETTING = "spark.quarry.pseudonym.secret"

WORD = r"[\p{L}\p{Nd}_]"


def pseudonym(value: Column, secret: str) -> Column:
    """A stable pseudonym (HMAC-SHA-256, hex) of a text; NULL stays NULL."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def keyed_hash(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hmac.digest(key, text.encode(), "sha256").hex(), na_action="ignore")

    return keyed_hash(value)


def without_names(text: Column, name: Column, mark: str = "[guest]") -> Column:
    """``text`` with ``mark`` for every whole word that is also a word of ``name``, ignoring case.

    Words are runs of letters, digits and underscores, so no character of a
    name has a meaning in the pattern that is built from its words.
    """
    words = F.array_distinct(F.regexp_extract_all(name, F.lit(f"{WORD}+"), F.lit(0)))
    pattern = F.concat(F.lit(f"(?iu)(?<!{WORD})(?:"), F.array_join(words, "|"), F.lit(f")(?!{WORD})"))
    return F.when(F.size(words) > 0, F.regexp_replace(text, pattern, F.lit(mark))).otherwise(text)


def pseudonymise_reviews(reviews: DataFrame, secret: str) -> DataFrame:
    """Each review with a pseudonym for its reviewer (guest) and comments without the reviewer's names.

    The same secret always gives the same pseudonyms.  Repeated rows are kept,
    and no column besides these is passed on.
    """
    return reviews.select(
        "listing_id", "id", "date", pseudonym(F.col("reviewer_id"), secret).alias("guest"),
        without_names(F.col("comments"), F.col("reviewer_name")).alias("comments"))


def pseudonymise_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the reviews for analysts in a table of their own.

    The secret is read from ``spark.quarry.pseudonym.secret``.  Without it each
    run draws a new one, and its pseudonyms match those of no other run.
    """
    secret = spark.conf.get(SECRET_SETTING, None) or secrets.token_hex(32)
    shared = pseudonymise_reviews(read_table(spark, root, "reviews"), secret)
    return replace_table(shared, table_path(spark, "shared_reviews", root))
