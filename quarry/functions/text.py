"""Text column builders: delimited lists, money, and review sentiment.

All builders are JVM expressions (``split``, ``regexp_*``, ``when``), so a
scoring pass over a billion reviews stays vectorised in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review sentiment word lists, positive then negative (whole-word lexicon scorer).
POSITIVE_WORDS = ("great", "excellent", "amazing", "wonderful", "perfect", "awesome",
                  "fantastic", "love", "beautiful", "clean", "comfortable")
NEGATIVE_WORDS = ("bad", "terrible", "awful", "disappointing", "dirty", "uncomfortable",
                  "poor", "horrible", "worst")

# Tiered substring scorer: (score, words), checked top to bottom, case-sensitive.
SENTIMENT_TIERS = (
    (0.8, ("great", "excellent", "amazing", "wonderful", "perfect")),
    (0.6, ("good", "nice", "clean", "comfortable")),
    (0.4, ("okay", "fine", "average")),
    (0.2, ("bad", "terrible", "awful", "disappointing")),
)
NEUTRAL_SCORE = 0.5

# A word character is a letter of any script, a decimal digit or an underscore.
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def list_items(col: Column | str, sep: str = ",") -> Column:
    """Split a delimited string into items; empty items are kept, NULL stays NULL."""
    return F.split(_c(col), sep, -1)


def first_item(col: Column | str, sep: str = ",") -> Column:
    """First item of a delimited string, trimmed of spaces; NULL for NULL."""
    return F.trim(F.get(list_items(col, sep), 0))


def item_count(col: Column | str, sep: str = ",") -> Column:
    """Number of items of a delimited string, empty items counted; NULL for NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), F.size(list_items(c, sep)))


def char_length(col: Column | str) -> Column:
    """Length in characters (code points); NULL for NULL."""
    return F.length(_c(col))


def clean_money(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money text such as ``$1,250.00`` to ``decimal(precision, scale)``.

    Dollar signs and thousands separators are removed and surrounding spaces
    ignored; anything that is then not a number (``ask``, ``1.2.3``, empty)
    becomes NULL instead of failing the job.
    """
    stripped = F.trim(F.regexp_replace(_c(col), r"[$,]", ""))
    return stripped.try_cast(f"decimal({precision},{scale})")


def is_money_text(col: Column | str) -> Column:
    """True when the raw text holds only ``$``, ``,``, digits and dots, optionally padded."""
    return _c(col).rlike(r"^\s*[$,\d.]+\s*$")


def is_digits(col: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _c(col).rlike(r"^[0-9]+$")


def whole_word_hits(col: Column | str, words: Sequence[str]) -> Column:
    """Number of whole-word occurrences of any of ``words`` in ``col`` (as given)."""
    alternatives = "|".join(words)
    pattern = rf"(?<!{_WORD_CHAR})(?:{alternatives})(?!{_WORD_CHAR})"
    return F.regexp_count(_c(col), F.lit(pattern)).cast("int")


def sentiment_lexicon(col: Column | str, positive: Sequence[str] = POSITIVE_WORDS,
                      negative: Sequence[str] = NEGATIVE_WORDS) -> dict[str, Column]:
    """Whole-word lexicon sentiment of lower-cased text.

    ``positive_words`` and ``negative_words`` are one more than the hits (the
    count of pieces the text splits into); the score compares them: more
    positive 0.8, equal 0.5, fewer 0.2.
    """
    lowered = F.lower(_c(col))
    pos = (F.lit(1) + whole_word_hits(lowered, positive)).cast("int")
    neg = (F.lit(1) + whole_word_hits(lowered, negative)).cast("int")
    score = (F.when(pos > neg, F.lit(0.8))
             .when(pos == neg, F.lit(0.5))
             .otherwise(F.lit(0.2)))
    return {"positive_words": pos, "negative_words": neg, "sentiment_score": score}


def sentiment_category(score: Column | str) -> Column:
    """Score >= 0.7 Positive, >= 0.4 Neutral, else Negative."""
    s = _c(score)
    return F.when(s >= 0.7, "Positive").when(s >= 0.4, "Neutral").otherwise("Negative")


def sentiment_tiered(col: Column | str, tiers=SENTIMENT_TIERS,
                     neutral: float = NEUTRAL_SCORE) -> Column:
    """Score of the first tier with a case-sensitive substring hit; else (or NULL) neutral."""
    c = _c(col)
    expr = None
    for score, words in tiers:
        hit = None
        for w in words:
            cond = c.contains(w)
            hit = cond if hit is None else (hit | cond)
        hit = F.coalesce(hit, F.lit(False))
        expr = F.when(hit, F.lit(score)) if expr is None else expr.when(hit, F.lit(score))
    return F.lit(neutral) if expr is None else expr.otherwise(F.lit(neutral))


def extract_duration(col: Column | str) -> Column:
    """Minutes from a duration text: the first integer if the text says ``min``;
    the first integer times 10 if it says ``Season`` (ten per season); else NULL.
    ``95 min`` is 95, ``3 Seasons`` 30, ``2 h 5 min`` 2, ``unknown`` NULL."""
    c = _c(col)
    first_int = F.regexp_extract(c, r"(\d+)", 1).try_cast("int")
    return F.when(c.contains("min"), first_int).when(c.contains("Season"), F.try_multiply(first_int, F.lit(10)))
