"""Column builders: each returns a Spark ``Column`` made of built-in expressions."""

from quarry.functions.dates import (
    as_date,
    as_timestamp,
    calendar_features,
    epoch_millis_to_timestamp,
    is_weekend,
    parse_date,
    season,
    timestamp_to_epoch_millis,
)
from quarry.functions.labels import bucketize, bucketize_at_least, map_categories, sort_by_category
from quarry.functions.text import (
    char_length,
    clean_money,
    extract_duration,
    first_item,
    is_digits,
    is_money_text,
    item_count,
    sentiment_lexicon,
    list_items,
    sentiment_category,
    sentiment_tiered,
    whole_word_hits,
)

__all__ = [
    "as_date", "as_timestamp", "bucketize", "bucketize_at_least", "calendar_features",
    "char_length", "clean_money", "epoch_millis_to_timestamp", "extract_duration", "first_item", "is_digits",
    "is_money_text", "is_weekend", "item_count", "sentiment_lexicon", "list_items",
    "map_categories", "parse_date", "season", "sentiment_category", "sort_by_category",
    "sentiment_tiered", "timestamp_to_epoch_millis", "whole_word_hits",
]
