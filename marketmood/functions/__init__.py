"""Scalar ``Column -> Column`` functions built only from Spark built-ins (JVM side)."""

from marketmood.functions.numeric import bin_right_closed, finite_or_null, plain_decimal, to_double
from marketmood.functions.text import (
    extract_hashtags,
    join_tags,
    keyword_tokens,
    normalize_tags,
    only_words,
    split_clock,
    split_stored_tags,
    string_or_empty,
    text_length,
    tick_id,
)
from marketmood.functions.time import (
    account_age_at_least,
    account_age_days,
    format_timestamp,
    parse_timestamp,
    tick_timestamp,
    time_bucket,
    utc_date,
)

__all__ = [
    "account_age_at_least", "account_age_days", "bin_right_closed", "extract_hashtags", "finite_or_null",
    "format_timestamp", "join_tags", "keyword_tokens", "normalize_tags",
    "only_words", "parse_timestamp", "plain_decimal", "split_clock", "split_stored_tags",
    "string_or_empty", "text_length", "tick_id", "tick_timestamp", "time_bucket",
    "to_double", "utc_date",
]
