"""Column-level rules and scalar functions; all are native Spark expressions."""

from lakegate.functions.rules import (
    digit_key,
    int_in_range,
    non_blank,
    parse_ymd_date,
    strip_unicode,
    valid_ymd_date,
)
from lakegate.functions.jsonvalue import with_json_fields
from lakegate.functions.text import lexicon_score, normalize_sentiment_label, score_to_label

__all__ = [
    "digit_key",
    "int_in_range",
    "non_blank",
    "parse_ymd_date",
    "strip_unicode",
    "valid_ymd_date",
    "with_json_fields",
    "lexicon_score",
    "normalize_sentiment_label",
    "score_to_label",
]
