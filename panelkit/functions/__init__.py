"""Column-level rules: safe casts, validity bounds, rounding, guarded ratios."""

from panelkit.functions.validation import (
    collapse_blanks,
    fold_text,
    guarded_ratio,
    is_missing,
    non_negative_or_null,
    positive_or_null,
    round2,
    round_half_away,
    safe_double,
    safe_long,
    unicode_normalize,
    within_or_null,
)

__all__ = [
    "collapse_blanks",
    "fold_text",
    "guarded_ratio",
    "is_missing",
    "non_negative_or_null",
    "positive_or_null",
    "round2",
    "round_half_away",
    "safe_double",
    "safe_long",
    "unicode_normalize",
    "within_or_null",
]
