"""Validation rules as Spark Column expressions.

Every rule replaces a bad *value* with NULL; none drops a row.  All rules are
built from JVM-side functions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain integer text: optional blanks, optional minus sign, digits only.
_INTEGER_TEXT = r"^\s*-?[0-9]+\s*$"
# A plain decimal text: digits with an optional point and exponent.
_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str) -> Column:
    """Round a double to the nearest integer, halves away from zero (2.5 -> 3, -2.5 -> -3).

    Spark's ``round`` uses HALF_UP on the exact binary value, which is the
    half-away-from-zero rule.  NaN and infinity pass through unchanged.
    """
    return F.round(_col(c))


def safe_long(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Cast to a 64-bit integer, giving NULL instead of an error.

    Fractional numbers are first rounded half away from zero; NaN, infinity
    and values outside the 64-bit range give NULL.  Texts must be plain
    integers (``' 12 '`` -> 12, ``'12.7'`` -> NULL).  Pass ``dtype`` (the
    column's type) so integral columns skip the double round trip.
    """
    c = _col(c)
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("long")
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(_INTEGER_TEXT), F.trim(c).try_cast("long"))
    rounded = round_half_away(c.cast("double"))
    return F.when(rounded < 2.0**63, rounded.try_cast("long"))


def safe_double(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Cast to a double, giving NULL for failures and for NaN.

    Pass ``dtype`` (the column's type) for texts: they must be plain decimal numbers as
    a whole (``'5.5'``, ``' 1e3 '``), so ``'5.5*'``, ``'1.5d'``, ``'NaN'`` and ``'0x1p3'`` give NULL.
    """
    c = _col(c)
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(_DECIMAL_TEXT), F.trim(c).try_cast("double"))
    v = c.try_cast("double")
    return F.when(~F.isnan(v), v)


def positive_or_null(c: Column | str) -> Column:
    """Keep values greater than zero; zero, negatives, NULL and NaN give NULL."""
    c = _col(c)
    return F.when(c > 0, c)


def non_negative_or_null(c: Column | str, is_float: bool = False) -> Column:
    """Keep values of at least zero; negatives, NULL and (for doubles) NaN give NULL."""
    c = _col(c)
    cond = c >= 0
    if is_float:
        cond = cond & ~F.isnan(c)
    return F.when(cond, c)


def within_or_null(c: Column | str, low: float, high: float) -> Column:
    """Keep double values in the closed range [low, high]; NaN and NULL give NULL."""
    c = _col(c)
    return F.when(~F.isnan(c) & c.between(low, high), c)


def round2(c: Column | str) -> Column:
    """Round a double to two decimals as ``round(x * 100) / 100``, halves away from zero.

    Rounding the scaled double (rather than ``round(x, 2)``) makes 201/200
    give 1.0, like the quotient's binary value 1.00499...
    """
    return F.round(_col(c) * 100) / 100


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as doubles, rounded to two decimals, only when ``den > 0``.

    A NULL numerator, or a denominator that is NULL, zero or negative, gives NULL.
    """
    num, den = _col(num), _col(den)
    return F.when((den > 0) & num.isNotNull(), round2(num.cast("double") / den.cast("double")))


def is_missing(c: Column | str, is_float: bool = False) -> Column:
    """True when a value is NULL or (for doubles) NaN."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_float else c.isNull()


def _normalizer(form: str):
    @F.pandas_udf(T.StringType())
    def normalize(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: unicodedata.normalize(form, t) if isinstance(t, str) else None)

    return normalize


def unicode_normalize(c: Column | str, form: str = "NFC") -> Column:
    """Unicode normal form (NFC, NFD, NFKC or NFKD) of a text column.

    Spark has no built-in normaliser, so this is a vectorised pandas UDF.  Apply
    it to distinct labels or names, not to whole fact tables.
    """
    if form not in ("NFC", "NFD", "NFKC", "NFKD"):
        raise ValueError(f"unknown Unicode normal form {form!r}")
    return _normalizer(form)(_col(c))


def collapse_blanks(c: Column | str) -> Column:
    """Trim a text and collapse inner runs of white space to one blank."""
    return F.trim(F.regexp_replace(_col(c), r"\s+", " "))


def fold_text(c: Column | str) -> Column:
    """Fold a label for variant matching: NFD, drop combining marks, lower case, trim and collapse blanks."""
    stripped = F.regexp_replace(unicode_normalize(c, "NFD"), r"\p{M}+", "")
    return collapse_blanks(F.lower(stripped))
