"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from memberflow.presets import MISSING_TOKENS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Null when the text equals a missing-value token exactly (case and blanks count)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def contains_keyword(text: str | Column, keyword: str) -> Column:
    """True when the lower-cased text contains ``keyword``; false for null text."""
    return F.coalesce(F.lower(_col(text)).contains(keyword.lower()), F.lit(False))


def null_count(cols: Iterable[str | Column]) -> Column:
    """Number of nulls among ``cols`` as an int."""
    parts = [_col(c).isNull().cast("int") for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def non_null_count(cols: Iterable[str | Column]) -> Column:
    parts = [_col(c).isNotNull().cast("int") for c in cols]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Grouping, currency and percent marks, and white space, dropped before reading a decimal.
DECIMAL_NOISE = r"[,$%\s]"
# Everything that is not a word character (Unicode letters, digits and underscore).
NON_WORD = r"(?U)[^\w]"


# The characters DECIMAL_NOISE matches, for a character-by-character delete.
_NOISE_CHARS = ",$% \t\n\r\f\u000b"


def decimal_text(c: str | Column) -> Column:
    """Metric text with grouping, currency, percent marks and blanks removed."""
    return F.translate(_col(c), _NOISE_CHARS, "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the cleaned text reads as a decimal number; null for null input."""
    return decimal_text(c).rlike(DECIMAL_PATTERN)


def clean_decimal(c: str | Column, name: str, fail: bool = True) -> Column:
    """Read metric text as a double, keeping decimals and signs; null becomes 0.

    With ``fail`` a non-numeric remainder aborts the job, otherwise it is null.
    """
    c = _col(c)
    cleaned = decimal_text(c)
    value = F.coalesce(cleaned.try_cast("double"), F.lit(0.0))
    bad = F.lit(None)
    if fail:
        bad = F.raise_error(F.concat(F.lit(f"non-numeric value in {name}: "), c))
    return F.when(c.isNull(), F.lit(0.0)).when(cleaned.rlike(DECIMAL_PATTERN), value).otherwise(bad.cast("double"))


def clean_strip_integer(c: str | Column, name: str, fail: bool = True) -> Column:
    """Keep only word characters and read the rest as an integer; null becomes 0.

    ``'2.47'`` becomes 247 and ``'-4'`` becomes 4: every non-word character is deleted.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, NON_WORD, "")
    as_int = stripped.try_cast("bigint")
    bad = c.isNotNull() & ~stripped.rlike(r"^[0-9]+$")
    value = F.coalesce(as_int, F.lit(0).cast("bigint"))
    if fail:
        msg = F.concat(F.lit(f"non-integer value in {name}: "), c)
        return F.when(bad | (c.isNotNull() & as_int.isNull()),
                      F.raise_error(msg).cast("bigint")).otherwise(value)
    return F.when(bad, F.lit(None).cast("bigint")).otherwise(value)


def map_values(c: str | Column, mapping: dict, value_type: str | None = None) -> Column:
    """Recode through a dictionary; unmapped values and null become null."""
    c = _col(c)
    out = None
    for k, v in mapping.items():
        cond = c == F.lit(k)
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    if out is None:
        out = F.lit(None)
    return out.cast(value_type) if value_type else out
