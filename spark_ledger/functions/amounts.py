"""Parsing of amount text into exact decimals.

Amounts arrive as text. Three policies exist and each is a pure column expression:

- strict: NULL or '' is blank; a plain number (optional outer spaces, optional '-', digits,
  optional fraction, optional exponent) is its value; anything else is junk and the caller
  quarantines the row or cell;
- lenient: a cell that is exactly a plain number without spaces is its value, anything else 0;
- profile: the stricter shape used to count junk (no spaces, no exponent, '' counts as junk).

Values are rounded half-up to the target scale by Spark's decimal cast. Anchors are ``\\A`` and
``\\z`` because Java's ``$`` also matches before a trailing newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)

# Optional outer spaces, optional minus, digits, optional fraction, optional exponent.
STRICT_NUMBER = r"\A *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *\z"
# The same without spaces.
LENIENT_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
# Plain decimal text: optional minus, digits, optional fraction.
PROFILE_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def is_blank(col: Column) -> Column:
    return col.isNull() | (col == F.lit(""))


def strict_value(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """The value of a plain-number cell, NULL for blank or junk cells."""
    return F.when(col.rlike(STRICT_NUMBER), F.trim(col).try_cast(dtype))


def is_junk(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """True when the cell is neither blank nor a plain number that fits the type."""
    return ~is_blank(col) & strict_value(col, dtype).isNull()


def blank_as_zero(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Strict parse with blank as 0; junk gives NULL (callers quarantine those rows first)."""
    return F.when(is_blank(col), F.lit(0).cast(dtype)).otherwise(strict_value(col, dtype))


def blank_as_null(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Strict parse with blank as NULL; junk gives NULL (callers quarantine those rows first)."""
    return strict_value(col, dtype)


def trusted_value(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """The value of a cell already known to be blank or a plain number (its row passed
    :func:`any_junk`), without matching the pattern again; blank gives NULL."""
    return F.when(~is_blank(col), F.trim(col).try_cast(dtype))


def trusted_blank_as_zero(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """:func:`blank_as_zero` for a cell of a row that passed :func:`any_junk`."""
    return F.coalesce(F.trim(col).try_cast(dtype), F.lit(0).cast(dtype))


def lenient_value(col: Column, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Exact plain numbers without spaces keep their value; everything else is 0."""
    return F.coalesce(F.when(col.rlike(LENIENT_NUMBER), col.try_cast(dtype)), F.lit(0).cast(dtype))


def is_profile_junk(col: Column) -> Column:
    """Non-NULL text that is not plain decimal text ('' counts as junk)."""
    return col.isNotNull() & ~col.rlike(PROFILE_NUMBER)


# One cell of the row pattern: blank, or a plain number with optional outer spaces.
_CELL = r"(?: *-?[0-9]+(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)? *)?"
# Separator of the joined cells; a cell holding it cannot pass, as the field count would grow.
_SEP = "\u0001"


def any_junk(cols, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """True when any of the given amount columns holds junk.

    The cells are joined and matched by one regular expression (blank or plain number in every
    position), which is several times cheaper than one match per cell. Only a row holding an
    exponent or a run of 17 digits can still overflow the decimal type, so only such rows
    (``CASE`` evaluates the branch lazily) get the exact per-cell cast check.
    """
    cols = list(cols)
    joined = F.concat_ws(_SEP, *[F.coalesce(F.col(c), F.lit("")) for c in cols])
    row_pattern = r"\A(?:" + _CELL + _SEP + "){%d}" % (len(cols) - 1) + _CELL + r"\z"
    may_overflow = joined.rlike(r"[eE]|[0-9]{17}")
    exact = F.lit(False)
    for c in cols:
        exact = exact | is_junk(F.col(c), dtype)
    return ~joined.rlike(row_pattern) | F.when(may_overflow, exact).otherwise(F.lit(False))


def junk_columns(cols, dtype: DecimalType = AMOUNT_TYPE) -> Column:
    """Names of the columns holding junk, as an array (empty when the row is clean)."""
    return F.array_compact(F.array(*[F.when(is_junk(F.col(c), dtype), F.lit(c)) for c in cols]))
