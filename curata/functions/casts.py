"""Lenient text-to-number casts.

CSV cells are text and batches are dirty.  The curation must never fail on a bad cell: a value
that does not read as a number becomes null and the row carries on.  Spark's ANSI mode makes a
plain ``cast`` throw, so these expressions test the text against the accepted grammar first and
only then use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends before a cast: ASCII control characters, space and DEL.
TRIMMED_CHARS = "".join(chr(i) for i in range(0x21)) + chr(0x7F)

# A decimal number with optional sign, fraction and exponent, optionally ending in f, F, d or D;
# or not-a-number and infinities in any case, with optional sign.
NUMBER_PATTERN = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?|(?i:nan|inf|infinity))$"
NOT_A_NUMBER = r"^[+-]?(?i:nan)$"
# An integer flag: sign, digits and an optional point with digits, or a point and digits.
FLAG_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def trim_controls(col: Column | str) -> Column:
    """Remove white space and control characters from both ends of a text column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(TRIMMED_CHARS))


def lenient_float(col: Column | str) -> Column:
    """Text to a 32-bit float, null when the text is not a number.

    Accepts decimal numbers (with exponent and an optional f/d suffix), NaN and infinities.  The
    value is rounded once, straight from the text to the nearest 32-bit float.
    """
    t = trim_controls(col)
    return (
        F.when(t.rlike(NOT_A_NUMBER), F.lit(float("nan")).cast("float"))  # a cast knows it only without a sign
        .when(t.rlike(NUMBER_PATTERN), t.try_cast("float"))
        .otherwise(F.lit(None).cast("float"))
    )


def lenient_int(col: Column | str) -> Column:
    """Text to a 32-bit integer, truncating any fraction, null when it is not a number.

    '1.9' gives 1, '.5' gives 0, ' 1 ' gives 1; 'yes', '1e2' and values outside the 32-bit
    range give null.
    """
    t = trim_controls(col)
    whole = F.substring_index(t, ".", 1)
    return (
        F.when(~t.rlike(FLAG_PATTERN), F.lit(None).cast("int"))
        .when(whole.isin("", "+", "-"), F.lit(0))
        .otherwise(whole.try_cast("int"))
    )
