"""Text tests on raw CSV cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when a cell is null or the empty string (a blank field)."""
    c = _c(col)
    return c.isNull() | (c == "")


def is_present(col: Column | str) -> Column:
    """True when a cell holds any text, white space included."""
    c = _c(col)
    return c.isNotNull() & (c != "")


def normalise_code(col: Column | str) -> Column:
    """Area codes as written vary in case and padding: trim and upper-case; blank becomes null."""
    t = F.upper(F.regexp_replace(_c(col), r"^\s+|\s+$", ""))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def uprn_form(col: Column | str) -> Column:
    """How a property reference is written: null, blank, padded, digits, zero_led or other."""
    c = _c(col)
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "blank")
        .when(c != F.regexp_replace(c, r"^\s+|\s+$", ""), "padded")
        .when(c.rlike(r"^[1-9][0-9]*$"), "digits")
        .when(c.rlike(r"^0[0-9]*$"), "zero_led")
        .otherwise("other")
    )


def quoted(name: str) -> str:
    """A column or table name as an identifier, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"
