"""Reading lodgement times written in the two layouts assessors use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_LAYOUT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DAY_FIRST_LAYOUT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def parse_lodged(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' or 'DD/MM/YYYY HH:MM' to TIMESTAMP_NTZ; anything else is null.

    Impossible dates such as 30 February give null rather than an error.
    """
    c = F.col(col) if isinstance(col, str) else col

    def part(start: int, length: int) -> Column:
        # The layout test has fixed every field's position and digits.
        return F.substring(c, start, length).cast("int")

    iso = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    day_first = F.try_make_timestamp_ntz(part(7, 4), part(4, 2), part(1, 2), part(12, 2), part(15, 2), F.lit(0))
    return (
        F.when(c.rlike(ISO_LAYOUT), iso)
        .when(c.rlike(DAY_FIRST_LAYOUT), day_first)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


EPOCH = "1970-01-01 00:00:00"


def wall_micros(col: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less time, counted on the wall clock.

    The fields are read off the value and assembled as a UTC instant, so the result never
    depends on the session time zone, not even for wall-clock times that a zone skips when its
    clocks go forward.
    """
    c = F.col(col) if isinstance(col, str) else col
    instant = F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC")
    )
    return F.unix_micros(instant)


def from_wall_micros(micros: Column) -> Column:
    """The zone-less time ``micros`` microseconds after 1970-01-01 00:00 on the wall clock."""
    return F.lit(EPOCH).cast("timestamp_ntz") + F.make_dt_interval(secs=micros / F.lit(1_000_000))
