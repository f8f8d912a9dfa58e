"""GTFS clock times as column expressions.

GTFS times are ``H:M:S`` text where the hour may pass 23 for trips that run
after midnight (``25:10:00``).  A value that does not begin with
digits:digits:digits parses to null, and so does one whose numbers are too
large for the result.  Parsing is per row; one bad value never affects the
rest of the column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLOCK_PATTERN = r"^([0-9]+):([0-9]+):([0-9]+)"


def _part(col: Column, idx: int) -> Column:
    return F.regexp_extract(col, CLOCK_PATTERN, idx).try_cast("bigint")


def clock_hours(col) -> Column:
    """Hours part of a GTFS clock time as int (may exceed 23), else null."""
    return _part(F.col(col) if isinstance(col, str) else col, 1).try_cast("int")


def clock_seconds(col) -> Column:
    """Seconds since service-day midnight: h*3600 + m*60 + s, else null."""
    c = F.col(col) if isinstance(col, str) else col
    minutes = F.try_add(F.try_multiply(_part(c, 1), F.lit(60)), _part(c, 2))
    return F.try_add(F.try_multiply(minutes, F.lit(60)), _part(c, 3))


def clock_interval(col) -> Column:
    """The clock time as a day-time interval, for interval arithmetic."""
    c = F.col(col) if isinstance(col, str) else col
    return F.make_dt_interval(F.lit(0), _part(c, 1).try_cast("int"),
                              _part(c, 2).try_cast("int"),
                              _part(c, 3).try_cast("decimal(18,6)"))


def is_clock_time(col) -> Column:
    """True when the text begins with digits:digits:digits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(CLOCK_PATTERN), F.lit(False))
