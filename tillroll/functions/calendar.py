"""Calendar helpers: weekday order and date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday names in ISO order, as ``DayOfWeek`` holds them.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_position(col: Column) -> Column:
    """1 for Monday up to 7 for Sunday (0 for anything else): a sort key for weekday names."""
    return F.array_position(F.array(*[F.lit(d) for d in WEEKDAYS]), col)


def iso_year(ts: Column) -> Column:
    """The ISO-8601 week-numbering year of a timestamp."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")
