"""Date and time expressions for `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(timestamp: str) -> Column:
    """Build a `timestamp_ntz` literal from a string such as '2017-11-09 15:30:00'."""
    return F.lit(timestamp).cast("timestamp_ntz")


def epoch_seconds(time_col: str) -> Column:
    """Return whole seconds since 1970-01-01.

    Subtracting two `timestamp_ntz` values avoids the session time zone conversion in
    `unix_timestamp`, which is off by an hour around daylight saving transitions.
    """
    return (F.col(time_col) - moment("1970-01-01 00:00:00")).cast("long")


def hour_start(time_col: str) -> Column:
    """Truncate a timestamp to the hour, preserving `timestamp_ntz` (unlike `date_trunc`)."""
    midnight = F.col(time_col).cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time_col))


def hour_and_day(time_col: str = "click_time") -> dict[str, Column]:
    """Return `hour` (of day) and `day` (of month) expressions for `withColumns`."""
    return {"hour": F.hour(time_col), "day": F.dayofmonth(time_col)}
