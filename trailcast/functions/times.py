"""Functions for UTC timestamps and Unix seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailcast.functions import ColumnOrName, as_column
from trailcast.functions.numbers import int_div

_UTC_TIME = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"
_SECONDS_PER_DAY = 86_400


def unix_time(text: ColumnOrName) -> Column:
    """Parse a timestamp formatted exactly like ``2021-03-01T08:15:00Z`` to Unix seconds, or null if invalid."""
    text = as_column(text)
    since_epoch = F.substring(text, 1, 19).try_cast("timestamp_ntz") - F.lit(
        "1970-01-01"
    ).cast("timestamp_ntz")
    return F.when(text.rlike(_UTC_TIME), since_epoch.cast("bigint"))


def utc_date(seconds: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(as_column(seconds) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(text: ColumnOrName) -> Column:
    """Extract the month (``yyyy-MM``) from a timestamp string accepted by ``unix_time``."""
    return F.substring(text, 1, 7)


def time_bin(
    seconds: ColumnOrName, min_time: int, max_time: int, bin_count: int
) -> Column:
    """Assign a timestamp to one of ``bin_count`` equal-width bins covering ``[min_time, max_time + 1)``.

    Bin edges are truncated to whole seconds, and a timestamp on an edge belongs to the later bin.
    """
    return int_div(
        bin_count * (as_column(seconds) - min_time + 1) - 1, max_time - min_time + 1
    ).cast("int")
