"""Timestamp helpers. All tables store UTC as `timestamp_ntz`, so results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, timestamp_add, to_timestamp_ntz, unix_micros


def to_utc_ntz(timestamp: Column | str) -> Column:
    """Convert a `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(timestamp), to_timestamp_ntz(lit("1970-01-01"))
    )
