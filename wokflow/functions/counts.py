"""Parsers for display-formatted like and view counts, such as `1,234`, `1.2` or `3.5 萬次瀏覽`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    floor,
    lit,
    regexp_extract,
    replace,
    substring_index,
    when,
)

_NUMBER_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,12})?\z"


def _count(text: Column, in_ten_thousands: Column) -> Column:
    # Use decimal arithmetic: in floating point, 1.13 x 10,000 would floor to 11299 instead of 11300.
    number = regexp_extract(replace(text, lit(",")), _NUMBER_PATTERN, 0).try_cast(
        "decimal(24,12)"
    )
    return floor(number * when(in_ten_thousands, 10_000).otherwise(1)).cast("bigint")


def parse_likes(text: Column) -> Column:
    """Parse a like count, or return null if invalid. A decimal point indicates units of 10,000."""
    return _count(text, text.contains("."))


def parse_views(text: Column) -> Column:
    """Parse the first token as a view count (null if invalid), scaling by 10,000 if the second starts with 萬."""
    return _count(substring_index(text, " ", 1), text.rlike(r"\A[^ ]*+ 萬"))


def popularity(likes_text: Column, views_text: Column) -> Column:
    """Return the sum of likes and views, or null if either cannot be parsed."""
    return parse_likes(likes_text) + parse_views(views_text)
