"""Build and parse URLs for the crawled sites."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    regexp_extract,
    split,
    substring_index,
)

_PAGED_URL = r"(?s)\A(.*)\?page=([1-9][0-9]{0,8})\z"


def absolute_url(base: str | Column, href: Column) -> Column:
    return concat(lit(base), href)


def path_segment(href: Column, position: int) -> Column:
    """The segment at `position`, from 1, of a path such as `/categories/60`; null if there is none."""
    return get(split(href, "/"), position)


def last_segment(url: Column | str) -> Column:
    return substring_index(url, "/", -1)


def page_url(listing_url: Column | str, page: Column) -> Column:
    return concat(listing_url, lit("?page="), page.cast("string"))


def extract_listing_url(url: Column | str) -> Column:
    """Return the part of a paginated URL before `?page=N`."""
    return regexp_extract(url, _PAGED_URL, 1)


def page_number(url: Column | str) -> Column:
    """Return the page number of a URL ending in `?page=N`, or null for any other URL."""
    return regexp_extract(url, _PAGED_URL, 2).try_cast("int")
