"""Column expressions on document text, shared by the operators that run entirely in the JVM."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    struct,
    translate,
    xxhash64,
    zip_with,
)

from wokflow.functions.arrays import bind

# A word is a run of anything but ASCII whitespace. Java's \S matches exactly that, faster than an explicit class.
WORD = r"\S+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def document_id() -> Column:
    return col("doc_id").cast("long")


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared by different texts."""
    return struct(
        document_id().alias("doc_id"), xxhash64(text_or_empty()).alias("variant")
    )


def extract_words(text: Column, pattern: str = WORD) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous spans, as structs of `start` and exclusive `end`."""

    def build_spans(values: Column) -> Column:
        def find_bounds(step: int) -> Column:
            return F.filter(
                values,
                lambda value, index: ~get(values, index + step).eqNullSafe(
                    value + step
                ),
            )

        return zip_with(
            find_bounds(-1),
            find_bounds(1),
            lambda low, high: struct(low.alias("start"), (high + 1).alias("end")),
        )

    return bind(positions, build_spans)
