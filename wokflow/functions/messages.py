"""Build and parse the payloads exchanged between the chat bot, the message topics and the photo detector."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    concat,
    forall,
    from_json,
    get,
    lit,
    md5,
    regexp_extract,
    schema_of_variant,
    split,
    struct,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from wokflow.functions.arrays import bind

_FEEDBACK_TOKEN = r"\A([0-9]{1,18})_([1-5])\z"

# The detector prints this marker after its elapsed time, followed by one "label: NN%" line per detection.
_DETECTIONS_MARKER = r"milli-seconds\."
_DETECTION_LINE = r"\A([^:]++): *+([0-9]{1,3})%\r?\z"

# Parse text fields as variants; otherwise Spark would coerce numbers and objects to strings.
_RESULT_MESSAGE_SCHEMA = (
    "struct<request_id bigint,"
    " recipes array<struct<recipe_id bigint, recipe_name variant, subcategory_id bigint, image_url variant>>>"
)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input instead of inserting replacement characters."""
    return try_validate_utf8(data.cast("string"))


def feedback_token(recipe_id: Column, rating: int) -> Column:
    """Build the token sent back when a user taps a recipe card, such as `123_5`."""
    return concat(recipe_id.cast("string"), lit(f"_{rating}"))


def parse_feedback_token(token: Column) -> Column:
    """Parse a token into a struct of `recipe_id` and `rating`. Both are null unless the whole string is valid."""
    return struct(
        regexp_extract(token, _FEEDBACK_TOKEN, 1).try_cast("bigint").alias("recipe_id"),
        regexp_extract(token, _FEEDBACK_TOKEN, 2).try_cast("int").alias("rating"),
    )


def parse_detector_log(log: Column | str) -> Column:
    """Return the `(label, confidence)` entries of a detector log in order, or null if the marker is missing."""
    lines = split(get(split(log, _DETECTIONS_MARKER, 2), 1), "\n")
    return transform(
        F.filter(lines, lambda line: line.rlike(_DETECTION_LINE)),
        lambda line: struct(
            substring_index(line, ":", 1).alias("label"),
            regexp_extract(line, _DETECTION_LINE, 2).cast("int").alias("confidence"),
        ),
    )


def top_detection(detections: Column) -> Column:
    """Return the detection with the highest confidence (the first on a tie), or null if there are none."""

    def get_most_confident(entries: Column) -> Column:
        position = array_position(
            entries["confidence"], array_max(entries["confidence"])
        )
        return get(entries, position.cast("int") - 1)

    return bind(detections, get_most_confident)


def _is_text_or_null(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def parse_result_message(text: Column) -> Column:
    """Parse a recommendation message into a `(request_id, recipes)` struct; return null if any part is malformed."""
    # Spark's parser ignores trailing content after the first JSON value. Wrapping the text in an
    # envelope that must end with the text's checksum forces it to parse the entire input.
    checksum = md5(text)
    envelope = concat(lit('{"message":'), text, lit(',"seal":"'), checksum, lit('"}'))
    schema = f"message {_RESULT_MESSAGE_SCHEMA}, seal string, damaged string"
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damaged"}

    def extract_valid_message(parsed: Column) -> Column:
        has_valid_recipes = forall(
            parsed["message"]["recipes"],
            lambda item: item.isNotNull()
            & _is_text_or_null(item["recipe_name"])
            & _is_text_or_null(item["image_url"]),
        )
        is_valid = (
            parsed["damaged"].isNull()
            & (parsed["seal"] == checksum)
            & has_valid_recipes
        )
        return when(
            is_valid,
            parsed["message"].cast(_RESULT_MESSAGE_SCHEMA.replace("variant", "string")),
        )

    return bind(from_json(envelope, schema, options), extract_valid_message)
