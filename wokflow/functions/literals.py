"""Encode and decode lists and dictionaries of strings stored as Python-style literals, such as `['60', '590']`.

Literals are validated with a regex and parsed by Spark's JSON parser. They are never evaluated as code.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    decode,
    from_json,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from wokflow.functions.arrays import bind, zip_ingredients

_HEX = "[0-9a-fA-F]"
_ESCAPE = rf"\\(?:x{_HEX}{{2}}|u{_HEX}{{4}}|U00(?:0{_HEX}|10){_HEX}{{4}}|[^xuU])"
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\n\r]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_ITEM = rf"(?:{_STRING})\s*+"
_LIST = rf"\A\s*+\[\s*+(?:{_ITEM}(?:,\s*+|(?=\])))*+\]\s*+\z"
_DICTIONARY = rf"\A\s*+\{{\s*+(?:{_ITEM}:\s*+{_ITEM}(?:,\s*+|(?=\}})))*+\}}\s*+\z"

# Escapes that JSON lacks or interprets differently, with their JSON equivalents. Applied in order.
_JSON_ESCAPES = [
    (r"""\\\\|\\(?![abfnrtvxuU'"])""", r"\\u005c"),
    (r"\\x", r"\\u00"),
    (r"\\a", r"\\u0007"),
    (r"\\v", r"\\u000b"),
    (r"\\U0000", r"\\u"),
]


def _expand_wide_escape(piece: Column) -> Column:
    character = decode(unhex(substring(piece, 3, 8)), "UTF-32")
    return when(
        piece.startswith("\\U"), concat(character, substr(piece, lit(11)))
    ).otherwise(piece)


def _to_json_escapes(text: Column) -> Column:
    rewritten = text
    for pattern, replacement in _JSON_ESCAPES:
        rewritten = regexp_replace(rewritten, pattern, replacement)
    rewritten = array_join(
        transform(split(rewritten, r"(?=\\U)"), _expand_wide_escape), ""
    )
    return when(text.contains("\\"), rewritten).otherwise(text)


def _extract_strings(literal: Column, pattern: str) -> Column:
    """Return the literal's decoded strings in order, or null unless the whole literal matches `pattern`."""
    quoted = array_join(regexp_extract_all(literal, lit(_STRING), 0), ",")
    as_json = bind(concat(lit("["), quoted, lit("]")), _to_json_escapes)
    options = {"allowSingleQuotes": "true", "allowUnquotedControlChars": "true"}
    return when(literal.rlike(pattern), from_json(as_json, "array<string>", options))


def decode_list(literal: Column) -> Column:
    """Parse a list literal into an array of strings; return null if it is truncated or otherwise invalid."""
    return _extract_strings(literal, _LIST)


def decode_dictionary(literal: Column) -> Column:
    """Parse a dictionary of strings into a struct of `names` (keys) and `amounts` (values); return null if invalid."""

    def split_pairs(strings: Column) -> Column:
        keys = F.filter(strings, lambda _, index: index % 2 == 0)
        values = F.filter(strings, lambda _, index: index % 2 == 1)
        return when(strings.isNotNull(), zip_ingredients(keys, values))

    return bind(_extract_strings(literal, _DICTIONARY), split_pairs)


def _quote(item: Column) -> Column:
    for character, escape in [
        ("\\", "\\\\"),
        ("'", "\\'"),
        ("\n", "\\n"),
        ("\r", "\\r"),
        ("\0", "\\x00"),
    ]:
        item = replace(item, lit(character), lit(escape))
    return concat(lit("'"), item, lit("'"))


def encode_list(items: Column | str) -> Column:
    """Serialize `items` as a list literal. This is the inverse of `decode_list`."""
    return concat(lit("["), array_join(transform(items, _quote), ", "), lit("]"))


def encode_dictionary(keys: Column, values: Column) -> Column:
    """Build a literal for `decode_dictionary`, skipping null keys and writing null values as empty strings."""

    def format_entry(key: Column, value: Column) -> Column:
        return concat(_quote(key), lit(": "), _quote(coalesce(value, lit(""))))

    return concat(
        lit("{"), array_join(zip_with(keys, values, format_entry), ", "), lit("}")
    )
