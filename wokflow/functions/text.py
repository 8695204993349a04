"""Cleaning functions for Traditional Chinese recipe text. All regexes run in linear time."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

WHITE_SPACE = r"\p{IsWhite_Space}"

# The ideographic space and the full-width forms of printable ASCII, with their half-width equivalents.
_FULL_WIDTH = "\N{IDEOGRAPHIC SPACE}" + "".join(map(chr, range(0xFF01, 0xFF5F)))
_HALF_WIDTH = " " + "".join(map(chr, range(0x21, 0x7F)))


def to_half_width(text: Column | str) -> Column:
    """Convert only full-width ASCII forms to half-width. Unlike NFKC, this preserves `½` and `。`."""
    return translate(text, _FULL_WIDTH, _HALF_WIDTH)


def strip_brackets(
    text: Column | str, brackets: str = "()", greedy: bool = True
) -> Column:
    """Remove bracketed text within each line, preserving unmatched brackets.

    Greedy matching spans from a line's first opening bracket to its last closing bracket. Non-greedy
    matching spans from each opening bracket to the next closing bracket.
    """
    opening, closing = (f"\\x{{{ord(bracket):x}}}" for bracket in brackets)
    content = r"[^\n]*" if greedy else rf"[^{closing}\n]*+"
    # The second alternative consumes and restores an unclosed span, to avoid rescanning it from each bracket.
    return regexp_replace(
        text, f"{opening}{content}{closing}|({opening}{content})", "$1"
    )


def strip_characters(
    text: Column | str, latin: bool = True, digits: bool = True
) -> Column:
    """Keep only Unicode letters, numbers and `_`. `latin` and `digits` also remove ASCII letters and digits."""
    removal_class = (
        r"[^\p{L}\p{N}_]" + ("A-Za-z" if latin else "") + ("0-9" if digits else "")
    )
    return regexp_replace(text, f"[{removal_class}]+", "")


def delete_characters(text: Column | str, characters: str) -> Column:
    return translate(text, characters, "")


def trim_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` only handles U+0020."""
    return regexp_replace(
        text, rf"\A{WHITE_SPACE}++|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z", ""
    )


def tidy(text: Column | str) -> Column:
    """Remove the line feeds and surrounding whitespace left by page layout."""
    return trim_white_space(delete_characters(text, "\n"))


def clean_ingredient_name(name: Column) -> Column:
    """Strip bracketed notes, symbols and ASCII alphanumerics from a user-entered name; return null if left empty."""
    cleaned = strip_characters(
        strip_brackets(strip_brackets(to_half_width(name)), "【】")
    )
    # Fast path: most names contain only CJK ideographs, and one match is much cheaper than four replacements.
    is_cjk_only = name.rlike(r"\A[\u4e00-\u9fa5]++\z")
    return when(is_cjk_only, name).otherwise(get(array_remove(array(cleaned), ""), 0))


def split_amount_and_name(line: Column | str) -> Column:
    """Split a line such as `2 g 鹽(細)` into a struct of `amount` and `name` (last word), dropping bracketed notes."""
    words = trim(
        regexp_replace(
            strip_brackets(to_half_width(line), greedy=False), f"{WHITE_SPACE}+", " "
        )
    )
    name = substring_index(words, " ", -1)
    return struct(
        regexp_extract(words, r"\A(.*) ", 1).alias("amount"), name.alias("name")
    )


def number_steps(steps: Column | str) -> Column:
    """Prefix each step with its position: `1. `, `2. ` and so on."""
    return transform(
        steps, lambda step, index: concat((index + 1).cast("string"), lit(". "), step)
    )


def strip_step_number(step: Column | str) -> Column:
    return regexp_replace(step, r"\A[0-9]+\. ", "")


def parse_id(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits, which always fit in a bigint; return null for any other input."""
    return regexp_extract(text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
