"""Convert Arabic numerals to Chinese, and parse ingredient amounts written in either notation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    when,
)

from wokflow.functions.arrays import bind
from wokflow.functions.text import WHITE_SPACE, strip_brackets, to_half_width

_ARABIC_DIGITS = "0123456789"
_CHINESE_DIGITS = "零一二三四五六七八九"

# The place-value unit that follows each digit of a twelve-digit integer.
_PLACE_UNITS = ["千", "百", "十", "億", "千", "百", "十", "萬", "千", "百", "十", ""]

# Regex replacements that convert a zero-padded twelve-digit integer to its spoken form. Applied in order.
_SPOKEN_FORM_RULES = [
    (
        "(.)" * len(_PLACE_UNITS),
        "".join(f"${place}{unit}" for place, unit in enumerate(_PLACE_UNITS, 1)),
    ),
    ("0[千百十]", "0"),  # Drop the unit after a zero.
    ("0000[億萬]", "0"),  # Drop the unit after a group of four zeros.
    (
        "0+([億萬]?)0*",
        r"$1\0",
    ),  # Collapse consecutive zeros into one, after the group's unit.
    (
        r"\A0?(?:1(?=十))?(.+?)0?\z",
        "$1",
    ),  # Trim zeros at both ends and shorten a leading 一十 to 十.
]

_NUMBER_OR_OTHER = r"[0-9]++/[0-9]++|[0-9]++(?:\.[0-9]++)?%?|[^0-9]++"

_NONZERO = "[一二三四五六七八九]"
_INTEGER = f"[0-9]++|{_NONZERO}百(?:零{_NONZERO}|{_NONZERO}十{_NONZERO}?)?|[二三四五六七八九]?十{_NONZERO}?|{_NONZERO}|零"
_QUANTITY = rf"(?:{_INTEGER})分之(?:{_INTEGER})|[0-9]++[./][0-9]++|{_INTEGER}|半|兩"
_DECORATION = r"[^\p{L}\p{N}.]*+"
_AMOUNT = rf"\A{_DECORATION}({_QUANTITY})(\p{{L}}*+){_DECORATION}\z"


def _spell_integer(digits: Column) -> Column:
    spoken_form = lpad(digits, len(_PLACE_UNITS), "0")
    for pattern, replacement in _SPOKEN_FORM_RULES:
        spoken_form = regexp_replace(spoken_form, pattern, replacement)
    return when(length(digits).between(2, len(_PLACE_UNITS)), spoken_form).otherwise(
        digits
    )


def _spell_number(number: Column) -> Column:
    prefix = (
        when(
            number.contains("/"),
            concat(_spell_integer(substring_index(number, "/", -1)), lit("分之")),
        )
        .when(number.endswith("%"), "百分之")
        .otherwise("")
    )
    integer = bind(regexp_extract(number, "[0-9]+", 0), _spell_integer)
    decimals = regexp_extract(number, r"\.[0-9]+", 0)
    return translate(
        concat(prefix, integer, decimals), _ARABIC_DIGITS + ".", _CHINESE_DIGITS + "點"
    )


def spell_numbers(text: Column | str) -> Column:
    """Spell out integers, decimals, fractions and percentages as Chinese numerals.

    For example: 105 -> 一百零五, 1.5 -> 一點五, 1/4 -> 四分之一, 70% -> 百分之七十.
    Integers longer than twelve digits are converted digit by digit.
    """
    tokens = regexp_extract_all(text, lit(_NUMBER_OR_OTHER), 0)
    converted = transform(
        tokens,
        lambda token: when(
            F.ascii(token).between(ord("0"), ord("9")), _spell_number(token)
        ).otherwise(token),
    )
    return array_join(converted, "")


def _parse_numeral(number: Column) -> Column:
    """Parse ASCII digits, or a Chinese numeral up to 999, as a double."""
    digits = translate(number, _CHINESE_DIGITS + "兩", _ARABIC_DIGITS + "2")

    def get_digit(pattern: str) -> Column:
        return coalesce(regexp_extract(digits, pattern, 1).try_cast("double"), lit(0.0))

    tens = when(digits.startswith("十"), 1.0).otherwise(get_digit("([1-9])十"))
    return coalesce(
        digits.try_cast("double"),
        get_digit("([1-9])百") * 100 + tens * 10 + get_digit(r"([1-9])\z"),
    )


def _parse_quantity(number: Column) -> Column:
    fraction = regexp_replace(
        replace(number, lit("半"), lit("1/2")), r"\A(.+)分之(.+)", "$2/$1"
    )
    return bind(
        transform(split(fraction, "/"), _parse_numeral),
        lambda terms: try_divide(terms[0], coalesce(get(terms, 1), lit(1.0))),
    )


def parse_amount(amount: Column | str) -> Column:
    """Parse an amount such as 四分之一杯 or ２００G into a struct of `quantity` and lowercase `unit`.

    Return null for vague amounts (少許), ranges, estimates and zero denominators.
    """

    def parse_normalized(text: Column) -> Column:
        unit = lower(regexp_extract(text, _AMOUNT, 2))
        value = bind(
            regexp_extract(text, _AMOUNT, 1),
            lambda number: when(number != "", _parse_quantity(number)),
        )
        return bind(
            value,
            lambda qty: when(
                qty.isNotNull(), struct(qty.alias("quantity"), unit.alias("unit"))
            ),
        )

    return bind(
        regexp_replace(strip_brackets(to_half_width(amount)), f"{WHITE_SPACE}+", ""),
        parse_normalized,
    )
