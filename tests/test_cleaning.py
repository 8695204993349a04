"""Test column expressions against known examples and a pure-Python reference on random input."""

import random

import pytest
from pyspark.sql.functions import lit, to_json

from tests.plain import text as plain
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import apply_column_function, assert_same_rows
from wokflow.functions import arrays, counts, literals, numerals, text, urls
from wokflow.plans import cleaning

EXAMPLES = {
    text.to_half_width: {"Ａ１（蛋）\u3000～。½": "A1(蛋) ~。½", None: None},
    text.strip_brackets: {"蛋(大)和鹽(少許)巴": "蛋巴", "(a\n)b(c\rd)": "(a\n)b"},
    text.strip_characters: {"番茄 2顆, OK_½!": "番茄顆_½"},
    text.strip_step_number: {
        "1. 切丁": "切丁",
        "10. 2. 上桌": "2. 上桌",
        "1.5杯": "1.5杯",
    },
    text.clean_ingredient_name: {
        "【Ａ】雞蛋（大）": "雞蛋",
        "糖100g": "糖",
        "BBQ": None,
        "(A)蛋(小)": None,
    },
    text.tidy: {"\xa0 湯\n麵 好\u3000": "湯麵 好", " ": ""},
    text.parse_id: {"007": 7, "1" * 19: None, "-1": None, "1\n": None},
    counts.parse_likes: {
        "1,234": 1234,
        "1.2": 12000,
        "1.13": 11300,
        "0": 0,
        "n/a": None,
        " 1": None,
    },
    counts.parse_views: {
        "3.5 萬次": 35000,
        "2 萬": 20000,
        "8,765 次": 8765,
        "3.5萬次": None,
    },
    literals.decode_list: {
        "['60', \"61\"]": ["60", "61"],
        "[]": [],
        "[oops": None,
        r"['\U0001f600']": ["😀"],
    },
    numerals.spell_numbers: {
        "0 10 105 110 200 100200": "零 十 一百零五 一百一十 二百 十萬零二百",
        "1.5杯1/4匙70%": "一點五杯四分之一匙百分之七十",
    },
    numerals.parse_amount: {
        "四分之一杯": {"quantity": 0.25, "unit": "杯"},
        "２００G": {"quantity": 200.0, "unit": "g"},
        "少許": None,
    },
    urls.page_number: {"/a?page=12": 12, "/a?page=012": None, "/a?page=1&b": None},
    urls.last_segment: {"https://flat.example/a/b.jpg": "b.jpg", "/a/": ""},
}


def _random_texts(tokens, max_tokens: int, count: int = 4_000) -> list[str]:
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_matches_examples(spark, function):
    assert apply_column_function(spark, function, EXAMPLES[function]) == list(
        EXAMPLES[function].values()
    )


def test_strip_functions_respect_options(spark):
    assert apply_column_function(
        spark,
        lambda value: text.strip_brackets(value, greedy=False),
        ["蛋(大)和鹽(少許)巴"],
    ) == ["蛋和鹽巴"]
    assert apply_column_function(
        spark, lambda value: text.strip_characters(value, False, False), ["茶 2, OK!"]
    ) == ["茶2OK"]


def test_duplicate_ingredient_keeps_first_position_and_last_amount(spark):
    amounts = lit(["1匙", "2顆", "少許"])
    (ingredients_json,) = apply_column_function(
        spark,
        lambda names: to_json(arrays.ingredient_map(names, amounts)),
        [list("鹽蛋鹽油")],
        "array<string>",
    )
    assert ingredients_json == '{"鹽":"少許","蛋":"2顆"}'


def test_clean_ingredient_name_matches_reference(spark):
    names = _random_texts("()（）【】\n\r蛋Ａa1_½ 😀", 12)
    assert apply_column_function(spark, text.clean_ingredient_name, names) == list(
        map(plain.clean_name, names)
    )


def test_spell_numbers_matches_reference(spark):
    texts = _random_texts("0000011259", 14) + _random_texts("0012./%克", 14)
    assert apply_column_function(spark, numerals.spell_numbers, texts) == list(
        map(plain.spell_numbers, texts)
    )


def test_parse_amount_matches_reference(spark):
    amounts = _random_texts([*"零一二五十百半兩012./克G ~(", "分之"], 6, count=20_000)
    amounts += [f"{plain.spell_integer(str(number))}克" for number in range(1_100)]
    parsed = apply_column_function(spark, numerals.parse_amount, amounts)
    assert [tuple(pair.values()) if pair else (None, None) for pair in parsed] == list(
        map(plain.parse_amount, amounts)
    )


def test_list_serialization_round_trip(spark):
    items = _random_texts(
        [
            "\\",
            "'",
            '"',
            "x41",
            "u",
            "n",
            "\n",
            "\x07",
            "\xa0",
            ", ",
            "]",
            "😀",
            "\U000e0001",
        ],
        6,
    )
    lists = [items[start : start + start % 4] for start in range(len(items))] + [
        EDGE_CASE_STRINGS
    ]
    assert apply_column_function(spark, literals.decode_list, map(repr, lists)) == lists
    encoded = apply_column_function(spark, literals.encode_list, lists, "array<string>")
    assert list(map(plain.decode_list, encoded)) == lists


def test_long_strings_are_not_truncated(spark):
    size = 200_000
    assert apply_column_function(spark, text.strip_brackets, ["(" * size]) == [
        "(" * size
    ]
    assert apply_column_function(
        spark, text.trim_white_space, [f"a{' ' * size}b "]
    ) == [f"a{' ' * size}b"]
    assert apply_column_function(
        spark, literals.decode_list, [repr(["a\n"] * size)]
    ) == [["a\n"] * size]
    assert apply_column_function(spark, numerals.spell_numbers, ["12克" * size]) == [
        "十二克" * size
    ]


def test_decodes_large_dictionary_with_duplicate_keys(spark):
    literal = (
        "{"
        + ", ".join(f"'{index * 7 % 60_001}': '{index}'" for index in range(100_000))
        + "}"
    )
    pairs = plain.decode_dictionary(literal)
    expected = {"names": list(pairs), "amounts": list(pairs.values())}
    assert apply_column_function(spark, literals.decode_dictionary, [literal]) == [
        expected
    ]


def test_decode_recipe_literals_matches_reference(spark, tables):
    expected = []
    for row in tables.rows("recipes_csv"):
        pairs = plain.decode_dictionary(row["ingredients"])
        names, amounts = (
            (None, None) if pairs is None else (list(pairs), list(pairs.values()))
        )
        decoded = dict(
            ingredient_names=names,
            ingredient_amounts=amounts,
            step_texts=plain.decode_list(row["steps"]),
        )
        expected.append(
            {"row_id": row["row_id"], "recipe_id": row["recipe_id"], **decoded}
        )
    assert_same_rows(cleaning.decode_recipe_literals(spark, tables.folder), expected)


def test_spells_out_numerals_in_every_step(spark, tables):
    expected = [
        {
            "doc_id": row["doc_id"],
            "pos": pos,
            "spelled": step and plain.spell_numbers(step),
        }
        for row in tables.rows("recipes_keyed")
        for pos, step in enumerate(row["steps"] or [], 1)
    ]
    assert_same_rows(cleaning.spell_numerals(spark, tables.folder), expected)
