"""Schema-valid edge-case rows. All data is synthetic, including chat messages and malformed payloads."""

import json

from tests.support import pages
from tests.support.tables import march_timestamp

LARGEST, SMALLEST = 2**63 - 1, -(2**63)

# Strings that often expose bugs in serialization, trimming and null handling.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "\\N",
    "1.20",
    "#note",
    'say "hi", twice',
    '""',
    "back\\",
    '\\"',
    "tab\tbed",
    "two\nlines",
    "two\r\nlines",
    "lone\rreturn",
    "ends\n",
    "\ufeffmarked",
    "nul\0byte",
    "😀",
    "\uffee",
    "𩵚魠魚",
]

# Free text with brackets, numbers and a mix of Unicode categories.
EDGE_CASE_SENTENCES = [
    "蛋(大)和鹽(少許)巴",
    "（全形）Ａ１\u3000～。½",
    "(a\n)b(c\rd)e)(",
    "((((巢狀))",
    "測試番茄測試番茄ＯＫ茶ΣΑΣ",
    "e\u0301_²Ⅳ❤\ufe0f",
    "0 10 105 110 100200 1000000001 10001000 0012 1234567890123",
    "1.5.2 1/4/8 3.5/7 70% 1/2% 0.050%",
    "一匙一匙",
]

AMOUNTS = [
    "四分之一杯",
    "２００G",
    "少許",
    "約5克",
    "2~3顆",
    "1/0杯",
    "零分之一杯",
    "半",
    "兩顆",
    "一百零五克",
    "一百五克",
    "十二 顆",
    "一十顆",
    "3分之二杯(約)",
    "★1.5 ML!",
    ".5杯",
    "5.杯",
    "1杯.",
    "半分之一",
    "2½杯",
    "0克",
    "十",
    None,
]

LIST_LITERALS = [
    "[]",
    " [ '60' , \"61\", ] ",
    "['590', '60', '060', ' 61', 'x', '1234567890123456789']",
    "['60', '6",
    "['60', 61]",
    "['60', None]",
    "[['60']]",
    "('60',)",
    "['60'] x",
    "[,]",
    "",
    "{}",
    "__import__('os').getcwd()",
    r"""['1. it\'s', "2. \"so\"", '10. a\\n', '\\\\x41', '\x41番\n\r\t', '3. 4. 1/2杯(水)']""",
]

DICTIONARY_LITERALS = [
    "{}",
    "{'鹽': '1', '蛋': '2', '鹽': '3',}",
    "{'鹽': 1}",
    "{'鹽': None}",
    "{'鹽'}",
    "{'鹽': '1'",
    "[]",
    "{'a': {'b': 'c'}}",
    r"""{"it's": '\'', '}': '{', '蛋\xa0(大)': ': ,', '': ''}""",
]


def _assign_extreme_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [
        {id_column: LARGEST - index if index % 2 else SMALLEST + index, **row}
        for index, row in enumerate(rows)
    ]


def _crawl_pages() -> list[dict]:
    long_name = "長" * 120
    categories = [
        f"/categories/{suffix}"
        for suffix in ("9001", "9002/x", "9003", "x", "1234567890123456789")
    ]
    fetches = [
        (
            "keyed",
            "index",
            "/more",
            pages.render_keyed_index(
                pages.render_keyed_parent("<h3>\xa0家\n常 </h3>", *categories, "/"),
                pages.render_keyed_parent("<h3></h3>", categories[0]),
                pages.render_keyed_parent("no heading", "/categories/9004"),
            ),
        ),
        ("keyed", "index", "/empty", ""),
        (
            "keyed",
            "listing",
            "/categories/9001?page=1",
            pages.render_keyed_listing([90001, 90002, "x", 90003] * 5),
        ),
        (
            "keyed",
            "listing",
            "/categories/9001?page=3",
            pages.render_keyed_listing([90001]),
        ),
        (
            "keyed",
            "listing",
            "/categories/9001?page=999999999",
            pages.render_keyed_listing([90004]),
        ),
        (
            "keyed",
            "listing",
            "/categories/9001?page=02",
            pages.render_keyed_listing([90005]),
        ),
        ("keyed", "listing", "/categories/9001?page=2", None),
        ("keyed", "listing", "/categories/9003?page=1", ""),
        ("keyed", "listing", "/unlisted?page=1", pages.render_keyed_listing([90006])),
        (
            "keyed",
            "recipe",
            "/recipes/90001",
            pages.render_keyed_recipe("a &lt; b<!-- <p>no --> &#x756a;&copy <b>c < d"),
        ),
        ("keyed", "recipe", "/recipes/90002", pages.render_keyed_recipe()),
        (
            "keyed",
            "recipe",
            "/recipes/90002",
            pages.render_keyed_recipe(extra="<a data-gallery=recipe-imgs></a>"),
        ),
        (
            "keyed",
            "recipe",
            "/recipes/x",
            pages.render_keyed_recipe(
                "", extra="<script><span class=stat-content>9</script>"
            ),
        ),
        ("keyed", "recipe", "/blank", ""),
        ("keyed", "image", "/a.jpg", b""),
        ("keyed", "image", "/a.jpg", b"later"),
        (
            "flat",
            "index",
            "/more",
            pages.render_flat_index(
                {"/s/1": " \n", "/s/2": "a/b=c%\t", "/s/3": long_name, "/s/4": "007"}
            ),
        ),
        *[
            ("flat", "listing", f"/s/{number}?page=1", pages.render_flat_listing("abc"))
            for number in range(1, 5)
        ],
        (
            "flat",
            "recipe",
            "/recipes/a",
            pages.render_flat_recipe("測試番茄", "/one/same.jpg"),
        ),
        (
            "flat",
            "recipe",
            "/recipes/b",
            pages.render_flat_recipe("", "/two/same.jpg", []),
        ),
        ("flat", "recipe", "/recipes/c", pages.render_flat_recipe("x", "/folder/")),
        ("flat", "image", "/two/same.jpg", b"two"),
        ("flat", "image", "/one/same.jpg", b"one"),
        ("flat", "image", "/folder/", "an error page"),
        ("other", "recipe", "/recipes/a", pages.render_flat_recipe()),
        ("flat", "sitemap", "/map", "<p>"),
    ]
    return [
        pages.make_fetch_record(LARGEST - len(fetches) + index, *fetch)
        for index, fetch in enumerate(fetches, 1)
    ]


def _recipes_keyed() -> list[dict]:
    def make_ingredients(*names: str | None) -> list[dict]:
        return [{"ingredient": name, "amount": "1杯"} for name in names]

    text_columns = [
        "recipe_name",
        "description",
        "likes_text",
        "views_text",
        "image_url",
        "subcategory",
    ]
    rows = [
        {
            "recipe_id": -index,
            **dict.fromkeys(text_columns, text),
            "ingredients": make_ingredients(text),
            "steps": [text],
        }
        for index, text in enumerate(EDGE_CASE_STRINGS + EDGE_CASE_SENTENCES)
    ]
    rows += [
        {
            "recipe_id": LARGEST,
            "subcategory_id": LARGEST,
            "ingredients": make_ingredients("測試番茄", "【Ａ】測試蕃茄（大）", None),
        },
        {
            "recipe_id": LARGEST,
            "subcategory_id": 60,
            "ingredients": make_ingredients("測試番茄", "測試起司"),
            "steps": [None, ""],
        },
        {
            "recipe_id": SMALLEST,
            "subcategory_id": SMALLEST,
            "ingredients": [None, *make_ingredients("測試無碼")],
            "steps": [],
        },
        {
            "recipe_id": -100,
            "ingredients": [],
            "likes_text": "1.13",
            "views_text": "3.5萬次",
        },
        {
            "recipe_id": -101,
            "ingredients": [
                {"ingredient": "測試蕃茄", "amount": amount} for amount in AMOUNTS
            ],
        },
        {
            "recipe_id": -102,
            "ingredients": make_ingredients("測試起司"),
            "likes_text": "0",
            "views_text": "0.9  萬",
        },
        {
            "recipe_id": -103,
            "likes_text": "999,999,999,999.999999999999",
            "views_text": "999999999999.99999 萬",
        },
    ]
    return _assign_extreme_ids(
        "doc_id", [{"recipe_name": "菜", "url": "", **row} for row in rows]
    )


def _recipes_csv() -> list[dict]:
    defaults = {
        "recipe_name": "菜",
        "description": "好",
        "ingredients": "{}",
        "steps": "[]",
        "likes_text": "1",
    }
    rows = [
        {"recipe_name": text, "description": text, "steps": repr([text])}
        for text in EDGE_CASE_STRINGS + EDGE_CASE_SENTENCES + EDGE_CASE_SENTENCES
    ]
    rows += [{"steps": literal} for literal in LIST_LITERALS]
    rows += [{"ingredients": literal} for literal in DICTIONARY_LITERALS]
    rows += [{column: None} for column in defaults]
    rows = [
        {"recipe_id": -index // 2, "views_text": "1", **defaults, **row}
        for index, row in enumerate(rows)
    ]
    return _assign_extreme_ids("row_id", rows)


def _bot_events() -> list[dict]:
    def make_form_event(*pairs: tuple) -> dict:
        return {
            "kind": "form",
            "form_pairs": [
                pair and dict(zip(["question", "answer"], pair)) for pair in pairs
            ],
        }

    searches = [
        "測試番茄",
        "測試雙碼",
        "測試無碼",
        "測試缺貨",
        " 測試番茄",
        "",
        None,
        "美白",
        "小幫手",
    ]
    rows = [
        {"kind": "text", "user_id": user, "payload": text}
        for text in searches
        for user in ("", " ", None)
    ]
    rows += [
        {"kind": "postback", "user_id": text, "payload": text}
        for text in [*EDGE_CASE_STRINGS, None]
    ]
    rows += [
        {
            **make_form_event(("username", text), ("job", text), ("style", "61")),
            "user_id": text,
        }
        for text in EDGE_CASE_STRINGS
    ]
    rows += [
        {
            **make_form_event(
                None,
                ("age", None),
                (None, "x"),
                ("Age", "A9"),
                ("age", "A1"),
                ("age", "A2"),
            ),
            "user_id": " ",
        },
        {
            **make_form_event(
                ("style", "60"), ("style", "060"), ("style", "60\n"), ("style", "5")
            ),
            "user_id": "new",
        },
        {"kind": "form"},
    ]
    rows = _assign_extreme_ids(
        "event_id", [{"ts": march_timestamp(9, microsecond=7), **row} for row in rows]
    )
    return rows + rows[::3]


def _photo_messages() -> list[dict]:
    logs = [
        "Tomato: 99%\n3 milli-seconds.Carrot: 5%\r\nCheese:5%\r\r\nCabbage:   005%",
        "milli-seconds.\ntomato: 100%\nTomato: 9%\nmilli-seconds.\n: 5%\na:b: 5%\n \r: 1000%\nCarrot: 9% ",
        "milli-secondsX\nTomato: 9%",
        "milli-seconds.",
        "",
    ]
    rows = _assign_extreme_ids(
        "photo_id",
        [
            {"ts": march_timestamp(9), "image_bytes": b"", "detector_output": log}
            for log in logs
        ],
    )
    return rows + rows[:2]


def _topic_records() -> list[dict]:
    def make_result(**overrides) -> str:
        recipe = {
            "recipe_id": LARGEST,
            "recipe_name": '湯"😀',
            "subcategory_id": None,
            "extra": [1],
        }
        return json.dumps({"request_id": 7, "recipes": [{}, {**recipe, **overrides}]})

    results = [
        make_result(),
        f" {make_result()}\n",
        make_result()[:-1],
        make_result() + "x",
        make_result() * 2,
        f"[{make_result()}]",
        "null",
        "7",
        "",
        "{}",
        make_result().replace('"', "'"),
        make_result(recipe_id="1"),
        make_result(recipe_id=1.5),
        make_result(recipe_id=LARGEST + 1),
        make_result(recipe_id=True),
        make_result(recipe_name=5),
        make_result(image_url={}),
        make_result(image_url=None),
        '{"recipes": [{}]}',
        '{"request_id": "7", "recipes": [{}]}',
        '{"recipes": [{}, null]}',
        '{"recipes": [{}, 1]}',
        '{"recipes": {"recipe_id": 1}}',
        '{"recipes": [[{"recipe_id": 1}]]}',
    ]
    tokens = [
        "1_5",
        "007_1",
        "9" * 18 + "_3",
        "1" * 19 + "_1",
        "1_5\n",
        " 1_5",
        "1_0",
        "1_6",
        "１_5",
        "_5",
    ]
    payloads = {
        "results": results,
        "feedback": tokens,
        "searches": ["測試雙碼", "測試無碼", "美白", ""],
        "other": ["1_5"],
    }
    rows = [
        {"topic": topic, "msg_key": b"", "msg_value": text.encode()}
        for topic in payloads
        for text in payloads[topic]
    ]
    rows += [
        {"topic": "feedback", "msg_key": text.encode(), "msg_value": b"1_5"}
        for text in EDGE_CASE_STRINGS
    ]
    for data in (None, b"\xff", "湯".encode()[:2], b"\xed\xa0\x80", b"\xc0\x80"):
        rows += [
            {"topic": topic, "msg_key": data, "msg_value": texts[0].encode()}
            for topic, texts in payloads.items()
        ]
        rows += [
            {"topic": topic, "msg_key": b"U1", "msg_value": data} for topic in payloads
        ]
    return _assign_extreme_ids(
        "record_id",
        [{"ts": march_timestamp(1, 0, microsecond=1), **row} for row in rows],
    )


def _rating_log() -> list[dict]:
    rows = [
        (user, recipe, 5, march_timestamp(3, microsecond=123456))
        for user in EDGE_CASE_STRINGS
        for recipe in (LARGEST, SMALLEST)
    ]
    rows += [
        ("U", 1, 5, None),
        ("U", 1, 1, march_timestamp(2)),
        ("U", 1, 0, march_timestamp(3)),
        ("U", 1, None, march_timestamp(4)),
    ]
    rows += [
        ("U", 2, 1, None),
        ("U", 2, 4, None),
        ("U", 3, -2, march_timestamp(2)),
        ("U", 2**32 + 1, 7, march_timestamp(2)),
    ]
    rows += [
        ("only unrated", 1, 0, march_timestamp(2)),
        (None, None, None, None),
        ("", None, None, None),
    ]
    return [dict(zip(["user_id", "recipe_id", "rating", "ts"], row)) for row in rows]


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return the edge-case rows to append, keyed by table name."""
    codes = [
        ("測試番茄", "T1"),
        ("測試蕃茄", "T1"),
        ("測試蕃茄", "T2"),
        ("測試起司", "T2"),
        ("測試雙碼", "T1"),
    ]
    codes += [
        ("測試雙碼", "T2"),
        ("測試無碼", None),
        ("測試缺貨", ""),
        ("", "T1"),
        (None, "T1"),
    ]
    portions = [
        None,
        {"unit": None, "grams": 9.0},
        {"unit": "杯", "grams": 200.0},
        {"unit": "杯", "grams": 1.0},
    ]
    portions += [
        {"unit": "顆", "grams": None},
        {"unit": "顆", "grams": 50.0},
        {"unit": "", "grams": 2.0},
    ]
    words = [
        ("測試", 9),
        ("測試", 3),
        ("番茄測", -4),
        ("ＯＫ茶", 5),
        ("ΣΑΣ", 5),
        ("一匙", 7),
        (" 測試", 5),
        ("", 5),
    ]
    vectors = [
        [0.0, 0.0],
        [],
        None,
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [3.0],
        [-1.0, 0.5],
    ]
    vectors += [[1e-40, 1e-41], [3e38, -3e38], *[[1.0, 2.0]] * 14]
    return {
        "crawl_pages": _crawl_pages(),
        "recipes_keyed": _recipes_keyed(),
        "recipes_csv": _recipes_csv(),
        "recipe_themes": [
            {"recipe_id": recipe_id, "recipe_name": name, "theme": theme}
            for recipe_id, name, theme in [
                (SMALLEST, "😀", 0),
                (SMALLEST, "\uffee", 0),
                (-101, None, 1),
                (-9, "x", 5),
            ]
        ],
        "user_profiles": [
            {
                "user_id": user,
                "user_name": user,
                "styles": styles,
                "submitted": march_timestamp(8 + index % 3).date(),
            }
            for index, (user, styles) in enumerate(
                zip(
                    EDGE_CASE_STRINGS + EDGE_CASE_STRINGS[:3],
                    [*LIST_LITERALS, None] * 2,
                )
            )
        ],
        "bot_events": _bot_events(),
        "photo_messages": _photo_messages(),
        "topic_records": _topic_records(),
        "rating_log": _rating_log(),
        "ingredient_codes": [
            {"ingredient": name, "food_code": code} for name, code in codes
        ],
        "food_facts": [
            {"food_code": "T1", "kcal": 20.0, "fat": 0.0, "portions": portions},
            {"food_code": "T2"},
        ],
        "word_lists": [
            *[
                {"list_name": "dictionary", "word": word, "freq": frequency}
                for word, frequency in words
            ],
            *[
                {"list_name": "stop", "word": word}
                for word in ("\u3000", "測試 ", "巴")
            ],
            {"list_name": "other", "word": "番茄測試", "freq": 10**6},
        ],
        "embeddings": _assign_extreme_ids(
            "vec_id", [{"embedding": vector} for vector in vectors]
        ),
    }
