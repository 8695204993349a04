"""A synthetic four-recipe dataset, small enough to compute expected results by hand."""

from tests.support.tables import Tables, march_timestamp

INGREDIENT_CODES = [
    ("番茄", "T"),
    ("蕃茄", "T"),
    ("起司", "C"),
    ("黃瓜", "Q"),
    ("石頭", "S"),
    ("香料", None),
]


def recipe(recipe_id: int, likes: int, subcategory_id: int, *ingredients: str) -> dict:
    return {
        "doc_id": recipe_id,
        "recipe_id": recipe_id,
        "recipe_name": f"菜{recipe_id}",
        "subcategory_id": subcategory_id,
        "ingredients": [{"ingredient": name} for name in ingredients],
        "likes_text": str(likes),
        "views_text": "0",
    }


def build_recipe_tables(tables: Tables) -> Tables:
    """Add recipes 1-4 in descending popularity (1-3 contain tomato) and a user `old` who prefers recipe 2's style."""
    recipes = [
        recipe(1, 40, 60, "番茄", "香料"),
        recipe(2, 30, 61, "蕃茄", "小黃瓜"),
        recipe(3, 20, 62, "番茄", "起司", "小黃瓜"),
        recipe(4, 10, 60, "起司", "黃瓜醬"),
    ]
    tables.add("recipes_keyed", recipes)
    tables.add(
        "ingredient_codes",
        [{"ingredient": name, "food_code": code} for name, code in INGREDIENT_CODES],
    )
    tables.add(
        "recipe_themes", [{"recipe_id": recipe_id, "theme": 1} for recipe_id in (4, 2)]
    )
    return tables.add(
        "user_profiles",
        [
            {
                "user_id": "old",
                "styles": "['61']",
                "submitted": march_timestamp(5).date(),
            }
        ],
    )


def typed(event_id: int, user_id: str | None, text: str | None, day: int = 9) -> dict:
    return {
        "event_id": event_id,
        "user_id": user_id,
        "ts": march_timestamp(day),
        "kind": "text",
        "payload": text,
    }


def make_postback_event(
    event_id: int, user_id: str | None, token: str, day: int = 9
) -> dict:
    return typed(event_id, user_id, token, day) | {"kind": "postback"}


def form(event_id: int, user_id: str | None, *styles: str, day: int = 9) -> dict:
    pairs = [{"question": "style", "answer": style} for style in styles]
    return typed(event_id, user_id, None, day) | {"kind": "form", "form_pairs": pairs}


def make_photo_message(
    photo_id: int, user_id: str | None, *detection_lines: str, day: int = 9
) -> dict:
    log = "\r\n".join(["Predicted in 9 milli-seconds.", *detection_lines])
    return {
        "photo_id": photo_id,
        "user_id": user_id,
        "ts": march_timestamp(day),
        "detector_output": log,
    }
