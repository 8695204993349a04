"""Tests for personalised search, using a catalog small enough to verify rankings by hand."""

import itertools
import json
import random
from pathlib import Path

import pytest

from tests.support.compare import (
    assert_same_rows,
    select_columns,
    group_ranked_rows,
    collect_rows,
)
from tests.support.tables import Tables, march_timestamp
from wokflow.plans import search, streams
from wokflow.plans.search_sql import INGREDIENT_ANSWERS
from wokflow.plans.streams_sql import EXACT_SEARCH_REACH
from wokflow.sources.tables import Inputs
from wokflow.sources.versions import read_snapshot

STYLES = {
    "japanese": "['60']",
    "korean": "['61']",
    "both": "['60', '61']",
    "thai": "['62']",
    "none": "[]",
}


@pytest.fixture(scope="module")
def tomatoes(spark, tmp_path_factory) -> Inputs:
    """Build a catalog of recipes 1-7 in descending popularity. Recipes 2-7 are in subcategory 60; 6 is also in 61."""
    folder = tmp_path_factory.mktemp("tomatoes")
    documents = [
        {
            "doc_id": doc_id,
            "recipe_id": recipe_id,
            "recipe_name": f"菜{recipe_id}",
            "subcategory_id": subcategory_id,
            "ingredients": [{"ingredient": "番茄" if recipe_id % 2 else "蕃茄(大)"}],
            "likes_text": str(80 - 10 * recipe_id) if recipe_id < 7 else None,
            "views_text": "0",
        }
        for doc_id, (recipe_id, subcategory_id) in enumerate(
            [(1, None), *((n, 60) for n in range(2, 8)), (6, 61)]
        )
    ]
    tables = Tables(folder).add("recipes_keyed", documents)
    tables.add(
        "ingredient_codes",
        [{"ingredient": name, "food_code": "T"} for name in ("番茄", "蕃茄")],
    )
    tables.add(
        "user_profiles",
        [{"user_id": user, "styles": styles} for user, styles in STYLES.items()],
    )
    tables.add(
        "bot_events",
        [
            {
                "event_id": 1,
                "user_id": "korean",
                "kind": "text",
                "payload": "番茄",
                "ts": march_timestamp(1),
            }
        ],
    )
    requests = [
        (user, ingredient)
        for user in [*STYLES, "stranger"]
        for ingredient in ("蕃茄", "石頭")
    ]
    tables.add(
        "search_requests",
        [
            dict(request_id=n, user_id=u, ingredient=i)
            for n, (u, i) in enumerate(requests)
        ],
    )
    search.build_search_catalog(spark, tables.folder, str(folder))
    return Inputs(tables.folder, catalog=f"{folder}/catalog")


def test_ranks_preferred_recipes_first_then_falls_back_to_popularity(spark, tomatoes):
    results_by_user = group_ranked_rows(
        search.recommend_for_requests(spark, tomatoes), "user_id"
    )
    assert {
        user: [row["recipe_id"] for row in rows]
        for user, rows in results_by_user.items()
    } == {
        "japanese": [2, 3, 4, 5, 6],
        "korean": [6, 1, 2, 3, 4],
        "both": [2, 3, 4, 5, 6],
        **dict.fromkeys(["thai", "none", "stranger"], [1, 2, 3, 4, 5]),
    }


def test_recommends_for_single_user_and_ingredient(spark, tomatoes):
    (rows,) = group_ranked_rows(
        search.recommend_for_requests(spark, tomatoes, "korean", "番茄"), "user_id"
    ).values()
    assert [(row["subcategory_id"], row["preferred"]) for row in rows[:3]] == [
        (61, True),
        (None, False),
        (60, False),
    ]


def test_ingredient_search_returns_full_ranking(spark, tomatoes):
    ranking = group_ranked_rows(
        search.ingredient_search(spark, tomatoes, "蕃茄"), "food_code"
    )
    assert [row["recipe_id"] for row in ranking["T"]] == [1, 2, 3, 4, 5, 6, 6, 7]
    assert search.ingredient_search(spark, tomatoes, "石頭").isEmpty()


def test_search_results_match_for_streaming_and_batch_catalogs(
    spark, tomatoes, out_dir
):
    streams.stream_catalog_upsert(spark, tomatoes, out_dir)
    streamed = Inputs(tomatoes.folder, catalog=f"{out_dir}/current_catalog")
    assert_same_rows(
        search.recommend_for_requests(spark, streamed),
        search.recommend_for_requests(spark, tomatoes),
    )


def test_flat_serving_table_row_counts(spark, tomatoes):
    row_counts = {
        "recipe_ingredients": 7,
        "recipe_subcategories": 7,
        "recipe_popularity": 7,
        "recipe_images": 7,
    }
    assert {
        name: read_snapshot(spark, f"{tomatoes.catalog}/{name}").count()
        for name in row_counts
    } == row_counts


def test_cards_are_written_as_one_message_per_request(spark, tomatoes, out_dir):
    search.recommendation_cards(spark, tomatoes, out_dir)
    (line,) = b"".join(
        map(Path.read_bytes, Path(out_dir, "card_messages").glob("*.json"))
    ).splitlines()
    assert json.loads(line)["cards"][0] == {
        "title": "菜6",
        "image_url": None,
        "link": "https://keyed.example/recipes/6",
        "soso_token": "6_1",
        "love_token": "6_5",
    }


def test_approximate_search_reach_is_within_tolerance(spark, tables):
    exact = tables.sql(EXACT_SEARCH_REACH)
    estimated = collect_rows(search.search_reach_approx(spark, tables.folder))
    assert_same_rows(
        select_columns(estimated, "food_code", "n_searches"),
        select_columns(exact, "food_code", "n_searches"),
    )
    user_counts = {row["food_code"]: row["n_users"] for row in exact}
    assert {row["food_code"]: row["n_users"] for row in estimated} == pytest.approx(
        user_counts, rel=0.05
    )
