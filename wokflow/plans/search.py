"""Jobs that build the search catalog and use it to serve ingredient, photo and theme searches."""

from pyspark.sql import DataFrame, SparkSession

from wokflow.operators import catalog, chat, photos, records, search, themes
from wokflow.plans.shared import (
    answer,
    answer_single_request,
    derive_catalog,
    load_catalog,
    load_routed_texts,
)
from wokflow.session import materialize, output_folder
from wokflow.sources import serving
from wokflow.sources.tables import Source, read_table


def _answer_text_searches(spark: SparkSession, inputs: Source) -> DataFrame:
    return answer(
        spark, inputs, chat.ingredient_requests(load_routed_texts(spark, inputs))
    ).drop("ingredient")


def build_search_catalog(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the search serving tables with each recipe's name, foods, subcategories, popularity and image."""
    folder = f"{output_folder(spark, out_dir)}/catalog"
    serving.write_catalog(derive_catalog(spark, inputs), folder)
    return serving.read_catalog(spark, folder)


def ingredient_search(
    spark: SparkSession, inputs: Source, ingredient: str | None = None
) -> DataFrame:
    """Rank recipes by popularity per food code, including synonyms, optionally filtered to one `ingredient`."""
    recipes = load_catalog(spark, inputs)
    if ingredient is not None:
        recipes = catalog.filter_codes_by_ingredient(
            recipes, read_table(spark, inputs, "ingredient_codes"), ingredient
        )
    return catalog.rank_recipes_by_food(recipes)


def uncoded_ingredients(spark: SparkSession, inputs: Source) -> DataFrame:
    """Find ingredient names with no food code, which cause searches and nutrient totals to miss recipes."""
    return catalog.find_uncoded_ingredients(
        load_catalog(spark, inputs), read_table(spark, inputs, "ingredient_codes")
    )


def suggest_food_codes(spark: SparkSession, inputs: Source) -> DataFrame:
    """Suggest food codes for uncoded names such as 新鮮番茄, so that an editor only has to confirm them."""
    return catalog.suggest_codes(
        uncoded_ingredients(spark, inputs),
        read_table(spark, inputs, "ingredient_codes"),
    )


def recommend_by_ingredient(spark: SparkSession, inputs: Source) -> DataFrame:
    """Recommend five recipes per ingredient text search, ranked by the user's preferred styles, then popularity."""
    recommendations = search.answer_rows(_answer_text_searches(spark, inputs))
    return recommendations.select("event_id", "rank", "user_id", *search.ANSWER_COLUMNS)


def recommend_for_requests(
    spark: SparkSession,
    inputs: Source,
    user: str | None = None,
    ingredient: str | None = None,
) -> DataFrame:
    """Recommend five recipes for `user` and `ingredient`, or for each `search_requests` row if `ingredient` is None."""
    if ingredient is None:
        return search.answer_rows(
            answer(spark, inputs, read_table(spark, inputs, "search_requests"))
        )
    return search.answer_rows(answer_single_request(spark, inputs, user, ingredient))


def recommend_by_photo(spark: SparkSession, inputs: Source) -> DataFrame:
    """Recommend five recipes per food photo, using the ingredient detected with the highest confidence."""
    top_detections = photos.best_detections(
        photos.parse_logged_detections(read_table(spark, inputs, "photo_messages"))
    )
    recommendations = search.answer_rows(answer(spark, inputs, top_detections))
    return recommendations.select(
        "photo_id", "rank", "ingredient", "user_id", *search.ANSWER_COLUMNS
    )


def recommend_by_pantry(spark: SparkSession, inputs: Source) -> DataFrame:
    """Recommend five recipes per food photo, ranked by how many of the detected ingredients they use."""
    requests = materialize(
        photos.build_pantries(
            photos.parse_logged_detections(read_table(spark, inputs, "photo_messages"))
        )
    )
    recommendations = search.answer_pantries(
        requests,
        load_catalog(spark, inputs),
        read_table(spark, inputs, "ingredient_codes"),
    )
    return recommendations.select(
        "photo_id",
        "rank",
        "user_id",
        "pantry",
        "used",
        "recipe_id",
        "recipe_name",
        "image_url",
    )


def recommendation_cards(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Write one JSON message of recipe cards per answered search, with links and feedback tokens."""
    path = f"{output_folder(spark, out_dir)}/card_messages"
    cards = materialize(search.reply_cards(_answer_text_searches(spark, inputs)))
    search.card_messages(cards).write.json(
        path, mode="overwrite", ignoreNullFields=False
    )
    return cards


def theme_recipes(spark: SparkSession, inputs: Source) -> DataFrame:
    """Return the five recipes displayed for each health theme, with their images."""
    return themes.theme_recipes(
        read_table(spark, inputs, "recipe_themes"),
        read_table(spark, inputs, "recipes_keyed"),
    )


def unanswered_searches(spark: SparkSession, inputs: Source) -> DataFrame:
    """Return zero-result text searches and their user counts, to identify coverage gaps."""
    codes = read_table(spark, inputs, "ingredient_codes")
    return chat.unanswered_texts(
        load_routed_texts(spark, inputs), load_catalog(spark, inputs), codes
    )


def search_reach_approx(spark: SparkSession, inputs: Source) -> DataFrame:
    """Estimate the number of distinct users who searched for each food, combining synonyms."""
    requests = records.search_requests(read_table(spark, inputs, "topic_records"))
    return records.search_reach(requests, read_table(spark, inputs, "ingredient_codes"))
