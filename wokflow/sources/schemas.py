"""Explicit schemas for the input tables, which avoid an extra pass for schema inference."""

SCHEMAS = {
    "crawl_pages": (
        "fetch_id bigint, site string, kind string, url string, fetched_at timestamp_ntz,"
        " html string, image_bytes binary"
    ),
    "recipes_keyed": (
        "doc_id bigint, recipe_id bigint, category string, subcategory_id bigint, subcategory string,"
        " recipe_name string, description string, author_id string, author string, servings string,"
        " cooking_time string, ingredients array<struct<ingredient string, amount string>>,"
        " steps array<string>, likes_text string, published string, views_text string, url string,"
        " image_url string"
    ),
    "recipes_csv": (
        "row_id bigint, recipe_id bigint, recipe_name string, description string, ingredients string,"
        " steps string, likes_text string, views_text string"
    ),
    "recipe_themes": "recipe_id bigint, recipe_name string, theme int",
    "user_profiles": (
        "user_id string, user_name string, gender string, age string, height string, weight string,"
        " exercise string, job string, styles string, submitted date"
    ),
    "bot_events": (
        "event_id bigint, user_id string, ts timestamp_ntz, kind string, payload string,"
        " form_pairs array<struct<question string, answer string>>"
    ),
    "photo_messages": "photo_id bigint, user_id string, ts timestamp_ntz, image_bytes binary, detector_output string",
    "labelled_photos": "sample_id bigint, image_bytes binary, hand_labels array<string>",
    "topic_records": "record_id bigint, topic string, msg_key binary, msg_value binary, ts timestamp_ntz",
    "rating_log": "user_id string, recipe_id bigint, rating int, ts timestamp_ntz",
    "ingredient_codes": "ingredient string, food_code string",
    "food_facts": (
        "food_code string, kcal double, protein double, fat double, carbs double, fiber double,"
        " sodium double, portions array<struct<unit string, grams double>>"
    ),
    "word_lists": "list_name string, word string, freq bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "search_requests": "request_id bigint, user_id string, ingredient string",
}
