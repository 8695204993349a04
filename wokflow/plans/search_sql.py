"""DuckDB reference queries over the input tables, used by tests to validate the search jobs.

These queries rank all candidates for each request, which verifies the shortlists that the jobs rely on.
"""

from wokflow.plans.chat_sql import (
    BEST_DETECTIONS,
    CURRENT_PROFILES,
    DETECTIONS,
    LABEL_INGREDIENT,
    ROUTED_MESSAGES,
    THEME_NAMES,
)
from wokflow.plans.cleaning_sql import RECIPE_POPULARITY, clean_name

_CURRENT_DOCUMENTS = "SELECT * FROM recipes_keyed QUALIFY doc_id = max(doc_id) OVER (PARTITION BY recipe_id)"

SEARCH_CATALOG = f"""
    WITH names AS (
        SELECT recipe_id, {clean_name("typed")} AS ingredient
        FROM (SELECT recipe_id, unnest(ingredients).ingredient AS typed FROM ({_CURRENT_DOCUMENTS}))
    ), foods AS (
        SELECT recipe_id, list(ingredient) AS names, list(food_code) AS codes
        FROM names LEFT JOIN ingredient_codes USING (ingredient)
        GROUP BY recipe_id
    ), history AS (
        SELECT recipe_id, max(total) AS total, list(subcategory_id) AS subcategories
        FROM recipes_keyed JOIN ({RECIPE_POPULARITY}) USING (doc_id, recipe_id)
        GROUP BY recipe_id
    )
    SELECT recipe_id, recipe_name, image_url, total,
           coalesce(list_sort(list_distinct(names)), []) AS ingredients,
           coalesce(list_sort(list_distinct(codes)), []) AS food_codes,
           list_sort(list_distinct(subcategories)) AS subcategory_ids
    FROM ({_CURRENT_DOCUMENTS}) JOIN history USING (recipe_id) LEFT JOIN foods USING (recipe_id)
"""

RECIPES_BY_FOOD = f"""
    WITH by_food AS (SELECT *, unnest(food_codes) AS food_code FROM ({SEARCH_CATALOG}))
    SELECT food_code,
           row_number() OVER (PARTITION BY food_code ORDER BY total DESC NULLS LAST, recipe_id, subcategory_id) AS rank,
           recipe_id, subcategory_id, recipe_name, image_url, total
    FROM (SELECT *, unnest(if(subcategory_ids = [], [NULL], subcategory_ids)) AS subcategory_id FROM by_food)
"""

UNCODED_INGREDIENTS = f"""
    SELECT ingredient,
           EXISTS (FROM ingredient_codes codes WHERE codes.ingredient = uses.ingredient) AS listed,
           count(*) AS n_recipes,
           first(recipe_id ORDER BY total DESC NULLS LAST, recipe_id) AS top_recipe_id
    FROM (SELECT recipe_id, total, unnest(ingredients) AS ingredient FROM ({SEARCH_CATALOG})) uses
    ANTI JOIN (FROM ingredient_codes WHERE food_code IS NOT NULL) USING (ingredient)
    GROUP BY ingredient
"""

SUGGESTED_FOOD_CODES = f"""
    SELECT uncoded.ingredient, n_recipes, codes.ingredient AS spelling,
           list_sort(list(DISTINCT food_code)) AS food_codes
    FROM ({UNCODED_INGREDIENTS}) uncoded
    JOIN ingredient_codes codes ON ends_with(uncoded.ingredient, codes.ingredient)
    WHERE food_code IS NOT NULL AND codes.ingredient <> ''
    GROUP BY uncoded.ingredient, n_recipes, codes.ingredient
    QUALIFY length(spelling) = max(length(spelling)) OVER (PARTITION BY uncoded.ingredient)
"""


def build_answers_query(
    requests_sql: str, styles_join: str = f"({CURRENT_PROFILES}) USING (user_id)"
) -> str:
    """Build a query for the top five recipes per `(request_id, user_id, ingredient)` row of `requests_sql`."""
    return f"""
        WITH catalog AS ({SEARCH_CATALOG}),
        candidates AS (
            SELECT DISTINCT request_id, user_id, ingredient, recipe_id
            FROM ({requests_sql})
            JOIN ingredient_codes USING (ingredient)
            JOIN (SELECT recipe_id, unnest(food_codes) AS food_code FROM catalog) USING (food_code)
        ), judged AS (
            SELECT *, list_min(list_intersect(subcategory_ids, coalesce(styles, []))) AS liked
            FROM candidates JOIN catalog USING (recipe_id) LEFT JOIN {styles_join}
        )
        SELECT request_id,
               (row_number() OVER by_merit)::INT AS rank,
               ingredient, user_id, recipe_id, recipe_name,
               coalesce(liked, list_min(subcategory_ids)) AS subcategory_id,
               image_url,
               liked IS NOT NULL AS preferred
        FROM judged
        WINDOW by_merit AS (PARTITION BY request_id ORDER BY liked IS NULL, total DESC NULLS LAST, recipe_id)
        QUALIFY rank <= 5
    """


_TYPED_REQUESTS = f"""
    SELECT event_id AS request_id, user_id, payload AS ingredient FROM ({ROUTED_MESSAGES}) WHERE intent = 'ingredient'
"""
_PHOTO_REQUESTS = (
    f"SELECT photo_id AS request_id, user_id, ingredient FROM ({BEST_DETECTIONS})"
)

INGREDIENT_ANSWERS = f"""
    SELECT request_id AS event_id, * EXCLUDE (request_id, ingredient) FROM ({build_answers_query(_TYPED_REQUESTS)})
"""

PHOTO_ANSWERS = f"SELECT request_id AS photo_id, * EXCLUDE (request_id) FROM ({build_answers_query(_PHOTO_REQUESTS)})"

PANTRY_ANSWERS = f"""
    WITH catalog AS ({SEARCH_CATALOG}),
    seen AS (SELECT DISTINCT photo_id, {LABEL_INGREDIENT} AS ingredient FROM ({DETECTIONS})),
    pantries AS (SELECT photo_id, list_sort(list_distinct(list(ingredient))) AS pantry FROM seen GROUP BY photo_id),
    matches AS (
        SELECT photo_id, recipe_id, list_sort(list(DISTINCT ingredient)) AS used
        FROM seen
        JOIN ingredient_codes USING (ingredient)
        JOIN (SELECT recipe_id, unnest(food_codes) AS food_code FROM catalog) USING (food_code)
        GROUP BY photo_id, recipe_id
    )
    SELECT photo_id, (row_number() OVER by_merit)::INT AS rank, user_id, pantry, used, recipe_id, recipe_name, image_url
    FROM matches
    JOIN pantries USING (photo_id)
    JOIN (SELECT DISTINCT photo_id, user_id FROM photo_messages) USING (photo_id)
    JOIN catalog USING (recipe_id)
    WINDOW by_merit AS (PARTITION BY photo_id ORDER BY len(used) DESC, total DESC NULLS LAST, recipe_id)
    QUALIFY rank <= 5
"""

RECOMMENDATION_CARDS = f"""
    SELECT event_id, user_id,
           list(recipe_name ORDER BY rank) AS titles,
           list(image_url ORDER BY rank) AS image_urls,
           list('https://keyed.example/recipes/' || recipe_id ORDER BY rank) AS links,
           list(recipe_id || '_1' ORDER BY rank) AS soso_tokens,
           list(recipe_id || '_5' ORDER BY rank) AS love_tokens
    FROM ({INGREDIENT_ANSWERS})
    GROUP BY event_id, user_id
"""

THEME_RECIPES = f"""
    SELECT theme,
           (row_number() OVER (PARTITION BY theme ORDER BY recipe_id))::INT AS rank,
           {THEME_NAMES}[theme + 1] AS theme_name,
           recipe_id, members.recipe_name, image_url
    FROM (
        SELECT theme, recipe_id, min(recipe_name) AS recipe_name
        FROM recipe_themes
        WHERE theme BETWEEN 0 AND 4
        GROUP BY theme, recipe_id
    ) members
    LEFT JOIN ({_CURRENT_DOCUMENTS}) USING (recipe_id)
    QUALIFY rank <= 5
"""

UNANSWERED_SEARCHES = f"""
    SELECT payload,
           if(intent = 'unknown', 'not_in_vocabulary', 'no_recipes') AS reason,
           count(*) AS n_requests, count(DISTINCT user_id) AS n_users, max(ts) AS last_ts
    FROM ({ROUTED_MESSAGES})
    JOIN (SELECT DISTINCT event_id, ts FROM bot_events) USING (event_id)
    ANTI JOIN ({INGREDIENT_ANSWERS}) USING (event_id)
    WHERE payload IS NOT NULL AND intent IN ('unknown', 'ingredient')
    GROUP BY payload, intent
"""

PHOTO_REPLIES = f"""
    SELECT photo_id, user_id, ingredient, coalesce(found, []) AS recipe_ids
    FROM ({BEST_DETECTIONS})
    LEFT JOIN (
        SELECT photo_id, list(recipe_id ORDER BY rank) AS found FROM ({PHOTO_ANSWERS}) GROUP BY photo_id
    ) USING (photo_id)
"""

CHAT_REPLIES = f"""
    SELECT 'text' AS source, event_id AS message_id, user_id,
           CASE WHEN intent IN ('theme', 'ingredient') THEN 'recipes'
                WHEN intent = 'unknown' THEN 'sorry'
                ELSE intent END AS reply,
           coalesce(themed, found, []) AS recipe_ids
    FROM ({ROUTED_MESSAGES})
    LEFT JOIN (
        SELECT theme, list(recipe_id ORDER BY rank) AS themed FROM ({THEME_RECIPES}) GROUP BY theme
    ) USING (theme)
    LEFT JOIN (
        SELECT event_id, list(recipe_id ORDER BY rank) AS found FROM ({INGREDIENT_ANSWERS}) GROUP BY event_id
    ) USING (event_id)
    UNION ALL
    SELECT 'photo', photo_id, user_id,
           CASE WHEN ingredient IN (SELECT ingredient FROM ingredient_codes) THEN 'recipes' ELSE 'sorry' END,
           recipe_ids
    FROM ({PHOTO_REPLIES})
"""

ATTRIBUTED_FEEDBACK = f"""
    WITH taps AS (
        SELECT DISTINCT event_id, user_id, ts,
               split_part(payload, '_', 1)::BIGINT AS recipe_id, split_part(payload, '_', 2)::INT AS rating
        FROM bot_events
        WHERE kind = 'postback' AND user_id IS NOT NULL AND regexp_full_match(payload, '[0-9]{{1,18}}_[1-5]')
    ), messages AS (
        SELECT 'text' AS source, event_id AS message_id, ts, intent AS channel
        FROM ({ROUTED_MESSAGES}) JOIN bot_events USING (event_id)
        UNION SELECT 'photo', photo_id, ts, 'photo' FROM photo_messages
    ), sent AS (FROM ({CHAT_REPLIES}) JOIN messages USING (source, message_id))
    SELECT event_id, taps.user_id, recipe_id, rating, channel, message_id, list_position(recipe_ids, recipe_id) AS rank
    FROM taps LEFT JOIN sent ON sent.user_id = taps.user_id AND sent.ts <= taps.ts AND recipe_id IN recipe_ids
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY sent.ts DESC, source DESC, message_id DESC) = 1
"""
