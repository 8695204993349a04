"""DuckDB reference queries, used by tests to validate the rating jobs that do not need a model."""

VALID_RATINGS = "SELECT * FROM rating_log WHERE user_id IS NOT NULL AND recipe_id IS NOT NULL AND rating <> 0"

LATEST_RATINGS = f"""
    SELECT user_id, recipe_id, rating, ts
    FROM ({VALID_RATINGS})
    QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY ts DESC NULLS LAST, rating DESC) = 1
"""

USER_INDEX = f"""
    SELECT user_id, row_number() OVER (ORDER BY count(*) DESC, user_id) - 1 AS user_index, count(*) AS n_ratings
    FROM ({LATEST_RATINGS})
    GROUP BY user_id
"""
