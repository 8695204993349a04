"""DuckDB reference queries, used by the tests, for each stream's expected result after it consumes all input."""

from wokflow.plans.chat_sql import (
    CURRENT_PROFILES,
    ROUTED_MESSAGES,
    form_answers,
    style_ids,
)
from wokflow.plans.search_sql import SEARCH_CATALOG, build_answers_query

DECODED_RECORDS = """
    SELECT record_id, topic, try(decode(msg_key)) AS user_id, try(decode(msg_value)) AS message, ts FROM topic_records
"""

PUBLISHED_EVENTS = f"""
    SELECT event_id, if(kind = 'text', 'searches', 'feedback') AS topic, user_id AS key_text, payload AS value_text, ts
    FROM bot_events
    WHERE kind = 'postback' AND payload IS NOT NULL
       OR event_id IN (SELECT event_id FROM ({ROUTED_MESSAGES}) WHERE intent = 'ingredient')
"""

_SEARCHES = f"""
    SELECT record_id AS request_id, user_id, message AS ingredient, ts FROM ({DECODED_RECORDS}) WHERE topic = 'searches'
"""
_SEARCHES_BY_FOOD = f"""
    FROM ({_SEARCHES}) JOIN (SELECT DISTINCT * FROM ingredient_codes WHERE food_code IS NOT NULL) USING (ingredient)
"""

SEARCH_ANSWERS = f"SELECT request_id AS record_id, * EXCLUDE (request_id, ingredient) FROM ({build_answers_query(_SEARCHES)})"

DAILY_SEARCHES = f"""
    SELECT ts::DATE AS search_date, food_code, count(*) AS n_searches, max(ts) AS last_ts
    FROM ({_SEARCHES_BY_FOOD})
    GROUP BY search_date, food_code
"""

EXACT_SEARCH_REACH = f"""
    SELECT food_code, count(*) AS n_searches, count(DISTINCT user_id) AS n_users
    FROM ({_SEARCHES_BY_FOOD})
    GROUP BY food_code
"""

FEEDBACK_RATINGS = f"""
    SELECT record_id, user_id,
           split_part(message, '_', 1)::BIGINT AS recipe_id,
           split_part(message, '_', 2)::INT AS rating,
           ts, ts::DATE AS log_date
    FROM ({DECODED_RECORDS})
    WHERE topic = 'feedback' AND user_id IS NOT NULL AND regexp_full_match(message, '[0-9]{{1,18}}_[1-5]')
"""

CURRENT_STYLES = f"""
    WITH stored AS ({CURRENT_PROFILES}),
    newest_forms AS (
        SELECT user_id, event_id, ts::DATE AS submitted, {style_ids(form_answers("style"))} AS styles
        FROM bot_events
        WHERE kind = 'form' AND user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) = 1
    ), surviving AS (
        FROM newest_forms form ANTI JOIN stored ON stored.user_id = form.user_id AND stored.submitted > form.submitted
    )
    SELECT * FROM surviving
    UNION ALL
    SELECT user_id, NULL, submitted, styles FROM stored ANTI JOIN surviving USING (user_id)
"""

CURRENT_CATALOG = f"""
    SELECT recipe_id, last_doc_id, n_documents, recipe_name, image_url, total, food_codes, subcategory_ids
    FROM ({SEARCH_CATALOG})
    JOIN (
        SELECT recipe_id, max(doc_id) AS last_doc_id, count(*) AS n_documents FROM recipes_keyed GROUP BY recipe_id
    ) USING (recipe_id)
"""
