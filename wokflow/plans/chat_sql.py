"""DuckDB reference queries over the input tables, used by tests to validate the chat jobs."""

THEME_NAMES = "['增肌減脂', '美白', '提神醒腦', '終結疲勞', '護眼營養']"

ROUTED_MESSAGES = f"""
    SELECT DISTINCT event_id, user_id, payload,
           CASE WHEN payload = '小幫手' THEN 'help'
                WHEN payload = '會員專區' THEN 'member'
                WHEN payload = '主題推薦' THEN 'theme_menu'
                WHEN list_contains({THEME_NAMES}, payload) THEN 'theme'
                WHEN payload IN (SELECT ingredient FROM ingredient_codes) THEN 'ingredient'
                ELSE 'unknown' END AS intent,
           (list_position({THEME_NAMES}, payload) - 1)::INT AS theme
    FROM bot_events
    WHERE kind = 'text'
"""

DETECTIONS = r"""
    WITH logs AS (
        SELECT DISTINCT photo_id,
               string_split(regexp_extract(detector_output, '(?s)milli-seconds\.(.*)', 1), chr(10)) AS lines
        FROM photo_messages
    )
    SELECT photo_id,
           (row_number() OVER (PARTITION BY photo_id ORDER BY line_number))::INT AS pos,
           split_part(line, ':', 1) AS label,
           regexp_extract(split_part(line, ':', 2), '[0-9]+')::INT AS confidence
    FROM (SELECT photo_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number FROM logs)
    WHERE regexp_full_match(line, '[^:]+: *[0-9]{1,3}%\r?')
"""

LABEL_INGREDIENT = """
    CASE label WHEN 'Carrot' THEN '紅蘿蔔' WHEN 'Tomato' THEN '番茄' WHEN 'Cucumber' THEN '黃瓜'
               WHEN 'Cheese' THEN '起司' WHEN 'Cabbage' THEN '甘藍' END
"""

BEST_DETECTIONS = f"""
    SELECT photo_id, user_id, label, confidence, {LABEL_INGREDIENT} AS ingredient
    FROM photo_messages LEFT JOIN ({DETECTIONS}) USING (photo_id)
    QUALIFY row_number() OVER (PARTITION BY photo_id ORDER BY confidence DESC, pos) = 1
"""

USER_FAVORITES = """
    WITH taps AS (
        SELECT user_id, split_part(payload, '_', 1)::BIGINT AS recipe_id, ends_with(payload, '5') AS loved, ts, event_id
        FROM bot_events
        WHERE kind = 'postback' AND user_id IS NOT NULL AND regexp_full_match(payload, '[0-9]{1,18}_[1-5]')
    )
    SELECT user_id, recipe_id, recipe_name, ts
    FROM taps
    LEFT JOIN (
        SELECT recipe_id, arg_max(recipe_name, doc_id) AS recipe_name FROM recipes_keyed GROUP BY recipe_id
    ) USING (recipe_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, recipe_id ORDER BY ts DESC, event_id DESC) = 1 AND loved
"""


def style_ids(answers: str) -> str:
    """Return a SQL expression for the distinct subcategory IDs in a list of answers, sorted ascending."""
    ids_expr = f"[answer::BIGINT FOR answer IN {answers} IF regexp_full_match(answer, '[0-9]{{1,18}}')]"
    return f"coalesce(list_sort(list_distinct({ids_expr})), [])"


_QUOTED_STRING_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_STORED_STYLES = rf"""
    CASE WHEN regexp_full_match(styles, '\s*\[\s*(?:{_QUOTED_STRING_PATTERN}\s*,\s*)*(?:{_QUOTED_STRING_PATTERN}\s*)?\]\s*')
         THEN [item[2:-2] FOR item IN regexp_extract_all(styles, '{_QUOTED_STRING_PATTERN}')] END
"""

CURRENT_PROFILES = f"""
    SELECT user_id, submitted, {style_ids(_STORED_STYLES)} AS styles, n_submissions
    FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) AS n_submissions
        FROM user_profiles
        WHERE user_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY submitted DESC, styles DESC NULLS LAST) = 1
    )
"""


def form_answers(question: str) -> str:
    """Return a SQL expression for a form's non-null answers to `question`."""
    answers_expr = f"[pair.answer FOR pair IN form_pairs IF pair.question = '{question}' AND pair.answer IS NOT NULL]"
    return f"coalesce({answers_expr}, [])"


POSTED_PROFILES = f"""
    SELECT DISTINCT event_id, user_id,
           {form_answers("username")}[1] AS user_name,
           {form_answers("gender")}[1] AS gender,
           {form_answers("age")}[1] AS age,
           {form_answers("height")}[1] AS height,
           {form_answers("weight")}[1] AS weight,
           {form_answers("exercise")}[1] AS exercise,
           {form_answers("job")} AS job,
           {form_answers("style")} AS styles,
           ts::DATE AS submitted
    FROM bot_events
    WHERE kind = 'form'
"""
