"""DuckDB reference queries over the input tables, used by tests to validate the cleaning jobs."""

_FULL_WIDTH = "chr(12288) || array_to_string([chr(code::INT) FOR code IN range(65281, 65375)], '')"
_HALF_WIDTH = "array_to_string([chr(code::INT) FOR code IN range(32, 127)], '')"


def _remove_pattern(pattern: str, text: str) -> str:
    return f"regexp_replace({text}, '{pattern}', '', 'g')"


def _to_half_width(text: str) -> str:
    return f"translate({text}, {_FULL_WIDTH}, {_HALF_WIDTH})"


def _remove_bracketed(text: str, pattern: str = r"\([^\n]*\)") -> str:
    return _remove_pattern(pattern, text)


def _strip_symbols_and_ascii(text: str) -> str:
    return _remove_pattern(r"[^\p{L}\p{N}_]|[A-Za-z0-9]", text)


def clean_name(name: str) -> str:
    """Return a SQL expression that cleans an ingredient name."""
    cleaned = _strip_symbols_and_ascii(
        _remove_bracketed(_remove_bracketed(_to_half_width(name)), r"【[^\n]*】")
    )
    return f"nullif({cleaned}, '')"


def _count(text: str, in_ten_thousands: str) -> str:
    number = f"replace({text}, ',', '')"
    return f"""
        CASE WHEN regexp_full_match({number}, '[0-9]{{1,12}}([.][0-9]{{1,12}})?')
             THEN floor({number}::DECIMAL(30, 12) * CASE WHEN {in_ten_thousands} THEN 10000 ELSE 1 END)::BIGINT END
    """


_LIKES = _count("likes_text", "contains(likes_text, '.')")
_VIEWS = _count(
    "split_part(views_text, ' ', 1)",
    "starts_with(split_part(views_text, ' ', 2), '萬')",
)
_WITHOUT_PARENTHESES = _remove_bracketed("half_width", r"\([^\n)]*\)")

RECIPE_POPULARITY = f"""
    SELECT doc_id, recipe_id, {_LIKES} AS likes, {_VIEWS} AS views, likes + views AS total FROM recipes_keyed
"""

TOP_POPULAR_RECIPES = f"""
    SELECT (row_number() OVER (ORDER BY total DESC NULLS LAST, recipe_id))::INT AS rank, recipe_id, total
    FROM (SELECT recipe_id, max({_LIKES} + {_VIEWS}) AS total FROM recipes_csv GROUP BY recipe_id)
    QUALIFY rank <= 100
"""

CLEAN_INGREDIENT_NAMES = f"""
    SELECT raw_name, {clean_name("raw_name")} AS ingredient, count(*) AS n_uses
    FROM (SELECT unnest(ingredients).ingredient AS raw_name FROM recipes_keyed)
    WHERE raw_name IS NOT NULL
    GROUP BY raw_name
"""

NORMALIZED_DESCRIPTIONS = f"""
    SELECT row_id,
           {_to_half_width("description")} AS half_width,
           {_remove_bracketed("half_width")} AS unbracketed,
           {_WITHOUT_PARENTHESES} AS unbracketed_pairs,
           {_strip_symbols_and_ascii("unbracketed")} AS stripped
    FROM recipes_csv
"""

RECIPE_SAMPLE = """
    SELECT row_id, (row_number() OVER (ORDER BY md5('1:' || row_id), row_id))::INT AS draw, recipe_id, recipe_name
    FROM recipes_csv
    WHERE recipe_name IS NOT NULL AND description IS NOT NULL
    QUALIFY draw <= 2000
"""
