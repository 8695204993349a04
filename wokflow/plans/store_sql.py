"""DuckDB reference queries, used by tests to validate the export and backup jobs."""

EXPORTED_RECIPES = """
    SELECT doc_id, recipe_id, recipe_name, description,
           [line.ingredient FOR line IN ingredients] AS ingredient_names,
           [line.amount FOR line IN ingredients] AS ingredient_amounts,
           steps, likes_text, views_text
    FROM recipes_keyed
"""

BACKUP_TOTALS = """
    SELECT subcategory_id,
           count(*) AS n_documents,
           count(DISTINCT recipe_id) AS n_recipes,
           sum(coalesce(len(ingredients), 0))::BIGINT AS n_ingredients,
           sum(coalesce(len(steps), 0))::BIGINT AS n_steps,
           sum(coalesce(length(description), 0))::BIGINT AS description_chars,
           max(doc_id) AS last_doc_id
    FROM recipes_keyed
    GROUP BY subcategory_id
"""
