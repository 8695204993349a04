"""Reference implementations of ingredient line parsing and per-recipe nutrient totals."""

from tests.plain import text
from tests.support.compare import group_rows
from tests.support.tables import Tables

NUTRIENTS = ["kcal", "protein", "fat", "carbs", "fiber", "sodium"]


def get_latest_documents(tables: Tables) -> dict:
    return {
        row["recipe_id"]: row
        for row in sorted(tables.rows("recipes_keyed"), key=lambda row: row["doc_id"])
    }


def ingredient_lines(document: dict) -> list[dict]:
    lines = []
    for pos, line in enumerate(document["ingredients"] or [], 1):
        quantity, unit = text.parse_amount(line and line["amount"])
        name = text.clean_name(line and line["ingredient"])
        ids = {
            "doc_id": document["doc_id"],
            "pos": pos,
            "recipe_id": document["recipe_id"],
        }
        lines.append({**ids, "ingredient": name, "quantity": quantity, "unit": unit})
    return lines


def _sum_or_none(values: list[float]) -> float | None:
    return sum(values) if values else None


def nutrient_totals(tables: Tables) -> list[dict]:
    codes_by_name = group_rows(
        (row for row in tables.rows("ingredient_codes") if None not in row.values()),
        "ingredient",
    )
    facts_by_code = {row["food_code"]: row for row in tables.rows("food_facts")}
    foods_by_name = {
        name: facts_by_code.get(min(row["food_code"] for row in rows))
        for name, rows in codes_by_name.items()
    }
    totals = []
    for recipe_id, document in get_latest_documents(tables).items():
        lines, food_weights = ingredient_lines(document), []
        for line in lines:
            if (food := foods_by_name.get(line["ingredient"])) and line[
                "quantity"
            ] is not None:
                matching_portions = [
                    portion
                    for portion in food["portions"] or []
                    if portion and portion["unit"] == line["unit"]
                ]
                if matching_portions and matching_portions[0]["grams"] is not None:
                    food_weights.append(
                        (line["quantity"] * matching_portions[0]["grams"], food)
                    )
        nutrient_sums = {
            name: _sum_or_none(
                [
                    grams / 100 * food[name]
                    for grams, food in food_weights
                    if food[name] is not None
                ]
            )
            for name in NUTRIENTS
        }
        counts = {
            "recipe_id": recipe_id,
            "n_lines": len(lines),
            "n_weighed": len(food_weights),
        }
        totals.append(
            {
                **counts,
                "grams": _sum_or_none([grams for grams, _ in food_weights]),
                **nutrient_sums,
            }
        )
    return totals
