"""Parse free-text ingredient lines, convert amounts to grams and compute nutrient totals per recipe."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    get,
    inline,
    posexplode,
    posexplode_outer,
    when,
)

from wokflow.functions.numerals import parse_amount
from wokflow.functions.text import clean_ingredient_name, split_amount_and_name
from wokflow.operators.joins import lookup_join
from wokflow.operators.ranking import newest
from wokflow.operators.sizing import repartition_if_small

NUTRIENTS = ["kcal", "protein", "fat", "carbs", "fiber", "sodium"]


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null if it is infinite or NaN."""
    return when(F.abs(value) < float("inf"), value)


def _explode_ingredient_lines(documents: DataFrame) -> DataFrame:
    """Explode and clean ingredient lines. A document without any yields one row with a null `pos`."""
    lines = documents.select(
        "doc_id", "recipe_id", posexplode_outer("ingredients").alias("index", "line")
    )
    cleaned = lines.select(
        "doc_id",
        (col("index") + 1).alias("pos"),
        "recipe_id",
        clean_ingredient_name(col("line.ingredient")).alias("ingredient"),
        parse_amount("line.amount").alias("amount"),
    )
    return cleaned.select(
        "doc_id", "pos", "recipe_id", "ingredient", "amount.quantity", "amount.unit"
    )


def ingredient_lines(documents: DataFrame) -> DataFrame:
    """Return each ingredient line's cleaned name, plus its `quantity` and `unit` (both null if unparseable)."""
    return _explode_ingredient_lines(
        repartition_if_small(documents.select("doc_id", "recipe_id", "ingredients"))
    ).filter(col("pos").isNotNull())


def parse_ingredient_lines(recipes: DataFrame) -> DataFrame:
    """Parse each raw line of `ingredients`, such as `3/4小匙 鹽`, into a cleaned name, `quantity` and `unit`."""
    lines = recipes.select("url", posexplode("ingredients").alias("index", "line"))
    parsed = lines.select("*", inline(array(split_amount_and_name("line"))))
    parsed = parsed.withColumns(
        {
            "ingredient": clean_ingredient_name(col("name")),
            "amount": parse_amount("amount"),
        }
    )
    return parsed.select(
        "url", (col("index") + 1).alias("pos"), "line", "ingredient", "amount.*"
    )


def nutrient_totals(
    documents: DataFrame, codes: DataFrame, nutrition_facts: DataFrame
) -> DataFrame:
    """Sum the weight and nutrients of each recipe's latest document over the lines convertible to grams.

    A line is convertible if it has a food code, a parsed quantity and a unit with a known weight
    for that food. `nutrition_facts` gives nutrients per 100 g.
    """
    foods = (
        codes.groupBy("ingredient")
        .agg(F.min("food_code").alias("food_code"))
        .join(nutrition_facts, "food_code")
    )
    latest = newest(
        documents.select("doc_id", "recipe_id", "ingredients"),
        ["recipe_id"],
        ["doc_id"],
    )
    portion_pos = array_position("portions.unit", col("unit")).cast("int")
    with_grams = lookup_join(
        _explode_ingredient_lines(repartition_if_small(latest)),
        foods,
        ["ingredient"],
        "left",
    ).withColumn("grams", col("quantity") * get("portions.grams", portion_pos - 1))
    return with_grams.groupBy("recipe_id").agg(
        count("pos").alias("n_lines"),
        count("grams").alias("n_weighed"),
        F.sum("grams").alias("grams"),
        *[
            F.sum(col("grams") / 100 * col(nutrient)).alias(nutrient)
            for nutrient in NUTRIENTS
        ],
    )
