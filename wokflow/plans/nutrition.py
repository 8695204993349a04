"""Jobs that compute ingredient quantities, nutrient totals, nutrient clusters and health themes for recipes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wokflow.operators import nutrition, pages, themes
from wokflow.operators.clustering import cluster_measures
from wokflow.operators.nutrition import NUTRIENTS, finite_or_null
from wokflow.operators.ranking import newest
from wokflow.operators.sites import FLAT
from wokflow.plans.shared import current_pages
from wokflow.session import materialize, output_folder
from wokflow.sources.tables import Source, read_table, write_table


def _load_nutrient_totals(spark: SparkSession, inputs: Source) -> DataFrame:
    tables = (
        read_table(spark, inputs, name)
        for name in ("recipes_keyed", "ingredient_codes", "food_facts")
    )
    return nutrition.nutrient_totals(*tables)


def clean_ingredient_lines(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Normalize each ingredient line to a name, quantity and unit, and overwrite `ingredient_lines`."""
    lines = nutrition.ingredient_lines(read_table(spark, inputs, "recipes_keyed"))
    return write_table(lines, output_folder(spark, out_dir), "ingredient_lines")


def split_flat_ingredient_lines(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse the flat site's ingredient lines into name, quantity and unit, and overwrite `flat_ingredient_lines`."""
    lines = nutrition.parse_ingredient_lines(
        pages.flat_recipes(current_pages(spark, inputs, "recipe", FLAT))
    )
    return write_table(lines, output_folder(spark, out_dir), "flat_ingredient_lines")


def recipe_nutrients(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Overwrite `recipe_nutrients` with each recipe's total weight, energy and nutrients."""
    return write_table(
        _load_nutrient_totals(spark, inputs),
        output_folder(spark, out_dir),
        "recipe_nutrients",
    )


def nutrient_clusters(
    spark: SparkSession, inputs: Source, out_dir: str | None = None, k: int = 5
) -> DataFrame:
    """Group recipes into `k` clusters, using only those with finite values for all six nutrient totals."""
    features = _load_nutrient_totals(spark, inputs).select(
        "recipe_id", *[finite_or_null(col(name)).alias(name) for name in NUTRIENTS]
    )
    clusters = cluster_measures(features.dropna(), "recipe_id", NUTRIENTS, k)
    return write_table(clusters, output_folder(spark, out_dir), "nutrient_clusters")


def assign_health_themes(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Assign each recipe a health theme based on its nutrients.

    The output table uses the `recipe_themes` schema, so theme searches can use it as a drop-in replacement.
    Rows flagged as `guessed` are returned but not written to the table.
    """
    documents = read_table(spark, inputs, "recipes_keyed").select(
        "recipe_id", "doc_id", "recipe_name"
    )
    recipe_names = newest(documents, ["recipe_id"], ["doc_id"]).drop("doc_id")
    assignments = materialize(
        recipe_names.join(
            themes.assign_themes(_load_nutrient_totals(spark, inputs)), "recipe_id"
        )
    )
    write_table(
        assignments.filter(~col("guessed")).drop("guessed"),
        output_folder(spark, out_dir),
        "assigned_themes",
    )
    return assignments


def theme_nutrient_profile(spark: SparkSession, inputs: Source) -> DataFrame:
    """Compute the mean nutrient values of the recipes in each health theme."""
    return themes.theme_nutrients(
        read_table(spark, inputs, "recipe_themes"), _load_nutrient_totals(spark, inputs)
    )
