"""Jobs that export the recipe store to flat CSV, back it up as JSON and restore it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, length, lit

from wokflow.functions.arrays import length_or_zero
from wokflow.session import output_folder
from wokflow.sources.csv_files import read_csv, write_csv
from wokflow.sources.documents import restore_backup, write_backup
from wokflow.sources.schemas import SCHEMAS
from wokflow.sources.tables import Inputs, Source, read_table, write_table


def export_recipes_csv(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Export the recipe store to flat CSV for downstream analysis, then read it back and return the rows."""
    path = f"{output_folder(spark, out_dir)}/recipes_export"
    leading_cols = ["doc_id", "recipe_id", "recipe_name", "description"]
    trailing_cols = ["steps", "likes_text", "views_text"]
    recipes = read_table(spark, inputs, "recipes_keyed").select(
        *leading_cols, "ingredients", *trailing_cols
    )
    write_csv(recipes, path)
    return read_csv(spark, path, recipes.schema).select(
        *leading_cols,
        col("ingredients.ingredient").alias("ingredient_names"),
        col("ingredients.amount").alias("ingredient_amounts"),
        *trailing_cols,
    )


def backup_recipes_json(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Back up the store as JSON partitioned by subcategory, and return per-partition totals from a test restore."""
    path = f"{output_folder(spark, out_dir)}/store_backup"
    documents = read_table(spark, inputs, "recipes_keyed")
    write_backup(documents, path, "subcategory_id")
    by_subcategory = restore_backup(spark, path, documents.schema).groupBy(
        "subcategory_id"
    )
    return by_subcategory.agg(
        count("*").alias("n_documents"),
        count_distinct("recipe_id").alias("n_recipes"),
        F.sum(length_or_zero("ingredients")).alias("n_ingredients"),
        F.sum(length_or_zero("steps")).alias("n_steps"),
        F.sum(coalesce(length("description"), lit(0))).alias("description_chars"),
        F.max("doc_id").alias("last_doc_id"),
    )


def restore_recipes_json(
    spark: SparkSession,
    inputs: Source,
    out_dir: str | None = None,
    arrays: bool = False,
) -> DataFrame:
    """Restore the recipe store from a JSON Lines backup, or from one JSON array per file if `arrays` is true."""
    documents = restore_backup(
        spark, Inputs.of(inputs).require("backup"), SCHEMAS["recipes_keyed"], arrays
    )
    return write_table(documents, output_folder(spark, out_dir), "recipes_keyed")
