"""Storage for the serving catalogue: one narrow lookup table per search attribute, each keyed by recipe."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, sort_array

from wokflow.operators.catalog import CATALOG_COLUMNS, with_food_codes
from wokflow.session import run_concurrently
from wokflow.sources.database import Database
from wokflow.sources.versions import read_snapshot, write_snapshot

CATALOG_SCHEMA = (
    "recipe_id bigint, recipe_name string, image_url string, total bigint,"
    " ingredients array<string>, food_codes array<string>, subcategory_ids array<bigint>"
)


def flatten_catalog(catalog: DataFrame) -> dict[str, DataFrame]:
    """Flatten the catalogue into relational tables, keyed by table name."""
    columns_by_table = {
        "recipe_ingredients": [
            "recipe_name",
            explode("ingredients").alias("ingredient"),
        ],
        "recipe_subcategories": [explode("subcategory_ids").alias("subcategory_id")],
        "recipe_popularity": ["total"],
        "recipe_images": ["image_url"],
    }
    return {
        name: catalog.select("recipe_id", *columns)
        for name, columns in columns_by_table.items()
    }


def write_catalog(catalog: DataFrame, folder: str) -> None:
    """Write a new snapshot of the nested table used by Spark searches, and of each flattened table.

    Readers see a table's previous snapshot until its write completes.
    """
    tables = flatten_catalog(write_snapshot(catalog, f"{folder}/recipes"))
    run_concurrently(
        catalog.sparkSession,
        lambda name: write_snapshot(tables[name], f"{folder}/{name}"),
        tables,
    )


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    catalog = read_snapshot(spark, f"{folder}/recipes")
    if catalog is None:
        raise FileNotFoundError(f"{folder} holds no completely written catalogue")
    return catalog


def read_database_catalog(
    database: Database, codes: DataFrame, ingredients: Sequence[str] | None = None
) -> DataFrame:
    """Read the catalogue from its `flatten_catalog` tables, optionally only recipes with any of `ingredients`."""
    spark = codes.sparkSession
    ingredients_table = "recipe_ingredients"

    def read_flat_table(table: str) -> DataFrame:
        if ingredients is None:
            return database.read(spark, table)
        if table == ingredients_table:
            return database.read(spark, table).filter(
                col("ingredient").isin(ingredients)
            )
        joined = database.read_joined(
            spark, table, ingredients_table, "recipe_id", "ingredient"
        )
        return joined.filter(col("ingredient").isin(ingredients)).drop("ingredient")

    tables = map(
        read_flat_table,
        [
            ingredients_table,
            "recipe_subcategories",
            "recipe_popularity",
            "recipe_images",
        ],
    )
    recipes = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables
    ).groupBy("recipe_id")
    nested = recipes.agg(
        *[F.max(name).alias(name) for name in ("recipe_name", "image_url", "total")],
        sort_array(collect_set("ingredient")).alias("ingredients"),
        sort_array(collect_set("subcategory_id")).alias("subcategory_ids"),
    )
    return with_food_codes(nested, codes).select(*CATALOG_COLUMNS)
