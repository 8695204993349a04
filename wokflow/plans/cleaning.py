"""Jobs that parse and normalize scraped text, row by row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, posexplode

from wokflow.functions.counts import parse_likes, parse_views
from wokflow.functions.literals import decode_dictionary, decode_list
from wokflow.functions.numerals import spell_numbers
from wokflow.functions.text import (
    clean_ingredient_name,
    strip_brackets,
    strip_characters,
    to_half_width,
)
from wokflow.operators.catalog import most_popular
from wokflow.operators.corpora import filter_described_recipes
from wokflow.operators.ranking import sample_n_rows
from wokflow.operators.sizing import repartition_if_small
from wokflow.sources.tables import Source, read_table


def decode_recipe_literals(spark: SparkSession, inputs: Source) -> DataFrame:
    """Parse the CSV export's ingredient dictionaries and step lists into arrays. Malformed values become null."""
    recipes = repartition_if_small(
        read_table(spark, inputs, "recipes_csv").select(
            "row_id", "recipe_id", "ingredients", "steps"
        )
    )
    return recipes.withColumn("pairs", decode_dictionary(col("ingredients"))).select(
        "row_id",
        "recipe_id",
        col("pairs.names").alias("ingredient_names"),
        col("pairs.amounts").alias("ingredient_amounts"),
        decode_list(col("steps")).alias("step_texts"),
    )


def recipe_popularity(spark: SparkSession, inputs: Source) -> DataFrame:
    """Parse each stored document's like and view counts and compute their sum."""
    counts = read_table(spark, inputs, "recipes_keyed").select(
        "doc_id",
        "recipe_id",
        parse_likes(col("likes_text")).alias("likes"),
        parse_views(col("views_text")).alias("views"),
    )
    return counts.withColumn("total", col("likes") + col("views"))


def top_popular_recipes(spark: SparkSession, inputs: Source, n: int = 100) -> DataFrame:
    """Return the top `n` recipes in the CSV export, ranked by likes plus views."""
    return most_popular(read_table(spark, inputs, "recipes_csv"), n)


def clean_ingredient_names(spark: SparkSession, inputs: Source) -> DataFrame:
    """Return each distinct raw ingredient name with its cleaned form and occurrence count."""
    raw_names = read_table(spark, inputs, "recipes_keyed").select(
        explode("ingredients.ingredient").alias("raw_name")
    )
    name_counts = raw_names.dropna().groupBy("raw_name").agg(count("*").alias("n_uses"))
    return name_counts.select(
        "raw_name", clean_ingredient_name(col("raw_name")).alias("ingredient"), "n_uses"
    )


def normalize_descriptions(spark: SparkSession, inputs: Source) -> DataFrame:
    """Normalize descriptions, keeping one column per cleaning stage to show what each stage removes."""
    recipes = read_table(spark, inputs, "recipes_csv")
    normalized = recipes.select(
        "row_id", to_half_width("description").alias("half_width")
    ).withColumns(
        {
            "unbracketed": strip_brackets("half_width"),
            "unbracketed_pairs": strip_brackets("half_width", greedy=False),
        }
    )
    return normalized.withColumn("stripped", strip_characters("unbracketed"))


def spell_numerals(spark: SparkSession, inputs: Source) -> DataFrame:
    """Convert Arabic numerals to Chinese numerals in each stored cooking step."""
    documents = repartition_if_small(
        read_table(spark, inputs, "recipes_keyed").select("doc_id", "steps")
    )
    steps = documents.select("doc_id", posexplode("steps").alias("index", "step"))
    return steps.select(
        "doc_id",
        (col("index") + 1).alias("pos"),
        spell_numbers("step").alias("spelled"),
    )


def sample_recipes(
    spark: SparkSession, inputs: Source, n: int = 2_000, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample of exactly `n` recipes with descriptions, for trial runs."""
    recipes = filter_described_recipes(read_table(spark, inputs, "recipes_csv"))
    return sample_n_rows(recipes, "row_id", n, seed).select(
        "row_id", "draw", "recipe_id", "recipe_name"
    )
