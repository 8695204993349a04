"""The search catalog: one row per recipe with its food codes, subcategories and popularity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    flatten,
    least,
    length,
    lit,
    max_by,
    min_by,
    right,
    sequence,
    sort_array,
    struct,
    transform,
)

from wokflow.functions.arrays import as_structs, sorted_distinct
from wokflow.functions.counts import popularity
from wokflow.functions.text import clean_ingredient_name
from wokflow.operators.joins import lookup_join, lookup_and_aggregate
from wokflow.operators.ranking import rank_within_groups, top_k, top_rows

DOCUMENT_COLUMNS = "doc_id recipe_id subcategory_id recipe_name ingredients likes_text views_text image_url".split()
CATALOG_COLUMNS = [
    "recipe_id",
    "recipe_name",
    "image_url",
    "total",
    "ingredients",
    "food_codes",
    "subcategory_ids",
]


def popularity_order() -> list[Column]:
    """Return the sort order shared by all popularity rankings."""
    return [desc_nulls_last("total"), asc("recipe_id")]


def popularity_sort_key() -> Column:
    """Return an ascending sort key matching `popularity_order`, for use in aggregates. Totals are never negative."""
    return struct(coalesce(-col("total"), lit(1)).alias("behind"), col("recipe_id"))


def ingredient_code_pairs(codes: DataFrame) -> DataFrame:
    """Return the distinct `(ingredient, food_code)` pairs in the vocabulary. Synonyms share a code."""
    return codes.select("ingredient", "food_code").dropna().distinct()


def with_food_codes(recipes: DataFrame, codes: DataFrame) -> DataFrame:
    """Add the sorted `food_codes` of each recipe's `ingredients`."""
    with_names = recipes.withColumn("names", as_structs("ingredients", "ingredient"))
    food_codes = sort_array(collect_set("food_code"))
    return lookup_and_aggregate(
        with_names,
        ["recipe_id"],
        "names",
        ingredient_code_pairs(codes),
        "ingredient",
        food_codes=food_codes,
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Merge partial catalog entries into one per recipe. The merge is associative and commutative.

    Popularity, subcategories and the document count are aggregated over all entries. All other columns
    come from the latest document.
    """
    aggregations = {
        "n_documents": F.sum("n_documents"),
        "total": F.max("total"),
        "subcategory_ids": sorted_distinct(flatten(collect_set("subcategory_ids"))),
    }
    overwrite_columns = [
        name
        for name in entries.columns
        if name not in aggregations and name != "recipe_id"
    ]
    merged = entries.groupBy("recipe_id").agg(
        max_by(struct(*overwrite_columns), "last_doc_id").alias("newest"),
        *[expr.alias(name) for name, expr in aggregations.items()],
    )
    return merged.select("recipe_id", "newest.*", *aggregations).select(
        *entries.columns
    )


def build_catalog_entries(documents: DataFrame, codes: DataFrame) -> DataFrame:
    """Build catalog entries, including the `last_doc_id` and `n_documents` needed for incremental merges."""
    entries = documents.select(
        "recipe_id",
        col("doc_id").alias("last_doc_id"),
        lit(1).cast("bigint").alias("n_documents"),
        "recipe_name",
        "image_url",
        popularity(col("likes_text"), col("views_text")).alias("total"),
        col("ingredients.ingredient").alias("ingredients"),
        array("subcategory_id").alias("subcategory_ids"),
    )
    cleaned_names = sorted_distinct(transform("ingredients", clean_ingredient_name))
    return with_food_codes(
        merge_entries(entries).withColumn("ingredients", cleaned_names), codes
    )


def build_catalog(documents: DataFrame, codes: DataFrame) -> DataFrame:
    return build_catalog_entries(documents, codes).select(*CATALOG_COLUMNS)


def _popularity_totals(documents: DataFrame) -> DataFrame:
    total = F.max(popularity(col("likes_text"), col("views_text")))
    return documents.groupBy("recipe_id").agg(total.alias("total"))


def most_popular(documents: DataFrame, n: int) -> DataFrame:
    """Return the top `n` recipes by likes plus views, using each recipe's highest total."""
    return top_rows(_popularity_totals(documents), popularity_order(), n).select(
        "rank", "recipe_id", "total"
    )


def rank_recipes_by_keyword(keywords: DataFrame, export: DataFrame) -> DataFrame:
    """Rank all recipes by popularity per keyword, taking each name from the recipe's last row with that keyword."""
    grouped = keywords.withColumn("keyword", explode("keywords")).groupBy(
        "keyword", "recipe_id"
    )
    recipe_names = grouped.agg(max_by("recipe_name", "row_id").alias("recipe_name"))
    ranked = rank_within_groups(
        lookup_join(recipe_names, _popularity_totals(export), ["recipe_id"], "left"),
        ["keyword"],
        popularity_order(),
    )
    return ranked.select("keyword", "recipe_id", "rank", "recipe_name", "total")


def find_synonyms(codes: DataFrame, ingredient: str) -> DataFrame:
    """Return the rows of `codes` that share a food code with `ingredient`. Both filters are pushed down."""
    code_rows = (
        codes.filter(col("ingredient") == ingredient)
        .select("food_code")
        .distinct()
        .collect()
    )
    return codes.filter(col("food_code").isin([row.food_code for row in code_rows]))


def filter_codes_by_ingredient(
    catalog: DataFrame, codes: DataFrame, ingredient: str
) -> DataFrame:
    """Filter each recipe's `food_codes` to those that `ingredient` maps to."""
    target_codes = (
        codes.filter(col("ingredient") == ingredient)
        .agg(collect_set("food_code"))
        .scalar()
    )
    return catalog.withColumn("food_codes", array_intersect("food_codes", target_codes))


def rank_recipes_by_food(catalog: DataFrame) -> DataFrame:
    """Rank all recipes by popularity per food code, with one row per recipe and subcategory."""
    entries = catalog.withColumn("food_code", explode("food_codes")).select(
        "food_code",
        "recipe_id",
        explode_outer("subcategory_ids").alias("subcategory_id"),
        "recipe_name",
        "image_url",
        "total",
    )
    ranked = rank_within_groups(
        entries, ["food_code"], [*popularity_order(), "subcategory_id"]
    )
    return ranked.select("food_code", "rank", *entries.columns[1:])


def find_uncoded_ingredients(catalog: DataFrame, codes: DataFrame) -> DataFrame:
    """Return ingredients without a food code, each with its recipe count and most popular recipe."""
    recipe_ingredients = catalog.select(
        "recipe_id", "total", explode("ingredients").alias("ingredient")
    )
    ingredient_stats = recipe_ingredients.groupBy("ingredient").agg(
        count("*").alias("n_recipes"),
        min_by("recipe_id", popularity_sort_key()).alias("top_recipe_id"),
    )
    code_counts = codes.groupBy("ingredient").agg(count("food_code").alias("n_codes"))
    uncoded = ingredient_stats.join(code_counts, "ingredient", "left").filter(
        coalesce("n_codes", lit(0)) == 0
    )
    return uncoded.select(
        "ingredient",
        col("n_codes").isNotNull().alias("listed"),
        "n_recipes",
        "top_recipe_id",
    )


def suggest_codes(uncoded: DataFrame, codes: DataFrame) -> DataFrame:
    """Suggest a coded `spelling` and its `food_codes` for each uncoded name by longest suffix match, if any.

    The head noun of a Chinese compound comes last: 冷凍蝦 is a shrimp, but 蝦醬 is a sauce. Suffixes are
    matched with an equi-join to avoid comparing each name with the whole vocabulary.
    """
    spellings = ingredient_code_pairs(codes).groupBy(
        col("ingredient").alias("spelling")
    )
    spellings = spellings.agg(sort_array(collect_set("food_code")).alias("food_codes"))
    max_length = least(
        length("ingredient"), codes.agg(F.max(length("ingredient"))).scalar()
    )
    suffixes = uncoded.withColumn("longest", max_length).withColumn(
        "size", explode(sequence(lit(0), "longest"))
    )
    suffixes = suffixes.filter(col("size") > 0).withColumn(
        "spelling", right("ingredient", "size")
    )
    longest_matches = top_k(
        lookup_join(suffixes, spellings, ["spelling"]),
        ["ingredient"],
        [desc("size")],
        1,
    )
    return longest_matches.select("ingredient", "n_recipes", "spelling", "food_codes")
