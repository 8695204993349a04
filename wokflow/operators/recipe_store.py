"""Deduplicate documents to one per recipe and upsert new crawls into the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from wokflow.functions.arrays import or_empty, sorted_distinct

DOCUMENT_FIELDS = (
    "category subcategory_id subcategory recipe_name description author_id author servings cooking_time"
    " ingredients steps likes_text published views_text url image_url"
).split()


def _deduplicate_recipes(documents: DataFrame, document_agg: Column) -> DataFrame:
    recipes = documents.groupBy("recipe_id").agg(
        document_agg.alias("document"),
        sort_array(collect_set("subcategory_id")).alias("subcategory_ids"),
    )
    return recipes.select("recipe_id", "document.*", "subcategory_ids")


def get_latest_documents(documents: DataFrame) -> DataFrame:
    """Return each recipe's latest stored document, with the subcategories of all its documents."""
    return _deduplicate_recipes(documents, max_by(struct(*DOCUMENT_FIELDS), "doc_id"))


def to_store_schema(documents: DataFrame) -> DataFrame:
    """Convert keyed-site documents to the store schema by zipping names and amounts into `ingredients`."""
    ingredients = arrays_zip(
        col("ingredient_names").alias("ingredient"),
        col("ingredient_amounts").alias("amount"),
    )
    return documents.withColumn("ingredients", ingredients).drop(
        "ingredient_names", "ingredient_amounts"
    )


def deduplicate_crawled_documents(documents: DataFrame) -> DataFrame:
    """Keep the first-listed document for each crawled recipe. The output schema matches `get_latest_documents`."""
    listing_order = struct("listing_url", "page", "pos", "category", "subcategory")
    return _deduplicate_recipes(
        to_store_schema(documents), min_by(struct(*DOCUMENT_FIELDS), listing_order)
    )


def upsert_documents(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert `source` into `target`, replacing whole documents. Subcategories are merged, and nothing is deleted."""

    def nest_document(recipes: DataFrame, alias: str) -> DataFrame:
        return recipes.select(
            "recipe_id", struct(*DOCUMENT_FIELDS, "subcategory_ids").alias(alias)
        )

    old, new = col("old"), col("new")
    subcategories = concat(
        or_empty(old["subcategory_ids"]), or_empty(new["subcategory_ids"])
    )
    joined = nest_document(target, "old").join(
        nest_document(source, "new"), "recipe_id", "full"
    )
    merged = joined.select(
        "recipe_id",
        when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .otherwise("updated")
        .alias("action"),
        coalesce(new, old)
        .withField("subcategory_ids", sorted_distinct(subcategories))
        .alias("document"),
    )
    return merged.select("recipe_id", "action", "document.*")
