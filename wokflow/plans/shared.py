"""Loading and search helpers shared across job modules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from wokflow.operators import catalog, chat, pages, profiles, search
from wokflow.operators.segmentation import Segmenter
from wokflow.operators.sites import SITES
from wokflow.session import materialize_parquet
from wokflow.sources import serving
from wokflow.sources.database import Database
from wokflow.sources.schemas import SCHEMAS
from wokflow.sources.tables import (
    DATABASE_PREFIX,
    Inputs,
    Source,
    read_dictionary_words,
    read_stop_words,
    read_table,
)
from wokflow.streaming.upserts import get_catalog_table, get_style_table


def current_pages(
    spark: SparkSession, inputs: Source, page_kind: str, *sites: str
) -> DataFrame:
    """Parse the current pages of one kind from the given sites (both sites by default)."""
    return pages.parse_current_pages(
        read_table(spark, inputs, "crawl_pages"), [page_kind], sites or SITES
    )


def load_segmenter(spark: SparkSession, inputs: Source) -> Segmenter:
    return Segmenter(
        read_dictionary_words(spark, inputs), read_stop_words(spark, inputs)
    )


def derive_catalog(spark: SparkSession, inputs: Source) -> DataFrame:
    documents = read_table(spark, inputs, "recipes_keyed")
    codes = read_table(spark, inputs, "ingredient_codes")
    return catalog.build_catalog(documents, codes)


def load_catalog(spark: SparkSession, inputs: Source) -> DataFrame:
    """Load the batch, streaming or database catalog set in `inputs`, or derive one from the recipe store if unset."""
    location = Inputs.of(inputs).catalog
    if location is None:
        return derive_catalog(spark, inputs)
    if location == DATABASE_PREFIX:
        codes = read_table(spark, inputs, "ingredient_codes")
        return serving.read_database_catalog(Database.from_settings(spark), codes)
    streaming_table = get_catalog_table(spark, location)
    return (
        streaming_table.read()
        if streaming_table.exists()
        else serving.read_catalog(spark, location)
    )


def load_styles(spark: SparkSession, inputs: Source) -> DataFrame:
    """Load each user's `styles` from the streaming table set in `inputs`, or from the stored profiles if unset."""
    if path := Inputs.of(inputs).styles:
        return get_style_table(spark, path).read()
    return profiles.current_profiles(read_table(spark, inputs, "user_profiles"))


def load_routed_texts(spark: SparkSession, inputs: Source) -> DataFrame:
    return chat.route_texts(
        read_table(spark, inputs, "bot_events"),
        read_table(spark, inputs, "ingredient_codes"),
    )


def answer(spark: SparkSession, inputs: Source, requests: DataFrame) -> DataFrame:
    """Add a `recipes` column of recommendations to a DataFrame of `(user_id, ingredient)` requests."""
    requests_with_styles = materialize_parquet(
        search.with_styles(requests, load_styles(spark, inputs))
    )
    shortlists = search.shortlists(
        load_catalog(spark, inputs), requests_with_styles.select(explode("styles"))
    )
    return search.answer_styled(
        requests_with_styles, shortlists, read_table(spark, inputs, "ingredient_codes")
    )


def answer_single_request(
    spark: SparkSession, inputs: Source, user_id: str | None, ingredient: str
) -> DataFrame:
    """Answer one request as `answer` does, reading only that user's profiles and ranking only that food's recipes."""
    codes = catalog.find_synonyms(
        read_table(spark, inputs, "ingredient_codes"), ingredient
    )
    styles = load_styles(spark, inputs).filter(col("user_id") == lit(user_id))
    if Inputs.of(inputs).catalog == DATABASE_PREFIX:
        synonyms = [
            row.ingredient for row in codes.select("ingredient").distinct().collect()
        ]
        recipes = serving.read_database_catalog(
            Database.from_settings(spark), codes, synonyms
        )
    else:
        recipes = catalog.filter_codes_by_ingredient(
            load_catalog(spark, inputs), codes, ingredient
        )
    request = spark.createDataFrame(
        [(1, user_id, ingredient)], SCHEMAS["search_requests"]
    )
    shortlists = search.shortlists(recipes, styles.select(explode("styles")))
    return search.answer_requests(request, shortlists, codes, styles)
