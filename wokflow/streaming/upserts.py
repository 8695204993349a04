"""Keyed tables maintained by streaming upserts.

Merges are order-independent, so late data needs no watermark or streaming state. Any job can
`read()` these tables, even while their streams are running.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_size, col, lit

from wokflow.operators import catalog, corpora, pages, profiles, ratings, records, tfidf
from wokflow.operators.markup import MATCH_COLUMNS
from wokflow.operators.segmentation import Segmenter
from wokflow.operators.sites import FLAT, KEYED
from wokflow.sources.schemas import SCHEMAS
from wokflow.sources.serving import CATALOG_SCHEMA
from wokflow.sources.versions import MergedTable
from wokflow.streaming.sinks import upsert_to_table

# Sentinel added to every document to track the corpus size in the term table. Real terms are never empty.
_ALL_DOCUMENTS_TERM = ""


def get_rating_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(spark, path, SCHEMAS["rating_log"], ratings.latest_ratings)


def get_style_table(spark: SparkSession, path: str) -> MergedTable:
    schema = "user_id string, event_id bigint, submitted date, styles array<bigint>, ts timestamp_ntz"
    return MergedTable(spark, path, schema, profiles.newest_styles)


def get_catalog_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(
        spark,
        path,
        f"{CATALOG_SCHEMA}, last_doc_id bigint, n_documents bigint",
        catalog.merge_entries,
    )


def get_page_table(spark: SparkSession, path: str) -> MergedTable:
    schema = f"site string, kind string, url string, fetched_at timestamp_ntz, fetch_id bigint, {MATCH_COLUMNS}"
    return MergedTable(spark, path, schema, pages.newest_fetches)


def get_term_table(spark: SparkSession, path: str) -> MergedTable:
    return MergedTable(
        spark,
        path,
        "term string, n_occurrences bigint, n_documents bigint",
        tfidf.merge_term_tallies,
    )


def get_search_count_table(spark: SparkSession, path: str) -> MergedTable:
    schema = (
        "search_date date, food_code string, n_searches bigint, last_ts timestamp_ntz"
    )
    return MergedTable(spark, path, schema, records.merge_search_tallies)


def upsert_ratings(rating_log: DataFrame, path: str) -> DataFrame:
    return upsert_to_table(rating_log, get_rating_table(rating_log.sparkSession, path))


def upsert_styles(
    events: DataFrame, stored_profiles: DataFrame, path: str
) -> DataFrame:
    """Upsert styles from form submissions into a table initialized from the stored profiles."""
    table = get_style_table(events.sparkSession, path)
    table.start_from(profiles.stored_styles(stored_profiles))
    return upsert_to_table(profiles.style_updates(events), table)


def upsert_catalog(documents: DataFrame, codes: DataFrame, path: str) -> DataFrame:
    table = get_catalog_table(documents.sparkSession, path)
    projected_docs = documents.select(*catalog.DOCUMENT_COLUMNS)
    return upsert_to_table(
        projected_docs,
        table,
        lambda batch_df: catalog.build_catalog_entries(batch_df, codes),
    )


def upsert_page_recipes(fetches: DataFrame, path: str) -> DataFrame:
    """Upsert recipe pages from both sites and return the recipe from the latest fetch of each page.

    An incomplete page stays in the table as a tombstone: it excludes its recipe from the result and
    prevents an older, late-arriving fetch from restoring it.
    """
    recipe_fetches = fetches.filter(col("kind") == "recipe").drop("image_bytes")
    table = get_page_table(fetches.sparkSession, path)
    latest_pages = upsert_to_table(
        recipe_fetches,
        table,
        lambda batch_df: pages.parse_current_pages(batch_df, ["recipe"]),
    )

    def summarize_recipes(
        recipes: DataFrame, site: str, ingredients_col: str
    ) -> DataFrame:
        enriched_recipes = recipes.withColumns(
            {"site": lit(site), "n_ingredients": array_size(ingredients_col)}
        )
        return enriched_recipes.select(
            "site",
            "url",
            "fetch_id",
            "description",
            "author_id",
            "n_ingredients",
            "steps",
            "image_url",
        )

    keyed_summary = summarize_recipes(
        pages.keyed_recipes(latest_pages), KEYED, "ingredient_names"
    )
    return keyed_summary.unionByName(
        summarize_recipes(pages.flat_recipes(latest_pages), FLAT, "ingredients")
    )


def upsert_term_counts(export: DataFrame, segmenter: Segmenter, path: str) -> DataFrame:
    """Upsert term counts and return them with an `idf` column.

    IDF is computed on read because each new document changes it for every term.
    """

    def count_terms(batch_df: DataFrame) -> DataFrame:
        documents = tfidf.with_terms(corpora.build_keyword_corpus(batch_df, segmenter))
        return tfidf.term_tallies(
            documents.withColumn("terms", array_append("terms", _ALL_DOCUMENTS_TERM))
        )

    counts = upsert_to_table(
        corpora.filter_described_recipes(export),
        get_term_table(export.sparkSession, path),
        count_terms,
    )
    corpus_size = (
        counts.filter(col("term") == _ALL_DOCUMENTS_TERM).select("n_documents").scalar()
    )
    terms = counts.filter(col("term") != _ALL_DOCUMENTS_TERM)
    return terms.withColumn("idf", tfidf.idf(col("n_documents"), corpus_size))


def upsert_search_counts(
    topic_records: DataFrame, codes: DataFrame, path: str
) -> DataFrame:
    table = get_search_count_table(topic_records.sparkSession, path)
    requests = records.search_requests(topic_records)
    return upsert_to_table(
        requests, table, lambda batch_df: records.search_tallies(batch_df, codes)
    )
