"""Jobs that extract site structure and ingest recipes from the crawl log."""

from pyspark.sql import DataFrame, SparkSession

from wokflow.functions.arrays import length_or_zero
from wokflow.operators import crawl, pages, recipe_store
from wokflow.operators.sites import FLAT, KEYED, SITES
from wokflow.plans.shared import current_pages
from wokflow.session import materialize, output_folder, run_concurrently
from wokflow.sources import documents as stores
from wokflow.sources import files
from wokflow.sources.appends import append
from wokflow.sources.tables import Source, read_table, write_table
from wokflow.sources.versions import read_snapshot, write_snapshot

_ASSEMBLERS = {KEYED: crawl.keyed_documents, FLAT: crawl.flat_documents}


def _load_navigation(spark: SparkSession, inputs: Source, *sites: str) -> DataFrame:
    fetches = read_table(spark, inputs, "crawl_pages")
    return materialize(
        pages.parse_current_pages(fetches, ["index", "listing"], sites or SITES)
    )


def _load_documents(spark: SparkSession, inputs: Source, site: str) -> DataFrame:
    return _ASSEMBLERS[site](
        _load_navigation(spark, inputs, site),
        current_pages(spark, inputs, "recipe", site),
    )


def category_tree(spark: SparkSession, inputs: Source) -> DataFrame:
    """Flatten the keyed site's two-level category index to one row per category and subcategory."""
    return crawl.category_tree(current_pages(spark, inputs, "index", KEYED))


def category_links(spark: SparkSession, inputs: Source) -> DataFrame:
    """Extract the flat site's category names and URLs."""
    return crawl.category_links(current_pages(spark, inputs, "index", FLAT))


def listing_cards(spark: SparkSession, inputs: Source) -> DataFrame:
    """Extract recipe cards and their positions from both sites' listing pages."""
    return crawl.listing_cards(materialize(current_pages(spark, inputs, "listing")))


def listing_frontier(spark: SparkSession, inputs: Source) -> DataFrame:
    """Return each category's crawl frontier: where its listing ends and which page to fetch next."""
    return crawl.listing_frontier(_load_navigation(spark, inputs))


def keyed_page_fields(spark: SparkSession, inputs: Source) -> DataFrame:
    """Extract the fields of each complete recipe page on the keyed site."""
    return pages.keyed_recipes(current_pages(spark, inputs, "recipe", KEYED)).drop(
        "fetch_id"
    )


def flat_page_fields(spark: SparkSession, inputs: Source) -> DataFrame:
    """Extract the fields of each complete recipe page on the flat site."""
    return pages.flat_recipes(current_pages(spark, inputs, "recipe", FLAT)).drop(
        "fetch_id"
    )


def rejected_recipe_pages(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the ads and incomplete pages that ingestion drops, recording their missing fields."""
    rejected = pages.rejected_pages(current_pages(spark, inputs, "recipe"))
    return write_table(rejected, output_folder(spark, out_dir), "quarantined_pages")


def pending_fetches(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the crawler's fetch queue so that an interrupted crawl can resume."""
    navigation = _load_navigation(spark, inputs)
    recipe_pages = current_pages(spark, inputs, "recipe")
    pending = crawl.pending_fetches(
        navigation, recipe_pages, read_table(spark, inputs, "crawl_pages")
    )
    return write_table(pending, output_folder(spark, out_dir), "pending_fetches")


def _ingest(
    spark: SparkSession, inputs: Source, out_dir: str | None, site: str
) -> DataFrame:
    """Ingest a site's recipes idempotently, appending only missing records so a rerun completes partial writes.

    Parsed pages are also persisted, so later runs parse only new fetches.
    """
    folder = output_folder(spark, out_dir)
    fetches = read_table(spark, inputs, "crawl_pages")
    parsed_path = f"{folder}/parsed_pages/{site}"
    page_kinds = ["index", "listing", "recipe"]
    if files.is_write_complete(spark, parsed_path):
        existing_pages = spark.read.parquet(parsed_path)
        new_pages = materialize(
            pages.parse_new_pages(fetches, page_kinds, [site], existing_pages)
        )
        parsed_pages = materialize(
            pages.newest_fetches(existing_pages.unionByName(new_pages))
        )
    else:
        parsed_pages = new_pages = materialize(
            pages.parse_current_pages(fetches, page_kinds, [site])
        )
    documents = materialize(_ASSEMBLERS[site](parsed_pages, parsed_pages))
    if documents.isEmpty():
        return documents

    collection_documents = (
        recipe_store.to_store_schema(documents) if site == KEYED else documents
    )
    write_tasks = [
        lambda: stores.append_to_collection(
            collection_documents, f"{folder}/collections/{site}"
        ),
        lambda: stores.append_to_backup(
            documents, f"{folder}/backups/{site}", crawl.subcategory_folder(site)
        ),
        lambda: stores.store_images(
            crawl.required_images(documents, site), fetches, f"{folder}/images"
        ),
        lambda: append(new_pages, parsed_path),
    ]
    run_concurrently(spark, lambda task: task(), write_tasks)
    return documents


def ingest_keyed_recipes(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the keyed site's recipes with their categories and images, and write a JSON backup.

    The collection uses the `recipes_keyed` schema, so any job that reads the recipe store can read it.
    """
    return _ingest(spark, inputs, out_dir, KEYED)


def ingest_flat_recipes(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the flat site's recipes with their categories and images, and write a JSON backup."""
    return _ingest(spark, inputs, out_dir, FLAT)


def wanted_images(spark: SparkSession, inputs: Source) -> DataFrame:
    """Return the required image file and its URL for each document from both sites."""
    return crawl.all_required_images(
        _load_navigation(spark, inputs), current_pages(spark, inputs, "recipe")
    )


def store_new_images(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Add both sites' recipe images to the image store without overwriting any, and list all stored images."""
    path = f"{output_folder(spark, out_dir)}/images"
    stores.store_images(
        wanted_images(spark, inputs), read_table(spark, inputs, "crawl_pages"), path
    )
    return stores.list_images(spark, path)


def upsert_recipe_store(
    spark: SparkSession, inputs: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled documents into the recipe store and return the merge action for each recipe.

    The first run bootstraps from `recipes_keyed`. Later runs start from the previous snapshot.
    """
    path = f"{output_folder(spark, out_dir)}/recipe_store"
    snapshot = read_snapshot(spark, path)
    if snapshot is None:
        snapshot = recipe_store.get_latest_documents(
            read_table(spark, inputs, "recipes_keyed")
        )
    updates = recipe_store.deduplicate_crawled_documents(
        _load_documents(spark, inputs, KEYED)
    )
    merged = write_snapshot(recipe_store.upsert_documents(snapshot, updates), path)
    n_ingredients = length_or_zero("ingredients").alias("n_ingredients")
    return merged.select(
        "recipe_id",
        "action",
        "recipe_name",
        "likes_text",
        "views_text",
        "image_url",
        n_ingredients,
        "subcategory_ids",
    )
