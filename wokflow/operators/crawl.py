"""Crawl traversal expressed as joins: category index -> listing pages -> recipe pages -> images.

`navigation` holds the parsed index and listing pages. Most operators here read it more than once,
so callers should materialize it first.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    stack,
    struct,
    when,
)

from wokflow.functions import urls
from wokflow.functions.arrays import map_value
from wokflow.functions.text import delete_characters, parse_id, tidy
from wokflow.operators.joins import lookup_join
from wokflow.operators.pages import (
    PAGE_KEY,
    all_matches,
    complete_pages,
    first_match,
    flat_recipes,
    keyed_recipes,
    of_type,
)
from wokflow.operators.ranking import top_k
from wokflow.operators.sites import BASE_URLS, CARDS_PER_PAGE, FLAT, KEYED, SITES
from wokflow.session import materialize

LISTING_KEY = ["site", "listing_url"]
IMAGE_KEY = ["site", "folder", "file_name"]

_KEYED_DOCUMENT_COLUMNS = (
    "category subcategory_id subcategory listing_url page pos recipe_id recipe_name description author_id author"
    " servings cooking_time ingredient_names ingredient_amounts steps likes_text published views_text url image_url"
).split()
_FLAT_DOCUMENT_COLUMNS = (
    "subcategory listing_url page pos recipe_name description author_id author servings cooking_time ingredients"
    " steps published url image_url"
).split()


def _explode_links(source_column: str) -> Column:
    names = all_matches("name", source_column)
    hrefs = all_matches("href", source_column)
    return inline(arrays_zip(names.alias("name"), hrefs.alias("href")))


def category_tree(navigation: DataFrame) -> DataFrame:
    """Extract the keyed site's subcategories. An index page's first and last blocks are not recipe categories."""
    category_blocks = F.slice("blocks", 2, greatest(array_size("blocks") - 2, lit(0)))
    parents = of_type(navigation, KEYED, "index").select(
        explode(category_blocks).alias("parent")
    )
    links = parents.select(
        tidy(first_match("category", "parent")).alias("category"),
        _explode_links("parent"),
    )
    tree = links.select(
        "category",
        parse_id(urls.path_segment(col("href"), 2)).alias("subcategory_id"),
        delete_characters("name", "\n").alias("subcategory"),
        urls.absolute_url(BASE_URLS[KEYED], col("href")).alias("url"),
    )
    return tree.dropna(subset=["category", "subcategory_id"]).distinct()


def category_links(navigation: DataFrame) -> DataFrame:
    """Extract the flat site's single-level categories."""
    links = (
        of_type(navigation, FLAT, "index")
        .select(_explode_links("fields"))
        .filter(col("href").isNotNull())
    )
    return links.select(
        delete_characters("name", " \n").alias("subcategory"),
        urls.absolute_url(BASE_URLS[FLAT], col("href")).alias("url"),
    ).distinct()


def _extract_categories(navigation: DataFrame, sites: Sequence[str]) -> DataFrame:
    """Union the categories of `sites`, each with its `site` and `listing_url`."""
    extractors = {KEYED: category_tree, FLAT: category_links}
    site_categories = [
        extractors[site](navigation).withColumn("site", lit(site)) for site in sites
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), site_categories
    )
    return combined.withColumnRenamed("url", "listing_url")


def _listing_pages(navigation: DataFrame) -> DataFrame:
    pages = navigation.filter(col("kind") == "listing").select(
        "site",
        urls.extract_listing_url("url").alias("listing_url"),
        urls.page_number("url").alias("page"),
        col("blocks").alias("cards"),
        (array_size("blocks") < map_value(col("site"), CARDS_PER_PAGE)).alias("short"),
    )
    return pages.filter(col("page").isNotNull())


def listing_cards(navigation: DataFrame) -> DataFrame:
    """Return one row per linked card. A card is `in_range` unless an earlier partial page ended the listing."""
    pages = _listing_pages(navigation)
    last_pages = (
        pages.filter("short")
        .groupBy(*LISTING_KEY)
        .agg(F.min("page").alias("last_page"))
    )
    cards = lookup_join(pages, last_pages, LISTING_KEY, "left").select(
        "*", posexplode("cards").alias("index", "card")
    )
    href = first_match("href", "card")
    return cards.filter(href.isNotNull()).select(
        *LISTING_KEY,
        "page",
        (col("index") + 1).alias("pos"),
        urls.absolute_url(map_value(col("site"), BASE_URLS), href).alias("recipe_url"),
        parse_id(first_match("id", "card")).alias("recipe_id"),
        delete_characters(first_match("name", "card"), " \n").alias("recipe_name"),
        coalesce(col("page") <= col("last_page"), lit(True)).alias("in_range"),
    )


def listing_frontier(navigation: DataFrame) -> DataFrame:
    """Return each listing's page count, last page (if known) and next URL to fetch.

    The first missing page follows either the index (page 0) or a fetched page. Each of those also emits
    the next page number, so an aggregation finds the gap without sorting a listing in a single task.
    """
    index_pages = _extract_categories(navigation, SITES).select(
        *LISTING_KEY, lit(0).alias("page"), lit(False).alias("short")
    )
    fetched_pages = index_pages.unionByName(_listing_pages(navigation).drop("cards"))
    current_and_next = stack(lit(2), "page", "short", col("page") + 1, lit(None)).alias(
        "page", "short"
    )
    page_numbers = (
        fetched_pages.select(*LISTING_KEY, current_and_next)
        .groupBy(*LISTING_KEY, "page")
        .agg(F.max("short").alias("short"))
    )
    summary = page_numbers.groupBy(*LISTING_KEY).agg(
        (F.min("page") == 0).alias("indexed"),
        (count("short") - 1).alias("n_pages"),
        F.min(when(col("short"), col("page"))).alias("last_page"),
        F.min(when(col("short").isNull(), col("page"))).alias("gap"),
    )
    has_pending_page = coalesce(col("gap") < col("last_page"), lit(True))
    next_url = when(has_pending_page, urls.page_url("listing_url", col("gap"))).alias(
        "next_url"
    )
    return summary.filter("indexed").select(
        *LISTING_KEY, "n_pages", "last_page", next_url
    )


def _reachable_cards(navigation: DataFrame, categories: DataFrame) -> DataFrame:
    """Join in-range cards to `categories`, returning one row per card and category with the recipe's `url`."""
    cards = (
        listing_cards(navigation)
        .filter("in_range")
        .withColumnRenamed("recipe_url", "url")
    )
    return lookup_join(cards, categories, LISTING_KEY)


def _filter_identified_cards(cards: DataFrame) -> DataFrame:
    """Drop keyed-site cards missing a recipe ID or name, since the document takes both from the card."""
    return cards.filter(
        (col("site") != KEYED)
        | col("recipe_id").isNotNull() & col("recipe_name").isNotNull()
    )


def keyed_documents(navigation: DataFrame, recipe_pages: DataFrame) -> DataFrame:
    """Build one keyed-site document per category and listing card with a complete recipe page."""
    cards = _filter_identified_cards(
        _reachable_cards(navigation, _extract_categories(navigation, [KEYED]))
    )
    return lookup_join(cards, keyed_recipes(recipe_pages), ["url"]).select(
        *_KEYED_DOCUMENT_COLUMNS
    )


def flat_documents(navigation: DataFrame, recipe_pages: DataFrame) -> DataFrame:
    """Build one flat-site document per category and listing card with a complete recipe page."""
    cards = _reachable_cards(navigation, _extract_categories(navigation, [FLAT])).drop(
        "recipe_name"
    )
    return lookup_join(cards, flat_recipes(recipe_pages), ["url"]).select(
        *_FLAT_DOCUMENT_COLUMNS
    )


def _with_image_urls(cards: DataFrame, recipe_pages: DataFrame) -> DataFrame:
    images = complete_pages(recipe_pages).select(
        "site", "url", first_match("image").alias("image_url")
    )
    return lookup_join(_filter_identified_cards(cards), images, ["site", "url"])


def subcategory_folder(site: str) -> Column:
    """Return the subcategory folder name used to store a site's documents and images."""
    return col("subcategory_id").cast("string") if site == KEYED else col("subcategory")


def _image_file(site: str) -> Column:
    id_file_name = concat(col("recipe_id").cast("string"), lit(".jpg"))
    return struct(
        lit(site).alias("site"),
        subcategory_folder(site).alias("folder"),
        (id_file_name if site == KEYED else urls.last_segment("image_url")).alias(
            "file_name"
        ),
        col("image_url").alias("url"),
    )


def required_images(documents: DataFrame, site: str) -> DataFrame:
    """Return the image file required by each of a site's documents, with its source `url`."""
    return documents.select(_image_file(site).alias("file")).select("file.*")


def all_required_images(navigation: DataFrame, recipe_pages: DataFrame) -> DataFrame:
    """Return the `required_images` of both sites without building their documents."""
    file = when(col("site") == KEYED, _image_file(KEYED)).otherwise(_image_file(FLAT))
    cards = _reachable_cards(navigation, _extract_categories(navigation, SITES))
    return (
        _with_image_urls(cards, recipe_pages)
        .select(file.alias("file"))
        .select("file.*")
    )


def match_earliest_fetches(required_files: DataFrame, images: DataFrame) -> DataFrame:
    """Match each required file to the `fetch_id` of its earliest fetch in `images`."""
    fetch_order = ["fetched_at", "fetch_id"]
    earliest_per_url = top_k(
        images.select("site", "url", *fetch_order), ["site", "url"], fetch_order, 1
    ).drop("rank")
    return top_k(
        lookup_join(required_files, earliest_per_url, ["site", "url"]),
        IMAGE_KEY,
        fetch_order,
        1,
    ).select(*IMAGE_KEY, "fetch_id")


def pending_fetches(
    navigation: DataFrame, recipe_pages: DataFrame, fetches: DataFrame
) -> DataFrame:
    """Return the listing pages, recipe pages and images still to be fetched, with their failed attempt counts."""

    def select_targets(df: DataFrame, kind: str, url_column: str) -> DataFrame:
        return df.select(
            "site", lit(kind).alias("kind"), col(url_column).alias("url")
        ).dropna()

    listings = _extract_categories(navigation, SITES).select(*LISTING_KEY).distinct()
    cards = materialize(
        _reachable_cards(navigation, listings).select(
            "site", "url", "recipe_id", "recipe_name"
        )
    )
    targets = (
        select_targets(listing_frontier(navigation), "listing", "next_url")
        .unionByName(select_targets(cards, "recipe", "url"))
        .unionByName(
            select_targets(_with_image_urls(cards, recipe_pages), "image", "image_url")
        )
    )
    succeeded = when(col("kind") == "image", col("image_bytes").isNotNull()).otherwise(
        col("html").isNotNull()
    )
    attempts = fetches.select(*PAGE_KEY, succeeded.alias("succeeded"))
    attempts_and_targets = attempts.unionByName(
        targets.withColumn("wanted", lit(True)), allowMissingColumns=True
    )
    fetch_status = attempts_and_targets.groupBy(*PAGE_KEY).agg(
        (bool_or("wanted") & (count_if("succeeded") == 0)).alias("due"),
        count("succeeded").alias("n_failed"),
    )
    return fetch_status.filter("due").drop("due")
