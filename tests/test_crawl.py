"""Tests for extracting categories, cards, recipes and images from crawled pages and loading the recipe store."""

import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.plain.crawl import Crawl
from tests.plain.nutrition import get_latest_documents
from tests.support import pages
from tests.support.compare import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
)
from wokflow.operators.recipe_store import to_store_schema
from wokflow.plans import crawl
from wokflow.sources.documents import append_to_backup, fetch_images
from wokflow.sources.tables import Inputs, read_table
from wokflow.sources.versions import read_snapshot

INGEST_JOBS = {"keyed": crawl.ingest_keyed_recipes, "flat": crawl.ingest_flat_recipes}


def _rejected(crawled: Crawl) -> list[dict]:
    return select_columns(
        (page for page in crawled.recipe_pages if page["missing"]),
        "site",
        "url",
        "fetch_id",
        "missing",
    )


def _stored_images(crawled: Crawl) -> list[dict]:
    return [
        {
            **dict(zip(["site", "folder", "file_name"], image_key)),
            "fetch_id": fetch["fetch_id"],
            "n_bytes": len(fetch["image_bytes"]),
            "sha256": hashlib.sha256(fetch["image_bytes"]).hexdigest(),
        }
        for image_key, fetch in crawled.images.items()
    ]


EXPECTED = {
    crawl.category_tree: lambda crawled: crawled.categories["keyed"],
    crawl.category_links: lambda crawled: crawled.categories["flat"],
    crawl.listing_cards: lambda crawled: crawled.cards,
    crawl.listing_frontier: lambda crawled: crawled.frontier,
    crawl.keyed_page_fields: lambda crawled: crawled.recipes("keyed").values(),
    crawl.flat_page_fields: lambda crawled: crawled.recipes("flat").values(),
    crawl.rejected_recipe_pages: _rejected,
    crawl.pending_fetches: lambda crawled: crawled.pending,
    crawl.store_new_images: _stored_images,
}


def _list_files(folder: str) -> set[Path]:
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def _one_recipe_crawl() -> list[dict]:
    return [
        pages.make_fetch_record(
            1,
            "keyed",
            "index",
            "/",
            pages.render_keyed_index(
                pages.render_keyed_parent("<h3>湯</h3>", "/categories/60")
            ),
        ),
        pages.make_fetch_record(
            2,
            "keyed",
            "listing",
            "/categories/60?page=1",
            pages.render_keyed_listing([1, 2]),
        ),
        pages.make_fetch_record(
            3, "keyed", "recipe", "/recipes/1", pages.render_keyed_recipe("first")
        ),
        pages.make_fetch_record(4, "keyed", "image", "/a.jpg", b"first"),
    ]


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_matches_reference(spark, tables, crawled, job):
    assert_same_rows(job(spark, tables.folder), EXPECTED[job](crawled))


@pytest.mark.parametrize("site", INGEST_JOBS)
def test_ingest_stores_all_documents_and_is_idempotent(
    spark, tables, crawled, out_dir, site
):
    documents_df = INGEST_JOBS[site](spark, tables.folder, out_dir)
    assert_same_rows(documents_df, crawled.documents(site))
    collection_df = spark.read.parquet(f"{out_dir}/collections/{site}").drop(
        "doc_id", "fingerprint"
    )
    assert_same_rows(
        collection_df,
        to_store_schema(documents_df) if site == "keyed" else documents_df,
    )
    assert_same_rows(
        spark.read.json(f"{out_dir}/backups/{site}", documents_df.schema).drop(
            "folder"
        ),
        documents_df,
    )
    assert spark.read.parquet(f"{out_dir}/images").count() == sum(
        image_key[0] == site for image_key in crawled.images
    )

    written_files = _list_files(out_dir)
    INGEST_JOBS[site](spark, tables.folder, out_dir)
    assert _list_files(out_dir) == written_files


def test_empty_batch_writes_nothing(spark, scratch, out_dir):
    scratch.add("crawl_pages", _one_recipe_crawl()[:2])
    assert crawl.ingest_keyed_recipes(spark, scratch.folder, out_dir).isEmpty()
    assert not _list_files(out_dir)


def test_recrawl_appends_updated_recipe_and_keeps_original_image(
    spark, scratch, out_dir
):
    crawl.ingest_keyed_recipes(
        spark, scratch.add("crawl_pages", _one_recipe_crawl()).folder, out_dir
    )
    updated_page = pages.make_fetch_record(
        5, "keyed", "recipe", "/recipes/1", pages.render_keyed_recipe("edited"), day=11
    )
    scratch.add(
        "crawl_pages",
        [
            updated_page,
            pages.make_fetch_record(
                6, "keyed", "image", "/a.jpg", b"late but older", day=1
            ),
        ],
    )
    crawl.ingest_keyed_recipes(spark, scratch.folder, out_dir)

    stored_df = read_table(
        spark,
        Inputs(tables={"recipes_keyed": f"{out_dir}/collections/keyed"}),
        "recipes_keyed",
    )
    assert {row.doc_id: row.description for row in stored_df.collect()} == {
        1: "first",
        2: "edited",
    }
    assert stored_df.first().ingredients == [("鹽、糖", "少許"), ("蛋", "2顆")]
    keys_df = spark.createDataFrame(
        [("keyed", "60", "1.jpg"), ("keyed", "60", "2.jpg")],
        ["site", "folder", "file_name"],
    )
    assert [
        row.image_bytes
        for row in fetch_images(spark, f"{out_dir}/images", keys_df).collect()
    ] == [b"first"]


def test_incremental_run_parses_only_new_pages_and_prunes_backup_partitions(
    spark, scratch, out_dir
):
    crawl.ingest_keyed_recipes(
        spark, scratch.add("crawl_pages", _one_recipe_crawl()).folder, out_dir
    )
    # Add a deliberately corrupt file to an unrelated partition so any scan of it fails.
    Path(out_dir, "backups/keyed/folder=61").mkdir()
    Path(out_dir, "backups/keyed/folder=61/part-0.json.gz").write_text("not compressed")
    existing_files = set(Path(out_dir, "parsed_pages/keyed").glob("part-*"))

    scratch.add(
        "crawl_pages",
        [
            pages.make_fetch_record(
                5,
                "keyed",
                "recipe",
                "/recipes/1",
                pages.render_keyed_recipe("edited"),
                day=11,
            )
        ],
    )
    assert (
        crawl.ingest_keyed_recipes(spark, scratch.folder, out_dir).first().description
        == "edited"
    )
    new_files = set(Path(out_dir, "parsed_pages/keyed").glob("part-*")) - existing_files
    assert [
        row.fetch_id for row in spark.read.parquet(*map(str, new_files)).collect()
    ] == [5]
    assert spark.read.json(f"{out_dir}/backups/keyed/folder=60").count() == 2


def test_backup_preserves_partition_names_within_length_limit_and_tolerates_missing_index(
    spark, out_dir
):
    names = ["湯" * 82, "/" * 82, "湯" * 83, "湯" * 84, "007", "", None]
    for run in range(2):
        append_to_backup(
            spark.createDataFrame(zip(names), "name string"), out_dir, col("name")
        )
        # Simulate a crash between writing the backup and writing its fingerprint index.
        Path(f"{out_dir}.fingerprints").rename(f"{out_dir}.unwritten-{run}")
    backup_rows = spark.read.json(out_dir, "name string, folder string").collect()
    assert (
        len(backup_rows) == len(names)
        and len({row.folder for row in backup_rows if row.name}) == 5
    )
    assert {row.name for row in backup_rows if row.name == row.folder} == {
        "湯" * 82,
        "/" * 82,
        "007",
        None,
    }


def test_upsert_replaces_stored_documents_with_crawled_versions(spark, tables, crawled):
    stored = get_latest_documents(tables)
    ingested = crawled.documents("keyed")
    sort_columns = ["listing_url", "page", "pos", "category", "subcategory"]
    ingested.sort(
        key=lambda row: [row[column] for column in sort_columns], reverse=True
    )
    updates = {
        row["recipe_id"]: {**row, "ingredients": row["ingredient_names"]}
        for row in ingested
    }
    history = group_rows(tables.rows("recipes_keyed") + ingested, "recipe_id")
    expected = [
        {
            **select_columns(
                [document],
                "recipe_id",
                "recipe_name",
                "likes_text",
                "views_text",
                "image_url",
            )[0],
            "action": (
                "kept"
                if recipe_id not in updates
                else "updated" if recipe_id in stored else "inserted"
            ),
            "n_ingredients": len(document["ingredients"] or []),
            "subcategory_ids": sorted(
                {row["subcategory_id"] for row in history[recipe_id]} - {None}
            ),
        }
        for recipe_id, document in (stored | updates).items()
    ]
    assert_same_rows(crawl.upsert_recipe_store(spark, tables.folder), expected)


def test_interrupted_upsert_leaves_store_readable_and_rerun_is_idempotent(
    spark, scratch, out_dir
):
    scratch.add("crawl_pages", _one_recipe_crawl()).add(
        "recipes_keyed", [{"doc_id": 1, "recipe_id": 9}]
    )
    crawl.upsert_recipe_store(spark, scratch.folder, out_dir)
    store_path = f"{out_dir}/recipe_store"
    original_rows = collect_rows(read_snapshot(spark, store_path).drop("action"))

    # Simulate the partial output of an upsert that was killed mid-write.
    uncommitted_dir = Path(store_path, "version-1")
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off")
    assert_same_rows(read_snapshot(spark, store_path).drop("action"), original_rows)

    crawl.upsert_recipe_store(spark, scratch.folder, out_dir)
    assert_same_rows(read_snapshot(spark, store_path).drop("action"), original_rows)
