"""Tests for ingredient line parsing, nutrient totals, nutrient clusters and health themes."""

import re
from statistics import fmean

import numpy as np
import pytest

from tests.plain import nutrition as plain
from tests.plain.geometry import (
    squared_distances_to_centroids,
    nearest_centroid_fraction,
)
from tests.plain.nutrition import NUTRIENTS
from tests.plain.text import clean_name, half_width, parse_amount
from tests.support.compare import assert_same_rows, group_rows, collect_rows
from wokflow.operators.clustering import cluster_measures
from wokflow.plans import nutrition, search
from wokflow.sources.tables import Inputs


@pytest.fixture(scope="module")
def totals(tables) -> dict:
    return {row["recipe_id"]: row for row in plain.nutrient_totals(tables)}


def test_cleans_ingredient_lines_without_dropping_rows(spark, tables):
    expected = [
        line
        for document in tables.rows("recipes_keyed")
        for line in plain.ingredient_lines(document)
    ]
    assert_same_rows(nutrition.clean_ingredient_lines(spark, tables.folder), expected)


def test_nutrient_totals(spark, tables, totals):
    assert_same_rows(nutrition.recipe_nutrients(spark, tables.folder), totals.values())


def test_theme_profile(spark, tables, totals):
    expected = []
    for theme, rows in group_rows(
        tables.sql("FROM recipe_themes WHERE theme BETWEEN 0 AND 4"), "theme"
    ).items():
        recipe_ids = {row["recipe_id"] for row in rows}
        recipe_totals = [totals[recipe_id] for recipe_id in recipe_ids & totals.keys()]
        non_null = {
            name: [row[name] for row in recipe_totals if row[name] is not None]
            for name in NUTRIENTS
        }
        counts = {
            "n_recipes": len(recipe_ids),
            "n_weighed": sum(row["n_weighed"] > 0 for row in recipe_totals),
        }
        expected.append(
            {
                "theme": theme,
                **counts,
                **{name: fmean(v) if v else None for name, v in non_null.items()},
            }
        )
    assert_same_rows(nutrition.theme_nutrient_profile(spark, tables.folder), expected)


def test_nutrient_clusters_converge_and_are_deterministic(spark, tables, totals):
    rows = collect_rows(nutrition.nutrient_clusters(spark, tables.folder))
    complete_ids = [
        key
        for key, row in totals.items()
        if all(row[name] is not None for name in NUTRIENTS)
    ]
    assert sorted(row["recipe_id"] for row in rows) == sorted(complete_ids)

    points = np.array(
        [[totals[row["recipe_id"]][name] for name in NUTRIENTS] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster"] for row in rows])
    assert set(labels) == set(range(5))
    assert nearest_centroid_fraction(points, labels) == 1
    expected_distances = squared_distances_to_centroids(points, labels)[
        np.arange(len(rows)), labels
    ]
    assert [row["distance"] for row in rows] == pytest.approx(
        expected_distances, abs=1e-9
    )
    assert_same_rows(nutrition.nutrient_clusters(spark, tables.folder), rows)


def test_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    df = spark.createDataFrame(
        [(key, key % 3 * 0.1, 0.1) for key in range(30)], ["key", "varying", "fixed"]
    )
    clusters = group_rows(
        cluster_measures(df, "key", ["varying", "fixed"], k=5), "cluster"
    )
    assert sorted(clusters) == [0, 1, 2]
    for members in clusters.values():
        assert len({row["key"] % 3 for row in members}) == 1
        assert [row["distance"] for row in members] == pytest.approx([0] * 10)


def test_assigned_themes_cover_all_recipes_and_support_theme_search(
    spark, tables, totals, out_dir
):
    assignments = collect_rows(
        nutrition.assign_health_themes(spark, tables.folder, out_dir)
    )
    assert sorted(row["recipe_id"] for row in assignments) == sorted(totals)
    assert {row["theme"] for row in assignments} == set(range(5))
    inputs = Inputs(
        tables.folder, tables={"recipe_themes": Inputs(out_dir).path("assigned_themes")}
    )
    non_imputed = [row for row in assignments if not row.pop("guessed")]
    assert_same_rows(spark.read.parquet(inputs.path("recipe_themes")), non_imputed)
    expected_count = sum(
        min(5, len(rows)) for rows in group_rows(non_imputed, "theme").values()
    )
    assert search.theme_recipes(spark, inputs).count() == expected_count


def test_flat_ingredient_lines_split_at_last_token(spark, tables, crawled):
    expected = []
    for url, recipe in crawled.recipes("flat").items():
        for pos, line in enumerate(recipe["ingredients"], 1):
            *amount_tokens, name = re.sub(
                r"\([^)]*\)", "", half_width(line)
            ).split() or [""]
            quantity, unit = parse_amount("".join(amount_tokens))
            cleaned = {
                "ingredient": clean_name(name),
                "quantity": quantity,
                "unit": unit,
            }
            expected.append({"url": url, "pos": pos, "line": line, **cleaned})
    assert_same_rows(
        nutrition.split_flat_ingredient_lines(spark, tables.folder), expected
    )
