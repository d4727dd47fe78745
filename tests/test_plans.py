"""Check physical plans for performance regressions that would go unnoticed on small test data."""

import re

import pytest

from halfstar.plans import exploration, models, preparation
from tests.checking import get_physical_plan


def test_validity_and_level_filters_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(exploration.ratings_within_sd(spark, awkward_dir))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "IsNotNull(user_id)" in pushed_filters
        and pushed_filters.count("In(rating") == 2
    )
    assert "Exchange" not in plan


def test_report_prunes_unused_columns(spark, awkward_dir):
    read_schemas = " ".join(
        re.findall(
            r"ReadSchema: (.*)",
            get_physical_plan(exploration.single_genre_profile(spark, awkward_dir)),
        )
    )
    assert (
        "genres" in read_schemas
        and "title" not in read_schemas
        and "rating_id" not in read_schemas
    )


def test_top_k_avoids_global_sort(spark, awkward_dir):
    plan = get_physical_plan(exploration.top_movies(spark, awkward_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_large_catalogue_uses_salted_join(spark, awkward_dir):
    plan = get_physical_plan(preparation.enrich_ratings(spark, awkward_dir))
    assert "Broadcast" not in plan and re.search(
        r"hashpartitioning\(movie_id#\w+, _piece", plan
    )


def test_movie_user_model_avoids_python_udfs(
    spark, awkward_dir, awkward_split, monkeypatch
):
    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", None)
    assert "Python" not in get_physical_plan(
        models.model_movie_user(spark, awkward_dir, awkward_split)
    )
