"""Test that each built-in query matches its reference SQL, where one exists."""

import re
from pathlib import Path

import pytest

from rentlens.queries import catalog, has_sql
from tests.support import assert_matches_sql, sample_folder, write_tables

QUERIES = {name: query for name, query in catalog().items() if has_sql(name)}


def matches_sql(spark, data_dir):
    return lambda name: assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, name
    )


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(spark, concurrently, name):
    concurrently(matches_sql(spark, sample_folder("sf0.01")))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_cases_and_skewed_data_without_broadcasts(
    large, odd_folder, concurrently, name
):
    concurrently(matches_sql(large, odd_folder))


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(spark, empty_folder, concurrently, name):
    concurrently(matches_sql(spark, empty_folder))


def test_documentation_lists_every_query():
    text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^\| `(\w+)`", text, re.MULTILINE)) == set(catalog())
