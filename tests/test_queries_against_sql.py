"""Check that every query with a reference SQL statement returns the same results as that statement."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

import cardscreen
from cardscreen.catalog import QUERIES
from cardscreen.expected import load_expected_sql
from tests.support import assert_matches_sql, data_folder

QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if any(Path(cardscreen.__file__).parent.glob(f"*/sql/{name}.sql"))
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, harsh, odd_folder
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since small Spark jobs spend most of their time waiting."""
    inputs = {"sample": (spark, data_folder("sf0.001")), "odd": (harsh, odd_folder)}

    def compare(name: str, tables: str) -> None:
        session, data_dir = inputs[tables]
        assert_matches_sql(
            QUERIES[name](session, data_dir), load_expected_sql(name), data_dir
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
