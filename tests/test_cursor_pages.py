"""Test cursor pagination against a Python loop, with consecutive and non-consecutive page IDs."""

from __future__ import annotations

from unittest import mock

import pytest

from opsloom.sources import cursor_pages
from opsloom.sources.cursor_pages import CursorChains
from tests.support import create_df, sort_rows, collect_sorted_rows

PAGES_SCHEMA = (
    "page_id bigint, instance_id bigint, page_params string, next_page_params string, "
    "times array<bigint>"
)
# Maps each instance ID to its pages as (request cursor, next cursor), in arrival order.
IN_ORDER_PAGES = {
    1: [(str(n or ""), str(n + 1)) for n in range(70)] + [("70", "")],
    2: [(None, "a"), ("a", "b"), ("b", "a")],
    3: [("", "a"), ("a", "lost")],
    4: [("", "stale"), ("", None)],
}
OUT_OF_ORDER_PAGES = {
    5: [("a", None), ("", "a")],
    6: [("", "b"), ("a", None), ("b", "a")],
    7: [("", None), ("a", "b"), ("b", None)],
    8: [("a", "b"), ("b", None)],
    9: [("", "a"), ("a", "stale"), ("a", "b"), ("b", None)],
    None: [("", "a"), ("a", None)],
}
PAGE_ARRIVALS = [
    (key, *page)
    for key, pages in (IN_ORDER_PAGES | OUT_OF_ORDER_PAGES).items()
    for page in pages
]


def build_cursor_walks(spark, id_step: int = 1, copies: int = 1) -> CursorChains:
    pages = [(n * id_step, *page, [n, None]) for n, page in enumerate(PAGE_ARRIVALS)]
    return CursorChains(create_df(spark, PAGES_SCHEMA, pages * copies))


@pytest.mark.parametrize(("id_step", "copies"), [(1, 1), (1, 2), (3, 1)])
def test_cursor_chains_match_sequential_traversal(spark, id_step, copies):
    latest_pages = {
        (key, request_cursor or ""): (n, next_cursor)
        for n, (key, request_cursor, next_cursor) in enumerate(PAGE_ARRIVALS)
    }
    expected = []
    for key in IN_ORDER_PAGES | OUT_OF_ORDER_PAGES:
        cursor, position = "", 0
        # Pages with a null instance ID never link to each other.
        while (key, cursor) in latest_pages and (key is not None or position == 0):
            n, cursor = latest_pages.pop((key, cursor))
            expected.append((key, position, n * id_step))
            position += 1

    chains = build_cursor_walks(spark, id_step, copies)
    visited_df = chains.visited()
    assert collect_sorted_rows(
        visited_df, "instance_id", "place", "page_id"
    ) == sort_rows(expected)
    columns = ("instance_id", "outcome", "pages", "unreached_pages", "samples")
    assert collect_sorted_rows(chains.outcomes(visited_df), *columns) == [
        (None, "broken", 0, 2, 0),
        (1, "complete", 71, 0, 71),
        (2, "loop", 3, 0, 3),
        (3, "broken", 2, 0, 2),
        (4, "complete", 1, 0, 1),
        (5, "complete", 2, 0, 2),
        (6, "complete", 3, 0, 3),
        (7, "complete", 1, 2, 1),
        (8, "broken", 0, 2, 0),
        (9, "complete", 3, 0, 3),
    ]


def test_pointer_jumping_only_runs_on_chains_with_non_consecutive_ids(spark):
    with mock.patch.object(
        cursor_pages, "follow_chains", wraps=cursor_pages.follow_chains
    ) as spy:
        build_cursor_walks(spark).visited()
    links_df, _ = spy.call_args.args
    assert {key for (key,) in collect_sorted_rows(links_df, "instance_id")} == set(
        OUT_OF_ORDER_PAGES
    )


def test_empty_input_returns_no_chains(spark):
    chains = CursorChains(create_df(spark, PAGES_SCHEMA, []))
    assert chains.outcomes(chains.visited()).isEmpty()
