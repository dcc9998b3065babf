from __future__ import annotations

from datetime import datetime

import pytest

from opsloom.finance.companies import COMPANIES
from opsloom.plans.finance import queries
from tests.support import SimulatedJobFailure, append_landed_rows, collect_sorted_rows

RESULT_COLUMNS = ("gl_account_no", "display_name")


@pytest.fixture
def tables(spark, tmp_path):
    """Write input tables where account 3000 is not staged and a stale version of 4000 loads last."""
    registered = [("1000", 1), ("1000", 2), ("2000", 2), ("3000", 2), ("4000", 1)]
    staged = [
        ("1000", 1, "Old", 1, 1),
        ("1000", 1, "Cash", 2, 2),
        ("1000", 2, "Cash B", 1, 1),
        ("2000", 2, "Sales", 1, 1),
        ("4000", 1, "February", 2, 1),
        ("4000", 1, "January", 1, 2),
    ]
    registry_rows = [
        {"registry": "account", "key_no": key, "source": f"company{company}_accounts"}
        for key, company in registered
    ]
    version_rows = [
        {
            "account_no": key,
            "company": f"company{company}",
            "search_name": name,
            "system_modified_at": f"2024-0{modified_month}-01T00:00:00.0000000+11:00",
            "adf_run_time": f"2024-03-0{load_day} 00:00:00",
        }
        for key, company, name, modified_month, load_day in staged
    ]
    append_landed_rows(tmp_path, "key_registry", registry_rows)
    return append_landed_rows(tmp_path, "account_versions", version_rows)


def test_every_registry_entry_is_also_looked_up_in_first_company(spark, tables):
    assert collect_sorted_rows(
        queries.account_dimension(spark, tables), *RESULT_COLUMNS
    ) == [
        ("1000", "Cash"),
        ("1000", "Cash"),
        ("1000", "Cash B"),
        ("2000", "Sales"),
        ("3000", "Not Available"),
    ]


def test_precedence_follows_company_ranking(spark, tables):
    assert collect_sorted_rows(
        queries.account_dimension_precedence(spark, tables), *RESULT_COLUMNS
    ) == [
        ("1000", "Cash"),
        ("2000", "Sales"),
        ("3000", "Not Available"),
    ]
    reranked_df = queries.account_dimension_precedence(
        spark, tables, ranking=COMPANIES[1::-1]
    )
    assert collect_sorted_rows(reranked_df, *RESULT_COLUMNS) == [
        ("1000", "Cash B"),
        ("2000", "Sales"),
        ("4000", "Not Available"),
    ]


def test_append_is_atomic_and_idempotent_per_run(spark, tables, warehouse, stop_before):
    def run(day: int):
        run_at = datetime(2024, 5, day)
        return queries.account_dimension(
            spark, tables, output=warehouse.location, run_at=run_at
        )

    run(1)
    stop_before("commits")
    with pytest.raises(SimulatedJobFailure):
        run(2)
    assert warehouse.table("account").read().count() == 5
    assert [run(2).count(), run(2).count()] == [5, 5]
    assert warehouse.table("account").read().count() == 10


def test_refresh_keeps_latest_version_and_is_idempotent(spark, tables, warehouse):
    def refresh():
        refreshed_df = queries.refresh_current_accounts(
            spark, tables, output=warehouse.location, cut_off=datetime(2024, 3, 2)
        )
        return collect_sorted_rows(
            refreshed_df.filter("company = 'company1'"), "search_name", "action"
        )

    assert refresh() == [("Cash", "updated"), ("February", "untouched")]
    assert refresh() == [("Cash", "untouched"), ("February", "untouched")]


def test_different_builds_with_same_run_time_append_separate_rows(
    spark, tables, warehouse
):
    builds = [
        (queries.account_dimension, {}),
        (queries.account_dimension_precedence, {}),
        (queries.account_dimension, {"companies": COMPANIES[:1]}),
    ]
    baselines = [
        collect_sorted_rows(build(spark, tables, **options))
        for build, options in builds
    ]
    for (build, options), expected in zip(
        [*builds, builds[0]], [*baselines, baselines[0]]
    ):
        assert (
            collect_sorted_rows(
                build(spark, tables, output=warehouse.location, **options)
            )
            == expected
        )
    assert warehouse.table("account").read().count() == sum(map(len, baselines))
