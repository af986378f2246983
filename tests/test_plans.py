"""Regression tests for query plan optimisations that jobs rely on at scale and that a minor edit could break."""

import re

import pytest

from tallymill.catalog import get_all_jobs
from tallymill.operators import broadcast
from tests.support import measured, get_query_plan, read_rows, write_sources


@pytest.fixture
def plan(spark, data_dir, shuffled_joins):
    return lambda name, mode="simple": get_query_plan(
        get_all_jobs()[name](spark, str(data_dir / "sf0.001")), mode
    )


@pytest.mark.parametrize(
    "name",
    [
        "interests.rolling_leader",
        "interests.composition_extremes",
        "interests.monthly_top_ten",
        "weekly.worst_impact",
    ],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["interests.best_average_rank", "interests.most_volatile"]
)
def test_global_top_k_avoids_full_sort(plan, name):
    assert "TakeOrderedAndProject" in plan(name)


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    funnel_plan = plan("web.conversion_rates", "formatted")
    assert (
        "ReadSchema: struct<visit_id:string,page_id:bigint,event_type:int>"
        in funnel_plan
    )
    assert re.search(
        r"PushedFilters: .*In\(event_type, \[1,2,3\]\).*IsNotNull\(visit_id\)",
        funnel_plan,
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(start_date",
        plan("subscriptions.plan_snapshot", "formatted"),
    )


@pytest.mark.parametrize("name", ["delivery.run_speed", "ledger.out_of_range_dates"])
def test_row_level_jobs_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize(
    "name", ["delivery.customer_distance", "interests.detail", "ledger.storage_by_node"]
)
def test_unbounded_tables_have_no_broadcast_hint(plan, name):
    assert "Broadcast" not in plan(name)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("delivery.runner_scorecard", {"customer_orders": 1, "runner_orders": 2}),
        ("web.visit_summary", {"web_events": 2}),
    ],
)
def test_fact_table_scan_counts(
    spark, data_dir, tmp_path, shuffled_joins, monkeypatch, name, tables
):
    """Duplicating a table's rows leaves aggregate row counts unchanged, so all extra rows read come from that table."""
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    sample = {
        table: read_rows(data_dir / "sf0.001", table)
        for table in [*tables, "lookups", "registrations"]
    }

    def count_rows_read(**overrides):
        with measured(spark) as metrics:
            get_all_jobs()[name](
                spark,
                write_sources(tmp_path / "".join(overrides), **sample | overrides),
            ).collect()
        return metrics["read"]

    baseline = count_rows_read()
    assert {
        table: (count_rows_read(**{table: sample[table] * 2}) - baseline)
        / len(sample[table])
        for table in tables
    } == tables
