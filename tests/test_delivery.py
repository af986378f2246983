import random
from datetime import datetime, timedelta

import pytest

from tallymill.domains.delivery import cleaning, jobs, menu, runners, sql
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore
from tests.support import (
    assert_matches_sql,
    make_lookup,
    get_query_plan,
    collect_sorted,
    write_sources,
)

NOON = "2021-01-01 12:00:00"
LOOKUPS = [
    make_lookup(1, "Topping", "Leek"),
    make_lookup(2, "Topping", "Cheese"),
    make_lookup(3, "Topping", "basil"),
    make_lookup(10, "Pizza", "Ember Classic", toppings="1, 2"),
    make_lookup(11, "Pizza", "Bare", toppings=""),
]

# Synthetic record with deliberately unparseable values.
MALFORMED_RUNNER_ORDER = (3, 8, "soon", "3,5km", "1h 5m", "", 9)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    first_run = (1, 7, "2021-01-01 13:10:59", "10km", "30 mins", "null", 5)
    return write_sources(
        tmp_path_factory.mktemp("delivery"),
        lookups=LOOKUPS,
        customer_orders=[
            (1, 5, 10, "null", "3, 2,2, 77", NOON),
            (1, 5, 10, "2", "2", NOON),
            (2, 5, 11, None, "1", NOON),
            (2, 5, 11, None, None, NOON),
            (2, 5, 11, None, None, NOON),
        ],
        runner_orders=[
            first_run,
            first_run,
            (2, 7, "NULL", "4", "", "Customer left", 1),
            MALFORMED_RUNNER_ORDER,
        ],
    )


def test_clean_orders_is_idempotent(spark, source, output):
    jobs.clean_orders(spark, source, output)
    cleaned_df = jobs.clean_orders(spark, source, output)
    assert collect_sorted(cleaned_df, "order_id", "line_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
        (2, 3),
    ]
    assert collect_sorted(
        cleaning.numbered_lines(cleaned_df.repartition(3))
    ) == collect_sorted(cleaned_df)


def test_malformed_runs_are_retained_and_raw_records_saved(spark, source, output):
    assert (3, 8, None, None, None, None, True) in collect_sorted(
        jobs.clean_runs(spark, source, output)
    )
    assert collect_sorted(
        TableStore(spark, output).read("delivery_unreadable_runs")
    ) == [MALFORMED_RUNNER_ORDER]


def test_run_measures_are_parsed_once_and_pruned_when_unused(spark, source):
    raw_runs_df = read_source(spark, source, "runner_orders")
    assert (
        get_query_plan(cleaning.parse_runs(raw_runs_df), "formatted").count(
            "regexp_extract"
        )
        == 2
    )
    pruned_plan = get_query_plan(
        cleaning.clean_runs(raw_runs_df).select("order_id", "distance"), "formatted"
    )
    assert (
        pruned_plan.count("regexp_extract") == 1
        and "ReadSchema: struct<order_id:bigint,distance:string>" in pruned_plan
    )
    assert collect_sorted(cleaning.unreadable_runs(raw_runs_df)) == [
        MALFORMED_RUNNER_ORDER
    ]


def test_modifier_rows_job_also_writes_recipe_rows(spark, source, output):
    assert jobs.modifier_rows(spark, source, output).count() == 8
    assert collect_sorted(TableStore(spark, output).read("delivery_recipe_rows")) == [
        (10, "1"),
        (10, "2"),
    ]


def test_duplicate_run_counts_twice_for_pay_but_once_for_revenue_and_rating(
    spark, source, output
):
    assert collect_sorted(jobs.profit_report(spark, source)) == [
        ("24.00", "5.00", "6.00", "29.00", "6.00", "18.00")
    ]
    report_df = jobs.order_report(spark, source, output)
    assert collect_sorted(report_df, "wait_minutes", "speed_kmh", "pizzas") == [
        (70, "20.00", 2)
    ]
    assert collect_sorted(TableStore(spark, output).read("delivery_ratings")) == [
        (1, 5)
    ]


def test_item_and_ingredient_labels(spark, source):
    merged_label = "Ember Classic - Exclude Cheese - Extra Cheese, basil"
    assert collect_sorted(
        jobs.item_labels(spark, source).filter("order_id = 1"),
        "line_label",
        "merged_label",
    ) == [
        ("Ember Classic - Exclude Cheese - Extra Cheese", merged_label),
        ("Ember Classic - Extra Cheese, basil", merged_label),
    ]
    assert collect_sorted(
        jobs.ingredient_labels(spark, source), "label_by_id", "label_by_name"
    ) == [
        (None, None),
        (None, None),
        ("Bare: Leek", "Bare: Leek"),
        ("Ember Classic: Leek", "Ember Classic: Leek"),
        (
            "Ember Classic: Leek, 2xCheese, basil",
            "Ember Classic: basil, 2xCheese, Leek",
        ),
    ]


def test_extend_menu_is_idempotent_per_name_after_partial_failure(
    spark, source, output, monkeypatch
):
    original_append = TableStore.append

    def fail_on_names_table(store, table, df):
        if table == menu.NAMES_TABLE:
            raise RuntimeError("stopped by the test")
        return original_append(store, table, df)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(TableStore, "append", fail_on_names_table)
        jobs.extend_menu(spark, source, output)
    expected = [
        (10, "Ember Classic", 2, "Cheese, Leek"),
        (11, "Bare", 0, None),
        (12, "Supreme", 3, "basil, Cheese, Leek"),
    ]
    assert collect_sorted(jobs.extend_menu(spark, source, output)) == expected
    assert (
        collect_sorted(jobs.extend_menu(spark, source, output, name="SUPREME"))
        == expected
    )
    assert (
        collect_sorted(jobs.extend_menu(spark, source, output, name="Deluxe"))[:-1]
        == expected
    )


def test_menu_reflects_lookup_changes(spark, tmp_path, output):
    def run_extend_menu(*extra_lookups, name="Supreme"):
        source = write_sources(tmp_path / "raw", lookups=[*LOOKUPS, *extra_lookups])
        return collect_sorted(
            jobs.extend_menu(spark, source, output, name),
            "pizza_id",
            "pizza_name",
            "topping_count",
        )[2:]

    assert run_extend_menu() == [(12, "Supreme", 3)]
    new_lookups = [
        make_lookup(12, "Pizza", "Nova", toppings="1"),
        make_lookup(13, "Topping", "Fig"),
    ]
    assert run_extend_menu(*new_lookups) == [(12, "Nova", 1), (14, "Supreme", 4)]
    assert run_extend_menu(*new_lookups, name="nova") == [
        (12, "Nova", 1),
        (14, "Supreme", 4),
    ]


@pytest.mark.parametrize("listed_times", [1, 18, 64])
def test_per_line_wait_times_match_naive_join(
    spark, tmp_path, monkeypatch, listed_times
):
    """Pickups fall before, between and after the order times, on and off minute boundaries. Each run has its own runner."""
    monkeypatch.setattr(runners, "MAX_LISTED_TIMES", listed_times)
    rng = random.Random(9)
    noon = datetime.fromisoformat(NOON)

    def random_timestamp(microsecond_offsets):
        return noon + timedelta(
            seconds=rng.randrange(-300, 300, 15),
            microseconds=rng.choice(microsecond_offsets),
        )

    lines = [
        {"order_id": rng.randrange(6), "order_time": random_timestamp([0, 0, 1, -1])}
        for _ in range(120)
    ]
    runs = [
        {
            "order_id": rng.randrange(7),
            "runner_id": n,
            "pickup_time": str(random_timestamp([0])),
        }
        for n in range(200)
    ]
    lines.append({"order_id": 1, "order_time": None})
    source = write_sources(
        tmp_path, lookups=[], customer_orders=lines, runner_orders=runs + runs[:9]
    )
    assert_matches_sql(
        jobs.runner_scorecard(spark, source), source, sql.RUNNER_SCORECARD
    )


@pytest.mark.parametrize(
    ("waits", "expected"),
    [
        ([(1, 7.5), (2, 10), (4, 15)], (3, 5, 2.5, 1)),
        ([(1, 9), (3, 9)], (2, 9, 0, None)),
        ([(2, 5), (2, 9)], (2, None, None, None)),
    ],
)
def test_prep_time_regression_handles_linear_and_degenerate_inputs(
    spark, tmp_path, waits, expected
):
    noon = datetime.fromisoformat(NOON)
    pickups = [noon + timedelta(minutes=wait) for _, wait in waits]
    source = write_sources(
        tmp_path,
        customer_orders=[
            (n, 1, 10, "", "", noon)
            for n, (size, _) in enumerate(waits)
            for _ in range(size)
        ],
        runner_orders=[
            {"order_id": n, "pickup_time": str(pickup)}
            for n, pickup in enumerate(pickups)
        ],
    )
    assert collect_sorted(jobs.prep_time_model(spark, source)) == [
        pytest.approx(expected)
    ]
