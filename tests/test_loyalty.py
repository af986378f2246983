from datetime import date

import pytest

from tallymill.domains.loyalty import jobs
from tests.support import make_lookup, collect_sorted, write_sources


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Customer 1 joins on 29 December, so their welcome week runs into the next year. Customer 2 never joins."""
    sales = [
        (1, 99, "2020-12-01 12:00:00"),
        (1, 2, "2020-12-20 20:00:00"),
        (1, 2, "2020-12-20 20:00:00"),
        (1, 3, "2020-12-20 23:00:00"),
        (1, 1, "2020-12-29 00:00:00"),
        (1, 2, "2021-01-04 23:59:59"),
        (1, 2, "2021-01-05 00:00:00"),
        (1, 1, None),
        (2, 1, "2021-02-01 12:00:00"),
        (2, 2, "2021-02-02 12:00:00"),
    ]
    return write_sources(
        tmp_path_factory.mktemp("loyalty"),
        lookups=[
            make_lookup(1, "Pizza", "EMBER classic", price="10.00"),
            make_lookup(2, "Pizza", "Plain", price="4.50"),
            make_lookup(3, "Pizza", "Unpriced"),
            make_lookup(99, "Topping", "Not a pizza", price="1.00"),
        ],
        customer_orders=[
            {"customer_id": customer, "pizza_id": pizza, "order_time": ts}
            for customer, pizza, ts in sales
        ],
        registrations=[
            (1, "a", "2020-12-29"),
            (1, "b", "2021-03-01"),
            (2, "c", None),
            (3, "d", "2021-01-02"),
        ],
    )


def test_customer_report(spark, source):
    assert collect_sorted(jobs.customer_report(spark, source)) == [
        (1, 6, "28.00", 4, "380.00", "2020-12-29", 3, "9.00"),
        (2, 2, "14.50", 2, "245.00", None, None, None),
    ]


def test_welcome_week_spans_year_boundary_and_bonuses_do_not_stack(spark, source):
    assert collect_sorted(jobs.promo_points(spark, source)) == [(1, "425.00")]
    assert collect_sorted(
        jobs.promo_points(spark, source, bonus_item="plain", cutoff=date(2020, 12, 20))
    ) == [(1, "180.00")]


def test_items_around_join_preserves_duplicate_sales(spark, source):
    expected = [
        ("first_after", 1),
        ("last_before", 2),
        ("last_before", 2),
        ("last_before", 3),
    ]
    assert (
        collect_sorted(jobs.items_around_join(spark, source), "side", "pizza_id")
        == expected
    )


def test_first_and_favourite_items_keep_ties(spark, source):
    assert collect_sorted(
        jobs.first_items(spark, source), "customer_id", "pizza_id"
    ) == [(1, 2), (1, 3), (2, 1)]
    assert collect_sorted(
        jobs.favourite_items(spark, source), "customer_id", "pizza_id"
    ) == [(1, 2), (2, 1), (2, 2)]
