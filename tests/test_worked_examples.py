"""Test jobs against hand-calculated results, independent of any SQL, on small inputs with ties, nulls and duplicates."""

from tallymill.catalog import get_all_jobs
from tallymill.concurrency import run_concurrently
from tallymill.sources.schemas import SOURCE_COLUMNS
from tests.support import make_lookup, collect_sorted, write_sources

VIEW, ADD, PURCHASE, IMPRESSION, CLICK = range(1, 6)
MENU = [
    make_lookup(1, "Topping", "Leek"),
    make_lookup(2, "Topping", "Cheese"),
    make_lookup(3, "Topping", "Fig"),
    make_lookup(10, "Pizza", "EMBER classic", toppings="1, 2", price="12.00"),
    make_lookup(11, "Pizza", "Garden Drift", toppings="1", price="10.00"),
    make_lookup(12, "Pizza", "Bare", toppings="", price="5.00"),
]


def assert_results(
    spark, source_dir: str, package: str, **expected: list[tuple]
) -> None:
    def run_job(job_name: str) -> list[tuple]:
        return collect_sorted(
            get_all_jobs()[f"{package}.{job_name}"](spark, source_dir)
        )

    for (job_name, expected_rows), actual_rows in zip(
        expected.items(), run_concurrently(spark, run_job, expected)
    ):
        assert actual_rows == expected_rows, job_name


def test_integrity_audit(spark, tmp_path):
    orders = [
        (1, 5, pizza_id, None, None, None) for pizza_id in (10, 10, 1, 1, 99, None)
    ]
    tables = dict.fromkeys(SOURCE_COLUMNS, []) | {
        "lookups": MENU,
        "customer_orders": orders,
    }
    source_dir = write_sources(
        tmp_path, **tables | {"registrations": [(5, None, None)] * 2}
    )
    assert collect_sorted(
        get_all_jobs()["sources.integrity_audit"](spark, source_dir).filter(
            "row_count > 0"
        )
    ) == [
        ("customer_orders", "customer_id", "registrations.customer_id", 6, 0, 0, 0),
        ("customer_orders", "pizza_id", "Pizza.id", 6, 1, 3, 2),
        ("lookups", "parent_id", "lookups.id", 6, 6, 0, 0),
    ]


def test_loyalty_jobs(spark, tmp_path):
    """3 January 2021 is the first Sunday of the year."""
    registrations = [
        (1, "a", "2021-01-09"),
        (1, "b", "2021-01-03"),
        (2, "c", None),
        (3, "d", "2021-01-02"),
    ]
    registrations += [
        (4, "e", "2021-01-08"),
        (4, "e", "2021-01-08"),
        (None, "f", "2021-01-01"),
    ]
    sales = [
        (1, 10, 2),
        (1, 10, 3),
        (1, 10, 3),
        (1, 11, 3),
        (1, 11, 8),
        (2, 11, 8),
        (1, 99, 5),
        (None, 10, 5),
    ]
    orders = [
        (0, customer_id, pizza_id, None, None, f"2021-01-0{day} 23:59:59")
        for customer_id, pizza_id, day in sales
    ]
    assert_results(
        spark,
        write_sources(
            tmp_path, lookups=MENU, registrations=registrations, customer_orders=orders
        ),
        "loyalty",
        member_ranking=[
            (1, "2021-01-02", "EMBER classic", "12.00", "N", None),
            (1, "2021-01-03", "EMBER classic", "12.00", "Y", 1),
            (1, "2021-01-03", "EMBER classic", "12.00", "Y", 1),
            (1, "2021-01-03", "Garden Drift", "10.00", "Y", 1),
            (1, "2021-01-08", "Garden Drift", "10.00", "Y", 2),
            (2, "2021-01-08", "Garden Drift", "10.00", "N", None),
        ],
        weekly_signups=[
            ("anchored", 2021, 1, 2),
            ("anchored", 2021, 2, 1),
            ("sunday", 2021, 0, 1),
            ("sunday", 2021, 1, 2),
        ],
    )


def test_delivery_jobs(spark, tmp_path):
    """Orders 1 and 2 are delivered, 3 is cancelled, 4 has no delivery run, and 9 has a run but no order lines."""
    friday = "2021-01-01 12:00:00"
    saturday = "2021-01-02 23:30:00"
    orders = [
        (1, 7, 10, "1", "2, 2,3", friday),
        (1, 7, 10, "1", "2, 2,3", friday),
        (2, 7, 11, "NULL", "", friday),
        (2, 7, 11, None, "3,99", saturday),
        (3, 8, 12, "2", None, saturday),
        (4, 8, None, None, None, None),
        (None, None, 99, None, "1", friday),
    ]
    runs = [
        (1, 5, "2021-01-01 12:10:59", "10km", "30 mins", "null", None),
        (1, 4, "2021-01-01 11:58:01", " 2.5 KM", "0", "", None),
        (2, None, "2021-01-01 12:20:00", "1", "9minutes", None, None),
        (3, 6, "2021-02-30 00:00:00", "3,5km", "45", "Closed", None),
        (9, 3, None, "null", "1h 5m", None, None),
    ]
    source_dir = write_sources(
        tmp_path, lookups=MENU, customer_orders=orders, runner_orders=runs
    )
    assert_results(
        spark,
        source_dir,
        "delivery",
        order_overview=[(6, 4, 1, 2, 45)],
        items_by_type=[
            (10, "EMBER classic", 2, 2, 1),
            (11, "Garden Drift", 2, 2, 2),
            (12, "Bare", 1, 0, 3),
        ],
        customer_mix=[(7, 2, 2, 0, 3, 1, 2), (8, 0, 0, 1, 0, 0, 0)],
        customer_distance=[(7, "4.50", "4.50"), (8, None, None)],
        volume_by_time=[
            (None, "Friday", 3),
            (None, "Saturday", 2),
            (12, None, 3),
            (23, None, 2),
        ],
        run_speed=[
            (None, 2, "1.00", 9, "6.67"),
            (4, 1, "2.50", 0, None),
            (5, 1, "10.00", 30, "20.00"),
        ],
        prep_by_size=[(1, 0, None), (2, 3, "9.67")],
        top_modifiers=[
            ("exclusion", 1, "Leek", 2, 1),
            ("exclusion", 2, "Cheese", 1, 2),
            ("extra", 1, "Leek", 1, 3),
            ("extra", 2, "Cheese", 2, 2),
            ("extra", 3, "Fig", 3, 1),
        ],
        ingredient_usage=[(1, "Leek", 2), (2, "Cheese", 4), (3, "Fig", 3)],
        line_ingredient_set=[
            *[
                (1, line, 10, *item)
                for line in (1, 2)
                for item in [(1, "Leek", 0), (2, "Cheese", 2), (3, "Fig", 1)]
            ],
            (2, 1, 11, 1, "Leek", 1),
            (2, 2, 11, 1, "Leek", 1),
            (2, 2, 11, 3, "Fig", 1),
        ],
    )
    expected_statuses = [
        (1, 2, 2, friday, "delivered", 4),
        (2, 2, 1, friday, "delivered", None),
        (3, 1, 1, saturday, "cancelled", None),
        (4, 1, 0, None, "unassigned", None),
        (9, 0, 1, None, "unknown_order", 3),
    ]
    assert_results(spark, source_dir, "streaming", order_status=expected_statuses)

    uneven_orders_dir = write_sources(
        tmp_path / "larger",
        customer_orders=orders[:3],
        runner_orders=[runs[0], runs[2]],
    )
    assert_results(
        spark, uneven_orders_dir, "delivery", customer_distance=[(7, "7.00", "5.50")]
    )


def test_subscription_jobs(spark, tmp_path):
    plan_changes = [
        (1, 0, "2020-11-01"),
        (1, 0, "2020-11-01"),
        (1, 3, "2020-12-02"),
        (1, 4, "2021-01-05"),
    ]
    plan_changes += [(2, 0, "2020-11-10"), (2, 4, "2020-11-17"), (2, 9, "2020-12-01")]
    plan_changes += [
        (3, 3, "2020-12-31"),
        (3, 0, "2020-12-31"),
        (4, None, "2020-01-01"),
        (None, 1, "2020-01-01"),
    ]
    source_dir = write_sources(tmp_path, subscriptions=plan_changes)
    assert_results(
        spark,
        source_dir,
        "subscriptions",
        churn_report=[(3, 2, "66.7", 1, 33, 2, 16)],
        journey=[
            (1, 1, 0, "trial", "0.00", "2020-11-01", 3, 31),
            (1, 2, 3, "pro annual", "199.00", "2020-12-02", 4, 34),
            (1, 3, 4, "churn", None, "2021-01-05", None, None),
            (2, 1, 0, "trial", "0.00", "2020-11-10", 4, 7),
            (2, 2, 4, "churn", None, "2020-11-17", 9, 14),
            (2, 3, 9, None, None, "2020-12-01", None, None),
            (3, 1, 0, "trial", "0.00", "2020-12-31", 3, 0),
            (3, 2, 3, "pro annual", "199.00", "2020-12-31", None, None),
        ],
        monthly_starts=[
            ("2020-11-01", "November", 0, 2, 0),
            ("2020-11-01", "November", 4, 1, 1),
            ("2020-12-01", "December", 0, 1, 0),
            ("2020-12-01", "December", 3, 2, 0),
            ("2020-12-01", "December", 9, 1, 0),
            ("2021-01-01", "January", 4, 1, 1),
        ],
        post_trial_mix=[(3, "pro annual", 2, "66.7"), (4, "churn", 1, "33.3")],
        days_to_annual_buckets=[(0, "-29-0", 1, 0), (60, "31-60", 1, 31)],
        plan_switches=[(0, 3, 2), (0, 4, 1), (3, 4, 1), (4, 9, 1)],
        cohort_retention=[
            ("2020-11-01", 0, 2, 0, "0.00"),
            ("2020-11-01", 1, 2, 1, "50.00"),
            ("2020-12-01", 0, 1, 1, "100.00"),
        ],
    )
    expected_plans = [
        (1, 4, "2021-01-05", "2020-11-01", True),
        (2, 9, "2020-12-01", "2020-11-10", False),
        (3, 3, "2020-12-31", "2020-12-31", False),
    ]
    assert_results(spark, source_dir, "streaming", current_plans=expected_plans)


def test_ledger_jobs(spark, tmp_path):
    """Region 7 has allocations of 1, 2, 2, 9 and -1 days. Customer 1's December balance is 0, then 100, then 40."""
    allocations = [
        (1, 7, 1, "2020-01-01", "2020-01-02"),
        (1, 7, 1, "2020-01-03", "2020-01-05"),
        (1, 7, 1, "2020-01-03", "2020-01-05"),
        (1, 7, 2, "2020-01-06", "2020-01-15"),
        (1, 8, 2, "2020-01-16", "9999-12-31"),
        (2, 7, None, "2020-01-01", "2019-12-31"),
        (None, 99, 3, "2020-01-01", "2020-01-03"),
    ]
    txns = [
        (1, "2020-12-12", "deposit", 50),
        (1, "2020-12-12", "Deposit", 50),
        (1, "2020-12-22", "purchase", 60),
    ]
    txns += [
        (2, "2020-11-30", "deposit", 5),
        (2, "2020-12-01", None, 9),
        (2, "2021-11-01", "purchase", None),
    ]
    txns += [(None, "2020-12-01", "deposit", 1_000)]
    regions = [make_lookup(7, "Region", "North"), make_lookup(8, "Region", "South")]
    assert_results(
        spark,
        write_sources(
            tmp_path,
            lookups=regions,
            customer_nodes=allocations,
            customer_transactions=txns,
        ),
        "ledger",
        node_report=[
            (None, None, 6, 3, 2, 3),
            (7, "North", 4, 2, 2, 3),
            (8, "South", 1, 1, 1, None),
        ],
        reallocation_quantiles=[(7, "North", 5, 9, 9, 9)],
        duration_percent_rank=[
            (7, "North", -1, 1, 0.0),
            (7, "North", 1, 1, 0.25),
            (7, "North", 2, 2, 0.5),
            (7, "North", 9, 1, 1.0),
        ],
        node_stays=[(7, "North", 2, "7.50", 10)],
        out_of_range_dates=[(*allocations[4], True), (*allocations[5], False)],
        closing_balance=[
            (1, "2020-12-01", 40, 40),
            (2, "2020-11-01", 5, 5),
            (2, "2020-12-01", -9, -4),
            (2, "2021-11-01", 0, -4),
        ],
        type_totals=[
            (None, 1, 9, 1, 1, 9),
            ("deposit", 4, 1_105, 2, 2, 53),
            ("purchase", 2, 60, 2, 1, 30),
        ],
        active_customers=[("2020-12-01", 1)],
        storage_by_policy=[("2020-11-01", 1, 5, 0, 5), ("2020-12-01", 2, 40, 45, 100)],
    )


def test_weekly_jobs(spark, tmp_path):
    """Monday 8 June 2020 is in week 23, the last week before the change. Sunday 14 June starts week 24."""
    weekly_sales = [
        ("8/6/20", "North", "Retail", "C1", "New", 3, 100),
        ("08/06/2020", "NORTH", "retail", "c1", "New", 1, 100),
        ("8/6/20", "South", "Online", "F2", None, 0, 400),
        ("15/6/20", "North", "Retail", "F3", "New", 4, 100),
        ("14/6/20", "South", "Online", "F2", None, 2, 200),
        ("15/6/20", None, None, "null", "Guest", None, None),
        ("31/6/20", "North", "Retail", "F3", "New", 1, 100),
        ("7/1/19", "North", "Retail", None, "New", 1, -5),
    ]
    weeks_with_data = {
        1: (1, False, "Monday"),
        23: (3, False, "Monday"),
        24: (3, False, "Sunday, Monday"),
    }
    worst_impacts = [
        ("age_band", "Middle Aged", 400, 200, -200, "-50.00"),
        ("customer_type", "new", 200, 100, -100, "-50.00"),
        ("demographic", "Families", 400, 300, -100, "-25.00"),
        ("platform", "online", 400, 200, -200, "-50.00"),
        ("region", "north", 200, 100, -100, "-50.00"),
    ]
    tied_impacts = [
        ("platform", "retail", 200, 100, -100, "-50.00"),
        ("region", "south", 400, 200, -200, "-50.00"),
    ]
    assert_results(
        spark,
        write_sources(tmp_path, weekly_sales=weekly_sales),
        "weekly",
        calendar_audit=[
            (week, *weeks_with_data.get(week, (0, True, None))) for week in range(1, 54)
        ],
        region_month_sales=[
            (None, 6, None),
            ("north", 1, -5),
            ("north", 6, 300),
            ("south", 6, 600),
        ],
        platform_share=[
            (2019, 1, -5, "100.00", None),
            (2020, 6, 900, "33.33", "66.67"),
        ],
        demographic_share=[
            (2019, -5, None, None, "100.00"),
            (2020, 900, "22.22", "77.78", None),
        ],
        retail_contribution=[
            ("Retirees", "Families", 200, 1),
            ("Young Adults", "Couples", 200, 1),
            ("unknown", "unknown", -5, 3),
        ],
        transaction_size=[
            ("platform", None, None, None, None, None),
            ("platform", None, "online", 2, "100.00", "300.00"),
            ("platform", None, "retail", 9, "38.33", "32.78"),
            ("year", 2019, None, 1, "-5.00", "-5.00"),
            ("year", 2020, None, 10, "64.58", "90.00"),
            ("year_platform", 2019, "retail", 1, "-5.00", "-5.00"),
            ("year_platform", 2020, None, None, None, None),
            ("year_platform", 2020, "online", 2, "100.00", "300.00"),
            ("year_platform", 2020, "retail", 8, "52.78", "37.50"),
        ],
        impact_by_dimension=sorted(worst_impacts + tied_impacts),
        worst_impact=worst_impacts,
    )


def test_web_jobs(spark, tmp_path):
    """Visit a clicks an ad and buys twice; b abandons checkout; c only sees an ad. Customer 1 has visits a and c."""
    january_end = "2020-01-31 23:59:59"
    february_start = "2020-02-01 00:00:00"
    lookups = [
        make_lookup(1, "Page", "Boots", product_id=7, product_category="Shoes"),
        make_lookup(2, "Page", "Cap", product_id=8),
        make_lookup(3, "Page", "CHECKOUT"),
        make_lookup(4, "Page", "Confirmation"),
        make_lookup(
            5,
            "Campaign",
            "Winter",
            start_date="2020-01-01 00:00:00",
            end_date=january_end,
        ),
    ]
    visit_steps = {
        ("a", "x"): [
            (1, VIEW),
            (1, ADD),
            (1, CLICK),
            (3, VIEW),
            (4, PURCHASE),
            (9, PURCHASE),
        ],
        ("b", "y"): [(1, VIEW), (1, VIEW), (2, ADD), (2, ADD), (3, VIEW)],
        ("c", "z"): [(9, IMPRESSION)],
        (None, None): [(3, None)],
    }
    events = [
        (*visit, page, action, None, january_end)
        for visit, steps in visit_steps.items()
        for page, action in steps
    ]
    events.append(("c", "z", 9, 6, None, february_start))
    registrations = [
        (1, "x", None),
        (1, "z", None),
        (2, "y", None),
        (2, None, None),
        (None, "w", None),
    ]
    assert_results(
        spark,
        write_sources(
            tmp_path, lookups=lookups, web_events=events, registrations=registrations
        ),
        "web",
        category_funnel=[(None, 0, 2, 2, 0), ("Shoes", 3, 1, 0, 1)],
        site_overview=[(2, 2, 3, "33.3333", "66.67", "50.00")],
        monthly_traffic=[
            ("2020-01-01", 3, 5, 3, 2, 1, 1, 1),
            ("2020-02-01", 1, 0, 0, 0, 0, 0, 1),
        ],
        top_pages=[
            ("all_events", 1, 1, "Boots", 5),
            ("all_events", 2, 3, "CHECKOUT", 3),
            ("all_events", 3, 2, "Cap", 2),
            ("views", 1, 1, "Boots", 3),
            ("views", 2, 3, "CHECKOUT", 2),
        ],
        funnel_leaders=[
            ("abandoned", 1, 2, "Cap", "2.00"),
            ("abandoned", 2, 1, "Boots", "0.00"),
            ("cart_adds", 1, 2, "Cap", "2.00"),
            ("cart_adds", 2, 1, "Boots", "1.00"),
            ("conversion", 1, 1, "Boots", "33.33"),
            ("fewest_views", 1, 2, "Cap", "0.00"),
            ("fewest_views", 2, 1, "Boots", "3.00"),
            ("purchased", 1, 1, "Boots", "1.00"),
            ("purchased", 2, 2, "Cap", "0.00"),
            ("views", 1, 1, "Boots", "3.00"),
            ("views", 2, 2, "Cap", "0.00"),
        ],
        campaign_uplift=[
            (5, "Winter", "clicked", 1, 1, "100.00", "2.00", "1.00", "100.00"),
            (5, "Winter", "none", 1, 0, "0.00", "3.00", "2.00", "0.00"),
            (5, "Winter", "shown", 1, 0, "0.00", "0.00", "0.00", "0.00"),
        ],
        customer_uplift=[
            (5, "Winter", "clicked", 1, 1, "100.00", "2.00", "1.00", "100.00"),
            (5, "Winter", "none", 1, 0, "0.00", "3.00", "2.00", "0.00"),
        ],
    )


def test_retail_jobs(spark, tmp_path):
    """Style C is a direct child of the category, so it is not a product. Transaction totals are 40, 35, 0 and 7."""
    hierarchy = [
        make_lookup(1, "Category", "Women"),
        make_lookup(2, "Segment", "Jeans", parent_id=1),
        make_lookup(3, "Style", "Slim", code="A", parent_id=2, price="10.00"),
        make_lookup(4, "Style", "Wide", code="B", parent_id=2),
        make_lookup(5, "Style", "Stray", code="C", parent_id=1),
    ]
    sales = [
        ("r", "A", 1, "10.00", 5, True),
        ("r", "A", 1, "10.00", 10, True),
        ("r", "B", 1, "20.00", None, False),
    ]
    sales += [
        ("s", "A", 1, "10.00", 0, True),
        ("s", "B", 2, "12.50", 0, True),
        ("t", "A", 0, "10.00", 0, None),
    ]
    sales += [("u", "C", 1, "7.00", 50, False), (None, "C", -2, "7.00", 0, True)]
    slim_name = "Slim Jeans - Women"
    wide_name = "Wide Jeans - Women"
    assert_results(
        spark,
        write_sources(tmp_path, lookups=hierarchy, retail_sales=sales),
        "retail",
        product_details=[
            ("A", "10.00", slim_name, 1, 2, 3, "Women", "Jeans", "Slim"),
            ("B", None, wide_name, 1, 2, 4, "Women", "Jeans", "Wide"),
        ],
        best_sellers=[
            ("category", 1, 1, "A", slim_name, 3, "30.00"),
            ("category", 1, 1, "B", wide_name, 3, "45.00"),
            ("overall", None, 1, "B", wide_name, 3, "45.00"),
            ("overall", None, 2, "A", slim_name, 3, "30.00"),
            ("segment", 2, 1, "A", slim_name, 3, "30.00"),
            ("segment", 2, 1, "B", wide_name, 3, "45.00"),
        ],
        hierarchy_rollup=[
            (1, "Category", "Women", 3, 2, 5, "68.00"),
            (2, "Segment", "Jeans", 2, 1, 6, "75.00"),
            (3, "Style", "Slim", 1, 0, 3, "30.00"),
            (4, "Style", "Wide", 1, 0, 3, "45.00"),
            (5, "Style", "Stray", 1, 0, -1, "-7.00"),
        ],
        transaction_stats=[
            ("all", 4, "100.00", 2, "20.50", "1.50"),
            ("member", 2, "50.00", 2, "27.50", "1.00"),
            ("non_member", 2, "50.00", 1, "13.50", "2.00"),
        ],
        revenue_quartiles=[(4, "7.00", "35.00", "40.00")],
        penetration=[("A", slim_name, 2, "50.00"), ("B", wide_name, 2, "50.00")],
        frequent_itemsets=[("A,B", 2, 2, "50.00")],
        association_rules=[
            ("A", "B", 2, "100.00", "2.00"),
            ("B", "A", 2, "100.00", "2.00"),
        ],
    )


def test_interest_jobs(spark, tmp_path):
    """Interests 1 and 2 have six months of data, 3 has one duplicated month, and 4 has none. interest_map lacks 2."""

    def make_metric(interest_id, month, composition="1.00", ranking=1):
        return str(month), "2019", None, interest_id, composition, None, ranking, None

    metrics = [
        make_metric(1, month, "5.00" if month == 2 else "1.00", month)
        for month in range(1, 7)
    ]
    metrics += [
        make_metric(1, 13, "5.00", 2),
        *[make_metric(2, month, f"{month}.00") for month in range(1, 7)],
    ]
    metrics += [make_metric(3, "01"), make_metric(3, "01"), make_metric(None, 7)]
    created_at = "2019-02-10 00:00:00"
    interest_map = [
        (1, "Golf", None, created_at, None),
        (3, "Golf", "", None, None),
        (4, "Chess", None, None, None),
    ]
    golf_attrs = interest_map[0][1:]
    detail_rows = [
        (
            1,
            f"2019-0{month}-01",
            "5.00" if month == 2 else "1.00",
            None,
            month,
            None,
            *golf_attrs,
            month < 3,
            month < 2,
        )
        for month in range(1, 7)
    ]
    assert_results(
        spark,
        write_sources(tmp_path, interest_metrics=metrics, interest_map=interest_map),
        "interests",
        orphan_keys=[(2, "not_in_map", 1), (4, "not_in_metrics", 1)],
        coverage=[(1, "Golf", 7, 6, 6, True), (3, "Golf", 2, 1, 6, False)],
        detail=detail_rows
        + [
            (
                3,
                "2019-01-01",
                "1.00",
                None,
                1,
                None,
                "Golf",
                "",
                None,
                None,
                False,
                False,
            )
        ]
        * 2,
        coverage_curve=[(2, 1, "100.00")],
        removal_impact=[
            (None, 1, 0, 1, 0, 1, "0.00"),
            ("2019-01-01", 4, 0, 2, 2, 2, "50.00"),
            *[(f"2019-0{month}-01", 2, 0, 2, 0, 2, "0.00") for month in range(2, 7)],
            ("2019-07-01", 1, 1, 0, 0, 0, None),
        ],
        composition_extremes=[
            ("bottom", 1, 1, None, "5.00"),
            ("bottom", 1, 1, "2019-02-01", "5.00"),
            ("bottom", 2, 2, "2019-06-01", "6.00"),
            ("top", 1, 2, "2019-06-01", "6.00"),
            ("top", 2, 1, None, "5.00"),
            ("top", 2, 1, "2019-02-01", "5.00"),
        ],
        best_average_rank=[(1, 1, "Golf", "3.29")],
    )
