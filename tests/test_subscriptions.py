import pytest

from tallymill.domains.subscriptions import jobs
from tests.support import collect_sorted, write_sources

# Each case pairs a customer's plan changes with the expected 2020 payments.
BILLING_CASES = {
    "the day of the month comes back after a short month": (
        [(1, "2020-01-31"), (4, "2020-04-30")],
        [("2020-01-31", "9.90"), ("2020-02-29", "9.90"), ("2020-03-31", "9.90")],
    ),
    "an upgrade from basic is credited once": (
        [(1, "2020-10-10"), (2, "2020-11-20")],
        [
            ("2020-10-10", "9.90"),
            ("2020-11-10", "9.90"),
            ("2020-11-20", "10.00"),
            ("2020-12-20", "19.90"),
        ],
    ),
    "an upgrade on a due date gets no credit": (
        [(1, "2020-10-10"), (3, "2020-11-10")],
        [("2020-10-10", "9.90"), ("2020-11-10", "199.00")],
    ),
    "going annual waits for the paid month to end": (
        [(2, "2020-08-31"), (3, "2020-10-05")],
        [("2020-08-31", "19.90"), ("2020-09-30", "19.90"), ("2020-10-31", "199.00")],
    ),
    "churn before a deferred start cancels it": (
        [(2, "2020-08-15"), (3, "2020-08-20"), (4, "2020-09-01")],
        [("2020-08-15", "19.90")],
    ),
    "an old annual plan renews at the full price": (
        [(1, "2017-03-01"), (3, "2017-03-09")],
        [("2020-03-09", "199.00")],
    ),
    "an unknown plan ends the payments": (
        [(1, "2019-12-05"), (9, "2020-01-06")],
        [("2020-01-05", "9.90")],
    ),
}


@pytest.fixture(scope="module")
def payments(spark, tmp_path_factory):
    rows = [
        (n, plan_id, start_date)
        for n, (changes, _) in enumerate(BILLING_CASES.values())
        for plan_id, start_date in changes
    ]
    return jobs.payment_schedule(
        spark,
        write_sources(tmp_path_factory.mktemp("billing"), subscriptions=rows + rows),
    )


@pytest.mark.parametrize("case", BILLING_CASES)
def test_payments(payments, case):
    customer_payments = payments.filter(
        payments.customer_id == list(BILLING_CASES).index(case)
    )
    expected = [
        (payment_order, *payment)
        for payment_order, payment in enumerate(BILLING_CASES[case][1], start=1)
    ]
    assert (
        collect_sorted(customer_payments, "payment_order", "payment_date", "amount")
        == expected
    )


def test_only_churn_aware_cutoff_uses_churn_date(spark, tmp_path):
    rows = [
        (1, 1, "2020-02-01"),
        (1, 2, "2020-02-01"),
        (1, 4, "2020-04-21"),
        (1, 1, "2021-01-05"),
    ]
    periods = jobs.billing_periods(spark, write_sources(tmp_path, subscriptions=rows))
    expected = [(1, "2020-02-01", "2020-02-01"), (2, "2020-12-31", "2020-04-21")]
    assert (
        collect_sorted(periods, "plan_id", "cutoff_date", "churn_aware_cutoff")
        == expected
    )


def test_monthly_plan_base_ignores_same_month_reactivation_and_drops_empty_plans(
    spark, tmp_path
):
    rows = [
        (1, 1, "2019-03-01"),
        (1, 4, "2020-01-10"),
        (1, 1, "2020-01-20"),
        (1, 2, "2020-02-29"),
    ]
    plan_base = jobs.monthly_plan_base(
        spark, write_sources(tmp_path, subscriptions=rows)
    )
    assert collect_sorted(plan_base.filter("month_end < '2020-04-01'")) == [
        ("2020-01-31", 1, 1, 0, 0),
        ("2020-02-29", 1, 0, 0, 1),
        ("2020-02-29", 2, 1, 1, 0),
        ("2020-03-31", 2, 1, 0, 0),
    ]
