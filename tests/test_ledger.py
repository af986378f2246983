import random
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallymill.domains.ledger import jobs
from tests import variants
from tests.support import measured, collect_sorted, write_sources


def test_balance_growth_rounds_before_comparison_and_depends_on_baseline(
    spark, tmp_path
):
    balances_and_deltas = [
        (100_000, 5_004),
        (100_000, 5_005),
        (0, 50),
        (-100, 50),
        (-100, -50),
        (-100, 60),
    ]
    transactions = [
        (customer, day, "deposit", amount)
        for customer, amounts in enumerate(balances_and_deltas)
        for day, amount in zip(["2020-03-01", "2021-01-01"], amounts, strict=True)
    ]
    growth_df = jobs.balance_growth(
        spark, write_sources(tmp_path, customer_transactions=transactions)
    )
    assert collect_sorted(growth_df) == [(6, 2, 3, "33.33", "50.00")]


def test_storage_by_node_uses_allocation_active_at_month_end(spark, tmp_path):
    source = write_sources(
        tmp_path,
        customer_transactions=[
            (1, "2019-06-01", "deposit", 50),
            (1, "2020-03-31", None, 80),
        ],
        customer_nodes=[
            (1, 7, 1, "2019-01-01", "2020-03-30"),
            (1, 8, 2, "2020-02-29", "2020-02-29"),
            (1, 8, 3, "2020-02-29", "2020-02-29"),
            (1, 9, None, "2020-03-01", "9999-12-31"),
        ],
    )
    assert collect_sorted(
        jobs.storage_by_node(spark, source, last_month=date(2020, 3, 1))
    ) == [
        ("2020-01-31", 7, 1, 1, 50, 50),
        ("2020-02-29", 8, 2, 1, 50, 50),
        ("2020-03-31", None, None, 1, -30, 0),
    ]


def test_forecast_is_accurate_on_holdout_months(spark, tmp_path):
    """Region 0 has a noisy upward trend and region 1 is flat. Dirty rows and a mistyped year must not affect either."""
    rng = random.Random(1)
    months = [date(2020 + n // 12, n % 12 + 1, 15) for n in range(15)]
    ledger = [(customer, months[0], "deposit", 1_000) for customer in range(200)]
    for customer, day in product(range(200), months):
        ledger.append(
            (
                customer,
                day,
                "deposit",
                rng.randint(-20, 20) + (0 if customer % 2 else 100),
            )
        )
    dirty = [
        (None, months[3], "fee", 9),
        (4, None, "fee", 9),
        (6, months[2], None, None),
        (8, "2202-01-15", "fee", 1),
    ]
    nodes = [
        (customer, customer % 2, 1, "2020-01-01", "9999-12-31")
        for customer in range(200)
    ]
    train = [row for row in ledger if row[1].year == 2020]
    train_source = write_sources(
        tmp_path / "known",
        customer_transactions=train + dirty,
        customer_nodes=nodes + nodes,
    )
    full_source = write_sources(
        tmp_path / "all", customer_transactions=ledger, customer_nodes=nodes
    )

    actual_df = jobs.storage_by_node(
        spark, full_source, date(2021, 1, 1), date(2021, 3, 1)
    )
    forecast_df = jobs.storage_forecast(spark, train_source, as_of=date(2020, 12, 31))
    joined_rows = forecast_df.join(
        actual_df, ["region_id", "month_end"], "full"
    ).collect()
    assert len(joined_rows) == 6
    for row in joined_rows:
        assert row.forecast_units == pytest.approx(row.storage_units, rel=0.01)
        assert row.low_units <= row.storage_units <= row.high_units


def test_forecast_handles_dirty_and_empty_tables(spark, data_dir, tmp_path):
    forecast_df = jobs.storage_forecast(
        spark, variants.damaged(data_dir / "sf0.001", tmp_path / "damaged")
    )
    is_valid = (F.col("low_units") >= 0) & F.col("forecast_units").between(
        F.col("low_units"), F.col("high_units")
    )
    monthly_df = forecast_df.groupBy("month_end").agg(
        F.bool_and(is_valid).alias("sound")
    )
    assert collect_sorted(monthly_df) == [
        ("2021-04-30", True),
        ("2021-05-31", True),
        ("2021-06-30", True),
    ]
    assert jobs.storage_forecast(spark, variants.empty(tmp_path / "empty")).isEmpty()


def test_mistyped_year_shifts_forecast_without_adding_rows_per_customer(
    spark, tmp_path
):
    ledger = [
        (customer, date(2020, month, 1), "deposit", 100)
        for customer in range(2_000)
        for month in (1, 4)
    ]
    nodes = [(customer, 7, 1, "2020-01-01", "9999-12-31") for customer in range(2_000)]
    shuffled_rows = {}
    for year in (2020, 2202):
        latest = [(1, date(year, 5, 1), "fee", 1)]
        source = write_sources(
            tmp_path / str(year),
            customer_transactions=ledger + latest,
            customer_nodes=nodes,
        )
        with measured(spark) as metrics:
            forecast = collect_sorted(
                jobs.storage_forecast(spark, source, horizon=1),
                "as_of",
                "month_end",
                "forecast_units",
            )
        assert [row[:2] for row in forecast] == [(f"{year}-05-31", f"{year}-06-30")]
        shuffled_rows[year] = metrics["shuffled"]
    assert forecast[0][2] == 399_999
    assert shuffled_rows[2202] - shuffled_rows[2020] <= 12 * (
        2202 - 2020
    ), "only the one region should get a row per month"


@pytest.mark.parametrize("idle_rows", [99, 100, 5_000])
def test_forecast_includes_low_volume_months_regardless_of_peak_volume(
    spark, tmp_path, idle_rows
):
    ledger = [(1, date(2020, month, 1), "deposit", 100) for month in range(1, 13)]
    ledger += [(1, "2020-03-02", "fee", 0)] * idle_rows
    nodes = [(1, 7, 1, "2020-01-01", "9999-12-31")]
    source = write_sources(tmp_path, customer_transactions=ledger, customer_nodes=nodes)
    forecast = collect_sorted(
        jobs.storage_forecast(spark, source), "month_end", "forecast_units"
    )
    assert forecast == [
        ("2021-01-31", 1300),
        ("2021-02-28", 1400),
        ("2021-03-31", 1500),
    ]


def test_forecast_beats_naive_baseline_on_sample_holdout_months(spark, data_dir):
    source = str(data_dir / "sf0.1")
    demand_df = jobs.storage_by_node(spark, source, date(2020, 1, 1), date(2021, 3, 1))
    actuals = {
        row[:2]: row[2]
        for row in demand_df.groupBy("region_id", "month_end")
        .sum("storage_units")
        .collect()
    }
    forecast_error = baseline_error = 0
    for as_of in (date(2020, 6, 30), date(2020, 9, 30), date(2020, 12, 31)):
        for row in jobs.storage_forecast(spark, source, as_of=as_of).collect():
            actual_units = actuals.get((row.region_id, row.month_end), 0)
            forecast_error += abs(row.forecast_units - actual_units)
            baseline_error += abs(actuals.get((row.region_id, as_of), 0) - actual_units)
    assert forecast_error < 0.8 * baseline_error
