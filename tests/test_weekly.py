"""Tests for the weekly sales jobs. The unparseable dates are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from tallymill.domains.weekly import deliveries, jobs
from tallymill.sources.store import TableStore
from tests.support import collect_sorted, write_sources


def week(week_date, sales, segment="C1"):
    return week_date, "North", "Retail", segment, "Guest", 8, sales


def test_clean_decodes_segments_and_counts_unparseable_dates(spark, tmp_path, output):
    rows = [
        week("2/1/21", 1, "f3"),
        week("3/1/21", -1, "NULL"),
        week("31/2/21", 4, "F4"),
        week(None, None, None),
    ]
    cleaned_df = jobs.clean(spark, write_sources(tmp_path, weekly_sales=rows), output)
    assert collect_sorted(
        cleaned_df,
        "avg_transaction",
        "week_number",
        "segment",
        "age_band",
        "demographic",
    ) == [
        (None, None, None, "unknown", "unknown"),
        ("-0.13", 1, "unknown", "unknown", "unknown"),
        ("0.13", 0, "F3", "Retirees", "Families"),
        ("0.50", None, None, "Retirees", "Families"),
    ]
    assert collect_sorted(TableStore(spark, output).read("weekly_date_check")) == [
        (4, 2)
    ]


def test_impact_report_includes_baseline_week_in_after_period(spark, tmp_path):
    rows = [
        week("18/2/19", 1),
        week("25/2/19", 200),
        week("4/3/19", 150),
        week("11/3/19", 7),
        week("5/3/18", 9),
    ]
    source = write_sources(tmp_path, weekly_sales=rows)
    report = jobs.impact_report(spark, source, baseline=date(2019, 3, 6), widths=[1])
    assert collect_sorted(report) == [
        (2018, 1, None, 9, None, None),
        (2019, 1, 200, 150, -50, "-25.00"),
    ]


def test_load_delivery_overwrites_only_matching_date_partitions(
    spark, tmp_path, output
):
    def load(delivery_name, *rows):
        totals = jobs.load_delivery(
            spark,
            write_sources(tmp_path / delivery_name, weekly_sales=rows),
            output,
            delivery_name,
        )
        return collect_sorted(totals, "week_date", "records", "total_sales")

    load(
        "first",
        week("2/3/20", 1),
        week("9/3/20", 2),
        week("9/3/20", 3),
        week("soon", 4),
    )
    untouched_partition = Path(output, "weekly_history.parquet", "week_date=2020-03-02")
    original_files = sorted(untouched_partition.iterdir())
    second_delivery = [
        week("09/03/2020", 50),
        week("16/3/20", 6),
        week("16/3/20", 6),
        week(None, 7),
    ]
    expected = [("2020-03-02", 1, 1), ("2020-03-09", 1, 50), ("2020-03-16", 2, 12)]
    assert load("second", *second_delivery) == expected
    assert load("second", *second_delivery) == expected
    assert sorted(untouched_partition.iterdir()) == original_files

    store = TableStore(spark, output)
    assert collect_sorted(
        store.read(deliveries.get_quarantine_table_name("first"))
    ) == [week("soon", 4)]
    assert collect_sorted(
        store.read(deliveries.get_quarantine_table_name("second"))
    ) == [week(None, 7)]


def test_quarantine_table_name_rejects_path_traversal():
    with pytest.raises(ValueError):
        deliveries.get_quarantine_table_name("../elsewhere")


def test_unnamed_deliveries_quarantine_invalid_rows_idempotently(
    spark, tmp_path, output
):
    invalid_dates = ("soon", "late")
    sources = [
        write_sources(
            tmp_path / raw_date, weekly_sales=[week("2/3/20", 1), week(raw_date, 2)]
        )
        for raw_date in invalid_dates
    ]
    for source in [*sources, sources[0]]:
        jobs.load_delivery(spark, source, output)
    assert collect_sorted(
        spark.read.parquet(f"{output}/weekly_undated_*"), "week_date"
    ) == [("late",), ("soon",)]
