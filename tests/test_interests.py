from datetime import date

import pytest
from pyspark.sql import functions as F

from tallymill.domains.interests import jobs, migration
from tallymill.sources.store import TableStore
from tests.support import make_lookup, collect_sorted, write_sources


def make_metric_row(month, interest_id, composition="1.00", percentile="50.00"):
    return (
        str(month),
        "2019",
        "unreliable",
        interest_id,
        composition,
        "1.00",
        1,
        percentile,
    )


def names(*interest_ids):
    return [
        {"id": interest_id, "interest_name": f"Interest {interest_id}"}
        for interest_id in interest_ids
    ]


def test_failed_migration_preserves_old_table_and_completes_on_rerun(
    spark, tmp_path, output, monkeypatch
):
    source = write_sources(
        tmp_path,
        interest_metrics=[
            make_metric_row(7, 1),
            make_metric_row("07", None),
            make_metric_row(13, 2),
        ],
    )
    store = TableStore(spark, output)
    failing_predicate = F.raise_error("stopped by the test").isNull()
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(migration, "identified", lambda df: df.filter(failing_predicate))
        jobs.clean_metrics(spark, source, output)
    assert (
        collect_sorted(migration.read_current_metrics(store), "month_year")
        == [("unreliable",)] * 3
    )

    migrated_df = jobs.clean_metrics(spark, source, output)
    assert collect_sorted(
        migration.read_current_metrics(store), "interest_id", "month_year"
    ) == [(1, "2019-07-01"), (2, None)]
    assert collect_sorted(store.read(migration.RECORDS_TABLE)) == [
        (None, 1),
        ("2019-07-01", 2),
    ]

    rerun_store = TableStore(spark, str(tmp_path / "again"))
    rerun_store.replace("interest_metrics", migrated_df)
    assert collect_sorted(
        jobs.clean_metrics(spark, rerun_store.folder)
    ) == collect_sorted(migrated_df)


def test_consecutive_write_failures_leave_one_table_intact(
    spark, tmp_path, output, monkeypatch
):
    source = write_sources(
        tmp_path, interest_metrics=[make_metric_row(7, 1), make_metric_row(8, None)]
    )
    store = TableStore(spark, output)
    original_replace = TableStore.replace

    def run_with_write_failure(failing_table):
        def failing_replace(self, table, df):
            failing_predicate = F.raise_error("stopped by the test").isNull()
            return original_replace(
                self,
                table,
                df.filter(failing_predicate) if table == failing_table else df,
            )

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(TableStore, "replace", failing_replace)
            jobs.clean_metrics(spark, source, output)
        return collect_sorted(
            migration.read_current_metrics(store), "interest_id", "month_year"
        )

    assert run_with_write_failure(migration.NEW_TABLE) == [
        (None, "unreliable"),
        (1, "unreliable"),
    ]
    assert run_with_write_failure(migration.OLD_TABLE) == [(1, "2019-07-01")]
    assert collect_sorted(jobs.clean_metrics(spark, source, output), "interest_id") == [
        (1,)
    ]


def test_most_volatile_requires_six_distinct_months(spark, tmp_path):
    rows = [
        make_metric_row(month, 1, percentile="10.00" if month < 3 else f"{month}0.00")
        for month in range(1, 7)
    ]
    rows += [
        make_metric_row(13, 1, percentile="60.00"),
        *[make_metric_row(month, 2) for month in (1, 2, 3, 4, 5, 5, 13)],
    ]
    source = write_sources(tmp_path, interest_metrics=rows, interest_map=names(1, 2))
    assert collect_sorted(
        jobs.most_volatile(spark, source), "interest_id", "low_month", "high_month"
    ) == [
        (1, "2019-01-01", None),
        (1, "2019-01-01", "2019-06-01"),
        (1, "2019-02-01", None),
        (1, "2019-02-01", "2019-06-01"),
    ]


def test_top_k_includes_ties_and_excludes_unmapped_interests(spark, tmp_path):
    rows = [
        make_metric_row(1, 9, "9.00"),
        make_metric_row(1, 1, "5.00"),
        make_metric_row(1, 2, "2.00"),
        make_metric_row(1, 2, "2.00"),
        make_metric_row(1, 3),
    ]
    top_df = jobs.monthly_top_ten(
        spark,
        write_sources(tmp_path, interest_metrics=rows, interest_map=names(1, 2, 3)),
        k=2,
    )
    expected = [(1, 1, "3.00", 1), (2, 2, "3.00", 2), (2, 2, "3.00", 2)]
    assert (
        collect_sorted(top_df, "place", "interest_id", "month_mean", "appearances")
        == expected
    )


def test_moving_average_includes_leaders_before_reporting_period(spark, tmp_path):
    rows = [
        make_metric_row(1, 2, "4.00"),
        make_metric_row(1, 1, "4.00"),
        make_metric_row(4, 2, "0.05"),
    ]
    source = write_sources(tmp_path, interest_metrics=rows, interest_map=names(1, 2))
    leaders_df = jobs.rolling_leader(spark, source, first_month=date(2019, 2, 1))
    assert collect_sorted(leaders_df) == [
        ("2019-04-01", 2, "Interest 2", "0.05", "2.03", "Interest 1 : 4.00", None)
    ]


def test_panel_deduplicates_customers_and_attributes_shared_cookie_to_each(
    spark, tmp_path
):
    """Interests 63 and 64 fall on opposite sides of a bitmap word boundary."""
    pages = [make_lookup(n, "Page", "Product", product_id=n % 100) for n in range(200)]
    members = [
        (1, "a", "2020-01-01"),
        (1, "b", None),
        (2, "shared", "2020-01-01"),
        (3, None, "2020-01-01"),
    ]
    non_members = [(4, "shared", None), (None, "a", None)]
    page_views = [
        ("a", 63),
        ("b", 163),
        ("b", 64),
        ("shared", 64),
        ("a", 0),
        ("unregistered", 1),
    ]
    events = [
        (None, cookie, page, None, None, "2020-02-29 23:59:59")
        for cookie, page in page_views
    ]

    def build_panel(registrations):
        source = write_sources(
            tmp_path, lookups=pages, registrations=registrations, web_events=events
        )
        return collect_sorted(jobs.panel_build(spark, source).drop("month_start"))

    assert build_panel(members + non_members) == [
        ("member", 0, 1, "33.33", "2.00", 1, "66.67"),
        ("member", 63, 1, "33.33", "2.00", 1, "66.67"),
        ("member", 64, 2, "66.67", "0.80", 3, "0.00"),
        ("non_member", 64, 1, "100.00", "1.20", 1, "0.00"),
    ]
    assert build_panel(non_members) == [
        ("non_member", 64, 1, "100.00", "1.00", 1, "0.00")
    ]
