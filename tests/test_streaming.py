"""Streaming results must match batch results regardless of batch boundaries, arrival order and restarts."""

import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.sources import footers
from tallymill.sources.reading import SchemaMismatchError
from tallymill.sources.store import TableStore
from tallymill.streaming import jobs, resends, sql, upserts
from tests import variants
from tests.support import (
    assert_matches_sql,
    append_source_file,
    make_df,
    make_lookup,
    measured,
    read_rows,
    collect_sorted,
    write_sources,
)

STREAMS = {
    "visit_summary": ["web_events"],
    "product_funnel": ["web_events"],
    "order_status": ["customer_orders", "runner_orders"],
    "account_balances": ["customer_transactions"],
    "current_plans": ["subscriptions"],
}
QUARANTINE_TABLES = {
    "visit_summary": (
        "stream_visit_events_set_aside",
        "FROM web_events WHERE visit_id IS NULL",
    ),
    "account_balances": (
        "stream_account_balances_set_aside",
        "FROM customer_transactions WHERE customer_id IS NULL OR txn_date IS NULL",
    ),
    "current_plans": (
        "stream_current_plans_set_aside",
        "FROM subscriptions WHERE customer_id IS NULL OR plan_id IS NULL OR start_date IS NULL",
    ),
}


def fail_after(monkeypatch, target, method_name: str):
    """Patch a write method to raise after it succeeds, before Spark can commit the batch."""
    original = getattr(target, method_name)

    def write_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    monkeypatch.setattr(target, method_name, write_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_with_out_of_order_data_and_replay(
    spark, data_dir, tmp_path, output, monkeypatch, name
):
    batch_source = tmp_path / "whole"
    stream_source = tmp_path / "arriving"
    variants.damaged(data_dir / "sf0.001", batch_source)
    write_sources(stream_source, lookups=read_rows(batch_source, "lookups"))
    rows = {table: read_rows(batch_source, table) for table in STREAMS[name]}
    for table_rows in rows.values():
        random.Random(6).shuffle(table_rows)

    def append_and_run(*chunk_ids):
        for chunk_id in chunk_ids:
            for table in rows:
                append_source_file(stream_source, table, rows[table][chunk_id::4])
        return getattr(jobs, name)(spark, str(stream_source), output, files_per_batch=1)

    append_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        fail_after(patch, upserts.UpsertTable, "upsert")
        append_and_run(1, 2)
    assert not spark.streams.active
    assert_matches_sql(append_and_run(3), batch_source, getattr(sql, name.upper()))
    assert_matches_sql(append_and_run(), batch_source, getattr(sql, name.upper()))
    if name in QUARANTINE_TABLES:
        table, query = QUARANTINE_TABLES[name]
        assert_matches_sql(TableStore(spark, output).read(table), batch_source, query)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_starts_with_empty_source_directory(spark, tmp_path, output, name):
    write_sources(tmp_path, lookups=[])
    for table in STREAMS[name]:
        (tmp_path / f"{table}.parquet").mkdir()
    assert getattr(jobs, name)(spark, str(tmp_path), output).isEmpty()


def test_stream_rejects_files_with_missing_column(spark, tmp_path):
    make_df(spark, [(1, 0)], customer_id="bigint", plan_id="int").write.parquet(
        f"{tmp_path}/subscriptions.parquet"
    )
    with pytest.raises(SchemaMismatchError, match="start_date is missing"):
        jobs.current_plans(spark, str(tmp_path))


def test_stream_validates_only_new_files_and_ingests_repaired_file(
    spark, tmp_path, output, monkeypatch
):
    append_source_file(
        tmp_path, "customer_transactions", [(1, "2020-01-05", "deposit", 100)]
    )
    jobs.account_balances(spark, str(tmp_path), output)
    file = append_source_file(
        tmp_path, "customer_transactions", [(1, "2020-01-06", "deposit", 700)]
    )
    valid_table = pq.read_table(file)
    pq.write_table(valid_table.rename_columns({"txn_amount": "amount"}), file)
    with pytest.raises(SchemaMismatchError, match="txn_amount is missing"):
        jobs.account_balances(spark, str(tmp_path), output)

    pq.write_table(valid_table, file)
    validated_files = []
    monkeypatch.setattr(
        footers,
        "require_file_columns",
        lambda spark, table, path: validated_files.append(Path(path).name),
    )
    assert collect_sorted(
        jobs.account_balances(spark, str(tmp_path), output), "closing_balance"
    ) == [(800,)]
    assert validated_files == [file.name]


def test_failure_during_deduplication_does_not_lose_or_duplicate_events(
    spark, tmp_path, output, monkeypatch
):
    event = ("v", None, 1, 1, 1, "2020-01-01 10:00:00")
    null_time_event = ("v", None, 1, 2, None, None)
    append_source_file(tmp_path, "web_events", [event, event, null_time_event])
    jobs.visit_summary(spark, str(tmp_path), output)
    append_source_file(
        tmp_path,
        "web_events",
        [null_time_event, event, ("v", None, 1, 1, 2, "2020-06-01 10:00:00")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        fail_after(patch, TableStore, "write_partitions")
        jobs.visit_summary(spark, str(tmp_path), output)
    visits = jobs.visit_summary(spark, str(tmp_path), output)
    assert collect_sorted(visits) == [
        ("v", "2020-01-01 10:00:00", "2020-06-01 10:00:00", 2, 1, 0, 0, 0)
    ]


def test_backdated_transaction_in_old_file_restates_later_months(
    spark, tmp_path, output
):
    append_source_file(
        tmp_path,
        "customer_transactions",
        [(1, "2020-01-05", "deposit", 100), (1, "2020-03-05", "fee", 10)],
    )
    jobs.account_balances(spark, str(tmp_path), output)
    os.utime(
        append_source_file(
            tmp_path, "customer_transactions", [(1, "2020-02-01", "Deposit", 5)]
        ),
        (0, 0),
    )
    balances = jobs.account_balances(spark, str(tmp_path), output)
    expected = [("2020-01-01", 100), ("2020-02-01", 105), ("2020-03-01", 95)]
    assert collect_sorted(balances, "month_start", "closing_balance") == expected


def test_purchase_converts_earlier_and_later_cart_adds_once(spark, tmp_path, output):
    write_sources(tmp_path, lookups=[make_lookup(1, "Page", "Boots", product_id=9)])

    def append_and_run(*event_types):
        append_source_file(
            tmp_path,
            "web_events",
            [("v", None, 1, event_type, None, None) for event_type in event_types],
        )
        return collect_sorted(
            jobs.product_funnel(spark, str(tmp_path), output),
            "views",
            "abandoned",
            "purchased",
        )

    assert append_and_run(1, 2) == [(1, 1, 0)]
    assert append_and_run(3) == [(1, 0, 1)]
    assert append_and_run(3, 2, 1) == [(2, 0, 2)]


def test_compaction_preserves_upserts_and_bounds_change_log(spark, output, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_BATCHES", 3)
    table = upserts.UpsertTable(TableStore(spark, output), "t", ["key"])
    expected = {}
    for batch_id in range(9):
        changes = dict.fromkeys(range(100, 5_000 * (batch_id == 0)), 0)
        changes |= {batch_id % 3: batch_id, 10 + batch_id: 0, None: batch_id}
        table.upsert(make_df(spark, changes.items(), key="int", value="int"), batch_id)
        if batch_id % 4 == 1:
            assert dict(collect_sorted(table.read(before=batch_id))) == expected
        table.compact_if_due()
        expected |= changes
        assert len(list(Path(output).glob("t_changes.parquet/batch=*"))) <= 3
    assert dict(collect_sorted(table.read())) == expected
    assert table.read().count() == len(expected)
    for _ in range(2):
        with pytest.raises(RuntimeError, match="checkpoint"):
            table.upsert(make_df(spark, [], key="int", value="int"), 0)
        table.compact()
    assert dict(collect_sorted(spark.read.parquet(f"{output}/t.parquet"))) == expected


def test_failed_upsert_or_compaction_leaves_rows_unchanged(spark, output, monkeypatch):
    table = upserts.UpsertTable(TableStore(spark, output), "t", ["key"])
    for batch_id in range(2):
        table.upsert(make_df(spark, [(1, batch_id)], key="int", value="int"), batch_id)
    with pytest.raises(Exception, match="stopped by the test"):
        table.upsert(
            table.read().withColumn(
                "value", F.raise_error("stopped by the test").cast("int")
            ),
            2,
        )
    assert collect_sorted(table.read()) == [(1, 1)]
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        fail_after(patch, TableStore, "replace")
        table.compact()
    assert collect_sorted(table.read()) == [(1, 1)]


def test_single_key_upsert_avoids_full_table_scan_and_rewrite(
    spark, shuffled_joins, output
):
    num_rows = 80_000
    table = upserts.UpsertTable(TableStore(spark, output), "t", ["id"])
    table.upsert(spark.range(num_rows).withColumn("value", F.lit(0)), 0)
    key_df = spark.range(7, 8, numPartitions=1)
    for batch_id in range(1, 18):
        with measured(spark) as metrics:
            table.upsert(
                table.read(before=batch_id, only=key_df).withColumn(
                    "value", F.col("value") + 1
                ),
                batch_id,
            )
        assert metrics["read"] < num_rows / 6 and metrics["written"] == 1
    assert collect_sorted(table.read().groupBy("value").count()) == [
        (0, num_rows - 1),
        (17, 1),
    ]


def test_deduplication_shuffle_size_is_stable_across_batches(
    spark, tmp_path, output, monkeypatch
):
    """All twenty batches fall in the same hour, and the last also contains two duplicates from the first."""
    batch_size = 200
    shuffle_counts = []
    original_write = TableStore.write_partitions

    def make_events(batch_id):
        timestamps = [
            None,
            *[f"2020-01-01 10:{n % 60:02}:00" for n in range(batch_size - 1)],
        ]
        return [
            (f"v{batch_id}", None, 1, 1, n, timestamp)
            for n, timestamp in enumerate(timestamps)
        ]

    def measure_and_write(store, table, *args, **kwargs):
        with measured(spark) as metrics:
            original_write(store, table, *args, **kwargs)
        shuffle_counts.extend([metrics["shuffled"]] * (table == "stream_visit_events"))

    for batch_id in range(20):
        file = append_source_file(
            tmp_path,
            "web_events",
            make_events(batch_id) + make_events(0)[:2] * (batch_id == 19),
        )
        os.utime(file, (batch_id, batch_id))
    monkeypatch.setattr(TableStore, "write_partitions", measure_and_write)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    visits = jobs.visit_summary(session, str(tmp_path), output, files_per_batch=1)
    assert collect_sorted(visits, "page_views") == [(batch_size,)] * 20
    assert len(shuffle_counts) == 20 and max(shuffle_counts) < 1.1 * shuffle_counts[1]


@pytest.mark.parametrize(("limit", "expected"), [(0, [2, 3, 5]), (10, [2, 5])])
def test_duplicate_candidates_are_pruned_by_batch_timestamps(
    spark, monkeypatch, limit, expected
):
    monkeypatch.setattr(resends, "MAX_BROADCAST_ROWS", limit)
    rows = [
        (1, 9, "2020-03-08 02:00:00"),
        (2, 9, "2020-03-08 02:30:00.000001"),
        (3, 9, "2020-03-08 02:40:00"),
    ]
    schema = {"id": "int", "week": "int", "time": "timestamp_ntz"}
    stored_df = make_df(
        spark, [*rows, (4, 8, "2020-03-01 00:00:00"), (5, 0, None)], **schema
    )
    batch_df = make_df(
        spark, [rows[1], (6, 9, "2020-03-08 02:50:00"), (5, 0, None)], **schema
    )
    assert collect_sorted(
        resends.find_duplicate_candidates(stored_df, batch_df, "time"), "id"
    ) == [(n,) for n in expected]
