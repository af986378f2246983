"""Test that skew handling preserves results and keeps partitions balanced when there are hot keys."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators import broadcast, skew
from tallymill.sources.scratch import materialize
from tests.support import make_df, get_query_plan, collect_sorted

ROWS = 30_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows are duplicates with key 0, and another third have a null key."""
    remainder = F.col("id") % 3
    key = F.when(remainder == 0, 0).when(remainder == 1, F.col("id") % 500)
    return spark.range(ROWS, numPartitions=24).select(
        key.alias("key"), (F.col("id") * remainder).alias("value")
    )


@pytest.fixture
def names(spark):
    return spark.range(400).select(
        F.col("id").alias("key"), F.concat(F.lit("n"), "id").alias("name")
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_keys_include_null_and_exclude_rare_keys(facts):
    hot_keys = skew.find_hot_keys(facts, "key")
    assert collect_sorted(
        facts.filter(hot_keys.condition()).select("key").distinct()
    ) == [(None,), (0,)]
    assert not skew.find_hot_keys(facts.filter(F.col("key") > 0), "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(
    shuffled_joins, facts, names, how
):
    salted_df = skew.salted_join(facts, names, ["key"], how)
    unsalted_df = facts.join(names, "key", how)
    assert collect_sorted(salted_df) == collect_sorted(unsalted_df)
    assert largest_task_share(salted_df) < 0.25 < largest_task_share(unsalted_df)


def test_keys_sharing_bucket_with_hot_key_are_not_salted(
    monkeypatch, shuffled_joins, facts, names
):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(skew, "BUCKETS_PER_PIECE", 1)
    hot_counts = [
        facts.filter(condition).count() for condition in ("key = 0", "key IS NULL")
    ]
    assert list(skew.find_hot_keys(facts, "key").rows_by_hash.values()) == hot_counts
    assert collect_sorted(skew.salted_join(facts, names, ["key"])) == collect_sorted(
        facts.join(names, "key")
    )


def test_salted_join_rejects_mismatched_key_types(facts, names):
    with pytest.raises(TypeError):
        skew.salted_join(
            facts, names.withColumn("key", F.col("key").cast("int")), ["key"]
        )


def test_lookup_join_broadcasts_only_below_threshold(
    monkeypatch, shuffled_joins, facts, names
):
    broadcast_join_df = skew.lookup_join(facts, materialize(names), ["key"], "left")
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 100)
    shuffle_join_df = skew.lookup_join(facts, materialize(names), ["key"], "left")
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert collect_sorted(broadcast_join_df) == collect_sorted(shuffle_join_df)


def test_dataframe_of_unknown_size_is_not_broadcastable(names):
    assert not broadcast.is_small(names)
    assert broadcast.is_small(materialize(names).filter(F.col("key") > 5))


def test_number_rows_matches_window_row_number_on_hot_keys(shuffled_joins, facts):
    expected_df = facts.withColumn(
        "n", F.row_number().over(Window.partitionBy("key").orderBy("value"))
    )
    numbered_df = skew.number_rows(facts, "key", "n")
    assert collect_sorted(numbered_df) == collect_sorted(expected_df)
    assert largest_task_share(numbered_df) < 0.25


def test_repeat_rows_distributes_large_count_across_partitions(spark, shuffled_joins):
    counts_df = make_df(
        spark,
        [("one", 1), ("edge", 1_000), ("many", 50_001)],
        name="string",
        copies="bigint",
    )
    repeated_df = skew.repeat_rows(counts_df, "copies", "index")
    totals_df = repeated_df.groupBy("name").agg(
        F.count("*"), F.count_distinct("index"), F.max("index")
    )
    assert collect_sorted(totals_df) == [
        ("edge", 1_000, 1_000, 999),
        ("many", 50_001, 50_001, 50_000),
        ("one", 1, 1, 0),
    ]
    assert largest_task_share(repeated_df) < 0.25


def test_more_shuffle_partitions_lower_hot_key_threshold(spark):
    session = spark.newSession()
    counts_df = session.range(100).selectExpr(
        "id AS key", "if(id = 0, 20000, 2000) AS facts"
    )
    for partitions, expected in (("2", []), ("8", [20_000])):
        session.conf.set("spark.sql.shuffle.partitions", partitions)
        assert (
            list(
                skew.find_hot_keys(
                    counts_df, "key", weight="facts"
                ).rows_by_hash.values()
            )
            == expected
        )


def test_salted_join_preserves_columns_of_any_name_and_type(facts, names):
    input_df = facts.withColumns(
        {
            "_salt": F.lit("theirs"),
            "a.b": F.lit(1),
            "tags": F.create_map(F.lit(1), F.lit(2)),
        }
    )
    joined_df = skew.salted_join(input_df, names, ["key"], "left")
    assert joined_df.columns == [*input_df.columns, "name"]
    assert collect_sorted(joined_df.groupBy("_salt").count()) == [("theirs", ROWS)]
