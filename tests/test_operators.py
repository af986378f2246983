"""Test operators against brute-force implementations and hand-calculated results."""

import random
from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.functions.dates import parse_day_first
from tallymill.operators import (
    baskets,
    broadcast,
    forecast,
    hierarchy,
    lifecycle,
    quantiles,
    ranking,
    temporal,
)
from tallymill.operators.columns import evaluate_once
from tallymill.sources.scratch import materialize
from tests.support import make_df, measured, get_query_plan, collect_sorted


@pytest.mark.parametrize(
    ("ties", "expected"),
    [
        ("break", [(1, 9), (2, 9)]),
        ("keep", [(1, 9), (1, 9), (1, 9)]),
        ("dense", [(1, 9), (1, 9), (1, 9), (2, 5)]),
    ],
)
def test_top_k_per_group_tie_strategies(spark, ties, expected):
    scores_df = make_df(
        spark, [("a", value) for value in (9, 5, 9, 1, 9)], group="string", value="int"
    )
    assert (
        collect_sorted(
            ranking.top_k_per_group(scores_df, ["group"], [F.desc("value")], 2, ties),
            "place",
            "value",
        )
        == expected
    )


def test_top_k_values_skips_ranks_after_ties(spark):
    scores_df = make_df(
        spark,
        [("a", value) for value in (9, 9, 5, 5, 5, 1)],
        group="string",
        value="int",
    )
    top_df = ranking.top_k_values(scores_df, "group", "value", 3)
    assert collect_sorted(top_df, "place", "value", "holders") == [(1, 9, 2), (3, 5, 3)]


@pytest.mark.parametrize("small_bytes", [0, broadcast.MAX_BROADCAST_BYTES])
def test_quantiles_match_reference_implementations(spark, monkeypatch, small_bytes):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", small_bytes)
    rng = random.Random(5)
    groups = {None: [1, 2, 3, 4, 5], 1: [7], 2: [3, 3, 3]}
    groups |= {
        key: [rng.randint(-60, 60) * 7 for _ in range(key)] for key in (11, 21, 400)
    }
    df = make_df(
        spark,
        [(key, value) for key in groups for value in [*groups[key], None]],
        key="int",
        value="int",
    )
    levels = (5, 50, 80, 100)

    def compute_expected_quantile(data, level):
        ranks = {
            value: Fraction(sum(other < value for other in data), max(len(data) - 1, 1))
            for value in data
        }
        return min(
            (value for value in data if ranks[value] > Fraction(level, 100)),
            default=max(data),
        )

    expected = [
        (key, len(data), *[compute_expected_quantile(data, level) for level in levels])
        for key, data in groups.items()
    ]
    assert (
        collect_sorted(quantiles.compute_quantiles(df, "value", levels, ["key"]))
        == expected
    )

    built_in = [
        F.expr(
            f"percentile_disc({level / 100}) WITHIN GROUP (ORDER BY value) AS p{level}"
        )
        for level in levels
    ]
    discrete_df = quantiles.compute_quantiles(
        df, "value", levels, ["key"], method="disc"
    ).drop("total")
    assert collect_sorted(discrete_df) == collect_sorted(
        df.groupBy("key").agg(*built_in)
    )


def test_value_ranks_are_exact_and_slices_stay_small_for_wide_value_range(
    spark, monkeypatch
):
    monkeypatch.setattr(broadcast, "MAX_BROADCAST_BYTES", 0)
    rng = random.Random(6)
    values = sorted(
        [int(10 ** rng.uniform(0, 12)) for _ in range(20_000)] + [77] * 10_000
    )
    ranks_df = quantiles.compute_value_ranks(
        make_df(spark, [(value,) for value in values], value="bigint"), "value"
    )
    assert collect_sorted(ranks_df, "value", "below") == list(
        zip(*np.unique(values, return_index=True))
    )
    slices_df = spark.read.schema("_slice struct<_number: int>, value bigint").parquet(
        *ranks_df.inputFiles()
    )
    assert (
        slices_df.groupBy("_slice")
        .agg(F.count("value").alias("n"))
        .agg(F.max("n"))
        .first()[0]
        < ranks_df.count() / 10
    )


def test_time_to_state_matches_brute_force(spark):
    rng = random.Random(8)
    changes = {
        (rng.randrange(4), rng.randrange(-90, 200), rng.randrange(3))
        for _ in range(300)
    }
    log_df = make_df(
        spark,
        [(k, date(1970, 1, 1) + timedelta(d), s) for k, d, s in changes],
        k="int",
        d="date",
        s="int",
    )
    log_columns = lifecycle.LogColumns("k", "d", "s")
    gaps = [
        b[1] - a[1]
        for a, b in product(changes, changes)
        if a[0] == b[0] and (a[2], b[2]) == (0, 2)
    ]

    totals_df = (
        log_df.groupBy("k")
        .agg(*lifecycle.time_to_state(log_columns, 0, 2))
        .toDF("k", "pairs", "days")
    )
    assert collect_sorted(totals_df.agg(F.sum("pairs"), F.sum("days"))) == [
        (len(gaps), sum(gaps))
    ]

    buckets = {
        end: [gap for gap in gaps if end - 30 < gap <= end]
        for end in range(-300, 330, 30)
    }
    expected = [
        (end, len(bucket_gaps), sum(bucket_gaps))
        for end, bucket_gaps in buckets.items()
        if bucket_gaps
    ]
    assert (
        collect_sorted(lifecycle.time_to_state_histogram(log_df, log_columns, 0, 2, 30))
        == expected
    )


@pytest.mark.parametrize("few", [0, temporal.FEW_INTERVALS])
def test_match_interval_uses_inclusive_bounds_and_priority_order(
    spark, monkeypatch, few
):
    monkeypatch.setattr(temporal, "FEW_INTERVALS", few)
    intervals_df = make_df(
        spark,
        [
            ("long", "2020-01-20 00:00:00", "2020-03-05 00:00:00"),
            ("short", "2020-02-10 00:00:00", "2020-02-11 00:00:00"),
            ("backwards", "2020-06-01 00:00:00", "2020-01-01 00:00:00"),
            ("endless", "2020-01-01 00:00:00", None),
        ],
        name="string",
        start="timestamp_ntz",
        end="timestamp_ntz",
    )
    expected = [
        (None, None),
        ("2020-01-19 23:59:59", None),
        ("2020-01-20 00:00:00", "long"),
        ("2020-02-11 00:00:00", "short"),
        ("2020-02-11 00:00:01", "long"),
        ("2020-04-01 00:00:00", None),
    ]
    points_df = make_df(spark, [row[:1] for row in expected], time="timestamp_ntz")
    matched_df = temporal.match_interval(
        points_df, "time", intervals_df, "start", "end", [F.desc("start")]
    )
    assert "Broadcast" not in get_query_plan(matched_df)
    assert collect_sorted(matched_df, "time", "name") == expected


def test_match_interval_matches_brute_force_on_100k_overlapping_intervals(spark):
    rng, count = np.random.default_rng(3), 100_000
    starts, scores = rng.integers(0, 10**6, count), rng.integers(0, 50, count)
    ends = starts + (10 ** rng.uniform(0, 6, count)).astype(int) - 2
    times = [
        *rng.integers(-10, 2 * 10**6, 500).tolist(),
        *starts[:200].tolist(),
        *ends[:200].tolist(),
    ] * 2
    rows = zip(range(count), starts.tolist(), ends.tolist(), scores.tolist())
    intervals_df = make_df(
        spark, rows, id="int", start="bigint", end="bigint", score="int"
    )
    points_df = make_df(spark, [(time,) for time in times], time="bigint")
    order_by = [F.desc("score"), F.desc("start"), "id"]

    sorted_ids = np.lexsort((np.arange(count), -starts, -scores))
    starts, ends = starts[sorted_ids], ends[sorted_ids]
    expected = [
        (time, next(iter(sorted_ids[(starts <= time) & (time <= ends)]), None))
        for time in sorted(times)
    ]
    with measured(spark) as metrics:
        actual = collect_sorted(
            temporal.match_interval(
                points_df, "time", intervals_df, "start", "end", order_by
            ),
            "time",
            "id",
        )
    assert actual == expected and metrics["shuffled"] < 20 * count


def test_ancestor_chains_match_iterative_traversal(spark):
    rng = random.Random(2)
    parents = {node: rng.choice([None, 999, *range(40)]) for node in range(40)}
    parents |= {50: 50, 51: 52, 52: 51} | {node: node - 1 for node in range(100, 230)}

    def get_ancestor_chain(node):
        chain = [node]
        while parents.get(chain[-1]) not in [None, *chain]:
            chain.append(parents[chain[-1]])
        return chain

    nodes_df = make_df(spark, parents.items(), id="bigint", parent_id="bigint")
    assert dict(collect_sorted(hierarchy.build_ancestor_chains(nodes_df))) == {
        node: get_ancestor_chain(node) for node in parents
    }


@pytest.fixture
def contents():
    rng = random.Random(4)
    return [
        sorted(set(rng.choices(range(12), range(12, 0, -1), k=rng.randint(1, 9))))
        for _ in range(150)
    ]


def count_subsets(item_lists) -> Counter:
    return Counter(
        subset
        for items in item_lists
        for size in range(len(items))
        for subset in combinations(items, size + 1)
    )


def test_frequent_itemsets_match_brute_force(spark, contents):
    rows = [
        (basket, item)
        for basket, items in enumerate(contents)
        for item in [*items, items[0], None]
    ]
    lines_df = make_df(spark, [*rows, (None, 1)], basket="int", item="int")
    itemsets_df = baskets.find_frequent_itemsets(
        baskets.build_weighted_baskets(lines_df, "basket", "item", 4), 4
    )
    expected = [
        (list(items), n)
        for items, n in count_subsets(contents).items()
        if n >= 4 and len(items) > 1
    ]
    assert collect_sorted(itemsets_df) == sorted(expected)


@pytest.mark.parametrize("size", [1, 3, 4])
def test_bitmap_itemset_counts_match_brute_force_on_weighted_baskets(
    spark, contents, size
):
    rows = [(items, 1 + n % 3) for n, items in enumerate(contents)]
    counts = count_subsets([items for items, weight in rows for _ in range(weight)])
    expected = sorted(
        (list(items), n)
        for items, n in counts.items()
        if len(items) == size and 0 not in items
    )
    weighted_df = materialize(
        make_df(spark, rows, items="array<int>", baskets="bigint").coalesce(2)
    )
    assert (
        collect_sorted(
            baskets.count_itemsets_with_bitmaps(weighted_df, range(1, 13), size)
        )
        == expected
    )


@pytest.mark.parametrize("leaders", [3, 8, baskets.MAX_LEADERS])
def test_most_frequent_itemsets_match_brute_force(
    spark, contents, monkeypatch, leaders
):
    monkeypatch.setattr(baskets, "MAX_LEADERS", leaders)
    triple_counts = {
        items: n for items, n in count_subsets(contents).items() if len(items) == 3
    }
    weighted_df = make_df(
        spark, [(items, 1) for items in contents], items="array<int>", baskets="bigint"
    )
    expected = sorted(
        (list(items), n)
        for items, n in triple_counts.items()
        if n == max(triple_counts.values())
    )
    assert (
        collect_sorted(baskets.find_most_frequent_itemsets(weighted_df, 3)) == expected
    )


def test_most_frequent_itemsets_keep_ties_and_do_not_truncate_large_baskets(spark):
    rows = [(list(range(5_000)), 1), ([10, 20, 4_999], 2), ([7, 8, 9], 2), ([1, 2], 50)]
    weighted_df = make_df(spark, rows, items="array<int>", baskets="bigint")
    assert collect_sorted(baskets.find_most_frequent_itemsets(weighted_df, 3)) == [
        ([7, 8, 9], 3),
        ([10, 20, 4_999], 3),
    ]


def test_drift_forecast_selects_lookback_per_series(spark):
    series = {"rising": [10 * n for n in range(12)], "level": [40] * 12, None: [5]}
    rows = [
        (key, date(2020, n + 1, 1), value)
        for key, values in series.items()
        for n, value in enumerate(values)
    ]
    series_df = make_df(spark, rows, key="string", month="date", value="int")
    result_df = forecast.drift_forecast(series_df, "key", "month", "value", 2)
    assert collect_sorted(result_df, "key", "month", "lookback", "forecast") == [
        (None, "2020-02-01", 0, 5),
        (None, "2020-03-01", 0, 5),
        ("level", "2021-01-01", 0, 40),
        ("level", "2021-02-01", 0, 40),
        ("rising", "2021-01-01", 3, 120),
        ("rising", "2021-02-01", 3, 130),
    ]


def test_evaluate_once_prevents_filter_from_duplicating_expression(spark):
    text_df = materialize(
        make_df(spark, [("1/2/20",), ("never",), (None,)], text="string")
    )
    parsed_df = evaluate_once(
        text_df.select(parse_day_first(F.col("text")).alias("day")), "day"
    )
    assert collect_sorted(parsed_df) == [(None,), (None,), ("2020-02-01",)]
    assert get_query_plan(parsed_df.filter(F.year("day") == 2020)).count("RLIKE") == 1


def test_max_support_estimate_is_independent_of_item_id_order(spark):
    """The three lowest item IDs in each basket are unique to that basket."""
    rng = random.Random(4)
    frequent_items = [
        [item for item in range(1_000, 1_040) if rng.random() < 0.3 + item % 10 / 20]
        for _ in range(120)
    ]
    item_lists = [
        [3 * n, 3 * n + 1, 3 * n + 2, *items] for n, items in enumerate(frequent_items)
    ]
    counts = Counter(
        triple for items in item_lists for triple in combinations(items, 3)
    )
    max_support = max(counts.values())
    weighted_df = make_df(
        spark,
        [(items, 1) for items in item_lists],
        items="array<int>",
        baskets="bigint",
    )
    assert (
        0.9 * max_support <= baskets.estimate_max_support(weighted_df, 3) <= max_support
    )
    expected = sorted(
        (list(triple), count)
        for triple, count in counts.items()
        if count == max_support
    )
    assert (
        collect_sorted(baskets.find_most_frequent_itemsets(weighted_df, 3)) == expected
    )
