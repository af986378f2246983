import random
from collections import Counter, defaultdict
from decimal import Decimal

from tallymill.domains.retail import jobs
from tests.support import make_lookup, measured, collect_sorted, write_sources

PRODUCT_HIERARCHY = [
    make_lookup(1, "Category", "City"),
    make_lookup(2, "Segment", "Boots", parent_id=1),
    *[
        make_lookup(10 + n, "Style", code.upper(), code=code, parent_id=2)
        for n, code in enumerate("dcba")
    ],
    make_lookup(20, "Style", "Skips a level", code="x", parent_id=1),
]


def test_discounts_are_rounded_per_line_for_segments_and_after_summing_for_products(
    spark, tmp_path
):
    half_cent_discount = ("t", "a", 1, "0.50", 1, True)
    unmatched_product = ("t", "x", 3, "1.00", None, True)
    source = write_sources(
        tmp_path,
        lookups=PRODUCT_HIERARCHY,
        retail_sales=[half_cent_discount, half_cent_discount, unmatched_product],
    )
    assert collect_sorted(jobs.sales_report(spark, source)) == [
        ("category", 1, "City", 2, "1.00", "0.02", "100.00"),
        ("product", 13, "A", 2, "1.00", "0.01", "100.00"),
        ("segment", 2, "Boots", 2, "1.00", "0.02", "100.00"),
        ("total", None, None, 5, "4.00", "0.01", None),
    ]


def test_top_triples_reports_exact_and_subset_matches(spark, tmp_path):
    receipts = ["aba", "aabx", "abcd", "cbd"]
    lines = [
        (str(n), code, 1, "1.00", 0, True)
        for n, codes in enumerate(receipts)
        for code in codes
    ]
    assert collect_sorted(
        jobs.top_triples(
            spark,
            write_sources(tmp_path, lookups=PRODUCT_HIERARCHY, retail_sales=lines),
        )
    ) == [
        ("exact", "a,a,b", "A Boots - City , A Boots - City , B Boots - City", 2),
        ("subsets", "b,c,d", "B Boots - City , C Boots - City , D Boots - City", 2),
    ]


def test_transaction_stats_handles_mixed_duplicate_and_incomplete_lines(
    spark, tmp_path
):
    mixed = [("t", "a", 1, "1.00", 25, True)] * 2 + [
        ("t", "a", 1, "2.00", 0, False),
        ("t", "b", -1, "1.00", 0, None),
    ]
    null_product = ("u", None, None, None, None, False)
    null_txn_id = (None, "c", 1, "9.00", 0, True)

    def collect_stats(subdir: str, lines: list[tuple]) -> list[tuple]:
        return collect_sorted(
            jobs.transaction_stats(
                spark, write_sources(tmp_path / subdir, retail_sales=lines)
            )
        )

    assert collect_stats("all", [*mixed, null_product, null_txn_id]) == [
        ("all", 2, "100.00", 1, "1.50", "0.50"),
        ("member", 1, "50.00", 1, "2.00", "1.00"),
        ("non_member", 2, "100.00", 1, "1.00", "0.00"),
    ]
    assert collect_stats("no_products", [null_product]) == [
        (g, 1, "100.00", 0, "0.00", "0.00") for g in ("all", "non_member")
    ]
    assert collect_stats("no_receipts", [null_txn_id]) == []


def test_transaction_stats_shuffles_each_transaction_product_pair_once(
    spark, tmp_path, shuffled_joins
):
    lines = [
        (f"t{n}", code, 1, "1.00", 0, True) for n in range(500) for code in "abcdef"
    ]
    source = write_sources(tmp_path, retail_sales=lines)
    with measured(spark) as metrics:
        jobs.transaction_stats(spark, source).collect()
    assert metrics["shuffled"] < len(lines) + 500 + 100


def test_approx_quantiles_are_observed_values_within_rank_error(spark, tmp_path):
    rng = random.Random(3)
    lines = [
        (
            rng.choice([None, *[f"t{rng.randrange(30_000)}"] * 50]),
            "a",
            rng.choice([None, -1, 1, 2, 3]),
            Decimal(int(rng.paretovariate(2) * 1_000)) / 100,
            0,
            rng.choice([True, True, False, None]),
        )
        for _ in range(80_000)
    ]
    revenue_by_group = defaultdict(Counter)
    for txn_id, _, quantity, price, _, is_member in lines:
        for group in (
            ["all", *{True: ["member"], False: ["non_member"], None: []}[is_member]]
            if txn_id
            else []
        ):
            revenue_by_group[group][txn_id] += (quantity or 0) * price

    estimates = jobs.revenue_quantiles_approx(
        spark, write_sources(tmp_path, retail_sales=lines)
    ).collect()
    assert len(estimates) == 15
    for group, level, count, estimate in estimates:
        values = list(revenue_by_group[group].values())
        assert count == len(values) and estimate in values
        assert (
            sum(value < estimate for value in values)
            <= (level / 100 + 0.001) * count + 1
        )
        assert (
            sum(value <= estimate for value in values)
            >= (level / 100 - 0.001) * count - 1
        )
