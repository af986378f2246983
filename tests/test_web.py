"""Tests for the web analytics jobs, using synthetic visits."""

import math
import random
from collections import defaultdict

import pytest

from tallymill.domains.web import jobs, traffic
from tallymill.sources.reading import read_source
from tallymill.sources.store import TableStore
from tests.support import make_lookup, collect_sorted, write_sources

VIEW, ADD, PURCHASE, IMPRESSION, CLICK = range(1, 6)
EARLY = "2020-04-30 23:59:59"
LATE = "2020-05-01 00:00:00"
LOOKUPS = [
    make_lookup(1, "Page", "Boots", product_id=7),
    make_lookup(2, "Page", "Anorak", product_id=8),
    make_lookup(3, "Page", "Checkout"),
    make_lookup(
        4, "Campaign", "April", start_date="2020-04-01 00:00:00", end_date=EARLY
    ),
]


def make_events(visit_id, timestamp, *event_types, page=1):
    return [
        (visit_id, None, page, event_type, None, timestamp)
        for event_type in event_types
    ]


def test_visit_has_one_customer_one_campaign_and_ordered_cart(spark, tmp_path):
    source = write_sources(
        tmp_path,
        lookups=LOOKUPS,
        registrations=[
            (9, "shared", None),
            (8, "shared", None),
            (None, "shared", None),
            (5, "second", None),
        ],
        web_events=[
            ("v", "shared", 1, ADD, 10, LATE),
            ("v", "shared", 2, ADD, 9, EARLY),
            ("v", "shared", 2, ADD, 9, EARLY),
            ("v", "second", 1, ADD, None, None),
            ("v", None, 3, ADD, 11, LATE),
            *make_events("v", LATE, PURCHASE, PURCHASE),
        ],
    )
    expected = [
        ("v", 5, EARLY, 0, 5, 2, True, "April", 0, 0, "Boots, Anorak, Anorak, Boots")
    ]
    assert collect_sorted(jobs.visit_summary(spark, source)) == expected
    assert collect_sorted(jobs.product_funnel(spark, source)) == [
        (1, "Boots", 0, 2, 0, 2),
        (2, "Anorak", 0, 2, 0, 2),
    ]


def test_mean_conversion_rate_rounds_half_up_with_repeating_decimals(spark, tmp_path):
    events = make_events("v", EARLY, ADD, *[VIEW] * 3) + make_events(
        "v", EARLY, *[ADD] * 5, *[VIEW] * 48, page=2
    )
    rates = jobs.conversion_rates(
        spark, write_sources(tmp_path, lookups=LOOKUPS, web_events=events)
    )
    assert collect_sorted(rates) == [("21.88", "0.00")]


def test_reach_approximates_exact_counts_and_sketches_are_mergeable(spark, tmp_path):
    rng = random.Random(1)
    randrange = rng.randrange
    timestamps = [EARLY, LATE]
    rows = [
        (
            f"v{randrange(20_000)}",
            f"c{randrange(900)}",
            randrange(3),
            1,
            1,
            rng.choice(timestamps),
        )
        for _ in range(40_000)
    ]
    rows += [(None, None, 77, 1, 1, LATE), ("", "", 78, 1, 1, LATE)]
    rows += [("no page", "x", None, 1, 1, LATE), ("no time", "y", 1, 1, 1, None)]
    groups = defaultdict(list)
    for visit_id, cookie, page, _, _, timestamp in rows:
        if page is not None and timestamp:
            for key in [
                (f"{timestamp[:7]}-01", page),
                (f"{timestamp[:7]}-01", None),
                (None, page),
                (None, None),
            ]:
                groups[key].append((visit_id, cookie))

    source = write_sources(tmp_path, web_events=rows)
    sketches_a, sketches_b = map(
        traffic.reach_sketches,
        read_source(spark, source, "web_events").randomSplit([1.0, 1.0], 1),
    )
    for result in (
        jobs.monthly_reach_approx(spark, source),
        traffic.monthly_reach(sketches_a.union(sketches_b)),
    ):
        estimates = {row[:2]: row[2:] for row in collect_sorted(result)}
        assert estimates.keys() == groups.keys()
        for key, (event_count, *approx_distinct) in estimates.items():
            assert event_count == len(groups[key])
            exact_distinct = [
                len(set(ids) - {None}) for ids in zip(*groups[key], strict=True)
            ]
            assert approx_distinct == pytest.approx(exact_distinct, rel=0.03)


def make_browsing_data(flip_late_labels=False):
    """Generate events where purchase probability increases with cart adds and ad clicks.

    Includes one very large visit and events with a null visit ID or timestamp.
    """
    rng, rows = random.Random(2), []
    for visit_index in range(2_400):
        cart_adds = rng.randrange(4)
        clicks = rng.randrange(2)
        is_late = visit_index % 2 == 1
        has_purchase = (rng.random() < 0.2 * cart_adds + 0.3 * clicks) != (
            is_late and flip_late_labels
        )
        event_types = (
            [VIEW] * rng.randint(1, 5)
            + [ADD] * cart_adds
            + [CLICK] * clicks
            + [PURCHASE] * has_purchase
        )
        rows += make_events(f"v{visit_index}", LATE if is_late else EARLY, *event_types)
    return (
        rows
        + make_events("kiosk", LATE, *[ADD, CLICK] * 3_000)
        + make_events("untimed", None, VIEW)
        + make_events(None, LATE, ADD)
    )


def test_purchase_model_beats_constant_baseline_without_label_leakage(
    spark, tmp_path, output
):
    scores = jobs.purchase_model(
        spark, write_sources(tmp_path / "true", web_events=make_browsing_data()), output
    )
    visits = scores.collect()
    assert len(visits) == 2_401
    assert all(0 < visit.purchase_probability < 1 for visit in visits)

    train_labels = [
        visit.has_purchase for visit in visits if visit.data_split == "train"
    ]
    test_visits = [visit for visit in visits if visit.data_split == "test"]

    def log_loss(predict):
        return -sum(
            math.log(predict(v) if v.has_purchase else 1 - predict(v))
            for v in test_visits
        ) / len(test_visits)

    model_loss = log_loss(lambda visit: visit.purchase_probability)
    baseline_loss = log_loss(lambda _: sum(train_labels) / len(train_labels))
    assert model_loss < 0.9 * baseline_loss
    evaluation = TableStore(spark, output).read("web_purchase_model_evaluation")
    assert collect_sorted(evaluation) == [
        pytest.approx((1_200, 1_201, model_loss, baseline_loss))
    ]

    flipped_source = write_sources(
        tmp_path / "flipped", web_events=make_browsing_data(flip_late_labels=True)
    )
    flipped_scores = jobs.purchase_model(spark, flipped_source)
    assert collect_sorted(
        flipped_scores, "visit_id", "purchase_probability"
    ) == collect_sorted(scores, "visit_id", "purchase_probability")


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
def test_purchase_model_beats_baseline_with_many_duplicate_feature_vectors(
    spark, data_dir, output, sample
):
    jobs.purchase_model(spark, str(data_dir / sample), output)
    evaluation = TableStore(spark, output).read("web_purchase_model_evaluation").first()
    assert evaluation.model_log_loss < 0.9 * evaluation.constant_log_loss


@pytest.mark.parametrize(
    ("training", "expected"),
    [
        ([], None),
        ([[VIEW], [VIEW, ADD]], None),
        ([[VIEW, PURCHASE], [VIEW], [VIEW], [VIEW]], 0.25),
        ([[VIEW, PURCHASE], [ADD, IMPRESSION]], 0.99),
    ],
    ids=["no training visits", "one label", "nothing varies", "perfectly separable"],
)
def test_purchase_model_handles_degenerate_training_data(
    spark, tmp_path, training, expected
):
    rows = [
        event
        for n, event_types in enumerate(training)
        for event in make_events(f"v{n}", EARLY, *event_types)
    ]
    scores = jobs.purchase_model(
        spark,
        write_sources(
            tmp_path, web_events=rows + make_events("new", LATE, VIEW, PURCHASE)
        ),
    )
    probability = scores.filter("visit_id = 'new'").first().purchase_probability
    assert probability == pytest.approx(expected, abs=0.01)
    assert probability != 1


def test_visit_summary_lists_full_cart_for_large_visit_in_open_ended_campaign(
    spark, tmp_path
):
    page_sequence = [
        (seq_num, 1 + seq_num % 3 // 2) for seq_num in range(-5_000, 15_000)
    ]
    cart_adds = [
        ("v", None, page, ADD, seq_num, LATE)
        for seq_num, page in [*reversed(page_sequence), (None, 2), (None, 2)]
    ]
    open_ended_campaign = make_lookup(
        5,
        "Campaign",
        "Forever",
        start_date="2020-01-01 00:00:00",
        end_date="9999-12-31 00:00:00",
    )
    source = write_sources(
        tmp_path,
        lookups=[*LOOKUPS, open_ended_campaign],
        registrations=[],
        web_events=cart_adds,
    )
    expected_cart = ", ".join(
        ["Anorak"] * 2
        + ["Boots" if page == 1 else "Anorak" for _, page in page_sequence]
    )
    assert collect_sorted(
        jobs.visit_summary(spark, source), "campaign_name", "cart_products"
    ) == [("Forever", expected_cart)]


def test_funnel_stages_require_strictly_increasing_sequence_numbers(spark, tmp_path):
    paths = {
        "long": [
            (-9_000, 3, VIEW),
            (-1, 1, VIEW),
            (0, 1, ADD),
            (5_000, 3, VIEW),
            (2**31 - 1, None, PURCHASE),
        ],
        "tied": [(1, 1, VIEW), (1, 1, ADD), (2, 3, VIEW), (3, 1, PURCHASE)],
        "early checkout": [
            (1, 1, VIEW),
            (2, 3, VIEW),
            (3, 2, ADD),
            (3, 2, ADD),
            (4, 1, PURCHASE),
        ],
        "unnumbered": [(None, 1, VIEW), (2, 1, ADD)],
        None: [(1, 1, VIEW)],
    }
    rows = [
        (visit_id, None, page, event_type, seq_num, None)
        for visit_id, path in paths.items()
        for seq_num, page, event_type in path
    ]
    assert collect_sorted(
        jobs.funnel_fallout(
            spark, write_sources(tmp_path, lookups=LOOKUPS, web_events=rows)
        )
    ) == [
        (1, "visit", 4, 1, "25.00", "100.00"),
        (2, "product_view", 3, 1, "33.33", "75.00"),
        (3, "cart_add", 2, 1, "50.00", "50.00"),
        (4, "checkout", 1, 0, "0.00", "25.00"),
        (5, "purchase", 1, None, None, "25.00"),
    ]


def test_purchase_is_attributed_to_customer_clicks_up_to_purchase_time(spark, tmp_path):
    """Customer 1 purchases after one April click, and again after two May clicks. In visit e, the purchase precedes the click."""
    may_campaign = make_lookup(
        5, "Campaign", "May", start_date=LATE, end_date="2020-05-31 00:00:00"
    )
    may_1_ts = "2020-05-01 00:30:00"
    may_9_ts = "2020-05-09 00:00:00"
    events = [
        ("a", "x", CLICK, EARLY),
        ("a", "x", CLICK, EARLY),
        ("a", "x", PURCHASE, EARLY),
        ("b", "y", CLICK, LATE),
    ]
    events += [
        ("c", "x", CLICK, LATE),
        ("d", "y", PURCHASE, may_1_ts),
        ("d", None, PURCHASE, may_9_ts),
    ]
    events += [
        ("d", "y", CLICK, may_9_ts),
        ("e", None, PURCHASE, LATE),
        ("e", None, CLICK, may_1_ts),
        ("f", None, CLICK, None),
    ]
    source = write_sources(
        tmp_path,
        lookups=[*LOOKUPS, may_campaign, make_lookup(6, "Campaign", "Never")],
        registrations=[(1, "x", None), (1, "y", None), (2, "y", None)],
        web_events=[
            (visit_id, cookie, 1, event_type, None, timestamp)
            for visit_id, cookie, event_type, timestamp in events
        ],
    )
    assert collect_sorted(jobs.campaign_attribution(spark, source)) == [
        (None, None, 0, 1, 1, 1.0),
        (4, "April", 1, 2, 1, pytest.approx(4 / 3)),
        (5, "May", 4, 0, 1, pytest.approx(2 / 3)),
        (6, "Never", 0, 0, 0, 0.0),
    ]


def test_identity_resolution_is_transitive_and_does_not_link_on_null_ids(
    spark, tmp_path
):
    linked_cookies = [f"c{n:03}" for n in range(201)]
    registrations = [
        (1_000 - n // 2, cookie, None) for n, cookie in enumerate(linked_cookies[:-1])
    ]
    registrations += [
        (None, "x", None),
        (None, "y", None),
        (5, None, None),
        (6, "X", None),
        (7, "X", None),
    ] * 2
    visits = [(f"v{n // 2}", cookie) for n, cookie in enumerate(linked_cookies[1:])]
    visits += [
        (None, "x"),
        (None, "é"),
        ("lost", None),
        ("w", "é"),
        ("w", "z"),
        ("w", None),
    ]
    events = [(*visit, 1, 1, 1, None) for visit in visits * 2]
    source = write_sources(tmp_path, registrations=registrations, web_events=events)
    assert collect_sorted(jobs.identity_resolution(spark, source)) == [
        ("X", "X", 6, 2, 1, 0),
        *[(cookie, "c000", 901, 100, 201, 100) for cookie in linked_cookies],
        *[(cookie, cookie, None, 0, 1, 0) for cookie in "xy"],
        *[(cookie, "z", None, 0, 2, 1) for cookie in "zé"],
    ]
