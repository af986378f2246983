"""All hosts and labels in these tests are synthetic."""

import random
from collections import defaultdict
from statistics import fmean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.llm import jobs, sql, suffixes, urls
from tests.llm.support import PYTHON_NODES
from tests.support import assert_matches_sql, make_df, get_query_plan, collect_sorted

RULES = [urls.UrlRule.parse(rule) for rule in jobs.URL_RULES]
URL_RULE_CASES = [
    (None, "", "", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("http://example.com", "example.com", "", None, "allow"),
    ("http://EXAMPLE.com/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://x.net?to=http://y.net/fr/", "x.net", "", None, "allow"),
    ("?a#://É.net/fr/\nb", "É.net", "/fr/\nb", "net/fr/", "block"),
    (
        "ftp://net/es/" + "a" * 100_000,
        "net",
        "/es/" + "a" * 100_000,
        "net/es/",
        "block",
    ),
]


def make_labelled_urls_df(spark, counts: dict[str, tuple[int, int]]):
    rows = [
        (f"https://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    return make_df(
        spark,
        rows + [("https://unlabelled.example/", None)] * bool(rows),
        url="string",
        is_bad="boolean",
    )


def make_urls_df(spark, hosts):
    return make_df(spark, [(f"http://{host}/",) for host in hosts], url="string")


def reference_prior_strength(sibling_groups: list[list[tuple[float, float]]]) -> float:
    true_variance = max_variance = 0.0
    for group in (
        [(bad / total, total) for bad, total in siblings if total >= 2]
        for siblings in sibling_groups
    ):
        if len(group) > 1:
            rates = [rate for rate, _ in group]
            sampling_variance = fmean(
                rate * (1 - rate) / (total - 1) for rate, total in group
            )
            bernoulli_variance = fmean(rates) * (1 - fmean(rates)) + variance(
                rates
            ) / len(group)
            true_variance += (len(group) - 1) * (variance(rates) - sampling_variance)
            max_variance += (len(group) - 1) * bernoulli_variance
    return (
        round(min(max(max_variance / true_variance - 1, 2), 200), 3)
        if true_variance > 0
        else 200
    )


def reference_posteriors(
    counts: dict[tuple, tuple[float, float]],
) -> dict[tuple, tuple[float, float]]:
    """Compute Beta posterior parameters from (bad, total) page counts, keyed by each node's path in the hierarchy."""
    if () in counts:
        return {(): (counts[()][0] + 1, counts[()][1] - counts[()][0] + 1)}
    sibling_groups = defaultdict(list)
    for node, count in counts.items():
        sibling_groups[node[:-1]].append(count)
    prior_strength = reference_prior_strength(list(sibling_groups.values()))
    posteriors = {}

    def effective_counts(count: tuple[float, float]) -> np.ndarray:
        return np.array(count) * (prior_strength + 1) / (prior_strength + count[1])

    parent_posteriors = reference_posteriors(
        {
            parent: tuple(sum(map(effective_counts, siblings)))
            for parent, siblings in sibling_groups.items()
        }
    )
    for node, (bad, total) in counts.items():
        other_bad, other_total = np.cumsum(
            parent_posteriors[node[:-1]]
        ) - effective_counts((bad, total))
        concentration = (
            prior_strength * other_total / (prior_strength + other_total + 1)
        )
        posteriors[node] = (
            concentration * other_bad / other_total + bad,
            concentration * (1 - other_bad / other_total) + total - bad,
        )
    return posteriors


@pytest.mark.parametrize("at_scale", [False, True])
def test_posteriors_and_verdicts_match_python_reference(spark, request, at_scale):
    if at_scale:
        request.getfixturevalue("as_at_scale")
    rng, counts = random.Random(5), {}
    for suffix, suffix_rate in {"com": 0.2, "ltd.uk": 0.3, "github.io": 0.5}.items():
        for domain in range(12):
            domain_rate = rng.betavariate(4 * suffix_rate, 4 - 4 * suffix_rate)
            for host in range(rng.randint(1, 5)):
                host_rate, total = rng.betavariate(
                    15 * domain_rate, 15 - 15 * domain_rate
                ), rng.choice([0, 1, 5, 40])
                counts[suffix, f"d{domain}", f"h{host}"] = (
                    sum(rng.random() < host_rate for _ in range(total)),
                    total,
                )
    hosts = {".".join(node[::-1]): node for node in counts}
    expected = reference_posteriors(counts)
    labelled_df = make_labelled_urls_df(
        spark, {host: counts[node] for host, node in hosts.items()}
    )
    classified_rows = urls.classify_urls(
        make_urls_df(spark, hosts), labelled_df
    ).collect()
    assert 10 < sum(row.verdict == "block" for row in classified_rows) < 50
    for row in classified_rows:
        alpha, beta = expected[hosts[row.host]]
        bound = np.quantile(np.random.default_rng(1).beta(alpha, beta, 50_000), 0.05)
        assert row.bad_share == pytest.approx(alpha / (alpha + beta), rel=1e-9)
        assert row.bad_share_bound == pytest.approx(bound, abs=0.015) or (
            beta < 1 and row.bad_share_bound < bound
        )
        assert (
            row.verdict == ("block" if bound > 0.3 else "allow")
            or abs(bound - 0.3) < 0.005
        )


@pytest.mark.parametrize("at_scale", [False, True])
def test_extracts_registered_domains_using_public_suffix_list(
    spark, request, tmp_path, at_scale
):
    if at_scale:
        request.getfixturevalue("as_at_scale")
    (tmp_path / "list").write_text(
        "// a.b.c.d.e\n\nuk\nLTD.uk and a remark\n*.ck\n!www.ck\n*.x.net\ny.z.x.net\nuk\n"
    )
    expected = [
        ("", "", ""),
        ("192.0.2.1:80", "", "192.0.2.1"),
        ("a." * 10_000 + "uk", "uk", "a.uk"),
        ("a.b.c.ck", "c.ck", "b.c.ck"),
        ("a.b.unlisted", "unlisted", "b.unlisted"),
        ("a.b.y.z.x.net", "y.z.x.net", "b.y.z.x.net"),
        ("a.www.ck", "ck", "www.ck"),
        ("ck", "ck", "ck"),
        ("ltd.uk", "ltd.uk", "ltd.uk"),
        ("me@shop.firm.ltd.uk.:8080", "ltd.uk", "firm.ltd.uk"),
    ]
    hosts_df = make_df(spark, [row[:1] for row in expected], host="string")
    assert (
        collect_sorted(
            suffixes.add_registered_domains(
                hosts_df, suffixes.read_rules(spark, str(tmp_path / "list"))
            )
        )
        == expected
    )


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [urls.UrlRule("block", "b.org", "/"), urls.UrlRule("allow", "org", "/x/")]
    page_df = make_df(spark, [("http://b.org/x/",)], url="string")
    assert collect_sorted(
        urls.classify_urls(page_df, make_labelled_urls_df(spark, {}), rules),
        "rule",
        "verdict",
    ) == [("b.org/", "block")]


def test_label_propagation_handles_tied_votes_duplicate_pages_and_empty_tables(spark):
    tables = [
        make_df(spark, [("a", "<p>Tied")] * 3, url="string", html="string"),
        make_df(spark, [(1, "Tied")], doc_id="bigint", text="string"),
        make_df(
            spark, [(1, 0, 0), (1, 1, 0)], doc_id="bigint", quality="int", toxic="int"
        ),
    ]
    assert collect_sorted(urls.propagate_labels_to_pages(*tables)) == [("a", False)]
    for table_to_empty in tables:
        assert urls.propagate_labels_to_pages(
            *[table.limit(0) if table is table_to_empty else table for table in tables]
        ).isEmpty()


def test_applies_longest_matching_rule_and_preserves_all_rows(spark):
    rows = [(n, url, "theirs", "theirs") for n, (url, *_) in enumerate(URL_RULE_CASES)]
    pages_df = make_df(
        spark,
        rows + rows[-1:],
        page_id="int",
        url="string",
        host="string",
        _host="string",
    )
    classified_df = urls.classify_urls(
        pages_df, make_labelled_urls_df(spark, {}), RULES
    )
    expected = [(n, *case) for n, case in enumerate(URL_RULE_CASES)]
    assert not PYTHON_NODES.search(get_query_plan(classified_df))
    assert (
        collect_sorted(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
        == expected + expected[-1:]
    )
    assert (
        urls.classify_urls(
            pages_df.limit(0), make_labelled_urls_df(spark, {})
        ).collect()
        == []
    )


def test_hosts_with_few_labels_shrink_toward_domain_prior(spark, as_at_scale):
    counts = {
        f"h{n}.site{site}.co.uk": (n % 2, 20) for site in range(8) for n in range(3)
    }
    counts |= {f"h{n}.spam.co.uk": (17, 20) for n in range(40)}
    counts |= {
        "unlucky.site0.co.uk": (1, 1),
        "honest.spam.co.uk": (20, 400),
        "hacked.site1.co.uk": (30, 40),
    }
    expected = {
        "hacked.site1.co.uk": "block",
        "honest.spam.co.uk": "allow",
        "me@new.spam.co.uk:8080": "block",
        "new.site2.co.uk": "allow",
        "unlucky.site0.co.uk": "allow",
        "192.0.2.1": "allow",
    }
    classified_df = urls.classify_urls(
        make_urls_df(spark, [*expected, *["192.0.2.1"] * 100]),
        make_labelled_urls_df(spark, counts),
    )
    assert dict(collect_sorted(classified_df, "host", "verdict")) == expected


def test_shrinkage_has_lower_error_than_unpooled_and_pooled_estimates(spark):
    rng, true_rates = random.Random(3), {}
    for domain in range(40):
        domain_rate = rng.betavariate(2, 5)
        true_rates |= {
            f"h{n}.d{domain}.t{domain % 3}": rng.betavariate(
                30 * domain_rate, 30 - 30 * domain_rate
            )
            for n in range(10)
        }
    counts = {
        host: (sum(rng.random() < rate for _ in range(8)), 8)
        for host, rate in true_rates.items()
    }
    classified_rows = urls.classify_urls(
        make_urls_df(spark, true_rates), make_labelled_urls_df(spark, counts)
    ).collect()

    def squared_error(estimates) -> float:
        return sum(
            (estimate - true_rates[row.host]) ** 2
            for estimate, row in zip(estimates, classified_rows)
        )

    observed_rates = [counts[row.host][0] / 8 for row in classified_rows]
    assert squared_error(row.bad_share for row in classified_rows) < 0.5 * min(
        squared_error(observed_rates),
        squared_error([np.mean(observed_rates)] * len(classified_rows)),
    )
    assert (
        0.9
        <= np.mean(
            [row.bad_share_bound < true_rates[row.host] for row in classified_rows]
        )
        < 1
    )


def test_lower_bound_approximates_beta_quantile(spark):
    shapes = [
        (0.01, 9.0),
        (1.0, 1.0),
        (3.0, 3.0),
        (2.0, 20.0),
        (12.0, 9.0),
        (40.0, 4.0),
        (300.0, 700.0),
    ]
    bounds = (
        spark.range(1)
        .select([urls.beta_lower_bound(F.lit(a), F.lit(b), 0.95) for a, b in shapes])
        .first()
    )
    quantiles = [
        np.quantile(np.random.default_rng(1).beta(a, b, 200_000), 0.05)
        for a, b in shapes
    ]
    assert list(bounds) == pytest.approx(quantiles, abs=0.01)


def test_propagates_document_labels_to_pages_with_matching_text(spark):
    texts = [
        (1, "Fish & chips.\nGood"),
        (2, "Rude words"),
        (3, "Rude words"),
        (4, None),
        (5, "Unlabelled"),
    ]
    labels = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, None),
        (4, 0, 0),
        (5, None, None),
        (None, 0, 0),
    ]
    html = [
        "<h1>T</h1><p class=a>Fish &amp; <b>chips</b>.<p>Good</p><footer>x",
        "<P>Rude words",
        "<p>Unlabelled",
        None,
    ]
    labelled_df = urls.propagate_labels_to_pages(
        make_df(spark, zip("abcd", html), url="string", html="string"),
        make_df(spark, texts, doc_id="bigint", text="string"),
        make_df(spark, labels, doc_id="bigint", quality="int", toxic="int"),
    )
    assert collect_sorted(labelled_df) == [("a", False), ("b", True)]


def test_job_rule_verdicts_match_sql(spark, data_dir):
    source = str(data_dir / "sf0.01")
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    verdicts_df = jobs.url_verdicts(spark, source).select(
        "page_id", "host", "path", "rule", rule_verdict
    )
    assert assert_matches_sql(verdicts_df, source, sql.URL_VERDICTS) > 0
