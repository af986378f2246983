import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallymill.llm import divergence, jobs, perfect_hash, sql, term_counts
from tests.llm.support import EDGE_CASE_TEXTS, make_random_words
from tests.support import assert_matches_sql, make_df, collect_sorted


def reference_audit(rows: list[tuple], min_documents: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_distribution(
        term_freqs: Counter, vocab: list[str]
    ) -> dict[str, int]:
        total = sum(term_freqs[term] + 2 for term in vocab)
        return {term: 1 + 10**9 * (term_freqs[term] + 2) // total for term in vocab}

    def compute_term_divergences(
        p: dict[str, int], q: dict[str, int]
    ) -> dict[str, int]:
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    report = []
    for lang, source_counts in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        lang_dist = compute_smoothed_distribution(
            sum(source_counts.values(), Counter()), vocab
        )
        source_dists = {
            source: compute_smoothed_distribution(term_freqs, vocab)
            for source, term_freqs in source_counts.items()
        }
        for source, p in source_dists.items():
            pair_divergences = {
                other: sum(compute_term_divergences(p, q).values())
                for other, q in source_dists.items()
                if other != source
            }
            overrepresented = {
                term: p[term]
                for term in vocab
                if source_counts[source][term] and p[term] > lang_dist[term]
            }
            for part, scores, limit in (
                ("pair", pair_divergences, None),
                ("term", compute_term_divergences(overrepresented, lang_dist), 10),
            ):
                ranked = sorted(
                    (-score, item.encode()) for item, score in scores.items()
                )[:limit]
                report += [
                    (lang, source, part, item.decode(), -negated_score, rank)
                    for rank, (negated_score, item) in enumerate(ranked, 1)
                ]
    return sorted(report)


def make_documents_df(spark, rows):
    schema = dict.fromkeys(
        ["lang", "source", "text", "term", "shard", "value"], "string"
    )
    return make_df(
        spark, [(*row, *["theirs"] * 3) for row in rows], **schema
    ).repartition(3)


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.sets(st.binary(max_size=5), min_size=1, max_size=200),
    st.sets(st.binary(max_size=5)),
    st.integers(1, 5),
)
def test_perfect_hash_is_minimal_and_reports_unknown_keys_as_absent(
    keys, other_keys, n_shards
):
    keys_by_shard = defaultdict(list)
    for key in keys:
        keys_by_shard[
            int(np.uint64(xxh64_intdigest(key, 42)).view(np.int64)) % n_shards
        ].append(key)
    shard_rows = [
        dict(
            zip(
                ["shard", "pilots", "keys"],
                (shard, *perfect_hash.build_perfect_hash(shard_keys)),
            )
        )
        for shard, shard_keys in keys_by_shard.items()
    ]
    sharded_hash = perfect_hash.ShardedHash.of(
        pa.Table.from_pylist(shard_rows), n_shards
    )
    assert sorted(sharded_hash.slots(pa.array(keys, pa.binary()))) == list(
        range(len(keys))
    )
    assert set(sharded_hash.slots(pa.array(other_keys - keys, pa.binary()))) <= {
        perfect_hash.ABSENT
    }


@settings(deadline=None, database=None)
@given(st.integers(0, 4 * 10**15), st.integers(2, 4 * 10**15))
def test_smoothed_share_is_exact_when_product_would_overflow(count, remaining_count):
    assert divergence.smoothed_share_ppb(np.array([count]), count + remaining_count)[
        0
    ] == 1 + 10**9 * (count + 2) // (count + remaining_count)


@pytest.mark.parametrize("at_scale", [False, True])
def test_audit_matches_reference(spark, request, monkeypatch, at_scale):
    """Cover a skewed source, sources and a language with no terms, and frequent ties between small counts."""
    if at_scale:
        request.getfixturevalue("as_at_scale")
        monkeypatch.setattr(divergence, "SOURCES_PER_BLOCK", 3)
        monkeypatch.setattr(term_counts, "TERMS_PER_SHARD", 30)
        monkeypatch.setattr(term_counts, "MAX_BROADCAST_BYTES", 2_500)
        monkeypatch.setattr(term_counts, "_PENDING_BYTES", 0)
    rng = random.Random(1)
    words = make_random_words(1, 90)
    sources = ["hot"] * 5 + [None, "", "É", "z", "\uffff", "😀", "a", "b", "c"]
    texts = [
        " ".join(rng.choices(words, range(90, 0, -1), k=rng.randrange(12))).title()
        for _ in range(400)
    ]
    rows = [
        (rng.choice(["en", "en", "e\0n", None]), rng.choice(sources), text)
        for text in texts
    ]
    rows += [("en", "awkward", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("en", "mute", None),
        ("en", "rare", "q"),
    ]
    rows += [("few", source, "once" + source) for source in "abc"] + [
        ("alone", "a", "a b b")
    ] * 3
    rows += [("en", "long", f"{' '.join(words) * 9_000} {'x' * 100_000}")] * 3
    assert collect_sorted(
        divergence.audit_sources(make_documents_df(spark, rows), min_documents=3)
    ) == reference_audit(rows, 3)


@pytest.mark.parametrize("rows", [[], [("en", "a", "x"), ("en", None, None)]])
def test_handles_empty_input_or_empty_vocabulary(spark, rows):
    assert collect_sorted(
        divergence.audit_sources(make_documents_df(spark, rows))
    ) == reference_audit(rows, 10)


def test_job_matches_reference_sql(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    assert (
        assert_matches_sql(
            jobs.source_divergence(spark, source_dir), source_dir, sql.SOURCE_DIVERGENCE
        )
        > 2_000
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text with deliberately invalid UTF-8.
    text_expr = "if(id % 2 = 0, string(X'63FF64'), 'xy') AS text"
    corrupt_df = spark.range(20, numPartitions=1).selectExpr(
        text_expr, "string(X'FE') AS lang", "string(id % 2) AS source"
    )
    terms_df = divergence.audit_sources(corrupt_df).filter("part = 'term'")
    assert collect_sorted(terms_df, "lang", "source", "item") == [
        ("\ufffd", "0", "c\ufffdd"),
        ("\ufffd", "1", "xy"),
    ]
