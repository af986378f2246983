import random
from collections import Counter, defaultdict

import pytest

from tallymill.llm import jobs, quality, sql
from tests.llm.support import (
    PYTHON_NODES,
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, get_query_plan, collect_sorted

COOKIE_NOTICE = "We use cookies to make this made-up site work for you and us"


def reference_metrics(text: str | None) -> tuple:
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * n_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def make_unique_text(seed: int, n_words: int = 20) -> str:
    return " ".join(make_random_words(seed, n_words))


def test_quality_metrics_match_reference(spark):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "ab ", "#\n", "\n", "é|\r\n"], k=n))
        for n in range(0, 120, 3)
    ]
    at_repetition_threshold = " ".join([*"vwxyz", *make_random_words(1, 40), *"vwxyz"])
    rows = make_edge_case_rows(
        *random_texts,
        at_repetition_threshold,
        "the " * 100_000,
        make_unique_text(3, 100_000) + "\n" + make_unique_text(3, 7),
    )
    assessed_df = quality.assess_quality(documents(spark, rows))
    assert not PYTHON_NODES.search(get_query_plan(assessed_df))
    expected = sort_nulls_first(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert (
        collect_sorted(assessed_df, "doc_id", *quality.MEASURES, "base_failed")
        == expected
    )


@pytest.mark.parametrize("at_scale", [False, True])
def test_removes_per_host_boilerplate_and_drops_documents_left_too_short(
    spark, request, at_scale
):
    if at_scale:
        request.getfixturevalue("as_at_scale")
    large_host = [
        (
            n,
            f"{COOKIE_NOTICE}\n{make_unique_text(n)}\n\n  {COOKIE_NOTICE.upper()}\t",
            "large",
        )
        for n in range(60)
    ]
    mostly_boilerplate = [
        (100, f"{COOKIE_NOTICE}\n{make_unique_text(100, 9)}", "large")
    ]
    duplicates = [(200 + n, make_unique_text(200), "large") for n in range(30)]
    other_host = [
        (300 + n, f"{COOKIE_NOTICE}\n{make_unique_text(300 + n)}", "other")
        for n in range(3)
    ]
    null_host = [
        (None, f"{make_unique_text(400 + n)}\nHome  | About", None) for n in range(4)
    ]
    docs_df = documents(
        spark,
        large_host
        + large_host[:1]
        + mostly_boilerplate
        + duplicates
        + other_host
        + null_host
        + [(500, None, None)],
    )

    filtered_df = quality.filter_by_quality(docs_df)
    expected = [(n, make_unique_text(n) + "\n") for n in [*range(60), 0]] + [
        row[:2] for row in duplicates + other_host
    ]
    expected += [(None, make_unique_text(400 + n)) for n in range(4)]
    assert filtered_df.dtypes == docs_df.dtypes
    expected = sort_nulls_first((*row, len(row[1]), "theirs") for row in expected)
    assert collect_sorted(filtered_df, "doc_id", "text", "n_chars", "kept") == expected
    assessed_df = quality.assess_quality(docs_df).filter("doc_id IN (1, 100)")
    assert collect_sorted(
        assessed_df,
        "doc_id",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    ) == [
        (1, False, True, 2, 26),
        (100, False, False, 1, 13),
    ]


def test_clean_text_and_kept_flag_match_reference(spark):
    rng = random.Random(3)
    boilerplate = [make_unique_text(n, 2 + n % 5) for n in range(40)]
    rows = []
    for n in range(260):
        lines = [
            make_unique_text(100 + n, rng.randrange(16)),
            "",
            *rng.choices(boilerplate, range(1, 41), k=n % 4),
        ]
        reformatted = [
            rng.choice([line, line.upper(), f" {line}\t".replace(" ", "  ")])
            for line in lines
        ]
        rows.append(
            (
                n,
                "\n".join(rng.sample(reformatted, len(lines))),
                rng.choice(["large"] * 7 + ["small", None]),
            )
        )
    rows += rows[:30]

    def normalize_line(line: str) -> tuple[str, ...]:
        return tuple(split_on_whitespace(line.lower()))

    distinct_texts, expected = defaultdict(set), []
    for _, text, host in rows:
        for line in filter(normalize_line, text.split("\n")):
            distinct_texts[host].add(text)
            distinct_texts[host, normalize_line(line)].add(text)
    for doc_id, text, host in rows:
        doc_freqs = [
            (line, len(distinct_texts[host, normalize_line(line)]))
            for line in text.split("\n")
        ]
        clean_text = "\n".join(
            line
            for line, n in doc_freqs
            if not (n > 10 or (n >= 4 and n > 0.1 * len(distinct_texts[host])))
        )
        is_kept = not reference_metrics(text)[-1] and len(
            split_on_whitespace(clean_text)
        ) >= max(10, 0.2 * len(split_on_whitespace(text)))
        expected.append((doc_id, clean_text, is_kept))
    assert 50 < sum(is_kept for *_, is_kept in expected) < 250
    assert collect_sorted(
        quality.assess_quality(documents(spark, rows)), "doc_id", "clean_text", "kept"
    ) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    assert quality.assess_quality(documents(spark, [])).collect() == []


def test_quality_report_job_matches_sql(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    assert (
        assert_matches_sql(
            jobs.quality_report(spark, source_dir), source_dir, sql.QUALITY_REPORT
        )
        > 0
    )
