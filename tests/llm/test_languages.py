import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallymill.llm import jobs, languages
from tallymill.llm.languages import LanguageModel, NgramFeatures
from tests.llm.support import EDGE_CASE_TEXTS, make_edge_case_rows, documents
from tests.support import make_df, get_query_plan, read_rows, collect_sorted

# Synthetic languages that differ in their alphabets or only in their letter frequencies.
ALPHABETS = {"aa": "aaabbcdé", "bb": "abbcccdé", "el": "αβγδε", "": "漢字とか"}


def make_synthetic_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return ", ".join(
        "".join(rng.choices(ALPHABETS[lang], k=rng.randint(1, 7))).title()
        for _ in range(n_words)
    )


def labelled(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


def reference_buckets(text: str | None, features: NgramFeatures) -> Counter:
    lowercased = pc.utf8_lower(text or "").as_py()
    normalized = (
        re.sub(r"[\s\d\x00-\x60\x7B-\x7F]+", " ", f" {lowercased} ")
        if any(map(str.isalpha, lowercased))
        else ""
    )
    bucket_counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + features.longest]:
            ngram_hash = (
                (ngram_hash ^ ngram_hash >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
            bucket_counts[ngram_hash >> 32 - features.bucket_bits] += 1
    return bucket_counts


def test_predictions_match_reference_naive_bayes_across_chunk_boundaries(
    spark, monkeypatch
):
    monkeypatch.setattr(languages, "_CHARACTERS_AT_ONCE", 7)
    features = NgramFeatures(longest=3, bucket_bits=10)
    examples = [
        (lang, make_synthetic_text(lang, n))
        for n, lang in enumerate([*ALPHABETS, "aa", "aa", "bb"])
    ]
    examples += [examples[0], (None, "unlabelled"), ("mute", None), ("mute", "123")]
    examples += [("aa", text) for text in EDGE_CASE_TEXTS]
    counts = {
        lang: [
            reference_buckets(text, features)
            for label, text in examples
            if label == lang
        ]
        for lang in ALPHABETS
    }
    totals = {
        lang: sum(per_doc_counts, Counter()) for lang, per_doc_counts in counts.items()
    }
    observed_buckets = set().union(*totals.values())

    def reference_predict(text: str | None) -> tuple[str, float]:
        bucket_counts = reference_buckets(text, features)
        log_scores = {}
        for lang in sorted(ALPHABETS):
            likelihoods = {
                bucket: (totals[lang][bucket] + 0.1)
                / (totals[lang].total() + 0.1 * len(observed_buckets))
                for bucket in observed_buckets
            }
            log_prior = math.log(sum(map(bool, counts[lang])))
            log_scores[lang] = log_prior + sum(
                bucket_counts[bucket] * math.log(likelihoods[bucket])
                for bucket in observed_buckets
            )
        best_lang = max(log_scores, key=log_scores.get)
        return (
            (
                best_lang,
                1
                / sum(
                    math.exp(log_score - log_scores[best_lang])
                    for log_score in log_scores.values()
                ),
            )
            if bucket_counts
            else ("und", 0)
        )

    rows = make_edge_case_rows(
        "12 + 3 = 😀",
        *[
            make_synthetic_text(lang, 99 + n, 1 + n)
            for lang in ALPHABETS
            for n in range(3)
        ],
    )
    predictions_df = languages.predict_language(
        documents(spark, rows), languages.train(labelled(spark, examples), features)
    )
    assert "Exchange" not in get_query_plan(
        predictions_df
    ) and predictions_df.count() == len(rows)
    for row in predictions_df.collect():
        lang, score = reference_predict(row.text)
        assert (row.lang_pred, row.score, row.key) == (
            lang,
            pytest.approx(score, abs=1e-4),
            "theirs",
        )


def test_saved_model_round_trips_and_scores_long_text_without_truncation(spark, output):
    model = languages.train(
        labelled(
            spark, [(lang, make_synthetic_text(lang, 1, 500)) for lang in ALPHABETS]
        )
    )
    model.save(spark, output)
    loaded_model = LanguageModel.load(spark, output)
    assert loaded_model[:2] == model[:2] and np.array_equal(
        loaded_model.weights, model.weights
    )
    text = (
        make_synthetic_text("el", 2, 1_000) * 100
        + make_synthetic_text("bb", 3, 1_000) * 1_000
    )
    docs_df = make_df(spark, [(text, "theirs")], text="string", score="string")
    assert collect_sorted(
        languages.predict_language(docs_df, loaded_model), "lang_pred", "score"
    ) == [("bb", 1.0)]


def test_handles_ties_and_empty_input(spark):
    train_df = labelled(spark, [("y", "same"), ("x", "same")])
    docs_df = documents(spark, [(1, "some")])
    assert collect_sorted(
        languages.predict_language(docs_df, languages.train(train_df)),
        "lang_pred",
        "score",
    ) == [("x", 0.5)]
    empty_model = languages.train(train_df.limit(0))
    assert collect_sorted(
        languages.predict_language(docs_df, empty_model), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert languages.predict_language(docs_df.limit(0), empty_model).collect() == []


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # Synthetic text, deliberately corrupted with invalid UTF-8.
    valid_df = labelled(
        spark, [("x", "ab\ufffdab"), ("y\ufffd", "cd\ufffd"), ("x", "\ufffd")]
    )
    corrupt_df = valid_df.selectExpr(
        [
            f"replace({name}, '\ufffd', string(X'FF')) AS {name}"
            for name in valid_df.columns
        ]
    )
    predictions = collect_sorted(
        languages.predict_language(corrupt_df, languages.train(corrupt_df)),
        "lang_pred",
        "score",
    )
    assert predictions == collect_sorted(
        languages.predict_language(valid_df, languages.train(valid_df)),
        "lang_pred",
        "score",
    )
    assert [lang for lang, _ in predictions] == ["und", "x", "y\ufffd"]


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most 2 languages"):
        languages.train(
            labelled(spark, [(lang, "a") for lang in "xyz"]),
            NgramFeatures(bucket_bits=24),
        )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_dir, tmp_path
):
    rows = read_rows(data_dir / "sf0.01", "documents")
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    report = collect_sorted(jobs.language_report(spark, str(data_dir / "sf0.01")))
    predicted_labels = {
        doc_id: lang for doc_id, is_held_out, lang, _ in report if is_held_out
    }
    assert predicted_labels.keys() == true_labels.keys() and len(
        predicted_labels.items() & true_labels.items()
    ) >= 0.98 * len(true_labels)

    masked_rows = [
        (
            row | {"lang": "hidden", "source": None}
            if row["doc_id"] in true_labels
            else row
        )
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(masked_rows[::-1]), tmp_path / "documents.parquet"
    )
    assert collect_sorted(jobs.language_report(spark, str(tmp_path))) == report
