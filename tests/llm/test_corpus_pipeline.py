import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.jobs import WORD_BPE
from tallymill.llm.rows import store
from tallymill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import documents, sort_nulls_first, make_random_words
from tests.support import make_arrow_table, collect_sorted


def text(seed: int, n_words: int = 80) -> str:
    return " ".join(make_random_words(seed, n_words))


def test_stages_remove_expected_content_and_preserve_clean_documents(spark, tmp_path):
    boilerplate = text(90, 8)
    shared_passage = text(91, 60)
    benchmark_item = text(92, 20)
    long_text = text(93, 3_000)
    clean_rows = [(n, text(n)) for n in range(12)]
    rows = [(doc_id, f"{boilerplate}\n{body}") for doc_id, body in clean_rows] + [
        (None, text(12), None),
        (13, long_text),
        (13, long_text),
    ]
    rows += [
        (20, None),
        (21, "too short"),
        (22, "buy it now " * 40),
        (30, f"{long_text} edited"),
    ]
    rows += [
        (40, f"{text(40)} {shared_passage}"),
        (41, f"{shared_passage} {text(41)}"),
        (50, f"{text(50)} {benchmark_item}"),
    ]
    docs_df = documents(spark, rows)
    pq.write_table(
        make_arrow_table(
            {"item_id": "bigint", "text": "string"}, [(1, benchmark_item)]
        ),
        tmp_path / "benchmark.parquet",
    )

    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    input_dtypes, remaining_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = store(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.dtypes == input_dtypes
        remaining_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(docs_df.filter("doc_id > 12"), "doc_id")
            ]
        )
    assert remaining_ids == [
        [13, 13, 30, 40, 41, 50],
        [13, 40, 41, 50],
        [13, 40, 41, 50],
        [13, 40, 41],
    ]

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_BPE)))
    expected_texts = clean_rows + [
        (None, text(12)),
        (13, long_text),
        (40, f"{text(40)} {shared_passage}"),
        (41, text(41)),
    ]
    expected = [
        (doc_id, np.array(tokenizer.encode(body).ids, "<u4").tobytes())
        for doc_id, body in expected_texts
    ]
    assert collect_sorted(
        corpus_pipeline.encode_tokens(spark, docs_df, str(tmp_path)), "doc_id", "ids"
    ) == sort_nulls_first(expected)
    assert collect_sorted(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == sort_nulls_first(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        make_arrow_table({"item_id": "bigint", "text": "string"}, []),
        tmp_path / "benchmark.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
