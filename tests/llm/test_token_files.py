import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallymill.llm import jobs, simple8b, token_files
from tallymill.llm.batches import Ragged
from tallymill.llm.vocabularies import resolve_tokenizer_path
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    sort_nulls_first,
    make_random_words,
)
from tests.support import read_rows, collect_sorted

RUNS = st.lists(
    st.tuples(
        st.integers(0, 64).flatmap(lambda bits: st.integers(0, 2**bits - 1)),
        st.integers(1, 300),
    )
)


def plain_words(values: list[int]) -> list[int]:
    """Encode one block with a reference Simple-8b implementation, one 64-bit word at a time."""
    words = []
    while values:
        for selector, (count, width) in enumerate(
            zip(simple8b.SELECTOR_COUNTS, simple8b.SELECTOR_WIDTHS)
        ):
            if count <= len(values) and max(values[:count]) < 2**width:
                break
        else:
            words.append(values[0] >> 60)
        payload = sum(
            value << slot * width for slot, value in enumerate(values[:count])
        )
        words.append(selector << 60 | payload % 2**60)
        values = values[count:]
    return words


@settings(max_examples=60, deadline=None, database=None)
@given(st.lists(RUNS, max_size=4))
def test_simple8b_matches_reference_and_round_trips_per_block(run_lists):
    value_lists = [
        [value for value, count in runs for _ in range(count)] for runs in run_lists
    ]
    block_size = simple8b.BLOCK_LENGTH
    blocks = [
        values[start : start + block_size]
        for values in value_lists
        for start in range(0, len(values), block_size)
    ]
    packed = simple8b.encode(Ragged.of(value_lists, np.uint64))
    assert [packed.row(n).tolist() for n in range(len(packed.offsets) - 1)] == list(
        map(plain_words, blocks)
    )
    assert [
        simple8b.decode(packed.row(n)).tolist() for n in range(len(blocks))
    ] == blocks
    assert simple8b.decode(packed.values).tolist() == sum(value_lists, [])


def read_stored_documents(spark, directory: str, id_dtype: str = "<u4") -> list[tuple]:
    """Read (doc_id, ids) pairs from the token files in stream order, asserting that their offsets are contiguous."""
    rows = sorted(
        token_files.read_token_files(spark, directory).collect(),
        key=lambda row: (row.start, row.n_tokens),
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, id_dtype).tolist()) for row in rows]


@pytest.mark.parametrize("file", [jobs.BYTE_BPE, jobs.WORD_BPE])
def test_token_files_match_tokenizer_output_in_doc_id_order(
    spark, tmp_path, sample_texts, file
):
    rows = make_edge_case_rows(
        *sample_texts[:40], " ".join(make_random_words(1, 30_000))
    )[::-1]
    output_dir = str(tmp_path / "with space")
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(file)))
    token_files.write_texts(
        documents(spark, rows), output_dir, file, end_id=2, tokens_per_file=4_000
    )
    actual = read_stored_documents(spark, output_dir)
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [2])
        for doc_id, text in rows
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(expected)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_nulls_first(expected)
    ]
    assert len(list(Path(output_dir).glob("*.s8b"))) > 4


def test_large_token_ids_are_escaped_and_hot_doc_id_is_split_across_files(
    spark, output
):
    rows = [(7, [n, 2**64 - 1 - n, 2**60, 0]) for n in range(300)] + [(3, [1]), (9, [])]
    serialized_rows = [
        (doc_id, np.array(ids, "<u8").tobytes() or None) for doc_id, ids in rows
    ]
    token_files.write_ids(
        spark.createDataFrame(serialized_rows, "doc_id int, ids binary"), output, "<u8"
    )
    assert sorted(read_stored_documents(spark, output, "<u8")) == sorted(rows)
    assert (
        spark.read.parquet(f"{output}/{token_files.MANIFEST}")
        .agg({"n_documents": "max"})
        .first()[0]
        < 150
    )


def test_ignores_failed_attempt_files_and_refuses_to_overwrite_completed_output(
    spark, output
):
    docs_df = documents(spark, [(1, "a b"), (2, "c")])
    token_files.write_texts(docs_df, output, jobs.BYTE_BPE, 2)
    expected = read_stored_documents(spark, output)
    token_path = min(Path(output).glob("*.s8b"))
    token_path.with_stem("tokens-000000-0000-lost").write_bytes(
        token_path.read_bytes()[:20]
    )
    with pytest.raises(FileExistsError):
        token_files.write_texts(docs_df, output, jobs.BYTE_BPE, 2)
    assert read_stored_documents(spark, output) == expected
    assert (
        token_files.TokenFile(pa.memory_map(str(token_path)))
        .documents(0, 1)
        .values.tolist()
        == expected[0][1]
    )


def test_empty_input_writes_no_documents(spark, output):
    token_files.write_texts(documents(spark, []), output, jobs.BYTE_BPE, 2)
    assert read_stored_documents(spark, output) == []


def test_token_ids_job_reports_offset_and_checksum_per_document(spark, data_dir):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(jobs.BYTE_BPE)))
    offset = 0
    expected = []
    for row in sorted(
        read_rows(data_dir / "sf0.001", "documents"), key=lambda row: row["doc_id"]
    ):
        ids = np.array(
            tokenizer.encode(row["text"] or "", add_special_tokens=False).ids + [2],
            "<u4",
        )
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert collect_sorted(jobs.token_ids(spark, str(data_dir / "sf0.001"))) == expected
