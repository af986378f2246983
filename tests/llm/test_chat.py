"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
import random
from hashlib import sha256
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.llm import chat_layouts, jobs, sql
from tallymill.llm.chat_layouts import (
    TURNS_TYPE,
    ChatLayout,
    MessageListSpec,
    TurnSpec,
    normalize_turns,
    field_paths,
    group_turns_by_conversation,
)
from tallymill.llm.chat_template import (
    ChatTemplate,
    format_chats,
    parse_turns,
    compute_round_trip_digests,
    extract_trainable_text,
)
from tests.llm.support import EDGE_CASE_TEXTS, PYTHON_NODES, sort_nulls_first
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    make_df,
    get_query_plan,
    read_rows,
    collect_sorted,
)

EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]
JSON_LIKE_TEXT = '{"prompt": 1}'
RECORDS = [
    (
        {"messages": [{"role": role, "content": text} for role, text in EXCHANGE]},
        "messages",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "H"}, {"url": "x"}, {"text": "i"}],
                },
                {"content": "[1]"},
            ]
        },
        "messages",
        [("user", "Hi"), ("", "[1]")],
    ),
    (
        {"messages": [{"role": "tool", "content": None}], "prompt": None},
        "messages",
        [("tool", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Hi"},
                {"from": "gpt", "value": "Hello"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "Hello"}]}]},
        "parts",
        EXCHANGE[1:],
    ),
    (
        {"instruction": "Hi", "input": "", "output": "Hello", "meta": {"id": [7]}},
        "instruction",
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": "1 1", "output": 2},
        "instruction",
        [("user", "Add\n\n1 1"), ("assistant", "2")],
    ),
    ({"instruction": "Hi", "response": "Hello"}, "instruction_response", EXCHANGE),
    (
        {"completion": "Hello", "prompt": "Hi", "system": ""},
        "prompt",
        [("system", ""), *EXCHANGE],
    ),
    ({"prompt": "Hi", "response": "Hello"}, "prompt_response", EXCHANGE),
    ({"question": "Hi", "answer": "Hello"}, "question", EXCHANGE),
    (
        {"question": '\\": "x\\', "answer": JSON_LIKE_TEXT},
        "question",
        [("user", '\\": "x\\'), ("assistant", JSON_LIKE_TEXT)],
    ),
    ({"prompt": "Hi"}, None, None),
    ({"prompt": {"nested": "Hi"}, "completion": "Hello"}, None, None),
    ({"messages": []}, None, None),
    ([1], None, None),
    ("text", None, None),
]


def test_detects_layout_from_field_paths(spark):
    rows = [
        (n, json.dumps(record), "theirs", "theirs")
        for n, (record, _, _) in enumerate(RECORDS)
    ]
    rows += [(98, "{broken", "theirs", "theirs"), (99, None, None, "theirs")]
    normalized_df = normalize_turns(
        make_df(spark, rows, n="int", record="string", turns="string", _record="string")
    )
    expected = [(n, *result, "theirs") for n, (_, *result) in enumerate(RECORDS)]
    assert not PYTHON_NODES.search(get_query_plan(format_chats(normalized_df)))
    expected += [(n, None, None, "theirs") for n in (98, 99)]
    assert collect_sorted(normalized_df, "n", "layout", "turns", "_record") == expected


def test_field_paths_traverses_arrays_and_skips_nulls(spark):
    record = F.parse_json(
        F.lit('{"a": [{"b": 1, "c": null}, {"b": [[2]]}], "d": {"e": "{\\"f\\": 1}"}}')
    )
    assert sorted(spark.range(1).select(field_paths(record, 5)).first()[0]) == [
        "a[].b",
        "a[].b[][]",
        "d.e",
    ]


def test_custom_layout_normalizes_struct_column(spark):
    layout = ChatLayout(
        "log",
        (
            TurnSpec("system", ("setup.rules",)),
            MessageListSpec("log.lines", "who", ("said",), {"A": "user"}),
        ),
    )
    schema = "row struct<setup: struct<rules: string>, log: struct<lines: array<struct<who: string, said: string>>>>"
    records_df = spark.createDataFrame([((("Be kind",), ([("A", "Hi")],)),)], schema)
    assert collect_sorted(normalize_turns(records_df, "row", [layout]), "turns") == [
        ([("system", "Be kind"), ("user", "Hi")],)
    ]


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    turns_df = make_df(
        spark,
        [*rows, (None, 0, "user", "x")],
        conv_id="bigint",
        turn="bigint",
        role="string",
        text="string",
    )
    assert collect_sorted(group_turns_by_conversation(turns_df)) == [
        (None, [("user", "x")]),
        (1, [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("user", "last")]),
    ]
    assert format_chats(group_turns_by_conversation(turns_df.limit(0))).collect() == []


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|im_start|>", ":\n", "<|im_end|>", ("###",))],
)
def test_turns_round_trip_and_control_strings_are_escaped(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.control_strings,
        *"\\<>/s|[]$#:\n",
        "\\\\",
        "$0",
        *EDGE_CASE_TEXTS[1:],
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turn_counts = [*range(8)] * 8 + [256, 257, 20_000]
    chats = [
        [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(n_turns)
        ]
        for n_turns in turn_counts
    ]
    formatted_df = format_chats(
        spark.createDataFrame(enumerate(chats), f"n int, turns {TURNS_TYPE}"), template
    )
    formatted_col = F.col("formatted")
    mask_col = F.col("loss_mask")
    parsed_cols = parse_turns(formatted_col, template), extract_trainable_text(
        formatted_col, mask_col, template
    )
    for row in formatted_df.select("*", *parsed_cols).collect():
        trainable_texts = [text for role, text in chats[row.n] if role == "assistant"]
        assert (row[-2], row[-1], len(row.loss_mask)) == (
            chats[row.n],
            "".join(trainable_texts),
            len(trainable_texts),
        )
        control_counts = [
            row.formatted.count(control) for control in template.control_strings
        ]
        assert control_counts == [len(row.turns)] * 3 + [0] * len(template.reserved)


def test_formats_text_and_computes_loss_mask(spark):
    chats = [
        ([("user", "é</s>"), ("assistant", "a\\b"), (None, None)], "theirs"),
        (None, "theirs"),
    ]
    formatted_df = format_chats(
        spark.createDataFrame(chats, f"turns {TURNS_TYPE}, formatted string")
    )
    expected_text = (
        "<s>user<|text|>é<\\/s></s><s>assistant<|text|>a\\\\b</s><s><|text|></s>"
    )
    assert collect_sorted(formatted_df, "formatted", "loss_mask") == [
        (None, None),
        (expected_text, [(46, 4)]),
    ]


def test_long_text_is_not_truncated(spark):
    record = F.expr(
        "to_json(named_struct('prompt', 'Hi', 'completion', repeat(string(id), 21000000)))"
    )
    formatted_df = format_chats(
        normalize_turns(spark.range(1).select(record.alias("record")))
    )
    assert formatted_df.select("loss_mask.length").first()[0] == [21_000_000]


def test_text_exceeding_variant_size_limit_is_not_truncated(spark):
    record = F.expr(
        """concat('{"prompt": "Hi", "completion": "', repeat(string(id), 140000000), '"}')"""
    )
    normalized_df = normalize_turns(
        spark.range(1, numPartitions=1).select(record.alias("record"))
    )
    assert tuple(
        normalized_df.select("layout", F.octet_length(F.col("turns")[1].text)).first()
    ) == ("prompt", 140_000_000)


def test_unparseable_record_over_size_limit_fails_job(spark, monkeypatch):
    monkeypatch.setattr(chat_layouts, "MAX_SKELETON_BYTES", 10)
    with pytest.raises(Exception, match="besides its texts"):
        normalize_turns(make_df(spark, [("[" + "1," * 10,)], record="string")).collect()


def test_digests_match_source_for_turn_rows_and_json_records(spark, data_dir, tmp_path):
    rows = [
        tuple(row.values()) for row in read_rows(data_dir / "sf0.001", "conversations")
    ]
    rows += [
        (-1, 0, "user", "</s>[INST] ok [/INST]"),
        (-1, 1, "assistant", "\\<s>😀"),
        (-1, 2, "assistant", None),
    ]
    schema = {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"}
    pq.write_table(
        make_arrow_table(schema, rows[::-1]), tmp_path / "conversations.parquet"
    )

    expected, records = [], []
    for conv_id, conv_rows in groupby(sort_nulls_first(rows), lambda row: row[0]):
        turns = [(role, text or "") for _, _, role, text in conv_rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        trainable_text = "".join(text for role, text in turns if role == "assistant")
        n_escapes = sum(
            transcript.count(control)
            for control in ("\\", *ChatTemplate().control_strings)
        )
        formatted_length = (
            sum(len(f"<s>{role}<|text|>{text}</s>") for role, text in turns) + n_escapes
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, trainable_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(trainable_text),
                digests[1],
                formatted_length,
            )
        )
        records.append(
            (
                conv_id,
                json.dumps(
                    {
                        "messages": [
                            {"role": role, "content": text} for role, text in turns
                        ]
                    }
                ),
            )
        )

    digests_df = jobs.chat_digests(spark, str(tmp_path))
    assert (
        collect_sorted(digests_df) == expected
        and assert_matches_sql(digests_df, tmp_path, sql.CHAT_DIGESTS) > 1
    )
    normalized_df = normalize_turns(
        make_df(spark, records, conv_id="bigint", record="string")
    )
    assert (
        collect_sorted(compute_round_trip_digests(format_chats(normalized_df)))
        == expected
    )


def test_rejects_ambiguous_markers():
    with pytest.raises(ValueError, match="No marker"):
        ChatTemplate(turn_end="###")
