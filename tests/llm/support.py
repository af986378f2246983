"""Synthetic documents for the tests."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

PYTHON_NODES = re.compile("Python|Pandas|Arrow")

# Edge cases: unusual whitespace, combining marks, non-Latin scripts and special token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  Words ",
    "It's 12,345.6 o'CLOCK;we'll see...\n\n\nOK?!  ",
    "ΟΔΟΣ İstanbul ǅ e\u0301 \u0301x Straße ﬁn",
    "a\u00a0 b\u2003 c\u3000 d\u0085 e\x1c f\u200b g\u180e h\x00 i\x7f j\u2028\nk",
    "漢字とかな 😀👍🏽 \U0010ffff ▁x",
    "<|endoftext|>a <|startoftext|> b<|ENDOFTEXT|> <|endoftext",
    "\nstarts with a break, ends with one\r\n",
]

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key _key _found _text _measures _salt kept n_words fingerprint component_id ids n_tokens passages host"
    " contaminated item_id count a.b"
).split()


def make_random_words(seed: int, n_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding ``CONFLICTING_COLUMN_NAMES``."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": next(iter(source), "host"),
            "n_chars": text and len(text) or 0,
        }
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, "theirs")
        for doc_id, text, *source in rows
    ]
    columns = {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    }
    return make_df(
        spark, records, **columns, **dict.fromkeys(CONFLICTING_COLUMN_NAMES, "string")
    ).coalesce(2)


def make_edge_case_rows(*extra_texts: str) -> list[tuple[int | None, str | None]]:
    """Return the edge-case texts with unique IDs, plus a null ID, a duplicate ID and a duplicate row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, *extra_texts]))
    return rows + [
        (None, "has no id"),
        (-(2**62), "same id"),
        (-(2**62), "other text"),
        rows[5],
    ]


def sort_nulls_first(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
