"""Quality rules in built-in expressions: repetition within a text, and lines that a host repeats across texts.

Menus, notices and footers show as lines that many documents of one host have. Those lines are removed, and a
document that has little else is rejected. Only hashes of lines are shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.expressions import WHITESPACE_CHARS, index_range, let
from tallymill.llm.rows import (
    join_findings,
    document_key,
    merge_columns,
    store,
    text_or_empty,
    columns_with_text,
)
from tallymill.operators.columns import evaluate_once, unique_column_name
from tallymill.operators.skew import lookup_join

REPEAT_WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """A text fails at once with under ``min_words`` words, or over ``max_repeat_percent`` of them in repeats.

    A line is removed if it is in over ``max_line_documents`` documents of the host. For small hosts, it is
    also removed if it is in over ``max_line_share`` of them, provided that those are at least
    ``min_line_documents``. A document is depleted if that leaves it under ``min_words`` words, or under
    ``min_remaining_share`` of its words.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.1
    min_line_documents: int = 4
    min_remaining_share: float = 0.2


def assess_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Add the measures and the verdict to every row. Columns of the same names are replaced.

    ``n_words``           runs of characters other than ASCII white space
    ``word_chars``        code points in words
    ``n_symbols``         characters among ``#*$%&|<>``
    ``n_dup_lines``       lines with a word that equal an earlier line
    ``n_repeat_words``    words in five-word windows that the text has more than once
    ``base_failed``       too short or too repetitive
    ``n_removed_lines``, ``n_removed_words``, ``clean_text``   the host's frequent lines, and the text without them
    ``kept``              neither failed nor depleted

    Lines are compared in lower case, with their white space evened out. Copies of one text count as one
    document, so that a much-copied text is left to deduplication, which keeps one copy. Null hosts form one
    host. A null text has no words and stays null, and a long one is read whole. Repeated rows each get the same
    result, and an empty table gives no rows.
    """
    rows, added = _build_quality_columns(documents, rules, host)
    return rows.select(merge_columns(documents, **added))


def filter_by_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """The documents that ``assess`` keeps, in their own columns, without their host's frequent lines."""
    rows, added = _build_quality_columns(documents, rules, host)
    text = unique_column_name("text", rows)
    kept = rows.filter(added["kept"]).withColumn(text, added["clean_text"])
    return kept.select(columns_with_text(documents, F.col(text)))


def compute_text_measures(text: Column) -> Column:
    """A struct of the ``MEASURES`` of a text that is not null."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )

    def measures(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit("[#*$%&|<>]")),
            let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
            let(_window_hashes(words), _count_repeated_words),
        )
        return F.struct(
            *[value.cast("bigint").alias(name) for name, value in zip(MEASURES, values)]
        )

    return let(
        F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE_CHARS}]+"), 0), measures
    )


def _window_hashes(words: Column) -> Column:
    starts = index_range(F.size(words) - (REPEAT_WINDOW - 1))
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *[F.get(words, start + k) for k in range(REPEAT_WINDOW)]
        ),
    )


def _count_repeated_words(hashes: Column) -> Column:
    """Sorting brings equal windows together. Each of them then adds the words that the one before it lacks."""

    def repeated_starts(windows: Column) -> Column:
        def has_twin(window: Column, at: Column) -> Column:
            return (window.hash == F.get(windows, at - 1).hash) | (
                window.hash == F.get(windows, at + 1).hash
            )

        return F.sort_array(F.filter(windows, has_twin).start)

    def covered(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, words: total + words)

    by_hash = F.sort_array(
        F.transform(
            hashes, lambda value, at: F.struct(value.alias("hash"), at.alias("start"))
        )
    )
    all_differ = F.size(F.array_distinct(hashes)) == F.size(hashes)
    return F.when(all_differ, 0).otherwise(let(let(by_hash, repeated_starts), covered))


def _build_quality_columns(
    documents: DataFrame, rules: QualityRules, host: str
) -> tuple[DataFrame, dict[str, Column]]:
    host_hash = F.xxhash64(F.col(host).cast("string"))
    key = document_key(host_hash)
    removals = _find_lines_to_remove(_explode_lines(documents, key, host_hash), rules)

    name = unique_column_name("measures", documents)
    rows, removed = join_findings(
        documents.withColumn(name, compute_text_measures(text_or_empty())),
        removals,
        key,
    )

    added = {measure: F.col(name)[measure] for measure in MEASURES}
    words = added["n_words"]
    removed_words = F.coalesce(removed.n_words, F.lit(0))
    failed = (words < rules.min_words) | (
        100 * added["n_repeat_words"] > rules.max_repeat_percent * words
    )
    depleted = words - removed_words < F.greatest(
        F.lit(rules.min_words), rules.min_remaining_share * words
    )
    return evaluate_once(rows, name), added | {
        "base_failed": failed,
        "kept": ~failed & ~depleted,
        "n_removed_lines": F.coalesce(F.array_size(removed.positions), F.lit(0)).cast(
            "bigint"
        ),
        "n_removed_words": removed_words,
        "clean_text": F.when(removed.isNull(), F.col("text")).otherwise(
            _remove_lines(removed.positions)
        ),
    }


def _explode_lines(documents: DataFrame, key: Column, host_hash: Column) -> DataFrame:
    """One stored row per line that has a word: its document, host, position, hash and number of words."""
    evened = F.regexp_replace(
        F.lower(text_or_empty()), r"[ \t\x0B-\r]{2,}|[\t\x0B-\r]", " "
    )
    keyed = evaluate_once(documents.select(key, host_hash.alias("host"), "text"), "key")
    line = F.trim("line")
    n_words = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1
    lines = keyed.select(
        "key", "host", F.posexplode(F.split(evened, "\n")).alias("position", "line")
    ).filter(line != "")
    hashed = F.xxhash64("host", line).alias("line")
    return store(
        lines.select("key", "host", "position", hashed, n_words.alias("n_words"))
    )


def _find_lines_to_remove(lines: DataFrame, rules: QualityRules) -> DataFrame:
    """For each document that has frequent lines: their positions, and their words in all."""
    documents = F.count_distinct("key.digest")
    counts = lines.groupBy("host", "line").agg(
        documents.alias("documents"), F.count("*").alias("occurrences")
    )
    shared = store(
        counts.filter(
            F.col("documents")
            >= min(rules.min_line_documents, rules.max_line_documents + 1)
        )
    )
    hosts = store(lines.groupBy("host").agg(documents.alias("host_documents")))

    count = F.col("documents")
    above_share = (count >= rules.min_line_documents) & (
        count > rules.max_line_share * F.col("host_documents")
    )
    frequent = lookup_join(shared, hosts, ["host"]).filter(
        (count > rules.max_line_documents) | above_share
    )
    hits = lookup_join(
        lines,
        store(frequent.select("line", "occurrences")),
        ["line"],
        fact_count="occurrences",
    )

    found = hits.groupBy("key").agg(
        F.collect_set(F.struct("position", "n_words")).alias("lines")
    )
    n_words = F.aggregate(
        "lines.n_words", F.lit(0).cast("bigint"), lambda total, words: total + words
    )
    return store(
        found.select(
            "key", F.col("lines.position").alias("positions"), n_words.alias("n_words")
        )
    )


def _remove_lines(positions: Column) -> Column:
    def rest(lines: Column) -> Column:
        return F.array_join(
            F.transform(
                F.array_except(index_range(F.size(lines)), positions),
                lambda at: lines[at],
            ),
            "\n",
        )

    return let(F.split("text", "\n"), rest)
