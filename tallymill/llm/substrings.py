"""Remove passages that are exact or near duplicates of text in an earlier document.

1. Reduce each document to its compact windows, and interval-join the windows within each band of hash functions.
   This yields *cells*: runs of passages with the same MinHash under every function in the band.
2. Group cells by this signature and link them to earlier cells. In a crowded (high-frequency) group, cells link
   only to the first cell, so a passage with a million copies produces a million links instead of all pairs.
3. Merge the links between each pair of documents into intervals, then fetch and compare their words.
4. Exact duplicates are now resolved, since their originals represent them. Repeat the same steps on the rest of the
   crowded groups with longer bands, which subdivide each group by similarity. The longest band is the passage
   itself, so no exact duplicate is missed in a crowded group.
5. A near duplicate can still be missed if it does not match its group's first cell. Pass the text around every
   crowded cell to the exact search in ``crowds``, which checks the remaining words against all earlier occurrences.

The number of links per cell is bounded, so the first four steps scale linearly with word count for any input.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm import crowds, link_batches, passage_batches
from tallymill.llm.expressions import WHITESPACE_CHARS
from tallymill.llm.link_batches import BUCKET_COLUMNS, LINK_COLUMNS
from tallymill.llm.passage_batches import PASSAGES_TYPE, TEXT_COLUMNS
from tallymill.llm.passage_matching import PassageRules, remove_word_spans
from tallymill.llm.rows import (
    KEY_TYPE,
    Store,
    join_findings,
    document_key,
    merge_columns,
    store,
    temporary_store,
    text_or_empty,
    columns_with_text,
)
from tallymill.operators.columns import evaluate_once, unique_column_name
from tallymill.operators.skew import (
    PIECES_PER_PARTITION,
    find_hot_keys,
    salted_join,
    get_shuffle_partitions,
)

# Long matches are compared in chunks of roughly this many words to bound row size.
PIECE_WORDS = 2048

# Sample one in this many documents to estimate the cell count and detect hot signatures. Only affects load balancing.
SIZING_STRIDE = 32

# Target number of cells per signature bucket. Each bucket is linked as a whole, so this bounds task memory.
BUCKET_CELLS = 128 * 1024

_WORD_BYTES = 4


def flag_duplicate_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Annotate each row with passages that duplicate an earlier document, replacing columns of the same name.

    ``passages`` lists word ranges from ``start`` to ``end`` (exclusive). Overlapping or adjacent matches are merged,
    keeping the minimum ``source_id`` and ``similarity``. ``n_removed_words`` is their total length, and
    ``clean_text`` is the text with them removed. Words are split on ASCII whitespace.

    Exact duplicates are always detected. Near duplicates are detected with a probability that increases with
    their length and the number of bands, and are never missed just because many documents share their signature.
    First occurrences and repeats within a single document are retained.
    Documents are ordered by id (nulls first), then by text digest.
    Rows with the same id and text count as one document. Null, empty and short texts are unchanged, long texts are
    searched in full, and empty input returns no rows.
    """
    joined, findings = join_findings(
        documents, _find_duplicate_passages(documents, rules)
    )
    passages = F.coalesce(findings.passages, F.array().cast(PASSAGES_TYPE))
    n_removed_words = F.aggregate(
        passages, F.lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )
    return joined.select(
        merge_columns(
            documents,
            passages=passages,
            n_removed_words=n_removed_words,
            clean_text=_text_without_passages(findings),
        )
    )


def remove_duplicate_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages ``flag_duplicate_passages`` finds, keeping the input columns. Drop fully removed documents."""
    joined, findings = join_findings(
        documents, _find_duplicate_passages(documents, rules)
    )
    text_col = unique_column_name("text", joined)
    cleaned = evaluate_once(
        joined.withColumn(text_col, _text_without_passages(findings)), text_col
    )
    return cleaned.filter(
        findings.isNull() | F.col(text_col).rlike(f"[^{WHITESPACE_CHARS}]")
    ).select(columns_with_text(documents, F.col(text_col)))


def _find_duplicate_passages(documents: DataFrame, rules: PassageRules) -> DataFrame:
    """Materialize one row per document with duplicate ``passages``. Intermediate tables are released after use."""
    with temporary_store() as store_temp:
        with _stored_word_hashes(documents, rules) as words:
            first_pass = _search_passages(words, rules, store_temp, in_crowds=False)
        resolved, crowded = first_pass.filter(
            F.col("words").isNull()
        ), first_pass.filter(F.col("words").isNotNull())
        if not crowded.isEmpty():
            resolved = resolved.unionByName(
                _search_passages(crowded, rules, store_temp, in_crowds=True)
            )
        duplicates = resolved.select("key", "passages").filter(F.size("passages") > 0)
        crowded_spans = first_pass.select("key", F.inline("stretches"))
        if crowded_spans.isEmpty():
            return store(duplicates)
        duplicates = store_temp(duplicates)
        return store(
            _merge_passages(
                duplicates,
                crowds.remaining_matches(crowded_spans, duplicates, rules, store_temp),
            )
        )


def _merge_passages(found: DataFrame, matches: DataFrame) -> DataFrame:
    """Merge additional matches into each document's ``passages``."""
    islands = _assign_islands(
        found.select("key", F.inline("passages")).unionByName(matches), ["key"]
    )
    span = F.struct(
        F.min("start"), F.max("end"), F.min("source_id"), F.min("similarity")
    )
    spans = islands.groupBy("key", "island").agg(span.alias("span"))
    return spans.groupBy("key").agg(
        F.sort_array(F.collect_list("span")).cast(PASSAGES_TYPE).alias("passages")
    )


@contextmanager
def _stored_word_hashes(
    documents: DataFrame, rules: PassageRules
) -> Iterator[DataFrame]:
    """Yield one row of word hashes per document of at least ``min_words`` words, materialized for the context.

    The hashes are shuffled only if there are duplicate rows to remove.
    """
    keyed = documents.select(document_key(), text_or_empty())
    hashed = keyed.mapInArrow(
        passage_batches.hash_words, f"key {KEY_TYPE}, words binary"
    )
    with temporary_store() as store_result:
        with temporary_store() as store_temp:
            words = store_temp(
                hashed.filter(F.length("words") >= _WORD_BYTES * rules.min_words)
            )
            if words.groupBy("key").count().filter(F.col("count") > 1).isEmpty():
                yield words
                return
            deduplicated = store_result(words.dropDuplicates(["key"]))
        yield deduplicated


def _search_passages(
    texts: DataFrame, rules: PassageRules, keep: Store, in_crowds: bool
) -> DataFrame:
    """Generate and verify candidates. Materialize ``TEXT_COLUMNS`` for documents with matches or crowded starts."""
    with temporary_store() as store_temp:
        links = _build_links(texts, rules, store_temp, in_crowds)
        with_candidates = _join_candidates(
            texts, links, store_temp(_build_candidates(links, rules)), in_crowds
        )
        return keep(
            with_candidates.mapInArrow(
                partial(passage_batches.compare, rules), TEXT_COLUMNS
            )
        )


def _join_candidates(
    texts: DataFrame, links: DataFrame, candidates: DataFrame, in_crowds: bool
) -> DataFrame:
    """Join each linked document's words to its candidates (``offers``). Row size is linear in document length."""
    words = texts.select("key", "words")
    if in_crowds:
        null_starts = F.lit(None).cast("array<int>")
        match_state = texts.select(
            "key", "passages", null_starts.alias("crowded"), null_starts.alias("linked")
        )
    else:
        match_state = _linked_start_ranges(links).withColumn(
            "passages", F.lit(None).cast(PASSAGES_TYPE)
        )
    combined = match_state.unionByName(
        _fetch_source_excerpts(words, candidates), allowMissingColumns=True
    )
    array_aggs = [
        F.flatten(F.collect_list(name)).alias(name)
        for name in ("passages", "crowded", "linked")
    ]
    aggregated = (
        combined.repartition("key")
        .groupBy("key")
        .agg(*array_aggs, F.collect_list("offer").alias("offers"))
    )
    return words.join(aggregated, "key")


def _linked_start_ranges(links: DataFrame) -> DataFrame:
    """Return the range of start offsets for each cell with a shared signature, in ``crowded`` or ``linked``."""
    start_range = F.array("start", F.col("start") + F.col("starts"))
    is_crowded = F.col("is_crowded")
    return links.select(
        "key",
        F.when(is_crowded, start_range).alias("crowded"),
        F.when(~is_crowded, start_range).alias("linked"),
    )


def _build_links(
    texts: DataFrame, rules: PassageRules, keep: Store, in_crowds: bool
) -> DataFrame:
    """Link each cell to every earlier ``partner`` with the same signature, or only to the first in a crowded group.

    The first cell of a shared signature links to itself. Hot signatures are salted, and the first cells of their salt
    buckets are then reduced to a literal map. It has one entry per hot signature, so at most four per partition.
    """

    def link_bucket(bucket: pa.Table) -> pa.Table:
        return link_batches.build_link_rows(
            rules.few_holders, list(hot_signatures), bucket
        )

    n_buckets, hot_signatures = _plan_buckets(texts, rules, keep, in_crowds)
    cells = texts.mapInArrow(
        partial(passage_batches.cell_rows, rules, in_crowds, n_buckets, hot_signatures),
        BUCKET_COLUMNS,
    )
    # With only a few buckets per partition, hash partitioning would give some tasks several times the average load.
    buckets = cells.repartitionById(get_shuffle_partitions(cells), "bucket").groupBy(
        "bucket"
    )
    links = keep(buckets.applyInArrow(link_bucket, LINK_COLUMNS))
    return (_resolve_hot_partners(links) if hot_signatures else links).filter(
        "is_wanted"
    )


def _plan_buckets(
    texts: DataFrame, rules: PassageRules, keep: Store, in_crowds: bool
) -> tuple[int, dict[int, int]]:
    """Return the number of cell buckets and the number of salt values for each hot signature."""
    signature_rows = partial(passage_batches.signature_rows, rules, in_crowds)
    sampled = texts.sample(1 / SIZING_STRIDE, seed=0).mapInArrow(
        signature_rows, "signature bigint"
    )
    signature_counts = keep(sampled.groupBy("signature").count())
    estimated_size = F.when(
        F.col("count") > rules.few_holders, F.col("count") * SIZING_STRIDE
    ).otherwise(F.col("count"))
    hot_keys = find_hot_keys(
        signature_counts.withColumn("size", estimated_size), "signature", weight="size"
    )

    n_cells = SIZING_STRIDE * (signature_counts.agg(F.sum("count")).first()[0] or 0)
    n_partitions = get_shuffle_partitions(texts)
    n_buckets = n_partitions * max(
        n_cells // (n_partitions * BUCKET_CELLS), PIECES_PER_PARTITION
    )
    salt_counts = (
        signature_counts.filter(hot_keys.condition())
        .select("signature", hot_keys.pieces(n_buckets))
        .collect()
        if hot_keys
        else []
    )
    return n_buckets, dict(salt_counts)


def _resolve_hot_partners(links: DataFrame) -> DataFrame:
    """Set ``partner`` for each cell of a hot signature to the first cell across all of its salt buckets."""
    signature = F.col("hot_signature")
    first_cells = (
        links.filter(signature.isNotNull())
        .groupBy(signature)
        .agg(F.min("partner").alias("first"))
        .collect()
    )
    entries_json = json.dumps([row.asDict(recursive=True) for row in first_cells])
    schema = f"array<struct<hot_signature: bigint, first: struct<key: {KEY_TYPE}, anchor: int>>>"
    first_cell = F.map_from_entries(F.from_json(F.lit(entries_json), schema))[signature]
    return links.withColumn(
        "partner", F.when(signature.isNotNull(), first_cell).otherwise(F.col("partner"))
    )


def _build_candidates(links: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge the links of each document pair into candidate chunks, with ``anchors`` for alignment."""
    start = F.col("start")
    end = F.col("end")
    shift = F.col("shift")
    intervals = links.filter(F.col("key") != F.col("partner.key")).select(
        "key",
        F.col("partner.key").alias("source"),
        (F.col("partner.anchor") - F.col("anchor")).alias("shift"),
        start,
        (start + F.least("starts", F.lit(rules.width)) - 1 + rules.min_words).alias(
            "end"
        ),
    )
    block = F.floor(start / (2 * rules.min_words))
    diagonals = intervals.repartition("key", "source").groupBy(
        "key", "source", "shift", block
    )
    islands = _assign_islands(
        diagonals.agg(F.min(start).alias("start"), F.max(end).alias("end")),
        ["key", "source"],
    )

    def build_padded_span(span_start: Column, span_end: Column) -> Column:
        padded_start = F.greatest(F.min(span_start) - rules.min_words, F.lit(0))
        return F.struct(
            padded_start.alias("start"),
            (F.max(span_end) + rules.min_words - padded_start).alias("length"),
        )

    chunk_keys = [
        F.floor(start / PIECE_WORDS),
        F.floor(F.greatest(start + shift, F.lit(0)) / PIECE_WORDS),
    ]
    chunks = islands.groupBy("key", "source", "island", *chunk_keys).agg(
        build_padded_span(start, end).alias("ours"),
        build_padded_span(start + shift, end + shift).alias("theirs"),
        F.flatten(F.sort_array(F.collect_list(F.array(start, end, shift)))).alias(
            "anchors"
        ),
    )
    return chunks.select("key", "source", "ours", "theirs", "anchors")


def _assign_islands(intervals: DataFrame, within: list[str]) -> DataFrame:
    """Assign the same ``island`` id to overlapping or adjacent intervals (gaps and islands)."""
    window = Window.partitionBy(*within).orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "island", F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    )
    return flagged.withColumn("island", F.sum("island").over(window))


def _fetch_source_excerpts(words: DataFrame, candidates: DataFrame) -> DataFrame:
    """Fetch each candidate's ``excerpt`` from its source document.

    Hot source keys use a separate salted join, so the words of all other sources are shuffled only once.
    """
    requests = candidates.withColumnRenamed("key", "asker").withColumnRenamed(
        "source", "key"
    )
    hot_keys = find_hot_keys(requests, "key")
    # A direct filter on the join key would be propagated to the other side and prevent reuse of its shuffle.
    non_hot_requests = (
        requests.filter(F.when(hot_keys.condition(), F.col("ours")).isNull())
        if hot_keys
        else requests
    )
    joined = non_hot_requests.join(words, "key")
    if hot_keys:
        hot_inputs = requests.filter(hot_keys.condition()), words.filter(
            hot_keys.condition()
        )
        joined = joined.unionByName(salted_join(*hot_inputs, ["key"], hot=hot_keys))
    source_span = F.col("theirs")
    excerpt = F.substring(
        "words", _WORD_BYTES * source_span.start + 1, _WORD_BYTES * source_span.length
    ).alias("excerpt")
    candidate = F.struct(
        F.col("key.doc_id").alias("source_id"), "ours", "theirs", "anchors", excerpt
    )
    return joined.select(F.col("asker").alias("key"), candidate.alias("offer"))


def _text_without_passages(found: Column) -> Column:
    """Return the text with duplicate passages removed. Only texts with matches are sent to the Python UDF."""

    @F.arrow_udf("string")
    def remove_passages(texts: pa.Array, passages: pa.Array) -> pa.Array:
        def clean_text(text: pa.Scalar, spans: pa.Scalar) -> bytes:
            return remove_word_spans(
                text.as_py(), [(span["start"], span["end"]) for span in spans.as_py()]
            )

        pairs = zip(texts.cast(pa.binary()), passages)
        return pa.array(
            (
                clean_text(text, spans) if spans.is_valid else None
                for text, spans in pairs
            ),
            pa.string(),
        )

    return F.coalesce(
        remove_passages(F.when(found.isNotNull(), F.col("text")), found.passages),
        F.col("text"),
    )
