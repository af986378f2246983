"""Term distribution divergence between the sources of a language, and between each source and the whole language.

A broken crawl, a mislabelled language or a content farm of templated pages shows up as an outlier source, and its
overused terms help explain why. The metric is triangular discrimination, the sum of (p - q)^2 / (p + q) over all
terms, computed in exact integer arithmetic. The work is split into tiles, each covering a pair of source blocks and
one vocabulary shard, so no task has to hold all of a language's sources or terms.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.llm.rows import store, sanitize_text
from tallymill.llm.term_counts import (
    SEPARATOR,
    TermCounts,
    sum_counts,
    count_terms,
    unpacked,
)
from tallymill.operators.skew import lookup_join

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# Additive smoothing: added to every term count so that absent terms also get a nonzero share.
PSEUDO_COUNT = 2

# Approximate number of sources per block. Each tile compares two blocks.
SOURCES_PER_BLOCK = 64

_VALUE_COLUMNS = "lang string, source string, part string, item string, value bigint"
_VALUE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["lang", "source", "part", "item"], pa.string()),
        "value": pa.int64(),
    }
)


def audit_sources(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """Return ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` rows for each language's sources.

    Rows whose ``part`` is ``pair`` hold the divergence from each other source of the language. Rows whose ``part``
    is ``term`` hold the source's ``top_terms`` most overused terms relative to the whole language. Ranks start at 1
    and are ordered by descending value, with ties broken by the item's UTF-8 byte order.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its rows, including duplicates.
    Terms are runs of ASCII letters (either case) and non-ASCII characters, taken from the full text. A null text,
    language or source is treated as empty. Sources without terms are still compared, and all divergences are 0 in a
    language without terms. Invalid UTF-8 bytes are read as U+FFFD. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = documents.select(
        sanitize_text("lang"), sanitize_text("source"), sanitize_text()
    )
    tiles = _build_block_pairs(
        texts.select("lang", "source"), count_terms(texts, min_documents)
    )
    grouped = tiles.groupBy("lang", "shard", "left", "right")
    partial_scores = grouped.applyInArrow(
        lambda tile: _compare_block_pair(tile, top_terms), _VALUE_COLUMNS
    )
    scores = partial_scores.groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value")
    )
    rank = F.row_number().over(
        Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    )
    return scores.withColumn("rank", rank).filter(
        (F.col("part") == "pair") | (F.col("rank") <= top_terms)
    )


def smoothed_share_ppb(counts: np.ndarray, masses: np.ndarray | int) -> np.ndarray:
    """Return each term's smoothed share in parts per billion: 1 + floor(10^9 * (count + PSEUDO_COUNT) / mass).

    Long division, three digits at a time, avoids 64-bit overflow for up to 9 * 10^15 occurrences.
    """
    shares, remainders = 0, counts + PSEUDO_COUNT
    for _ in range(3):
        digits, remainders = np.divmod(remainders * 1000, masses)
        shares = shares * 1000 + digits
    return shares + 1


def triangular_discrimination(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _build_block_pairs(labels: DataFrame, term_counts: TermCounts) -> DataFrame:
    """Replicate each source's per-shard counts, even if empty, to every block pair that includes its block.

    Each block is also paired with itself. These diagonal pairs additionally get the language-wide counts and the
    term keys, in a row with a null source.
    """
    totals = labels.unionByName(
        term_counts.counts.select("lang", "source", "total"), allowMissingColumns=True
    )
    sources = store(
        totals.groupBy("lang", "source").agg(
            F.coalesce(F.sum("total"), F.lit(0)).alias("total")
        )
    )
    languages = sources.unionByName(
        term_counts.sizes, allowMissingColumns=True
    ).groupBy("lang")
    languages = store(
        languages.agg(
            F.ceil(F.count("source") / SOURCES_PER_BLOCK).alias("blocks"),
            F.sum("total").alias("language_total"),
            (PSEUDO_COUNT * F.coalesce(F.sum("terms"), F.lit(1))).alias("pseudo_total"),
        )
    )
    left = F.least("block", "other")
    right = F.greatest("block", "other")
    last_block = F.col("blocks") - 1
    blocks = F.explode(F.sequence(F.lit(0).cast("bigint"), last_block))

    with_mass = lookup_join(sources, languages, ["lang"]).withColumn(
        "mass", F.col("total") + F.col("pseudo_total")
    )
    source_shards = lookup_join(with_mass, term_counts.sizes, ["lang"], "left").fillna(
        0, ["shard", "terms"]
    )
    with_counts = source_shards.join(
        term_counts.counts.drop("total"), ["lang", "source", "shard"], "left"
    )
    source_rows = with_counts.withColumn(
        "block", F.pmod(F.xxhash64("source"), "blocks")
    ).withColumn("other", blocks)

    lang_counts = sum_counts(
        term_counts.counts.withColumn("source", F.lit(None).cast("string"))
    )
    with_keys = lookup_join(store(lang_counts), languages, ["lang"]).join(
        term_counts.shards.drop("pilots"), "shard"
    )
    lang_rows = with_keys.withColumn(
        "mass", F.col("language_total") + F.col("pseudo_total")
    ).withColumn("block", blocks)
    tiles = source_rows.unionByName(lang_rows, allowMissingColumns=True).withColumns(
        {"left": left, "right": right}
    )
    return tiles.select(
        "lang",
        "shard",
        "left",
        "right",
        "source",
        "block",
        "mass",
        "terms",
        "slots",
        "counts",
        "keys",
    )


def _compare_block_pair(tile: pa.Table, top_terms: int) -> pa.Table:
    rows = tile.drop_columns("keys").to_pylist()
    sources = [row for row in rows if row["source"] is not None]
    scores = list(_partial_divergences(sources)) if sources else []
    for lang_row, keys in zip(rows, tile["keys"]):
        if lang_row["source"] is None:
            scores += [
                score
                for row in sources
                for score in _top_overused_terms(row, lang_row, keys.values, top_terms)
            ]
    records = [
        dict(zip(_VALUE_SCHEMA.names, (rows[0]["lang"], *score))) for score in scores
    ]
    return pa.Table.from_pylist(records, _VALUE_SCHEMA)


def _partial_divergences(rows: list[dict]) -> Iterator[tuple[str, str, str, int]]:
    """Yield one shard's contribution to the divergences between the sources in a tile's two blocks.

    Terms absent from all of these sources are collapsed into a single weighted column.
    """
    sparse_rows = list(map(unpacked, rows))
    used_slots = np.flatnonzero(
        np.bincount(np.concatenate([slots for slots, _ in sparse_rows]))
    )
    counts = np.zeros((len(rows), len(used_slots) + 1), np.int64)
    for dense_row, (slots, source_counts) in zip(counts, sparse_rows):
        dense_row[np.searchsorted(used_slots, slots)] = source_counts
    shares = smoothed_share_ppb(counts, np.array([[row["mass"]] for row in rows]))
    weights = np.append(
        np.ones(len(used_slots), np.int64), rows[0]["terms"] - len(used_slots)
    )

    is_diagonal = rows[0]["left"] == rows[0]["right"]
    for i, row in enumerate(rows):
        others = [
            j for j in range(i) if is_diagonal or rows[j]["block"] != row["block"]
        ]
        for j, value in zip(
            others,
            (triangular_discrimination(shares[i], shares[others]) @ weights).tolist(),
        ):
            yield row["source"], "pair", rows[j]["source"], value
            yield rows[j]["source"], "pair", row["source"], value


def _top_overused_terms(
    row: dict, lang_row: dict, keys: pa.Array, top_terms: int
) -> list[tuple[str, str, str, int]]:
    """Return a source's most overused terms within one shard."""
    (slots, counts), (lang_slots, lang_counts) = unpacked(row), unpacked(lang_row)
    p = smoothed_share_ppb(counts, row["mass"])
    q = smoothed_share_ppb(
        lang_counts[np.searchsorted(lang_slots, slots)], lang_row["mass"]
    )
    overused = pa.table(
        {"value": triangular_discrimination(p, q), "key": keys.take(slots)}
    ).filter(p > q)
    top_rows = overused.sort_by([("value", "descending"), ("key", "ascending")])[
        :top_terms
    ].to_pylist()
    return [
        (
            row["source"],
            "term",
            term["key"].rpartition(SEPARATOR)[2].decode(),
            term["value"],
        )
        for term in top_rows
    ]
