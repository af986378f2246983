"""Detect documents that contain benchmark items, even if an item's sentences were reordered or lightly edited.

Every tile starts with a *seed*, an n-gram of ``min_match`` terms shared by the document and the item. Documents and
items are joined on seeds, pairs with too few shared seeds to reach the threshold are pruned, and the rest go through
greedy string tiling. Pruning never drops a pair that tiling would flag.

Seeds common to many items are never used to join documents directly to those items. Instead, items with the same
common seeds form an equivalence *class*, and each document is tested once per class.
"""

import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from tallymill.llm.batches import (
    ChunkedTokenizer,
    Ragged,
    split_batches_by_size,
    concat_ranges,
    permute_hashes,
    to_string_list,
    rolling_hashes,
)
from tallymill.llm.expressions import let
from tallymill.llm.rows import (
    KEY_TYPE,
    join_findings,
    document_key,
    join_by_key,
    merge_columns,
    store,
    text_or_empty,
)
from tallymill.llm.tiling import Tile, greedy_tiles
from tallymill.operators.skew import lookup_join

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# A seed is considered common if it occurs in more than this many items, e.g. boilerplate question wording.
COMMON_SEED_ITEMS = 16

# Size, in 64-bit words, of the bitset that tasks use to prefilter seeds. Independent of the benchmark size.
SIEVE_WORDS = 1 << 20

_ITEMS_PER_ROW = 1000
_GAP = 1 << 32

# Kana and ideographs are written without spaces, so each character is a separate term.
_UNSPACED = "\u3040-\u30ff\u3400-\u9fff"
_TERM = re.compile(rf"[{_UNSPACED}]|[^\W_{_UNSPACED}]+")

_MATCH_COLUMNS = (
    f"key {KEY_TYPE}, item bigint, item_id bigint, coverage double,"
    " tiles array<struct<item_start: int, document_start: int, length: int>>"
)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Flag each document whose tiles cover at least ``min_coverage`` of the terms of any benchmark item.

    Adds ``contaminated``, ``n_items`` (number of distinct items matched), and the ``item_id``, ``coverage`` and
    ``tiles`` of the best-covered item, replacing any columns with those names. The last three are null for clean
    documents. Ties go to the smaller id, and items with identical terms count as one.

    Terms are runs of letters and digits, ignoring case and punctuation, and tiles are measured in terms.
    Null and empty texts are clean. Items shorter than ``min_match`` terms are too short to flag a document.
    The result depends only on the text, so null and duplicate ids are safe. Texts are never truncated.
    An empty benchmark flags nothing, and an empty ``documents`` DataFrame returns no rows.
    """
    joined, finding = join_findings(
        documents, _find_contamination(documents, benchmark, min_match, min_coverage)
    )
    best_match = {name: finding.best[name] for name in ("item_id", "coverage", "tiles")}
    n_items = F.coalesce(finding.n_items, F.lit(0))
    return joined.select(
        merge_columns(
            documents, contaminated=finding.isNotNull(), n_items=n_items, **best_match
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return the documents that ``flag_contaminated`` considers clean, with their original columns."""
    findings = _find_contamination(documents, benchmark, min_match, min_coverage)
    joined, finding = join_findings(documents, findings.select("key", "n_items"))
    return joined.where(finding.isNull()).select(merge_columns(documents))


def extract_terms(text: str) -> list[str]:
    return _TERM.findall(unicodedata.normalize("NFKC", text).casefold())


def _find_contamination(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be at least 1, and min_coverage above 0 and at most 1."
        )
    texts = documents.select(document_key(), text_or_empty())
    items = _deduplicate_benchmark_items(benchmark)
    pairs = _find_candidate_pairs(
        texts, _build_seed_index(items, min_match, min_coverage), min_match
    )

    # Tile each document against bounded chunks of items, since one document may contain an entire benchmark.
    chunk_id = F.floor(
        F.row_number().over(Window.partitionBy("key").orderBy("item")) / _ITEMS_PER_ROW
    )
    candidates = lookup_join(
        store(pairs.select("key", "item")), items, ["item"]
    ).withColumn("part", chunk_id)
    item_chunks = store(
        candidates.groupBy("key", "part").agg(
            F.collect_list(F.struct(*items.columns)).alias("items")
        )
    )
    schema = DataType.fromDDL(_MATCH_COLUMNS)
    tile_batches = partial(
        _tile_candidates, min_match, min_coverage, to_arrow_schema(schema)
    )
    matches = join_by_key(texts, item_chunks.drop("part")).mapInArrow(
        tile_batches, schema
    )

    best_match = F.min_by(
        F.struct("item_id", "coverage", "tiles"),
        F.struct(-F.col("coverage"), "item_id", "item"),
    )
    return store(
        matches.groupBy("key").agg(
            F.count_distinct("item").alias("n_items"), best_match.alias("best")
        )
    )


def _deduplicate_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Materialize one row per distinct term sequence, keyed by its hash and keeping the smallest item id."""
    texts = benchmark.select(
        F.col("item_id").cast("bigint").alias("item_id"), text_or_empty()
    )
    terms = texts.mapInArrow(_extract_item_terms, "item_id bigint, terms binary")
    return store(
        terms.groupBy("terms")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item", F.xxhash64("terms"))
    )


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Materialize one row per seed occurrence in each item.

    ``needed`` is the number of terms required to match the item, and ``credit`` is the number covered by its common
    seeds. For a common seed, ``end`` is its end offset within those covered terms.
    """
    schema = "item bigint, n_terms bigint, at bigint, seed bigint"
    seeds = store(items.mapInArrow(partial(_extract_item_seeds, min_match), schema))
    item_counts = seeds.groupBy("seed").agg(F.count_distinct("item").alias("sharers"))
    flagged = lookup_join(
        seeds,
        store(item_counts.where(F.col("sharers") > COMMON_SEED_ITEMS)),
        ["seed"],
        "left",
    )

    is_common = F.col("sharers").isNotNull()
    item_window = Window.partitionBy("item")
    preceding_window = item_window.orderBy("at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    new_terms = F.least(
        F.col("at") - F.max(F.when(is_common, F.col("at"))).over(preceding_window),
        F.lit(min_match),
    )
    return store(
        flagged.withColumn("added", F.when(is_common, new_terms).otherwise(0)).select(
            "item",
            "seed",
            _min_required_terms(F.col("n_terms"), min_coverage).alias("needed"),
            F.sum("added").over(item_window).alias("credit"),
            F.when(is_common, F.sum("added").over(item_window.orderBy("at"))).alias(
                "end"
            ),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, seeds: DataFrame, min_match: int
) -> DataFrame:
    """Return the (``key``, ``item``) pairs whose shared seeds could cover the required number of terms.

    A document that contains one of an item's rare seeds is assumed to contain all of its common seeds. Any other
    document must reach the threshold on common seeds alone, so its coverage is computed once per item class.
    """
    rare_seeds = seeds.where(F.col("end").isNull()).groupBy(
        "seed", "item", (F.col("needed") - F.col("credit")).alias("open")
    )
    index = store(rare_seeds.agg((F.count("*") * min_match).alias("reach")))
    common_seeds = seeds.where(
        F.col("end").isNotNull() & (F.col("credit") >= F.col("needed"))
    )
    probe = partial(
        _probe_seed_filter,
        min_match,
        _build_seed_filter(
            index.select("seed").unionByName(common_seeds.select("seed"))
        ),
    )
    hits = store(texts.mapInArrow(probe, f"key {KEY_TYPE}, seed bigint"))

    coverage_bounds = (
        lookup_join(hits, index, ["seed"])
        .groupBy("key", "item", "open")
        .agg(F.sum("reach").alias("reach"))
    )
    pairs = coverage_bounds.where("reach >= open").select("key", "item")
    return (
        pairs
        if common_seeds.isEmpty()
        else pairs.unionByName(
            _pairs_by_class(hits, common_seeds, min_match)
        ).distinct()
    )


def _pairs_by_class(
    hits: DataFrame, common_seeds: DataFrame, min_match: int
) -> DataFrame:
    layout = F.sort_array(F.collect_list(F.struct("end", "seed"))).alias("layout")
    members = store(
        common_seeds.groupBy("item", "needed")
        .agg(layout)
        .withColumn("class", F.xxhash64("layout"))
    )
    classes = members.groupBy("class", "layout").agg(F.min("needed").alias("least"))
    index = store(classes.select("class", "least", F.inline("layout")))

    def count_covered_terms(ends: Column) -> Column:
        new_terms = F.transform(
            ends, lambda end, i: F.least(end - F.get(ends, i - 1), F.lit(min_match))
        )
        return F.aggregate(new_terms, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    class_hits = lookup_join(hits, index, ["seed"]).groupBy("key", "class", "least")
    candidate_classes = class_hits.agg(
        let(F.sort_array(F.collect_set("end")), count_covered_terms).alias("covered")
    ).where("covered >= least")
    expanded = lookup_join(
        store(candidate_classes), store(members.drop("layout")), ["class"]
    )
    return expanded.where("covered >= needed").select("key", "item")


def _min_required_terms(n_terms: Column, min_coverage: float) -> Column:
    """Return the term count needed to reach ``min_coverage``, never overestimating due to floating-point rounding."""
    return F.ceil(n_terms * min_coverage * (1 - 1e-12))


def _build_seed_filter(index: DataFrame) -> np.ndarray:
    """Build a fixed-size, single-hash Bloom filter of the indexed seeds: no false negatives, few false positives."""
    word_index = (
        F.shiftrightunsigned("seed", 6).bitwiseAND(SIEVE_WORDS - 1).alias("word")
    )
    words = (
        index.groupBy(word_index)
        .agg(F.bit_or(F.expr("shiftleft(1L, int(seed & 63))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(SIEVE_WORDS, np.int64)
    bitset[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitset


def _hash_terms(chunks: pa.Array) -> Ragged:
    hashes, offsets = [], [0]
    for chunk in to_string_list(chunks):
        hashes += [
            xxhash.xxh32_intdigest(term.encode()) for term in extract_terms(chunk)
        ]
        offsets.append(len(hashes))
    return Ragged(np.array(hashes, np.uint32), np.array(offsets))


def _seeds(terms: np.ndarray, min_match: int) -> np.ndarray:
    return permute_hashes(rolling_hashes(terms, min_match), 0).view(np.int64)


def _extract_item_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tokenize = ChunkedTokenizer(_hash_terms)
    for batch in split_batches_by_size(batches, "text"):
        yield pa.record_batch(
            {"item_id": batch["item_id"], "terms": tokenize(batch["text"]).to_bytes()}
        )


def _extract_item_seeds(
    min_match: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "terms"):
        terms = Ragged.from_bytes(batch["terms"], np.uint32)
        starts = concat_ranges(
            terms.offsets[:-1], np.maximum(terms.lengths() - min_match + 1, 0)
        )
        row_indices = terms.owners(starts)
        yield pa.record_batch(
            {
                "item": batch["item"].take(row_indices),
                "n_terms": terms.lengths()[row_indices],
                "at": starts - terms.offsets[row_indices],
                "seed": _seeds(terms.values, min_match)[starts],
            }
        )


def _probe_seed_filter(
    min_match: int, sieve: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's distinct seeds that pass the Bloom filter ``sieve``."""
    tokenize = ChunkedTokenizer(_hash_terms)
    for batch in split_batches_by_size(batches, "text"):
        terms = tokenize(batch["text"])
        seeds = _seeds(terms.values, min_match)
        starts = np.flatnonzero(
            (sieve[(seeds >> 6) & (len(sieve) - 1)] >> (seeds & 63)) & 1
        )
        row_indices = terms.owners(starts)
        in_bounds = starts + min_match <= terms.offsets[row_indices + 1]
        row_indices, seeds = np.unique(
            [row_indices[in_bounds], seeds[starts[in_bounds]]], axis=1
        )
        yield pa.record_batch({"key": batch["key"].take(row_indices), "seed": seeds})


def _tile_candidates(
    min_match: int,
    min_coverage: float,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    tokenize = ChunkedTokenizer(_hash_terms)
    for batch in split_batches_by_size(batches, "text"):
        terms, matches = tokenize(batch["text"]), []
        for row, (key, items) in enumerate(
            zip(batch["key"].to_pylist(), batch["items"])
        ):
            document = _IndexedDocument(terms.row(row), min_match)
            for item in items.as_py():
                item_terms = np.frombuffer(item.pop("terms"), np.uint32)
                tiles = document.tiles(item_terms)
                coverage = sum(tile.length for tile in tiles) / len(item_terms)
                if coverage >= min_coverage:
                    matches.append(
                        item | {"key": key, "coverage": coverage, "tiles": tiles}
                    )
        yield pa.RecordBatch.from_pylist(matches, schema)


class _IndexedDocument:
    """A document with a sorted seed index, so each item is tiled only against the positions it can match."""

    def __init__(self, terms: np.ndarray, min_match: int):
        self._terms = terms.astype(np.uint64)
        self._min_match = min_match
        seeds = _seeds(terms, min_match)
        self._starts = np.argsort(seeds)
        self._seeds = seeds[self._starts]

    def tiles(self, item: np.ndarray) -> list[Tile]:
        item_seeds = np.unique(_seeds(item, self._min_match))
        low = np.searchsorted(self._seeds, item_seeds, "left")
        high = np.searchsorted(self._seeds, item_seeds, "right")
        positions = np.unique(
            self._starts[concat_ranges(low, high - low)][:, None]
            + np.arange(self._min_match)
        )
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        excerpt, positions = np.insert(self._terms[positions], gaps, _GAP), np.insert(
            positions, gaps, -1
        )
        excerpt_tiles = greedy_tiles(item, excerpt, self._min_match)
        return sorted(
            tile._replace(document_start=int(positions[tile.document_start]))
            for tile in excerpt_tiles
        )
