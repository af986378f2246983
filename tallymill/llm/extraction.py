"""Extract the main text of web pages using a wrapper inferred from all pages of each host.

Pages with the same shape are pre-aggregated in the task that reads them. A host's distinct shapes are then aligned
in a tree reduction whose branches and merge order are determined by the shape hashes. This distributes large hosts
across many tasks and makes the wrapper independent of the input partitioning.

Markup names that few of a host's pages use, such as article anchors, are first removed from the shapes, so wrapper
size scales with the number of templates rather than the number of pages.
"""

from collections import Counter
from collections.abc import Container, Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby, islice, repeat
from operator import add
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallymill.llm.article import ArticleFinder
from tallymill.llm.batches import split_batches_by_size, to_string_list
from tallymill.llm.host_values import HostBatches, map_with_host_values
from tallymill.llm.html_tokens import parse_page
from tallymill.llm.markup_names import strip_page_specific_names
from tallymill.llm.rows import store, text_or_empty
from tallymill.llm.urls import url_host
from tallymill.llm.wrappers import (
    Evidence,
    Part,
    build_expression,
    from_json,
    generalize,
    match_wrapper,
    to_json,
)
from tallymill.operators.skew import lookup_join

# Number of branches at each level of a host's merge tree. At the first level, each shape has its own branch.
MERGE_BRANCH_COUNTS = (2**62, 4096, 64, 1)

# Minimum count and fraction of a host's pages that must use a markup name for it to be part of the templates.
MIN_NAME_PAGES, MIN_NAME_SHARE = 2, 0.01

_WRAPPER_COLUMNS = "host string, branch bigint, pages bigint, wrapper string"
_CACHE_SIZE = 2048
_MAX_CACHED_TOKENS = 1024
_ROWS_PER_BATCH = 256


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` and its length ``n_chars`` for each input row.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined in
    page order with a blank line. Null or empty HTML and pages without an article produce empty text. Pages whose
    URL is null or has no host are processed individually. Ties between article candidates go to the first on the
    page. There is no limit on page length or nesting depth. Duplicate rows each get the same result, other columns
    are ignored, and empty input returns no rows.
    """
    host_pages = _select_with_host(
        pages, F.col("page_id").cast("bigint"), F.col("url").cast("string")
    )
    wrappers = infer_wrappers(pages).withColumnRenamed("wrapper", "value")
    texts = map_with_host_values(
        host_pages,
        wrappers,
        _extract_batches,
        "page_id bigint, url string, text string",
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Materialize one row per ``host`` with its ``pages`` count and ``wrapper`` JSON (see ``wrappers.from_json``).

    Single-page hosts and the empty host are omitted, since there is nothing to compare.
    """
    host_pages = _select_with_host(pages).filter(F.col("host") != "")
    wrappers = map_with_host_values(
        host_pages,
        _find_template_names(host_pages),
        _build_partial_wrappers,
        _WRAPPER_COLUMNS,
    )
    for num_branches in MERGE_BRANCH_COUNTS:
        bucketed = wrappers.withColumnRenamed("branch", "twig").withColumn(
            "branch", F.col("twig") % num_branches
        )
        ordered = bucketed.repartition("host", "branch").sortWithinPartitions(
            "host", "branch", "twig"
        )
        wrappers = ordered.mapInArrow(_merge_branches, _WRAPPER_COLUMNS)
    return store(wrappers.select("host", "pages", "wrapper"))


def _select_with_host(pages: DataFrame, *columns: Column) -> DataFrame:
    return pages.select(
        *columns, url_host(F.col("url")).alias("host"), text_or_empty("html")
    )


def _find_template_names(host_pages: DataFrame) -> DataFrame:
    """Materialize one row per multi-page host, with its ``pages`` count and its template markup names in ``value``.

    The number of names is bounded by the average number per page divided by ``MIN_NAME_SHARE``.
    """
    grouped = host_pages.mapInArrow(
        _count_names, "host string, name string, users bigint"
    ).groupBy("host", "name")
    name_counts = store(
        grouped.agg(F.sum("users").alias("users")).filter(
            F.col("users") >= MIN_NAME_PAGES
        )
    )
    host_sizes = store(
        name_counts.filter(F.col("name") == "").select(
            "host", F.col("users").alias("pages")
        )
    )
    frequent = lookup_join(name_counts, host_sizes, ["host"]).filter(
        F.col("users") >= MIN_NAME_SHARE * F.col("pages")
    )
    return store(
        frequent.groupBy("host", "pages").agg(
            F.array_join(F.collect_list("name"), " ").alias("value")
        )
    )


class Shape(NamedTuple):
    """A page's structure: its expression with empty slots, that expression's hash, and each slot's block indices."""

    expression: Part
    hash: int
    slot_blocks: list[tuple[int, ...]]

    @classmethod
    def of(cls, tokens: tuple[str, ...]) -> "Shape":
        expression = build_expression(tokens)
        empty_expr = expression.filled(repeat(None))
        digest = xxh3_64_intdigest(to_json(empty_expr).encode())
        return cls(
            empty_expr,
            digest % MERGE_BRANCH_COUNTS[0],
            [slot.content for slot in expression.slots()],
        )

    def evidence(self, blocks: list[str]) -> list[Evidence]:
        def summarize_slot(texts: list[str]) -> Evidence:
            digest = xxh3_64_intdigest("\n".join(dict.fromkeys(texts)).encode())
            return Evidence(1, len(texts), sum(map(len, texts)), digest | 1)

        return [
            summarize_slot([blocks[index] for index in indices])
            for indices in self.slot_blocks
        ]


class _Host(NamedTuple):
    wrapper: Part
    names: frozenset[str]
    find_article: ArticleFinder

    @classmethod
    def of(cls, wrapper_json: str) -> "_Host":
        wrapper = from_json(wrapper_json)
        names = frozenset(
            name for part in wrapper.walk() for name in part.label.split()[1:]
        )
        return cls(wrapper, names, ArticleFinder(wrapper))


class Extractor:
    """Parses pages and applies wrappers. For short pages, results that depend only on the tokens are cached."""

    def __init__(self) -> None:
        self._shape_of = lru_cache(_CACHE_SIZE)(Shape.of)
        self._host = lru_cache(_CACHE_SIZE // 8)(_Host.of)
        self._choice = lru_cache(_CACHE_SIZE)(self._choose)

    def read(
        self, html: str, names: frozenset[str] | None = None
    ) -> tuple[Shape, list[str]]:
        tokens, blocks = parse_page(html)
        return (self._shape_of if len(tokens) <= _MAX_CACHED_TOKENS else Shape.of)(
            _normalize_tokens(tokens, names)
        ), blocks

    def text(self, html: str, wrapper_json: str | None) -> str:
        tokens, blocks = parse_page(html)
        host = self._host(wrapper_json) if wrapper_json else None
        select_slots = (
            self._choice if len(tokens) <= _MAX_CACHED_TOKENS else self._choose
        )
        shape, page, article_mask = select_slots(
            wrapper_json, _normalize_tokens(tokens, host and host.names)
        )
        if article_mask is None:
            page = page.filled(
                slot.content or fallback
                for slot, fallback in zip(page.slots(), shape.evidence(blocks))
            )
            article_mask = (host.find_article if host else ArticleFinder(page))(page)
        indices = sorted(
            index
            for indices, keep in zip(shape.slot_blocks, article_mask)
            if keep
            for index in indices
        )
        return "\n\n".join([blocks[index] for index in indices])

    def _choose(
        self, wrapper_json: str | None, tokens: tuple[str, ...]
    ) -> tuple[Shape, Part, list[bool] | None]:
        """Return the page's shape, its matched expression and a mask of its article slots.

        The mask is None if there is no wrapper or the page has a slot that the wrapper lacks.
        """
        shape = Shape.of(tokens)
        if not wrapper_json:
            return shape, shape.expression, None
        host = self._host(wrapper_json)
        page = match_wrapper(shape.expression, host.wrapper)
        return (
            shape,
            page,
            (
                host.find_article(page)
                if all(slot.content for slot in page.slots())
                else None
            ),
        )


def _normalize_tokens(
    tokens: tuple[str, ...], template_names: Container[str] | None
) -> tuple[str, ...]:
    if template_names is None:
        return tokens
    replacements = {
        token: strip_page_specific_names(token, template_names)
        for token in set(tokens)
        if " " in token
    }
    return tuple(map(replacements.get, tokens, tokens))


def _count_names(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count pages per host and markup name. Every page also emits the empty name, which gives the page total."""
    for batch in split_batches_by_size(batches, "html"):
        page_counts = Counter()
        for host, html in zip(
            to_string_list(batch["host"]), to_string_list(batch["html"])
        ):
            names = {
                "",
                *(
                    name
                    for token in set(parse_page(html).tokens)
                    for name in token.split()[1:]
                ),
            }
            page_counts.update((host, name) for name in names)
        hosts, names = map(list, zip(*page_counts))
        yield pa.record_batch(
            {"host": hosts, "name": names, "users": list(page_counts.values())}
        )


def _build_partial_wrappers(batches: HostBatches) -> Iterator[pa.RecordBatch]:
    extractor = Extractor()
    for batch, host_values in batches:
        partials: dict[tuple[str, int], tuple[Part, int, list[Evidence]]] = {}
        hosts = to_string_list(batch["host"])
        names_by_host = {
            host: frozenset(host_values[host].split())
            for host in set(hosts)
            if host in host_values
        }
        for host, html in (
            page
            for page in zip(hosts, to_string_list(batch["html"]))
            if page[0] in names_by_host
        ):
            shape, blocks = extractor.read(html, names_by_host[host])
            num_pages, evidence = 0, shape.evidence(blocks)
            if (host, shape.hash) in partials:
                _, num_pages, previous_evidence = partials[host, shape.hash]
                evidence = list(map(add, previous_evidence, evidence))
            partials[host, shape.hash] = shape.expression, num_pages + 1, evidence
        rows = (
            (*key, num_pages, expr.filled(iter(evidence)))
            for key, (expr, num_pages, evidence) in partials.items()
        )
        yield from _to_wrapper_batches(rows)


def _merge_branches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each branch's sorted rows to a single row, holding only two expressions in memory at a time."""

    def merge(left: tuple[int, Part], right: tuple[int, Part]) -> tuple[int, Part]:
        return left[0] + right[0], generalize(left[1], right[1])

    def iter_merged_rows() -> Iterator[tuple[str, int, int, Part]]:
        rows = (
            row
            for batch in split_batches_by_size(batches, "wrapper")
            for row in batch.to_pylist()
        )
        for key, branch_rows in groupby(rows, lambda row: (row["host"], row["branch"])):
            num_pages, wrapper = reduce(
                merge,
                ((row["pages"], from_json(row["wrapper"])) for row in branch_rows),
            )
            yield *key, num_pages, wrapper

    return _to_wrapper_batches(iter_merged_rows())


def _to_wrapper_batches(
    rows: Iterator[tuple[str, int, int, Part]],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        hosts, branches, page_counts, wrappers = map(list, zip(*chunk))
        serialized = list(map(to_json, wrappers))
        yield pa.record_batch(
            {
                "host": hosts,
                "branch": branches,
                "pages": page_counts,
                "wrapper": serialized,
            }
        )


def _extract_batches(batches: HostBatches) -> Iterator[pa.RecordBatch]:
    extractor = Extractor()
    for batch, wrappers in batches:
        texts = list(
            map(
                extractor.text,
                to_string_list(batch["html"]),
                map(wrappers.get, to_string_list(batch["host"])),
            )
        )
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )
