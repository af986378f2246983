"""Tests for wrapper induction and HTML text extraction. All pages are synthetic."""

import html
import re
from functools import reduce

import pytest

from tallymill.llm import extraction, host_values, jobs, wrappers
from tallymill.llm.html_tokens import CLOSE, parse_page
from tallymill.llm.wrappers import Part
from tests.llm import sites
from tests.llm.support import sort_nulls_first, make_random_words
from tests.support import make_df, read_rows, collect_sorted


def induce_wrapper(pages: list[str]) -> Part:
    parsed_pages = map(extraction.Extractor().read, pages)
    expressions = [
        structure.expression.filled(iter(structure.evidence(blocks)))
        for structure, blocks in parsed_pages
    ]
    return reduce(wrappers.generalize, expressions)


def find_match_ends(part: Part, tokens: tuple[str, ...], starts: set[int]) -> set[int]:
    """Match `part` against `tokens` as a regular expression and return all end positions reachable from `starts`."""

    def consume_token(positions: set[int], token: str) -> set[int]:
        return {pos + 1 for pos in positions if tokens[pos : pos + 1] == (token,)}

    ends, frontier = set(), starts
    while frontier:
        is_group = part.label in (wrappers.ROOT, wrappers.GROUP, wrappers.PROSE)
        positions = frontier if is_group else consume_token(frontier, part.label)
        for child in part.children:
            positions = find_match_ends(child, tokens, positions)
        positions = (
            consume_token(positions, CLOSE)
            if part.children and not is_group
            else positions
        )
        frontier = positions - ends if part.repeated else set()
        ends = ends | positions
    return ends | starts if part.optional else ends


def make_pages_df(spark, rows):
    string_columns = dict.fromkeys(
        ["url", "html", "host", "wrapper", "text", "pages"], "string"
    )
    return make_df(
        spark,
        [(*row, *["theirs"] * 4) for row in rows],
        page_id="bigint",
        **string_columns,
    )


def test_generalizes_mismatches_to_optionals_repetitions_and_variable_slots():
    item = "<div class=item><h1>{}</h1></div>"
    wrapper = induce_wrapper(
        [
            f"<nav>Home</nav>{item.format('a')}",
            f"<nav>Home</nav><div>Sale</div>{item * 2}",
        ]
    )
    text_pattern = "((#text)?)+"
    assert (
        str(wrapper)
        == f"<nav>{text_pattern}</nav> (<div>{text_pattern}</div>)? (<div item><h1>{text_pattern}</h1></div>)+"
    )
    assert [slot.content.digest == wrappers.VARIABLE for slot in wrapper.slots()] == [
        False,
        False,
        True,
    ]
    assert wrappers.from_json(wrappers.to_json(wrapper)) == wrapper


@pytest.mark.parametrize("style", sites.STYLES)
def test_wrapper_matches_training_pages_and_extracts_held_out_pages(style):
    pages = [sites.make_page(style, page_id) for page_id in range(80)]
    wrapper = induce_wrapper([markup for markup, _ in pages[:20]])
    for tokens, _ in (parse_page(markup) for markup, _ in pages[:20]):
        assert len(tokens) in find_match_ends(wrapper, tokens, {0})
    extractor = extraction.Extractor()
    wrapper_json = wrappers.to_json(wrapper)
    assert [
        n
        for n, (markup, article) in enumerate(pages)
        if extractor.text(markup, wrapper_json) != article
    ] == []


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("", ""),
        (
            "just 1 < 2 &amp;amp; &#x1F600;&eacute;&#" + "9" * 5_000 + ";",
            "just 1 < 2 &amp; 😀é�",
        ),
        ("<nav><a href=/>Home</a></nav><article></article><footer>Legal</footer>", ""),
        (
            "<div>one<br>two<br> <BR/>th<i>re</i>e<button>Share</button></div>",
            "one two\n\nthree",
        ),
        (
            "<article><p>kept<p hidden>no<div style='display: none'>no</div></b></table><p>too<script>no",
            "kept\n\ntoo",
        ),
        ("<p title='a>b'>text</p><!-- never closed <p>no", "text"),
        ("<article>" + "<div>a" * 5_000, "\n\n".join("a" * 5_000)),
        (
            "<article>" + "<p>a</p><div><h2>b</h2></div>" * 5_000,
            "\n\n".join("ab" * 5_000),
        ),
        ("<p>a" + "<svg <a href='" * 20_000, "a"),
        (
            "<article>"
            + "".join(
                f"<div id=x{n}><h1>a</h1></div>" for n in make_random_words(1, 5_000)
            ),
            "\n\n".join("a" * 5_000),
        ),
        (
            "<div><a href=/>Home</a></div><div><h1>Only a title</h1></div>",
            "Only a title",
        ),
        (
            "<article><div class=a>Refrain</div><p>Verse</p><div class=b>Refrain</div>",
            "Refrain\n\nVerse\n\nRefrain",
        ),
    ],
    ids=range(12),
)
def test_extracts_malformed_and_edge_case_pages_without_wrapper(markup, expected):
    assert extraction.Extractor().text(markup, None) == expected


@pytest.mark.parametrize("n_pages", [0, 20])
@pytest.mark.parametrize(
    "piece",
    [
        "<section id=side-effects><p>{0}</p><p>{1}</p></section>",
        "<section id=discussion><h2 id=search>{0}</h2><p>{1}</p></section>",
        "<h2 id=social-history>{0}</h2><div class=side-note>{1}</div>",
        "<ul><li><a href=/x>{0}</a><li>{1}</ul>",
        "<table><tr><td>{0}<td><a href=/x>{1}</a></table>",
        "<div><a href=/x>{0}</a></div><figure><figcaption><a href=/y>{1}</a></figure>",
        "<div class=note><p>{0}</p></div><div class=tip>{1}</div>",
    ],
)
def test_keeps_variable_article_text_and_removes_marked_boilerplate(piece, n_pages):
    def make_page(n: int) -> tuple[str, str]:
        blocks = [
            f"Title {n}",
            " ".join(make_random_words(n, 300)),
            f"first {n}",
            f"second {n}",
            f"Last {n}",
        ]
        boilerplate = f"<div class=social-share><p>Share {n}</p></div><div role=complementary><p>More {n}</p></div>"
        body = f"<h1>{blocks[0]}</h1><p>{blocks[1]}</p>{piece.format(*blocks[2:4])}{boilerplate}<p>{blocks[4]}</p>"
        return f"<nav>Home</nav><article>{body}</article>", "\n\n".join(blocks)

    wrapper_json = (
        wrappers.to_json(induce_wrapper([make_page(n)[0] for n in range(n_pages)]))
        if n_pages
        else None
    )
    assert (
        extraction.Extractor().text(make_page(99)[0], wrapper_json) == make_page(99)[1]
    )


@pytest.mark.parametrize("frame_of", ["{}", "<div class=questions>{}</div>"])
def test_keeps_repeated_records_at_end_of_article(frame_of):
    def make_page(n: int) -> tuple[str, str]:
        qa_pairs = [(f"Why {n} {k}?", f"Because {n} {k}.") for k in range(n % 5)]
        records = "".join(
            f"<div class=qa><div class=q>{question}</div><p>{answer}</p></div>"
            for question, answer in qa_pairs
        )
        return f"<article><p>Story {n}</p>{frame_of.format(records)}", "\n\n".join(
            [f"Story {n}", *sum(qa_pairs, ())]
        )

    wrapper_json = wrappers.to_json(
        induce_wrapper([make_page(n)[0] for n in range(20)])
    )
    assert [
        n
        for n in range(30)
        if extraction.Extractor().text(make_page(n)[0], wrapper_json) != make_page(n)[1]
    ] == []


@pytest.mark.parametrize("depth", [48, 200, 5_000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    inner_html = "<nav>Home</nav><article><p>Story {0}</p><div>Our motto</div></article><aside>{0}</aside><footer>Legal"
    pages = ["<div>" * depth + inner_html.format(n) for n in range(3)]
    assert (
        extraction.Extractor().text(pages[0], wrappers.to_json(induce_wrapper(pages)))
        == "Story 0"
    )
    assert extraction.Extractor().text(pages[0], None) == "Story 0\n\nOur motto"


@pytest.mark.parametrize("siblings", [2, 5, 40])
def test_collapses_repeated_groups_of_any_size_without_losing_text(siblings):
    def make_page(repeats: int) -> tuple[str, str]:
        texts = [f"text {repeats} {n}" for n in range(repeats * siblings)]
        divs = "".join(
            f"<div class={'k' * (n % siblings + 1)}>{text}</div>"
            for n, text in enumerate(texts)
        )
        return f"<article><h1>{repeats}</h1>{divs}</article>", "\n\n".join(
            [str(repeats), *texts]
        )

    wrapper = induce_wrapper([make_page(repeats)[0] for repeats in (3, 4, 7)])
    assert len(list(wrapper.slots())) == 1 + siblings
    assert (
        extraction.Extractor().text(make_page(9)[0], wrappers.to_json(wrapper))
        == make_page(9)[1]
    )


def test_selects_first_article_on_tie():
    assert (
        extraction.Extractor().text(
            "<article><p>one</article><article><p>two</article>", None
        )
        == "one"
    )


def test_wrapper_size_does_not_grow_with_page_specific_anchors(spark):
    def make_page(n: int) -> tuple[str, str]:
        anchors = ["".join(make_random_words(3 * n + k, 3)) for k in range(3)]
        sections = "".join(
            f"<section id={name}><h2 id=h{name}>{name}</h2></section>"
            for name in anchors
        )
        return f"<article><p>Story {n}</p>{sections}<div>Our motto</div>", "\n\n".join(
            [f"Story {n}", *anchors]
        )

    rows = [
        (n, f"http://{'small' if n < 100 else 'large'}.example/", *make_page(n))
        for n in range(10_100)
    ]
    pages_df = make_pages_df(spark, [row[:3] for row in rows])
    wrapper_sizes = dict(
        collect_sorted(
            extraction.infer_wrappers(pages_df).selectExpr("pages", "length(wrapper)")
        )
    )
    assert wrapper_sizes[10_000] < 1.1 * wrapper_sizes[100]
    assert collect_sorted(extraction.extract_text(pages_df), "page_id", "text") == [
        (row[0], row[3]) for row in rows
    ]


def test_wrapper_with_missing_slots_preserves_text():
    pages = [
        f"<nav>Home</nav><article><p>first {n}</p><div class={'x' * n}>second {n}</div>"
        for n in range(1, 9)
    ]
    wrapper = induce_wrapper(
        [pages[0], *(page.partition("<div")[0] for page in pages[1:])]
    )
    assert len(list(wrapper.slots())) == 3
    texts = [
        extraction.Extractor().text(page, wrappers.to_json(wrapper)) for page in pages
    ]
    assert texts == [f"first {n}\n\nsecond {n}" for n in range(1, 9)]


@pytest.mark.parametrize(("templates", "boxes"), [(1, 450), (15, 30)])
def test_detects_constant_text_for_host_with_hundreds_of_slots(spark, templates, boxes):
    def make_page(template_id: int, page_id: int) -> str:
        class_name = "x" + "".join(make_random_words(template_id, 2))
        menu = "".join(
            f"<div class=x{''.join(make_random_words(1_000 + i, 2))}>Menu</div>"
            for i in range(boxes)
        )
        article = f"<article><p>Story {page_id}</p><div>Thank you for reading us.</div></article>"
        return f"<div class={class_name}><nav>{menu}</nav>{article}</div>"

    rows = [
        (n, f"http://large.example/{n}", make_page(n % templates, n))
        for n in range(3 * templates)
    ]
    pages_df = make_pages_df(spark, rows)
    assert collect_sorted(extraction.extract_text(pages_df), "page_id", "text") == [
        (n, f"Story {n}") for n in range(len(rows))
    ]
    wrapper = wrappers.from_json(extraction.infer_wrappers(pages_df).first().wrapper)
    assert [slot.content.pages for slot in wrapper.slots()] == [3] * templates * (
        boxes + 2
    )


def test_extracts_every_row_with_host_skew_duplicates_and_nulls(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(host_values, "PAGES_PER_COPY", 14)
    rows = [
        (n, f"http://{style}.example/{n}", *sites.make_page(style, n))
        for style in sites.STYLES
        for n in range(12)
    ]
    rows += [
        (n, f"http://OPAQUE.example/{n}", *sites.make_page("opaque", n))
        for n in range(12, 60)
    ]
    rows += [(7, "http://copies.example/", *sites.make_page("named", 1))] * 3
    rows += [
        (None, None, *sites.make_page("semantic", 1)),
        (None, None, None, ""),
        (1, "http://bare.example/", None, ""),
    ]
    rows += [
        (
            2,
            "http://long.example/",
            "<p>" + "é😀 " * 500_000,
            " ".join(["é😀"] * 500_000),
        )
    ]
    extracted_df = extraction.extract_text(
        make_pages_df(spark, [row[:3] for row in rows])
    )
    assert collect_sorted(extracted_df) == sort_nulls_first(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )


def test_wrapper_is_independent_of_row_order_and_partitioning(spark):
    rows = [
        (n, "http://bare.example/", sites.make_page("bare", n % 30)[0])
        for n in range(40)
    ]
    single_partition_df = make_pages_df(spark, rows).coalesce(1)
    repartitioned_df = make_pages_df(spark, rows[::-1]).repartition(5)
    assert (
        extraction.infer_wrappers(single_partition_df).collect()
        == extraction.infer_wrappers(repartitioned_df).collect()
    )
    assert extraction.extract_text(single_partition_df.limit(0)).collect() == []


def test_job_extracts_article_text_from_every_sample_page(spark, data_dir):
    def extract_article_text(markup: str) -> str:
        fragments = re.split(
            "<[^>]*>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_rows(data_dir / "sf0.01", "pages")
    )
    assert (
        collect_sorted(
            jobs.page_texts(spark, str(data_dir / "sf0.01")), "page_id", "text"
        )
        == expected
    )
