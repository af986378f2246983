"""Identify the wrapper slots that contain the main article content.

Slots are classified by their content across a host's pages: constant text is boilerplate, links are
navigation, and the article is the element whose own paragraphs have the most variable text. Repeated
elements, such as user comments, are scored per instance. Markup hints are also taken into account.

Text length only ranks the candidates. Within the selected one, variable text is kept regardless of length.
"""

from collections import Counter
from collections.abc import Container

from tallymill.llm.html_tokens import HEADINGS, LINK, TEXT
from tallymill.llm.markup_names import ASIDE_TAGS, classify_label
from tallymill.llm.wrappers import GROUP, PROSE, PROSE_TAGS, VARIABLE, Part

# A slot is boilerplate if its text never varies and appears on at least this number and share of pages.
MIN_CONSTANT_PAGES, MIN_CONSTANT_SHARE = 2, 0.2

# Score multipliers for text that is constant or suspected boilerplate, near the title, or in an article label or tag.
_CONSTANT_WEIGHT = 0.05
_TITLE_BONUS = 4
_WORD_BONUS = 3
_TAG_BONUS = 10

# Ignore a boilerplate label if its slot has over this many times the variable text of all the host's unmarked slots.
_MISNAMED_FACTOR = 3

_INNER_TAGS = PROSE_TAGS | {GROUP, PROSE, "h1", "figcaption"}
_PARAGRAPH_TAGS = frozenset("blockquote p pre".split())
_CELL_TAGS = frozenset("caption dd dt figcaption li summary td th".split())


class _Node:
    """A ``Part`` and its position in the page tree. Descendants have indices strictly between ``index`` and ``end``.

    Tracks the nearest ancestor-or-self of each kind: paragraph container (``holder``), ``article`` tag,
    ``repeated`` element, named div (``box``), and optional, repeated named div with child divs (``record``).
    """

    def __init__(self, part: Part, parent: "_Node | None", index: int):
        self.part = part
        self.parent = parent
        self.index = index
        self.end = index + 1
        self.is_slot = part.label in (TEXT, LINK)
        self.is_link = part.label == LINK
        self.marks = classify_label(part.label)
        self.element = parent.parent.part if self.is_slot else part
        self.chars = (
            part.content.chars / part.content.pages if part.label == TEXT else 0
        )
        self.has_title = self.element.tag == "h1"
        self.has_main = part.tag == "main"
        self.is_aside = self.in_header = False
        self.holder = self
        self.article = None
        self.repeated = None
        self.box = None
        self.record = None
        self.in_article = self.in_certain = self.in_doubtful = False
        if parent:
            is_named_div = part.label.startswith("div ")
            is_record = (
                is_named_div
                and part.repeated
                and any(child.tag == "div" for child in part.children)
            )
            self.holder = (
                self if _contains_paragraphs(part, parent.part) else parent.holder
            )
            self.article = self if part.tag == "article" else parent.article
            self.repeated = self if part.repeated else parent.repeated
            self.box = self if is_named_div else parent.box
            self.record = self if is_record and part.optional else parent.record
            self.in_article = parent.in_article or self.marks.is_article
            self.in_certain = parent.in_certain or self.marks.is_certain

    def holds(self, other: "_Node") -> bool:
        return self.index <= other.index < self.end


class ArticleFinder:
    """Select the article slots in pages that share a wrapper."""

    def __init__(self, wrapper: Part):
        self._constants = _find_boilerplate_hashes(wrapper)
        self._misnomers = _misnomers(wrapper)
        # If all of a host's pages are duplicates, constant text is not evidence of boilerplate.
        if not any(
            map(
                self._is_changing_text,
                _get_candidate_slots(_nodes(wrapper, self._misnomers)),
            )
        ):
            self._constants = set()

    def __call__(self, page: Part) -> list[bool]:
        """Return a boolean mask of the slots in a page's matched expression that belong to the article."""
        nodes = _nodes(page, self._misnomers)
        article_slots = (
            set(self._article(nodes)) if _get_candidate_slots(nodes) else set()
        )
        return [node in article_slots for node in nodes if node.is_slot]

    def _article(self, nodes: list[_Node]) -> list[_Node]:
        slots = _get_candidate_slots(nodes)
        scores = Counter()
        titles = [
            slot for slot in slots if slot.has_title and not self._is_constant(slot)
        ]
        for slot in slots:
            scores[slot.holder] += self._weight(slot)
        title_containers = {title.holder for title in titles}
        title_subtrees = _collect_subtree_nodes(
            nodes, title_containers
        ), _collect_subtree_nodes(
            nodes, {container.parent or container for container in title_containers}
        )
        best_container = max(
            scores,
            key=lambda container: scores[container]
            * _compute_container_weight(container, title_subtrees),
        )

        article_nodes = _collect_subtree_nodes(
            nodes, _collect_article_nodes(best_container, nodes)
        )
        article_slots = [slot for slot in slots if slot in article_nodes]
        is_article = best_container.article or any(
            map(self._is_changing_text, article_slots)
        )
        content_slots = (
            self._without_boilerplate(article_slots, best_container)
            if is_article
            else []
        )
        if not content_slots or any(slot.has_title for slot in content_slots):
            return content_slots
        return [title for title in titles if title.index < content_slots[0].index][
            -1:
        ] + content_slots

    def _without_boilerplate(self, slots: list[_Node], container: _Node) -> list[_Node]:
        """Remove boilerplate within the article that markup labels do not identify.

        This covers site template text, link-only named divs, and user records such as comments. Records are removed
        if they follow the last paragraph and are inside a div that is present even on pages without records.
        """
        variable_slots = list(filter(self._is_changing_text, slots))
        variable_divs = {slot.box for slot in variable_slots}
        text_parents = {slot.parent for slot in slots if not slot.is_link}
        has_body = any(
            slot.element.tag in _PARAGRAPH_TAGS and not slot.record
            for slot in variable_slots
        )

        def is_static_div(div: _Node | None) -> bool:
            return bool(div) and div not in variable_divs

        def is_user_record(slot: _Node) -> bool:
            record = slot.record
            return (
                has_body
                and bool(record)
                and is_static_div(record.parent.box)
                and not record.marks.is_article
            )

        def is_content(slot: _Node) -> bool:
            tag = slot.element.tag
            in_static_div = is_static_div(slot.box) and not slot.box.holds(container)
            if tag in HEADINGS:
                return not (
                    is_static_div(slot.box)
                    and self._is_constant(slot)
                    and slot.index > last_content_index
                )
            if self._is_constant(slot):
                is_plain = slot.element.label in _PARAGRAPH_TAGS or (
                    tag in _CELL_TAGS and not slot.is_link
                )
                return is_plain and not in_static_div
            is_menu = (
                not container.parent
                and tag not in _PARAGRAPH_TAGS
                and slot.parent not in text_parents
            )
            return not (slot.is_link and (is_menu or (in_static_div and tag == "div")))

        last_content_index = max(
            (slot.index for slot in variable_slots if not is_user_record(slot)),
            default=0,
        )
        return [
            slot
            for slot in slots
            if is_content(slot)
            and not (is_user_record(slot) and slot.index > last_content_index)
        ]

    def _is_constant(self, slot: _Node) -> bool:
        return slot.part.content.digest in self._constants

    def _is_changing_text(self, slot: _Node) -> bool:
        return not (slot.is_link or self._is_constant(slot))

    def _weight(self, slot: _Node) -> float:
        char_count = 1 if slot.has_title else slot.chars
        return char_count * _CONSTANT_WEIGHT ** (
            self._is_constant(slot) + slot.in_doubtful
        )


def _nodes(page: Part, ignored_labels: Container[str] = ()) -> list[_Node]:
    """Flatten the page tree in document order and flag nodes that the markup identifies as boilerplate.

    Labels such as ``sidebar-wrap`` are ignored on elements that contain the page's ``main`` element, or a title
    and most of the page's text. Header content is excluded, except for headings inside an article.
    """
    nodes, stack = [], [(page, None)]
    while stack:
        nodes.append(node := _Node(*stack.pop(), len(nodes)))
        stack += [(child, node) for child in reversed(node.part.children)]
    for node in reversed(nodes[1:]):
        parent = node.parent
        parent.end, parent.chars = max(parent.end, node.end), parent.chars + node.chars
        parent.has_title, parent.has_main = (
            parent.has_title or node.has_title,
            parent.has_main or node.has_main,
        )
    for node in nodes[1:]:
        wraps_main_content = node.has_main or (
            node.has_title and 2 * node.chars > nodes[0].chars
        )
        is_label_trusted = (
            not wraps_main_content and node.part.label not in ignored_labels
        )
        tag = node.part.tag
        is_header = tag == "header" or (is_label_trusted and node.marks.is_header)
        is_marked_aside = tag in ASIDE_TAGS or (
            is_label_trusted and node.marks.is_aside
        )
        node.is_aside = (
            node.parent.is_aside
            or is_marked_aside
            or (is_header and not node.in_article)
        )
        node.in_header = node.parent.in_header or is_header
        node.in_doubtful = node.parent.in_doubtful or (
            is_label_trusted and node.marks.is_doubtful
        )
    return nodes


def _get_candidate_slots(nodes: list[_Node]) -> list[_Node]:
    slots = (node for node in nodes if node.is_slot and not node.is_aside)
    return [
        slot for slot in slots if not slot.in_header or slot.element.tag in HEADINGS
    ]


def _collect_subtree_nodes(nodes: list[_Node], roots: set[_Node]) -> set[_Node]:
    subtree_nodes = set(roots)
    for node in nodes:
        if node.parent in subtree_nodes:
            subtree_nodes.add(node)
    return subtree_nodes


def _contains_paragraphs(part: Part, parent: Part) -> bool:
    """Check whether a part is a paragraph container. Repeated text-only elements count as paragraphs instead."""
    is_text_only = len(part.children) == 1 and all(
        child.label in (TEXT, LINK) for child in part.children[0].children
    )
    return part.tag not in _INNER_TAGS and not (
        is_text_only and (part.repeated or parent.label == GROUP)
    )


def _find_boilerplate_hashes(wrapper: Part) -> set[int]:
    if wrapper.pages < MIN_CONSTANT_PAGES:
        return set()
    pages_by_digest = Counter()
    for slot in wrapper.slots():
        pages_by_digest[slot.content.digest] += slot.content.pages
    min_pages = max(MIN_CONSTANT_PAGES, MIN_CONSTANT_SHARE * wrapper.pages)
    return {
        digest
        for digest, page_count in pages_by_digest.items()
        if page_count >= min_pages
    } - {VARIABLE}


def _misnomers(wrapper: Part) -> set[str]:
    """Find labels that would wrongly exclude most of a host's content, unless an article is marked elsewhere."""

    def is_potential_content(node: _Node) -> bool:
        return (
            node.part.label == TEXT
            and node.part.content.digest == VARIABLE
            and not node.in_certain
        )

    nodes = _nodes(wrapper)
    unmarked_slots = list(filter(is_potential_content, _get_candidate_slots(nodes)))
    largest_slot = max(
        filter(is_potential_content, nodes),
        key=lambda slot: slot.part.content.chars,
        default=None,
    )
    if not largest_slot or (
        any(slot.in_article for slot in unmarked_slots) and not largest_slot.in_article
    ):
        return set()
    is_mislabeled = largest_slot.part.content.chars > _MISNAMED_FACTOR * sum(
        slot.part.content.chars for slot in unmarked_slots
    )
    has_paragraphs = any(
        slot.element.tag == "p" and slot.holder.holds(largest_slot)
        for slot in unmarked_slots
    )
    return (
        {node.part.label for node in nodes if node.holds(largest_slot)}
        if is_mislabeled and not has_paragraphs
        else set()
    )


def _compute_container_weight(
    container: _Node, title_subtrees: tuple[set[_Node], ...]
) -> float:
    """Compute a container's score multiplier from title proximity and article markup, per instance if repeated."""
    bonus = _TITLE_BONUS ** sum(container in subtree for subtree in title_subtrees)
    bonus *= (
        _TAG_BONUS if container.article else _WORD_BONUS if container.in_article else 1
    )
    if not container.repeated:
        return bonus
    return bonus / min(
        slot.content.blocks / slot.content.pages
        for slot in container.repeated.part.slots()
    )


def _collect_article_nodes(container: _Node, nodes: list[_Node]) -> set[_Node]:
    """Return the article's root nodes: the enclosing ``article`` element, or the container and similar siblings."""
    if container.article or not container.parent:
        return {container.article or container}
    while container.part.tag == container.parent.part.tag == "section":
        container = container.parent
    part, parent = container.part, container.parent
    if parent.part.label == GROUP:
        return {parent.parent if parent.parent.parent else parent}
    if parent.parent and (part.repeated or part.tag == "section"):
        return {parent}
    if part.label == part.tag:
        return {container}
    return {
        node
        for node in nodes
        if node.parent is parent and node.part.label == part.label
    }
