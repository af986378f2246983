"""Union-free regular expressions over page tokens, after Crescenzi, Mecca and Merialdo, "RoadRunner" (VLDB 2001).

A wrapper is initialized from one page and generalized by aligning it with the next. A text mismatch marks a slot
as variable. An unmatched part is treated as a repetition if it is similar to its neighbor, and as optional
otherwise. There are no unions, so alignment never has to search across branches.

Tree traversals do not use Python's call stack, so elements may nest to any depth.
"""

import json
from collections.abc import Callable, Generator, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple, TypeVar

from tallymill.llm.html_tokens import CLOSE, LINK, TEXT

ROOT, GROUP, PROSE = "#page", "#group", "#prose"
VARIABLE = 0

# These tags appear in any order in prose, so a run of them is always parsed as (a? b? c? ...)+.
PROSE_TAGS = frozenset(
    "blockquote dd dl dt figure h2 h3 h4 h5 h6 li ol p pre ul".split()
) | {TEXT, LINK}

# Minimum consecutive occurrences within a page for a sequence of siblings to count as a repeated group.
MIN_REPEATS = 3
MIN_RESEMBLANCE = 0.75
_NAME_WEIGHT = 0.5

Built = TypeVar("Built")

# A generator that yields its recursive calls and receives their results from ``_run_trampoline``.
_Call = Generator["_Call", "Part", "Part"]


class Evidence(NamedTuple):
    """Statistics on a slot's content. ``digest`` is the text digest if the text is constant, otherwise ``VARIABLE``."""

    pages: int
    blocks: int
    chars: int
    digest: int

    def __add__(self, other: "Evidence") -> "Evidence":
        digest = self.digest if self.digest == other.digest else VARIABLE
        return Evidence(
            self.pages + other.pages,
            self.blocks + other.blocks,
            self.chars + other.chars,
            digest,
        )


class Part(NamedTuple):
    """An expression tree node: an element, a group or a leaf text slot. Slots hold ``Evidence`` or block indices."""

    label: str
    children: tuple["Part", ...] = ()
    optional: bool = False
    repeated: bool = False
    content: Evidence | tuple[int, ...] | None = None

    @property
    def tag(self) -> str:
        return self.label.partition(" ")[0]

    @property
    def pages(self) -> int:
        return max((slot.content.pages for slot in self.slots()), default=0)

    def walk(self) -> Iterator["Part"]:
        """Yield this part and its descendants in document order."""
        stack = [self]
        while stack:
            yield (part := stack.pop())
            stack += reversed(part.children)

    def slots(self) -> Iterator["Part"]:
        return (part for part in self.walk() if part.label in (TEXT, LINK))

    def filled(self, contents: Iterator) -> "Part":
        """Return a copy of the expression with its slot contents replaced by ``contents``."""
        rows = [
            (*row[:-1], next(contents) if row[0] in (TEXT, LINK) else None)
            for row in _flatten_tree(self)
        ]
        return _build_tree(rows, Part)

    def __str__(self) -> str:
        def format_part(
            label: str,
            children: tuple[str, ...],
            optional: bool,
            repeated: bool,
            _: object,
        ) -> str:
            inner = " ".join(children)
            body = (
                inner
                if label in (ROOT, GROUP, PROSE)
                else f"<{label}>{inner}</{label.partition(' ')[0]}>"
            )
            body = body if children else label
            quantifier = {
                (True, True): "*",
                (True, False): "?",
                (False, True): "+",
            }.get((optional, repeated))
            return f"({body}){quantifier}" if quantifier else body

        return _build_tree(_flatten_tree(self), format_part)


class _Outline(NamedTuple):
    """Hashes of the label paths from a part to its slots, and whether any path ends in a title."""

    paths: set[int]
    has_title: bool


def to_json(wrapper: Part) -> str:
    return json.dumps(_flatten_tree(wrapper), separators=(",", ":"))


def from_json(text: str) -> Part:
    return _build_tree(
        [(*row[:-1], row[-1] and Evidence(*row[-1])) for row in json.loads(text)], Part
    )


def build_expression(tokens: Sequence[str]) -> Part:
    """Build the expression for a single page. Each slot holds the indices of its text blocks."""
    label_stack = []
    sibling_stack = [[]]
    block_index = 0
    for token in tokens:
        if token in (TEXT, LINK):
            sibling_stack[-1].append(Part(token, content=(block_index,)))
            block_index += 1
        elif token == CLOSE:
            children = _fold_repeats(sibling_stack.pop())
            sibling_stack[-1].append(Part(label_stack.pop(), children))
        else:
            label_stack.append(token)
            sibling_stack.append([])
    return Part(ROOT, _fold_repeats(sibling_stack[0]))


def generalize(left: Part, right: Part) -> Part:
    """Merge two expressions into one that matches anything either matches, combining their slot contents."""
    return _run_trampoline(_generalize(left, right))


def match_wrapper(page: Part, wrapper: Part) -> Part:
    """Annotate a page's expression with the flags and contents of the matching wrapper parts.

    A part that the wrapper does not expect at its position is treated as another occurrence of a similar sibling.
    """
    return _run_trampoline(_match(page, wrapper))


def _generalize(left: Part, right: Part) -> _Call:
    flags = left.optional or right.optional, left.repeated or right.repeated
    if left.label in (TEXT, LINK):
        return Part(left.label, (), *flags, left.content + right.content)
    children: list[Part] = []
    follows_mismatch = False
    for lhs, rhs in _align(left.children, right.children):
        is_mismatch = lhs is None or rhs is None
        part = (
            (lhs or rhs)._replace(optional=True)
            if is_mismatch
            else (yield _generalize(lhs, rhs))
        )
        if (
            children
            and (is_mismatch or follows_mismatch)
            and _is_similar(children[-1], part)
        ):
            optional = children[-1].optional and part.optional
            part = (yield _generalize(children.pop(), part))._replace(
                optional=optional, repeated=True
            )
        children.append(part)
        follows_mismatch = is_mismatch
    return Part(
        left.label,
        tuple(_sort_by_label(children) if left.label == PROSE else children),
        *flags,
    )


def _match(page: Part, wrapper: Part) -> _Call:
    siblings = [
        part
        for child in wrapper.children
        for part in (child.children if child.label == GROUP else [child])
    ]
    children = []
    for actual, expected in _align(page.children, wrapper.children):
        if actual:
            children.append(
                (
                    yield (
                        _match(actual, expected)
                        if expected
                        else _match_unexpected_part(actual, siblings)
                    )
                )
            )
    return Part(
        page.label,
        tuple(children),
        wrapper.optional,
        page.repeated or wrapper.repeated,
        wrapper.content,
    )


def _match_unexpected_part(part: Part, siblings: list[Part]) -> _Call:
    if part.label == GROUP:
        members = []
        for member in part.children:
            members.append((yield _match_unexpected_part(member, siblings)))
        return part._replace(children=tuple(members))
    candidates = [
        other
        for other in siblings
        if (other.optional or other.repeated) and _is_similar(other, part)
    ]
    return (
        (yield _match(part, max(candidates, key=lambda other: other.pages)))
        if candidates
        else part
    )


def _run_trampoline(call: _Call) -> Part:
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as exc:
            stack.pop()
            result = exc.value
    return result


def _flatten_tree(whole: Part) -> list[tuple]:
    """Return each part's fields in document order, with ``children`` replaced by the child count."""
    return [(part.label, len(part.children), *part[2:]) for part in whole.walk()]


def _build_tree(rows: list[tuple], node_factory: Callable[..., Built]) -> Built:
    stack: list[Built] = []
    for label, n_children, *rest in reversed(rows):
        stack.append(
            node_factory(label, tuple([stack.pop() for _ in range(n_children)]), *rest)
        )
    return stack.pop()


def _fold_repeats(siblings: list[Part]) -> tuple[Part, ...]:
    """Collapse repeating siblings within a single page into repeated parts."""
    parts: list[Part] = []
    for is_prose, run in groupby(siblings, lambda part: part.tag in PROSE_TAGS):
        if is_prose:
            merged = (
                _generalize_all(list(group))
                for _, group in groupby(_sort_by_label(run), lambda p: p.label)
            )
            parts.append(
                Part(
                    PROSE,
                    tuple(part._replace(optional=True) for part in merged),
                    repeated=True,
                )
            )
        else:
            parts += run
    period, outline_cache = 1, {}
    while MIN_REPEATS * period <= len(parts):
        folded = _fold_tandem_repeats(parts, period, outline_cache)
        if len(folded) < len(parts):
            parts, outline_cache = folded, {}
        period += 1
    return tuple(parts)


def _fold_tandem_repeats(
    parts: list[Part], period: int, outline_cache: dict[int, _Outline]
) -> list[Part]:
    """Collapse tandem repeats of the given period.

    Every repeat spans an index that is a multiple of its period, so only those indices are probed. This costs
    O(n log n) across all periods.
    """

    def get_outline(part: Part) -> _Outline:
        return outline_cache.get(id(part)) or outline_cache.setdefault(
            id(part), _build_outline(part)
        )

    def repeats_at(index: int) -> bool:
        return index + period < len(parts) and _is_similar(
            parts[index], parts[index + period], get_outline
        )

    folded, consumed = [], 0
    for probe in range(0, len(parts), period):
        if probe < consumed or not repeats_at(probe):
            continue
        start, end = probe, probe + 1
        while start > consumed and repeats_at(start - 1):
            start -= 1
        while repeats_at(end):
            end += 1
        end += period - (end - start) % period
        if end - start >= MIN_REPEATS * period:
            members = tuple(
                _generalize_all(parts[first:end:period])
                for first in range(start, start + period)
            )
            group = members[0] if period == 1 else Part(GROUP, members)
            folded += [*parts[consumed:start], group._replace(repeated=True)]
            consumed = end
    return folded + parts[consumed:] if folded else parts


def _generalize_all(parts: list[Part]) -> Part:
    mid = len(parts) // 2
    return (
        generalize(_generalize_all(parts[:mid]), _generalize_all(parts[mid:]))
        if mid
        else parts[0]
    )


def _sort_by_label(parts: Iterator[Part] | list[Part]) -> list[Part]:
    return sorted(parts, key=lambda part: part.label)


def _align(
    left: Sequence[Part], right: Sequence[Part]
) -> list[tuple[Part | None, Part | None]]:
    """Align two sequences on equal labels, maximizing total similarity. Unmatched parts are paired with None."""
    labels = [part.label for part in left]
    same_labels = labels == [part.label for part in right]
    if same_labels and len(set(labels)) == len(labels):
        return list(zip(left, right))
    left_outlines = list(map(_build_outline, left))
    right_outlines = list(map(_build_outline, right))
    if same_labels and left_outlines == right_outlines:
        return list(zip(left, right))

    scores = [[0.0] * (len(right) + 1)]
    for lhs, outline in zip(left, left_outlines):
        # Elements with the same name can match regardless of content. Bare tags need structural overlap.
        bonus = _NAME_WEIGHT * (lhs.label != lhs.tag or lhs.label == PROSE)
        prev_row = scores[-1]
        row = [0.0]
        for col, rhs in enumerate(right):
            score = (
                prev_row[col] + bonus + _overlap_score(outline, right_outlines[col])
                if lhs.label == rhs.label
                else 0.0
            )
            row.append(max(score, prev_row[col + 1], row[col]))
        scores.append(row)

    pairs, i, j = [], len(left), len(right)
    while i or j:
        skip_right = j > 0 and scores[i][j] == scores[i][j - 1]
        skip_left = not skip_right and scores[i][j] == scores[i - 1][j]
        i, j = i - (not skip_right), j - (not skip_left)
        pairs.append((None if skip_right else left[i], None if skip_left else right[j]))
    return pairs[::-1]


def _build_outline(whole: Part) -> _Outline:
    paths = set()
    has_title = False
    stack = [(whole, 0, False)]
    while stack:
        part, path, is_title = stack.pop()
        for child in part.children:
            if child.label in (GROUP, PROSE):
                stack.append((child, path, is_title))
            elif child.children:
                stack.append((child, hash((path, child.label)), child.tag == "h1"))
            else:
                paths.add(hash((path, child.label)))
                has_title |= is_title
    return _Outline(paths or {0}, has_title)


def _is_similar(
    left: Part, right: Part, get_outline: Callable[[Part], _Outline] = _build_outline
) -> bool:
    if left.label != right.label:
        return False
    return (
        left.label == PROSE
        or _overlap_score(get_outline(left), get_outline(right)) > MIN_RESEMBLANCE
    )


def _overlap_score(left: _Outline, right: _Outline) -> float:
    """Return the mean of Jaccard similarity and containment, in [0, 1], halved if only one side has a title."""
    shared = len(left.paths & right.paths)
    sizes = (len(left.paths), len(right.paths))
    return (shared / (sum(sizes) - shared) + shared / min(sizes)) / (
        2 if left.has_title == right.has_title else 4
    )
