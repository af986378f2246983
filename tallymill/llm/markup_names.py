"""Classify HTML elements as content or boilerplate by their tag, classes, id and role."""

import re
from collections.abc import Container
from typing import NamedTuple

# Tags and class, id or role keywords that indicate boilerplate or main article content.
ASIDE_TAGS = frozenset("aside dialog footer menu nav".split())
COMMENT_WORDS = frozenset("comment comments replies reply respond".split())
ASIDE_WORDS = COMMENT_WORDS | frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs complementary consent"
    " contentinfo cookie cookies copyright discussion foot footer form gdpr hidden login masthead menu modal nav"
    " navbar navigation newsletter notice pager pagination popup promo recommended related search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())

# Keywords that describe an element's position or container type rather than its content.
LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box buttons col column container cta desktop global header icons inline"
    " inner item items left links list mobile module outer page panel posts primary right row secondary section site"
    " slot sticky stories text tools top unit wrap wrapper".split()
)

_LISTED_WORDS = ASIDE_WORDS | ARTICLE_WORDS | LAYOUT_WORDS
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[^\x00-\x7F]+")
_STATE_NAME = re.compile(r"(?:^|[-_#])(?:has|with|without|no|category|tag)[-_]")


class LabelFlags(NamedTuple):
    """Classification flags for an element.

    ``is_certain`` marks definite boilerplate and cannot be overridden. ``is_doubtful`` marks possible boilerplate.
    """

    is_article: bool
    is_header: bool
    is_aside: bool
    is_certain: bool
    is_doubtful: bool


def classify_label(label: str) -> LabelFlags:
    """Classify an element by the keywords in its label.

    A name marks boilerplate only if all its words are known keywords: ``ad-slot`` does, while ``side-effects`` only
    sets ``is_doubtful``. Section ids are exempt because they name the section's topic, which could be advertising.
    Any class containing a comment keyword marks a comment section.
    """
    tag, *names = label.split()
    all_words, matched_words = {tag}, {tag}
    for name in (name for name in names if not _STATE_NAME.search(name)):
        name_words, is_id = _split_name(name), name.startswith("#")
        all_words |= name_words
        if name_words <= _LISTED_WORDS and not (is_id and tag == "section"):
            matched_words |= name_words
        elif name_words <= _LISTED_WORDS or not is_id:
            matched_words |= name_words & COMMENT_WORDS
    return LabelFlags(
        is_article=bool(all_words & ARTICLE_WORDS),
        is_header="header" in matched_words,
        is_aside=bool(matched_words & ASIDE_WORDS),
        is_certain=tag in ASIDE_TAGS or bool(matched_words & COMMENT_WORDS),
        is_doubtful=bool((all_words - matched_words) & (ASIDE_WORDS | {"header"})),
    )


def strip_page_specific_names(label: str, common_names: Container[str]) -> str:
    """Remove page-specific names from a label. Classes made up of known keywords are kept regardless of frequency."""
    tag, *names = label.split()

    def is_keyword_class(name: str) -> bool:
        return not name.startswith("#") and set() < _split_name(name) <= _LISTED_WORDS

    return " ".join(
        [
            tag,
            *(name for name in names if name in common_names or is_keyword_class(name)),
        ]
    )


def _split_name(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD.findall(name)}
