"""Derive boilerplate hints from HTML tags and attributes, as weights applied to line lengths.

Hints do not remove text themselves. Inline elements, table cells and code never produce hints.
"""

import re
from itertools import takewhile

from pricewright.llm.html_lines import HEADING_TAGS, Element, Line

# Text weighted DOUBTFUL needs twice the density to reach the content threshold.
FULL, DOUBTFUL, NONE = 1.0, 0.5, 0.0

_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_NAME_HINT_TAGS = frozenset("article center div dl li ol p section table ul".split())

# Keywords in a class, id or role that indicate user comments, boilerplate or possible boilerplate.
_COMMENT_WORDS = frozenset(
    """comment commentlist comments comentario comentarios commentaire commentaires commenti disqus
    kommentar kommentare replies respond""".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog foot footer gdpr masthead menu modal nav
    navbar navigation newsletter pager pagination popup promo sidebar signup sponsor sponsored
    subscribe toolbar topbar""".split()
)
_AMBIGUOUS_WORDS = frozenset(
    "alert disclaimer header notice related reply share sharing side social widget".split()
)
# Words that only describe position or layout, as in `sidebar-left`, and words that introduce a
# modifier, as in `has-sidebar` and `comments-with-avatars`.
_LAYOUT_WORDS = frozenset(
    """area articles bar block body bottom box buttons col column container content form inner item
    items left links list main outer panel posts right section slot thread top unit wrap
    wrapper""".split()
)
_MODIFIER_WORDS = frozenset(
    "and category for has in is no of on tag with without".split()
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_SENTENCE_TERMINATORS = tuple(".!?…。")


def compute_element_weights(elements: list[Element], lines: list[Line]) -> list[float]:
    """Compute the text weight of each element, capped at the weight of its parent.

    Ancestors of the page's headline get at least `DOUBTFUL` regardless of their names, and an
    article does not inherit a `DOUBTFUL` weight from its parent.
    """
    titles, headline_ancestors = {}, set()
    for line in lines:
        titles.setdefault(
            line.block.container, line.text if line.block.tag in HEADING_TAGS else ""
        )
    for element in reversed(elements):
        if element.tag in ("h1", "main") or element in headline_ancestors:
            headline_ancestors.add(element.parent)

    weights, in_code = [FULL], {0: False}
    for element in elements[1:]:
        in_code[element.number] = in_code[element.parent.number] or element.tag in (
            "pre",
            "code",
        )
        weight = (
            FULL
            if in_code[element.number]
            else _weight_by_name(element, titles.get(element, ""))
        )
        if element in headline_ancestors:
            weight = max(weight, DOUBTFUL)
        elif not in_code[element.number]:
            weight = min(weight, _weight_by_class_prefix(element))
        if (
            element.tag in _BOILERPLATE_TAGS
            or element.tag == "header"
            and not element.article
        ):
            weight = (
                DOUBTFUL
                if element.tag == "header" and element in headline_ancestors
                else NONE
            )
        parent_weight = weights[element.parent.number]
        weights.append(
            min(
                weight,
                FULL if parent_weight and element.article is element else parent_weight,
            )
        )
    return weights


def is_prose(line: Line) -> bool:
    """Return whether a line is a heading or ends with a sentence terminator."""
    return line.block.tag in HEADING_TAGS or line.text.rstrip("\"')”’»").endswith(
        _SENTENCE_TERMINATORS
    )


def _weight_by_name(element: Element, title: str) -> float:
    if element.tag == "form":
        return NONE
    if not (
        element.tag in _NAME_HINT_TAGS or element.tag == "td" and element.has_blocks
    ):
        return FULL
    title_words = _words(title)
    if (
        len(title_words) <= 3
        and _COMMENT_WORDS.intersection(title_words[-1:])
        and not element.article
    ):
        return NONE
    names = f"{element.attributes.get('class', '')} {element.attributes.get('role', '')}".split()
    id_words = _words(element.attributes.get("id", ""))
    # Within an article, an id that matches the heading names a topic, not a layout component.
    head_words = (
        set()
        if element.article and id_words == title_words
        else _extract_head_words(id_words)
    )
    head_words.update(*(_extract_head_words(_words(name)) for name in names))
    if element.article:
        head_words.discard("header")
    if (
        head_words & _BOILERPLATE_WORDS
        or (head_words | _extract_head_words(id_words)) & _COMMENT_WORDS
    ):
        return NONE
    return DOUBTFUL if head_words & _AMBIGUOUS_WORDS else FULL


def _weight_by_class_prefix(element: Element) -> float:
    """Weight by class prefix, which often names the parent component, as in `comment-author`."""
    class_names = (
        element.attributes.get("class", "").split()
        if element.tag in ("div", "li", "p")
        else ()
    )
    prefixes = {word for name in class_names for word in _words(name)[:1]}
    if prefixes & _COMMENT_WORDS:
        return NONE
    return (
        DOUBTFUL
        if prefixes & _BOILERPLATE_WORDS or prefixes & _AMBIGUOUS_WORDS
        else FULL
    )


def _extract_head_words(words: list[str]) -> set[str]:
    """Return the trailing words that identify what a name refers to: `price` for `share-price`."""
    base_words = list(takewhile(lambda word: word not in _MODIFIER_WORDS, words))
    generic_suffix = list(
        takewhile(
            lambda w: w in _LAYOUT_WORDS or w in _AMBIGUOUS_WORDS, reversed(base_words)
        )
    )
    return set(base_words[-len(generic_suffix) - 1 :])


def _words(name: str) -> list[str]:
    return [word.lower() for word in _NAME_WORD.findall(name)]
