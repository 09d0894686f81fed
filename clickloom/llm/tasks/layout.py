"""Extract markup and layout features for each text block of a page."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate

from clickloom.llm.tasks.html import HEADING_TAGS, Block, Element, Page

# Block roles inferred from markup. Only BOILERPLATE is final; the next two are negative signals.
BOILERPLATE, UNLIKELY, DOUBTFUL, UNMARKED, CONTENT = range(-3, 2)

# Block features and the log odds of being content that each contributes before training.
PRIOR_WEIGHTS = {
    "any": -3.0,
    "over_40_chars": 0.5,
    "over_120_chars": 0.5,
    "over_400_chars": 0.5,
    "ends_sentence": 0.5,
    "mostly_links": -2.0,
    "only_links": -2.5,
    "notice": -2.5,
    "heading": 0.5,
    "in_body": 5.0,
    "beside_body": 3.0,
    "in_record": -4.5,
}

# Tags, and keywords in class, id and role attributes, that identify page sections.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_NAMES = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer contentinfo copyright legal sidebar aside rail widget complementary
    ad ads adbox adslot adsbygoogle advert adverts advertisement advertising banner promo sponsor
    sponsored cookie cookies consent gdpr notice disclaimer popup modal dialog alertdialog
    newsletter subscribe signup login share sharing social related recommended trending tags
    comment comments commentlist reply replies respond responses discussion""".split()
)
# Boilerplate keywords that can also name a legitimate section of an article.
_TOPIC_NAMES = frozenset("disclaimer discussion legal notice related responses".split())
_CONTENT_TAGS = frozenset({"article", "main"})
_CONTENT_NAMES = frozenset("article content entry main post story".split())
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_NOTICE = re.compile(
    r"©|all rights reserved|uses? cookies|privacy policy|terms of (?:use|service)|our newsletter"
    r"|^(?:advertisement|sponsored|share this|read more)\b"
)
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|responses|replies)(?: \(\d+\))?:?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)|you may also like",
    re.IGNORECASE,
)
_TOPIC_HEADING = re.compile(r"(?:comments?|responses|replies):?", re.IGNORECASE)

_RECORD_TAGS = frozenset("article div li section".split())
_LEAF_TAGS = HEADING_TAGS | frozenset(
    "blockquote dd dl dt li ol p pre table tbody tr ul".split()
)


def extract_block_features(page: Page) -> tuple[list[int], list[tuple[bool, ...]]]:
    """Return each block's markup role and its features, in ``PRIOR_WEIGHTS`` order."""
    prose_lengths = [len(block.text) * (1 - block.link_share) for block in page.blocks]
    roles = _element_roles(page, prose_lengths)
    block_roles = _block_roles(page, roles)
    records = _find_repeated_records(page)
    for i, block in enumerate(page.blocks):
        is_doubtful = (
            records[block.element] or _is_notice(block) or block_roles[i] == DOUBTFUL
        )
        prose_lengths[i] *= (
            0 if block_roles[i] <= UNLIKELY else 0.2 if is_doubtful else 1
        )
    main_container = _find_main_container(page, prose_lengths, roles)
    body = _body_blocks(page, main_container, block_roles)
    continuation = _find_continuation_blocks(page, main_container, prose_lengths) - body
    in_record = [
        records[block.element] not in (None, records[main_container])
        for block in page.blocks
    ]
    # Repeated records usually follow an article. Without one, as in an FAQ, they are the content.
    has_article = any(
        prose_lengths[i]
        and not in_record[i]
        and page.blocks[i].element.tag not in HEADING_TAGS
        for i in body
    )
    return block_roles, [
        (
            *_local_block_features(block),
            i in body,
            i in continuation,
            has_article and in_record[i],
        )
        for i, block in enumerate(page.blocks)
    ]


def _local_block_features(block: Block) -> tuple[bool, ...]:
    length = len(block.text)
    return (
        True,
        length > 40,
        length > 120,
        length > 400,
        _ends_sentence(block),
        block.link_share > 0.5,
        block.link_share > 0.8,
        _is_notice(block),
        block.element.tag in HEADING_TAGS,
    )


def _is_notice(block: Block) -> bool:
    return len(block.text) < 200 and _NOTICE.search(block.text.lower()) is not None


def _ends_sentence(block: Block) -> bool:
    return block.text.rstrip("\"'”’»)").endswith((".", "!", "?", "…", "。"))


def _element_keywords(element: Element) -> set[str]:
    """Return the lowercase keywords in an element's naming attributes.

    Skips heading ids, which only repeat the text, and ``<html>`` and ``<body>`` attributes, which
    describe the whole page.
    """
    if not element.attributes or element.tag in ("html", "body"):
        return set()
    attribute_names = ["class"] if element.tag in HEADING_TAGS else _NAMING_ATTRIBUTES
    attribute_text = " ".join(
        element.attributes.get(name, "") for name in attribute_names
    )
    return {
        word.lower()
        for word in _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
    }


def _element_roles(page: Page, prose_lengths: list[float]) -> dict[Element | None, int]:
    """Assign element roles top-down. All descendants of boilerplate are also boilerplate.

    A form or a class such as ``sidebar-layout`` may wrap the whole page, so boilerplate markup is
    ignored on an element that contains ``<main>``, or the headline and most of the prose, and on
    the article's own header. Inside an article, a class or id is only a negative signal.
    """
    cum_prose = [0, *accumulate(prose_lengths)]
    cum_chars = [0, *accumulate(len(block.text) for block in page.blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in page.blocks)]
    main_elements = [element for element in page.elements if element.tag == "main"][:1]
    roles: dict[Element | None, int] = {None: UNMARKED}
    for element in page.elements:
        role = roles[element.parent]
        if role != BOILERPLATE:
            keywords = _element_keywords(element)
            if role == UNMARKED and (
                element.tag in _CONTENT_TAGS or keywords & _CONTENT_NAMES
            ):
                role = CONTENT
            if boilerplate_markers := (keywords & _BOILERPLATE_NAMES) | (
                {element.tag} & _BOILERPLATE_TAGS
            ):
                has_headline = cum_headlines[element.end] > cum_headlines[element.first]
                prose_length = cum_prose[element.end] - cum_prose[element.first]
                if boilerplate_markers == {"header"}:
                    is_exempt = element.parent.tag == "article" or (
                        has_headline and role == CONTENT
                    )
                else:
                    is_exempt = has_headline and prose_length > cum_prose[-1] / 2
                contains_main = any(
                    element.first <= m.first < m.end <= element.end
                    for m in main_elements
                )
                if not (is_exempt or contains_main):
                    in_article = roles[
                        element.parent
                    ] != UNMARKED or _has_preceding_headline(page, element)
                    if in_article and element.tag not in _BOILERPLATE_TAGS:
                        length = cum_chars[element.end] - cum_chars[element.first]
                        is_topic = (
                            2 * prose_length > length
                            and boilerplate_markers <= _topic_names(page, element)
                        )
                        role = min(role, DOUBTFUL if is_topic else UNLIKELY)
                    else:
                        role = BOILERPLATE
        roles[element] = role
    return roles


def _has_preceding_headline(page: Page, element: Element) -> bool:
    """Check whether the parent starts with an earlier ``<h1>``, ignoring page-level parents."""
    parent = element.parent
    follows_headline = (
        parent.first < element.first and page.blocks[parent.first].element.tag == "h1"
    )
    return follows_headline and parent.tag not in ("", "html", "body")


def _topic_names(page: Page, element: Element) -> frozenset[str]:
    """Return keywords that may just describe the element's topic, including section heading words."""
    first_block = page.blocks[element.first]
    if element.tag == "section" and first_block.element.tag in HEADING_TAGS:
        return _TOPIC_NAMES.union(_NAME_WORD.findall(first_block.text.lower()))
    return _TOPIC_NAMES


def _block_roles(page: Page, roles: dict[Element | None, int]) -> list[int]:
    """Return block roles, downgrading the rest of a container from a heading like "3 comments".

    A bare "Responses" is a weaker signal, since an article may have such a subheading.
    """
    block_roles = []
    hint_ends = {UNLIKELY: 0, DOUBTFUL: 0}
    for i, block in enumerate(page.blocks):
        element = block.element
        if element.tag in HEADING_TAGS - {"h1"} and _APPENDIX_HEADING.fullmatch(
            block.text
        ):
            hint = DOUBTFUL if _TOPIC_HEADING.fullmatch(block.text) else UNLIKELY
            hint_ends[hint] = max(hint_ends[hint], element.parent.end)
        block_roles.append(
            min([roles[element], *(hint for hint, end in hint_ends.items() if i < end)])
        )
    return block_roles


def _find_repeated_records(page: Page) -> dict[Element | None, Element | None]:
    """Map each element to its enclosing repeated record, or None.

    A record is one of several similar siblings that start with a short label. Reader comments and
    teasers have this structure regardless of their class names.
    """
    signatures = {}
    for element in page.elements:
        if element.tag in _RECORD_TAGS and 2 <= element.end - element.first <= 8:
            label = page.blocks[element.first]
            is_title = label.element.tag in HEADING_TAGS and label.link_share < 0.5
            is_prose = len(label.text) > 60 or _ends_sentence(label)
            if label.link_share > 0.8 or not (is_title or is_prose):
                signatures[element] = (*_sibling_signature(element), label.element.tag)
    counts = Counter(signatures.values())
    records: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        is_record = counts.get(signatures.get(element), 0) > 1
        records[element] = element if is_record else records[element.parent]
    return records


def _sibling_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.attributes.get("class")


def _find_main_container(
    page: Page, prose_lengths: list[float], roles: dict[Element | None, int]
) -> Element:
    """Return the container with the best prose score. Each nested container halves the weight."""
    weighted_lengths = dict.fromkeys([None, *page.elements], 0.0)
    for block, length in zip(page.blocks, prose_lengths):
        weighted_lengths[block.element] += length
    best, best_score = page.elements[0], 0.0
    for element in reversed(page.elements):
        is_single_block = (
            element.end - element.first < 2
            and element.tag not in _CONTENT_TAGS | {"td"}
        )
        if (
            is_single_block
            or element.tag in _LEAF_TAGS
            or not weighted_lengths[element]
        ):
            weighted_lengths[element.parent] += weighted_lengths[element]
            continue
        weighted_lengths[element.parent] += weighted_lengths[element] / 2
        blocks_near_start = page.blocks[max(element.first - 2, 0) : element.first + 2]
        has_headline = any(block.element.tag == "h1" for block in blocks_near_start)
        score = (
            weighted_lengths[element]
            * (1 + has_headline)
            * (3 if roles[element] == CONTENT else 1)
        )
        if score > best_score:
            best, best_score = element, score
    return best


def _body_blocks(
    page: Page, main_container: Element, block_roles: list[int]
) -> set[int]:
    """Return the block indices of the article body, including its title.

    Uses the enclosing ``<article>``, falling back to ``main_container`` and its similar siblings.
    """
    article = main_container
    while article is not None and article.tag != "article":
        article = article.parent
    parts = [article or main_container]
    if article is None and (
        main_container.tag == "section" or main_container.attributes.get("class")
    ):
        parts = [
            element
            for element in page.elements
            if _sibling_signature(element) == _sibling_signature(main_container)
        ]
    first = parts[0].first
    body = {i for part in parts for i in range(part.first, part.end)}
    for i in range(first, max(first - 4, -1), -1) if body else ():
        if page.blocks[i].element.tag in ("h1", "h2") and block_roles[i] > UNLIKELY:
            return body.union(range(i, first))
    return body


def _find_continuation_blocks(
    page: Page, main_container: Element, prose_lengths: list[float]
) -> set[int]:
    """Return the indices of blocks that may continue the article.

    These are under the same headline as ``main_container``, or in a sibling that is mostly prose.
    """
    parent = main_container.parent
    if parent is None:
        return set()
    if _has_preceding_headline(page, main_container):
        return set(range(parent.first, parent.end))
    continuation = set()
    prose_threshold = sum(prose_lengths[main_container.first : main_container.end]) / 4
    for sibling in (element for element in page.elements if element.parent is parent):
        blocks = page.blocks[sibling.first : sibling.end]
        is_flat_prose = all(
            b.element.parent is sibling and b.link_share < 0.5 for b in blocks
        )
        n_paragraphs = sum(block.element.tag == "p" for block in blocks)
        if (
            is_flat_prose
            and n_paragraphs > 1
            and sum(prose_lengths[sibling.first : sibling.end]) > prose_threshold
        ):
            continuation.update(range(sibling.first, sibling.end))
    return continuation
