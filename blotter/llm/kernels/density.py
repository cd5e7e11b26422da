"""Main content extraction from an HTML page by composite text density."""

import math
import re
from collections import Counter
from collections.abc import Iterator

from blotter.llm.kernels.dom import HEADING_TAGS, Element, TextRun, parse

# Tags, and words in class, id and role attributes, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb"
    " breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright dialog disqus footer gdpr masthead menu menubar modal nav navbar navigation"
    " newsletter notice pager pagination popup promo promotion related replies reply share sharing"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_DESCRIPTIVE_NAME_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""display\s*:\s*none|aria-hidden\s*=\s*["']?true|\shidden(?![\w-])""", re.I
)

_CONTAINER_TAGS = frozenset("article body center div main td".split())
_LIST_TAGS = frozenset("div dl ol section table ul".split())
# Without this floor, the density's log base would approach 1 on pages with almost no links.
_MIN_LINK_RATIO = 0.1
_MENU_LINK_RATIO = 0.75
# Minimum density sum, relative to the page's maximum, for a headline's region to be preferred and
# for a sibling of the main region to be included, respectively.
_HEADLINE_REGION_RATIO = 0.2
_COMPETING_REGION_RATIO = 0.5


def extract_main_content(page: str) -> str:
    """Return the page's main content blocks in document order, separated by blank lines."""
    elements, runs = parse(page)
    _mark_boilerplate(elements, runs)
    _compute_densities(elements, runs)
    _select_content(elements)
    blocks = [[]]
    for element, text in runs:
        if text is None:
            blocks.append([])
        elif element.selected:
            blocks[-1].append(text)
    normalized_blocks = (" ".join("".join(block).split()) for block in blocks if block)
    return "\n\n".join(filter(None, normalized_blocks))


def _mark_boilerplate(elements: list[Element], runs: list[TextRun]) -> None:
    """Count characters per subtree and flag boilerplate based on tags and attributes."""
    for element, text in runs:
        if text:
            element.chars += len(text.strip())
    headline_containers = set()
    article_containers = set()
    for element in elements[:0:-1]:
        element.parent.chars += element.chars
        if has_headline := element.tag == "h1" or element in headline_containers:
            headline_containers.update((element, element.parent))
        is_article = element.tag == "main" or (
            has_headline and element.tag == "article"
        )
        if is_article or element in article_containers:
            article_containers.update((element, element.parent))

    def is_wrapper(element: Element) -> bool:
        """A form, a "sidebar-layout" or an unclosed menu may lie around the whole article."""
        text_ratio = element.chars / max(elements[0].chars, 1)
        if element in article_containers:
            return text_ratio > 0.5 or element.tag in ("article", "main")
        if element in headline_containers:
            return text_ratio > 0.5 and element.tag in ("div", "form", "section")
        return text_ratio > 0.9 and element.tag == "form"

    for element in elements[1:]:
        element.boilerplate = element.parent.boilerplate or (
            (element.tag in _BOILERPLATE_TAGS or _is_likely_boilerplate(element))
            and not is_wrapper(element)
        )


def _is_likely_boilerplate(element: Element) -> bool:
    words = {element.tag} & {"header"}
    if element.attributes and element.block.tag != "pre":
        if _HIDDEN_PATTERN.search(element.attributes):
            return True
        names = _DESCRIPTIVE_NAME_PATTERN.sub(
            "", " ".join(_NAME_ATTRIBUTE_PATTERN.findall(element.attributes))
        )
        # Skip headings, whose id is usually just a slug of their text.
        if element.tag not in HEADING_TAGS:
            words.update(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
    is_page_header = "header" in words and element.article is None
    return is_page_header or not words.isdisjoint(_BOILERPLATE_WORDS)


def _compute_densities(elements: list[Element], runs: list[TextRun]) -> None:
    """Set each element's `density`, its children's `density_sum` and its subtree's `best` element.

    `best` is the element with the highest density sum. Boilerplate counts as link text. Text
    directly inside a block, including inline formatting, counts as one child of that block.
    """
    content_chars = Counter()
    for element, text in runs:
        if text and (element.in_link or element.boilerplate):
            element.link_chars += len(text.strip())
        elif text:
            content_chars[element.block] += len(text.strip())
    link_ratio = max(
        1 - content_chars.total() / max(elements[0].chars, 1), _MIN_LINK_RATIO
    )

    def compute_density(
        chars: int, link_chars: int, tags: int, link_tags: int
    ) -> float:
        if chars == link_chars:
            return 0.0
        base = math.log(
            chars / (chars - link_chars) * link_chars + link_ratio * chars + math.e
        )
        inverse_link_density = chars / max(link_chars, 1) * tags / max(link_tags, 1)
        return chars / tags * math.log(max(inverse_link_density, 1.01), base)

    for block, chars in content_chars.items():
        block.density_sum = compute_density(chars, 0, 1, 0)
    for element in reversed(elements):
        element.link_tags += element.in_link or element.boilerplate
        counts = element.chars, element.link_chars, element.tags, element.link_tags
        element.density = compute_density(*counts)
        if element.best is None or element.density_sum >= element.best.density_sum:
            element.best = element
        if parent := element.parent:
            if (
                parent.best is None
                or element.best.density_sum >= parent.best.density_sum
            ):
                parent.best = element.best
            parent.link_chars += element.link_chars
            parent.tags += element.tags
            parent.link_tags += element.link_tags
            parent.links += 0 if element.boilerplate else element.links
            if element.block is element:
                parent.block.density_sum += element.density


def _select_content(elements: list[Element]) -> None:
    """Select the subtree with the highest density sum, plus others that meet its threshold.

    The threshold is the minimum density on the path from that subtree up to the body.
    """
    top_candidate = elements[0].best
    if not top_candidate.density_sum:
        return
    region, headline_regions = _enclosing_region(top_candidate), _find_headline_regions(
        elements
    )
    # Prefer a headline region: comments can outscore a short article, and one long section the rest.
    if headline_regions and region not in headline_regions:
        region = max(headline_regions, key=lambda element: element.best.density_sum)
        top_candidate = region.best
    path = set(_self_and_ancestors(top_candidate))
    threshold = min(element.density for element in path)
    region.selected = True

    scope = region.article or next(
        e for e in _self_and_ancestors(region) if e.tag in ("main", "body")
    )
    dense_elements = {scope}
    for element in elements[1:]:
        # Headlines are too short to meet the density threshold, so they are exempt.
        is_headline = element.tag == "h1" and element.density > 0
        if element.parent in dense_elements and (
            element.density >= threshold or is_headline
        ):
            dense_elements.add(element)
            element.selected |= element not in path and _is_continuation(
                element, region, top_candidate
            )
        if element.parent.selected:
            element.selected = element in path or not (
                element.boilerplate or _is_menu(element)
            )


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _enclosing_region(node: Element) -> Element:
    """Return the node's article or nearest container; lists and tables are not containers."""
    return node.article or next(
        element
        for element in _self_and_ancestors(node)
        if element.tag in _CONTAINER_TAGS
        or (element.tag == "section" and not element.parent.parent)
    )


def _find_headline_regions(elements: list[Element]) -> list[Element]:
    """Return the regions enclosing a headline that are articles or contain dense text."""
    body = elements[0]
    return [
        region
        for headline in elements
        if headline.tag == "h1" and headline.density
        if (region := _enclosing_region(headline)) is not body
        and region.chars > headline.chars
        if region.article
        or region.best.density_sum >= _HEADLINE_REGION_RATIO * body.best.density_sum
    ]


def _is_continuation(element: Element, region: Element, top_candidate: Element) -> bool:
    """Check whether a dense element outside the main region is its headline or continues it."""
    has_same_attributes = region.attributes and element.attributes == region.attributes
    has_comparable_density = (
        element.density_sum >= _COMPETING_REGION_RATIO * top_candidate.density_sum
    )
    return (
        element.tag == "h1"
        or bool(has_same_attributes)
        or (has_comparable_density and element.parent is region.parent)
    )


def _is_menu(element: Element) -> bool:
    is_mostly_links = element.link_chars >= _MENU_LINK_RATIO * element.chars
    return element.links > 1 and element.tag in _LIST_TAGS and is_mostly_links
