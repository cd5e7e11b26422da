"""A lenient HTML parser that produces flat lists of elements and text runs."""

import html
import re
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level elements, which delimit blocks of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
# Void elements, plus the html, head and body wrappers that the root element represents.
_NEVER_OPENED_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes; other block tags close only a paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    **dict.fromkeys(["dd", "dt"], {"p", "dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"p", "td", "th"}),
    "tr": {"p", "td", "th", "tr"},
    **dict.fromkeys(["p", *HEADING_TAGS], {"p", *HEADING_TAGS}),
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
        | [!?][^>]*>?
        | (script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^<>]*/>).*?(?:</\1[^>]*>?|\Z)
        | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)


@dataclass(eq=False)
class Element:
    """A DOM node. Its statistics cover the whole subtree once the `density` module has set them."""

    tag: str
    attributes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    in_link: bool = False
    boilerplate: bool = False
    selected: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 1
    link_tags: int = 0
    links: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    best: "Element | None" = None


TextRun = tuple[Element, str | None]


def parse(page: str) -> tuple[list[Element], list[TextRun]]:
    """Return the elements in document order, body first, and each text run with its element.

    A run whose text is None marks a block boundary. Comments, scripts and styles are skipped.
    """
    body = Element("body")
    body.block = current = body
    elements, runs, open_counts = [body], [], {}

    def close_element(tag: str) -> Element:
        element = current
        while True:
            open_counts[element.tag] -= 1
            if element.tag == tag:
                return element.parent
            element = element.parent

    tokens = iter([None] * 4 + _MARKUP_PATTERN.split(page))
    for _, closing, tag, attributes, text in zip(*[tokens] * 5, strict=True):
        if tag:
            tag = tag.lower()
            is_block = tag in BLOCK_TAGS
            if is_block or tag == "br":
                runs.append((current, None if is_block else " "))
            if open_counts.get(tag) and (closing or tag == "a"):
                current = close_element(tag)
            while (
                is_block
                and not closing
                and current.block.tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ("p",))
            ):
                current = close_element(current.block.tag)
            is_self_closing = not is_block and tag != "a" and attributes.endswith("/")
            if not (closing or is_self_closing or tag in _NEVER_OPENED_TAGS):
                current = _create_child(current, tag, attributes)
                open_counts[tag] = open_counts.get(tag, 0) + 1
                elements.append(current)
        if text:
            runs.append((current, _decode_entities(text) if "&" in text else text))
    return elements, runs


def _create_child(parent: Element, tag: str, attributes: str) -> Element:
    child = Element(
        tag, attributes, parent, parent.block, parent.article, parent.in_link
    )
    if tag in BLOCK_TAGS:
        child.block = child
    if tag == "article" and parent.article is None:
        child.article = child
    if tag == "a" and "href" in attributes.lower():
        child.in_link, child.links = True, 1
    return child


def _decode_entities(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # int() rejects thousands of digits. Truncate to eight, which is already outside Unicode.
        return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
