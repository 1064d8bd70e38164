"""Tokenize HTML into a flat list of tag and text tokens, each annotated with its element context."""

import html
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from epitally.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML element categories.
SKIPPED_TAGS = (
    "iframe math noscript script select style svg template textarea title".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = set(
    "a abbr b button cite code em font i label mark q s small span strong sub sup time u".split()
)
PARAGRAPH_TAGS = set(
    """address blockquote br caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre summary table tbody
    tfoot th thead tr ul""".split()
)
CONTAINER_TAGS = set(
    "article aside body center details dialog div fieldset footer form header main menu nav section td".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | CONTAINER_TAGS
# Maps a start tag to the open elements it implicitly closes. <p> is omitted because every block tag closes it.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role attribute, that identify boilerplate.
BOILERPLATE_TAGS = set("aside button dialog footer form header menu nav".split())
BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination
    popup promo related replies share sidebar signup social sponsor sponsored subscribe""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<({"|".join(SKIPPED_TAGS)})(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
    |<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
    |<[!?][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_NUMBER = re.compile(r"(?<=&#)(?=\d{9})0*(\d{1,8})\d*")


@dataclass(eq=False)
class Element:
    """An HTML element with its nearest enclosing ``block`` and ``container`` (possibly itself) and content stats."""

    name: str
    attributes: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    container: "Element | None" = None
    in_link: bool = False
    words: int = 0
    has_title: bool = False
    is_furniture: bool = False
    article: "Element | None" = None


class Token(NamedTuple):
    """An element's ``tag``, or the ``text`` between two tags and its word count."""

    element: Element
    tag: str = ""
    text: str = ""
    words: int = 0


def _create_child(parent: Element, name: str, attributes: str) -> Element:
    element = Element(name, attributes, parent, parent.block, parent.container)
    element.in_link = (name == "a" and "href" in attributes.lower()) or parent.in_link
    if name in BLOCK_TAGS:
        element.block = element
    if name in CONTAINER_TAGS:
        element.container = element
    return element


def _has_boilerplate_name(element: Element) -> bool:
    matched_names = {element.name} & BOILERPLATE_TAGS
    for attribute, value in _ATTRIBUTE.findall(element.attributes.lower()):
        if attribute == "hidden" or (
            attribute == "style" and "display:none" in value.replace(" ", "")
        ):
            return True
        if attribute in ("class", "role") or (
            attribute == "id" and element.name not in PARAGRAPH_TAGS - {"p", "ul"}
        ):
            matched_names |= BOILERPLATE_KEYWORDS.intersection(
                re.findall("[a-z]+", value)
            )
    # An article's header contains its title, so it is not boilerplate.
    return bool(matched_names - {"header"} if element.article else matched_names)


def _mark_boilerplate(elements: Sequence[Element]) -> None:
    """Flag boilerplate elements in place, exempting page wrappers that contain the title and most of the words."""
    for element in reversed(elements[1:]):
        element.has_title |= element.name in ("h1", "main", "body")
        element.parent.words += element.words
        element.parent.has_title |= element.has_title
    for element in elements[1:]:
        element.article = element.parent.article or (
            element if element.name == "article" else None
        )
        is_page_wrapper = (
            element.has_title
            and 2 * element.words > elements[0].words
            and element.name != "header"
        )
        element.is_furniture = element.parent.is_furniture or (
            not is_page_wrapper and _has_boilerplate_name(element)
        )


def tokenize(page: str) -> tuple[list[Token], list[Element]]:
    """Parse possibly malformed HTML into tokens and elements in page order, skipping comments, scripts and styles."""
    root = Element("")
    root.block = root.container = current = root
    tokens, elements, open_tag_counts, position = [], [root], Counter(), 0

    def add_text(text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_NUMBER.sub(r"\1", text))
        tokens.append(Token(current, "", text, len(text.split())))
        current.words += tokens[-1].words

    def close_element(name: str) -> Element:
        nonlocal current
        while True:
            closed, current = current, current.parent
            open_tag_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    for match in _MARKUP.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position, (_, is_end_tag, name, attributes) = match.end(), match.groups()
        if not name:
            continue
        name = name.lower()
        if is_end_tag:
            tokens.append(
                Token(close_element(name) if open_tag_counts[name] else current, name)
            )
        elif name in VOID_TAGS or (
            attributes.endswith("/")
            and name not in BLOCK_TAGS
            and name not in INLINE_TAGS
        ):
            tokens.append(Token(current, name))
        else:
            while name in BLOCK_TAGS and (
                current.block.name == "p"
                or current.block.name in IMPLICITLY_CLOSED_BY.get(name, ())
            ):
                close_element(current.block.name)
            current = _create_child(current, name, attributes)
            elements.append(current)
            open_tag_counts[name] += 1
            tokens.append(Token(current, name))
    if position < len(page):
        add_text(page[position:])
    _mark_boilerplate(elements)
    return tokens, elements


def iter_text_blocks(tokens: Sequence[Token]) -> Iterator[tuple[int, int, str]]:
    """Yield ``(start, end, line)`` for each non-boilerplate text block: its token range and its text on one line."""
    start, fragments = 0, []
    for end, token in enumerate([*tokens, None]):
        if token is None or token.tag in BLOCK_TAGS:
            if line := " ".join("".join(fragments).split()):
                yield start, end, line
            start, fragments = end + 1, []
        elif not token.element.is_furniture:
            fragments.append(token.text)
