"""Parse the visible text of an HTML page into one line per block, annotated with metadata from the markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

PAGE, MAIN, ARTICLE = range(3)

# Standard HTML elements, grouped by how they affect text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li option td th tr".split())

# Keywords in a class, id or role that indicate boilerplate. Header keywords only count outside articles.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies dialog footer menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply share sidebar social sponsor sponsored subscribe widget".split()
)
_HEADER_WORDS = frozenset("banner header masthead".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A name such as "has-sidebar" describes the layout and must not match as a sidebar.
_NAME_WORD = re.compile(r"\b(?:has|no|with|without)[-_]\S*|[a-z]+")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _NON_TEXT_TAGS
}


class Line(NamedTuple):
    """The ``text`` of a block, with HTML entities decoded and whitespace collapsed.

    ``zone`` is PAGE, MAIN or ARTICLE. ``furniture`` is the id of the innermost enclosing boilerplate element (menu,
    ad, etc.), or 0 if there is none. ``depth`` is the number of ancestors shared with the previous line.
    """

    text: str
    tag: str
    zone: int
    furniture: int
    is_link: bool
    depth: int


class _Element(NamedTuple):
    tag: str
    block: str
    zone: int
    furniture: int
    in_link: bool


def extract_text_lines(page: str) -> list[Line]:
    """Return a page's text lines in document order, tolerating malformed HTML."""
    reader = _LineReader()
    for text, closing, tag, attributes in _tokenize(page):
        if text:
            reader.add_text(text)
        if tag and tag not in _INLINE_TAGS:
            reader.end_line()
        if closing:
            reader.close(tag)
        elif tag and tag not in _VOID_TAGS and tag not in _NON_TEXT_TAGS:
            reader.open(tag, attributes)
    reader.end_line()
    return reader.lines


def _tokenize(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each text segment with the next tag's closing slash, name and attributes (all empty for a comment)."""
    position = 0
    while match := _MARKUP.search(page, position):
        closing, tag, attributes = match.groups("")
        tag = tag.lower()
        yield page[position : match.start()], closing, tag, attributes
        position = match.end()
        if tag in _NON_TEXT_TAGS and not closing and not attributes.endswith("/"):
            position = _END_TAG_PATTERNS[tag].search(page, position).start()
    yield page[position:], "", "", ""


class _LineReader:
    """Tracks the stack of open elements and collects the text between block boundaries into lines."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", "", PAGE, 0, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _Element]] = []
        self._furniture_count = 0
        self._depth = 0

    def add_text(self, text: str) -> None:
        self._pieces.append((_decode_entities(text), self._open[-1]))

    def end_line(self) -> None:
        segments, self._pieces = self._pieces, []
        visible = [element for text, element in segments if text.strip()]
        if visible:
            # Drop inline boilerplate, such as an ad or counter, that is embedded in other text.
            outer = min(visible, key=lambda element: element.furniture)
            text = " ".join(
                "".join(
                    text
                    for text, element in segments
                    if element.furniture <= outer.furniture
                ).split()
            )
            is_link = all(element.in_link for element in visible)
            self.lines.append(
                Line(
                    text, outer.block, outer.zone, outer.furniture, is_link, self._depth
                )
            )
            self._depth = len(self._open)

    def open(self, tag: str, attributes: str) -> None:
        block = self._open[-1].block
        if tag not in _INLINE_TAGS and (
            block == "p" or block == tag and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            self.close(block)
        parent = self._open[-1]
        keywords, is_hidden = (
            _parse_attribute_hints(attributes)
            if attributes and tag not in ("html", "body", "main")
            else (set(), False)
        )
        zone = (
            ARTICLE
            if tag == "article"
            else max(parent.zone, MAIN if tag == "main" else PAGE)
        )
        is_header = zone != ARTICLE and (tag == "header" or keywords & _HEADER_WORDS)
        boilerplate_id = parent.furniture
        if (
            is_hidden
            or is_header
            or tag in _BOILERPLATE_TAGS
            or keywords & _BOILERPLATE_WORDS
        ):
            boilerplate_id = self._furniture_count = self._furniture_count + 1
        block = parent.block if tag in _INLINE_TAGS else tag
        self._open.append(
            _Element(tag, block, zone, boilerplate_id, parent.in_link or tag == "a")
        )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
        self._depth = min(self._depth, len(self._open))


def _parse_attribute_hints(attributes: str) -> tuple[set[str], bool]:
    """Return the keywords in an element's class, id and role, and whether the element is hidden."""
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return set(_NAME_WORD.findall(names)), is_hidden


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Python won't parse integers with thousands of digits. Truncating to eight is safe: it is still out of range.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
