"""Parse HTML, including malformed markup, into a tree of block elements and their text blocks."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tags grouped by their role in text extraction. All other tags are treated as inline.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside center details dialog div dl fieldset figure footer form header hgroup"
    " main menu nav ol section summary table tbody td tfoot th thead ul".split()
)
IGNORED_TAGS = frozenset(
    "script style title textarea noscript template iframe svg select button object canvas".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter"
    " notice pagination popup promo related share sidebar social sponsor sponsored"
    " subscribe".split()
)

# Maps each start tag to the elements it implicitly closes (their end tags are optional).
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "tr": ("td", "th", "tr"),
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), ("td", "th"))

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL,
)
_SELECTOR_ATTRIBUTE_RE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_HIDDEN_RE = re.compile(
    r"""(?:[^"']|"[^"]*+"|'[^']*+')*?\shidden\b|.*?display:\s*none""", re.DOTALL
)
# Eight digits already exceed the Unicode range, and int() rejects inputs with thousands of digits.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CLOSING_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in IGNORED_TAGS
}


@dataclass(slots=True, eq=False)
class Element:
    """A block element. Elements with the same DOM path across a site's pages share a ``node``."""

    node: int
    tag: str
    parent: "Element | None" = None
    is_named: bool = False
    is_furniture: bool = False
    in_article: bool = False
    style: list[str] = field(default_factory=list)


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    is_link: bool


class Layout:
    """A parsed page: ``elements`` (parents first) and text ``blocks`` in document order."""

    def __init__(self, html: str, site: int):
        self.elements = [Element(site, "")]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._siblings: Counter[tuple[Element, str]] = Counter()
        self._read(_LONG_CHAR_REF_RE.sub(r"&#\1", html))

    def _read(self, html: str) -> None:
        position = 0
        fragments = []
        in_link = False
        has_plain_text = False
        while position <= len(html):
            markup = _MARKUP_RE.search(html, position)
            start, end = markup.span() if markup else (len(html), len(html) + 1)
            if start > position:
                fragments.append(unescape(html[position:start]))
                has_plain_text = has_plain_text or not (
                    in_link or fragments[-1].isspace()
                )
            position = end
            closing, tag, attributes = markup.groups("") if markup else ("/", "p", "")
            tag = tag.lower()
            if tag in BLOCK_TAGS or tag == "hr":
                if fragments and (text := " ".join("".join(fragments).split())):
                    self.blocks.append(Block(self._current, text, not has_plain_text))
                fragments, has_plain_text = [], False
                if closing:
                    self._close(tag)
                elif tag != "hr":
                    self._start(tag, attributes.lower())
            elif tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br":
                fragments.append(" ")
            elif tag in IGNORED_TAGS and not closing and not attributes.endswith("/"):
                position = _CLOSING_TAG_PATTERNS[tag].search(html, position).end()

    def _start(self, tag: str, attributes: str) -> None:
        while self._current.tag == "p" or self._current.tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._close(self._current.tag)
        parent = self._current
        keywords = _attribute_keywords(attributes) if attributes else []
        selector = ".".join([tag, *keywords])
        parent.style.append(selector)
        # Prose siblings with the same selector share a node; containers are also keyed by position.
        if tag not in PROSE_TAGS:
            self._siblings[parent, selector] += 1
            selector = f"{selector} {self._siblings[parent, selector]}"
        is_boilerplate = (
            (tag in BOILERPLATE_TAGS and not (tag == "header" and parent.in_article))
            or not BOILERPLATE_KEYWORDS.isdisjoint(keywords)
            or bool(attributes and _HIDDEN_RE.match(attributes))
        )
        node_id = xxhash.xxh3_64_intdigest(f"{parent.node} {selector}") >> 1
        in_article = parent.in_article or tag in ("article", "main")
        self._current = Element(
            node_id, tag, parent, bool(keywords), is_boilerplate, in_article
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1


def _attribute_keywords(attributes: str) -> list[str]:
    """Extract keywords from class, id and role, skipping state names such as ``has-sidebar``."""
    names = " ".join(
        value.strip("\"'") for value in _SELECTOR_ATTRIBUTE_RE.findall(attributes)
    )
    return re.findall("[a-z]+", re.sub(r"(?<!\S)(?:has|is|no|with)[-_]\S*", "", names))
