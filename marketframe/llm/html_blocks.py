"""Split a web page into text blocks, each annotated with features derived from its markup.

Crawled pages are often malformed, so the parser never fails and runs in linear time on any input.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(script|style|title|textarea)(?=[\s/>])[^>]*+(?<!/)> .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,}+;?")
# Match letters with an optional numeric suffix, but not those inside a generated name such as `3ad4f21`.
_NAME_PART = re.compile(r"(?<![A-Za-z0-9])([A-Za-z]++)[0-9]*+(?![A-Za-z])")
_CAMEL_CASE_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]")

# HTML elements grouped by their role in a page.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINERS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
_PARAGRAPHS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure hr li ol p pre summary table th tr ul".split()
)
_BLOCKS = HEADINGS | _CONTAINERS | _PARAGRAPHS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_ENDED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog fieldset footer form iframe menu nav noscript object select svg template
    video""".split()
)
# The ids of these elements are often derived from a heading, as in `market-share`.
_ANCHOR_TAGS = frozenset("a section span".split())

# Keywords in class, id and role attributes that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus footer gdpr menu
    modal nav navbar navigation newsletter notice outbrain pagination popup promo related replies reply respond
    search share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget""".split()
)
_HEADER_WORDS = frozenset("header masthead".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_REGION_WORDS = frozenset(
    """area articles bar block bottom box container left links list page panel posts reader right section site
    thread top user wrap wrapper""".split()
)
_LAYOUT_WORDS = _BOILERPLATE_WORDS | _HEADER_WORDS | _CONTENT_WORDS | _REGION_WORDS
# CSS classes for screen-reader-only text.
_HIDDEN_CLASSES = frozenset("screen-reader-text sr-only visually-hidden".split())
# A class such as `has-sidebar` or `tag-cookies` describes a state or a topic, not the element.
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")


class Zone(IntEnum):
    """How strongly the markup indicates that text is article content."""

    UNDECLARED = 0
    CONTENT = 1
    ARTICLE = 2


_ZONE_OF_ROLE = {
    "article": Zone.ARTICLE,
    "content": Zone.CONTENT,
    "article header": Zone.CONTENT,
}


class BoilerplateLevel(IntEnum):
    """How strongly the markup indicates that text is boilerplate."""

    NO = 0
    LIKELY = 1
    CERTAIN = 2
    UNSEEN = 3


@dataclass(frozen=True)
class Block:
    """A paragraph, heading, list item or table cell.

    Blocks in the same container element share `container`, and those in the same article element share `article`.
    `furniture` is the boilerplate level, and `widget` holds the tag and class of the innermost boilerplate element.
    """

    text: str
    link_density: float
    tag: str
    container: int
    article: int
    zone: Zone
    in_header: bool
    furniture: BoilerplateLevel
    widget: str

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_density)


class _Element(NamedTuple):
    """An open element and the context that its text inherits."""

    tag: str = ""
    block_tag: str = ""
    container: int = 0
    article: int = 0
    zone: Zone = Zone.UNDECLARED
    in_link: bool = False
    in_header: bool = False
    furniture: BoilerplateLevel = BoilerplateLevel.NO
    widget: str = ""


class BlockSplitter:
    """Splits pages into text blocks one page at a time, caching element classifications across pages."""

    def __init__(self) -> None:
        self._role_of = lru_cache(maxsize=4096)(_role_of)

    def split(self, page: str) -> list[Block]:
        """Return all visible text blocks in document order."""
        self._blocks: list[Block] = []
        self._open, self._open_tags = [_Element()], Counter()
        self._parts: list[str] = []
        self._around_text = self._open[0]
        self._linked, self._after_break = 0, False
        position = 0
        for markup in _MARKUP.finditer(page):
            if markup.start() > position:
                self._add_text(page[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes, position)
        self._add_text(page[position:])
        self._end_block()
        return self._blocks

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.furniture == BoilerplateLevel.UNSEEN:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._parts.append(text)
        self._around_text = element
        self._linked += element.in_link and len(" ".join(text.split()))
        self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            element = self._around_text
            context = (
                element.block_tag,
                element.container,
                element.article,
                element.zone,
                element.in_header,
            )
            self._blocks.append(
                Block(
                    text,
                    self._linked / len(text),
                    *context,
                    element.furniture,
                    element.widget,
                )
            )
        self._parts, self._linked, self._after_break = [], 0, False

    def _start(self, tag: str, attributes: str, position: int) -> None:
        if tag in _BLOCKS or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _BLOCKS and self._open[-1].block_tag == "p":
            self._close("p")
        if tag in _ENDED_BY_SIBLING and tag in (
            self._open[-1].tag,
            self._open[-1].block_tag,
        ):
            self._close(tag)
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith((" /", '"/', "'/"))
        ):
            return

        parent, (role, boilerplate_level, name) = self._open[-1], self._role_of(
            tag, attributes
        )
        zone = _ZONE_OF_ROLE.get(role, Zone.UNDECLARED)
        # In a code block, a class such as `comment` is syntax highlighting, not boilerplate.
        if (
            boilerplate_level == BoilerplateLevel.LIKELY
            and tag == "span"
            and (self._open_tags["pre"] or self._open_tags["code"])
        ):
            boilerplate_level = BoilerplateLevel.NO
        # Per the HTML standard, a nested article is a comment on the outer article.
        if zone == parent.zone == Zone.ARTICLE:
            boilerplate_level = max(boilerplate_level, BoilerplateLevel.LIKELY)
        if role == "header" and parent.zone == Zone.UNDECLARED:
            boilerplate_level = max(boilerplate_level, BoilerplateLevel.CERTAIN)
        # Inline boilerplate, such as a button, has no block of its own to classify, so drop its text.
        if boilerplate_level and tag not in _BLOCKS:
            boilerplate_level = BoilerplateLevel.UNSEEN
        self._open_tags[tag] += 1
        self._open.append(
            _Element(
                tag,
                tag if tag in _BLOCKS or tag in _BOILERPLATE_TAGS else parent.block_tag,
                position if tag in _CONTAINERS else parent.container,
                position if role == "article" else parent.article,
                max(zone, parent.zone) if tag in _BLOCKS else parent.zone,
                parent.in_link or role == "link",
                tag != "main"
                and (parent.in_header or role in ("header", "article header")),
                (
                    BoilerplateLevel.NO
                    if tag == "main"
                    else max(parent.furniture, boilerplate_level)
                ),
                name if boilerplate_level else parent.widget,
            )
        )

    def _close(self, tag: str) -> None:
        if tag in _BLOCKS:
            self._end_block()
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            if (
                self._open[-1].tag in _BLOCKS
                and tag not in _BLOCKS
                and tag not in _BOILERPLATE_TAGS
            ):
                return
            self._open_tags[self._open.pop().tag] -= 1


def _role_of(tag: str, attributes: str) -> tuple[str | None, BoilerplateLevel, str]:
    """Return an element's role (such as header, article, content or link), boilerplate level and name."""
    if tag in ("html", "body"):
        return None, BoilerplateLevel.NO, tag
    if tag == "main":
        return "content", BoilerplateLevel.NO, tag
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    style = values.get("style", "").lower().replace(" ", "")
    is_hidden = (
        "hidden" in values or "display:none" in style or "visibility:hidden" in style
    )
    if is_hidden or tag in _BOILERPLATE_TAGS and tag != "form":
        return (
            None,
            BoilerplateLevel.UNSEEN if is_hidden else BoilerplateLevel.CERTAIN,
            tag,
        )

    words = _tokenize_names(
        " ".join(values.get(name, "") for name in ("class", "role", "itemprop"))
    )
    id_words = _tokenize_names(values.get("id", ""))
    if tag not in HEADINGS and (tag not in _ANCHOR_TAGS or id_words <= _LAYOUT_WORDS):
        words |= id_words
    has_a11y_marker = values.get(
        "aria-hidden"
    ) == "true" or not _HIDDEN_CLASSES.isdisjoint(values.get("class", "").split())
    boilerplate_level = (
        BoilerplateLevel.LIKELY
        if tag == "form" or has_a11y_marker or words & _BOILERPLATE_WORDS
        else BoilerplateLevel.NO
    )
    name = f"{tag} {values.get('class', values.get('id', ''))}"
    if tag == "header" or words & _HEADER_WORDS:
        return (
            "article header" if words & _ARTICLE_WORDS else "header",
            boilerplate_level,
            name,
        )
    if tag == "a" and "href" in values:
        return "link", boilerplate_level, name
    return (
        (
            "article"
            if tag == "article"
            else "content" if words & _CONTENT_WORDS else None
        ),
        boilerplate_level,
        name,
    )


def _tokenize_names(names: str) -> set[str]:
    """Extract lowercase words from names such as `comment-list`, `commentList` and `sidebar2`."""
    words = set()
    for name in names.split():
        if name.lower().startswith(_DESCRIPTIVE_PREFIXES):
            continue
        for part in _NAME_PART.findall(name):
            subwords = [subword.lower() for subword in _CAMEL_CASE_WORD.findall(part)]
            if part.lower() in _LAYOUT_WORDS or min(map(len, subwords)) == 1:
                words.add(part.lower())
            elif not "-".join(subwords).startswith(_DESCRIPTIVE_PREFIXES):
                words.update(subwords)
    return words
