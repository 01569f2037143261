"""Parse an HTML page into text blocks, with content hints derived from the markup."""

import re
from collections import Counter
from dataclasses import dataclass, replace
from enum import Enum, auto
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that start and end a block.
BLOCK_TAGS = HEADINGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable page text.
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Elements, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    """alert alertdialog banner complementary contentinfo dialog menu menubar navigation
    search""".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright disclaimer foot footer gdpr masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo recommended related replies reply share sharing
    side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Stems that indicate boilerplate even inside a longer word, such as "commentlist".
BOILERPLATE_STEM_PATTERN = re.compile(
    "adsby|advert|comment(?!ary)|cookie|disqus|footer|newsletter|sidebar"
)
# Class or id keywords that indicate article content, including the article's own header.
CONTENT_WORDS = frozenset("article content entry post story".split())
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches a comment, declaration or tag. As in a browser, unterminated markup extends to the end of
# the page, which keeps the scan linear. Python's built-in parser is quadratic on such pages.
MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>?
    | <(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End tag patterns for raw text elements, whose content is not parsed as markup.
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea")
}
# Numeric character references that may be too long for Python to parse as integers.
OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,};?")


class ContentHint(Enum):
    """Content category inferred from an element's tag, role and attributes such as class and id."""

    NONE = auto()
    ARTICLE = auto()
    MAIN = auto()
    # Matches a content keyword, which is a weaker signal than an article tag or role.
    CONTENT = auto()
    # Either the site header or the article header.
    HEADER = auto()
    # A form or a boilerplate keyword match. Some pages wrap the whole article in one of these.
    SUSPECT = auto()
    FURNITURE = auto()


@dataclass(frozen=True)
class Region:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive)."""

    tag: str
    hint: ContentHint
    start: int
    end: int = 0

    @property
    def size(self) -> int:
        return self.end - self.start


@dataclass(frozen=True)
class Block:
    """Text between two block boundaries. ``link_density`` is the fraction of it inside links."""

    text: str
    tag: str
    link_density: float
    is_headline: bool


@dataclass(frozen=True)
class _Element:
    """An open element. ``block_depth`` is the stack index of the nearest block-level element."""

    tag: str
    region: Region | None = None
    block_depth: int = 0
    is_silent: bool = False
    is_link: bool = False


def parse_page(html: str) -> tuple[str, list[Block], list[Region]]:
    """Return the page title, blocks in document order, and non-empty regions, innermost first."""
    parser, position = _BlockParser(), 0
    html = OVERSIZED_CHARREF_PATTERN.sub(
        "\N{REPLACEMENT CHARACTER}", html
    ).removeprefix("\N{BYTE ORDER MARK}")
    while match := MARKUP_PATTERN.search(html, position):
        parser.text(unescape(html[position : match.start()]))
        tag = (match["tag"] or "").lower()
        position = match.end()
        if match["closes"]:
            parser.end_tag(tag)
        elif tag in RAW_TEXT_END_PATTERNS and not match["rest"].endswith("/"):
            position = RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
        elif tag:
            attrs = ATTRIBUTE_PATTERN.findall(match["rest"])
            parser.start_tag(
                tag, {name.lower(): value.strip("\"'") for name, value in attrs}
            )
            if tag in NON_TEXT_TAGS and match["rest"].endswith("/"):
                parser.end_tag(tag)
    parser.text(unescape(html[position:]))
    parser.close()
    return " ".join("".join(parser.title).split()), parser.blocks, parser.regions


def _classify_element(tag: str, attributes: dict[str, str]) -> ContentHint:
    role = attributes.get("role", "").lower()
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES:
        return ContentHint.FURNITURE
    if tag in ("html", "body"):
        return ContentHint.NONE
    # Ignore heading ids, which usually just repeat the heading text.
    element_id = "" if tag in HEADINGS else attributes.get("id", "")
    label = attributes.get("aria-label", "") if tag in ("div", "section") else ""
    names = " ".join(
        [attributes.get("class", ""), attributes.get("itemprop", ""), element_id, label]
    )
    words = {word.lower() for word in NAME_WORD_PATTERN.findall(names)}
    if (
        tag == "form"
        or words & BOILERPLATE_WORDS
        or BOILERPLATE_STEM_PATTERN.search(names.lower())
    ):
        return ContentHint.SUSPECT
    if "header" in (tag, *words) and tag not in HEADINGS and not words & CONTENT_WORDS:
        return ContentHint.HEADER
    if "article" in (tag, role):
        return ContentHint.ARTICLE
    if "main" in (tag, role):
        return ContentHint.MAIN
    return ContentHint.CONTENT if words & CONTENT_WORDS else ContentHint.NONE


class _BlockParser:
    """Builds blocks and regions from a stream of tag and text events, tracking open elements."""

    def __init__(self) -> None:
        self.title: list[str] = []
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "br":
            self._break_line()
        elif tag in BLOCK_TAGS and not self._stack[-1].is_silent:
            self._end_block()
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        if tag not in VOID_TAGS:
            self._push(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if self._open[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def text(self, data: str) -> None:
        element = self._stack[-1]
        if element.tag == "title" and not self._open["svg"]:
            self.title.append(data)
        elif not element.is_silent:
            self._pieces.append(data)
            self._after_break &= not data.strip()
            if element.is_link:
                self._linked += len("".join(data.split()))

    def close(self) -> None:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()

    def _break_line(self) -> None:
        """Treat a single line break as a space, and end the block on two consecutive breaks."""
        if self._after_break:
            self._end_block()
        self.text(" ")
        self._after_break = True

    def _close_implied(self, tag: str) -> None:
        tags_to_close = IMPLIED_END_TAGS.get(tag, ())
        while (enclosing := self._enclosing_tag()) == "p" or enclosing in tags_to_close:
            self.end_tag(enclosing)

    def _enclosing_tag(self) -> str:
        return self._stack[self._stack[-1].block_depth].tag

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        hint = _classify_element(tag, attributes)
        region = Region(tag, hint, len(self.blocks)) if tag in BLOCK_TAGS else None
        is_hidden = "hidden" in attributes or bool(
            HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        # Syntax highlighting uses classes such as "comment", which do not indicate boilerplate.
        in_code = self._open["pre"] or self._open["code"]
        is_inline_boilerplate = hint in (
            ContentHint.FURNITURE,
            ContentHint.SUSPECT,
        ) and not (region or in_code)
        self._stack.append(
            _Element(
                tag,
                region,
                (
                    len(self._stack)
                    if region or tag in NON_TEXT_TAGS
                    else parent.block_depth
                ),
                parent.is_silent
                or tag in NON_TEXT_TAGS
                or is_hidden
                or is_inline_boilerplate,
                parent.is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open[tag] += 1

    def _pop(self) -> str:
        element = self._stack[-1]
        if element.region and not element.is_silent:
            self._end_block()
            if len(self.blocks) > element.region.start:
                self.regions.append(replace(element.region, end=len(self.blocks)))
        self._stack.pop()
        self._open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text, tag = " ".join(words), self._enclosing_tag()
            link_density = self._linked / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, tag, link_density, is_headline=tag == "h1"))
        self._pieces, self._linked, self._after_break = [], 0, False
