"""Parse an HTML page into text lines with markup metadata. Malformed HTML is handled as a browser would."""

import html
import re
from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>])[^>]*+>?
      (?P<content>.*?)(?:</(?P=raw)\s*>|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
    | <[!?/][^>]*+>?
    | (?P<text>(?:[^<]++|<(?![a-z!?/]))++)""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Ignore modifier and topic names such as ``has-sidebar``, and generated names such as ``x9ad3``.
_IGNORED_HINTS = re.compile(
    r"(?<![a-z])(?:has|no|with|without|category|tag)[-_]\S*|(?<![a-z\d])[a-z]*+\d++[a-z][a-z\d]*"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_GROUP_TAGS = frozenset("dl figure ol table tbody tfoot thead tr ul".split())
_CONTAINER_TAGS = frozenset(
    "address article aside body center details dialog div fieldset footer form header hgroup html main menu nav "
    "section summary td".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _GROUP_TAGS | _CONTAINER_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist noscript object option select svg template video".split()
)

# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
} | {"tr": ("td", "th", "tr")}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot "
    "footer gdpr header masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)

# Headings that mark the rest of their container as boilerplate.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|responses)(?: \(\d+\))?:?|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)


class Line(NamedTuple):
    """The text of one block. ``style`` is its tag and class, and ``box`` is the index of its container."""

    text: str
    style: str
    box: int
    is_furniture: bool
    is_links: bool

    @property
    def is_plain_prose(self) -> bool:
        return self.style in _PROSE_TAGS

    @property
    def is_heading(self) -> bool:
        return self.style.partition(".")[0] in _HEADING_TAGS

    @property
    def is_headline(self) -> bool:
        return self.style.partition(".")[0] == "h1"


class Container(NamedTuple):
    """An element that groups blocks and spans the line range ``[first, end)``."""

    style: str
    parent: int
    first: int
    end: int
    is_article: bool


class Outline(NamedTuple):
    title: str
    lines: list[Line]
    boxes: list[Container]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    style: str
    parent: "_Element | None"
    first: int
    end: int = 0
    box: int = 0
    unread: bool = False
    in_link: bool = False
    is_furniture: bool = False
    is_header: bool = False
    is_article: bool = False


class _OutlineParser:
    """Tracks the stack of open elements and emits a line at each block boundary."""

    def __init__(self) -> None:
        root = _Element("", "", None, 0)
        self.open = [root]
        self.open_blocks = [root]
        self.open_tags = Counter()
        self.blocks, self.boxes = [root], [root]
        self.lines: list[tuple[str, _Element, bool]] = []
        self.fragments: list[str] = []
        self.linked = 0

    def text(self, fragment: str) -> None:
        if not self.open[-1].unread:
            self.fragments.append(html.unescape(fragment))
            self.linked += len(fragment.strip()) if self.open[-1].in_link else 0

    def end_line(self) -> None:
        if self.fragments:
            if text := " ".join("".join(self.fragments).split()):
                block = self.open_blocks[-1]
                self.lines.append(
                    (text, block, 3 * self.linked > 2 * len(text) and block.tag != "h1")
                )
            self.fragments, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or (tag in _SKIPPED_TAGS and attributes.endswith("/")):
            if tag in ("br", "hr"):
                self.end_line()
            return
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                open_tag := self.open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.finish(open_tag)
        parent = self.open[-1]
        block = self.open_blocks[-1]
        element = _Element(
            tag, tag, block, len(self.lines), box=block.box, in_link=parent.in_link
        )
        element.unread = parent.unread or tag in _SKIPPED_TAGS
        element.is_furniture, element.is_header = (
            tag in _BOILERPLATE_TAGS,
            tag == "header",
        )
        element.is_article = tag == "article"
        if attributes and tag not in ("html", "body"):
            _parse_attributes(element, attributes)
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in _BLOCK_TAGS:
            self.open_blocks.append(element)
            self.blocks.append(element)
        if tag in _CONTAINER_TAGS:
            element.box = len(self.boxes)
            self.boxes.append(element)

    def finish(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.open.pop().tag
            self.open_tags[closed_tag] -= 1
            if closed_tag in _BLOCK_TAGS:
                self.end_line()
                self.open_blocks.pop().end = len(self.lines)


def _parse_attributes(element: _Element, source: str) -> None:
    attrs = {
        name.lower(): value.strip("\"'") for name, value in _ATTRIBUTE.findall(source)
    }
    labels = f"{attrs.get('class', '')} {attrs.get('id', '')} {attrs.get('role', '')}"
    hints = _BOILERPLATE_NAMES.intersection(
        map(str.lower, _NAME_PART.findall(_IGNORED_HINTS.sub("", labels)))
    )
    if name := attrs.get("class") or (
        attrs.get("id", "").rstrip("0123456789") if element.tag == "div" else ""
    ):
        element.style += f".{name}"
    element.in_link |= element.tag == "a" and "href" in attrs
    element.is_furniture |= bool(hints)
    element.is_header |= hints == {"header"}
    element.is_article |= (
        attrs.get("role") == "article" or attrs.get("itemprop") == "articleBody"
    )
    hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    )
    element.unread |= bool(hidden or (hints and element.tag not in _BLOCK_TAGS))


def _find_boilerplate(parser: _OutlineParser) -> set[_Element]:
    """Return the blocks marked as boilerplate (menus, ads, comments, etc.) and their descendants.

    A marked block is treated as a content wrapper instead if it contains an ``h1`` and either is an article element
    or holds most of the page's text (e.g. a form around the whole body). So is an unclosed header that holds most of
    the text. Headings inside a header are kept, since an article may have its own header.
    """
    char_offsets = [0, *accumulate(len(text) for text, _, _ in parser.lines)]
    h1_counts = [0, *accumulate(block.tag == "h1" for _, block, _ in parser.lines)]
    unclosed_blocks = set(parser.open_blocks)

    def is_content_wrapper(block: _Element) -> bool:
        has_most_text = (
            2 * (char_offsets[block.end] - char_offsets[block.first]) > char_offsets[-1]
        )
        if block.is_header:
            return has_most_text and block in unclosed_blocks
        return h1_counts[block.end] > h1_counts[block.first] and (
            has_most_text or block.tag in ("article", "main")
        )

    def is_boilerplate_heading(block: _Element) -> bool:
        is_subheading = (
            block.tag in _HEADING_TAGS and block.tag != "h1" and block.first < block.end
        )
        return is_subheading and bool(
            _BOILERPLATE_HEADING.fullmatch(parser.lines[block.first][0])
        )

    boilerplate = set()
    in_header = set()
    flagged_parents = set()
    for block in parser.blocks:
        if is_boilerplate_heading(block):
            flagged_parents.add(block.parent)
        is_boilerplate = block.is_furniture and not is_content_wrapper(block)
        if (
            block.parent in boilerplate
            or block.parent in flagged_parents
            or (is_boilerplate and not block.is_header)
        ):
            boilerplate.add(block)
        elif block.parent in in_header or is_boilerplate:
            in_header.add(block)
    return boilerplate | {
        block for block in in_header if block.tag not in _HEADING_TAGS
    }


def _find_container_index(block: _Element) -> int:
    """Return a block's container index. Single-line containers count as paragraphs, even inside plain wrapper divs."""
    if not block.parent or block.end - block.first > 1 or block.is_article:
        return block.box
    ancestor = block.parent
    while (
        ancestor.style == "div"
        and ancestor.end - ancestor.first == 1
        and not ancestor.is_article
    ):
        ancestor = ancestor.parent
    return ancestor.box


def outline(page: str) -> Outline:
    """Extract a page's visible lines in order, decoding character references and collapsing whitespace."""
    parser, title = _OutlineParser(), ""
    for raw, content, end, tag, attributes, text in map(
        re.Match.groups, _TOKEN.finditer(page)
    ):
        if text:
            parser.text(text)
        elif end:
            parser.finish(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw and raw.lower() == "title":
            title = title or content.strip()
    parser.end_line()
    for block in parser.open_blocks:
        block.end = len(parser.lines)
    boilerplate = _find_boilerplate(parser)
    lines = [
        Line(
            text,
            block.style,
            _find_container_index(block),
            block in boilerplate,
            is_links,
        )
        for text, block, is_links in parser.lines
    ]
    containers = [
        Container(
            elem.style,
            (elem.parent or elem).box,
            elem.first,
            elem.end,
            elem.is_article and elem not in boilerplate,
        )
        for elem in parser.boxes
    ]
    return Outline(title, lines, containers)
