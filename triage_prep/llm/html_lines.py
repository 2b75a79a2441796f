"""Parse an HTML page into lines of text and classify each line by its markup."""

import re
import zlib
from collections import Counter
from html import unescape
from typing import NamedTuple

# Line roles: boilerplate, text in a generic container, paragraph text, or the headline.
FURNITURE, LOOSE, PROSE, TITLE = range(4)

# HTML tags, grouped by how they affect text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre caption figcaption td th".split()
)
_CONTAINER_TAGS = frozenset("html body main article section div center form td".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside dialog".split())
_CONTROL_TAGS = frozenset(
    "button select label svg noscript template object video audio canvas".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl table tr figure fieldset details summary address br hr".split()
)
_BLOCK_TAGS = (
    _PROSE_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS | _GROUPING_TAGS | {"hgroup"}
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dt dd tr td th".split())
_NON_BOILERPLATE_TAGS = frozenset("html body main h1".split())

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?:
        ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|complementary|consent|contentinfo
        |cookies?|dialog|footer|header|masthead|menu|modal|nav|navbar|navigation|newsletter|notice
        |pagination|popup|promo|related|replies|reply|share|sidebar|social|sponsored|sponsor
        |subscribe|widget
    )(?![a-z])""",
    re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# Python rejects integer strings with thousands of digits. Truncating to eight is safe, as that
# already exceeds the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# Matches text, a comment, a non-content element, a tag, or a declaration. Unclosed constructs
# extend to the end of the page, as in a browser, so no input causes quadratic matching time.
_TOKEN = re.compile(
    r"""([^<]+|<(?![a-zA-Z/!?]))
    | <!--.*?(?:-->|\Z)
    | <((?i:script|style|title|textarea|iframe))(?=[\s/>]).*?(?:</(?i:\2)\s*>|\Z)
    | <(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
    | <[^>]*+(?:>|\Z)""",
    re.VERBOSE | re.DOTALL,
)


class Line(NamedTuple):
    text: str
    role: int
    # Hash shared by lines in the same ``<article>`` or under the same path of container elements.
    container: int
    in_article: bool


class _ElementContext(NamedTuple):
    """Parser state for the text inside an open element."""

    tag: str = ""
    block: str = ""
    container: int = 0
    in_article: bool = False
    furniture: bool = False
    # Index in ``_LineParser.suspects`` of the innermost suspected boilerplate element.
    suspect: int = 0


def read_lines(html: str) -> list[Line]:
    """Return non-empty text blocks in order, with entities decoded and whitespace collapsed."""
    parser = _LineParser()
    for text, _, closing, tag, attributes in _TOKEN.findall(html):
        if text:
            parser.add_text(text)
        elif closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    return parser.finish()


class _LineParser:
    def __init__(self):
        self.scopes = [_ElementContext()]
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.unlinked = False
        self.text_scope = self.scopes[0]
        self.lines: list[tuple[str, bool, _ElementContext]] = []
        # For each suspected boilerplate element, the index of the enclosing one. An element that
        # contains ``<h1>`` or ``<main>`` is only a page wrapper, so it is added to ``cleared``.
        self.suspects = [0]
        self.cleared = {0}

    def add_text(self, text: str) -> None:
        scope = self.scopes[-1]
        if scope.block == "control":
            return
        self.pieces.append(
            unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "#" in text else text)
        )
        if not text.isspace():
            self.text_scope = scope
            if not self.unlinked and not self.open_tags["a"]:
                self.unlinked = any(map(str.isalnum, self.pieces[-1]))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            block = self.scopes[-1].block
            if (
                block == "p"
                and tag != "br"
                or block == tag
                and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self.close(block)
        if tag in _VOID_TAGS or _is_empty_inline(tag, attributes):
            return
        self.scopes.append(self.scope_inside(self.scopes[-1], tag, attributes))
        self.open_tags[tag] += 1
        suspect_index = self.scopes[-1].suspect
        while tag in ("h1", "main") and suspect_index not in self.cleared:
            self.cleared.add(suspect_index)
            suspect_index = self.suspects[suspect_index]

    def scope_inside(
        self, parent: _ElementContext, tag: str, attributes: str
    ) -> _ElementContext:
        _, block, container, in_article, is_boilerplate, suspect_index = parent
        classes, has_boilerplate_name, hidden = (
            _parse_attributes(attributes) if attributes else ("", False, False)
        )
        has_boilerplate_name = has_boilerplate_name and tag not in _NON_BOILERPLATE_TAGS
        if (
            block == "control"
            or tag in _CONTROL_TAGS
            or hidden
            or has_boilerplate_name
            and tag not in _BLOCK_TAGS
        ):
            return _ElementContext(tag, "control")
        is_content_header = tag == "header" and (
            in_article or self.open_tags["main"] > 0
        )
        if has_boilerplate_name or is_content_header or tag == "form":
            self.suspects.append(suspect_index)
            suspect_index = len(self.suspects) - 1
        is_comment = tag == "article" and in_article
        is_boilerplate |= is_comment or (
            tag in _BOILERPLATE_TAGS and not is_content_header
        )
        if tag == "article" and not in_article:
            container = zlib.crc32(b"%d" % len(self.lines), container)
            in_article = True
        elif tag in _CONTAINER_TAGS and not in_article:
            container = zlib.crc32(f"/{tag}.{classes}".encode(), container)
        block = tag if tag in _BLOCK_TAGS else block
        return _ElementContext(
            tag, block, container, in_article, is_boilerplate, suspect_index
        )

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        closed_tag = ""
        while closed_tag != tag and self.open_tags[tag]:
            closed_tag = self.scopes.pop().tag
            self.open_tags[closed_tag] -= 1

    def end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.lines.append((text, self.unlinked, self.text_scope))
            self.pieces, self.unlinked = [], False

    def finish(self) -> list[Line]:
        self.end_line()
        return [
            Line(
                text,
                self.role(text, has_unlinked_text, scope),
                scope.container,
                scope.in_article,
            )
            for text, has_unlinked_text, scope in self.lines
        ]

    def role(self, text: str, has_unlinked_text: bool, scope: _ElementContext) -> int:
        if scope.furniture or scope.suspect not in self.cleared:
            return FURNITURE
        if scope.block == "h1":
            return TITLE
        if not has_unlinked_text and any(map(str.isalnum, text)):
            return LOOSE if scope.in_article else FURNITURE
        return (
            PROSE if scope.block in _PROSE_TAGS or scope.block == "article" else LOOSE
        )


def _is_empty_inline(tag: str, attributes: str) -> bool:
    """Return whether an element is a self-closing inline tag or an anchor without ``href``."""
    if tag == "a":
        return "href" not in attributes.lower()
    return tag not in _BLOCK_TAGS and attributes.endswith("/")


def _parse_attributes(attributes: str) -> tuple[str, bool, bool]:
    """Return an element's classes, whether it has a boilerplate name, and whether it is hidden."""
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role"))
    hidden = "hidden" in values or _HIDDEN_STYLE.search(values.get("style", ""))
    return values.get("class", ""), bool(_BOILERPLATE_NAMES.search(names)), bool(hidden)
