"""Parse possibly malformed HTML into a tree of layout blocks and their lines of text."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

# Tree depth is capped, as in browsers: text in deeper blocks is assigned to the enclosing block.
# Boilerplate (page chrome) and hidden elements are recognised at any depth.
MAX_DEPTH = 120
PROSE = "#prose"


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Layout elements, prose elements, and void elements (which have no end tag).
_LAYOUT_TAGS = _word_set(
    "article aside center details dialog div fieldset footer form h1 header hgroup main menu nav "
    "section table tbody td tfoot th thead tr"
)
_PROSE_TAGS = _word_set(
    "address blockquote caption dd dl dt figcaption figure h2 h3 h4 h5 h6 li ol p pre summary ul"
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_BLOCK_TAGS = _LAYOUT_TAGS | _PROSE_TAGS
_HEADING_TAGS = _word_set("h1 h2 h3 h4 h5 h6")
_IGNORED_TAGS = _word_set("html head body")
_INVISIBLE_TAGS = _word_set(
    "audio button canvas datalist object select svg template video"
)
# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": _word_set("li"),
    "dd": _word_set("dd dt"),
    "dt": _word_set("dd dt"),
    "td": _word_set("td th"),
    "th": _word_set("td th"),
    "tr": _word_set("td th tr"),
    **dict.fromkeys(("p", *_HEADING_TAGS), _HEADING_TAGS),
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _word_set("aside dialog footer form menu nav")
_ALWAYS_BOILERPLATE_TAGS = _word_set("aside footer nav")
_BOILERPLATE_WORDS = _word_set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sharing sidebar "
    "social sponsor sponsored subscribe"
)
# A class such as "has-sidebar" describes the layout or the topic, not the element itself.
_QUALIFIERS = _word_set("category has no tag with without")

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*>?""",
    re.I | re.S | re.X | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Numbers this long are not valid code points and can exceed Python's integer parsing limit.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Block:
    """A tree node for a layout element or a run of consecutive plain paragraphs and lists."""

    tag: str
    label: str
    chrome: bool = False
    article_prose: bool = False
    children: list["Block"] = field(default_factory=list)


class Line(NamedTuple):
    """The text between two block boundaries, with its count of non-link characters."""

    block: Block
    text: str
    unlinked: int


class Page(NamedTuple):
    """A page's block tree and its visible lines in document order."""

    root: Block
    lines: list[Line]


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    hidden: bool
    # The tag of the nearest block or invisible element, which may be this one.
    scope: str


def _parse_attributes(attributes: str) -> tuple[str, set[str], bool]:
    """Return an element's name without digits, its class/id/role keywords, and a hidden flag."""
    values = {
        key.lower(): value.strip("\"'") for key, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    name_tokens = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in names
    ]
    keywords = {
        word
        for tokens in name_tokens
        if _QUALIFIERS.isdisjoint(tokens)
        for word in tokens
    }
    is_hidden = (
        "hidden" in values or _HIDING_STYLE.search(values.get("style", "")) is not None
    )
    return "-".join(name_tokens[0]) if name_tokens else "", keywords, is_hidden


class _TreeBuilder:
    def __init__(self) -> None:
        self.page = Page(Block("", ""), [])
        self._stack = [_OpenElement("", self.page.root, False, "")]
        self._open = Counter()
        # Number of outermost open elements known to contain an article.
        self._frames = 0
        self._pending: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if raw and not self._stack[-1].hidden:
            if "&" in raw:
                raw = html.unescape(_OVERLONG_REFERENCE.sub("�", raw))
            self._pending.append(raw)
            self._linked += len(raw) if self._open["a"] else 0

    def end_line(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                non_link_chars = max(len(text) - self._linked, 0)
                self.page.lines.append(
                    Line(self._stack[-1].block, text, non_link_chars)
                )
            self._pending, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            while (
                open_scope := self._stack[-1].scope
            ) == "p" or open_scope in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(open_scope)
        elif tag in ("br", "hr"):
            self.end_line()
        elif tag == "a":
            self.end("a")
        is_empty = tag in _VOID_TAGS or (
            tag in _INVISIBLE_TAGS and attributes.endswith("/")
        )
        if is_empty or tag in _IGNORED_TAGS:
            return
        name, keywords, is_hidden = (
            _parse_attributes(attributes) if attributes else ("", set(), False)
        )
        is_boilerplate = self._is_chrome(tag, keywords)
        parent = self._stack[-1]
        if tag in _BLOCK_TAGS:
            block = self._add_block(tag, name, is_boilerplate)
        else:
            block = parent.block
            is_hidden = is_hidden or is_boilerplate or tag in _INVISIBLE_TAGS
            # Formatting-only tags are not tracked, so unclosed ones are harmless.
            if not (is_hidden or tag in ("a", "code") or self._open[tag]):
                return
        scope = tag if tag in _BLOCK_TAGS or tag in _INVISIBLE_TAGS else parent.scope
        self._stack.append(_OpenElement(tag, block, is_hidden or parent.hidden, scope))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        # An inline end tag cannot close elements outside its enclosing block.
        while self._open[tag] and (tag in _BLOCK_TAGS or self._may_close(tag)):
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1
            self._frames = min(self._frames, len(self._stack))
            if closed_tag == tag:
                break

    def _may_close(self, tag: str) -> bool:
        return tag in _INVISIBLE_TAGS or self._stack[-1].tag not in _BLOCK_TAGS

    def _is_chrome(self, tag: str, keywords: set[str]) -> bool:
        if self._open["pre"] or self._open["code"]:
            return False
        if tag == "header" or "header" in keywords:
            return not (self._open["article"] or self._open["main"] or tag == "h1")
        return tag in _BOILERPLATE_TAGS or not _BOILERPLATE_WORDS.isdisjoint(keywords)

    def _add_block(self, tag: str, name: str, is_boilerplate: bool) -> Block:
        if tag == "main" or (tag == "h1" and self._open["article"]):
            # A form or "sidebar-layout" that wraps the article is a container, not boilerplate.
            is_boilerplate = False
            for ancestor in self._stack[self._frames :]:
                ancestor.block.chrome &= ancestor.block.tag in _ALWAYS_BOILERPLATE_TAGS
            self._frames = len(self._stack)
        parent = self._stack[-1].block
        if len(self._stack) > MAX_DEPTH:
            if not is_boilerplate or (
                parent.chrome and parent.tag in _ALWAYS_BOILERPLATE_TAGS
            ):
                return parent
            parent = self._stack[MAX_DEPTH].block
        if tag in _PROSE_TAGS and not is_boilerplate:
            if parent.tag == PROSE:
                return parent
            if not parent.children or parent.children[-1].tag != PROSE:
                parent.children.append(
                    Block(PROSE, PROSE, article_prose=self._open["article"] > 0)
                )
            return parent.children[-1]
        parent.children.append(Block(tag, f"{tag}.{name}", is_boilerplate))
        return parent.children[-1]


def parse_page(source: str) -> Page:
    """Parse any string as HTML, skipping scripts, styles, comments, controls and hidden elements."""
    builder, offset = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(source):
        builder.text(source[offset : markup.start()])
        offset = markup.end()
        _, closing, tag, attributes = markup.groups()
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.text(source[offset:])
    builder.end_line()
    return builder.page
