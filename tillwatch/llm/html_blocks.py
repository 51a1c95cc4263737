"""Parse the visible text of a web page into blocks, each labelled with a role derived from its markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Block roles declared by markup: none, main section, article content and boilerplate.
UNDECLARED, MAIN, CONTENT, FRAME = range(4)

# HTML tag names, grouped by how the parser handles them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg template video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CLOSED_BY_SIBLING = frozenset("dd dt li td th tr".split())

# Keywords in a class, id or role that indicate boilerplate, and attributes that hide an element.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# A class, id or role whose first word is one of these is boilerplate regardless of what follows.
_BOILERPLATE_PREFIXES = frozenset("ad ads advert comment comments cookie".split())
_HIDDEN_ATTR_RE = re.compile(
    r"""(?:^|\s)hidden(?:=|\s*/?$|\s+[\w-]+=)|display\s*:\s*none|aria-hidden=["']?true"""
)
_NAME_ATTR_RE = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""")
# Names such as `has-sidebar` describe a wrapper, not a sidebar.
_NAME_WORD_RE = re.compile(r"\b(?:has|no|with)[-_][\w-]+|[a-z]+")
# An undeclared block with at least this link density is a menu, unless it is a heading.
_MENU_LINK_DENSITY = 0.7
# Minimum word count, and fraction of non-boilerplate words, for an element without an article to count as a wrapper.
_WRAPPER_WORDS, _WRAPPER_SHARE = 20, 0.7

_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*+"[^"]*"|=\s*+'[^']*'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*>?)""",
    re.S,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.I) for tag in _NON_RENDERED_TAGS
}
_OVERLONG_CHARREF_RE = re.compile(r"&#\d{100,};?")


class Block(NamedTuple):
    """A block of text, such as a paragraph, heading or list item, with its element and declared role."""

    text: str
    element: str
    role: int


class _OpenElement(NamedTuple):
    """An entry on the open-element stack: tag name, nearest block element (possibly itself), role and scope.

    Each element with only a boilerplate hint starts a new scope. Scope IDs follow document order; the root scope is 0.
    """

    name: str
    element: str
    role: int
    scope: int


def _classify_element(
    tag: str, attributes: str, parent_role: int, in_article: bool
) -> tuple[int, bool]:
    """Return an element's role and whether it has a boilerplate hint.

    Hints are inconclusive: `sidebar` is boilerplate, but `sidebar-right` may name a layout and a form may wrap a page.
    """
    if tag in ("html", "body"):
        return parent_role, False
    if (
        tag in _BOILERPLATE_TAGS
        or tag == "header"
        and not in_article
        or attributes
        and _HIDDEN_ATTR_RE.search(attributes)
    ):
        return FRAME, False
    if tag == "main":
        return CONTENT if parent_role == CONTENT else MAIN, False
    has_hint = tag == "form"
    for attr_value in (
        " ".join(_NAME_ATTR_RE.findall(attributes)).split() if attributes else ()
    ):
        words = _NAME_WORD_RE.findall(attr_value)
        is_keyword = [
            word in _BOILERPLATE_KEYWORDS or word == "header" and not in_article
            for word in words
        ]
        if words and (
            all(is_keyword) or words[0] in _BOILERPLATE_PREFIXES and tag != "article"
        ):
            return FRAME, False
        has_hint |= any(is_keyword)
    if tag == "article" and parent_role != FRAME:
        return CONTENT, False
    return parent_role, has_hint and tag in _BLOCK_TAGS


class _BlockParser:
    """Tracks open elements and collects text into blocks, tolerating missing and unmatched end tags."""

    def __init__(self):
        self._found: list[tuple[Block, int]] = []
        self._outer_scopes = [0]
        self._open = [_OpenElement("", "body", UNDECLARED, 0)]
        self._open_counts: Counter = Counter()
        self._parts: tuple[list[str], ...] = ([], [], [], [])
        self._linked_chars = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._parts[self._open[-1].role].append(text)
        if (
            self._open_counts["a"]
            and self._open[-1].role == UNDECLARED
            and self._open[-1].element not in _HEADING_TAGS
        ):
            self._linked_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            if tag != "br":
                self.end("p")
            if tag in _CLOSED_BY_SIBLING and self._open[-1].element == tag:
                self.end(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            _, element, parent_role, scope = self._open[-1]
            role, has_hint = _classify_element(
                tag, attributes, parent_role, self._open_counts["article"] > 0
            )
            if has_hint:
                self._outer_scopes.append(scope)
                scope = len(self._outer_scopes) - 1
            self._open.append(
                _OpenElement(tag, tag if tag in _BLOCK_TAGS else element, role, scope)
            )
            self._open_counts[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while self._open_counts[tag] and closed_tag != tag:
            if self._open[-1].name in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().name
            self._open_counts[closed_tag] -= 1

    def end_block(self) -> None:
        for role, parts in enumerate(self._parts):
            if parts and (text := " ".join("".join(parts).split())):
                is_menu = (
                    role == UNDECLARED
                    and self._linked_chars >= _MENU_LINK_DENSITY * len(text)
                )
                _, element, _, scope = self._open[-1]
                self._found.append(
                    (Block(text, element, FRAME if is_menu else role), scope)
                )
            parts.clear()
        self._linked_chars = 0

    def blocks(self) -> list[Block]:
        """Return all blocks, marking hinted scopes as boilerplate unless they wrap the page's main text."""
        if len(self._outer_scopes) == 1:
            return [block for block, _ in self._found]
        declared_counts = self._words_by_scope(MAIN, CONTENT)
        wrapper_scopes = {
            scope := (
                self._article_scope(declared_counts)
                if declared_counts
                else self._dominant_scope()
            )
        }
        while scope:
            wrapper_scopes.add(scope := self._outer_scopes[scope])
        # An article in a hinted scope may be a teaser, so it must not take priority over the text outside.
        has_root_text = self._words_by_scope(UNDECLARED)[0] >= _WRAPPER_WORDS

        def resolve_role(role: int, scope: int) -> int:
            if (
                scope not in wrapper_scopes
                or role == FRAME
                or declared_counts
                and role == UNDECLARED
            ):
                return FRAME
            return UNDECLARED if has_root_text else role

        return [
            block._replace(role=resolve_role(block.role, scope)) if scope else block
            for block, scope in self._found
        ]

    def _words_by_scope(self, *roles: int) -> Counter:
        word_counts: Counter = Counter()
        for block, scope in self._found:
            if block.role in roles:
                word_counts[scope] += block.text.count(" ") + 1
        return word_counts

    def _article_scope(self, declared_counts: Counter) -> int:
        """Return the scope with the most main or article words, halving their weight for each enclosing hint."""
        weights = [1.0]
        for parent_scope in self._outer_scopes[1:]:
            weights.append(weights[parent_scope] / 2)
        return max(
            declared_counts, key=lambda scope: declared_counts[scope] * weights[scope]
        )

    def _dominant_scope(self) -> int:
        """Return the innermost scope that contains most of the page's undeclared text."""
        word_counts = self._words_by_scope(UNDECLARED)
        min_words = max(_WRAPPER_WORDS, _WRAPPER_SHARE * word_counts.total())
        for scope in range(len(self._outer_scopes) - 1, 0, -1):
            if word_counts[scope] >= min_words:
                return scope
            word_counts[self._outer_scopes[scope]] += word_counts[scope]
        return 0


def read_blocks(page: str) -> list[Block]:
    """Parse a page into blocks in document order, decoding character references and collapsing whitespace."""
    parser, offset = _BlockParser(), 0
    while match := _MARKUP_RE.search(page, offset):
        if match.start() > offset:
            parser.text(page[offset : match.start()])
        offset, (closing_slash, tag, attributes) = match.end(), match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _END_TAG_PATTERNS:
            offset = (
                offset
                if attributes.endswith("/")
                else _END_TAG_PATTERNS[tag].search(page, offset).end()
            )
        elif tag:
            parser.start(tag, attributes.lower())
    parser.text(page[offset:])
    parser.end_block()
    return parser.blocks()
