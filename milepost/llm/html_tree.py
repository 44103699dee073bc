"""A lenient HTML parser that builds a tree of containers and runs of text blocks.

Inline markup, scripts, hidden elements and controls are stripped. Elements identified as
boilerplate by their tag, role, class or id are removed.
"""

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

# Label for an h1, or any heading whose prefix appears in the page title.
TITLE = "#title"
_TITLE_START, _MAX_TITLE = 40, 1000
# Text in deeper elements is attached to an ancestor, which bounds the recursion depth.
_MAX_DEPTH = 100

# Tags grouped by their role in text extraction.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | set(
    "p li dt dd pre tr th caption figcaption summary legend".split()
)
_CONTAINER_TAGS = set(
    "address article aside blockquote center details dialog div dl fieldset figure footer form "
    "header main menu nav ol section table td ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}
_NON_NESTING_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = set(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template "
    "video".split()
)
_ARTICLE_TAGS = ("main", "article")
# Boilerplate tags that would enclose the following article if left unclosed.
_BOILERPLATE_TAG = re.compile(r"<(/?)(aside|header|menu|nav)[\s>]")
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that indicate an advert, a page header or other boilerplate.
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising sponsor sponsored".split()
)
_HEADER_WORDS = set("header masthead topbar".split())
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    "alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies copyright dialog disqus footer gdpr login menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo recommended related replies reply search share sharing "
    "sidebar signup social subscribe toolbar widget".split()
)
# Common prefixes and suffixes of these keywords, as in "mainmenu" or "commentlist".
_AFFIXES = (
    re.compile("^(?:bottom|left|main|page|right|site|top|user)"),
    re.compile(
        "(?:area|bar|block|box|container|form|links|list|section|slot|unit|wrap|wrapper)$"
    ),
)
# Class names that describe a state or topic rather than the element's purpose.
_QUALIFIER = re.compile(
    r"(?:has|with|without|no|is|tag|category)[-_]|.*[-_](?:en|dis)abled$"
)
# Names of main content containers, and of layout wrappers that may enclose the whole page.
_CONTENT_NAMES = set("article content entry main post story".split())
_LAYOUT_NAME = re.compile("content|layout", re.IGNORECASE)

_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|noembed|noframes|iframe)
        (?=[\s>])[^>]*+(?<![\s"']/)>.*?(?:</\1\b[^>]*+>?|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# A slash after an unquoted value is part of that value.
_CLOSING_SLASH = re.compile(r"""[\s"']?/""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_GENERATED_NAME = re.compile(r"[A-Za-z0-9]*[0-9][A-Za-z][A-Za-z0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed any code point.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False)
class Node:
    """A container with ``children``, or a leaf with consecutive text ``blocks``.

    Attributes:
        label: The key used to match nodes: the tag plus a class or id with digits removed.
        name: The original class or id.
        is_suspect: Whether the container is a boilerplate candidate.
    """

    label: str
    tag: str = ""
    name: str = ""
    is_suspect: bool = False
    children: list["Node"] = field(default_factory=list)
    blocks: list[str] = field(default_factory=list)
    n_nodes: int = 1
    n_chars: int = 0
    n_link_chars: int = 0

    def walk(self) -> Iterator["Node"]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


class _OpenElement(NamedTuple):
    """An open element and the parser state that applies to its contents."""

    tag: str
    container: Node
    depth: int = 0
    block_tag: str = ""
    run_label: str = "#"
    in_article: bool = False
    in_link: bool = False
    is_muted: bool = False


def parse_page(page: str) -> Node:
    """Parse an HTML page into a tree. Accepts any string and runs in linear time."""
    builder, pos = _TreeBuilder(page), 0
    for markup in _MARKUP.finditer(page):
        if markup.start() > pos:
            builder.text(page[pos : markup.start()])
        raw_text_tag, slash, tag, attributes = markup.groups()
        if raw_text_tag and raw_text_tag.lower() == "title":
            title = markup[0][:_MAX_TITLE].partition(">")[2].partition("</")[0]
            builder.title = builder.title or " ".join(_unescape_html(title).split())
        elif slash and tag.lower() != "br":
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        pos = markup.end()
    builder.text(page[pos:])
    builder.end_block()
    if not _has_content(builder.root):
        _unflag_content_wrappers(builder.root)
    _prune(builder.root, builder.n_chars)
    return builder.root


def serialize_tree(root: Node) -> bytes:
    """Serialize a tree as compressed JSON for transfer between tasks."""
    tree_json = json.dumps(
        root, default=lambda node: [*vars(node).values()], ensure_ascii=False
    )
    return zlib.compress(tree_json.encode(), zlib.Z_BEST_SPEED)


def deserialize_tree(data: bytes) -> Node:
    """Rebuild a tree from the output of ``serialize_tree``."""

    def build_node(fields: list) -> Node:
        node = Node(*fields)
        node.children = [build_node(child) for child in node.children]
        return node

    return build_node(json.loads(zlib.decompress(data)))


class _TreeBuilder:
    def __init__(self, page: str):
        self._page, self._before_article = page, True
        self.root = Node("page", "page")
        self.n_chars = 0
        self.title = ""
        self._stack = [_OpenElement("", self.root)]
        self._n_open = Counter()
        self._pieces = []
        self._n_link_chars = 0
        self._after_break = False

    def text(self, text: str) -> None:
        if self._stack[-1].is_muted:
            return
        self._pieces.append(text := _unescape_html(text))
        self._after_break &= text.isspace()
        if self._stack[-1].in_link:
            self._n_link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":  # Treat one <br> as whitespace and two as a paragraph break.
            if self._after_break:
                self.end_block()
            self.text(" ")
            self._after_break = True
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while (open_tag := self._stack[-1].block_tag) == "p" or _ends(
                tag, open_tag
            ):
                self.close(open_tag)
        if tag in _ARTICLE_TAGS and self._before_article:
            self._before_article = False
            for unclosed_tag in {
                element.tag for element in self._stack if self._is_unclosed(element)
            }:
                self.close(unclosed_tag)
        is_empty = (
            tag in _NON_NESTING_TAGS
            or tag != "a"
            and _CLOSING_SLASH.fullmatch(attributes[-2:])
        )
        is_plain_inline = not (
            attributes or tag in _BLOCK_TAGS or tag in _NON_CONTENT_TAGS
        )
        if not is_empty and (not is_plain_inline or self._n_open[tag]):
            self._stack.append(_open_element(self._stack[-1], tag, attributes))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        n_open = self._n_open[tag]
        while n_open and self._n_open[tag] == n_open:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._n_open[self._stack.pop().tag] -= 1

    def end_block(self) -> None:
        if block := " ".join("".join(self._pieces).split()):
            parent = self._stack[-1]
            is_title = (
                parent.block_tag in _HEADING_TAGS and block[:_TITLE_START] in self.title
            )
            siblings = parent.container.children
            label = TITLE if is_title else parent.run_label
            if not siblings or siblings[-1].label != label:
                siblings.append(Node(label))
            leaf = siblings[-1]
            leaf.blocks.append(block)
            leaf.n_chars += len(block)
            leaf.n_link_chars += min(self._n_link_chars, len(block))
            self.n_chars += len(block)
        self._pieces, self._n_link_chars = [], 0

    def _is_unclosed(self, element: _OpenElement) -> bool:
        """Return whether an element is boilerplate whose tag is opened more often than closed."""
        is_boilerplate = element.is_muted or element.container.is_suspect
        return (
            is_boilerplate
            and self._n_tags["", element.tag] > self._n_tags["/", element.tag]
        )

    @cached_property
    def _n_tags(self) -> Counter:
        return Counter(_BOILERPLATE_TAG.findall(self._page.lower()))


def _unescape_html(text: str) -> str:
    return html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _ends(tag: str, open_tag: str) -> bool:
    return (
        open_tag in _IMPLIED_END_TAGS.get(tag, ())
        or open_tag in _HEADING_TAGS
        and tag in _PARAGRAPH_TAGS
    )


def _open_element(parent: _OpenElement, tag: str, attribute_text: str) -> _OpenElement:
    """Return the parser state for a new element, adding it to the tree if it is a container."""
    attributes = {
        name.lower(): "".join(v) for name, *v in _ATTRIBUTE.findall(attribute_text)
    }
    block_tag = tag if tag in _BLOCK_TAGS else parent.block_tag
    element = parent._replace(tag=tag, block_tag=block_tag)
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    is_suspect = _is_boilerplate_candidate(tag, names, parent.in_article)
    is_container = tag in _CONTAINER_TAGS and parent.depth < _MAX_DEPTH
    if (
        parent.is_muted
        or _is_hidden_or_non_content(tag, attributes)
        or is_suspect
        and not is_container
    ):
        return element._replace(is_muted=True)

    name = re.sub("[0-9]+", "", names[0]) if names else ""
    if is_container:
        tag = attributes["role"] if attributes.get("role") in _ARTICLE_TAGS else tag
        node = Node(f"{tag}.{name}", tag, "".join(names[:1]), is_suspect)
        parent.container.children.append(node)
        in_article = parent.in_article or tag in _ARTICLE_TAGS
        return element._replace(
            container=node, depth=parent.depth + 1, in_article=in_article
        )
    if tag in _PARAGRAPH_TAGS:
        return element._replace(
            run_label=TITLE if tag == "h1" else f"#.{name}" if name else "#"
        )
    return (
        element._replace(in_link=True)
        if tag == "a" and "href" in attributes
        else element
    )


def _is_hidden_or_non_content(tag: str, attributes: dict[str, str]) -> bool:
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    has_hidden_style = "style" in attributes and bool(
        _HIDDEN_STYLE.search(attributes["style"])
    )
    return tag in _NON_CONTENT_TAGS or is_hidden or has_hidden_style


def _is_boilerplate_candidate(tag: str, names: list[str], in_article: bool) -> bool:
    if tag == "form" or tag == "header" and not in_article:
        return True
    parts = (
        part for name in names if not _QUALIFIER.match(name) for part in name.split("-")
    )
    semantic_names = " ".join(part for part in parts if not _GENERATED_NAME.match(part))
    words = set(map(str.lower, _NAME_WORD.findall(semantic_names)))
    for affix in _AFFIXES:
        words |= {affix.sub("", word) for word in words}
    if tag not in _BLOCK_TAGS or tag in _HEADING_TAGS:
        return not words.isdisjoint(_ADVERT_WORDS)
    # Keep article headers because they contain the title.
    is_article_part = in_article or not words.isdisjoint(
        ("article", "entry", "post", "story")
    )
    return bool(
        words & _BOILERPLATE_WORDS or words & _HEADER_WORDS and not is_article_part
    )


def _has_content(node: Node) -> bool:
    """Return whether an unpruned tree has an article or non-link text outside of boilerplate."""
    is_content = node.tag in _ARTICLE_TAGS or node.n_chars > node.n_link_chars
    return not node.is_suspect and (is_content or any(map(_has_content, node.children)))


def _unflag_content_wrappers(node: Node) -> bool:
    """Unflag forms and layout wrappers around a content container. Return whether one is found."""
    if node.is_suspect and node.tag != "form" and not _LAYOUT_NAME.search(node.name):
        return False
    is_wrapper = sum(map(_unflag_content_wrappers, node.children)) > 0
    node.is_suspect &= not is_wrapper
    return is_wrapper or not node.is_suspect and node.name.lower() in _CONTENT_NAMES


def _prune(node: Node, n_page_chars: int) -> None:
    """Remove boilerplate and empty containers, then aggregate node and character counts."""
    for child in node.children:
        if child.children:
            _prune(child, n_page_chars)
    node.children = [
        child
        for child in node.children
        if child.n_chars
        and (not child.is_suspect or _wraps_content(child, n_page_chars))
    ]
    for child in node.children:
        node.n_nodes += child.n_nodes
        node.n_chars += child.n_chars
        node.n_link_chars += child.n_link_chars


def _wraps_content(candidate: Node, n_page_chars: int) -> bool:
    """Return whether a boilerplate candidate contains the main content.

    Some sites wrap the whole page in a form, or in a class such as "sidebar-layout".
    """
    subtree_tags = {node.tag or node.label for node in candidate.walk()}
    has_article = TITLE in subtree_tags and (
        "article" in subtree_tags or "#" in subtree_tags
    )
    is_large = 3 * (candidate.n_chars - candidate.n_link_chars) > n_page_chars
    return (
        "main" in subtree_tags or has_article and is_large and candidate.tag != "header"
    )
