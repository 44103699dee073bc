"""Wrapper induction: learn a site's template from its pages and extract their main content.

The page trees are merged into a single tree of slots using simple tree matching (Yang, "Identifying
syntactic differences between two programs", 1991; Zhai and Liu, "Web data extraction based on
partial tree alignment", 2005). Text that appears in the same slot on most pages is boilerplate.
The main content is the varying text in the region where the site has the most of it.
"""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np

from milepost.llm.html_tree import TITLE, Node

# Text is boilerplate if it appears in the same slot on at least this fraction of pages.
_CONSTANT_SHARE = 0.7
# Articles quote each other, so dropping one paragraph from varying text needs stricter thresholds:
# a minimum fraction of pages, and minimum page counts inside and outside an article element.
_PARAGRAPH_SHARE = 0.9
_ARTICLE_PAGES = 8
_OTHER_PAGES = 3
_MENU_LINK_SHARE = 0.7
# Fraction of its parent's varying text that a child needs to be dominant when it has no matching
# siblings, has matching siblings, or contains the title, respectively.
_DOMINANT = 0.6
_DOMINANT_AMONG_LIKE = 0.8
_DOMINANT_WITH_TITLE = 0.35
# Dynamic programming (DP) tables with more cells than this are recomputed in halves, not stored.
_HELD_CELLS = 1 << 22
_SAME_NAME_FACTOR = 4
# Minimum average block and character counts for a slot to be body text, not a teaser or byline.
_BODY_BLOCKS, _BODY_CHARS = 2, 200
_PROSE_TAGS = {"", "blockquote", "details", "dl", "figure", "ol", "ul"}
_CONTINUATION_TAGS = _PROSE_TAGS | {"section", "table"}


@dataclass(eq=False)
class Slot:
    """A node in a site's merged layout tree, with text statistics aggregated across pages.

    Attributes:
        texts: Page count for each complete run of blocks in this slot.
        blocks: Page count for each individual block in this slot.
        n_varying_chars: Total characters across all pages, excluding boilerplate and link text.
    """

    label: str
    name: str = ""
    children: list["Slot"] = field(default_factory=list)
    n_pages: int = 0
    texts: Counter = field(default_factory=Counter)
    blocks: Counter = field(default_factory=Counter)
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_varying_chars: int = 0


def match_trees(slot: Slot, node: Node) -> tuple[int, list]:
    """Find the maximum-weight matching of two trees that preserves parents and sibling order.

    A matched pair has weight 1, with a bonus for identical text or an identical name. Returns the
    total weight and a list of ``(slot child index, node child index, child pairs)``, where
    ``child pairs`` is a list of the same form.
    """
    if not node.children:
        return 1 + (tuple(node.blocks) in slot.texts), []
    # Store only the last row of the standard DP table, and only where its value increases.
    ends, totals, paths = [-1], [0], [None]
    for i, j in _candidate_pairs(slot, node):
        weight, child_pairs = match_trees(slot.children[i], node.children[j])
        pos = bisect_left(ends, j)
        total = totals[pos - 1] + weight
        if pos == len(ends) or ends[pos] > j or totals[pos] < total:
            dominated = slice(pos, bisect_right(totals, total, pos))
            paths[dominated] = [((i, j, child_pairs), paths[pos - 1])]
            ends[dominated], totals[dominated] = [j], [total]
    pairs, path = [], paths[-1]
    while path:
        pair, path = path
        pairs.append(pair)
    is_same_name = bool(node.name) and node.name == slot.name
    return (1 + totals[-1]) * (_SAME_NAME_FACTOR if is_same_name else 1), pairs[::-1]


def _candidate_pairs(slot: Slot, node: Node) -> list[tuple[int, int]]:
    """Return index pairs of same-label children that include the best matching, in slot order."""
    positions = {child.label: j for j, child in enumerate(node.children)}
    if len(positions) == len(node.children):
        labels = (child.label for child in slot.children)
        return [
            (i, positions[label])
            for i, label in enumerate(labels)
            if label in positions
        ]

    matcher, pairs, i, j = (
        _BatchMatcher([node]),
        [],
        len(slot.children),
        len(node.children),
    )
    for prev_row, row in matcher.steps_backwards(matcher.first_row, slot.children):
        i, j = i - 1, int(row.searchsorted(row[j]))
        if prev_row[j] < row[j]:
            j -= 1
            pairs.append((i, j))
    return pairs[::-1]


class _BatchMatcher:
    """Vectorized matcher that scores a slot against a batch of nodes with the same label.

    The nodes' DP tables are concatenated column-wise. Each is offset above the maximum total of
    the previous one, so a single cumulative maximum along a row updates all of them.
    """

    def __init__(self, nodes: list[Node]):
        by_text, by_name, columns, children = (defaultdict(list) for _ in range(4))
        node_ids, ends = [], []
        for node_id, node in enumerate(nodes):
            if not node.children:
                by_text[tuple(node.blocks)].append(node_id)
            elif node.name:
                by_name[node.name].append(node_id)
            for column, child in enumerate(node.children, len(node_ids)):
                columns[child.label].append(column)
                children[child.label].append(child)
            node_ids += [node_id] * (len(node.children) + 1)
            ends.append(len(node_ids) - 1)
        self._by_text, self._by_name, self._columns = (
            {key: np.array(indices) for key, indices in lookup.items()}
            for lookup in (by_text, by_name, columns)
        )
        self._below = {label: _BatchMatcher(group) for label, group in children.items()}
        self._ends = np.array(ends)

        spacing = sum(matcher.max_total for matcher in self._below.values())
        self.max_total = (2 * len(nodes) + spacing) * (
            _SAME_NAME_FACTOR if by_name else 1
        )
        # The same-name factor compounds at every level, so deep trees can overflow int64.
        dtype = np.int64 if len(nodes) * self.max_total < 1 << 63 else object
        self.first_row = np.array(node_ids, dtype) * spacing

    def weights(self, slot: Slot) -> np.ndarray:
        """Return the ``match_trees`` weight of the slot against each node."""
        last_row = reduce(self._next_row, slot.children, self.first_row)
        weights = 1 + (last_row - self.first_row)[self._ends]
        for text in slot.texts.keys() & self._by_text.keys():
            weights[self._by_text[text]] += 1
        if slot.name in self._by_name:
            weights[self._by_name[slot.name]] *= _SAME_NAME_FACTOR
        return weights

    def steps_backwards(self, row: np.ndarray, slots: list[Slot]) -> Iterator[tuple]:
        """Yield the DP rows before and after each slot, last slot first, given the initial row."""
        if len(slots) == 1 or len(slots) * len(row) <= _HELD_CELLS:
            yield from reversed(
                [*pairwise(accumulate(slots, self._next_row, initial=row))]
            )
        else:
            first_half = slots[: len(slots) // 2]
            second_half = slots[len(slots) // 2 :]
            yield from self.steps_backwards(
                reduce(self._next_row, first_half, row), second_half
            )
            yield from self.steps_backwards(row, first_half)

    def _next_row(self, prev_row: np.ndarray, slot: Slot) -> np.ndarray:
        if slot.label not in self._below:
            return prev_row
        row = prev_row.copy()
        columns = self._columns[slot.label]
        row[1:][columns] = prev_row[columns] + self._below[slot.label].weights(slot)
        return np.maximum.accumulate(np.maximum(row, prev_row))


def extract_content_blocks(pages: Sequence[Node]) -> list[list[str]]:
    """Extract the content blocks from each page of a site. Duplicate pages are counted once."""
    keys = [
        tuple(block for node in page.walk() for block in node.blocks) for page in pages
    ]
    unique_pages = dict(zip(keys, pages))
    if len(unique_pages) == 2 and _is_near_duplicate(*unique_pages):
        content = {
            key: SiteTemplate([page]).content(page)
            for key, page in unique_pages.items()
        }
    else:
        template = SiteTemplate(list(unique_pages.values()))
        content = {key: template.content(page) for key, page in unique_pages.items()}
    return [content[key] for key in keys]


def _is_near_duplicate(blocks: tuple[str, ...], other_blocks: tuple[str, ...]) -> bool:
    """Return whether two pages share enough text that they are probably the same article."""
    n_shared = sum(map(len, set(blocks) & set(other_blocks)))
    return n_shared > _DOMINANT_AMONG_LIKE * min(
        sum(map(len, blocks)), sum(map(len, other_blocks))
    )


def _find_matching_siblings(node: Node, siblings: list[Node]) -> list[Node]:
    return [
        other
        for other in siblings
        if (other.label, other.name) == (node.label, node.name)
    ]


class SiteTemplate:
    """The merged layout of a set of pages, with a mapping from each page node to its slot."""

    def __init__(self, pages: Sequence[Node]):
        self.layout, self._slots = Slot("page"), {}
        for page in pages:
            self._merge(self.layout, page, match_trees(self.layout, page)[1])
        for page in pages:
            self._weigh(page)

    def content(self, page: Node) -> list[str]:
        """Return the content blocks of one of the template's pages, in document order."""
        container, parts = self._region(page)
        is_article = container.tag == "article"
        runs = [run for part in parts for run in self._runs(part, is_article)]
        n_pages = self._slots[container].n_pages
        varying = {run for run in runs if not self._is_constant(run, n_pages)}
        body = max(
            (run for run in runs if run.label != TITLE), key=self._weight, default=None
        )
        is_revision = (
            body in varying
            and self._is_one_text(body)
            and not self._has_title(container)
        )
        if is_revision or is_article and body not in varying:
            # Boilerplate cannot be inferred from duplicates or revisions of a single article.
            return [block for run in runs for block in run.blocks]

        def is_content(run: Node, block: str) -> bool:
            slot = self._slots[run]
            min_pages = _ARTICLE_PAGES if is_article else _OTHER_PAGES
            is_boilerplate = slot.blocks[block] >= max(
                min_pages, _PARAGRAPH_SHARE * slot.n_pages
            )
            return (
                is_article
                and run.label == TITLE
                or run in varying
                and not is_boilerplate
            )

        return [block for run in runs for block in run.blocks if is_content(run, block)]

    def _merge(self, slot: Slot, node: Node, pairs: list) -> None:
        """Add a node to its slot's statistics and insert new slots for its unmatched children."""
        self._slots[node] = slot
        slot.n_pages += 1
        slot.n_blocks += len(node.blocks)
        slot.n_chars += node.n_chars
        slot.n_link_chars += node.n_link_chars
        if node.blocks:
            slot.texts[tuple(node.blocks)] += 1
            slot.blocks.update(set(node.blocks))
        matches = {j: (i, child_pairs) for i, j, child_pairs in pairs}
        merged = []
        n_copied = 0
        for j, child in enumerate(node.children):
            i, child_pairs = matches.get(j, (None, []))
            if i is None:
                merged.append(Slot(child.label, child.name))
            else:
                merged += slot.children[n_copied : i + 1]
                n_copied = i + 1
            self._merge(merged[-1], child, child_pairs)
        slot.children = merged + slot.children[n_copied:]

    def _weigh(self, node: Node) -> int:
        slot = self._slots[node]
        n_varying = sum(map(self._weigh, node.children))
        if node.blocks and not self._is_constant(node, slot.n_pages):
            n_varying = node.n_chars - node.n_link_chars
        slot.n_varying_chars += n_varying
        return n_varying

    def _weight(self, node: Node) -> float:
        """Return the mean number of varying characters per page in this node's slot."""
        return self._slots[node].n_varying_chars / self._slots[node].n_pages

    def _is_constant(self, run: Node, n_pages: int) -> bool:
        return self._slots[run].texts[tuple(run.blocks)] >= max(
            2, _CONSTANT_SHARE * n_pages
        )

    def _has_title(self, node: Node) -> bool:
        titles = (run for run in node.walk() if run.label == TITLE)
        return any(
            not self._is_constant(run, self._slots[run].n_pages) for run in titles
        )

    def _is_body(self, run: Node) -> bool:
        slot = self._slots[run]
        return (
            slot.n_blocks >= _BODY_BLOCKS * slot.n_pages
            and self._weight(run) >= _BODY_CHARS
        )

    def _region(self, page: Node) -> tuple[Node, list[Node]]:
        """Return the main content container and its children that hold the content."""
        node = next((node for node in page.walk() if node.tag == "main"), page)
        articles = [
            descendant for descendant in node.walk() if descendant.tag == "article"
        ]
        if candidates := (
            articles if len(articles) == 1 else list(filter(self._has_title, articles))
        ):
            node = max(candidates, key=self._weight)
        while node.children and node.tag != "article":
            parts = self._main_parts(node)
            if len(parts) > 1 or parts[0].tag in _PROSE_TAGS:
                return node, parts
            (node,) = parts
        return node, node.children

    def _main_parts(self, node: Node) -> list[Node]:
        """Select the content children: a single dominant child, or a range from the title on."""
        children = node.children
        total = sum(map(self._weight, node.children))
        largest = max(children, key=self._weight)
        title_node = next(filter(self._has_title, children), None)
        if title_node is None:
            min_share = (
                _DOMINANT
                if len(_find_matching_siblings(largest, children)) == 1
                else _DOMINANT_AMONG_LIKE
            )
            is_dominant = self._weight(largest) >= min_share * total
            return (
                [largest]
                if is_dominant and largest.tag not in _PROSE_TAGS
                else children
            )

        title_dominates = (
            title_node.children
            and self._weight(title_node) >= _DOMINANT_WITH_TITLE * total
        )
        body = self._first_body(children[children.index(title_node) :])
        body = body or (title_node if title_dominates else largest)
        if body is not title_node and self._has_title(body):
            title_node = body  # The earlier title is the site name.
        last = _find_matching_siblings(body, children)[-1]
        if body is not title_node:
            last = next(
                c
                for c in reversed(children)
                if c is last or c.tag in _CONTINUATION_TAGS
            )
        elif not body.name and body.tag != "section":
            last = body  # Unnamed containers all match each other, so ignore sibling matches.
        return children[
            min(map(children.index, (title_node, body))) : children.index(last) + 1
        ]

    def _first_body(self, nodes: list[Node]) -> Node | None:
        """Return the first node with body text, unless a single later run outweighs that node.

        Reader comments can outweigh an article in total, but not individually.
        """
        body = None
        for node in nodes:
            weight = max(
                map(self._weight, filter(self._is_body, node.walk())), default=0
            )
            if weight > (self._weight(body) if body else 0):
                body = node
        return body

    def _runs(self, node: Node, in_article: bool) -> Iterator[Node]:
        """Yield the text runs under a node, skipping menus and nested articles (comments)."""
        slot = self._slots[node]
        is_menu = (
            slot.n_link_chars > _MENU_LINK_SHARE * slot.n_chars
            and not self._has_title(node)
        )
        if is_menu or in_article and node.tag == "article":
            return
        if node.blocks:
            yield node
        for child in node.children:
            yield from self._runs(child, in_article)

    def _is_one_text(self, run: Node) -> bool:
        """Return whether paragraphs shared across pages make up most of this slot's text."""
        slot = self._slots[run]
        shared = (
            b
            for b in run.blocks
            if slot.blocks[b] >= max(2, _CONSTANT_SHARE * slot.n_pages)
        )
        return 2 * sum(map(len, shared)) * slot.n_pages > slot.n_chars
