"""Parse HTML pages into trees of containers and text blocks, and align pairs of these trees."""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Node labels in document order, and the index of each node's parent. Node 0 is the root.
TreeShape = tuple[Sequence[str], Sequence[int]]

# HTML tags grouped by role. All other tags are inline and only contribute their text.
REGION_TAGS = set("nav header footer aside menu dialog".split())
_CONTAINER_TAGS = REGION_TAGS | set(
    "div section article main table td ul ol dl center details fieldset form".split()
)
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PROSE_TAGS = {
    *_HEADING_TAGS,
    *"p li dt dd tr th pre blockquote figure figcaption caption address summary hgroup".split(),
}
_NON_TEXT_TAGS = set(
    "select button label noscript template svg object video audio".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _PROSE_TAGS
_BREAK_TAGS = {"br", "hr"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr html head body".split()
)
# Maps a start tag to the open elements it implicitly closes, and the ancestors that limit the search for them.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
# Words in a class, id or role that indicate boilerplate, followed by words that only describe position or layout.
_BOILERPLATE_WORDS = set(
    """ad ads adv advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe
    toolbar topbar widget""".split()
)
_ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
_LAYOUT_WORDS = _ARTICLE_WORDS | set(
    """area articles bar block bottom box buttons container left links list page posts primary reader right section
    site slot top unit user wrap wrapper""".split()
)
# Larger alignment tables are processed in batches of rows, which are recomputed on demand to limit memory.
_MAX_CELLS_PER_BATCH = 1 << 20

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>?"
    rf"|<(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# An entity with thousands of digits is not a valid code point and would exceed Python's integer parsing limit.
_LONG_DECIMAL_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER = re.compile(r"[-_]\d+|\d{3,}")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Block(NamedTuple):
    """A text block in container `node`, with `linked` characters of link text and its `heading` level (0 if none)."""

    node: int
    text: str
    linked: int
    heading: int


class Page:
    """A parsed page: its containers in document order (0 is the root) and its visible text `blocks`.

    `furniture` flags containers marked up as boilerplate, such as menus, ads and forms, and `marked` flags
    those inside an article container. Both are only hints: no text is dropped based on them here. Malformed HTML
    is handled as in a browser: an element is closed with its parent, and unmatched end tags are ignored.
    """

    def __init__(self, source: str) -> None:
        self.tags = ["page"]
        self.labels = ["page"]
        self.parents = [-1]
        self.marked = [False]
        self.furniture = [False]
        self.blocks: list[Block] = []
        self._parts: list[tuple[int, str, bool, int]] = []
        # Stack of open elements, as (tag, container index, text visibility, heading level).
        self._open: list[tuple[str, int, bool, int]] = [("", 0, True, 0)]
        self._places: dict[str, list[int]] = {}

        tokens = _MARKUP.split(source.removeprefix("\ufeff"))
        self._add_text(tokens[0])
        for closing, tag, attributes, text in zip(
            tokens[2::5], tokens[3::5], tokens[4::5], tokens[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def shape(self) -> TreeShape:
        return self.labels, self.parents

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        if (
            tag in _BREAK_TAGS
            or tag in _VOID_TAGS
            or tag == "svg"
            and raw_attrs.endswith("/")
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            tags_to_close, scope_tags = _IMPLIED_END_TAGS[tag]
            if (depth := self._innermost(*tags_to_close)) > self._innermost(
                *scope_tags
            ):
                self._close_from(depth)
        if tag in _BLOCK_TAGS:
            self._end_block()
            if (depth := self._innermost("p")) and self._open[depth][1] == self._open[
                -1
            ][1]:
                self._close_from(depth)

        _, node, is_visible, heading = self._open[-1]
        attrs = {
            name.lower(): value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs)
        }
        if tag in _CONTAINER_TAGS:
            node = self._add_container(tag, attrs, node)
        self._places.setdefault(tag, []).append(len(self._open))
        is_visible = (
            is_visible
            and tag not in _NON_TEXT_TAGS
            and not (attrs and _is_hidden(attrs))
        )
        self._open.append(
            (tag, node, is_visible, int(tag[1]) if tag in _HEADING_TAGS else heading)
        )

    def _add_container(self, tag: str, attrs: dict[str, str], parent: int) -> int:
        names = " ".join(
            attrs.get(key, "") for key in ("class", "id", "role", "itemprop")
        ).split()
        word_sets = [
            {word.lower() for word in _NAME_WORD.findall(name)} for name in names
        ]
        in_article = (
            tag in ("article", "main")
            or self.marked[parent]
            or any(words & _ARTICLE_WORDS for words in word_sets)
        )
        # All non-layout words must be boilerplate: `ad-slot` matches, `share-price` does not. Article headers are exempt.
        hint_sets = [
            words - _LAYOUT_WORDS
            for words in word_sets
            if words - _LAYOUT_WORDS <= _BOILERPLATE_WORDS
        ]
        boilerplate_hints = set().union(
            *hint_sets, [tag] if tag in REGION_TAGS or tag == "form" else []
        ) - {"header" if in_article else ""}
        label_names = _SERIAL_NUMBER.sub(
            "", attrs.get("class") or attrs.get("id", "")
        ).split()
        self.tags.append(tag)
        self.labels.append(".".join([tag, *label_names[:1]]))
        self.parents.append(parent)
        self.marked.append(in_article)
        self.furniture.append(bool(boilerplate_hints))
        return len(self.tags) - 1

    def _end(self, tag: str) -> None:
        depth = (
            self._innermost(*_HEADING_TAGS)
            if tag in _HEADING_TAGS
            else self._innermost(tag)
        )
        if tag in _BLOCK_TAGS and (depth or tag == "p"):
            self._end_block()
        # An inline end tag cannot close an element outside the current container.
        if depth and (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or tag == "a"
            or self._open[depth][1] == self._open[-1][1]
        ):
            self._close_from(depth)

    def _innermost(self, *tags: str) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._places.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._places[self._open.pop()[0]].pop()

    def _add_text(self, text: str) -> None:
        _, node, is_visible, heading = self._open[-1]
        if is_visible:
            decoded = html.unescape(_LONG_DECIMAL_ENTITY.sub(r"&#\1", text))
            self._parts.append((node, decoded, bool(self._places.get("a")), heading))

    def _end_block(self) -> None:
        parts_by_node: dict[int, list] = {}
        for node, *rest in self._parts:
            parts_by_node.setdefault(node, []).append(rest)
        for node, parts in parts_by_node.items():
            if text := " ".join("".join(text for text, _, _ in parts).split()):
                link_chars = min(
                    len(text),
                    sum(len(text.strip()) for text, in_link, _ in parts if in_link),
                )
                self.blocks.append(
                    Block(
                        node, text, link_chars, max(heading for _, _, heading in parts)
                    )
                )
        self._parts = []


class TreeMatcher:
    """Simple tree matching (Yang, "Identifying syntactic differences between two programs", 1991).

    Two nodes can be matched if their labels are equal and their parents are matched, preserving sibling
    order. Identical subtrees are interned under one id and results are memoized by id, because the pages
    of a site share most of their subtrees. The implementation is iterative, so tree depth is unlimited.
    """

    def __init__(self) -> None:
        self._kinds: dict[tuple[str, tuple[int, ...]], int] = {}
        self._labels: list[str] = []
        self._children: list[tuple[int, ...]] = []
        self._sizes: list[int] = []
        self._known: dict[tuple[int, int], tuple[int, dict[int, int]]] = {}

    def match(self, left: TreeShape, right: TreeShape) -> tuple[int, dict[int, int]]:
        """Return the maximum number of matched nodes, and a mapping from matched children of `left` to those of `right`."""
        return self._match(self._kinds_of(left)[0], self._kinds_of(right)[0])

    def steps(self, shape: TreeShape, template: TreeShape) -> list[int | str]:
        """Return each node's path step: the sibling index of its match in the template, or else its own label."""
        (labels, parents), subtree_ids = shape, self._kinds_of(shape)
        steps = [labels[0]]
        template_ids = [self._kinds_of(template)[0]]
        child_counts = [0] * len(labels)
        for node, parent in enumerate(parents[1:], 1):
            template_parent = template_ids[parent]
            position = (
                None
                if template_parent is None
                else self._match(subtree_ids[parent], template_parent)[1].get(
                    child_counts[parent]
                )
            )
            child_counts[parent] += 1
            steps.append(labels[node] if position is None else position)
            template_ids.append(
                None if position is None else self._children[template_parent][position]
            )
        return steps

    def _kinds_of(self, shape: TreeShape) -> list[int]:
        labels, parents = shape
        subtree_ids, child_ids = [], [[] for _ in labels]
        for node in reversed(range(len(labels))):
            children = tuple(reversed(child_ids[node]))
            subtree_id = self._kinds.setdefault(
                (labels[node], children), len(self._kinds)
            )
            if subtree_id == len(self._labels):
                self._labels.append(labels[node])
                self._children.append(children)
                self._sizes.append(1 + sum(self._sizes[child] for child in children))
            child_ids[parents[node]].append(subtree_id)
            subtree_ids.append(subtree_id)
        return subtree_ids[::-1]

    def _match(self, left_root: int, right_root: int) -> tuple[int, dict[int, int]]:
        """Match two subtrees in post-order, keeping each pair on a stack until the child pairs it needs are aligned."""
        if self._labels[left_root] != self._labels[right_root]:
            return 0, {}
        stack = [(left_root, right_root, False)]
        while stack:
            left, right, children_done = stack.pop()
            if (left, right) in self._known:
                continue
            left_ids, right_ids = self._children[left], self._children[right]
            # A common prefix of siblings is matched in an optimal alignment, so it can skip the DP table.
            min_len = min(len(left_ids), len(right_ids))
            prefix_len = next(
                (i for i in range(min_len) if left_ids[i] != right_ids[i]), min_len
            )
            if children_done:
                count, alignment = self._align(left_ids, right_ids, prefix_len)
                self._known[left, right] = count + 1, alignment
            else:
                candidates = self._by_label(
                    child
                    for child in set(right_ids[prefix_len:])
                    if self._children[child]
                )
                non_leaves = (
                    child
                    for child in set(left_ids[prefix_len:])
                    if self._children[child]
                )
                stack.append((left, right, True))
                stack += [
                    (child, candidate, False)
                    for child in non_leaves
                    for candidate in candidates.get(self._labels[child], ())
                ]
        return self._known[left_root, right_root]

    def _by_label(self, subtree_ids: Iterable[int]) -> dict[str, list[int]]:
        by_label: dict[str, list[int]] = {}
        for subtree_id in subtree_ids:
            by_label.setdefault(self._labels[subtree_id], []).append(subtree_id)
        return by_label

    def _align(
        self, left_ids: tuple[int, ...], right_ids: tuple[int, ...], prefix_len: int
    ) -> tuple[int, dict[int, int]]:
        total = sum(self._sizes[child] for child in left_ids[:prefix_len])
        alignment = {i: i for i in range(prefix_len)}
        if prefix_len == min(len(left_ids), len(right_ids)):
            return total, alignment
        column = 0
        for row, (scores, best, next_best) in enumerate(
            self._table(left_ids[prefix_len:], right_ids[prefix_len:]), prefix_len
        ):
            while best[column]:
                if (
                    scores[column]
                    and best[column] == next_best[column + 1] + scores[column]
                ):
                    total, alignment[row] = (
                        total + int(scores[column]),
                        prefix_len + column,
                    )
                    column += 1
                    break
                if best[column] == next_best[column]:
                    break
                column += 1
        return total, alignment

    def _table(
        self, left_ids: tuple[int, ...], right_ids: tuple[int, ...]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield a DP row per left subtree: its scores against `right_ids`, and the best totals from this row and the next."""
        unique_index: dict[int, int] = {}
        columns = np.array(
            [unique_index.setdefault(right, len(unique_index)) for right in right_ids]
        )
        by_label = self._by_label(unique_index)

        def compute_batch(
            start: int, next_best: np.ndarray
        ) -> list[tuple[np.ndarray, ...]]:
            rows = []
            for left in reversed(left_ids[start : start + batch_size]):
                scores = np.zeros(len(unique_index), np.int32)
                best = np.zeros_like(next_best)
                for right in by_label.get(self._labels[left], ()):
                    has_leaf = not (self._children[left] and self._children[right])
                    scores[unique_index[right]] = (
                        1 if has_leaf else self._known[left, right][0]
                    )
                scores = scores[columns]
                best[-2::-1] = np.maximum.accumulate(
                    np.maximum(next_best[1:] + scores, next_best[:-1])[::-1]
                )
                rows.append((scores, best, next_best))
                next_best = best
            return rows[::-1]

        batch_size = max(
            math.isqrt(len(left_ids)), _MAX_CELLS_PER_BATCH // len(right_ids)
        )
        starts = range(0, len(left_ids), batch_size)
        checkpoints = [np.zeros(len(right_ids) + 1, np.int32)]
        for start in reversed(starts[1:]):
            checkpoints.append(compute_batch(start, checkpoints[-1])[0][1])
        for start in starts:
            yield from compute_batch(start, checkpoints.pop())


def _is_hidden(attrs: dict[str, str]) -> bool:
    hidden_by_style = _HIDDEN_STYLE.search(attrs.get("style", ""))
    return (
        "hidden" in attrs or attrs.get("aria-hidden") == "true" or bool(hidden_by_style)
    )
