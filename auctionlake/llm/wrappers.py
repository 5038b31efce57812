"""Main-text extraction by wrapper induction: text shared by a host's pages is template, text that varies is content.

1. Take each host's most common container tree as its template.
2. Align every page with the template by simple tree matching, which assigns its text to slots.
3. Aggregate the constant and the varying text of each slot over all pages of the host.
4. Select the slot with the most varying text as the article. For a host with few pages, other hosts with the
   same template serve as a prior.

Induction shuffles only page outlines and combines them in aggregations, so a host of any size is spread over tasks.
Each page is then joined only to the slots of its own tree, so row size does not grow with a host's number of layouts.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_union,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    lower,
    min_by,
    octet_length,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from auctionlake.llm.columns import make_text_udf, text_or_empty, unique_column_name
from auctionlake.llm.dom import REGION_TAGS, Block, Page, TreeShape, TreeMatcher
from auctionlake.operators.execution import skew_safe_join, with_column_no_pushdown
from auctionlake.session import materialize_as_table

_MAX_BROADCAST_BYTES = 32 << 20
_ROWS_PER_CHUNK = 256
# Weight of the prior from all hosts that share a template, expressed as a number of the host's own pages.
_PRIOR_PAGE_COUNT = 3
# A slot marked up as boilerplate needs this many times as much varying text to be selected as the article.
_BOILERPLATE_ODDS = 8
_LIST_TAGS = ("ul", "ol", "dl")
_OUTLINE_ARROW_TYPE = pa.struct(
    {
        "shape": pa.string(),
        "blocks": pa.list_(
            pa.struct({"node": pa.int32(), "hash": pa.int64(), "size": pa.int32()})
        ),
    }
)


def extract_main_text(pages: DataFrame, constant_share: float = 0.8) -> DataFrame:
    """Add `text`, the article extracted from `html` with a wrapper learned from all rows with the same `url` host.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with
    newlines in page order. Text is template if it appears in the same slot on `constant_share` of the pages
    that have that slot, and on at least two pages (three if its container also holds varying text).
    Constant headings and lines inside the article are kept, as is all other varying text in its slot, except
    in containers marked up as boilerplate. Ties between slots are broken by the presence of the title, then
    by the amount of text on the page, then by page order.

    Pages are deduplicated for induction, so duplicate rows do not turn an article into template. Rows whose
    `url` is null or has no host are grouped as one host. Null, empty and textless pages yield an empty string.
    """
    host_col, tree_col, parsed_col, wrapper_col = (
        unique_column_name(pages, name)
        for name in ("host", "tree", "parsed", "wrapper")
    )
    _, trees, slots = _induce_templates(pages, constant_share)
    wrappers = _broadcast_if_small(
        _tree_wrappers(trees, slots).toDF(host_col, tree_col, wrapper_col)
    )

    parse_udf = make_text_udf("shape string, content string", lambda: _parse_contents)
    derived_cols = {
        host_col: extract_host(col("url")),
        tree_col: _hash_tree_shape(col(parsed_col)["shape"]),
        parsed_col: col(parsed_col)["content"],
    }
    keyed_pages = with_column_no_pushdown(
        pages, parsed_col, parse_udf(text_or_empty("html"))
    ).withColumns(derived_cols)
    joined = skew_safe_join(keyed_pages, wrappers, [host_col, tree_col], "left")

    @arrow_udf("string")
    def apply_wrappers(contents: pa.Array, wrapper_jsons: pa.Array) -> pa.Array:
        texts = []
        for rows in _iter_row_chunks(contents, wrapper_jsons):
            wrapper_cache = {
                wrapper_json: _Wrapper(wrapper_json)
                for wrapper_json in {wrapper_json for _, wrapper_json in rows}
            }
            texts.append(
                pa.array(
                    [
                        wrapper_cache[wrapper_json].main_text(
                            _PageContent.read(page_json)
                        )
                        for page_json, wrapper_json in rows
                    ],
                    pa.string(),
                )
            )
        return pa.concat_arrays(texts)

    return with_column_no_pushdown(
        joined, "text", apply_wrappers(parsed_col, wrapper_col)
    ).drop(host_col, tree_col, parsed_col, wrapper_col)


def induce_wrappers(pages: DataFrame, constant_share: float = 0.8) -> DataFrame:
    """Return one row per `host` with its full learned `wrapper` as JSON, for inspection.

    The wrapper holds the `template` tree and, for each slot, its expected `varying` text length and its `constants`.
    """
    templates, _, slots = _induce_templates(pages, constant_share)
    wrapper = to_json(struct("template", "slots"))
    return (
        _collect_slots(slots, "host")
        .join(templates, "host")
        .select("host", wrapper.alias("wrapper"))
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without user info or port, or an empty string if it has none."""
    pattern = (
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
    )
    return coalesce(lower(regexp_extract(url.cast("string"), pattern, 1)), lit(""))


def _induce_templates(
    pages: DataFrame, constant_share: float
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each host's template, its distinct trees aligned with the template, and its slot statistics."""
    outline_udf = make_text_udf(
        "shape string, blocks array<struct<node: int, hash: bigint, size: int>>",
        lambda: _parse_outlines,
    )
    host_pages = pages.select(
        extract_host(col("url")).alias("host"), text_or_empty("html").alias("html")
    )
    outlines = materialize_as_table(
        host_pages.select("host", inline(array(outline_udf(col("html"))))).distinct()
    )

    most_common_shape = min_by("shape", struct(-col("count"), xxhash64("shape")))
    shapes = outlines.groupBy("host", "shape").count()
    templates = _broadcast_if_small(
        shapes.groupBy("host").agg(most_common_shape.alias("template"))
    )
    trees = materialize_as_table(
        _align_trees(skew_safe_join(shapes, templates, ["host"]))
    )
    slots = _compute_slot_stats(_count_slot_texts(outlines, trees), constant_share)
    return templates, trees, _with_expected_length(slots)


def _align_trees(shapes: DataFrame) -> DataFrame:
    """Return each host's `tree` hashes with the slot ids of their `nodes` and the template's hash as `layout`."""

    @arrow_udf("array<bigint>")
    def assign_slots(shapes: pa.Array, templates: pa.Array) -> pa.Array:
        slot_arrays = []
        for rows in _iter_row_chunks(shapes, templates):
            matcher = TreeMatcher()
            slot_arrays.append(
                pa.array(
                    [_slots(matcher, *map(json.loads, row)) for row in rows],
                    pa.list_(pa.int64()),
                )
            )
        return pa.concat_arrays(slot_arrays)

    tree = _hash_tree_shape(col("shape")).alias("tree")
    layout = xxhash64("template").alias("layout")
    return shapes.select(
        "host", tree, layout, assign_slots("shape", "template").alias("nodes")
    )


def _count_slot_texts(outlines: DataFrame, trees: DataFrame) -> DataFrame:
    """Count the `pages` that contain each text in each slot.

    The row with a null `hash` counts the pages that have any text in the slot.
    """

    def make_entry(block: Column, text_hash: Column, size: Column) -> Column:
        return struct(
            col("nodes")[block["node"]].alias("slot"),
            text_hash.alias("hash"),
            size.alias("size"),
        )

    aligned = skew_safe_join(
        outlines.withColumn("tree", _hash_tree_shape(col("shape"))),
        trees,
        ["host", "tree"],
    )
    text_entries = transform(
        "blocks", lambda block: make_entry(block, block["hash"], block["size"])
    )
    presence_entries = transform(
        "blocks", lambda block: make_entry(block, lit(None).cast("bigint"), lit(0))
    )
    entries = aligned.select(
        "host", "layout", inline(array_union(text_entries, presence_entries))
    )
    return entries.groupBy("host", "layout", "slot", "hash", "size").agg(
        F.count("*").alias("pages")
    )


def _compute_slot_stats(text_counts: DataFrame, constant_share: float) -> DataFrame:
    """Compute each slot's `constants`, page count (`slot_pages`) and total `varying` text length over those pages."""
    text_counts = materialize_as_table(text_counts)
    page_count = col("pages")
    slot_key = ["host", "layout", "slot"]
    totals = text_counts.groupBy(*slot_key).agg(
        F.max(page_count).alias("slot_pages"),
        F.sum(col("size") * page_count).alias("slot_size"),
    )
    # Apply the page-count threshold before collecting, since a slot may have millions of repeated texts.
    repeated = skew_safe_join(
        text_counts.filter((page_count >= 2) | col("hash").isNull()), totals, slot_key
    )
    is_constant = col("hash").isNotNull() & (
        page_count >= col("slot_pages") * constant_share
    )
    constants = sort_array(
        collect_list(when(is_constant, struct("hash", "pages", "size")))
    )
    slots = repeated.groupBy(*slot_key, "slot_pages", "slot_size").agg(
        constants.alias("constants")
    )
    varying_length = aggregate(
        "constants",
        col("slot_size"),
        lambda acc, text: acc - text["size"] * text["pages"],
    )
    return materialize_as_table(
        slots.select(
            *slot_key, "slot_pages", varying_length.alias("varying"), "constants"
        )
    )


def _with_expected_length(slots: DataFrame) -> DataFrame:
    """Convert `varying` to a per-page length, smoothed toward the slot's layout-wide mean for hosts with few pages."""
    layout_means = slots.groupBy("layout", "slot").agg(
        (F.sum("varying") / F.sum("slot_pages")).alias("usual")
    )
    expected_length = (col("varying") + _PRIOR_PAGE_COUNT * col("usual")) / (
        col("slot_pages") + _PRIOR_PAGE_COUNT
    )
    return skew_safe_join(slots, layout_means, ["layout", "slot"]).withColumn(
        "varying", expected_length
    )


def _tree_wrappers(trees: DataFrame, slots: DataFrame) -> DataFrame:
    """Build a JSON `wrapper` per `host` and `tree`, limited to the slots that the tree uses."""
    used_slots = trees.select(
        "host", "tree", explode(array_distinct("nodes")).alias("slot")
    )
    slots_by_tree = _collect_slots(
        skew_safe_join(used_slots, slots, ["host", "slot"]), "host", "tree"
    )
    wrapper = to_json(struct("nodes", "slots"))
    return slots_by_tree.join(trees, ["host", "tree"]).select(
        "host", "tree", wrapper.alias("wrapper")
    )


def _collect_slots(slots: DataFrame, *key: str) -> DataFrame:
    sorted_slots = sort_array(collect_list(struct("slot", "varying", "constants")))
    return slots.groupBy(*key).agg(sorted_slots.alias("slots"))


def _hash_tree_shape(shape: Column) -> Column:
    return unhex(sha2(shape, 256))


class _PageContent(NamedTuple):
    """The `Page` fields needed for extraction, passed through the join as JSON to avoid parsing the HTML again."""

    tags: list[str]
    labels: list[str]
    parents: list[int]
    furniture: list[bool]
    blocks: list[Block]

    @classmethod
    def read(cls, text: str) -> _PageContent:
        *container_fields, blocks = json.loads(text)
        return cls(*container_fields, [Block(*block) for block in blocks])


class _Wrapper:
    """Extracts the main text from pages that share a tree, using the tree's slot statistics if there are any."""

    def __init__(self, wrapper_json: str | None) -> None:
        fields = json.loads(wrapper_json or "{}")
        self._slots = fields.get("nodes")
        self._varying = {}
        self._constant_on = {}
        for slot in fields.get("slots", ()):
            self._varying[slot["slot"]] = slot["varying"]
            self._constant_on.update(
                {
                    (slot["slot"], text["hash"]): text["pages"]
                    for text in slot["constants"]
                }
            )

    def main_text(self, page: _PageContent) -> str:
        slots = self._slots or [None] * len(page.tags)
        constant_page_counts = [
            self._constant_on.get((slots[block.node], _digest(block.text)), 0)
            for block in page.blocks
        ]
        varying_nodes = {
            block.node
            for block, count in zip(page.blocks, constant_page_counts)
            if not count
        }
        varying_mask = [
            block.node in varying_nodes and count < 3
            for block, count in zip(page.blocks, constant_page_counts)
        ]
        varying_lengths: Counter[int] = Counter()
        for block, is_varying in zip(page.blocks, varying_mask):
            varying_lengths[block.node] += is_varying * (len(block.text) - block.linked)
        weights = [
            self._varying.get(slot, varying_lengths[node])
            for node, slot in enumerate(slots)
        ]
        title_nodes = {
            block.node
            for block, is_varying in zip(page.blocks, varying_mask)
            if is_varying and block.heading == 1
        }

        boilerplate_depths = _count_marked_ancestors(page, page.furniture)
        scores = [
            weight * _BOILERPLATE_ODDS**-depth
            for weight, depth in zip(weights, boilerplate_depths)
        ]
        main_node = max(
            range(len(scores)),
            key=lambda node: (scores[node], node in title_nodes, varying_lengths[node]),
        )
        selected = _select_article_blocks(
            page,
            _find_article_nodes(page, main_node, weights, title_nodes),
            varying_mask,
        )
        if selected and not any(page.blocks[index].heading == 1 for index in selected):
            title_indices = (
                index
                for index in range(selected[0])
                if varying_mask[index] and page.blocks[index].heading == 1
            )
            selected[:0] = [
                index
                for index in title_indices
                if boilerplate_depths[page.blocks[index].node]
                <= boilerplate_depths[main_node]
            ][-1:]
        return "\n".join(page.blocks[index].text for index in selected)


def _find_article_nodes(
    page: _PageContent, main_node: int, weights: list[float], title_nodes: set[int]
) -> set[int]:
    """Return the article's containers given its top-scoring node, or none if that is in a region such as a menu."""
    tags = page.tags
    labels = page.labels
    parents = page.parents
    article_ancestor = main_node
    while article_ancestor and tags[article_ancestor] != "article":
        article_ancestor = parents[article_ancestor]
    if (
        not article_ancestor
        and _count_marked_ancestors(page, [tag in REGION_TAGS for tag in tags])[
            main_node
        ]
    ):
        return set()
    main_node = article_ancestor or main_node
    while tags[main_node] in _LIST_TAGS and parents[main_node]:
        main_node = parents[main_node]

    # Treat siblings of the same kind as sections or paragraphs of one article, unless they are plain tags
    # with much less text, or mostly links (menus).
    kinds = [tag if tag == "section" else label for tag, label in zip(tags, labels)]
    subtree_weights = _sum_subtrees(page, enumerate(weights))
    net_unlinked_lengths = _sum_subtrees(
        page,
        ((block.node, len(block.text) - 2 * block.linked) for block in page.blocks),
    )
    is_article_part = (
        kinds[main_node] != tags[main_node]
        or tags[main_node] == "section"
        or sum(b.node == main_node for b in page.blocks) == 1
    )
    article_nodes = {main_node}
    for node in range(1, len(tags)):
        is_matching_sibling = (parents[node], kinds[node]) == (
            parents[main_node],
            kinds[main_node],
        ) and main_node not in title_nodes
        is_large_enough = (
            is_article_part
            and parents[main_node]
            or 3 * subtree_weights[node] >= subtree_weights[main_node]
        )
        if not page.furniture[node] and (
            parents[node] in article_nodes
            or is_matching_sibling
            and is_large_enough
            and net_unlinked_lengths[node] >= 0
        ):
            article_nodes.add(node)
    return (
        article_nodes | {parents[main_node]}
        if parents[main_node] > 0
        and not article_ancestor
        and main_node not in title_nodes
        else article_nodes
    )


def _select_article_blocks(
    page: _PageContent, nodes: set[int], varying_mask: list[bool]
) -> list[int]:
    """Return the indices of the article's blocks.

    If no block varies, the same article also appears on other pages of the host, so all of its blocks are kept.
    """
    indices = [index for index, block in enumerate(page.blocks) if block.node in nodes]
    if not (varying_indices := [index for index in indices if varying_mask[index]]):
        return indices
    subtree_varying_counts = _sum_subtrees(
        page, ((page.blocks[index].node, 1) for index in varying_indices)
    )
    candidates = (
        index
        for index in indices
        if index <= varying_indices[-1]
        and (index >= varying_indices[0] or page.blocks[index].heading > 1)
    )
    return [
        index for index in candidates if subtree_varying_counts[page.blocks[index].node]
    ]


def _count_marked_ancestors(page: _PageContent, marks: list[bool]) -> list[int]:
    """Count the marked ancestors of each container, including the container itself."""
    counts = list(map(int, marks))
    for node in range(1, len(counts)):
        counts[node] += counts[page.parents[node]]
    return counts


def _sum_subtrees(
    page: _PageContent, node_values: Iterable[tuple[int, float]]
) -> list[float]:
    """Sum the values of each container and all its descendants."""
    sums = [0.0] * len(page.parents)
    for node, value in node_values:
        sums[node] += value
    for node in range(len(sums) - 1, 0, -1):
        sums[page.parents[node]] += sums[node]
    return sums


def _parse_outlines(sources: pa.Array) -> pa.Array:
    outlines = []
    for page in map(Page, sources.to_pylist()):
        blocks = [
            (block.node, _digest(block.text), len(block.text) - block.linked)
            for block in page.blocks
        ]
        outlines.append((_to_compact_json(page.shape()), blocks))
    return pa.array(outlines, _OUTLINE_ARROW_TYPE)


def _parse_contents(sources: pa.Array) -> pa.Array:
    contents = [
        (
            _to_compact_json(page.shape()),
            _to_compact_json(
                _PageContent(
                    page.tags, page.labels, page.parents, page.furniture, page.blocks
                )
            ),
        )
        for page in map(Page, sources.to_pylist())
    ]
    return pa.array(contents, pa.struct({"shape": pa.string(), "content": pa.string()}))


def _to_compact_json(value: tuple) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _slots(matcher: TreeMatcher, shape: TreeShape, template: TreeShape) -> list[int]:
    """Return each node's slot id, a hash of its aligned path from the root."""
    slots = [0]
    for parent, step in zip(shape[1][1:], matcher.steps(shape, template)[1:]):
        slots.append(_digest(f"{slots[parent]}/{step}"))
    return slots


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _iter_row_chunks(*columns: pa.Array) -> Iterator[list[tuple]]:
    """Yield rows as Python tuples in small chunks, so per-chunk state does not grow with the batch size."""
    for start in range(0, len(columns[0]), _ROWS_PER_CHUNK):
        yield list(
            zip(
                *(
                    column[start : start + _ROWS_PER_CHUNK].to_pylist()
                    for column in columns
                )
            )
        )


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is within the size limit; otherwise joins will shuffle."""
    df = materialize_as_table(df)
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= _MAX_BROADCAST_BYTES else df
