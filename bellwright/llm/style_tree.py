"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, KDD 2003).

All pages of a host are merged into one tree whose nodes are block element paths. Templates repeat
across pages, so variation indicates content. A node's *presentation* importance is the entropy of
its child sequences across pages. Its *content* importance is one minus the entropy of its texts'
distribution over pages.

The tree is built by aggregating hashes, and each page is joined only to its own nodes, so no task
loads an entire site. Pages with the same node set have the same *shape* and share that lookup.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bellwright.llm.arrays import chunks
from bellwright.llm.html_layout import PROSE_TAGS, Block, Element, Layout
from bellwright.llm.staging import Scratch, Staged

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)"

# Raised to a node's style count, this weights its contents against its presentation importance.
_ATTENUATION = 0.9

# Minimum share of a branch's importance needed to descend into a child when locating the article.
# A lower threshold applies to a child that contains the headline.
_MAIN_SHARE = 2 / 3
_HEADLINE_SHARE = 1 / 4


class NodeStats(NamedTuple):
    """Statistics for a node across a site. ``chars`` is its mean direct text length per page."""

    styles: int
    presentation: float
    content: float
    chars: float


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.3, min_pages: int = 3
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url`` and ``text``.

    Drops nodes with content importance below ``min_importance``, and minor siblings of the dominant
    branch. Elements marked up as menus, ads, comments or similar get no importance, because they
    can vary across pages too. Neither do link lists. A node is scored if it appears on at least
    ``min_pages`` pages, regardless of site size. Blocks are joined with newlines, with character
    references decoded and whitespace collapsed.

    Every row is processed without truncation, including rows with null or duplicate ids. Null or
    empty HTML produces empty text. Pages without a host are processed independently, and a site
    whose pages are all duplicates keeps its text. Other columns are ignored.
    """
    host = F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1)
    pages = pages.select(
        "page_id",
        "url",
        F.expr("coalesce(string(html), '') AS html"),
        F.when(host != "", F.xxhash64(host)).otherwise(0).alias("site"),
    )
    with Scratch() as scratch:
        trees = Staged.of(
            _build_shape_trees(pages.where("site <> 0"), min_pages, scratch)
        )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, "html"):
            tree_cache, texts = {}, []
            columns = (
                chunk.select(["site", "shape", "html", "site_content"])
                .to_pydict()
                .values()
            )
            for row, (site, shape, html, site_content) in enumerate(zip(*columns)):
                if shape not in tree_cache:
                    nodes = chunk["tree"][row].as_py() or []
                    tree_cache[shape] = {
                        node.pop("node"): NodeStats(**node) for node in nodes
                    }
                all_duplicates = site_content is None or site_content < min_importance
                blocks = _select_main_blocks(
                    Layout(html, site),
                    tree_cache[shape],
                    min_importance,
                    all_duplicates,
                )
                texts.append("\n".join(block.text for block in blocks))
            yield chunk.select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )

    pages_with_shape = pages.mapInArrow(
        _with_shape_hashes, pages.withColumn("shape", F.col("site")).schema
    )
    schema = pages.select("page_id", "url").schema.add("text", "string")
    return trees.joined_to(
        pages_with_shape, "shape", "left", spread_by="page_id"
    ).mapInArrow(extract, schema)


def _build_shape_trees(pages: DataFrame, min_pages: int, scratch: Scratch) -> DataFrame:
    """Build each shape's subset of the site ``tree``: an array of ``node`` and `NodeStats` fields.

    ``site_content`` is the content importance of the site's node with the most text. If even that
    text repeats, all of the site's pages are treated as duplicates.
    """
    schema = (
        "site BIGINT, shape BIGINT,"
        " features ARRAY<STRUCT<node: BIGINT, feature: BIGINT, chars: BIGINT>>"
    )
    parsed = scratch.stage(
        pages.select("site", "html").mapInArrow(_page_features, schema)
    ).rows
    node_stats = scratch.stage(
        parsed.select("site", F.inline("features"))
        .groupBy("site", "node", "feature")
        .agg(F.count("*").alias("seen"), F.sum("chars").alias("chars"))
        .groupBy("site", "node")
        .agg(
            F.expr("count_if(chars = 0) AS styles"),
            F.expr("sum(if(chars = 0, seen, 0)) AS pages"),
            F.expr("sum(if(chars = 0, seen * ln(seen), 0)) AS style_spread"),
            F.expr("sum(chars) AS chars"),
            F.expr("sum(chars * ln(seen)) AS text_spread"),
        )
        .where(F.col("pages") >= max(min_pages, 2))
        .selectExpr(
            "site",
            "node",
            "styles",
            "1 - style_spread / (pages * ln(pages)) AS presentation",
            "1 - text_spread / (greatest(chars, 1) * ln(pages)) AS content",
            "chars / pages AS chars",
        )
    )
    site_content = F.expr("max(struct(chars, content)).content AS site_content")
    site_stats = scratch.stage(node_stats.rows.groupBy("site").agg(site_content))
    shape_nodes = scratch.stage(
        parsed.selectExpr("shape", "explode(features.node) AS node").distinct()
    )
    # The node hash covers the full path, including the site, so it is sufficient as the join key.
    trees = scratch.stage(
        node_stats.joined_to(shape_nodes.rows, "node", spread_by="shape")
        .groupBy("site", "shape")
        .agg(F.collect_list(F.struct("node", *NodeStats._fields)).alias("tree"))
    )
    return site_stats.joined_to(trees.rows, "site", spread_by="shape").drop("site")


def _page_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's shape and per-node hashes of style (``chars`` = 0) and distinct texts."""
    for chunk in chunks(batches, "html"):
        shapes, rows, offsets = [], [], [0]
        for site, html in zip(chunk["site"].to_pylist(), chunk["html"].to_pylist()):
            layout = Layout(html, site)
            styles = {element.node: element.style for element in layout.elements}
            for node, style in styles.items():
                rows.append(
                    (node, xxhash.xxh3_64_intdigest(" ".join(style), 1) >> 1, 0)
                )
            for node, text in {
                (block.element.node, block.text) for block in layout.blocks
            }:
                rows.append((node, xxhash.xxh3_64_intdigest(text) >> 1, len(text)))
            shapes.append(_shape_hash(layout))
            offsets.append(len(rows))
        columns = list(np.array(rows, np.int64).T)
        flat_features = pa.StructArray.from_arrays(
            columns, ["node", "feature", "chars"]
        )
        features = pa.ListArray.from_arrays(offsets, flat_features)
        yield pa.record_batch(
            {"site": chunk["site"], "shape": shapes, "features": features}
        )


def _with_shape_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "html"):
        layouts = map(Layout, chunk["html"].to_pylist(), chunk["site"].to_pylist())
        yield chunk.append_column(
            "shape", pa.array(map(_shape_hash, layouts), pa.int64())
        )


def _shape_hash(layout: Layout) -> int:
    nodes = sorted({element.node for element in layout.elements})
    return xxhash.xxh3_64_intdigest(np.array(nodes, "<i8").tobytes()) >> 1


def _select_main_blocks(
    layout: Layout,
    tree: dict[int, NodeStats],
    min_importance: float,
    all_duplicates: bool,
) -> list[Block]:
    boilerplate, article_body = _classify_by_markup(layout.elements)
    blocks = [
        block
        for block in layout.blocks
        if block.element not in boilerplate
        and (
            not block.is_link
            or block.element in article_body
            or block.element.tag in ("h1", "p")
        )
    ]
    content_blocks = [
        block
        for block in blocks
        if block.element in article_body
        or block.element.node not in tree
        or tree[block.element.node].content >= min_importance
    ]
    if content_blocks:
        # A duplicated article repeats like a template, but should not be penalized for it.
        tree = tree | {
            element.node: tree[element.node]._replace(content=1.0)
            for element in article_body
            if element.node in tree and tree[element.node].content < min_importance
        }
        return _select_main_branch(layout.elements, content_blocks, tree)
    return _select_main_branch(layout.elements, blocks, {}) if all_duplicates else []


def _classify_by_markup(elements: list[Element]) -> tuple[set[Element], set[Element]]:
    """Return the elements inside boilerplate markup, and the unnamed ones inside an article."""
    wrappers = set()
    for element in reversed(elements):
        is_headline = element.tag == "h1" and element.in_article
        if element in wrappers or element.tag == "main" or is_headline:
            wrappers.add(element.parent)
    boilerplate, article_body = set(), set()
    for element in elements:
        wraps_article = element in wrappers and element.tag in (
            "div",
            "form",
            "section",
            "article",
        )
        if element.parent in boilerplate or element.is_furniture and not wraps_article:
            boilerplate.add(element)
        elif element.tag == "article" or (
            element.parent in article_body
            and element.tag != "div"
            and not element.is_named
        ):
            article_body.add(element)
    return boilerplate, article_body


def _select_main_branch(
    elements: list[Element], blocks: list[Block], tree: dict[int, NodeStats]
) -> list[Block]:
    """Return the blocks of the main subtree, plus the page's headlines if the subtree has none.

    Descends from the root while one child dominates by importance, stopping where prose begins.
    """
    weights = _weights(elements, blocks, tree)
    children = defaultdict(list)
    for element in weights:
        children[element.parent].append(element)
    headline_ancestors = set()
    for element in reversed(elements):
        is_headline = element.tag == "h1" and element in weights
        if element in headline_ancestors or (
            is_headline and len(children[element.parent]) > 1
        ):
            headline_ancestors.add(element.parent)
    main = elements[0]
    while main.tag != "article" and (branches := children[main]):
        total = max(weights[main], sum(map(weights.get, branches)))
        candidates = [
            child
            for child in branches
            if child in headline_ancestors and weights[child] >= _HEADLINE_SHARE * total
        ]
        if len(candidates) != 1:
            has_prose = any(
                child.tag in PROSE_TAGS and not children[child] for child in branches
            )
            candidates = [
                child
                for child in branches
                if weights[child] >= _MAIN_SHARE * total and not has_prose
            ]
        if not candidates:
            break
        main = candidates[0]
    selected = {main}
    for element in elements:
        if element.parent in selected:
            selected.add(element)
    if not any(element.tag == "h1" for element in selected):
        selected.update(element for element in weights if element.tag == "h1")
    return [block for block in blocks if block.element in selected]


def _weights(
    elements: list[Element], blocks: list[Block], tree: dict[int, NodeStats]
) -> dict[Element, float]:
    """Compute composite importance times text length for each branch with non-link text."""
    chars, weights = Counter(), Counter()
    for block in blocks:
        if not block.is_link:
            chars[block.element] += len(block.text)
    elements_per_node = Counter(element.node for element in chars)
    for element in chars:
        if stats := tree.get(element.node):
            chars[element] = stats.chars / elements_per_node[element.node]
        weights[element] = chars[element] * (stats.content if stats else 1)
    for element in reversed(elements):
        if element in chars:
            if (stats := tree.get(element.node)) and stats.styles > 1:
                decay = _ATTENUATION**stats.styles
                presentation_weight = stats.presentation * chars[element]
                weights[element] = (
                    decay * weights[element] + (1 - decay) * presentation_weight
                )
            if element.parent:
                chars[element.parent] += chars[element]
                weights[element.parent] += weights[element]
    return weights
