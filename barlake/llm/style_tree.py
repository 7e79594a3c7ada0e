"""Extract the main text of web pages using a site style tree.

The outlines of all pages on a host are merged into one tree. Repeated elements are boilerplate and varying elements
are content, so a node's importance is measured as the entropy of its child arrangements (presentation) and of its
texts (content). Importance is aggregated bottom-up, and low-importance subtrees are pruned from every page.
See Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003).

Entropy can't distinguish comments or rotating adverts from an article, and gives no signal for a single-page host, so
each node's importance is also weighted by its semantic markup and its link density.

The tree is a table with one row per node, built by aggregations, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.kernels import register_pickle_by_value
from barlake.llm.page_outline import (
    ARTICLE,
    FORM,
    FURNITURE,
    UNMARKED,
    Node,
    Outline,
    digest,
)
from barlake.llm.text import as_numpy, make_text_udf
from barlake.operators.joins import join_salted
from barlake.sources.scratch import pin, workspace

register_pickle_by_value(__name__)

# Weight of a node's children versus its own presentation, raised to the power of its number of styles.
ATTENUATION = 0.9
MARKING_WEIGHTS = {ARTICLE: 1.0, UNMARKED: 1.0, FURNITURE: 0.1, FORM: 0.1}
BESIDE_ARTICLE_WEIGHT = 0.2
# Priors for smoothing content importance, as (prior mean, pseudo-count in pages).
ARTICLE_PRIOR, OTHER_PRIOR = (1.0, 3), (0.5, 1)

HOST_PATTERN = re.compile(r"\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*)")
NODE_FIELDS = ("key", "parent", "marking", "style", "content", "chars", "link_chars")
PAGE_ARROW_TYPE = pa.struct(
    {
        "layout": pa.int64(),
        "nodes": pa.list_(pa.struct(dict.fromkeys(NODE_FIELDS, pa.int64()))),
        "blocks": pa.list_(pa.struct({"position": pa.int32(), "text": pa.string()})),
    }
)
PAGE_SCHEMA = (
    f"layout bigint, nodes array<struct<{', '.join(f'{name}: bigint' for name in NODE_FIELDS)}>>,"
    " blocks array<struct<position: int, text: string>>"
)


def extract_main_text(pages: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Remove boilerplate from pages (`page_id`, `url`, `html`), returning `page_id`, `url` and the remaining `text`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    Null or empty html gives empty text; malformed markup is parsed on a best-effort basis. A page without a host is
    treated as its own site. Identical pages count once in the tree, but each gets an output row.
    """
    outlined = pin(outline_pages(pages), compression="zstd")
    with workspace(pages.sparkSession) as materialize:
        # Pages with the same nodes share a layout, so pruning is computed once per layout.
        layouts = outlined.select(
            "layout", F.posexplode("nodes").alias("position", "node")
        )
        has_text = (F.col("node.chars") > 0).alias("has_text")
        layouts = materialize(
            layouts.select(
                "layout", "position", "node.key", "node.parent", has_text
            ).distinct()
        )
        scored = join_salted(
            layouts, site_style_tree(outlined), ["key"], spread_by=["layout"]
        )
        nodes = F.sort_array(
            F.collect_list(
                F.struct("position", *scored.drop("layout", "position", "key").columns)
            )
        )
        keep_mask_udf = F.arrow_udf(
            lambda trees: pa.array(
                [_compute_keep_mask(tree, threshold) for tree in trees.to_pylist()]
            ),
            "array<boolean>",
        )
        masks = pin(
            scored.groupBy("layout")
            .agg(nodes.alias("tree"))
            .select("layout", keep_mask_udf("tree").alias("stays"))
        )
    with_masks = join_salted(outlined, masks, ["layout"], spread_by=["page_id"])
    main_blocks = F.filter("blocks", lambda block: F.col("stays")[block["position"]])
    return with_masks.select(
        "page_id", "url", F.array_join(main_blocks["text"], "\n\n").alias("text")
    )


def outline_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into its `nodes` (with style and content hashes), its text `blocks` and a `layout` hash."""
    outline = make_text_udf(_outline_pages, PAGE_SCHEMA)("html", "url")
    return pages.select("page_id", "url", outline.alias("outline")).select(
        "page_id", "url", "outline.*"
    )


def site_style_tree(outlined: DataFrame) -> DataFrame:
    """Return one row per node `key` of every site, with its `presentation` and `content` importance from 0 to 1.

    Entropies use the node's page count as the log base. Presentation importance is the entropy of its styles. Content
    importance is 1 minus the mean entropy of each text's distribution over pages. Texts are weighted by the square root
    of their frequency, so that neither a few template variants nor many copies of an article dominate.
    """
    nodes = outlined.select("nodes").distinct().select(F.inline("nodes"))
    features = F.explode(
        F.create_map(F.lit(True), "style", F.lit(False), "content")
    ).alias("is_style", "trait")
    variants = (
        nodes.select("*", features)
        .filter(F.isnotnull("trait"))
        .groupBy("key", "marking", "is_style", "trait")
    )
    variants = variants.agg(
        F.count("*").alias("n"),
        *[F.sum(name).alias(name) for name in ("chars", "link_chars")],
    )

    def sum_variants(value: Column, is_style: bool = False) -> Column:
        return F.sum(F.when(F.col("is_style") == is_style, value).otherwise(0))

    n = F.col("n")
    n_pages = sum_variants(n, is_style=True)
    n_text_pages = sum_variants(n)
    style_concentration = F.try_divide(
        sum_variants(n * F.log(n), is_style=True), n_pages * F.log(n_pages)
    )
    text_entropy = F.try_divide(
        sum_variants(F.sqrt(n) * F.log(n)),
        sum_variants(F.sqrt(n)) * F.log(n_text_pages),
    )
    in_article = F.col("marking") == ARTICLE
    prior, prior_pages = (
        F.when(in_article, article).otherwise(other)
        for article, other in zip(ARTICLE_PRIOR, OTHER_PRIOR)
    )
    content = (
        n_text_pages * (1 - F.zeroifnull(text_entropy)) + prior_pages * prior
    ) / (n_text_pages + prior_pages)
    return variants.groupBy("key", "marking").agg(
        n_pages.alias("n_pages"),
        F.count_if("is_style").alias("n_styles"),
        F.zeroifnull(1 - style_concentration).alias("presentation"),
        content.alias("content"),
        F.zeroifnull(F.try_divide(sum_variants(F.col("chars")), n_text_pages)).alias(
            "mean_chars"
        ),
        F.zeroifnull(
            F.try_divide(
                sum_variants(F.col("link_chars")), sum_variants(F.col("chars"))
            )
        ).alias("link_share"),
    )


def _compute_keep_mask(nodes: list[dict], threshold: float) -> list[bool]:
    """Return whether to keep the text of each node in a layout. `nodes` must list parents before their children.

    A subtree's importance blends its root's presentation importance with the length-weighted mean importance of its
    text. Text is kept if it and every enclosing subtree meet the threshold. Subtrees on the path to the highest-scoring
    text are never pruned, however much boilerplate they contain.
    """
    weights = dict(MARKING_WEIGHTS)
    if any(node["has_text"] and node["marking"] == ARTICLE for node in nodes):
        weights[UNMARKED] = BESIDE_ARTICLE_WEIGHT
    non_link_shares = [
        1 if node["marking"] == ARTICLE else max(0, 1 - node["link_share"])
        for node in nodes
    ]
    text_scores = (
        np.array([weights[node["marking"]] * node["content"] for node in nodes])
        * non_link_shares
    )
    chars = np.array([node["mean_chars"] * node["has_text"] for node in nodes])
    # Normalise article nodes by their maximum score, so that a site of near-duplicate pages keeps its article text.
    in_article = np.array([node["marking"] == ARTICLE for node in nodes]) & (chars > 0)
    text_scores[in_article] /= text_scores[in_article].max(initial=0)
    weighted_scores = text_scores * chars
    on_main_path = np.arange(len(nodes)) == weighted_scores.argmax()

    subtree_scores = np.zeros(len(nodes))
    for i, node in reversed(list(enumerate(nodes))):
        child_weight = ATTENUATION ** node["n_styles"] if node["n_styles"] > 1 else 1.0
        presentation = weights[node["marking"]] * node["presentation"]
        subtree_scores[i] = (
            1 - child_weight
        ) * presentation + child_weight * weighted_scores[i] / (chars[i] or 1)
        if (parent := node["parent"]) >= 0:
            weighted_scores[parent] += subtree_scores[i] * chars[i]
            chars[parent] += chars[i]
            on_main_path[parent] |= on_main_path[i]

    keep_subtree = on_main_path | (subtree_scores >= threshold)
    for i, node in enumerate(nodes[1:], 1):
        keep_subtree[i] &= keep_subtree[node["parent"]]
    return (keep_subtree & (text_scores >= threshold)).tolist()


def _outline_pages(htmls: pa.Array, urls: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_outline_page, as_numpy(htmls), as_numpy(urls))), PAGE_ARROW_TYPE
    )


def _outline_page(html: str, url: str | None) -> tuple:
    outline = Outline(HOST_PATTERN.match((url or "").lower())[1] or html, html)
    layout = digest(repr([(node.key, bool(node.texts)) for node in outline.nodes]))
    return layout, list(map(_node_row, outline.nodes)), outline.blocks


def _node_row(node: Node) -> tuple:
    text = "\n".join(node.texts)
    style = digest("/".join(node.children))
    content = digest(text) if text else None
    return (
        node.key,
        node.parent,
        node.marking,
        style,
        content,
        len(text),
        node.link_chars,
    )
