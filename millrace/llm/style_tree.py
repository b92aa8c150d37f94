"""Main text extraction with a site style tree (Yi, Liu and Li, 2003).

All pages from a host are merged into one tree, whose nodes are positions in the site's templates.
A node's *presentation* importance is the entropy of its child layouts, and its *content* importance
is one minus the entropy of its sentences' distribution across pages. Both are 0 for a node that is
identical on all pages and 1 for a node that differs on every page. Subtrees with low importance are
pruned from every page.

Entropy can identify boilerplate, but not the article itself: reader comments and rotating ads vary
too, and a single-page host provides no signal. Importance is therefore weighted by markup cues
where they are available.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_slices
from millrace.llm.layout import join_lookup, materialize, text_or_empty
from millrace.llm.page_outline import ARTICLE, FURNITURE, OUTLINE, PLAIN, parse_outline
from millrace.storage import pin

_HOST = r"^\s*(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_SENTENCE_BREAK = r"\n|[.!?:|·•] |。"


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning relative to the *core*, the node with the most novel text per page.

    A subtree is pruned if its importance is below ``threshold`` times the core's, unless it holds
    more than ``vital_share`` of a page's novel text. ``attenuation`` is the weight of a node's
    children relative to its own presentation importance. Content importance is smoothed as if each
    node had differed on ``plain_credit`` additional pages, or ``article_credit`` if the markup
    identifies an article. Content outside that article is capped at ``beside_article`` times the
    article's importance, and nodes marked as boilerplate get zero. If ``use_markup`` is false, only
    entropy is used.
    """

    threshold: float = 0.5
    vital_share: float = 0.25
    attenuation: float = 0.9
    plain_credit: float = 0.25
    article_credit: float = 4.0
    beside_article: float = 0.25
    use_markup: bool = True

    def kept_nodes(self, nodes: list[dict]) -> list[bool]:
        """Return a mask of the layout's nodes whose text is kept. Parents must precede children."""
        content, novelty = self._content(nodes)
        chars = [node["chars"] for node in nodes]
        weighted_chars = [importance * size for importance, size in zip(content, chars)]
        core_idx = max(range(len(nodes)), key=lambda i: (novelty[i], weighted_chars[i]))
        cutoff = self.threshold * content[core_idx]
        novelty_cutoff = self.vital_share * sum(novelty)

        # Aggregate bottom-up so that each node's statistics cover its whole subtree.
        contains_core = [i == core_idx for i in range(len(nodes))]
        keep_mask = [True] * len(nodes)
        for i in range(len(nodes) - 1, 0, -1):
            node, parent = nodes[i], nodes[i]["parent"]
            child_weight = self.attenuation ** (node["styles"] - 1)
            subtree_score = weighted_chars[i] / chars[i] if chars[i] else 0.0
            composite = (1 - child_weight) * node[
                "presentation"
            ] + child_weight * subtree_score
            keep_mask[i] = (
                composite >= cutoff or novelty[i] > novelty_cutoff or contains_core[i]
            )
            chars[parent] += chars[i]
            weighted_chars[parent] += composite * chars[i]
            novelty[parent] += novelty[i]
            contains_core[parent] |= contains_core[i]
        for i in range(1, len(nodes)):
            keep_mask[i] &= keep_mask[nodes[i]["parent"]]
        return [
            keep and score > 0 and score >= cutoff
            for keep, score in zip(keep_mask, content)
        ]

    def _content(self, nodes: list[dict]) -> tuple[list[float], list[float]]:
        """Return each node's weighted content importance and its novel characters per page."""
        cues = [PLAIN] * len(nodes)
        for i in range(1, len(nodes) if self.use_markup else 0):
            cues[i] = max(nodes[i]["cue"], cues[nodes[i]["parent"]])

        def smooth(node: dict, pseudocount: float) -> float:
            other_pages = node["pages"] - 1
            return (other_pages * node["content"] + pseudocount) / (
                other_pages + pseudocount
            )

        article_nodes = [node for node, cue in zip(nodes, cues) if cue == ARTICLE]
        article_novelty = sum(
            smooth(node, self.article_credit) * node["chars"] for node in article_nodes
        )
        plain_nodes = [node for node, cue in zip(nodes, cues) if cue == PLAIN]
        if article_novelty <= sum(
            node["content"] * node["chars"] for node in plain_nodes
        ):
            # The markup identifies no article, or only a teaser.
            flagged_nodes = [(node, cue != FURNITURE) for node, cue in zip(nodes, cues)]
            return (
                [
                    eligible * smooth(node, self.plain_credit)
                    for node, eligible in flagged_nodes
                ],
                [
                    eligible * node["content"] * node["chars"]
                    for node, eligible in flagged_nodes
                ],
            )

        article_importance = article_novelty / sum(
            node["chars"] for node in article_nodes
        )
        weights = {PLAIN: self.beside_article * article_importance, FURNITURE: 0.0}
        content = [
            weights.get(cue, 1.0) * smooth(node, self.article_credit)
            for node, cue in zip(nodes, cues)
        ]
        return content, [
            importance * node["chars"] for importance, node in zip(content, nodes)
        ]


def outline_pages(
    pages: DataFrame,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's ``page_id``, ``url``, ``site`` hash and parsed outline ``nodes``."""
    host = F.lower(F.regexp_extract(url_col, _HOST, 1))
    return pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.when(host != "", F.xxhash64(host))
        .otherwise(F.xxhash64(id_col, html_col))
        .alias("site"),
        map_slices(text_or_empty(html_col), _parse_outlines, OUTLINE).alias("nodes"),
    )


def build_site_style_tree(outlines: DataFrame) -> DataFrame:
    """Merge all page outlines of each site into a style tree, with one row per ``node``.

    Each row has the node's ``pages`` and ``styles`` counts, the mean length of its own text
    (``chars``), and its ``presentation`` and ``content`` importance. All are computed from sums, so
    a large site does not become a hot key.
    """
    node_id = F.xxhash64("site", "path")
    nodes = outlines.select("site", F.inline("nodes")).withColumn("node", node_id)
    count = F.col("count")
    style_stats = (
        nodes.groupBy("node", "style")
        .count()
        .groupBy("node")
        .agg(
            F.sum(count).alias("pages"),
            F.count("*").alias("styles"),
            (F.sum(count * F.log(count)) / F.sum(count)).alias("style_spread"),
        )
    )
    node_sentences = F.array_distinct(
        F.split(F.array_join("blocks.text", "\n"), _SENTENCE_BREAK)
    )
    chars = count * F.col("length")
    sentence_stats = (
        nodes.select("node", F.explode(node_sentences).alias("sentence"))
        .filter(F.col("sentence") != "")
        .groupBy("node", F.xxhash64("sentence"), F.length("sentence").alias("length"))
        .count()
        .groupBy("node")
        .agg(
            F.sum(chars).alias("mass"),
            (F.sum(chars * F.log(count)) / F.sum(chars)).alias("spread"),
        )
    )

    def compute_importance(spread_col: str) -> Column:
        # Round away floating-point differences caused by nondeterministic summation order.
        return F.round(
            1 - F.coalesce(F.try_divide(spread_col, F.log("pages")), F.lit(0.0)), 9
        )

    return style_stats.join(sentence_stats, "node", "left").select(
        "node",
        "pages",
        "styles",
        (F.coalesce("mass", F.lit(0)) / F.col("pages")).alias("chars"),
        compute_importance("style_spread").alias("presentation"),
        compute_importance("spread").alias("content"),
    )


def extract_main_text(
    pages: DataFrame,
    pruning: PruningConfig = PruningConfig(),
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each page's id, URL, main ``text``, ``n_blocks`` and ``n_kept_blocks``.

    Character references are decoded, whitespace is collapsed, and retained blocks are joined with a
    single space in document order. Null or empty HTML yields empty text. A page whose URL is null
    or has no host is treated as its own site. Input rows are not deduplicated. If all pages of a
    site are identical, only boilerplate identified by markup is removed.
    """
    outlines = materialize(
        outline_pages(pages, id_col=id_col, url_col=url_col, html_col=html_col)
    )
    with_layout = outlines.withColumn(
        "layout", F.xxhash64("site", "nodes.path", "nodes.cue")
    )
    keep_masks = pin(
        _prune_layouts(with_layout, build_site_style_tree(outlines), pruning)
    )
    node_count = keep_masks.agg(F.sum(F.size("kept"))).first()[0] or 0
    with_masks = join_lookup(
        with_layout, keep_masks, "layout", spread_by="page_id", fact_count=node_count
    )

    kept_blocks = F.flatten(F.filter("nodes.blocks", lambda _, i: F.get("kept", i)))
    return with_masks.withColumn("blocks", F.sort_array(kept_blocks)).select(
        F.col("page_id").alias(id_col),
        F.col("url").alias(url_col),
        F.array_join("blocks.text", " ").alias("text"),
        F.size(F.flatten("nodes.blocks")).alias("n_blocks"),
        F.size("blocks").alias("n_kept_blocks"),
    )


def _parse_outlines(pages: pa.Array) -> pa.Array:
    return pa.array([parse_outline(html) for html in pages.to_pylist()], OUTLINE)


def _prune_layouts(
    outlines: DataFrame, tree: DataFrame, pruning: PruningConfig
) -> DataFrame:
    """Compute the ``kept`` node mask for each ``layout``. A layout is no larger than one page."""
    layout_nodes = (
        outlines.select("layout", "site", F.posexplode("nodes").alias("place", "slot"))
        .withColumn("node", F.xxhash64("site", "slot.path"))
        .select("layout", "place", "slot.parent", "slot.cue", "node")
        .distinct()
    )
    node_stats = join_lookup(pin(layout_nodes), tree, "node", spread_by="layout")
    node = F.struct(
        "place", "parent", "cue", "pages", "styles", "chars", "presentation", "content"
    )
    layouts = node_stats.groupBy("layout").agg(
        F.sort_array(F.collect_list(node)).alias("nodes")
    )

    def compute_keep_masks(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(pruning.kept_nodes, batch.to_pylist()), pa.list_(pa.bool_())
        )

    keep_mask = map_slices(F.col("nodes"), compute_keep_masks, pa.list_(pa.bool_()))
    return layouts.select("layout", keep_mask.alias("kept"))
