"""Extract the main text of web pages with a conditional random field (CRF) over their block trees.

Each node is labelled as content, boilerplate, or a frame containing both. Parent-child potentials propagate evidence
through the tree: paragraphs inside a comment section are dropped, while a one-word heading inside an article is kept.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tunetrail.llm.batches import as_strings, sizes_to_offsets, apply_text_udf
from tunetrail.llm.dom import TEXT_TAG, Node, parse_blocks
from tunetrail.llm.learning import Weights
from tunetrail.llm.page_examples import generate_synthetic_pages
from tunetrail.llm.shingles import chain
from tunetrail.llm.tree_crf import Forest, fit_weights, compute_marginals

BOILERPLATE, FRAME, CONTENT = _STATES = range(3)
_PLAIN, _SUSPECT, _HEADER, _ARTICLE, _MAIN, _PROSE, _LEAF = _KINDS = range(7)

# Keywords matched against an element's tag and its class, id and role tokens. The first matching kind takes precedence.
_KEYWORDS_BY_KIND = {
    _SUSPECT: "ad ads adsense advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog disclaimer "
    "discussion foot footer form gdpr legal login masthead menu modal nav navbar navigation newsletter notice notices "
    "pager pagination popup promo recommended related replies reply respond responses search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar widget widgets",
    _HEADER: "head header",
    _ARTICLE: "article entry post story",
    _MAIN: "content main",
    _PROSE: "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul",
}
_KIND_BY_KEYWORD = {
    word: kind for kind, words in _KEYWORDS_BY_KIND.items() for word in words.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names like "has-sidebar" or "category-ads" are modifiers and do not identify the element's kind.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|category|tag)[-_]\S+")
_FEATURE_BUCKETS = 1 << 15


@dataclass(frozen=True)
class Extractor:
    weights: Weights

    @classmethod
    def train(cls, pages: Sequence[tuple[str, str]]) -> Extractor:
        """Train on ``(html, main text)`` pairs. A block is labelled as content if it matches a main text line."""
        trees = [parse_blocks(html) for html, _ in pages]
        labels = [
            label
            for nodes, (_, text) in zip(trees, pages)
            for label in _label_nodes(nodes, text)
        ]
        initial_weights = {
            "features": np.zeros((_FEATURE_BUCKETS, len(_STATES))),
            "edges": np.zeros((len(_KINDS), len(_STATES), len(_STATES))),
        }
        return cls(
            fit_weights(initial_weights, *_featurize_pages(trees), np.array(labels))
        )

    def blocks(self, pages: Sequence[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in document order, paired with their content probability."""
        trees = [parse_blocks(html) for html in pages]
        probs = iter(
            compute_marginals(self.weights, *_featurize_pages(trees))[0][
                :, CONTENT
            ].tolist()
        )
        return [
            [(node.text, prob) for node, prob in zip(nodes, probs) if node.text]
            for nodes in trees
        ]


@cache
def starter_extractor() -> Extractor:
    """Return a default extractor for crawls without labelled pages, trained on synthetic pages in a few seconds."""
    return Extractor.train(generate_synthetic_pages(700, seed=0))


def fit_extractor(labelled_df: DataFrame, max_pages: int = 2_000) -> Extractor:
    """Train on at most ``max_pages`` rows of ``html`` and its main ``text``, skipping rows where either is null."""
    sample = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    if not sample:
        raise ValueError("there are no labelled pages to learn from")
    return Extractor.train(sample)


def extract_main_text(
    pages: DataFrame, extractor: Extractor, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with all blocks of ``html`` whose content probability is at least ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Null, empty and content-free pages yield an empty string. Duplicate rows get the same text. Does
    not trigger a shuffle.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        page_blocks = extractor.blocks(as_strings(batch))
        return pa.array(
            [
                "\n".join(text for text, prob in blocks if prob >= threshold)
                for blocks in page_blocks
            ]
        )

    return pages.withColumn("text", apply_text_udf(extract_batch, "string", "html"))


@lru_cache(maxsize=1 << 14)
def _encode_element(tag: str, names: str) -> tuple[int, int]:
    """Return an element's tag hash and kind. Names on ``body`` are ignored because they describe the whole page."""
    words = (
        []
        if tag == "body"
        else _NAME_TOKEN_PATTERN.findall(_QUALIFIER_PATTERN.sub("", names))
    )
    kinds = [
        _KIND_BY_KEYWORD[word]
        for word in (tag, *map(str.lower, words))
        if word in _KIND_BY_KEYWORD
    ]
    return zlib.crc32(tag.encode()), (
        _LEAF if tag == TEXT_TAG else min(kinds, default=_PLAIN)
    )


def _featurize_pages(trees: Sequence[list[Node]]) -> tuple[Forest, np.ndarray]:
    """Combine the pages into one forest and compute hashed markup, text and position features for each node."""
    page_starts = sizes_to_offsets([len(nodes) for nodes in trees])
    roots = np.repeat(page_starts[:-1], np.diff(page_starts))
    node_attrs = [
        (
            node.parent,
            node.depth,
            *_encode_element(node.tag, node.names),
            len(node.text),
            node.link_chars,
            node.tag == "h1",
        )
        for nodes in trees
        for node in nodes
    ]
    parents, depths, tags, kinds, own_chars, own_link_chars, is_title = np.array(
        node_attrs
    ).T
    forest = Forest(np.maximum(parents, 0) + roots, depths, kinds)
    chars, link_chars, titles = map(
        forest.sums_below, (own_chars, own_link_chars, is_title)
    )

    # Some sites wrap the whole page in a form, or the article in a container named after the adjacent sidebar.
    contains_main = forest.sums_below(np.isin(kinds, (_ARTICLE, _MAIN))) > 0
    kinds[
        (kinds == _SUSPECT)
        & (titles > 0)
        & (chars > np.where(contains_main, 0.5, 0.9) * chars[roots])
    ] = _PLAIN
    outside_suspect = forest.sums_above(kinds == _SUSPECT) == 0
    prose_chars = forest.sums_below((own_chars - own_link_chars) * outside_suspect)
    articles = forest.sums_below((kinds == _ARTICLE) & outside_suspect)
    in_article, in_main = (
        forest.sums_above(kinds == kind) > 0 for kind in (_ARTICLE, _MAIN)
    )
    max_child_chars = np.zeros_like(prose_chars)
    np.maximum.at(max_child_chars, forest.parents, prose_chars * (depths > 0))
    paragraphs = np.bincount(forest.parents[kinds == _PROSE], minlength=len(kinds))

    def bucketize(values: np.ndarray, *bounds: float) -> np.ndarray:
        return np.searchsorted(bounds, values, "right")

    # Cross each metric with the node kind and article location, since its meaning depends on both. Size features are
    # masked inside an article, where short passages are as likely to be content as long ones.
    context = (
        np.where(kinds >= _PROSE, kinds, _PLAIN),
        outside_suspect,
        in_article,
        articles[roots] > 0,
    )
    size_mask = ~in_article[forest.parents]
    features = [
        (tags,),
        (kinds,),
        (*context, size_mask * bucketize(chars, 0, 1, 20, 60, 150, 400, 1000)),
        (
            *context,
            size_mask
            * bucketize(
                prose_chars / np.maximum(prose_chars[roots], 1),
                0,
                0.02,
                0.1,
                0.3,
                0.6,
                0.999,
            ),
        ),
        (
            *context,
            size_mask * (prose_chars == max_child_chars[forest.parents]),
            bucketize(paragraphs, 1, 2, 4),
        ),
        (*context, bucketize(link_chars / np.maximum(chars, 1), 0.01, 0.2, 0.5, 0.8)),
        (*context, in_main, articles > 0),
        (kinds, titles > 0, titles[roots] > titles),
    ]
    hashed = [
        chain([part.astype(np.uint64) for part in parts]) + index
        for index, parts in enumerate(features)
    ]
    return forest, (np.column_stack(hashed) % _FEATURE_BUCKETS).astype(np.int64)


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Label nodes for training. Content extends up to its lowest common container, whose ancestors are frames."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    match_counts = [int(node.tag == TEXT_TAG and node.text in lines) for node in nodes]
    for child in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[child].parent] += match_counts[child]
    containers = (
        i
        for i, node in enumerate(nodes)
        if _encode_element(node.tag, node.names)[1] not in (_PROSE, _LEAF)
    )
    content_root = max(i for i in containers if match_counts[i] == match_counts[0])
    return [
        BOILERPLATE if not count else FRAME if i < content_root else CONTENT
        for i, count in enumerate(match_counts)
    ]
