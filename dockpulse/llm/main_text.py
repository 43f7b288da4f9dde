"""Extract the main content of a web page with a graphical model over its DOM tree.

Each node is a wrapper around the article, part of the article, or boilerplate. Parent-child
potentials propagate evidence: a two-word paragraph is kept because its siblings identify the parent
as an article, and a long user comment is dropped because an ancestor looks like a comment section.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, flatten, xxhash64

from dockpulse.llm import dom, tree_model
from dockpulse.llm.batches import apply_text_udf
from dockpulse.llm.corpus import string_or_empty
from dockpulse.llm.dom_features import extract_node_features
from dockpulse.llm.tree_model import Forest
from dockpulse.sources.scratch import materialize

STATES = WRAPPER, ARTICLE, BOILERPLATE = range(3)
BLOCK_SEPARATOR = "\n\n"

_NODES_PER_BATCH = 5_000
_PAGES_PER_STEP = 16
_LABELLED_TREE_SCHEMA = (
    "parents array<int>, features array<array<string>>, states array<int>"
)


@dataclass(frozen=True)
class ContentModel:
    """A feature-to-index vocabulary and each feature's weights for parent-child state pairs."""

    vocabulary: dict[str, int]
    weights: np.ndarray

    def content_marginals(self, trees: Sequence[list[dom.Node]]) -> np.ndarray:
        """Return each node's probability of being article content, concatenated across trees."""
        featurised_trees = [
            ([node.parent for node in tree], extract_node_features(tree))
            for tree in trees
        ]
        pair_marginals = tree_model.pair_marginals(
            _build_forest(featurised_trees, self.vocabulary), self.weights
        )
        return pair_marginals[:, :, ARTICLE].sum(axis=1)


def train(
    labelled_pages: DataFrame, max_pages: int = 1_500, epochs: int = 12
) -> ContentModel:
    """Fit the potentials on at most ``max_pages`` labelled pages, sampled by a hash of the page.

    Executors parse and label the trees; the weights are fitted on that bounded sample. Rows with a
    null in either column are dropped. A model trained on no pages never extracts any content.

    Args:
        labelled_pages: DataFrame with ``html`` and the ``text`` expected from :func:`extract`.
    """
    valid_pages = labelled_pages.select(
        "html", "text", xxhash64("html", "text").alias("order")
    ).dropna()
    n_partitions = labelled_pages.sparkSession.sparkContext.defaultParallelism
    sampled_pages = (
        valid_pages.orderBy("order").limit(max_pages).repartition(n_partitions)
    )
    tree = apply_text_udf(
        _build_labelled_tree, _LABELLED_TREE_SCHEMA, col("html"), col("text")
    )
    trees = materialize(
        sampled_pages.select("order", tree.alias("tree")), "labelled-trees"
    )
    feature_names = (
        trees.select(explode(flatten("tree.features")).alias("name"))
        .distinct()
        .collect()
    )
    vocabulary = {name: index for index, (name,) in enumerate(sorted(feature_names))}
    sample = trees.select("order", "tree.*").toArrow().sort_by("order")
    batches = []
    for offset in range(0, len(sample), _PAGES_PER_STEP):
        batch = sample.slice(offset, _PAGES_PER_STEP).to_pydict()
        forest = _build_forest(zip(batch["parents"], batch["features"]), vocabulary)
        batches.append((forest, np.concatenate(batch["states"])))
    return ContentModel(
        vocabulary, tree_model.fit(batches, len(vocabulary), len(STATES), epochs)
    )


def extract(pages: DataFrame, model: ContentModel) -> DataFrame:
    """Extract each page's text blocks with an article probability above 0.5, in document order.

    A null or empty page yields an empty string. Duplicate rows and null ids are preserved.
    Pages are never truncated, extra columns are ignored, and empty input gives an empty result.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html``.

    Returns:
        ``page_id``, ``url``, the ``text`` with a blank line between blocks, and ``confidence``:
        the expected share of the page's visible characters that were classified correctly.
    """
    html_pages = pages.select(
        "page_id", "url", string_or_empty("html").cast("binary").alias("html")
    )
    schema = (
        html_pages.drop("html").schema.add("text", "string").add("confidence", "double")
    )

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            articles = [
                page
                for trees in _parse_in_batches(batch["html"])
                for page in _extract_articles(trees, model)
            ]
            yield (
                batch.drop_columns("html")
                .append_column(
                    "text", pa.array([text for text, _ in articles], pa.string())
                )
                .append_column(
                    "confidence",
                    pa.array([confidence for _, confidence in articles], pa.float64()),
                )
            )

    return html_pages.mapInArrow(extract_batches, schema)


def _build_forest(
    trees: Iterable[tuple[list, list]], vocabulary: dict[str, int]
) -> Forest:
    def encode_features(names: list[str]) -> list[int]:
        return [vocabulary[name] for name in names if name in vocabulary]

    return Forest.of(
        [(parents, list(map(encode_features, features))) for parents, features in trees]
    )


def _parse_in_batches(pages: pa.Array) -> Iterator[list[list[dom.Node]]]:
    """Parse pages into DOM trees, yielding a batch whenever the node count reaches the limit."""
    trees, n_nodes = [], 0
    for html in pages:
        trees.append(dom.parse(html.as_py().decode(errors="replace")))
        n_nodes += len(trees[-1])
        if n_nodes >= _NODES_PER_BATCH:
            yield trees
            trees, n_nodes = [], 0
    if trees:
        yield trees


def _extract_articles(
    trees: list[list[dom.Node]], model: ContentModel
) -> Iterator[tuple[str, float]]:
    marginals = iter(model.content_marginals(trees).tolist())
    for tree in trees:
        blocks = [(node.text, prob) for node, prob in zip(tree, marginals) if node.text]
        expected_errors = sum(len(text) * min(prob, 1 - prob) for text, prob in blocks)
        confidence = 1 - expected_errors / max(sum(len(text) for text, _ in blocks), 1)
        article_blocks = [text for text, prob in blocks if prob > 0.5]
        yield BLOCK_SEPARATOR.join(article_blocks), round(confidence, 6)


def _build_labelled_tree(html: bytes, text: str) -> dict:
    """Parse and label a page, rooting the article at the target blocks' lowest common ancestor."""
    nodes = dom.parse(html.decode(errors="replace"))
    target_blocks = {
        " ".join(block.split()) for block in text.split(BLOCK_SEPARATOR)
    } - {""}
    match_counts = [int(node.text in target_blocks) for node in nodes]
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    article_root = max(
        i
        for i, node in enumerate(nodes)
        if match_counts[i] == match_counts[0] and node.tag != dom.TEXT_TAG
    )
    states = [
        BOILERPLATE if not n_matches else WRAPPER if index < article_root else ARTICLE
        for index, n_matches in enumerate(match_counts)
    ]
    states[0] = states[0] if match_counts[0] else WRAPPER
    return {
        "parents": [node.parent for node in nodes],
        "features": extract_node_features(nodes),
        "states": states,
    }
