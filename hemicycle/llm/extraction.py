"""Main-text extraction from web pages, using a graphical model over each page's DOM tree.

Each node is classified as an article wrapper, boilerplate or content. Messages are passed up and
down the tree, so long paragraphs raise their container's content probability, while a container
that looks like a comment section lowers that of its paragraphs.
"""

import sys
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import arrow_safe_text, make_batch_udf
from hemicycle.llm.page_tree import Node, describe, parse_page
from hemicycle.llm.rows import with_struct_fields
from hemicycle.llm.tree_model import Tree, TreeModel, fit_trees

SAMPLE_PAGES = 2_000
BLOCK_SEPARATOR = "\n\n"
WRAPPER, BOILERPLATE, CONTENT = STATES = range(3)

_SLICE_BYTES = 2**19
_PARSING_TASKS = 6


def fit_extractor(
    labelled_pages: DataFrame, sample_pages: int = SAMPLE_PAGES
) -> TreeModel:
    """Train a model on the ``html`` and ``main_text`` of at most ``sample_pages`` pages.

    ``main_text`` must be in the format returned by :func:`extract_main_text`. A model trained on
    empty input extracts nothing.
    """

    def annotate_batch(pages: pa.Array, main_texts: pa.Array) -> list:
        parsed = list(map(parse_page, pages.to_pylist()))
        trees = list(map(describe, parsed))
        return [
            [tree.parents for tree in trees],
            [tree.depths for tree in trees],
            [list(map("\n".join, tree.features)) for tree in trees],
            list(map(_label_nodes, parsed, main_texts.to_pylist())),
        ]

    schema = "parents array<int>, depths array<int>, features array<string>, states array<int>"
    annotations = make_batch_udf(annotate_batch, schema)(
        arrow_safe_text("html"), arrow_safe_text("main_text")
    )
    sample = labelled_pages.select(
        "html", "main_text", F.xxhash64("html", "main_text").alias("lot")
    )
    sample = sample.orderBy("lot").limit(sample_pages).repartition(_PARSING_TASKS)
    rows = sample.select("lot", annotations).toArrow().sort_by("lot")[1].to_pylist()
    trees = [
        Tree(
            row["parents"], row["depths"], [*map(_parse_feature_names, row["features"])]
        )
        for row in rows
    ]
    return fit_trees(trees, [row["states"] for row in rows], len(STATES))


def extract_main_text(pages: DataFrame, model: TreeModel) -> DataFrame:
    """Extract the main ``text`` from the full ``html``, and add ``n_chars`` and ``confidence``.

    Blocks with a content probability above 0.5 are joined by blank lines in document order, with
    character references decoded and whitespace collapsed. The confidence is the length-weighted
    mean probability of the keep-or-drop decisions over all blocks. Null, empty and textless pages
    give an empty string with confidence 1. Rows are processed independently, without a shuffle.
    """

    def extract_batch(batch: pa.Array) -> tuple:
        parsed = list(map(parse_page, batch.to_pylist()))
        texts, confidences = [], []
        for nodes, marginals in zip(
            parsed, model.marginals(list(map(describe, parsed)))
        ):
            content_probs = marginals[:, CONTENT].tolist()
            blocks = [
                (node.text, prob)
                for node, prob in zip(nodes, content_probs)
                if node.text
            ]
            texts.append(
                BLOCK_SEPARATOR.join(text for text, prob in blocks if prob > 0.5)
            )
            expected_error = sum(
                len(text) * min(prob, 1 - prob) for text, prob in blocks
            )
            confidences.append(
                1 - expected_error / max(sum(len(text) for text, _ in blocks), 1)
            )
        return texts, list(map(len, texts)), confidences

    extract_udf = make_batch_udf(
        extract_batch, "text string, n_chars long, confidence double", _SLICE_BYTES
    )
    return with_struct_fields(pages, extract_udf(arrow_safe_text("html")))


def _parse_feature_names(features: str) -> list[str]:
    return list(map(sys.intern, features.split("\n")))


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Label each node by aligning the page's text blocks with ``main_text``.

    The smallest element containing all matched blocks is content, as are the paths down to them.
    """
    target_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    leaves = [i for i, node in enumerate(nodes) if node.text]
    matcher = SequenceMatcher(
        None, [nodes[leaf].text for leaf in leaves], target_blocks, autojunk=False
    )
    match_counts = [0] * len(nodes)
    for start, _, size in matcher.get_matching_blocks():
        for leaf in leaves[start : start + size]:
            match_counts[leaf] = 1
    for i in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[i].parent] += match_counts[i]
    states = [CONTENT if count else BOILERPLATE for count in match_counts]
    states[0] = CONTENT if match_counts[0] else WRAPPER
    for node, count in zip(nodes[1:], match_counts[1:]):
        if count == match_counts[0] > 0 and not node.text:
            states[node.parent] = WRAPPER
    return states
