"""Near-duplicate detection using a Jaccard similarity self-join on word n-grams.

1. Deduplicate identical texts, keeping one representative of each.
2. Shuffle representatives by their MinHash band hashes. The smallest ``doc_id`` in a bucket is its
   anchor, and all buckets with the same anchor are verified together. A text is therefore shuffled
   once per distinct anchor (usually just once), rather than once per band or candidate pair.
3. Split large groups into blocks, with each block pair as one unit of work. A unit verifies its
   candidate pairs on their full n-gram sets and emits one row per document, never one per pair.
   Each pair is verified only for its first matching band, to avoid double counting.
4. Cluster the matches into duplicate classes using connected components.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.batches import arrow_safe_text, to_list_array, make_batch_udf
from hemicycle.llm.expressions import indices, text_or_empty
from hemicycle.llm.rows import select_one_row_per_key, row_key
from hemicycle.llm.shingles import Banding, band_hashes, jaccard, hash_word_ngrams
from hemicycle.operators.graphs import connected_components
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import ScratchFolder, stage


class Settings(NamedTuple):
    """Matching and partitioning settings for the similarity join.

    A pair exactly at ``threshold`` is found with probability ``recall``, and more similar pairs
    with higher probability. A block holds about ``block_documents`` texts or ``block_grams``
    n-grams, whichever limit is reached first.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 128
    block_documents: int = 1024
    block_grams: int = 2**19

    def banding(self) -> Banding:
        """Return the number of LSH bands and rows per band."""
        return Banding.reaching(self.recall, self.threshold, self.max_hashes)


def jaccard_join(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id`` and ``n_links`` per document.

    ``n_links`` counts the other documents whose Jaccard similarity meets the threshold, including
    exact duplicates. ``class_id`` is the smallest ``doc_id`` in the connected component. Matching
    ignores case and whitespace differences. A text shorter than one n-gram only matches texts with
    the same words; null, empty and blank texts match each other. Rows with the same ``doc_id`` are
    deduplicated, keeping the text with the lowest hash. Rows with a null ``doc_id`` are dropped.
    """
    return _compute_classes(docs, settings).select("row.doc_id", "class_id", "n_links")


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each :func:`jaccard_join` class."""
    representatives = _compute_classes(docs, settings).filter("row.doc_id = class_id")
    return select_one_row_per_key(docs, row_key(), representatives).select("doc.*")


def _compute_classes(docs: DataFrame, settings: Settings) -> DataFrame:
    with ScratchFolder(docs.sparkSession) as scratch:
        sketches = scratch.stage(_compute_sketches(docs, settings))
        distinct_sketches = scratch.stage(
            sketches.groupBy("digest").agg(
                F.min("row").alias("row"),
                F.min("row.doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("grams").alias("grams"),
                F.first("buckets").alias("buckets"),
            )
        )
        candidates = scratch.stage(
            _find_candidates(distinct_sketches, settings.banding().bands, scratch)
        )
        replicated = _replicate_to_block_pairs(docs, candidates, settings, scratch)
        node_classes = _assign_class_ids(
            scratch.stage(_verify_candidates(replicated, settings)), scratch
        )
        digest_classes = lookup_join(distinct_sketches, node_classes, "node").select(
            "digest",
            F.coalesce("class_id", "node").alias("class_id"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
        return stage(
            lookup_join(
                sketches.select("row", "digest"),
                digest_classes,
                "digest",
                spread_by="row",
            )
        )


def _compute_sketches(docs: DataFrame, settings: Settings) -> DataFrame:
    """Compute each document's ``row`` key, text ``digest``, ``grams`` count and LSH ``buckets``."""
    banding = settings.banding()

    def sketch_batch(texts: pa.Array) -> tuple:
        ngram_hashes, sizes = hash_word_ngrams(texts, settings.n)
        buckets = band_hashes(ngram_hashes, sizes, banding)
        return sizes, to_list_array(buckets.ravel(), np.full(len(texts), banding.bands))

    sketches = docs.filter(F.isnotnull("doc_id")).select(
        row_key(),
        F.unhex(F.md5(text_or_empty())).alias("digest"),
        make_batch_udf(sketch_batch, "grams long, buckets array<long>")(
            arrow_safe_text()
        ).alias("sketch"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("row.doc_id").orderBy("row.content")
    )
    deduplicated = sketches.withColumn("place", row_number).filter("place = 1")
    return deduplicated.select("row", "digest", "sketch.*")


def _find_candidates(
    distinct_sketches: DataFrame, num_bands: int, scratch: ScratchFolder
) -> DataFrame:
    """Return representatives that share an LSH bucket, with their bucket ``anchors`` by band."""
    entries = distinct_sketches.select(
        "node", F.posexplode("buckets").alias("band", "bucket")
    )
    bucket_bounds = entries.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    shared_buckets = scratch.stage(bucket_bounds.filter("anchor < last").drop("last"))
    node_anchors = (
        lookup_join(
            entries,
            shared_buckets,
            "bucket",
            "inner",
            spread_by="node",
            may_broadcast=False,
        )
        .groupBy("node")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band", "anchor"))).alias("met")
        )
    )
    anchors = F.transform(
        indices(F.lit(num_bands)), lambda band: F.coalesce(F.col("met")[band], "node")
    )
    groups = F.array_distinct(F.map_values("met"))
    return distinct_sketches.join(node_anchors, "node").select(
        "row",
        "node",
        "copies",
        "grams",
        anchors.alias("anchors"),
        groups.alias("groups"),
    )


def _replicate_to_block_pairs(
    docs: DataFrame, candidates: DataFrame, settings: Settings, scratch: ScratchFolder
) -> DataFrame:
    """Replicate each candidate's text per ``anchor`` and block pair (``low``, ``high``)."""
    anchor = F.explode("groups").alias("anchor")
    required_blocks = F.greatest(
        F.count("*") / settings.block_documents, F.sum("grams") / settings.block_grams
    )
    block_counts = candidates.select("grams", anchor).groupBy("anchor")
    block_counts = block_counts.agg(
        F.least(F.ceil(required_blocks), F.count("*")).cast("int").alias("blocks")
    )
    texts = select_one_row_per_key(docs.select("doc_id", "text"), row_key(), candidates)
    members = texts.join(candidates.hint("shuffle_hash"), "row").select(
        "node", "copies", "anchors", arrow_safe_text("doc.text").alias("text"), anchor
    )
    large_groups = scratch.stage(block_counts.filter("blocks > 1"))
    members = lookup_join(members, large_groups, "anchor", spread_by="node").fillna(
        1, ["blocks"]
    )
    return (
        members.withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", F.explode(indices(F.col("blocks"))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _verify_candidates(replicated: DataFrame, settings: Settings) -> DataFrame:
    """Verify the candidates in each block pair using exact Jaccard similarity.

    Returns each matched ``node`` with its ``links`` count and its local component ``root``.
    """

    def verify_block_pair(key: tuple, members: pa.Table) -> pa.Table:
        anchor, low, high = (part.as_py() for part in key)
        members = members.sort_by("node").combine_chunks().to_batches()[0]
        nodes, copies, blocks = (
            members[name].to_numpy() for name in ("node", "copies", "block")
        )
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        anchors = members["anchors"].flatten().to_numpy().reshape(len(nodes), -1)
        is_match = _is_first_shared_bucket(anchor, anchors[left], anchors[right])
        is_match = np.triu(is_match, 1) if low == high else is_match
        if is_match.any():
            is_match &= (
                jaccard(members["text"], settings.n, left, right) >= settings.threshold
            )
        src, dst = (side[idx] for side, idx in zip((left, right), np.nonzero(is_match)))
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, src, copies[dst])
        np.add.at(link_counts, dst, copies[src])
        roots = nodes[_component_roots(len(nodes), src, dst)]
        return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
            link_counts > 0
        )

    block_pairs = replicated.groupBy("anchor", "low", "high")
    return block_pairs.applyInArrow(
        verify_block_pair, "node long, root long, links long"
    )


def _is_first_shared_bucket(
    anchor: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the document pairs whose first shared bucket belongs to ``anchor``."""
    seen, is_first = np.zeros((2, len(left), len(right)), bool)
    for left_anchors, right_anchors in zip(left.T[:, :, None], right.T):
        same_anchor = left_anchors == right_anchors
        is_first |= same_anchor & ~seen & (left_anchors == anchor)
        seen |= same_anchor
    return is_first


def _component_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest index in each node's connected component, given edges ``src``-``dst``."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _assign_class_ids(links: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute the ``class_id`` and total ``links`` of each matched ``node``."""
    components = connected_components(links.select("node", "root").toDF("a", "b"))
    class_ids = scratch.stage(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    return lookup_join(components, class_ids, "component", spread_by="node").join(
        link_counts, "node"
    )
