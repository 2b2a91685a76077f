"""Hard negative mining for contrastive training.

A hard negative has a different label from the anchor but scores almost as high as a positive.
Mining runs two exact searches over :mod:`hemicycle.llm.vector_blocks`:

1. Search for positives in blocks sorted by label first. An anchor's own block already contains
   nearby rows with the same label, and their scores give a lower bound for the search.
2. Search for negatives in the score range just below each positive, using blocks sorted only by
   Hilbert index.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import to_list_array
from hemicycle.llm.vector_blocks import (
    BlockIndex,
    BlockLayout,
    with_hilbert_index,
    inner_products,
)
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

# If two vectors have squared norms below this limit, their inner product is also below it.
SCORE_LIMIT = 2**62


class Settings(NamedTuple):
    """Settings for hard negative mining.

    A negative must score between ``floor_percent`` and 100 percent of its positive's score. Each
    component x is quantised to the integer ``floor(scale * x)``, which makes scores exact.
    """

    positives: int = 5
    negatives: int = 5
    floor_percent: int = 80
    scale: int = 256
    layout: BlockLayout = BlockLayout()


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, settings: Settings = Settings()
) -> DataFrame:
    """Find the top negatives for each anchor-positive pair, within the positive's score range.

    Input rows need a ``vec_id``, an integer ``label`` and an ``embedding``; other columns are
    ignored. Scores are inner products with the anchor, ranked in descending order with ties broken
    by ascending id. Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both
    scores.

    A row is skipped if its id, label, vector or any component is null, a component is not finite,
    or its squared norm reaches ``SCORE_LIMIT``. Short and empty vectors are zero-padded. A positive
    that scores below 0 gets no negatives. Rows with the same id are treated separately, but are
    never each other's positives. Empty input gives empty output.
    """
    vectors = _quantise_embeddings(embeddings, is_anchor, settings.scale)
    vectors = with_hilbert_index(vectors, settings.layout.curve_bits)
    label_index = BlockIndex.build(vectors, settings.layout, by_label=True)
    anchors = _with_anchor_id(_build_anchors(label_index.blocks, settings.positives))
    matches = label_index.search(anchors, same_label=True, count=settings.positives)

    sorted_positives = F.sort_array(
        F.collect_list(F.struct("rank", "id", "score"))
    ).alias("positives")
    positives = matches.filter("score >= 0").groupBy("anchor").agg(sorted_positives)
    score_ranges = F.transform(
        "positives.score", lambda score: _score_range(score, settings.floor_percent)
    )
    anchors = lookup_join(anchors, stage(positives), "anchor", "inner").withColumn(
        "windows", score_ranges
    )
    anchors = _with_anchor_id(anchors.orderBy("anchor"))
    spatial_index = BlockIndex.build(vectors, settings.layout)
    matches = spatial_index.search(anchors, same_label=False, count=settings.negatives)

    anchor_lookup = anchors.select(
        "anchor", F.col("id").alias("anchor_id"), "positives"
    )
    positive = F.col("positives")[F.col("window").cast("int")]
    return lookup_join(matches, anchor_lookup, "anchor", "inner").select(
        "anchor_id",
        positive["id"].alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    # Null, infinite and NaN components propagate to the sum, so the limit check rejects them too.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        F.isnotnull("vec_id") & F.isnotnull("label") & (squared_norm < SCORE_LIMIT)
    )
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("long").alias("id"),
        F.col("label").cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )


def _build_anchors(blocks: DataFrame, num_positives: int) -> DataFrame:
    """Return the anchors in block order, each with a score range that contains its positives."""

    def seed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _seed_lower_bounds(batch.slice(i, 1), num_positives)
                for i in range(len(batch))
            )

    anchor_blocks = blocks.filter(F.array_contains("is_anchor", True))
    anchor_blocks = anchor_blocks.select("ids", "labels", "is_anchor", "vectors")
    anchors = anchor_blocks.mapInArrow(
        seed_partition, "id long, label long, vector array<long>, low long"
    )
    score_range = F.struct("low", F.lit(np.iinfo(np.int64).max).alias("high"))
    return anchors.withColumn("windows", F.array(score_range))


def _seed_lower_bounds(block: pa.RecordBatch, num_positives: int) -> pa.RecordBatch:
    ids, labels, is_anchor, vectors = (
        column.flatten().to_numpy(zero_copy_only=False) for column in block
    )
    vectors = vectors.reshape(len(ids), -1)
    min_score = np.iinfo(np.int64).min
    is_candidate = (labels[is_anchor, None] == labels) & (ids[is_anchor, None] != ids)
    scores = np.where(
        is_candidate, inner_products(vectors[is_anchor], vectors), min_score
    )
    padded = np.pad(scores, [(0, 0), (num_positives, 0)], constant_values=min_score)
    anchor_vectors = to_list_array(
        vectors[is_anchor].ravel(), np.full(is_anchor.sum(), vectors.shape[1])
    )
    columns = (
        ids[is_anchor],
        labels[is_anchor],
        anchor_vectors,
        np.sort(padded)[:, -num_positives],
    )
    return pa.record_batch(list(columns), names=["id", "label", "vector", "low"])


def _score_range(score: Column, floor_percent: int) -> Column:
    lower_bound = F.call_function(
        "div", score.cast("decimal(20, 0)") * floor_percent + 99, F.lit(100)
    )
    return F.struct(lower_bound.alias("low"), score.alias("high"))


def _with_anchor_id(anchors: DataFrame) -> DataFrame:
    return stage(anchors.withColumn("anchor", F.monotonically_increasing_id()))
