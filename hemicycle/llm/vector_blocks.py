"""Exact inner-product search within score windows, over Parquet blocks with zone maps.

Vectors are sorted along a Hilbert curve and split into blocks, so nearby vectors share a block. A
block's zone map stores the minimum and maximum of each dimension. Interval arithmetic turns these
into bounds on an anchor's scores in the block, and the block is read for that anchor only if the
bounds overlap one of its windows.

A unit of work is a batch of anchors against a page of blocks, both of bounded size. Nothing is
broadcast or collected except one range per dimension. Pruning depends on the data: most blocks are
skipped when vectors cluster, and none when they are uniform in a high-dimensional space.
"""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    concat_ranges,
)
from hemicycle.llm.expressions import indices
from hemicycle.llm.hilbert import hilbert_keys
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.sequences import ORDINAL, with_row_numbers
from hemicycle.scratch import stage

_MAX_EXACT_DOUBLE_INT = 2**53
_ROUNDING_TOLERANCE = 2.0**-40
_BLOCK_SCHEMA = """ids array<long>, labels array<long>, is_anchor array<boolean>, vectors array<long>,
    lows array<long>, highs array<long>, first_label long, last_label long"""


class BlockLayout(NamedTuple):
    """The sizes of blocks, pages and batches, and the Hilbert curve's bits per dimension."""

    block_rows: int = 256
    page_blocks: int = 32
    batch_anchors: int = 2048
    curve_bits: int = 4


class BlockIndex(NamedTuple):
    """Vector ``blocks``, one per row, and their zone maps (``zones``), grouped into ``pages``."""

    blocks: DataFrame
    zones: DataFrame
    pages: int
    layout: BlockLayout

    @classmethod
    def build(
        cls, df: DataFrame, layout: BlockLayout, by_label: bool = False
    ) -> "BlockIndex":
        """Index the output of :func:`with_hilbert_index`, optionally sorting by label first."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (_pack_blocks(batch, layout.block_rows) for batch in batches)

        ordered = df.orderBy(*["label"] * by_label, "place", "id").drop("place")
        blocks = ordered.mapInArrow(pack_batches, _BLOCK_SCHEMA)
        blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()))
        zones = blocks.select("block", "lows", "highs", "first_label", "last_label")
        zones = _with_chunk_ids(zones, "block", "page", layout.page_blocks)
        return cls(blocks, zones, ceil(blocks.count() / layout.page_blocks), layout)

    def choose_blocks(self, anchors: DataFrame, same_label: bool) -> DataFrame:
        """Return each ``block`` a ``batch`` must read, and the anchors needing it (``readers``)."""
        return self._choose(*self._deal(anchors), same_label)

    def search(self, anchors: DataFrame, same_label: bool, count: int) -> DataFrame:
        """Return the top ``count`` rows per window: ``anchor``, ``window``, ``id`` and ``score``.

        ``anchors`` must be staged, with a ``monotonically_increasing_id`` in ``anchor``, plus
        ``id``, ``label``, ``vector`` and ``windows`` (inclusive ``low`` to ``high`` score ranges).
        If ``same_label`` is set, candidates have the anchor's label and a different id; otherwise
        they have a different label. ``rank`` orders them by descending score and then by id.
        """

        def scan_page(blocks: pa.Table, batch: pa.Table) -> pa.Table:
            return _scan(blocks, _Anchors.of(batch), same_label, count)

        replicated, num_batches = self._deal(anchors)
        selected = stage(self._choose(replicated, num_batches, same_label))
        contents = self.blocks.select("block", "ids", "labels", "vectors")
        fetched = lookup_join(selected, contents, "block", "inner", may_broadcast=False)
        cogrouped = fetched.groupBy("batch", "page").cogroup(
            replicated.groupBy("batch", "page")
        )
        matches = cogrouped.applyInArrow(
            scan_page, "anchor long, window long, id long, score long"
        )
        rank_window = Window.partitionBy("anchor", "window").orderBy(
            F.desc("score"), "id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= count
        )

    def _deal(self, anchors: DataFrame) -> tuple[DataFrame, int]:
        """Return each ``batch`` of anchors replicated per ``page``, and the number of batches."""
        projected = anchors.select("anchor", "id", "label", "vector", "windows")
        batched = _with_chunk_ids(
            projected, "anchor", "batch", self.layout.batch_anchors
        )
        replicated = batched.withColumn("page", F.explode(indices(F.lit(self.pages))))
        return replicated, ceil(anchors.count() / self.layout.batch_anchors)

    def _choose(
        self, replicated: DataFrame, num_batches: int, same_label: bool
    ) -> DataFrame:
        def prune_blocks(zones: pa.Table, batch: pa.Table) -> pa.Table:
            anchors = _Anchors.of(batch)
            must_read = anchors.must_read(zones, same_label).T
            anchor_indices = to_list_array(
                np.nonzero(must_read)[1].astype(np.int32), must_read.sum(axis=1)
            )
            candidates = zones.select(["batch", "page", "block"]).append_column(
                "readers", anchor_indices
            )
            return candidates.filter(must_read.any(axis=1))

        zones = self.zones.withColumn("batch", F.explode(indices(F.lit(num_batches))))
        cogrouped = zones.groupBy("batch", "page").cogroup(
            replicated.groupBy("batch", "page")
        )
        return cogrouped.applyInArrow(
            prune_blocks, "batch int, page int, block long, readers array<int>"
        )


def with_hilbert_index(df: DataFrame, bits: int) -> DataFrame:
    """Add ``place``, each row's Hilbert index within the bounding box of all vectors.

    ``df`` must have ``id``, ``label``, ``is_anchor`` and an integer ``vector``, all non-null.
    Shorter vectors are padded with zeros.
    """
    num_dims = max(df.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    padding = F.array_repeat(F.lit(0).cast("long"), num_dims - F.size("vector"))
    df = df.withColumn("vector", F.concat("vector", padding))
    bounds = (
        df.select(F.posexplode("vector")).groupBy("pos").agg(F.min("col"), F.max("col"))
    )
    _, lows, highs = np.array(sorted(bounds.collect()), np.int64).reshape(-1, 3).T

    def encode_vectors(vectors: pa.Array) -> tuple[list[bytes]]:
        cells = (lists_to_matrix(vectors) - lows << bits) // (highs - lows + 1)
        return (list(map(bytes, hilbert_keys(cells, bits))),)

    return stage(
        df.withColumn(
            "place", make_batch_udf(encode_vectors, "place binary")("vector")["place"]
        )
    )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using doubles for speed when they are lossless."""
    upper_bound = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    dtype = np.float64 if upper_bound < _MAX_EXACT_DOUBLE_INT else np.int64
    return (left.astype(dtype) @ right.astype(dtype).T).astype(np.int64)


class _Anchors(NamedTuple):
    """An anchor batch sorted by ``numbers``. Windows are flattened, with ``sizes`` per anchor."""

    numbers: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table) -> "_Anchors":
        batch = batch.sort_by("anchor")
        windows = batch["windows"].combine_chunks()
        return cls(
            *(batch[name].to_numpy() for name in ("anchor", "id", "label")),
            lists_to_matrix(batch["vector"]),
            windows.value_lengths().to_numpy(),
            *(bounds.to_numpy() for bounds in windows.flatten().flatten()),
        )

    def must_read(self, zones: pa.Table, same_label: bool) -> np.ndarray:
        """Return an anchor-by-zone mask of blocks that may hold a row in an anchor's windows."""
        lows, highs = (
            lists_to_matrix(zones[name]).astype(float).T for name in ("lows", "highs")
        )
        vectors = self.vectors.astype(float)
        midpoint = vectors @ (lows + highs) / 2
        radius = abs(vectors) @ (
            (highs - lows) / 2 + _ROUNDING_TOLERANCE * (abs(lows) + abs(highs))
        )
        anchor_indices = np.repeat(np.arange(len(self.ids)), self.sizes)
        overlaps = (midpoint + radius)[anchor_indices] >= self.lows[:, None]
        overlaps &= (midpoint - radius)[anchor_indices] <= self.highs[:, None]
        first, last = (zones[name].to_numpy() for name in ("first_label", "last_label"))
        labels = self.labels[:, None]
        has_label = (
            (first <= labels) & (labels <= last)
            if same_label
            else (first != labels) | (last != labels)
        )
        return (
            np.logical_or.reduceat(overlaps, sizes_to_offsets(self.sizes)[:-1])
            & has_label
        )


def _scan(
    blocks: pa.Table, anchors: _Anchors, same_label: bool, count: int
) -> pa.Table:
    """Return a page's top ``count`` rows per window. Full windows skip lower-scoring rows."""
    offsets = sizes_to_offsets(anchors.sizes)
    lows = anchors.lows.copy()
    top_k = np.zeros((3, 0), np.int64)
    for block in zip(*blocks.select(["readers", "ids", "labels", "vectors"]).columns):
        block_anchors, ids, labels, vectors = (
            field.values.to_numpy() for field in block
        )
        scores = inner_products(
            anchors.vectors[block_anchors], vectors.reshape(len(ids), -1)
        )
        labels_match = anchors.labels[block_anchors, None] == labels
        is_candidate = (
            labels_match & (anchors.ids[block_anchors, None] != ids)
            if same_label
            else ~labels_match
        )
        windows = concat_ranges(offsets[block_anchors], anchors.sizes[block_anchors])
        scores, is_candidate = (
            np.repeat(m, anchors.sizes[block_anchors], 0)
            for m in (scores, is_candidate)
        )
        is_candidate &= (scores >= lows[windows, None]) & (
            scores <= anchors.highs[windows, None]
        )
        window, row = np.nonzero(is_candidate)
        top_k = np.hstack([top_k, [windows[window], ids[row], scores[window, row]]])
        top_k = top_k[:, np.lexsort([top_k[1], -top_k[2], top_k[0]])]
        ranks = np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
        lows[top_k[0, ranks == count]] = top_k[2, ranks == count]
        top_k = top_k[:, ranks <= count]
    anchor_indices = np.searchsorted(offsets, top_k[0], side="right") - 1
    columns = (
        anchors.numbers[anchor_indices],
        top_k[0] - offsets[anchor_indices],
        top_k[1],
        top_k[2],
    )
    return pa.table(list(columns), names=["anchor", "window", "id", "score"])


def _pack_blocks(batch: pa.RecordBatch, block_rows: int) -> pa.RecordBatch:
    starts = np.arange(0, len(batch), block_rows)
    sizes = np.diff(starts, append=len(batch))
    vectors = lists_to_matrix(batch["vector"])
    widths = np.full(len(starts), vectors.shape[1])
    return pa.record_batch(
        {
            "ids": to_list_array(batch["id"], sizes),
            "labels": to_list_array(batch["label"], sizes),
            "is_anchor": to_list_array(batch["is_anchor"], sizes),
            "vectors": to_list_array(vectors.ravel(), sizes * widths),
            "lows": to_list_array(np.minimum.reduceat(vectors, starts).ravel(), widths),
            "highs": to_list_array(
                np.maximum.reduceat(vectors, starts).ravel(), widths
            ),
            "first_label": np.minimum.reduceat(batch["label"].to_numpy(), starts),
            "last_label": np.maximum.reduceat(batch["label"].to_numpy(), starts),
        }
    )


def _with_chunk_ids(
    df: DataFrame, order_col: str, output_col: str, chunk_size: int
) -> DataFrame:
    """Assign a zero-based id to each chunk of ``chunk_size`` rows, ordered by ``order_col``.

    ``order_col`` must hold a staged ``monotonically_increasing_id``.
    """
    numbered = with_row_numbers(
        df.withColumn(ORDINAL, F.col(order_col)), [], output_col
    )
    chunk_id = F.call_function("div", F.col(output_col) - 1, F.lit(chunk_size))
    return numbered.withColumn(output_col, chunk_id.cast("int")).drop(ORDINAL)
