"""Near-duplicate clustering with :mod:`hemicycle.llm.hyperminhash` sketches and LSH.

1. Sketch each text. Texts with identical shingle sets are deduplicated into a single node.
2. Shuffle nodes by their LSH band keys. The smallest node in each bucket is its leader, and all
   buckets with the same leader form a group.
3. Split each group into blocks and process each block pair independently. Similarities are first
   estimated from the sketches. Texts are joined only for nodes with a candidate match, and only
   candidate pairs that are not yet connected are verified by exact Jaccard similarity.
4. Process large groups first, comparing members only with their leader. This connects most of a
   large near-duplicate cluster in linear time. The second pass can then skip comparisons within
   each group's largest component.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    arrow_safe_text,
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_words,
    string_hashes,
)
from hemicycle.llm.expressions import indices
from hemicycle.llm.hyperminhash import BUCKETS, band_keys, estimate_similarity, sketch
from hemicycle.llm.rows import select_one_row_per_key, row_key
from hemicycle.operators.graphs import connected_components
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import ScratchFolder, stage

_BLOCK_PAIR_KEYS = ["leader", "low", "high"]


class Settings(NamedTuple):
    """Texts match at ``min_percent`` Jaccard similarity over ``shingle_words``-word shingles.

    With 6 registers per band, LSH misses a pair at 80% similarity with probability 3 in a million.
    A pair is pruned if its estimate is over ``margin`` standard errors below the threshold, which
    has a similar false negative rate. A block holds about ``block_nodes`` texts or
    ``block_shingles`` shingles, whichever limit is reached first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    band_rows: int = 6
    margin: float = 5.0
    block_nodes: int = 512
    block_shingles: int = 2**18


def near_duplicate_components(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    The component id is the smallest ``doc_id`` in the connected component, and that document is
    kept. ASCII letters are lowercased, and shingles are compared by their 64-bit hashes. A text
    shorter than the shingle width is a single shingle. Null, empty and blank texts have no shingles
    and never match. Each row is evaluated on its own text, so duplicate rows get identical results.
    A row with a null id is kept only if its component has no non-null id. Empty input gives empty
    output, and other columns are ignored.
    """
    return _compute_components(docs, settings).select(
        "row.doc_id", "n_shingles", "component_id", "kept"
    )


def keep_one_per_component(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_components`, with exact duplicates removed."""
    return select_one_row_per_key(
        docs, row_key(), _compute_components(docs, settings).filter("kept")
    ).select("doc.*")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    words = split_words(pc.ascii_lower(texts))
    hashes = np.append(
        string_hashes(words.distinct)[words.codes], np.zeros(width, np.uint64)
    )
    word_counts = np.bincount(words.owners, minlength=len(texts))
    sizes = np.maximum(word_counts - width + 1, word_counts > 0)
    offsets = sizes_to_offsets(word_counts)
    starts = concat_ranges(offsets[:-1], sizes)
    limits = np.repeat(offsets[1:], sizes)
    shingles = np.zeros(len(starts), np.uint64)
    for step in range(width):
        shingles = mix64(shingles + hashes[starts + step] * (starts + step < limits))
    sorted_shingles = map(np.sort, np.split(shingles, sizes_to_offsets(sizes)[1:-1]))
    return [
        np.concatenate([arr[:1], arr[1:][arr[1:] != arr[:-1]]])
        for arr in sorted_shingles
    ]


def _compute_components(docs: DataFrame, settings: Settings) -> DataFrame:
    with ScratchFolder(docs.sparkSession) as scratch:
        sketches = scratch.stage(_compute_sketches(docs, settings.shingle_words))
        nodes = scratch.stage(_deduplicate_sketches(sketches))
        members = scratch.stage(_group_members(nodes, settings.band_rows, scratch))
        texts = scratch.stage(
            _join_texts(docs, nodes.join(members.hint("merge"), "node", "left_semi"))
        )

        def find_edges(groups: DataFrame) -> DataFrame:
            block_pairs = scratch.stage(
                _assign_block_pairs(scratch.stage(groups), settings, scratch)
            )
            return scratch.stage(
                _verify_candidates(
                    _prefilter_candidates(block_pairs, texts, settings), texts, settings
                )
            )

        initial_components = connected_components(
            find_edges(_leader_comparison_groups(members, settings, scratch))
        )
        remaining_edges = find_edges(
            _cross_component_groups(members, initial_components, scratch)
        )
        components = connected_components(remaining_edges.union(initial_components))
        components = scratch.stage(
            lookup_join(components, nodes.select("node", "digest", "first_id"), "node")
        )
        labels = scratch.stage(
            components.groupBy("component").agg(F.min("first_id").alias("name"))
        )
        labelled = lookup_join(
            components, labels, "component", spread_by="node"
        ).select("digest", "name")
        digest_labels = labelled.union(
            nodes.filter("copies > 1").select("digest", "first_id")
        )
        digest_labels = scratch.stage(
            digest_labels.groupBy("digest").agg(F.min("name").alias("name"))
        )
        rows = lookup_join(
            sketches.drop("registers"), digest_labels, "digest", spread_by="row"
        )
        component_id = F.coalesce("name", "row.doc_id")
        is_kept = component_id.eqNullSafe(F.col("row.doc_id")).alias("kept")
        return stage(
            rows.select(
                "row", "n_shingles", component_id.alias("component_id"), is_kept
            )
        )


def _compute_sketches(docs: DataFrame, width: int) -> DataFrame:
    """Return each ``row`` key with the size, ``digest`` and ``registers`` of its shingle set."""

    def sketch_batch(texts: pa.Array) -> tuple:
        sets = shingle_sets(texts, width)
        sizes = np.array(list(map(len, sets)))
        registers = sketch(np.concatenate(sets), sizes)
        return (
            sizes,
            list(map(xxhash.xxh3_128_digest, sets)),
            list(map(bytes, registers)),
        )

    sketch_udf = make_batch_udf(
        sketch_batch, "n_shingles long, digest binary, registers binary"
    )
    return docs.select(row_key(), sketch_udf(arrow_safe_text()).alias("set")).select(
        "row", "set.*"
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct non-empty shingle set, with a representative ``row``."""
    grouped = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
    return grouped.agg(
        F.min("row").alias("row"),
        F.min("row.doc_id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first("registers").alias("registers"),
    ).withColumn("node", F.monotonically_increasing_id())


def _group_members(
    nodes: DataFrame, band_rows: int, scratch: ScratchFolder
) -> DataFrame:
    """Pair each ``node`` with the ``leader`` of every LSH bucket it shares with another node."""

    def compute_band_keys(registers: pa.Array) -> tuple:
        keys = band_keys(_decode_registers(registers), band_rows)
        return (to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1])),)

    keys = make_batch_udf(compute_band_keys, "keys array<long>")("registers")["keys"]
    entries = nodes.select("node", F.explode(keys).alias("key"))
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("leader"), F.max("node").alias("last")
    )
    shared_buckets = scratch.stage(buckets.filter("leader < last").drop("last"))
    matched = lookup_join(
        entries, shared_buckets, "key", "inner", spread_by="node", may_broadcast=False
    )
    leaders = matched.groupBy("node").agg(F.collect_set("leader").alias("leaders"))
    with_sizes = leaders.join(nodes.select("node", "n_shingles").hint("merge"), "node")
    return with_sizes.select("node", "n_shingles", F.explode("leaders").alias("leader"))


def _join_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the ``text`` and sketch of each node in ``nodes``."""
    node_sketches = nodes.select("row", "node", "n_shingles", "registers").hint(
        "shuffle_hash"
    )
    joined = docs.select(row_key(), arrow_safe_text().alias("text")).join(
        node_sketches, "row"
    )
    return joined.dropDuplicates(["row"]).drop("row")


def _leader_comparison_groups(
    members: DataFrame, settings: Settings, scratch: ScratchFolder
) -> DataFrame:
    """Select groups larger than one block, marking every member but the leader ``settled``."""
    sizes = members.groupBy("leader").agg(
        _blocks_needed(F.lit(True), settings).alias("blocks")
    )
    large_groups = scratch.stage(sizes.filter("blocks > 1").select("leader"))
    large_group_members = lookup_join(
        members, large_groups, "leader", "inner", spread_by="node"
    )
    return large_group_members.withColumn("settled", F.col("node") != F.col("leader"))


def _cross_component_groups(
    members: DataFrame, components: DataFrame, scratch: ScratchFolder
) -> DataFrame:
    """Mark the members of each group's largest known component as ``settled``."""
    labelled = scratch.stage(lookup_join(members, components, "node"))
    sizes = labelled.dropna().groupBy("leader", "component").count()
    largest = sizes.groupBy("leader").agg(
        F.max_by("component", "count").alias("largest")
    )
    with_largest = lookup_join(
        labelled, scratch.stage(largest), "leader", spread_by="node"
    )
    return with_largest.withColumn("settled", F.expr("(component = largest) IS TRUE"))


def _assign_block_pairs(
    members: DataFrame, settings: Settings, scratch: ScratchFolder
) -> DataFrame:
    """Hash each node to a ``block`` and replicate it to that block's (``low``, ``high``) pairs.

    Settled members go into the last blocks of their group, which are never paired with each other.
    A group that fits in one block yields a single pair: that block with itself.
    """
    settled = F.col("settled")
    conditions = {"open": ~settled, "closed": settled, "together": F.lit(True)}
    block_counts = members.groupBy("leader").agg(
        *(
            _blocks_needed(condition, settings).alias(name)
            for name, condition in conditions.items()
        )
    )
    block_counts = block_counts.filter("open > 0").withColumn(
        "closed", F.expr("if(together > 1, closed, 0)")
    )
    joined = lookup_join(
        members, scratch.stage(block_counts), "leader", "inner", spread_by="node"
    )
    is_closed = settled & (F.col("closed") > 0)
    node_hash = F.hash("node")
    block = F.when(is_closed, F.col("open") + F.pmod(node_hash, "closed")).otherwise(
        F.pmod(node_hash, "open")
    )
    n_pairs = F.col("open") + F.when(is_closed, 0).otherwise(F.col("closed"))
    exploded = joined.select(
        "*", block.alias("block"), F.explode(indices(n_pairs)).alias("other")
    )
    pair_keys = F.least("block", "other").alias("low"), F.greatest(
        "block", "other"
    ).alias("high")
    return exploded.select("leader", *pair_keys, "block", "node")


def _blocks_needed(condition: Column, settings: Settings) -> Column:
    n_nodes = F.count_if(condition)
    n_shingles = F.sum(F.when(condition, F.col("n_shingles")))
    n_blocks = F.greatest(
        n_nodes / settings.block_nodes, n_shingles / settings.block_shingles
    )
    return F.least(F.ceil(n_blocks), n_nodes).cast("int")


def _prefilter_candidates(
    block_pairs: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Keep the rows whose sketch has a candidate match within their block pair."""

    def prefilter(members: pa.Table) -> pa.Table:
        left, right, is_candidate = _candidate_pairs(members, settings)
        candidate_rows = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        return members.select(columns).take(candidate_rows)

    columns = block_pairs.columns
    return _apply_per_block_pair(
        block_pairs, texts.drop("text"), prefilter, block_pairs.schema.toDDL()
    )


def _verify_candidates(
    block_pairs: DataFrame, texts: DataFrame, settings: Settings
) -> DataFrame:
    """Return edges (``a``, ``b``) forming a spanning forest of verified matches per block pair."""

    def verify(members: pa.Table) -> pa.Table:
        left, right, is_candidate = _candidate_pairs(members, settings)
        nodes = members["node"].to_numpy()
        sizes = members["n_shingles"].to_numpy()
        bits = _bitmaps(
            shingle_sets(members["text"].combine_chunks(), settings.shingle_words)
        )
        roots = nodes.copy()
        for i, candidate_mask in zip(left, is_candidate):
            candidates = right[candidate_mask & (roots[right] != roots[i])]
            intersection_sizes = np.bitwise_count(bits[candidates] & bits[i]).sum(
                axis=1, dtype=np.int64
            )
            union_sizes = sizes[i] + sizes[candidates] - intersection_sizes
            matches = candidates[
                100 * intersection_sizes >= settings.min_percent * union_sizes
            ]
            if len(matches):
                roots[np.isin(roots, roots[matches])] = roots[i]
        return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)

    return _apply_per_block_pair(block_pairs, texts, verify, "a long, b long")


def _apply_per_block_pair(
    block_pairs: DataFrame, node_data: DataFrame, func: Callable, schema: str
) -> DataFrame:
    members = block_pairs.join(node_data.hint("merge"), "node")
    return members.groupBy(_BLOCK_PAIR_KEYS).applyInArrow(func, schema)


def _candidate_pairs(
    members: pa.Table, settings: Settings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return both blocks' row indices and a mask of pairs passing the size and sketch filters."""
    low, high, blocks, sizes = (
        members[name].to_numpy() for name in ("low", "high", "block", "n_shingles")
    )
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    if not len(left) or not len(right):
        return left, right, np.zeros((len(left), len(right)), bool)
    registers = _decode_registers(members["registers"])
    threshold = settings.min_percent / 100
    estimates, used_buckets = estimate_similarity(
        registers[left], sizes[left], registers[right], sizes[right]
    )
    std_error = np.sqrt(threshold * (1 - threshold) / used_buckets)
    smaller, larger = (
        ufunc.outer(sizes[left], sizes[right]) for ufunc in (np.minimum, np.maximum)
    )
    is_candidate = estimates + settings.margin * std_error >= threshold
    is_candidate &= 100 * smaller >= settings.min_percent * larger
    return left, right, np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Encode each set as a bitmap over the elements that occur in more than one set."""
    _, codes, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))[is_shared[codes]]
    columns = (np.cumsum(is_shared) - 1)[codes[is_shared[codes]]].astype(np.uint64)
    bits = np.zeros((len(sets), is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(bits, (rows, columns // 64), np.uint64(1) << columns % 64)
    return bits


def _decode_registers(serialized: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(serialized.to_pylist()), "<u2").reshape(-1, BUCKETS)
