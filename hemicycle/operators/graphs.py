"""Connected components and PageRank over edge lists."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import ScratchFolder, stage

_STEPS_PER_ORDER = 3
_PARTS_PER_TASK = 8
_LINK_KEY = ("node", "part")
# Column names for a job's initial residual and the residual after each iteration.
_RESIDUALS = [f"residual_{step}" for step in range(9)]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``a`` - ``b`` edge list with its ``component``, a member node ID.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each iteration merges every node
    into the minimum of its neighbourhood, under an ordering that is reseeded every few iterations.
    Reusing an ordering collapses hubs, while reseeding shrinks long chains by a constant factor.
    No iteration collects a whole component or all the neighbours of a hub.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = scratch.stage(edges.select("a", "b"))
        mappings = []
        for step in count():
            mappings.append(
                scratch.stage(_find_representatives(edges, step // _STEPS_PER_ORDER))
            )
            edges = scratch.stage(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break
        labels = mappings.pop()
        while mappings:
            components = labels.toDF("leader", "component")
            labels = lookup_join(mappings.pop(), components, "leader", spread_by="node")
            labels = labels.select(
                "node", F.coalesce("component", "leader").alias("leader")
            )
            labels = scratch.stage(labels) if mappings else labels
        return stage(labels.toDF("node", "component"))


def _find_representatives(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours.

    ``order`` seeds the hash ordering; 0 orders by node ID.
    """

    def sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(endpoint, F.lit(order)) if order else F.lit(0)
        return F.struct(priority.alias("lot"), F.col(endpoint).alias("node"))

    endpoints = edges.select(
        F.least(sort_key("a"), sort_key("b")).alias("lowest"),
        F.explode(F.array("a", "b")).alias("node"),
    )
    return endpoints.groupBy("node").agg(F.min("lowest")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    edges = lookup_join(edges, representatives.toDF("a", "new_a"), "a", spread_by="b")
    edges = lookup_join(edges, representatives.toDF("b", "new_b"), "b", spread_by="a")
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return edges.select(*endpoints).filter(F.col("a") != F.col("b")).distinct()


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Compute the weighted PageRank of each ``node`` as ``rank``.

    Edges run from ``source`` to ``target`` and have a positive ``weight``. Teleportation and the
    rank of dangling nodes are distributed uniformly. Ranks sum to 1 and are within a relative
    ``tolerance`` of the fixed point. Both inputs are read repeatedly.

    The ranks are proportional to the solution of ``rank = 1 + damping * inflow``. Each job
    propagates that equation's residual along the edges for several iterations, then combines them
    using reduced rank extrapolation (Eddy, 1979). The last iterate is used instead if its residual
    is smaller, so convergence never takes more steps than plain iteration.
    """
    with ScratchFolder(nodes.sparkSession) as scratch:
        sources = scratch.stage(_summarise_outgoing_edges(nodes, edges))
        estimate = sources.selectExpr(
            "node", "parts", "0D AS rank", f"1D AS {_RESIDUALS[0]}"
        )
        with _prepartitioned_links(
            scratch.stage(_build_transition_links(sources, edges, damping))
        ) as links:
            while True:
                for name in _RESIDUALS[1:]:
                    estimate = _passed_on(estimate, links, name)
                estimate, rank_sum, residual_norm = _extrapolate_ranks(
                    scratch.stage(estimate)
                )
                # Every exact rank is at least 1, so this also bounds the relative error.
                if residual_norm / (1 - damping) <= tolerance / 2:
                    rank = (F.col("rank") / (rank_sum or 1)).alias("rank")
                    return stage(estimate.select("node", rank))


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _summarise_outgoing_edges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute each node's outgoing weight (``total``) and number of salt buckets (``parts``)."""
    edges_per_salt = max(
        edges.count() / (_PARTS_PER_TASK * _num_shuffle_partitions(edges)), 1
    )
    sources = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / edges_per_salt).cast("int").alias("parts"),
    )
    return nodes.select("node").join(sources, "node", "left").fillna(1, ["parts"])


def _build_transition_links(
    sources: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    Each node also gets a self-loop with a null ``share`` to carry its state between iterations.
    """
    edges = edges.select(F.col("source").alias("node"), "target", "weight")
    links = lookup_join(edges, sources, "node", "inner", spread_by="target").select(
        "node",
        F.pmod(F.hash("target"), F.col("parts")).alias("part"),
        "target",
        (damping * F.col("weight") / F.col("total")).alias("share"),
    )
    return links.union(
        sources.select("node", F.lit(0), F.col("node").alias("target"), F.lit(None))
    )


@contextmanager
def _prepartitioned_links(links: DataFrame) -> Iterator[DataFrame]:
    """Repartition, sort and cache the links once for all joins in a ``with`` block."""
    links = (
        links.repartition(_num_shuffle_partitions(links), *_LINK_KEY)
        .sortWithinPartitions(*_LINK_KEY)
        .persist()
    )
    try:
        # The planner only knows the partitioning once the cache is materialised.
        links.count()
        yield links
    finally:
        links.unpersist()


def _passed_on(estimate: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """Propagate the last column along the links and add each node's inflow as ``name``."""
    replicated = estimate.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    state_columns = estimate.columns[1:]
    state_aggs = (
        F.max(F.when(F.isnull("share"), F.col(column))).alias(column)
        for column in state_columns
    )
    inflow = F.zeroifnull(F.sum(F.col(state_columns[-1]) * F.col("share"))).alias(name)
    contributions = links.join(replicated.hint("merge"), list(_LINK_KEY))
    propagated = contributions.groupBy(F.col("target").alias("node")).agg(
        *state_aggs, inflow
    )
    return propagated.filter(F.isnotnull("parts"))


def _extrapolate_ranks(iterates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the next estimate, the sum of its ranks and the L1 norm of its residual."""
    last_step_weights = np.eye(len(_RESIDUALS))[-1]
    candidates = [
        _weighted_rank_and_residual(last_step_weights),
        _weighted_rank_and_residual(_least_squares_weights(iterates)),
    ]
    sums = (
        F.array(F.sum(rank), F.sum(F.abs(residual))) for rank, residual in candidates
    )
    rank_sums, residual_norms = np.nan_to_num(
        np.array(iterates.agg(*sums).first(), float)
    ).T
    best = residual_norms.argmin()
    return (
        iterates.select("node", "parts", *candidates[best]),
        float(rank_sums[best]),
        residual_norms[best],
    )


def _least_squares_weights(iterates: DataFrame) -> np.ndarray:
    """Solve for weights that sum to 1 and minimise the L2 norm of the combined residual."""
    pairs = combinations_with_replacement(_RESIDUALS, 2)
    gram = np.zeros((len(_RESIDUALS),) * 2)
    upper = np.triu_indices_from(gram)
    dot_products = iterates.selectExpr(
        *(f"zeroifnull(sum({a} * {b}))" for a, b in pairs)
    ).first()
    gram[upper] = gram.T[upper] = dot_products
    basis = np.eye(len(_RESIDUALS))
    directions = basis[:-1] - basis[-1]
    coeffs = np.linalg.lstsq(
        directions @ gram @ directions.T, -directions @ gram[-1], rcond=1e-14
    )[0]
    return basis[-1] + coeffs @ directions


def _weighted_rank_and_residual(weights: np.ndarray) -> tuple[Column, Column]:
    """Return the rank and residual of a weighted combination of iterates.

    The rank after each iteration includes all earlier residuals.
    """

    def weighted_sum(coeffs: np.ndarray) -> Column:
        return sum(
            F.col(name) * coeff for name, coeff in zip(_RESIDUALS, coeffs.tolist())
        )

    rank = F.col("rank") + weighted_sum(1 - weights.cumsum())
    return rank.alias("rank"), weighted_sum(weights).alias(_RESIDUALS[0])
