"""Allocate blocks from multiple sources to shards, simulating a global shuffle using only counts.

Each tree node represents a range of shards and holds a block range per source. Its left child
receives exactly as many blocks as its shards hold, and the number from each source is sampled from
the multivariate hypergeometric distribution. Sampling is done first across groups of sources and
then within each group, so each group is processed in separate rows. Every sample is derived from a
hash of the seed and the node, so results are consistent across groups and task retries.
"""

from collections.abc import Callable
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import bind, scan, uniform
from hemicycle.scratch import stage

SOURCES_PER_GROUP = 1024

_LEVELS_PER_STAGE = 6
_SHUFFLE_ROUNDS = 64


def allocate_quotas_to_shards(
    quotas: DataFrame,
    n_shards: int,
    seed: int,
    sources_per_group: int = SOURCES_PER_GROUP,
) -> DataFrame:
    """Split the ``blocks`` of each ``source`` into ranges: ``shard``, ``first`` and ``blocks``.

    A source's ranges are disjoint and sum to its quota; shard sizes differ by at most one block.
    Each intermediate row represents one group at one node, with the ``entries`` of that group's
    sources and the ``totals`` of all groups.
    """
    quotas = quotas.filter("blocks > 0")
    n_groups = max(ceil(quotas.count() / sources_per_group), 1)
    group = F.pmod(F.xxhash64("source"), F.lit(n_groups)).alias("group")
    grouped = quotas.groupBy(group).agg(
        _listed("source").alias("entries"), F.sum("blocks")
    )
    grouped = stage(grouped.toDF("group", "entries", "blocks"))
    totals = grouped.agg(_listed("group").alias("totals"))
    roots = grouped.join(
        totals.withColumn("group", F.explode("totals.source")), "group"
    )
    nodes = roots.repartition(n_groups).withColumns(
        {"low": F.lit(0), "high": F.lit(n_shards)}
    )
    children = F.inline(_split_node(seed))
    for level in range((n_shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("group", "low")
        nodes = nodes.select("group", children)
    return nodes.select(F.col("low").alias("shard"), F.inline("entries"))


def permute_index(index: Column, size: Column, *keys: Column) -> Column:
    """Map ``index`` to its position in a keyed permutation of ``[0, size)``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any domain size.
    """

    def swap_or_not(position: Column, round_id: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*keys, round_id), size) - position, size)
        should_swap = F.xxhash64(*keys, round_id, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def sample_hypergeometric(
    successes: Column, total: Column, draws: Column, *keys: Column
) -> Column:
    """Sample a hypergeometric count: ``draws`` from ``total`` items containing ``successes``.

    Computes log-weights from the ratios of consecutive probabilities and samples with the
    Gumbel-max trick. Only values near the mean are evaluated; by Hoeffding's bound, the omitted
    probability mass is below 1e-21.
    """
    mean = successes / total * draws
    radius = 5 * F.sqrt(F.least(successes, draws))
    lower_bound = F.greatest(
        F.lit(0), draws + successes - total, F.floor(mean - radius)
    )
    upper_bound = F.least(successes, draws, F.ceil(mean + radius))

    def make_state(log_weight: Column, value: Column, *previous_best: Column) -> Column:
        score = log_weight - F.log(-F.log(uniform(*keys, value)))
        candidate = F.struct(score.alias("score"), value.alias("value"))
        best = F.greatest(candidate, *previous_best) if previous_best else candidate
        return F.struct(log_weight.alias("log_weight"), best.alias("best"))

    def update_state(acc: Column, k: Column) -> Column:
        pmf_ratio = (
            (successes - k + 1) / k * (draws - k + 1) / (total - successes - draws + k)
        )
        return make_state(acc["log_weight"] + F.log(pmf_ratio), k, acc["best"])

    remaining = F.filter(F.sequence(lower_bound, upper_bound), lambda _, i: i > 0)
    return F.aggregate(remaining, make_state(F.lit(0.0), lower_bound), update_state)[
        "best"
    ]["value"]


def _split_node(seed: int) -> Column:
    """Return the children in which the group has blocks. A single-shard node has no left child."""
    low, high, entries, totals = map(F.col, ("low", "high", "entries", "totals"))
    middle = F.shiftright(low + high, 1)
    keys = (F.lit(seed), low, high)
    left_capacity = F.call_function(
        "div", _sum_blocks(totals) * (middle - low), high - low
    )

    def slice_left(entry: Column, count: Column) -> Column:
        return _entry(entry["source"], entry["first"], count)

    def slice_right(entry: Column, count: Column) -> Column:
        return _entry(entry["source"], entry["first"] + count, entry["blocks"] - count)

    def build_children(group_counts: Column, source_counts: Column) -> Column:
        def build_node(
            start: Column, end: Column, slice_entry: Callable[..., Column]
        ) -> Column:
            entry_arrays = (
                F.filter(
                    F.zip_with(name, counts, slice_entry), lambda x: x["blocks"] > 0
                ).alias(name)
                for name, counts in (
                    ("totals", group_counts),
                    ("entries", source_counts),
                )
            )
            return F.struct(start.alias("low"), end.alias("high"), *entry_arrays)

        children = F.array(
            build_node(low, middle, slice_left), build_node(middle, high, slice_right)
        )
        return F.filter(children, lambda child: F.size(child["entries"]) > 0)

    def split_group(group_counts: Column) -> Column:
        position = F.array_position(totals["source"], F.col("group")).cast("int")
        source_counts = _sample_block_counts(
            entries, F.element_at(group_counts, position), *keys
        )
        return bind(source_counts, lambda counts: build_children(group_counts, counts))

    return bind(
        _sample_block_counts(totals, left_capacity, *keys, F.lit("groups")), split_group
    )


def _sample_block_counts(entries: Column, sample_size: Column, *keys: Column) -> Column:
    """Sample ``sample_size`` blocks without replacement and return the count from each entry."""

    def make_state(total: Column, remaining_draws: Column, sampled: Column) -> Column:
        return F.struct(
            total.alias("total"),
            remaining_draws.alias("lacking"),
            sampled.alias("taken"),
        )

    def sample_entry(acc: Column, entry: Column) -> Column:
        return bind(
            sample_hypergeometric(
                entry["blocks"], acc["total"], acc["lacking"], *keys, entry["source"]
            ),
            lambda sampled: make_state(
                acc["total"] - entry["blocks"], acc["lacking"] - sampled, sampled
            ),
        )

    return scan(
        entries,
        make_state(_sum_blocks(entries), sample_size, F.lit(0).cast("long")),
        sample_entry,
    )["taken"]


def _sum_blocks(entries: Column) -> Column:
    return F.aggregate(
        entries, F.lit(0).cast("long"), lambda acc, entry: acc + entry["blocks"]
    )


def _listed(key_col: str) -> Column:
    return F.sort_array(
        F.collect_list(_entry(F.col(key_col), F.lit(0), F.col("blocks")))
    )


def _entry(source: Column, first_block: Column, n_blocks: Column) -> Column:
    range_fields = first_block.cast("long").alias("first"), n_blocks.cast("long").alias(
        "blocks"
    )
    return F.struct(source.alias("source"), *range_fields)
