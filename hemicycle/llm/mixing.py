"""Mixing sources to target weights, into shuffled shards.

Each source is laid out as a stream of words: its documents in a random order, again in a new order
for each further epoch, up to its target. The stream is cut into blocks of equal length. A splitting
tree gives each shard a range of every source's blocks, in a keyed permutation of them, and each
shard is shuffled by itself. All of this is planned on word counts; the texts move only at the end.
"""

from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.expressions import indices, text_or_empty, tokenize
from hemicycle.llm.rows import group_key, row_key, join_annotations
from hemicycle.llm.splitting_tree import allocate_quotas_to_shards, permute_index
from hemicycle.operators.joins import lookup_join
from hemicycle.operators.sequences import (
    running_sum,
    with_ordinals,
    with_row_numbers,
    with_running,
)
from hemicycle.scratch import stage


class MixConfig(NamedTuple):
    """The size and layout of a mix. ``share`` is its number of words over that of the input."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 4096
    shard_words: int = 2**24
    min_shards: int = 64
    seed: int = 0


class MixPlan(NamedTuple):
    """Which documents a mix takes. Sources and rows are named by their join keys.

    - ``sizes``: ``row``, ``source`` and ``size`` in words, for each input row;
    - ``sources``: ``source``, ``source_size`` and ``target``;
    - ``draws``: ``row``, ``epoch`` and ``shard``, for each time that a row is taken.
    """

    sizes: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """For each input row: its size, its source's, the words ``taken`` and their ``shards``."""
        shards = F.sort_array(F.collect_list("shard")).alias("shards")
        drawn = lookup_join(self.sizes, self.draws.groupBy("row").agg(shards), "row")
        shards = F.coalesce("shards", F.array())
        return lookup_join(drawn, self.sources, "source", spread_by="row").select(
            "row.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size(shards)).alias("taken"),
            shards.alias("shards"),
        )


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of ``docs`` in which each ``source`` has words in proportion to its ``weight``.

    No document is taken more than ``max_epochs`` times; what a source cannot supply is shared among
    the others by weight. A source misses its target by at most half of one document. Null is a
    source like any other, and a source without a positive weight or without words is left out.
    Null and empty texts have no words. Repeated rows are taken together. The plan depends on the
    rows and the recipe, but not on partitioning.
    """
    source = group_key(F.col("source")).alias("source")
    size = F.size(tokenize(text_or_empty())).cast("long").alias("size")
    sizes = stage(docs.select(_source_row_key(), source, size))
    weighed = weights.filter("weight > 0").select(
        source, F.col("weight").cast("double")
    )
    sources = stage(
        sizes.unionByName(weighed, allowMissingColumns=True)
        .groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
        .fillna(0)
    )
    words = recipe.share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = _capped_shares(sources, words, recipe.max_epochs * F.col("source_size"))
    sources = sources.select("source", "source_size", target.alias("target"))

    blocks = F.floor(F.col("target") / recipe.block_words) + 1
    quotas = sources.filter("target > 0").select("source", blocks.alias("blocks"))
    shards = max(recipe.min_shards, ceil(words / recipe.shard_words))
    numbers = F.explode(
        F.sequence("first", F.col("first") + F.col("blocks") - 1)
    ).alias("number")
    dealt = stage(allocate_quotas_to_shards(quotas, shards, recipe.seed)).select(
        "source", "shard", numbers
    )
    drawn = permute_index(
        F.col("number"), F.col("blocks"), F.lit(recipe.seed), F.col("source")
    )
    homes = lookup_join(dealt, quotas, "source", spread_by="shard")
    homes = homes.select("source", "shard", drawn.alias("block"))
    block = F.floor(F.col("start") / recipe.block_words)
    taken = _build_sample_streams(sizes, sources, recipe.seed).withColumn(
        "block", block
    )
    draws = taken.join(stage(homes), ["source", "block"]).select(
        "row", "epoch", "shard"
    )
    return MixPlan(sizes, sources, stage(draws))


def mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The rows that :func:`plan_mix` takes, once for each ``epoch`` that takes them.

    They are partitioned by ``shard`` and sorted by ``position``, their random place in it.
    """
    drawn = join_annotations(
        docs, _source_row_key(), plan_mix(docs, weights, recipe).draws, "inner"
    )
    lot = F.xxhash64(F.lit(recipe.seed), "shard", "epoch", _source_row_key())
    # The window alone would be optimised away, and the shuffle with it, if nobody reads position.
    shuffled = drawn.repartition("shard").sortWithinPartitions("shard", lot)
    position = F.row_number().over(Window.partitionBy("shard").orderBy(lot))
    return shuffled.withColumn("position", position)


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """A ``weight`` from ``cycle`` for each ``source`` in turn, by code point with null last."""
    ordered = with_ordinals(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    turn = (F.col("number") - 1) % len(cycle)
    weight = F.get(F.lit(list(cycle)), turn.cast("int")).alias("weight")
    return with_row_numbers(ordered, [], "number").select("source", weight)


def _source_row_key() -> Column:
    return row_key(F.col("source"))


def _capped_shares(sources: DataFrame, words: float, cap: Column) -> Column:
    """Raise the words per unit of weight until the sources below their cap make up the rest."""
    level = 0.0
    while True:
        full = cap <= level * F.col("weight")
        supplied, open_weight = sources.agg(
            F.zeroifnull(F.sum(F.when(full, cap))),
            F.sum(F.when(~full, F.col("weight"))),
        ).first()
        if not open_weight or (words - supplied) / open_weight <= level:
            return F.least(cap.cast("double"), level * F.col("weight"))
        level = (words - supplied) / open_weight


def _build_sample_streams(sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """The ``row`` and ``epoch`` of each draw, and its ``start`` in the stream of its ``source``.

    The gap that whole documents leave before the target goes to the spare one that fits it best.
    """
    units = sizes.groupBy("source", "row").agg(F.sum("size").alias("words"))
    epochs = indices(F.ceil(F.try_divide("target", "source_size")).cast("int"))
    offers = lookup_join(units, sources, "source", spread_by="row").select(
        "source", "row", "words", "target", F.explode(epochs).alias("epoch")
    )
    lot = F.xxhash64(F.lit(seed), "epoch", "row")
    ordered = with_ordinals(offers, "source", "epoch", lot, "row")
    laid_out = stage(
        with_running(ordered, ["source"], {"end": running_sum(F.col("words"))})
    )
    laid_out = laid_out.withColumn("start", F.col("end") - F.col("words"))

    spare = laid_out.filter("end > target")
    gaps = stage(spare.filter("start < target").select("source", "start"))
    gap = F.col("target") - F.col("start")
    fit = F.struct(F.abs(F.col("words") - gap).alias("miss"), "row", "epoch", "start")
    closers = (
        lookup_join(spare.drop("start"), gaps, "source", "inner", spread_by="row")
        .filter((F.col("words") > 0) & (F.col("words") < 2 * gap))
        .groupBy("source")
        .agg(F.min(fit).alias("best"))
        .select("source", "best.row", "best.epoch", "best.start")
    )
    return laid_out.filter("end <= target").select(closers.columns).union(closers)
