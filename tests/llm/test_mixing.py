from collections import Counter, defaultdict
from math import ceil, comb
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemicycle.llm.mixing import MixConfig, mix, plan_mix, assign_cyclic_weights
from hemicycle.llm.rows import row_key
from hemicycle.llm.splitting_tree import (
    allocate_quotas_to_shards,
    sample_hypergeometric,
    permute_index,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import rows_of

SMALL_RECIPE = MixConfig(block_words=50, min_shards=5)


def weights(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "source string, weight int")


def test_samples_follow_hypergeometric_distribution(spark):
    successes, population, draws = (F.lit(value).cast("long") for value in (7, 20, 15))
    histogram = (
        spark.range(20_000)
        .groupBy(sample_hypergeometric(successes, population, draws, F.col("id")))
        .count()
    )
    expected = {
        k: 20_000 * comb(7, k) * comb(13, 15 - k) / comb(20, 15) for k in range(2, 8)
    }
    assert dict(rows_of(histogram)) == pytest.approx(expected, abs=200)


@pytest.mark.parametrize("sources_per_group", [1024, 16])
def test_quota_allocation_is_exact_and_matches_random_shuffle_variance(
    spark, sources_per_group
):
    quotas = {1: 30_000, 2: 69_000, 3: 1, 4: 0} | dict.fromkeys(range(5, 205), 5)
    num_shards = 300
    quotas_df = spark.createDataFrame(quotas.items(), ["source", "blocks"])
    allocations = allocate_quotas_to_shards(quotas_df, num_shards, 0, sources_per_group)
    source_totals = Counter()
    shard_totals = Counter()
    first_source_blocks = []
    for source, offset, blocks, shard in rows_of(
        allocations, "source", "first", "blocks", "shard"
    ):
        assert offset == source_totals[source]
        source_totals[source] += blocks
        shard_totals[shard] += blocks
        first_source_blocks += [blocks] * (source == 1)
    assert source_totals == Counter(quotas)
    assert sorted(shard_totals) == list(range(num_shards)) and set(
        shard_totals.values()
    ) == {333, 334}
    assert np.var(first_source_blocks) == pytest.approx(333.3 * 0.3 * 0.7, rel=0.25)


def test_quota_allocation_distributes_many_sources_across_tasks(spark):
    quotas = spark.range(100_000).select(
        F.col("id").alias("source"), F.lit(1).alias("blocks")
    )
    allocations = (
        allocate_quotas_to_shards(quotas, 4, seed=0)
        .groupBy(F.spark_partition_id(), "shard")
        .sum("blocks")
    )
    task_totals, shard_totals = Counter(), Counter()
    for task, shard, blocks in rows_of(allocations):
        task_totals[task] += blocks
        shard_totals[shard] += blocks
    assert shard_totals == dict.fromkeys(range(4), 25_000)
    assert max(task_totals.values()) < 10_000


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_blocks_are_permuted(spark, size):
    positions = spark.range(size).select(
        "id", permute_index(F.col("id"), F.lit(size), F.lit("key"))
    )
    _, permuted = zip(*rows_of(positions))
    assert sorted(permuted) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(range(size), permuted)[0, 1]) < 0.1


def test_every_shard_contains_every_epoch(spark):
    docs = documents(spark, [(n, "w " * 25, "thrice") for n in range(200)])
    mixed = mix(docs, weights(spark, [("thrice", 1)]), SMALL_RECIPE._replace(share=3))
    counts = rows_of(mixed.groupBy("shard", "epoch").count(), "count")
    assert len(counts) == 5 * 3 and min(counts) > (20,)


def test_selection_matches_sequential_scan_of_each_source(spark):
    random = Random(2)
    docs = documents(
        spark, [(n, "w " * random.randint(1, 90), "aab"[n % 3]) for n in range(150)]
    )
    plan = plan_mix(docs, weights(spark, [("a", 1), ("b", 3)]), SMALL_RECIPE)
    sort_keys = (
        F.xxhash64(F.lit(0), F.lit(epoch), row_key(F.col("source")))
        for epoch in range(3)
    )
    rows = docs.select("doc_id", "source", F.array(*sort_keys).alias("lots"))
    rows, expected = rows.join(plan.usage(), "doc_id").collect(), []
    for source_rows in (
        [row for row in rows if row.source == source] for source in "ab"
    ):
        remaining, epochs = source_rows[0].target, range(
            ceil(source_rows[0].target / source_rows[0].source_size)
        )
        queue = sorted(
            (n, row.lots[n], row.doc_id, row.size)
            for row in source_rows
            for n in epochs
        )
        while queue[0][3] <= remaining:
            remaining -= queue[0][3]
            expected.append(queue.pop(0))
        closest = min(
            queue, key=lambda candidate: (abs(candidate[3] - remaining), candidate[2])
        )
        expected += [closest] * (closest[3] < 2 * remaining)
    assert rows_of(plan.draws, "epoch", "row.doc_id") == sorted(
        candidate[::2] for candidate in expected
    )


def test_targets_are_capped_redistributed_and_met(spark, as_if_large):
    random = Random(1)
    counts = {"B": 300, "a": 4, "b": 25, "é": 60, None: 40}
    sizes = [
        (random.randint(0, 60), source)
        for source, n in counts.items()
        for _ in range(n)
    ]
    sizes.append((0, "z"))
    rows = [(n, "w " * size or None, source) for n, (size, source) in enumerate(sizes)]
    source_sizes = {
        source: sum(size for size, doc_source in sizes if doc_source == source)
        for source in counts
    }
    remaining = sum(source_sizes.values()) - 3 * (
        source_sizes["a"] + source_sizes["b"] + source_sizes[None]
    )
    targets = {source: 3 * source_sizes[source] for source in ("a", "b", None)}
    targets |= {"B": remaining / 3, "z": 0, "é": 2 * remaining / 3}

    docs = documents(spark, rows)
    usage = rows_of(plan_mix(docs, assign_cyclic_weights(docs), SMALL_RECIPE).usage())
    sampled_words = Counter()
    draw_counts = defaultdict(set)
    for (size, source), (_, *actual, words, shards) in zip(sizes, usage, strict=True):
        assert actual == pytest.approx(
            [size, source_sizes.get(source, 0), targets[source]]
        )
        sampled_words[source] += words
        draw_counts[source].add(len(shards))
    assert sampled_words == pytest.approx(targets, abs=3)
    assert draw_counts == {
        "B": {0, 1},
        "a": {3},
        "b": {3},
        "z": {0},
        "é": {2, 3},
        None: {3},
    }


def test_mix_is_shuffled_and_deterministic(spark):
    rows = [(n, "w " * 10, "ab"[n >= 150]) for n in range(200)]
    docs = with_conflicting_columns(documents(spark, rows), "epoch", "position")
    equal_weights = weights(spark, [("a", 1), ("b", 1)])
    columns = "shard", "position", "doc_id", "epoch", "weight"
    mixed = rows_of(mix(docs, equal_weights, SMALL_RECIPE), *columns)
    assert mixed == rows_of(
        mix(docs.repartition(7), equal_weights, SMALL_RECIPE), *columns
    )
    assert Counter(Counter(row[2] for row in mixed).values()) == {1: 100, 2: 50}
    for shard in range(5):
        shard_rows = [row for row in mixed if row[0] == shard]
        assert [row[1] for row in shard_rows] == list(
            range(1, len(shard_rows) + 1)
        ) and 30 <= len(shard_rows) <= 45
    source_switches = sum(
        (prev[2] < 150) != (curr[2] < 150) for prev, curr in zip(mixed, mixed[1:])
    )
    assert source_switches > 60
    collected = (
        mix(docs, equal_weights, SMALL_RECIPE).select("shard", "doc_id").collect()
    )
    assert sorted(collected, key=lambda row: row.shard) == [
        (row[0], row[2]) for row in mixed
    ]


def test_handles_duplicate_rows_null_ids_and_weight_edge_cases(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, "w " * 200_000, "unweighted"),
    ]
    weights_df = weights(
        spark, [("x", 1), ("x", None), ("absent", 5), ("unweighted", 0)]
    )
    assert (
        rows_of(mix(documents(spark, rows), weights_df), "doc_id")
        == [(None,)] * 3 + [(1,)] * 6
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert mix(docs, assign_cyclic_weights(docs)).count() == 0
