"""Test the generic operators against brute force on data with key skew, nulls and ties."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hemicycle.operators import constraints, graphs, joins, merge, sequences
from hemicycle.operators.arrow import collect_parameters
from tests.support import physical_plan, rows_of


@pytest.fixture
def events(spark):
    """Build skewed events: half of the rows share one key and a third share one timestamp."""
    id_col = F.col("id")
    key = F.when(id_col % 2 == 0, "hot").when(
        id_col % 7 != 0, (id_col % 11).cast("string")
    )
    event_time = F.when(id_col % 3 == 0, 50).otherwise(id_col * 37 % 101)
    return spark.range(600).select("id", key.alias("key"), event_time.alias("at"))


def largest_share(df, partition) -> float:
    sizes = [
        row["count"]
        for row in df.select(partition.alias("p")).groupBy("p").count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_matches_plain_join_and_reduces_skew(
    spark, as_if_large, events, how
):
    labels = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), (None, 4)], ["key", "label"]
    )
    actual = joins.lookup_join(events, labels, "key", spread_by="id", how=how)
    assert "Broadcast" not in physical_plan(actual)
    assert physical_plan(actual).count("hashpartitioning") == 2
    assert rows_of(actual, "id", "label") == rows_of(
        events.join(labels, "key", how), "id", "label"
    )
    assert largest_share(actual, F.spark_partition_id()) < 0.35


def test_salted_lookup_joins_int_and_long_keys(spark, as_if_large, events):
    labels = spark.createDataFrame([(50, "hot"), (37, "rare")], "at int, label string")
    actual = joins.lookup_join(events, labels, "at", spread_by="id")
    assert rows_of(actual) == rows_of(
        events.join(labels, "at", "left"), *actual.columns
    )


def test_only_small_tables_fit_broadcast(spark):
    assert joins.fits_broadcast(spark.range(10))
    assert not joins.fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("stride", [1, 1000])
def test_sliced_windows_match_plain_windows(as_if_large, events, stride):
    events, order = events.dropna(), ["at", "id"]
    sparse = F.when(F.col("id") % 50 == 4, F.col("id"))
    aggs = {
        "total": sequences.running_sum(sparse),
        "least": sequences.running_min(sparse),
    }

    actual = sequences.with_row_numbers(
        sequences.with_ordinals(events, "key", *order), ["key"], "n"
    )
    actual = actual.withColumn(sequences.ORDINAL, F.col(sequences.ORDINAL) * stride)
    assert largest_share(actual, sequences.slice_number()) < 0.2
    actual = sequences.with_running(
        sequences.with_previous(actual, ["key"], ["id"]), ["key"], aggs
    )

    window = Window.partitionBy("key").orderBy(order)
    row_number, previous_id, running_sum, running_min = (
        expr.over(window)
        for expr in (F.row_number(), F.lag("id"), F.sum(sparse), F.min(sparse))
    )
    expected = events.select(
        "id", row_number, previous_id, F.zeroifnull(running_sum), running_min
    )
    actual = actual.select("id", "n", F.col("previous.id").alias("before"), *aggs)
    assert rows_of(actual) == rows_of(expected)


def test_keep_latest_retains_ties_and_drops_null_keys(events):
    rank = F.rank().over(Window.partitionBy("key").orderBy(F.desc("at")))
    expected = (
        events.dropna().withColumn("place", rank).filter("place = 1").drop("place")
    )
    actual = merge.keep_latest_with_ties(events, "key", "at", spread_by="id")
    assert rows_of(actual) == rows_of(expected)


def test_keep_last_uses_partial_aggregation_before_shuffle(events):
    assert "Partial" in physical_plan(merge.keep_last(events, ["key"], ["at", "id"]))


@pytest.mark.parametrize("bucketed", [False, True])
@pytest.mark.parametrize("key", [["k"], ["group", "k"]])
def test_compute_and_apply_changes_round_trip(spark, key, bucketed):
    old = spark.createDataFrame(
        [(1, "a"), (2, None), (3, "c"), (4, None), (5, "")], ["k", "v"]
    )
    new = spark.createDataFrame(
        [(1, "a"), (2, None), (3, None), (4, ""), (6, None)], ["k", "v"]
    )
    old, new = (df.withColumn("group", F.expr("k div 2")) for df in (old, new))
    options = {"delete_missing": True, "bucketed": bucketed}
    forward, reverse = (
        merge.compute_changes(*pair, key, **options)
        for pair in ((old, new), (new, old))
    )
    expected_changes = [(3, "update"), (4, "update"), (5, "delete"), (6, "insert")]
    assert rows_of(forward, "k", merge.CHANGE) == expected_changes
    assert rows_of(merge.apply_changes(old, forward, key, bucketed)) == rows_of(new)
    assert rows_of(merge.apply_changes(new, reverse, key, bucketed)) == rows_of(old)


def test_constraints_report_first_violation_per_row(spark):
    cases = [
        ("a", None, 9, "missing_value"),
        ("a", "x", 9, "missing_parent"),
        ("a", "x", None, None),
        ("b", "y", 0, "duplicate_key"),
        ("b", "z", 0, "duplicate_key"),
        ("c", "z", 0, "duplicate_key"),
    ]
    df = spark.createDataFrame(
        cases, "k string, u string, parent long, expected string"
    )
    df = constraints.require_values(df, ["k", "u"])
    df = constraints.require_parent(df, "parent", spark.range(1), "id", spread_by="u")
    df = constraints.require_unique(df, [["k"], ["u"]], spread_by="u")
    assert set(rows_of(df.drop("expected"))) == set(cases)


def test_connected_components_of_path_star_and_self_loop(spark):
    path = Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((100, leaf) for leaf in range(101, 160)),
        (200, 200),
    ]
    components = graphs.connected_components(spark.createDataFrame(edges, ["a", "b"]))
    summary = components.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert rows_of(summary.drop("component")) == [
        (0, 39, 40),
        (100, 159, 60),
        (200, 200, 1),
    ]


def test_pagerank_matches_exact_solution(spark):
    links = [(0, 1, 3), (0, 2, 1), (1, 2, 1), (1, 0, 1)]
    transition = np.array(
        [[0, 0.75, 0.25, 0], [0.5, 0, 0.5, 0], [0.25] * 4, [0.25] * 4]
    )
    exact = np.linalg.solve(np.eye(4) - 0.85 * transition.T, np.full(4, 0.15 / 4))
    edges = spark.createDataFrame(links, ["source", "target", "weight"])
    nodes = spark.range(4).toDF("node")
    ranks = graphs.pagerank(nodes, edges, tolerance=1e-3)
    assert [rank for _, rank in rows_of(ranks)] == pytest.approx(exact, rel=1e-3)


def test_pagerank_converges_on_cyclic_graph(spark):
    links = [(0, 1, 1), (1, 2, 1), (2, 0, 1), (3, 0, 1)]
    transition = np.eye(4)[[1, 2, 0, 0]]
    exact = np.linalg.solve(np.eye(4) - 0.5 * transition.T, np.full(4, 0.5 / 4))
    edges = spark.createDataFrame(links, ["source", "target", "weight"])
    ranks = graphs.pagerank(
        spark.range(4).toDF("node"), edges, damping=0.5, tolerance=1e-2
    )
    assert [rank for _, rank in rows_of(ranks)] == pytest.approx(exact, rel=1e-2)


def test_pagerank_splits_high_degree_node_and_converges_quickly(
    spark, as_if_large, monkeypatch
):
    rng, n_nodes = Random(3), 120
    links = [(0, node, 1) for node in range(1, n_nodes)]
    for community in (range(60), range(60, 110)):
        links += [
            (a, b, rng.randint(1, 9))
            for a in community
            for b in rng.sample(community, 8)
        ]
    weights = np.zeros((n_nodes, n_nodes))
    for source, target, weight in links:
        weights[source, target] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = weights / weights.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(n_nodes) - 0.85 * transition.T, np.full(n_nodes, 0.15 / n_nodes)
    )

    def record_iteration(*args):
        iterations.append(original_step(*args))
        if len(iterations) == 1:
            plan = physical_plan(iterations[0])
            assert re.search(
                r"SortMergeJoin.*\n(.*Filter.*\n)?.*InMemoryTableScan", plan
            )
        return iterations[-1]

    iterations, original_step = [], graphs._passed_on
    monkeypatch.setattr(graphs, "_passed_on", record_iteration)
    nodes = spark.range(n_nodes).toDF("node")
    edges = spark.createDataFrame(links, ["source", "target", "weight"])
    assert rows_of(
        graphs._summarise_outgoing_edges(nodes, edges).filter("parts > 1"), "node"
    ) == [(0,)]
    ranks = graphs.pagerank(nodes, edges)
    assert [rank for _, rank in rows_of(ranks)] == pytest.approx(exact, rel=1e-5)
    # Plain power iteration needs over 100 iterations to converge.
    assert len(iterations) <= 40


def test_collect_parameters_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_parameters(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError):
        collect_parameters(spark.range(6), limit=5)
