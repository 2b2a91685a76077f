from itertools import product
from math import floor, inf, isfinite, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemicycle.llm.hard_negatives import Settings, mine_hard_negatives
from hemicycle.llm.hilbert import hilbert_keys
from hemicycle.llm.vector_blocks import (
    BlockIndex,
    BlockLayout,
    with_hilbert_index,
    inner_products,
)
from hemicycle.scratch import stage
from tests.llm.support import CONFLICTING_COLUMNS
from tests.support import rows_of

SCHEMA = "vec_id long, embedding array<double>, label int"


def make_clustered_embeddings(random: Random, count: int) -> list[tuple]:
    centroids = [[random.uniform(-1, 1) for _ in range(4)] for _ in range(8)]
    vectors = (
        [x + random.gauss(0, 0.05) for x in random.choice(centroids)]
        for _ in range(count)
    )
    return [(n, vector, random.randrange(3)) for n, vector in enumerate(vectors)]


def brute_force(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    valid_rows = [
        (vec_id, [floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label, *(vector or []))
        and all(isfinite(x) and abs(x) < 1e9 for x in vector)
    ]
    triplets = []
    for anchor, anchor_vector, anchor_label in (
        row for row in valid_rows if row[0] % anchor_stride == 0
    ):
        scored = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                vec_id,
                label == anchor_label,
            )
            for vec_id, vector, label in valid_rows
        )
        for positive_distance, positive, _ in [
            row for row in scored if row[2] and row[1] != anchor
        ][:5]:
            negatives = (row for row in scored if not row[2])
            candidates = [
                row
                for row in negatives
                if 100 * positive_distance <= 100 * row[0] <= 80 * positive_distance
            ]
            for rank, (negative_distance, negative, _) in enumerate(candidates[:5], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        -positive_distance,
                        -negative_distance,
                    )
                )
    return sorted(triplets)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = list(map(bytes, hilbert_keys(cells, bits)))
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(keys)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_inner_products_are_exact_beyond_double_precision():
    vector = np.array([[2**30 + 1, 1]])
    assert inner_products(vector, vector).item() == (2**30 + 1) ** 2 + 1


def test_zone_maps_prune_most_blocks_without_losing_matches(spark):
    rows = [
        (n, 0, False, [floor(256 * x) for x in v])
        for n, v, _ in make_clustered_embeddings(Random(1), 2000)
    ]
    vectors = spark.createDataFrame(rows, ["id", "label", "is_anchor", "vector"])
    index = BlockIndex.build(
        with_hilbert_index(vectors, 4), BlockLayout(block_rows=20, page_blocks=16)
    )
    anchor_vector = rows[0][3]
    max_score = sum(x * x for x in anchor_vector)
    anchor = (0, 0, 1, anchor_vector, [(max_score * 9 // 10, max_score)])
    schema = "anchor long, id long, label long, vector array<long>, "
    schema += "windows array<struct<low long, high long>>"
    anchors = spark.createDataFrame([anchor], schema)
    selected_blocks = {
        row.block for row in index.choose_blocks(stage(anchors), False).collect()
    }
    matches = {
        row[0]
        for row in rows
        if max_score * 9 // 10 <= np.dot(anchor_vector, row[3]) <= max_score
    }
    blocks = rows_of(index.blocks, "block", "ids")
    assert {block for block, ids in blocks if matches & set(ids)} <= selected_blocks
    assert 0 < len(selected_blocks) < len(blocks) / 3


def test_edge_cases_match_brute_force_with_small_blocks(spark, as_if_large):
    rows = make_clustered_embeddings(Random(2), 150)
    rows += [(n, rows[0][1], n % 3) for n in range(150, 225)] + rows[3:11]
    invalid_vectors = [None, [None, 1.0], [nan], [inf, 0.0], [-inf], [1e30]]
    edge_cases = [
        [],
        [0.0] * 4,
        [0.5],
        [0.1] * 6,
        [4e6, 4e6],
        [4e6, 3.9e6],
        [4e6, 3.8e6],
    ]
    rows += [
        (300 + 5 * n, vector, n % 2)
        for n, vector in enumerate(invalid_vectors + edge_cases)
    ]
    rows += [
        (None, rows[0][1], 1),
        (400, rows[0][1], None),
        (-5, [1.0], 7),
        (405, [-1.0], 7),
    ]
    rows += [(410, [0.3, 0.3], 8)]
    names = {*CONFLICTING_COLUMNS, "id", "vector", "is_anchor", "block"} - {"label"}
    conflicting_columns = dict.fromkeys(names, F.lit("mine"))
    embeddings = spark.createDataFrame(rows, SCHEMA).withColumns(conflicting_columns)
    settings = Settings(
        layout=BlockLayout(block_rows=6, page_blocks=9, batch_anchors=16)
    )
    result = mine_hard_negatives(embeddings, F.col("vec_id") % 5 == 0, settings)
    assert rows_of(result) == brute_force(rows, 5) != []


def test_full_blocks_match_brute_force(spark):
    rows = make_clustered_embeddings(Random(3), 3000)
    result = mine_hard_negatives(
        spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0
    )
    assert rows_of(result) == brute_force(rows, 50)


def test_empty_input(spark):
    assert (
        mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    )
