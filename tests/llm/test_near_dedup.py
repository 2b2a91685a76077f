import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from hemicycle.llm.hyperminhash import (
    BUCKETS,
    EMPTY_REGISTER,
    band_keys,
    estimate_similarity,
    expected_collisions,
    sketch,
)
from hemicycle.llm.near_dedup import (
    Settings,
    keep_one_per_component,
    near_duplicate_components,
)
from hemicycle.llm.queries import NEAR_DUPLICATE_VERDICTS_SQL, near_duplicate_verdicts
from tests.llm.support import (
    documents,
    query_documents,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows_of


def random_sets(count: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        2**64, size=(count, size), dtype=np.uint64
    )


def sketch_sets(sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.full(len(sets), sets.shape[1])
    return sketch(sets.ravel(), sizes), sizes


def brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    sets, roots = [get_shingles(text) for _, text in rows], [
        doc_id for doc_id, _ in rows
    ]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            merged = {roots[a], roots[b]}
            roots = [min(merged) if root in merged else root for root in roots]
    return sorted(
        (n, len(shingles), root, n == root)
        for (n, _), shingles, root in zip(rows, sets, roots)
    )


def edited(random: Random, text: str, num_edits: int) -> str:
    tokens = text.split()
    for position in random.sample(range(len(tokens)), num_edits):
        tokens[position] = f"edit{random.getrandbits(30)}"
    return " ".join(tokens)


def test_register_encodes_leading_zeros_and_mantissa_of_minimum_hash():
    (hashes,), expected = random_sets(1, 300, seed=1), [EMPTY_REGISTER] * BUCKETS
    for bits in sorted(
        (f"{value:064b}" for value in hashes), key=lambda b: b[11:], reverse=True
    ):
        zeros, remaining_bits = bits[11:].split("1", 1)
        expected[int(bits[:8], 2)] = (len(zeros) + 1) * 1024 + int(
            remaining_bits[:10], 2
        )
    assert sketch(hashes, np.array([0, 300])).tolist() == [
        [EMPTY_REGISTER] * BUCKETS,
        expected,
    ]


@pytest.mark.parametrize("size, other_size", [(200, 200), (5000, 5000), (300, 9000)])
def test_random_collisions_are_predicted_and_corrected(size, other_size):
    left = sketch_sets(random_sets(300, size, 2))
    right = sketch_sets(random_sets(300, other_size, 3))
    observed = (
        ((left[0][:, None] == right[0]) & (right[0] != EMPTY_REGISTER))
        .sum(axis=2)
        .mean()
    )
    assert expected_collisions(left[1], right[1]).mean() == pytest.approx(
        observed, rel=0.15
    )
    assert abs(estimate_similarity(*left, *right)[0].mean()) < 0.15 * observed / BUCKETS


@pytest.mark.parametrize("union", [10, 100, 5000])
def test_estimates_and_band_collisions_track_similarity_across_set_sizes(union):
    sets = random_sets(300, union, seed=4)
    left = sketch_sets(sets[:, union // 10 :])
    right = sketch_sets(sets[:, : -union // 10])
    assert np.diag(estimate_similarity(*left, *right)[0]).mean() == pytest.approx(
        0.8, abs=0.01
    )
    left_keys = band_keys(left[0], 6)
    right_keys = band_keys(right[0], 6)
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**6, abs=0.02)
    assert (left_keys == right_keys).any(axis=1).all()
    assert not (left_keys[1:] == right_keys[:-1]).any()


def test_large_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    random = Random(5)
    base_text = prose(random, 100)
    chain = [prose(random, 100)]
    long_text = prose(random, 30_000)
    for _ in range(25):
        chain.append(edited(random, chain[-1], 2))
    texts = [edited(random, base_text, random.randint(0, 4)) for _ in range(90)] + chain
    texts += [
        long_text,
        edited(random, long_text, 300),
        *(prose(random, 20) for _ in range(20)),
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x x x x",
    ]
    texts += ["a b c d e f g", "a b c d e f g h", "b c d e f g"]
    random.shuffle(texts)
    rows = list(enumerate(texts, -3))
    rows += rows[:5]
    settings = Settings(shingle_words=4, block_nodes=16, block_shingles=5000)
    result = near_duplicate_components(
        with_conflicting_columns(documents(spark, rows), "kept"), settings
    )
    assert rows_of(result) == brute_force(rows, 4)


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (None, "a b"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "kept", "digest")
    deduplicated = keep_one_per_component(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "text") == [
        (None, "alone"),
        (1, "A B"),
        (3, None),
        (4, ""),
    ]


def test_sample_matches_exact_join(spark, sample):
    expected = query_documents(sample, NEAR_DUPLICATE_VERDICTS_SQL)
    assert rows_of(near_duplicate_verdicts(spark, sample)) == expected


def test_empty_input(spark):
    assert near_duplicate_components(documents(spark, [])).count() == 0
