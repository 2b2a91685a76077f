from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hemicycle.llm.jaccard_join import Settings, drop_near_duplicates, jaccard_join
from hemicycle.llm.queries import near_duplicate_classes
from hemicycle.llm.shingles import Banding, band_hashes, hash_word_ngrams
from tests.llm.support import documents, prose, with_conflicting_columns, words
from tests.support import rows_of


def brute_force(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        tokens = [word.lower() for word in words(text)]
        return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}

    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    degrees, components = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if 5 * overlap >= 4 * (len(shingles[left]) + len(shingles[right]) - overlap):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (doc_id, min(components[doc_id]), degrees[doc_id]) for doc_id in shingles
    )


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_chooses_most_selective_banding_for_target_recall():
    banding = Banding.reaching(0.9999, 0.8, 128)
    assert banding == (24, 5)
    assert Banding(23, 5).recall(0.8) < 0.9999 <= banding.recall(0.8)
    assert Banding.reaching(0.99, 1.0, 16) == (1, 16)
    with pytest.raises(ValueError):
        Banding.reaching(0.9999, 0.1, 8)


def test_band_collisions_match_binomial_mean_and_variance():
    starts = [1000 * pair + shift for pair in range(500) for shift in (0, 10)]
    texts = pa.array([make_numbered_words(start, start + 94) for start in starts])
    buckets = band_hashes(*hash_word_ngrams(texts, 5), Banding(24, 5))
    collisions = (buckets[::2] == buckets[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(24 * 0.8**5, rel=0.04)
    assert np.var(collisions) == pytest.approx(24 * 0.8**5 * (1 - 0.8**5), rel=0.2)


def test_join_matches_brute_force_when_groups_are_split_into_blocks(spark, as_if_large):
    random = Random(3)
    base_words = prose(random, 130).split()
    shared_prefix = prose(random, 60)

    def make_edited_copy() -> str:
        positions = random.sample(range(len(base_words)), random.randint(1, 3))
        return " ".join(
            prose(random, 1) if i in positions else word
            for i, word in enumerate(base_words)
        )

    texts = [
        *(make_edited_copy() for _ in range(60)),
        *(f"{shared_prefix} {prose(random, random.randint(3, 30))}" for _ in range(40)),
        *(make_numbered_words(10 * step, 10 * step + 94) for step in range(12)),
        *(make_numbered_words(5000, 5094), make_numbered_words(5011, 5105)),
        *(make_numbered_words(10_000, 70_000), make_numbered_words(10_500, 70_500)),
        *[" ".join(base_words)] * 30,
        *(None, "", " \n", "two words", "TWO\twords", "two words more", "words two"),
    ]
    rows = list(zip(random.sample(range(-500, 500), len(texts)), texts))
    joined = jaccard_join(documents(spark, rows), Settings(block_documents=8))
    assert rows_of(joined) == brute_force(rows)


def test_keeps_one_row_per_duplicate_class(spark):
    text = make_numbered_words(0, 50)
    rows = [
        (None, "no id"),
        (2, text),
        (2, text),
        (3, f"{text} end"),
        (4, None),
        (5, ""),
        (6, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "class_id")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows_of(deduplicated, "doc_id", "text") == [(2, text), (4, None), (6, "a")]


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).count() == 0


def test_sample_matches_brute_force(spark, sample):
    table = pq.read_table(f"{sample}/documents.parquet")
    rows = list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert rows_of(near_duplicate_classes(spark, sample)) == brute_force(rows)
