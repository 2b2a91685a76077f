from collections import Counter
from hashlib import sha256
from itertools import product
from math import exp, floor, log
from random import Random

import pytest
from pyspark.sql import functions as F

from hemicycle.llm.expressions import uniform
from hemicycle.llm.fingerprints import fingerprint, fingerprint_similarity
from hemicycle.llm.queries import fingerprint_stability
from tests.llm.support import (
    documents,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import physical_plan, rows_of


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    cases = [
        (Counter(a=1, b=1, c=1), Counter(b=1, c=1, d=1)),
        (Counter(a=1), Counter(a=2)),
        (Counter(a=40), Counter(a=50)),
        (Counter(a=9, b=1, c=3), Counter(a=1, b=6, c=3, d=2)),
    ]
    rows = [
        (
            trial,
            " ".join(f"{term}{trial}" for term in bag.elements()),
            str(case),
            str(side),
        )
        for case, bags in enumerate(cases)
        for side, bag in enumerate(bags)
        for trial in range(1000)
    ]
    fingerprints = fingerprint(
        documents(spark, rows), ["doc_id", "source", "lang"], 8, term_words=1
    )
    pairs = fingerprints.groupBy("doc_id", "source").agg(
        F.collect_list("fingerprint").alias("both")
    )
    rates = pairs.groupBy("source").agg(
        F.avg(fingerprint_similarity(F.col("both")[0], F.col("both")[1]))
    )
    expected = [
        (left & right).total() / (left | right).total() for left, right in cases
    ]
    assert [rate for _, rate in rows_of(rates)] == pytest.approx(expected, abs=0.02)


def test_handles_nulls_blanks_duplicates_and_empty_input(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, " \n"),
        (3, "A\tb"),
        (3, "A\tb"),
        (4, "b a"),
        (5, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "term", "fingerprint")
    actual = dict(
        rows_of(fingerprint(docs, ["doc_id", "weight"], 4), "doc_id", "fingerprint")
    )
    assert actual[None] == actual[3] and actual[1] == actual[2]
    assert len(actual) == 6 and len(set(actual.values())) == 4
    assert fingerprint(docs, samples=4).count() == 6
    assert fingerprint(documents(spark, []), samples=4).count() == 0


def test_fingerprint_is_case_insensitive(spark):
    text = "the café by the river opens at noon"
    docs = documents(spark, list(enumerate([text, text.upper(), text.title()])))
    lower, upper, title = rows_of(fingerprint(docs, samples=4), "fingerprint")
    assert lower == upper == title


def test_edited_copy_is_more_similar_than_next_document(spark, tmp_path):
    random = Random(1)
    texts = [prose(random, random.randint(60, 300)) for _ in range(150)]
    texts += [prose(random, 100_000), "🦜" * 9, None, "abc", "same text", "same text"]
    ids = sorted(random.sample(range(-(2**40), 2**62), len(texts)))
    result = fingerprint_stability(
        spark, write_documents(tmp_path, list(zip(ids, texts)))
    )
    assert not any(
        keyword in physical_plan(result)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )

    actual = sorted(result.collect())
    for row, doc_id, text, next_text in zip(
        actual, ids, texts, texts[1:] + texts[:1], strict=True
    ):
        size = len(text or "")
        edited = (text or "")[: size - size // 4] + (next_text or "")[: size // 4]
        assert row[:3] == (doc_id, size, sha256(edited.encode()).hexdigest())
    assert all(
        row.near_next < 0.1 and 0.35 < row.near_edited < 0.9 for row in actual[:150]
    )
    assert [(row.near_edited, row.near_next) for row in actual[-4:-2]] == [
        (1, 0),
        (1, 0),
    ]
    assert actual[-2].near_next == 1


def test_stability_handles_single_document_and_empty_input(spark, tmp_path):
    (row,) = fingerprint_stability(
        spark, write_documents(tmp_path, [(7, "abcdefgh")])
    ).collect()
    assert (row.edited_sha256, row.near_next) == (sha256(b"abcdefab").hexdigest(), 1)
    assert fingerprint_stability(spark, write_documents(tmp_path, [])).count() == 0


def test_collisions_match_published_sampling_algorithm(spark):
    random = Random(3)
    terms = "abcdef"
    num_samples = 24
    weights = [1, 1, 2, 5, 30]
    bags = [
        {term: random.choice(weights) for term in random.sample(terms, 4)}
        for _ in range(30)
    ]
    sample_terms = spark.createDataFrame(
        product(range(num_samples), terms), "sample int, term string"
    )
    first_draw = uniform("sample", F.xxhash64(F.xxhash64("term")))
    rows = rows_of(
        sample_terms.select(
            "*", first_draw, uniform(first_draw), uniform(uniform(first_draw))
        )
    )
    draws = {row[:2]: [-log(value) for value in row[2:]] for row in rows}

    def draw_reference_sample(bag: dict, sample: int) -> tuple:
        candidates = []
        for term, weight in bag.items():
            e1, e2, e3 = draws[sample, term]
            c, r = e1 + e2, log((e1 + e2) / e1) + e3
            level = floor(log(weight) / r + e3 / r)
            candidates.append((c / exp(r * (level - e3 / r + 1)), term, level))
        return min(candidates)[1:]

    docs = documents(
        spark, [(n, " ".join(Counter(bag).elements())) for n, bag in enumerate(bags)]
    )
    fingerprints = dict(rows_of(fingerprint(docs, samples=num_samples, term_words=1)))
    for sample in range(num_samples):
        expected = [draw_reference_sample(bag, sample) for bag in bags]
        hashes = [
            fingerprints[n][8 * sample : 8 * sample + 8] for n in range(len(bags))
        ]
        assert [*map(hashes.index, hashes)] == [*map(expected.index, expected)]


def test_orders_null_ids_first_and_breaks_ties_by_text(spark, tmp_path):
    rows = [
        (None, "aaaa"),
        (None, "bbbb"),
        (1, "dddd"),
        (1, "cccc"),
        (1, "cccc"),
        (2, "eeee"),
    ]
    result = fingerprint_stability(spark, write_documents(tmp_path, rows))
    edited_texts = ["aaab", "bbbc", "cccc", "cccd", "ddde", "eeea"]
    digests = sorted((sha256(text.encode()).hexdigest(),) for text in edited_texts)
    assert rows_of(result, "edited_sha256") == digests
