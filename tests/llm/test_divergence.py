from random import Random

from hemicycle.llm.divergence import Settings, audit_sources, deduplicate_texts
from hemicycle.llm.queries import SOURCE_DIVERGENCE_SQL, source_divergence
from tests.llm.support import (
    documents,
    query_documents,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows_of


def test_audit_matches_hand_computed_values(spark):
    rows = [(1, "a A b", "x", "en"), (2, "B;c9c", "y", "en"), (2, "B;c9c", "y", "en")]
    docs = with_conflicting_columns(
        documents(spark, rows), "digest", "copies", "count", "term"
    )
    audit = audit_sources(docs, Settings(min_documents=2))
    # Only terms b and c meet min_documents. Their counts are 1 and 0 in x, and 2 and 4 in y.
    assert rows_of(audit.shares, "source", "term", "share", "overall") == [
        ("x", "b", 600_000_001, 454_545_455),
        ("y", "b", 400_000_001, 454_545_455),
        ("y", "c", 600_000_001, 545_454_546),
    ]
    distance = 2 * (200_000_000**2 // 1_000_000_002)
    assert rows_of(audit.distances()) == [
        ("en", *pair, distance, 1) for pair in ("xy", "yx")
    ]
    assert rows_of(audit.typical_terms(), "source", "item") == [("x", "b"), ("y", "c")]


def test_deduplicates_texts_within_each_language(spark):
    rows = [(n, "same", "ab"[n % 3 == 0], "en") for n in range(30)]
    rows += [(30, "same", "a", "de"), (31, None, None, None), (32, "", "", "")]
    deduplicated = deduplicate_texts(documents(spark, rows)).collect()
    assert sorted(
        (lang, text, sorted(map(tuple, counts))) for lang, text, counts in deduplicated
    ) == [
        ("", "", [("", 2)]),
        ("de", "same", [("a", 1)]),
        ("en", "same", [("a", 20), ("b", 10)]),
    ]


def test_edge_cases_match_dense_reference_sql(spark, as_if_large, tmp_path):
    random = Random(1)
    sources = ["a", "b", "B", "é", "😀", "￿", "", None]
    texts = [prose(random, random.randint(1, 60)) for _ in range(60)]
    texts += [
        None,
        "",
        "12 _",
        "ÜN ün ün An[an]{an}@an`an\0an",
        " ".join("zyxwvutsrqponm"),
    ]
    rows = [
        (
            n,
            random.choice(texts),
            random.choice(sources),
            random.choice(["en", "de", None]),
        )
        for n in range(600)
    ]
    rows += [(None, texts[-1], "tied", "en")] * 300 + [
        (1, prose(random, 200_000), "long", "de")
    ]
    rows += [(2, None, "silent", "en"), (3, "few", "a", "rare"), (4, "", "b", "rare")]
    data_dir = write_documents(tmp_path, [*rows, (5, "alone", "a", "single")])
    actual = rows_of(source_divergence(spark, data_dir))
    assert actual == query_documents(data_dir, SOURCE_DIVERGENCE_SQL)
    assert ("rare", "b", "pair", "a", 0, 1) in actual
    assert [row[3] for row in actual if row[:3] == ("en", "tied", "term")] == list(
        "mnopqrstuv"
    )


def test_sample_matches_dense_reference_sql(spark, sample):
    expected = query_documents(sample, SOURCE_DIVERGENCE_SQL)
    assert rows_of(source_divergence(spark, sample)) == expected


def test_empty_input(spark, tmp_path):
    assert source_divergence(spark, write_documents(tmp_path, [])).count() == 0
