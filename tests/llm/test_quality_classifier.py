from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hemicycle.llm.logistic import fit_logistic
from hemicycle.llm.quality_classifier import Site, filter_by_quality, score_quality
from hemicycle.llm.queries import document_site
from hemicycle.llm.tables import read_documents, read_labels
from tests.llm.support import documents, junk, labels, prose, with_conflicting_columns
from tests.support import rows_of


def test_logistic_regression_recovers_true_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    outcomes = rng.logistic(size=len(features)) < features @ [2, -1] + 0.5
    weights, intercept = fit_logistic(features, outcomes.astype(int), penalty=0.01)
    assert [*weights, intercept] == pytest.approx([2, -1, 0.5], abs=0.08)


def test_held_out_accuracy_on_sample_data(spark, sample):
    labels_df = read_labels(spark, sample, "quality")
    docs_df = read_documents(spark, sample)
    scores_df = score_quality(
        docs_df, labels_df.filter("doc_id % 3 > 0"), document_site()
    )
    held_out = rows_of(
        scores_df.join(labels_df.filter("doc_id % 3 = 0"), "doc_id"), "kept", "label"
    )
    assert np.mean([prediction == label for prediction, label in held_out]) > 0.97


def test_site_priors_separate_identical_texts_and_shrink_for_sparse_sites(
    spark, as_if_large
):
    labels_by_site = {("good", "a"): [1] * 57 + [0] * 3, ("good", "spam"): [0] * 20}
    labels_by_site |= {("bad", "a"): [0] * 40, ("bad", "b"): [0] * 40}
    labels_by_site |= {("sparse", "a"): [0], ("fine", "a"): [1] * 80}
    labels_by_site |= {("fine", "new"): [], ("bad", "new"): [], (None, None): []}
    cases = [
        (*site, label)
        for site, values in labels_by_site.items()
        for label in [*values, None]
    ]
    docs_df = documents(
        spark, [(n, "the same words", *case[:2]) for n, case in enumerate(cases)]
    )
    labels_df = labels(spark, [(n, case[2]) for n, case in enumerate(cases)])
    scores = score_quality(docs_df, labels_df, document_site()).collect()
    unlabelled = {
        cases[row.doc_id][:2]: row for row in scores if cases[row.doc_id][2] is None
    }

    global_prior = unlabelled[None, None].score
    assert global_prior == pytest.approx(137 / 241, abs=0.01)
    assert (
        unlabelled["bad", "a"].score
        < 0.05
        < unlabelled["sparse", "a"].score
        < global_prior
    )
    assert (
        unlabelled["bad", "new"].score < 0.1 and unlabelled["fine", "new"].score > 0.9
    )
    assert unlabelled["good", "a"].kept and not unlabelled["good", "spam"].kept
    assert unlabelled["good", "a"].host_prior == unlabelled["good", "spam"].host_prior
    (labelled_row,) = (row for row in scores if cases[row.doc_id] == ("sparse", "a", 0))
    assert labelled_row.score == pytest.approx(global_prior, abs=0.01)


def test_priors_and_scores_match_reference_implementation(spark):
    rng = Random(2)
    rates = {
        (h, p): rng.betavariate(1 + n, 3)
        for n, h in enumerate("abcdefg")
        for p in "xyz"
    }
    sites = [site for site in rates for _ in range(rng.randint(1, 40))]
    doc_labels = [int(rng.random() < rates[site]) for site in sites]

    def get_labels(*group: str) -> list[int]:
        return [
            label
            for site, label in zip(sites, doc_labels)
            if site[: len(group)] == group
        ]

    def estimate_concentration(priors: dict[tuple, float]) -> float:
        groups = [
            (len(get_labels(*group)), sum(get_labels(*group)), p)
            for group, p in priors.items()
        ]
        overdispersion = sum(
            (k - n * p) ** 2 / (n * p * (1 - p)) - 1 for n, k, p in groups if n > 1
        )
        return sum(n - 1 for n, *_ in groups) / overdispersion - 1

    def compute_posterior(
        group: tuple, prior: float, concentration: float, *excluded: int
    ) -> float:
        positives = sum(get_labels(*group)) - sum(excluded)
        count = len(get_labels(*group)) - len(excluded)
        return (positives + concentration * prior) / (count + concentration)

    global_prior = (sum(doc_labels) + 1) / (len(doc_labels) + 2)
    host_concentration = estimate_concentration(
        {site[:1]: global_prior for site in rates}
    )
    path_concentration = estimate_concentration(
        {
            site: compute_posterior(site[:1], global_prior, host_concentration)
            for site in rates
        }
    )
    docs_df = documents(
        spark, [(n, prose(rng, 9), *site) for n, site in enumerate(sites)]
    )
    for row in score_quality(
        docs_df, labels(spark, [*enumerate(doc_labels)]), document_site()
    ).collect():
        site, doc_label = sites[row.doc_id], doc_labels[row.doc_id]
        host_prior = compute_posterior(
            site[:1], global_prior, host_concentration, doc_label
        )
        path_prior = compute_posterior(site, host_prior, path_concentration, doc_label)
        score = path_prior / (path_prior + (1 - path_prior) * np.exp(-row.evidence))
        assert (row.host_prior, row.path_prior, row.score) == pytest.approx(
            (host_prior, path_prior, score)
        )


def test_filter_drops_rejected_rows_and_preserves_the_rest(spark):
    rng = Random(1)
    rows = [(n, (prose if n % 3 else junk)(rng, 80), "site") for n in range(120)]
    good_rows = [
        (None, prose(rng, 50), None),
        (200, prose(rng, 200_000), None),
        *[rows[1]] * 2,
    ]
    bad_rows = [
        (None, "A A B B C C", None),
        (201, None, None),
        (202, " \n", "site"),
        rows[0],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + good_rows + bad_rows), "score", "host"
    )
    labels_df = labels(spark, [(n, int(n % 3 > 0)) for n in range(90)])
    filtered_df = filter_by_quality(docs_df, labels_df, document_site())
    assert filtered_df.columns == docs_df.columns
    expected_ids = [None, 1, 1, *(n for n in range(120) if n % 3), 200]
    assert [doc_id for (doc_id,) in rows_of(filtered_df, "doc_id")] == expected_ids


def test_handles_empty_labels_and_empty_documents(spark):
    docs_df = documents(spark, [(1, "words"), (2, None)])
    scores_df = score_quality(docs_df, labels(spark, []), document_site())
    assert rows_of(scores_df, "doc_id", "score", "kept") == [
        (1, 0.5, True),
        (2, 0, False),
    ]
    assert (
        score_quality(
            docs_df.limit(0), labels(spark, [(1, 1)]), document_site()
        ).count()
        == 0
    )


def test_parses_site_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/1?a=b",
        "http://example.org/page",
        "not a url",
        None,
    ]
    urls_df = spark.createDataFrame(enumerate(urls), "n int, url string")
    assert rows_of(urls_df.select("n", *Site.of_url(F.col("url")))) == [
        (0, "example.org", "news"),
        (1, "example.org", ""),
        (2, None, None),
        (3, None, None),
    ]
