"""Score document quality by combining a text classifier with a site-level prior.

A logistic classifier provides the evidence from the text. The prior is a hierarchy of beta
distributions: a path's positive rate is centred on its host's rate, which is centred on the
corpus-wide rate. The concentrations are estimated from the corpus (empirical Bayes), so sparse
sites shrink towards their parent, and sites have no effect when their rates do not differ.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    arrow_safe_text,
    to_list_array,
    make_batch_udf,
    split_words,
    string_hashes,
)
from hemicycle.llm.labels import sample_by_hash, labelled_sample, clean_labels
from hemicycle.llm.logistic import fit_logistic, logit, sigmoid
from hemicycle.llm.rows import group_key, row_key, exclude_rows_by_key
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

SAMPLE_ROWS = 10_000
THRESHOLD = 0.5

_RIDGE_PENALTY = 0.02
_WORD_BUCKETS = 64
_NUM_FEATURES = 256 + _WORD_BUCKETS + 4
_PRIOR_EPSILON = 1e-3
_MAX_CONCENTRATION = 1e12


class Site(NamedTuple):
    """The host and path columns used to group documents for the prior."""

    host: Column
    path: Column

    @classmethod
    def of_url(cls, url: Column) -> "Site":
        """Parse the host (without ``www.``) and top-level directory; null for an invalid URL."""
        host = F.regexp_replace(
            F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", ""
        )
        return cls(
            host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: Site,
    threshold: float = THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` (the probability of label 1) and ``kept`` flag.

    ``evidence`` is the text's log-likelihood ratio. ``host_prior`` and ``path_prior`` are the
    posterior positive rates over all other documents at the same site, using labels where available
    and classifier predictions otherwise. The classifier is trained on at most ``sample_rows``
    labelled documents.

    Null, empty or blank text scores 0. A null host or path is treated as a regular group, and a
    null ``doc_id`` is unlabelled. Duplicate rows count as separate documents. Without usable
    labels, all non-blank texts score 0.5.
    """
    scores = _compute_scores(docs, labels, site, sample_rows)
    return scores.select(
        "row.doc_id", "*", (F.col("score") >= threshold).alias("kept")
    ).drop("row")


def filter_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    site: Site,
    threshold: float = THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the input rows that :func:`score_quality` marks as kept, unchanged."""
    rejected = _compute_scores(docs, labels, site, sample_rows).filter(
        F.col("score") < threshold
    )
    return exclude_rows_by_key(docs, row_key(*site), stage(rejected.select("row")))


def text_features(texts: pa.Array) -> np.ndarray:
    """Return square-rooted frequencies of bytes, hashed words and four repetition signals."""

    def histograms(
        text_indices: np.ndarray, values: np.ndarray, n_bins: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * n_bins + values, minlength=len(texts) * n_bins
        ).reshape(-1, n_bins)

    def count_per_text(text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=len(texts))

    encoded = (
        np.frombuffer(text, np.uint8) for text in texts.cast(pa.binary()).to_pylist()
    )
    byte_counts = np.array([np.bincount(text, minlength=256) for text in encoded])
    vocabulary, word_ids, text_indices = split_words(texts)
    buckets = (string_hashes(vocabulary) % _WORD_BUCKETS).astype(np.int64)[word_ids]
    text_word_keys = text_indices << 32 | word_ids
    unique_keys, key_counts = np.unique(text_word_keys, return_counts=True)
    max_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_repeats, unique_keys >> 32, key_counts - 1)
    repetition_counts = (
        count_per_text(text_indices) - count_per_text(unique_keys >> 32),
        count_per_text(text_indices[1:][text_word_keys[1:] == text_word_keys[:-1]]),
        count_per_text(text_indices[2:][text_word_keys[2:] == text_word_keys[:-2]]),
        max_word_repeats,
    )
    word_counts = np.column_stack(
        [histograms(text_indices, buckets, _WORD_BUCKETS), *repetition_counts]
    )
    frequencies = (
        byte_counts / np.maximum(byte_counts.sum(axis=1, keepdims=True), 1),
        word_counts / np.maximum(count_per_text(text_indices)[:, None], 1),
    )
    return np.sqrt(np.hstack(frequencies))


def _compute_scores(
    docs: DataFrame, labels: DataFrame, site: Site, sample_rows: int
) -> DataFrame:
    labels = stage(clean_labels(labels))
    log_odds, sample_log_odds = _fit_classifier(docs, labels, sample_rows)
    predictions = docs.select(
        row_key(*site),
        group_key(site.host).alias("host"),
        group_key(*site).alias("path"),
        log_odds.alias("log_odds"),
        arrow_safe_text().rlike(r"\S").alias("has_words"),
    )
    predictions = stage(predictions).withColumn("doc_id", F.col("row.doc_id"))
    vote = F.coalesce("label", F.when(F.col("has_words"), sigmoid(F.col("log_odds"))))
    votes = stage(predictions.join(labels, "doc_id", "left").withColumn("vote", vote))

    with_priors = _with_priors(votes).withColumn(
        "evidence", F.col("log_odds") - sample_log_odds
    )
    score = F.when(
        F.col("has_words"), sigmoid(F.col("evidence") + logit(F.col("path_prior")))
    )
    # Floating-point sums vary slightly between runs; round so that ties resolve consistently.
    output_cols = (
        F.col("evidence"),
        F.col("host_prior"),
        F.col("path_prior"),
        F.zeroifnull(score),
    )
    rounded = with_priors.select("row", *(F.round(column, 9) for column in output_cols))
    return rounded.toDF("row", "evidence", "host_prior", "path_prior", "score")


def _fit_classifier(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> tuple[Column, float]:
    """Fit the classifier and return its log-odds for ``text`` and the sample's prior log-odds."""

    def extract_features(texts: pa.Array) -> list:
        features = text_features(texts).astype(np.float32)
        return [to_list_array(features.ravel(), np.full(len(texts), _NUM_FEATURES))]

    features = make_batch_udf(extract_features, "features array<float>")(
        arrow_safe_text()
    )["features"]
    sample = labelled_sample(docs, labels, sample_rows).withColumn("features", features)
    sample = sample_by_hash(sample.drop("text"), sample_rows).toArrow()
    y_train = sample["label"].to_numpy()
    x_train = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
    )
    weights, intercept = fit_logistic(x_train, y_train, _RIDGE_PENALTY)

    def predict_log_odds(texts: pa.Array) -> list:
        return [text_features(texts) @ weights + intercept]

    log_odds = make_batch_udf(predict_log_odds, "log_odds double")(arrow_safe_text())[
        "log_odds"
    ]
    return log_odds, float(np.log((y_train.sum() + 1) / ((1 - y_train).sum() + 1)))


def _with_priors(votes: DataFrame) -> DataFrame:
    """Add the leave-one-out posterior mean of ``vote`` per ``host`` and per ``path``."""
    aggs = F.count("vote").alias("path_votes"), F.zeroifnull(F.sum("vote")).alias(
        "path_good"
    )
    paths = stage(votes.groupBy("host", "path").agg(*aggs))
    aggs = F.sum("path_votes").alias("host_votes"), F.sum("path_good").alias(
        "host_good"
    )
    hosts = stage(paths.groupBy("host").agg(*aggs))
    total_votes, total_positives = hosts.agg(
        F.sum("host_votes"), F.sum("host_good")
    ).first()
    global_prior = F.lit(((total_positives or 0) + 1) / ((total_votes or 0) + 2))

    def posterior(
        level: str, prior: Column, concentration: float, excluded_vote: Column
    ) -> Column:
        alpha = (
            F.col(f"{level}_good") - F.zeroifnull(excluded_vote) + concentration * prior
        )
        mean = alpha / (
            F.col(f"{level}_votes")
            - F.isnotnull(excluded_vote).cast("int")
            + concentration
        )
        return F.least(
            F.greatest(mean, F.lit(_PRIOR_EPSILON)), F.lit(1 - _PRIOR_EPSILON)
        )

    host_concentration = _estimate_concentration(hosts, "host", global_prior)
    sites = stage(lookup_join(paths, hosts, "host", spread_by="path").drop("host"))
    path_concentration = _estimate_concentration(
        sites, "path", posterior("host", global_prior, host_concentration, F.lit(None))
    )
    host_prior = posterior("host", global_prior, host_concentration, F.col("vote"))
    path_prior = posterior("path", host_prior, path_concentration, F.col("vote"))
    joined = lookup_join(votes, sites, "path", spread_by="row")
    return joined.withColumns({"host_prior": host_prior, "path_prior": path_prior})


def _estimate_concentration(groups: DataFrame, level: str, prior: Column) -> float:
    """Estimate a level's beta concentration (prior pseudo-count) by the method of moments.

    With n trials, the beta-binomial variance is n p (1 - p) (1 + (n - 1) / (concentration + 1)).
    """
    n_votes = F.col(f"{level}_votes")
    positives = F.col(f"{level}_good")
    dispersion = (positives - n_votes * prior) ** 2 / (n_votes * prior * (1 - prior))
    overdispersion = F.try_divide(F.sum(dispersion - 1), F.sum(n_votes - 1))
    correlation = groups.filter(n_votes > 1).agg(overdispersion).first()[0] or 0
    return max(1 / max(correlation, 1 / _MAX_CONCENTRATION) - 1, 1.0)
