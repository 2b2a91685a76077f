"""Toxicity scoring by the likelihood ratio between a toxic and a non-toxic language model.

The two log-likelihoods are normalised by word count, and their difference is calibrated to a
probability on held-out labelled documents.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    arrow_safe_text,
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    concat_ranges,
)
from hemicycle.llm.expressions import uniform
from hemicycle.llm.kneser_ney import (
    CLASSES,
    NGRAM_SLICE_BYTES,
    START,
    Smoothing,
    SparseNgrams,
    ModelTerms,
    fit_language_models,
    extract_ngrams,
    suffix_keys,
)
from hemicycle.llm.labels import sample_by_hash, sample_labels, clean_labels
from hemicycle.llm.logistic import fit_logistic, sigmoid
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

MAX_BROADCAST_LABELS = 2_000_000

_CALIBRATION_SAMPLE_MODULUS = 5
_FILTER_WORDS = 2**21
# Differences per word are calibrated on a scale that is linear below this and logarithmic above.
_DIFFERENCE_UNIT = 0.005
# The mean of a few words is noisy, so each text is padded with this many neutral pseudo-words.
_NEUTRAL_WORDS = 30


class ToxicitySettings(NamedTuple):
    """Model settings. About ``broadcast_terms`` top terms are broadcast; the rest are joined."""

    smoothing: Smoothing = Smoothing()
    calibration_rows: int = 5_000
    broadcast_terms: int = 1_000_000


class ToxicityModel(NamedTuple):
    """A function computing mean log-likelihoods, and the calibration of their difference."""

    likelihoods: Callable[[DataFrame], DataFrame]
    slope: float
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``n_words``, ``ordinary`` and ``toxic`` for each row.

        The score ranges from 0 to 1 and depends only on the full text. ``ordinary`` and ``toxic``
        are per-word log-likelihoods. Both are 0 for a text that is null or has no words, which
        gets the low baseline score.
        """
        log_odds = self.slope * _scaled_likelihood_difference() + self.intercept
        return self.likelihoods(docs).withColumn("score", sigmoid(log_odds))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit the model on all documents with a valid label, where 1 means toxic.

    Duplicate rows count once per occurrence. A fifth of the documents, capped at
    ``calibration_rows``, also calibrate the score, using trial models that hold them out. Without
    toxic examples, every text scores below 0.5.
    """
    labels = stage(clean_labels(labels))
    is_held_out = F.pmod(F.hash("doc_id"), F.lit(_CALIBRATION_SAMPLE_MODULUS)) == 0
    held_out = stage(
        sample_labels(docs, labels.filter(is_held_out), settings.calibration_rows)
    )
    held_out_flags = F.broadcast(held_out.select("doc_id", F.lit(True).alias("aside")))
    flagged = labels.join(held_out_flags, "doc_id", "left").fillna(False, ["aside"])
    flagged = flagged.hint(
        "broadcast" if labels.count() <= MAX_BROADCAST_LABELS else "merge"
    )
    texts = docs.select("doc_id", "text")
    terms = fit_language_models(texts.join(flagged, "doc_id"), settings.smoothing)

    trial_likelihoods = build_likelihood_function(terms.trial, settings.broadcast_terms)
    scored = trial_likelihoods(texts.join(F.broadcast(held_out), "doc_id"))
    scored = scored.join(F.broadcast(held_out), "doc_id").select(
        _scaled_likelihood_difference(), "label", "doc_id"
    )
    rows = sample_by_hash(
        scored.toDF("gap", "label", "doc_id"), settings.calibration_rows
    ).collect()
    # Two pseudo-observations regularise the calibration when there are few labels.
    differences, targets = np.array(
        [(0, 0), (4, 1), *(row[:2] for row in rows)], float
    ).T
    (slope,), intercept = fit_logistic(differences[:, None], targets, penalty=0.01)
    likelihoods = build_likelihood_function(terms.whole, settings.broadcast_terms)
    return ToxicityModel(likelihoods, float(slope), intercept)


def build_likelihood_function(
    terms: ModelTerms, broadcast_terms: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that computes each document's mean log-likelihood per class.

    Broadcast terms are summed locally. Every other term is looked up by a join, once per document.
    """
    is_local = _is_frequent_term(terms.table, broadcast_terms)
    remote = terms.table.filter(~is_local).drop("uses")
    sum_locally = _build_local_sum_function(
        terms._replace(table=terms.table.filter(is_local)), _build_bitset(remote)
    )

    def compute_likelihoods(docs: DataFrame) -> DataFrame:
        sums = docs.select("doc_id", sum_locally(arrow_safe_text()).alias("sums"))
        sums = stage(
            sums.select(
                F.monotonically_increasing_id().alias("row"), "doc_id", "sums.*"
            )
        )
        lookups = sums.select("row", F.inline("asked"))
        matched = lookup_join(
            lookups, remote, "key", "inner", spread_by="row", may_broadcast=False
        )
        class_sums = (
            F.sum(F.col("times") * F.col(name)).alias(name) for name in CLASSES
        )
        remote_sums = stage(
            matched.groupBy("row").agg(F.struct(*class_sums).alias("rest"))
        )
        totals = (F.col(name) + F.zeroifnull(F.col("rest")[name]) for name in CLASSES)
        means = (total / F.greatest("n_words", F.lit(1)) for total in totals)
        combined = lookup_join(sums.drop("asked"), remote_sums, "row")
        return combined.select("doc_id", "n_words", *means).toDF(
            "doc_id", "n_words", *CLASSES
        )

    return compute_likelihoods


def _scaled_likelihood_difference() -> Column:
    num_words = F.col("n_words")
    per_word = (
        (F.col("toxic") - F.col("ordinary")) * num_words / (num_words + _NEUTRAL_WORDS)
    )
    return F.asinh(per_word / _DIFFERENCE_UNIT)


def _is_frequent_term(table: DataFrame, capacity: int) -> Column:
    """Return a predicate that selects about ``capacity`` of the most frequent terms.

    Terms are bucketed by log2 of ``uses``, and the first bucket that does not fit is sampled.
    """
    bucket = F.length(F.bin("uses"))
    for cutoff, size in sorted(table.groupBy(bucket).count().collect(), reverse=True):
        if size > capacity:
            return (bucket > cutoff) | (
                (bucket == cutoff) & (uniform("key") < capacity / size)
            )
        capacity -= size
    return F.lit(True)


def _build_local_sum_function(
    local: ModelTerms, remote_bits: np.ndarray
) -> Callable[[Column], Column]:
    """Build a UDF that sums a text's ``local`` terms and lists its remote keys in ``asked``."""
    table = local.table.drop("uses").toArrow().sort_by("key")
    per_symbol = local.per_symbol
    # Missing keys map to a trailing zero sentinel, which leaves the sums unchanged.
    arrays = [np.append(table[name].to_numpy(), 0) for name in ("key", *CLASSES)]
    broadcast = local.table.sparkSession.sparkContext.broadcast([remote_bits, *arrays])

    def sum_local_terms(texts: pa.Array) -> tuple:
        bits, local_keys, *class_values = broadcast.value
        ngrams = extract_ngrams(texts)
        keys = suffix_keys(ngrams.symbols)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        positions = np.searchsorted(local_keys[:-1], unique_keys)
        positions = np.where(local_keys[positions] == unique_keys, positions, -1)[
            inverse
        ]
        may_be_remote = (positions < 0) & (
            bits[(keys >> 6) % len(bits)] >> (keys & 63) & 1 == 1
        )
        starts_word = ngrams.symbols[:, -1] == ord(START)
        sums = (
            values[positions].sum(axis=1) + per_symbol * ~starts_word
            for values in class_values
        )
        return (
            ngrams.sum_by_text(starts_word, len(texts)).astype(np.int64),
            *(ngrams.sum_by_text(class_sums, len(texts)) for class_sums in sums),
            _count_remote_keys(ngrams, keys, may_be_remote, len(texts)),
        )

    sums_schema = "n_words long, ordinary double, toxic double"
    return make_batch_udf(
        sum_local_terms,
        f"{sums_schema}, asked array<struct<key long, times long>>",
        NGRAM_SLICE_BYTES,
    )


def _count_remote_keys(
    ngrams: SparseNgrams, keys: np.ndarray, needs_lookup: np.ndarray, num_texts: int
) -> pa.Array:
    """Return each text's distinct ``keys`` that need a lookup, with their occurrence counts."""
    per_gram = needs_lookup.sum(axis=1)
    word_keys = keys[needs_lookup][
        concat_ranges(sizes_to_offsets(per_gram)[ngrams.grams], per_gram[ngrams.grams])
    ]
    per_word = ngrams.sum_by_word(per_gram).astype(np.int64)
    sizes = per_word[ngrams.words]
    entries = {
        "owner": np.repeat(ngrams.owners, sizes),
        "key": word_keys[
            concat_ranges(sizes_to_offsets(per_word)[ngrams.words], sizes)
        ],
        "times": np.repeat(ngrams.times, sizes),
    }
    groups = pa.table(entries).group_by(["owner", "key"], use_threads=False)
    sums = groups.aggregate([("times", "sum")]).sort_by("owner")
    text_indices, *fields = (
        sums[name].to_numpy() for name in ("owner", "key", "times_sum")
    )
    key_counts = pa.StructArray.from_arrays(fields, names=["key", "times"])
    return to_list_array(key_counts, np.bincount(text_indices, minlength=num_texts))


def _build_bitset(terms: DataFrame) -> np.ndarray:
    """Build a bitset filter on ``key``, with one 64-bit word per key up to a fixed size."""
    bits = np.zeros(min(terms.count() + 1, _FILTER_WORDS), np.int64)
    word_index = F.pmod(F.shiftright("key", 6), F.lit(len(bits)))
    masks = (
        terms.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(key & 63)))"))
        .toArrow()
    )
    bits[masks[0].to_numpy()] = masks[1].to_numpy()
    return bits
