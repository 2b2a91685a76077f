"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010).

A text is treated as a bag of terms weighted by term frequency. Each fingerprint sample selects a
term and a quantised level of its weight, such that the samples of two texts match with probability
``sum(min(weights)) / sum(max(weights))``, their generalised Jaccard similarity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import (
    bind,
    indices,
    uniform,
    text_or_empty,
    window_hashes,
    tokenize,
)

NUM_SAMPLES = 64
TERM_WORDS = 2

_SAMPLE_DIGITS = 8


def fingerprint(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = NUM_SAMPLES,
    term_words: int = TERM_WORDS,
    seed: int = 0,
) -> DataFrame:
    """Return ``keys`` and a ``fingerprint`` of ``text``, encoded as eight hex digits per sample.

    Terms are n-grams of ``term_words`` lowercased words; a shorter text is a single term. Null,
    empty and blank texts share one fingerprint, distinct from all others. Rows with the same keys
    (including nulls) and text are deduplicated. Only fingerprints are shuffled, never terms.
    """
    key_columns = [F.col(key).alias(f"key_{i}") for i, key in enumerate(keys)]
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = docs.select(
        *key_columns, F.xxhash64(text_or_empty()).alias("content"), "text"
    ).select(
        *key_aliases,
        "content",
        F.inline(_weighted_terms(text_or_empty(), term_words, samples, seed)),
    )
    max_priorities = (
        F.max(F.coalesce(F.get("priorities", sample), uniform(F.lit(sample), "term")))
        for sample in range(samples)
    )
    sampled = terms.groupBy(*key_aliases, "content").agg(
        F.array(*max_priorities).alias("winners")
    )
    hex_samples = F.transform("winners", _encode_priority)
    return sampled.select(*key_aliases, F.lower(F.array_join(hex_samples, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate text similarity as the fraction of matching samples in two fingerprints."""

    def split_samples(encoded: Column) -> Column:
        return F.regexp_extract_all(encoded, F.lit("." * _SAMPLE_DIGITS), 0)

    matches = F.zip_with(split_samples(left), split_samples(right), lambda x, y: x == y)
    return bind(
        matches, lambda flags: F.size(F.array_remove(flags, False)) / F.size(flags)
    )


def _weighted_terms(text: Column, term_words: int, samples: int, seed: int) -> Column:
    """Return each distinct ``term`` hash with its ``priorities``, which are null for weight 1.

    All texts without words produce the same single placeholder term.
    """

    def build_entry(term: Column, weight: Column) -> Column:
        draws = F.transform(
            indices(F.lit(samples)), lambda sample: uniform(sample, term)
        )
        priorities = bind(draws, lambda first_draws: _priorities(first_draws, weight))
        return F.struct(
            term.alias("term"), F.when(weight > 1, priorities).alias("priorities")
        )

    def count_sorted_terms(terms: Column) -> Column:
        def build_entries(starts: Column) -> Column:
            ends = F.slice(starts, 2, F.size(starts))
            return F.zip_with(
                starts,
                ends,
                lambda start, end: build_entry(*get_term_and_count(start, end)),
            )

        def get_term_and_count(start: Column, end: Column) -> tuple[Column, Column]:
            term = F.zeroifnull(F.get(terms, start)).bitwiseXOR(seed)
            return term, F.coalesce(end, F.size(terms)) - start

        def is_run_start(i: Column) -> Column:
            return F.coalesce(F.get(terms, i) != F.get(terms, i - 1), F.lit(True))

        return bind(
            F.filter(indices(F.greatest(F.size(terms), F.lit(1))), is_run_start),
            build_entries,
        )

    word_hashes = F.transform(tokenize(F.lower(text)), lambda word: F.xxhash64(word))
    return bind(
        F.sort_array(window_hashes(word_hashes, term_words)), count_sorted_terms
    )


def _priorities(first_draws: Column, weight: Column) -> Column:
    """Compute ``exp(-a)`` per sample, for Ioffe's ``a``. The highest-priority term is selected.

    The method draws ``r`` and ``c`` from Gamma(2, 1) and a uniform ``beta``, and sets
    ``level = floor(ln(weight) / r + beta)`` and ``a = c / exp(r * (level - beta + 1))``. Here these
    come from three exponential draws: ``c = e1 + e2``, ``r = ln(c / e1) + e3``, ``beta = e3 / r``.
    They have the same joint distribution, and ``a`` becomes ``e1 / exp(r * level)``, which
    identifies term and level. A weight of 1 always has level 0, so its priority is the first draw.
    """

    def compute_priority(u1: Column, u2: Column) -> Column:
        def priority_at_level(u3: Column) -> Column:
            step = F.log((1 + F.log(u2) / F.log(u1)) / u3)
            return bind(
                step, lambda r: F.pow(u1, F.exp(-r * F.floor(F.log(weight / u3) / r)))
            )

        # Fast path: the level is 0 if u2 < u1 ** (weight - 1). Bernoulli's inequality gives a cheap
        # sufficient condition that often holds.
        is_level_zero = 1 - u2 > (weight - 1) * (1 - u1)
        return F.when(is_level_zero, u1).otherwise(bind(uniform(u2), priority_at_level))

    return F.zip_with(
        first_draws, F.transform(first_draws, lambda u1: uniform(u1)), compute_priority
    )


def _encode_priority(priority: Column) -> Column:
    high_bits = F.shiftrightunsigned(F.xxhash64(priority), 64 - 4 * _SAMPLE_DIGITS)
    return F.lpad(F.hex(high_bits), _SAMPLE_DIGITS, "0")
