"""Character-level modified Kneser-Ney models, one per class, with shared backoff counts.

Words are lowercased runs of letters and digits. Each character of a word, and its end marker, is
predicted from the previous five, so rare words benefit from stems shared with other words:

    P(symbol | context) =
        (discounted(context + symbol) + backoff_mass(context) * P(symbol | shorter context))
        / (discounted(context + any symbol) + backoff_mass(context))

Counts of 1, 2 and 3+ each have their own discount, which is smaller than the count, so every
observed n-gram keeps some weight and none is pruned. The backoff mass is the sum of the discounts
plus one. Highest-order n-grams are counted per class, counting each word once per document. Lower
orders use continuation counts (the number of distinct preceding symbols) pooled over both classes.

Most words in a toxic text are ordinary, so the toxic model adds weighted toxic counts to the
ordinary counts (count merging; Bacchiani and Roark, 2003).

A word's log probability is a sum with one term for each n-gram it contains, of any order. A model
is stored as a table of these terms; missing terms are 0.
"""

import string
import sys
from collections.abc import Callable, Iterator
from functools import reduce
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    arrow_safe_text,
    make_batch_udf,
    count_pairs,
    make_translation_table,
    mix64,
    iter_slices,
    split_words,
    translate_bytes,
)
from hemicycle.scratch import ScratchFolder, stage

# Class names, indexed by label.
CLASSES = ("ordinary", "toxic")
ORDER = 6
START, END = "^", "$"
ALPHABET_SIZE = sys.maxunicode + 1
# N-gram extraction uses about 80x the memory of its input, so process slices of this many bytes.
NGRAM_SLICE_BYTES = 2**20

_PADDING = START * (ORDER - 1)
_WORD_TRANSLATION_TABLE = make_translation_table(string.ascii_letters + string.digits)
_HASH_MULTIPLIERS = mix64(np.arange(1, ORDER + 1, dtype=np.uint64)) | 1


class Smoothing(NamedTuple):
    """The ``discounts`` for counts of 1, 2 and 3+, and the weight applied to toxic counts."""

    discounts: tuple[float, float, float] = (0.75, 1.25, 1.75)
    toxic_weight: float = 0.02


class SparseNgrams(NamedTuple):
    """A batch of texts as two sparse matrices, so each distinct word is processed only once.

    The text-word matrix has text indices in ``owners``, word indices in ``words`` and counts in
    ``times``. The word-n-gram matrix has word indices in ``spelt`` and n-gram indices in ``grams``,
    which refer to rows of ``symbols``. An n-gram ending in ``START`` marks the start of a word.
    """

    owners: np.ndarray
    words: np.ndarray
    times: np.ndarray
    spelt: np.ndarray
    grams: np.ndarray
    symbols: np.ndarray

    def sum_by_word(self, gram_values: np.ndarray) -> np.ndarray:
        """Sum ``gram_values`` over the n-grams of each distinct word."""
        return np.bincount(
            self.spelt, gram_values[self.grams], self.words.max(initial=0) + 1
        )

    def sum_by_text(self, gram_values: np.ndarray, num_texts: int) -> np.ndarray:
        """Sum ``gram_values`` over all n-gram occurrences in each text."""
        word_sums = self.sum_by_word(gram_values)
        return np.bincount(self.owners, word_sums[self.words] * self.times, num_texts)


class ModelTerms(NamedTuple):
    """A ``per_symbol`` term and a ``table`` of each n-gram's ``key``, ``uses`` and class terms."""

    per_symbol: float
    table: DataFrame


class Estimates(NamedTuple):
    """Model terms fitted on all rows (``whole``) and without the held-out rows (``trial``)."""

    whole: ModelTerms
    trial: ModelTerms


def extract_ngrams(texts: pa.Array) -> SparseNgrams:
    """Split texts into words and extract the highest-order n-gram ending at each symbol."""
    words = split_words(translate_bytes(texts, _WORD_TRANSLATION_TABLE))
    # Non-ASCII punctuation is rare, so only the distinct words are searched for it.
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN]+", " "
    )
    tokens = split_words(cleaned)
    ordered_tokens = tokens.distinct.take(tokens.codes)
    padded = (END + _PADDING).join(["", *ordered_tokens.to_pylist(), ""])
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    is_predicted = code_points[ORDER - 1 :] != ord(START)
    windows = np.lib.stride_tricks.sliding_window_view(code_points, ORDER)
    windows = windows[is_predicted | np.roll(is_predicted, -1)]
    encoded = pa.array(windows @ _HASH_MULTIPLIERS).dictionary_encode()
    gram_ids = encoded.indices.to_numpy()
    window_ids = np.zeros(len(encoded.dictionary), np.int64)
    window_ids[gram_ids] = np.arange(len(gram_ids))
    word_ids = np.repeat(tokens.owners, pc.utf8_length(ordered_tokens).to_numpy() + 2)
    return SparseNgrams(
        *count_pairs(words.owners, words.codes), word_ids, gram_ids, windows[window_ids]
    )


def suffix_keys(symbols: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash key for every suffix of each row of symbols, shortest first."""
    return mix64(np.cumsum(symbols[:, ::-1] * _HASH_MULTIPLIERS, axis=1)).view(np.int64)


def fit_language_models(
    labelled_docs: DataFrame, smoothing: Smoothing = Smoothing()
) -> Estimates:
    """Fit both models in one pass over ``text``, ``label`` and the holdout flag ``aside``.

    There are no hot keys: a context or suffix has at most one n-gram per alphabet symbol.
    """
    with ScratchFolder(labelled_docs.sparkSession) as scratch:
        class_counts = scratch.stage(_class_counts(labelled_docs))
        counts = _unpivot_parts(class_counts).union(_continuation_counts(class_counts))
        weights = scratch.stage(_weights(counts, smoothing))
        context_terms = weights.filter("is_first").select(
            "part",
            F.col("context").alias("gram"),
            F.col("context_uses").alias("uses"),
            *_per_class_columns(lambda name: F.log(F.col(name)["backoff"])),
        )
        terms = (
            _gram_terms(weights, scratch).union(context_terms).groupBy("part", "gram")
        )
        terms = terms.agg(F.max("uses").alias("uses"), *_per_class_columns(F.sum))
        key = make_batch_udf(_gram_keys, "key long")("gram")["key"].alias("key")
        table = stage(terms.filter("gram <> ''").select("part", key, "uses", *CLASSES))
        empty_context_terms = dict(
            context_terms.filter("gram = ''").select("part", CLASSES[0]).collect()
        )

    def get_model_terms(part: str) -> ModelTerms:
        part_table = table.filter(F.col("part") == part).drop("part")
        return ModelTerms(
            empty_context_terms.get(part, 0.0) - log(ALPHABET_SIZE), part_table
        )

    return Estimates(*map(get_model_terms, Estimates._fields))


def _class_counts(labelled_docs: DataFrame) -> DataFrame:
    """Count each highest-order ``gram`` per class, for both ``whole`` and ``trial``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"], NGRAM_SLICE_BYTES):
                extracted = extract_ngrams(batch["text"][row_slice])
                grams = pa.array(
                    extracted.symbols.view(f"U{ORDER}").ravel(), pa.string()
                )
                columns = {"gram": grams}
                for name in count_cols:
                    indicator = batch[name][row_slice].to_numpy()[extracted.owners]
                    doc_counts = np.bincount(extracted.words, indicator)[
                        extracted.spelt
                    ]
                    columns[name] = np.bincount(extracted.grams, doc_counts).astype(
                        np.int64
                    )
                is_predicted = pa.array(extracted.symbols[:, -1] != ord(START))
                yield from pa.table(columns).filter(is_predicted).to_batches()

    indicators = {
        f"{part}_{name}": ((F.col("label") == label) & is_included).cast("int")
        for part, is_included in zip(Estimates._fields, (F.lit(True), ~F.col("aside")))
        for label, name in enumerate(CLASSES)
    }
    count_cols = list(indicators)
    texts = labelled_docs.withColumns(indicators).select(
        arrow_safe_text().alias("text"), *count_cols
    )
    counts = texts.mapInArrow(
        count_ngrams, "gram string" + "".join(f", {name} long" for name in count_cols)
    )
    return counts.groupBy("gram").agg(
        *(
            F.struct(*(F.sum(f"{part}_{name}").alias(name) for name in CLASSES)).alias(
                part
            )
            for part in Estimates._fields
        )
    )


def _unpivot_parts(counts: DataFrame) -> DataFrame:
    unpivoted = counts.unpivot("gram", list(Estimates._fields), "part", "counts")
    return unpivoted.select("part", "gram", "counts.*").filter(F.greatest(*CLASSES) > 0)


def _continuation_counts(class_counts: DataFrame) -> DataFrame:
    """Compute lower-order continuation counts, stored as ``ordinary`` so both models use them."""
    suffixes = F.array(
        *(F.right("gram", F.lit(order)) for order in range(2, ORDER + 1))
    )
    in_trial = (F.greatest(*(f"trial.{name}" for name in CLASSES)) > 0).alias(
        "in_trial"
    )
    observed = class_counts.select(F.explode(suffixes).alias("gram"), in_trial)
    observed = observed.groupBy("gram").agg(F.bool_or("in_trial").alias("in_trial"))
    part_counts = zip(Estimates._fields, (F.count("*"), F.count_if("in_trial")))
    agg_exprs = (
        F.struct(count.alias("ordinary"), F.lit(0).alias("toxic")).alias(part)
        for part, count in part_counts
    )
    return _unpivot_parts(
        observed.groupBy(_gram_suffix().alias("gram")).agg(*agg_exprs)
    )


def _weights(counts: DataFrame, smoothing: Smoothing) -> DataFrame:
    """Compute the discounted probability (``own``) and context ``backoff`` per n-gram and class."""
    context_window = Window.partitionBy("part", "context")
    toxic_weights = dict(zip(CLASSES, (0.0, smoothing.toxic_weight)))

    def get_discount(name: str) -> Column:
        count, (d1, d2, d3_plus) = F.col(name), smoothing.discounts
        return F.when(count > 2, d3_plus).when(count == 2, d2).otherwise(count * d1)

    def compute_weights(name: str) -> Column:
        count = F.col("ordinary") + toxic_weights[name] * F.col("toxic")
        discount = get_discount("ordinary") + toxic_weights[name] * get_discount(
            "toxic"
        )
        total, backoff_mass = (
            F.sum(value).over(context_window) + 1 for value in (count, discount)
        )
        return F.struct(
            ((count - discount) / total).alias("own"),
            (backoff_mass / total).alias("backoff"),
        )

    gram_count = F.col("ordinary") + F.col("toxic")
    return counts.withColumn("context", F.left("gram", F.length("gram") - 1)).select(
        "part",
        "gram",
        "context",
        gram_count.alias("uses"),
        F.sum(gram_count).over(context_window).alias("context_uses"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("is_first"),
        *_per_class_columns(compute_weights),
    )


def _gram_terms(weights: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compute the log ratio of each n-gram's interpolated to backoff-only probability."""

    def backoff_prob(name: str) -> Column:
        return F.col(name)["backoff"] * F.col("lower")

    probability = (F.col("ordinary.own") + backoff_prob("ordinary")).alias("chance")
    terms = _per_class_columns(
        lambda name: F.log1p(F.col(name)["own"] / backoff_prob(name))
    )
    levels = []
    for order in range(1, ORDER + 1):
        grams = weights.filter(F.length("gram") == order).withColumn(
            "shorter", _gram_suffix()
        )
        if levels:
            lower_order = (
                levels[-1]
                .select("part", "gram", "chance")
                .toDF("part", "shorter", "lower")
            )
            grams = grams.join(lower_order.hint("merge"), ["part", "shorter"])
        else:
            grams = grams.withColumn("lower", F.lit(1 / ALPHABET_SIZE))
        level = grams.select("part", "gram", "uses", *terms, probability)
        levels.append(scratch.stage(level) if order < ORDER else level)
    return reduce(DataFrame.union, levels).drop("chance")


def _gram_keys(grams: pa.Array) -> tuple[np.ndarray]:
    reversed_grams = np.array(pc.utf8_reverse(grams).to_pylist(), f"U{ORDER}")
    return (suffix_keys(reversed_grams.view("<u4").reshape(-1, ORDER)[:, ::-1])[:, -1],)


def _gram_suffix() -> Column:
    return F.substr("gram", F.lit(2))


def _per_class_columns(make_column: Callable[[str], Column]) -> list[Column]:
    return [make_column(name).alias(name) for name in CLASSES]
