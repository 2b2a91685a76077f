"""Pairwise vocabulary divergence between sources, computed per language.

1. Deduplicate texts within each language, keeping the number of copies per source.
2. Tokenize each distinct text once. Term counts and document frequencies are weighted by the
   number of copies and pre-aggregated within each task.
3. Compute pairwise distances from the sparse counts. All terms missing from a source have the same
   smoothed frequency, so only terms that occur in both sources are compared individually.

Relative frequencies ("shares") are fixed-point integers scaled by 1e9. All arithmetic is exact, so
results do not depend on summation order.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hemicycle.llm.batches import (
    arrow_safe_text,
    to_list_array,
    count_pairs,
    make_translation_table,
    sizes_to_offsets,
    concat_ranges,
    iter_slices,
    split_words,
    translate_bytes,
)
from hemicycle.llm.expressions import text_or_empty
from hemicycle.operators.joins import lookup_join
from hemicycle.scratch import stage

FIXED_POINT_SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_TERM_TRANSLATION_TABLE = make_translation_table(string.ascii_letters)
_COUNT_SLICE_BYTES = 2**23
_COMPARE_SLICE_ENTRIES = 2**20


class Settings(NamedTuple):
    """Vocabulary and smoothing settings for the source audit.

    ``min_documents`` is the minimum document frequency of a term within a language, and
    ``pseudo_count`` is added to every count (additive smoothing).
    """

    min_documents: int = 10
    pseudo_count: int = 2
    top_terms: int = 10


class SourceAudit(NamedTuple):
    """Smoothed term frequencies for all sources, and the reports derived from them.

    - ``groups``: one row per ``lang`` and ``source``, with the language's ``vocabulary`` size and
      the smoothed frequency of a term that is ``absent`` from the source.
    - ``shares``: one row per source and vocabulary ``term`` it contains, with its frequency in the
      source (``share``) and in the language (``overall``), and the source's ``absent`` frequency.

    The divergence between frequencies p and q is ``(p - q) ** 2 / (p + q)``, rounded down.
    """

    groups: DataFrame
    shares: DataFrame
    settings: Settings

    def distances(self) -> DataFrame:
        """For each source, rank the others (``item``) in its language by descending distance."""
        columns = "lang", "source", "item", "value"
        partials = _disjoint_distances(self.groups, self.shares).select(*columns)
        partials = partials.union(_overlap_corrections(self.shares).select(*columns))
        pair_keys = F.least("source", "item").alias("one"), F.greatest(
            "source", "item"
        ).alias("other")
        totals = partials.groupBy("lang", *pair_keys).agg(F.sum("value").alias("value"))
        both_directions = F.stack(F.lit(2), "one", "other", "other", "one").alias(
            "source", "item"
        )
        return _with_rank(totals.select("lang", both_directions, "value"))

    def typical_terms(self) -> DataFrame:
        """Return each source's ``top_terms`` most overrepresented terms within its language."""
        divergence = _divergence(F.col("share"), F.col("overall")).alias("value")
        overrepresented = self.shares.filter("share > overall")
        ranked = _with_rank(
            overrepresented.select(
                *_GROUP_KEYS, F.col("term").alias("item"), divergence
            )
        )
        return ranked.filter(F.col("rank") <= self.settings.top_terms)


def audit_sources(docs: DataFrame, settings: Settings = Settings()) -> SourceAudit:
    """Compute smoothed term frequencies over the full ``text``, by ``lang`` and ``source``.

    Terms are sequences of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text,
    language or source is treated as an empty string, and duplicate rows count as separate
    documents. Sources without terms are still compared; if the language's vocabulary is empty, the
    distance is 0. Ties are broken by the UTF-8 order of ``item``. Empty input gives empty output,
    and other columns are ignored.
    """
    counts = stage(
        _frequent_term_counts(
            _partial_term_counts(deduplicate_texts(docs)), settings.min_documents
        )
    )
    groups = stage(_group_totals(docs, counts))

    def smoothed_share(count: Column, total_column: str) -> Column:
        numerator = (count + settings.pseudo_count).cast(
            "decimal(20, 0)"
        ) * FIXED_POINT_SCALE
        denominator = F.col(total_column) + settings.pseudo_count * F.col("vocabulary")
        return 1 + F.call_function("div", numerator, F.greatest(denominator, F.lit(1)))

    groups = groups.withColumn("absent", smoothed_share(F.lit(0), "source_total"))
    shares = lookup_join(counts, groups, _GROUP_KEYS, "inner", spread_by="term").select(
        *_GROUP_KEYS,
        "term",
        "absent",
        smoothed_share(F.col("count"), "source_total").alias("share"),
        smoothed_share(F.col("lang_count"), "lang_total").alias("overall"),
    )
    return SourceAudit(
        groups.select(*_GROUP_KEYS, "vocabulary", "absent"), shares, settings
    )


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate ``text`` per ``lang``, recording a ``count`` per ``source`` in ``copies``.

    Both aggregations combine map-side, so each task shuffles a heavily duplicated text only once.
    """
    keys = ["lang", "digest"]
    digest = F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
    hashed = docs.select(*_group_columns(), digest, "text")
    texts = hashed.groupBy(keys).agg(F.first("text").alias("text"))
    source_counts = F.collect_list(F.struct("source", "count")).alias("copies")
    copies = (
        hashed.groupBy(*keys, "source")
        .count()
        .groupBy(keys)
        .agg(source_counts)
        .hint("merge")
    )
    return texts.join(copies, keys).select(
        "lang", arrow_safe_text().alias("text"), "copies"
    )


def _partial_term_counts(texts: DataFrame) -> DataFrame:
    """Pre-aggregate each ``term``'s ``documents`` and per-source ``counts`` per batch slice."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                lang_batch = batch.filter(pc.equal(batch["lang"], lang))
                yield from (
                    _count_terms(lang_batch[rows])
                    for rows in iter_slices(lang_batch["text"], _COUNT_SLICE_BYTES)
                )

    counts_field = "counts array<struct<source string, count long>>"
    return texts.mapInArrow(
        count_partition, f"lang string, term string, documents long, {counts_field}"
    )


def _count_terms(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(translate_bytes(batch["text"], _TERM_TRANSLATION_TABLE))
    term_ids, text_idx, term_counts = count_pairs(words.codes, words.owners)
    copy_sources, copy_counts = batch["copies"].flatten().flatten()
    copy_sources = copy_sources.dictionary_encode()
    sizes = batch["copies"].value_lengths().to_numpy()
    copy_idx = concat_ranges(sizes_to_offsets(sizes)[text_idx], sizes[text_idx])
    term_ids, term_counts = (
        np.repeat(column, sizes[text_idx]) for column in (term_ids, term_counts)
    )
    weights = copy_counts.to_numpy()[copy_idx]
    pair_keys, pair_idx = np.unique(
        term_ids << 32 | copy_sources.indices.to_numpy()[copy_idx], return_inverse=True
    )
    doc_freqs = np.zeros(len(words.distinct), np.int64)
    counts = np.zeros(len(pair_keys), np.int64)
    np.add.at(doc_freqs, term_ids, weights)
    np.add.at(counts, pair_idx, weights * term_counts)
    sources = copy_sources.dictionary.take(pair_keys % 2**32)
    entries = pa.StructArray.from_arrays([sources, counts], names=["source", "count"])
    columns = {
        "lang": pa.repeat(batch["lang"][0], len(doc_freqs)),
        "term": words.distinct,
        "documents": doc_freqs,
        "counts": to_list_array(entries, np.bincount(pair_keys >> 32)),
    }
    return pa.record_batch(columns)


def _frequent_term_counts(partial_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return the per-source ``count`` of terms that meet ``min_documents``, using one shuffle.

    A common term has a partial count from every batch slice, so those are summed incrementally
    before the window buffers the term, at one row per source. One row per term is flagged
    ``is_first`` so that distinct terms can be counted without another shuffle.
    """
    entries = partial_counts.repartition("lang", "term").select(
        "lang", "term", "documents", F.posexplode("counts").alias("place", "entry")
    )
    counts = entries.groupBy("lang", "term", "entry.source").agg(
        F.sum("entry.count").alias("count"),
        F.sum(F.when(F.col("place") == 0, F.col("documents"))).alias("documents"),
    )
    term_window = Window.partitionBy("lang", "term")
    totals = counts.withColumns(
        {
            "lang_documents": F.sum("documents").over(term_window),
            "lang_count": F.sum("count").over(term_window),
            "is_first": F.col("source") == F.min("source").over(term_window),
        }
    )
    frequent_terms = totals.filter(F.col("lang_documents") >= min_documents)
    return frequent_terms.drop("documents", "lang_documents")


def _group_totals(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the totals used to normalise term counts, for every language and source."""
    term_counts = counts.select(
        *_GROUP_KEYS, "count", F.col("is_first").cast("long").alias("terms")
    )
    groups = term_counts.union(
        docs.select(*_group_columns(), F.lit(0), F.lit(0))
    ).groupBy(_GROUP_KEYS)
    groups = stage(
        groups.agg(F.sum("count").alias("source_total"), F.sum("terms").alias("terms"))
    )
    lang_totals = groups.groupBy("lang").agg(
        F.sum("source_total").alias("lang_total"), F.sum("terms").alias("vocabulary")
    )
    return lookup_join(groups, lang_totals, "lang", spread_by="source")


def _disjoint_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute partial distances from ``source`` to ``item``, assuming no terms in common.

    A term's contribution depends only on its frequency, so a histogram of frequencies replaces the
    individual terms of a source.
    """
    other_sources = groups.select("lang", "source", "absent").toDF(
        "lang", "item", "theirs"
    )
    absent_divergence = _divergence(F.col("absent"), F.col("theirs"))

    def join_other_sources(df: DataFrame, condition: str) -> DataFrame:
        return lookup_join(
            df,
            other_sources,
            "lang",
            "inner",
            spread_by="source",
            where=F.expr(condition),
        )

    histogram = stage(shares.groupBy(*_GROUP_KEYS, "absent", "share").count())
    delta = F.col("count") * (
        _divergence(F.col("share"), F.col("theirs")) - absent_divergence
    )
    adjustments = join_other_sources(histogram, "source <> item").withColumn(
        "value", delta
    )
    baseline_distance = F.col("vocabulary") * absent_divergence
    baseline = join_other_sources(groups, "source < item").withColumn(
        "value", baseline_distance
    )
    return baseline.unionByName(adjustments, allowMissingColumns=True)


def _overlap_corrections(shares: DataFrame) -> DataFrame:
    """Compute distance corrections for terms found in both sources. Tasks emit only sums."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["users"], _COMPARE_SLICE_ENTRIES):
                yield from _compare_source_pairs(batch[rows])

    term_sources = F.sort_array(
        F.collect_list(F.struct("source", "share", "absent"))
    ).alias("users")
    shared_terms = (
        shares.repartition("lang", "term").groupBy("lang", "term").agg(term_sources)
    )
    shared_terms = shared_terms.filter(F.size("users") > 1).select("lang", "users")
    return shared_terms.mapInArrow(
        compare_partition, "lang string, source string, item string, value long"
    )


def _compare_source_pairs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield corrections summed by source pair, pairing each term's sources at offsets 1, 2, ..."""

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    sources, *share_columns = batch["users"].flatten().flatten()
    shares, absent = (column.to_numpy() for column in share_columns)
    sizes = batch["users"].value_lengths().to_numpy()
    langs = batch["lang"].take(np.repeat(np.arange(len(sizes)), sizes))
    lang_ids, source_ids = (
        names.dictionary_encode().indices.to_numpy() for names in (langs, sources)
    )
    _, first_idx, group_ids = np.unique(
        lang_ids.astype(np.int64) << 32 | source_ids, True, True
    )
    ends = np.repeat(np.cumsum(sizes), sizes)
    left_idx = np.arange(len(shares))
    for offset in range(1, sizes.max()):
        left_idx = left_idx[left_idx + offset < ends[left_idx]]
        right_idx = left_idx + offset
        deltas = divergence(shares[left_idx], shares[right_idx]) + divergence(
            absent[left_idx], absent[right_idx]
        )
        deltas -= divergence(shares[left_idx], absent[right_idx]) + divergence(
            absent[left_idx], shares[right_idx]
        )
        pairs = pa.array(
            group_ids[left_idx] << 32 | group_ids[right_idx]
        ).dictionary_encode()
        sums = np.zeros(len(pairs.dictionary), np.int64)
        np.add.at(sums, pairs.indices.to_numpy(), deltas)
        left, right = (
            first_idx[side] for side in np.divmod(pairs.dictionary.to_numpy(), 2**32)
        )
        columns = langs.take(left), sources.take(left), sources.take(right), sums
        yield pa.record_batch(list(columns), names=["lang", "source", "item", "value"])


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _with_rank(df: DataFrame) -> DataFrame:
    window = Window.partitionBy(_GROUP_KEYS).orderBy(F.desc("value"), "item")
    return df.withColumn("rank", F.row_number().over(window))


def _group_columns() -> list[Column]:
    return [arrow_safe_text(name).alias(name) for name in _GROUP_KEYS]
