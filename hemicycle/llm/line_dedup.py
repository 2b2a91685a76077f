"""Deduplicate lines across documents using an index that supports inserts and deletes.

The index stores the exact document frequency of each long line. Lines are sharded, and each shard
has a cuckoo filter of the lines common enough to remove. Cleaning probes the filters first, so only
the few candidate matches are looked up in the counts. Text is never stored, so deleting a document
from the index restores the lines that were removed because of it the next time the input is cleaned.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.cuckoo import CuckooFilter
from hemicycle.llm.expressions import WHITE_SPACE, bind, indices, text_or_empty
from hemicycle.llm.rows import row_key, join_annotations
from hemicycle.operators.joins import semi_join, lookup_join
from hemicycle.scratch import stage
from hemicycle.sources.parquet import empty_dataframe, read_parquet

BROADCAST_BYTES = 64 * 2**20
LINES_PER_GROUP = 1_000_000

# The two halves of a line's 128-bit hash: the shard key and the cuckoo filter key.
_LINE_KEYS = ["route", "probe"]
_TABLE_SCHEMAS = {
    "references": "route long, probe long, doc_id long",
    "counts": "route long, probe long, documents long, keeper long",
    "filters": "shard int, content binary",
}


class Settings(NamedTuple):
    """A line is common if it has at least ``min_chars`` and occurs in at least ``min_documents``.

    The shard count doubles whenever shards average more than ``lines_per_shard`` common lines.
    """

    min_chars: int = 40
    min_documents: int = 5
    lines_per_shard: int = 2**16


_SIZES_SCHEMA = ", ".join(
    f"{name} long" for name in (*Settings._fields, "shards", "common")
)


@dataclass(frozen=True)
class LineIndex:
    """An immutable line index: :meth:`insert` and :meth:`delete` return a new one.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. ``references`` maps
    lines to the documents containing them, ``counts`` stores each line's document count and
    largest ``doc_id``, and ``filters`` holds the ``common`` lines split across ``shards``. An
    update writes only the affected counts and filters; :meth:`save` consolidates them.
    """

    settings: Settings
    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    shards: int = 1
    common: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, settings: Settings = Settings()) -> "LineIndex":
        """Create an empty index."""
        return cls(
            settings,
            *(empty_dataframe(spark, schema) for schema in _TABLE_SCHEMAS.values()),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LineIndex":
        """Load an index written by :meth:`save`."""
        *settings, num_shards, num_common = read_parquet(
            spark, _SIZES_SCHEMA, f"{folder}/settings"
        ).first()
        tables = (
            read_parquet(spark, schema, f"{folder}/{name}")
            for name, schema in _TABLE_SCHEMAS.items()
        )
        return cls(Settings(*settings), *tables, num_shards, num_common)

    def save(self, folder: str) -> None:
        """Write the index to a new folder. An unsaved index is lost when the application exits."""
        for name in _TABLE_SCHEMAS:
            getattr(self, name).write.parquet(f"{folder}/{name}")
        metadata = [(*self.settings, self.shards, self.common)]
        self.counts.sparkSession.createDataFrame(metadata, _SIZES_SCHEMA).write.parquet(
            f"{folder}/settings"
        )

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Upsert documents, replacing any already indexed under the same ``doc_id``."""
        return self.delete(docs)._add(_extract_long_lines(docs, self.settings))

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Delete documents by ``doc_id``, ignoring unknown IDs."""
        doc_ids = stage(docs.select("doc_id").distinct())
        affected_keys = stage(
            self.references.join(doc_ids, "doc_id", "left_semi")
            .select(_LINE_KEYS)
            .distinct()
        )
        if affected_keys.isEmpty():
            return self
        remaining_refs = self.references.join(doc_ids, "doc_id", "left_anti")
        stale_counts = self.counts.join(affected_keys, _LINE_KEYS, "left_semi")
        return self._recount(
            remaining_refs,
            stale_counts.select(*_LINE_KEYS, F.col("documents").alias("before")),
            _as_counts(
                lookup_join(
                    remaining_refs,
                    affected_keys,
                    _LINE_KEYS,
                    "inner",
                    spread_by="doc_id",
                )
            ),
        )

    def clean(
        self, docs: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Remove each common line from ``text``, except in the largest ``doc_id`` containing it.

        Adds ``n_lines`` (the count before removal) and ``n_dropped``. Filters are broadcast if
        their total size is at most ``broadcast_bytes``; otherwise lines are shuffled by shard.
        """
        return self._clean(
            docs, stage(_extract_long_lines(docs, self.settings)), broadcast_bytes
        )

    def _add(self, lines: DataFrame) -> "LineIndex":
        new_refs = stage(lines.select(*_LINE_KEYS, "row.doc_id").dropna().distinct())
        old_counts = self.counts.join(
            new_refs.select(_LINE_KEYS).distinct(), _LINE_KEYS, "left_semi"
        )
        old_counts = old_counts.withColumn("before", F.col("documents"))
        return self._recount(
            self.references.unionByName(new_refs), old_counts, _as_counts(new_refs)
        )

    def _recount(
        self, references: DataFrame, terms: DataFrame, *extra_counts: DataFrame
    ) -> "LineIndex":
        """Aggregate partial counts and update the filters for lines that crossed the threshold."""
        for partial_counts in extra_counts:
            terms = terms.unionByName(partial_counts, allowMissingColumns=True)
        totals = (
            F.zeroifnull(F.sum(name)).alias(name) for name in ("documents", "before")
        )
        new_counts = stage(
            terms.groupBy(_LINE_KEYS).agg(*totals, F.max("keeper").alias("keeper"))
        )
        unchanged_counts = self.counts.join(new_counts, _LINE_KEYS, "left_anti")
        counts = unchanged_counts.unionByName(
            new_counts.filter("documents > 0").drop("before")
        )
        is_common = F.col("documents") >= self.settings.min_documents
        crossed_threshold = new_counts.filter(
            is_common != (F.col("before") >= self.settings.min_documents)
        )
        num_common = (
            self.common
            + crossed_threshold.agg(2 * F.count_if(is_common) - F.count("*")).first()[0]
        )
        num_shards = max(
            self.shards, 1 << (num_common // self.settings.lines_per_shard).bit_length()
        )
        index = replace(
            self,
            references=references,
            counts=counts,
            shards=num_shards,
            common=num_common,
        )

        columns = index._shard(), "probe", is_common.alias("is_common")
        members = counts.filter(is_common).select(*columns)
        retained_filters = self.filters.limit(0)
        if self.common and num_shards == self.shards:
            changes = crossed_threshold.select(*columns)
            groups = changes.groupBy("shard")
            groups = groups.cogroup(
                stage(semi_join(self.filters, changes, "shard")).groupBy("shard")
            )
            updated = stage(
                groups.applyInArrow(_update_filter, _TABLE_SCHEMAS["filters"])
            )
            members = semi_join(members, updated.filter(F.isnull("content")), "shard")
            retained_filters = self.filters.join(
                updated, "shard", "left_anti"
            ).unionByName(updated.dropna())
        rebuilt = stage(
            members.groupBy("shard").applyInArrow(
                _build_filter, _TABLE_SCHEMAS["filters"]
            )
        )
        return replace(index, filters=retained_filters.unionByName(rebuilt))

    def _clean(
        self, docs: DataFrame, lines: DataFrame, broadcast_bytes: int
    ) -> DataFrame:
        lines = lines.select("*", self._shard())
        filter_bytes = self.filters.agg(
            F.zeroifnull(F.sum(F.length("content")))
        ).first()[0]
        probe = (
            _probe_broadcast if filter_bytes <= broadcast_bytes else _probe_partitioned
        )
        common_lines = self.counts.filter(
            F.col("documents") >= self.settings.min_documents
        )
        candidates = stage(probe(lines, self.filters))
        matches = lookup_join(
            candidates, common_lines, _LINE_KEYS, "inner", spread_by="row"
        )
        drop_positions = (
            matches.filter(~F.col("row.doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row")
            .agg(F.collect_set("position").alias("positions"))
        )
        return join_annotations(
            docs, row_key(), stage(drop_positions), "left", _drop_lines
        )

    def _shard(self) -> Column:
        return F.pmod("route", F.lit(self.shards)).cast("int").alias("shard")


def deduplicate_lines(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Build a :class:`LineIndex` from ``docs`` and use it to remove their common lines.

    Null or empty text counts as one empty line and is returned as an empty string. Rows sharing a
    ``doc_id`` count as one document. Rows with a null ID are not counted and lose all common lines.
    """
    lines = stage(_extract_long_lines(docs, settings))
    index = LineIndex.empty(docs.sparkSession, settings)._add(lines)
    return index._clean(docs, lines, BROADCAST_BYTES)


def _extract_long_lines(docs: DataFrame, settings: Settings) -> DataFrame:
    """Return the ``row``, ``position`` and hash of each trimmed line of at least ``min_chars``."""
    keyed_docs = docs.select(row_key(), text_or_empty().alias("text"))
    lines = keyed_docs.select(
        "row", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = F.btrim("line", F.lit(WHITE_SPACE))
    normalized = F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    hashes = (F.xxhash64(F.lit(name), normalized).alias(name) for name in _LINE_KEYS)
    return lines.filter(F.length(trimmed) >= settings.min_chars).select(
        "row", "position", *hashes
    )


def _as_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *_LINE_KEYS, F.lit(1).alias("documents"), F.col("doc_id").alias("keeper")
    )


def _drop_lines(note: Column) -> Column:
    drop_positions = F.coalesce(note["positions"], F.array())

    def rebuild_text(lines: Column) -> Column:
        remaining_lines = F.transform(
            F.array_except(indices(F.size(lines)), drop_positions), lambda i: lines[i]
        )
        return F.struct(
            F.array_join(remaining_lines, "\n").alias("text"),
            F.size(lines).cast("long").alias("n_lines"),
            F.size(drop_positions).cast("long").alias("n_dropped"),
        )

    return bind(F.split(text_or_empty(), "\n"), rebuild_text)


def _probe_broadcast(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the lines that match their shard's filter, broadcasting all filters."""
    broadcast_filters = lines.sparkSession.sparkContext.broadcast(
        dict(filters.collect())
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_filters = {
            shard: CuckooFilter(content)
            for shard, content in broadcast_filters.value.items()
        }
        for batch in batches:
            batch = batch.sort_by("shard")
            keys = batch["probe"].to_numpy()
            mask = np.zeros(len(batch), bool)
            shards, starts = np.unique(batch["shard"], return_index=True)
            for shard, row_slice in zip(
                shards, map(slice, starts, [*starts[1:], None])
            ):
                if shard in shard_filters:
                    mask[row_slice] = shard_filters[shard].contains(keys[row_slice])
            yield batch.filter(mask)

    return lines.mapInArrow(filter_batches, lines.schema)


def _probe_partitioned(lines: DataFrame, filters: DataFrame) -> DataFrame:
    """Return matching lines by salting each shard and replicating its filter to every salt."""

    def filter_group(group: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(stored):
            return group[:0]
        return group.filter(_read_filter(stored).contains(group["probe"].to_numpy()))

    salt_counts = F.ceil(F.count("*") / LINES_PER_GROUP).cast("int").alias("parts")
    salt_counts = stage(lines.groupBy("shard").agg(salt_counts))
    salt = F.pmod(F.hash("row", "position"), "parts")
    all_salts = indices(F.col("parts"))
    salted_lines = lookup_join(lines, salt_counts, "shard", spread_by="row").withColumn(
        "part", salt
    )
    replicated_filters = stage(
        filters.join(salt_counts, "shard").withColumn("part", F.explode(all_salts))
    )
    groups = salted_lines.groupBy("shard", "part").cogroup(
        replicated_filters.groupBy("shard", "part")
    )
    return groups.applyInArrow(filter_group, salted_lines.schema)


def _update_filter(key: tuple, changes: pa.Table, stored: pa.Table) -> pa.Table:
    """Apply changes to a shard's filter. Null content means it must be rebuilt from the counts."""
    if not len(stored):
        return _filter_row(key, None)
    keys = changes["probe"].to_numpy()
    is_common = changes["is_common"].to_numpy()
    cuckoo = _read_filter(stored)
    cuckoo.delete(keys[~is_common])
    return _filter_row(key, bytes(cuckoo) if cuckoo.insert(keys[is_common]) else None)


def _build_filter(key: tuple, members: pa.Table) -> pa.Table:
    return _filter_row(key, bytes(CuckooFilter.of(members["probe"].to_numpy())))


def _read_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(stored["content"][0].as_py())


def _filter_row(key: tuple, content: bytes | None) -> pa.Table:
    return pa.table({"shard": [key[0]], "content": pa.array([content], pa.binary())})
