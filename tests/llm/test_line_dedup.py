import re
from collections import defaultdict
from random import Random

import duckdb
import numpy as np
import pytest

from hemicycle.llm import line_dedup
from hemicycle.llm.cuckoo import CuckooFilter
from hemicycle.llm.line_dedup import LineIndex, Settings, deduplicate_lines
from hemicycle.llm.queries import DEDUPLICATED_LINES_SQL, deduplicated_lines
from tests.llm.support import documents, with_conflicting_columns
from tests.support import rows_of

LINE = "This line is exactly forty code points é"
RESULT_COLUMNS = "doc_id", "text", "n_lines", "n_dropped"


def brute_force(rows: list[tuple], indexed_rows: list[tuple]) -> list[tuple]:
    def normalize(line: str) -> str:
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in indexed_rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 40 and len(ids) >= 5
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sorted(results)


def make_corpus(ids: range, pool: int) -> list[tuple]:
    random = Random(ids.start)
    return [
        (n, "\n".join(f"{LINE} {random.randrange(pool)}" for _ in range(6)))
        for n in ids
    ]


def test_cuckoo_filter_has_no_false_negatives_after_inserts_and_deletes():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63, 107_000)
    cuckoo = CuckooFilter.of(keys[:4000])
    assert cuckoo.insert(keys[4000:7000])
    cuckoo.delete(keys[:3000])
    cuckoo = CuckooFilter(bytes(cuckoo))
    assert cuckoo.contains(keys[3000:7000]).all()
    assert cuckoo.contains(keys[:3000]).sum() <= 2
    assert cuckoo.contains(keys[7000:]).mean() < 1 / 4000
    assert not cuckoo.insert(keys[7000:])


def test_keys_with_same_fingerprint_are_deleted_individually():
    colliding_keys = np.array([5 << 48 | 1 << 20, 5 << 48 | 1 << 21])
    cuckoo = CuckooFilter.of(colliding_keys)
    cuckoo.delete(colliding_keys[:1])
    assert cuckoo.contains(colliding_keys[1:]).all()
    cuckoo.delete(colliding_keys[1:])
    assert not cuckoo.contains(colliding_keys).any()


def test_thresholds_normalization_and_edge_cases(spark, as_if_large):
    rare_line = f"{LINE} but in four documents only"
    short_line = LINE[:-1]
    rows = [
        (1, f"{LINE}\n{LINE}\n{rare_line}\n{rare_line}\n{short_line}"),
        (2, f"\t{LINE[:-1].upper()}é \r\n{rare_line}\n{short_line}\n"),
        (3, f"{rare_line}\n{LINE}\n{short_line}\n{LINE.upper()}\n\xa0{LINE}"),
        (4, f"{short_line}\n\n{rare_line}\n{LINE}"),
        (5, f"{LINE}\n{short_line}\n{LINE}"),
        (-6, f"{LINE}\nx\n" * 30_000),
        (7, None),
        (8, ""),
    ]
    cleaned = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows), "n_lines", "positions")
    )
    assert rows_of(cleaned, *RESULT_COLUMNS) == brute_force(rows, rows)
    assert [dropped for *_, dropped in rows_of(cleaned, *RESULT_COLUMNS)] == [
        30_000,
        2,
        1,
        1,
        1,
        0,
        0,
        0,
    ]
    assert set(rows_of(cleaned, "row", "shard", "positions")) == {("mine",) * 3}


def test_document_frequency_ignores_duplicate_rows_and_null_ids(spark):
    rare_line = f"{LINE} is rare"
    rows = [(n, f"{LINE}\n{rare_line}") for n in (None, 1, 1, 2, 3, 4)] + [(5, LINE)]
    cleaned = rows_of(deduplicate_lines(documents(spark, rows)), "doc_id", "text")
    assert cleaned == [(n, rare_line) for n in (None, 1, 1, 2, 3, 4)] + [(5, LINE)]


def test_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_index_reflects_upserts_and_deletes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_dedup, "LINES_PER_GROUP", 50)
    first_batch = make_corpus(range(20), pool=30)
    second_batch = make_corpus(range(15, 120), pool=120)
    merged = first_batch[:15] + second_batch
    index = LineIndex.empty(spark, Settings(lines_per_shard=8)).insert(
        documents(spark, first_batch)
    )
    index.insert(documents(spark, second_batch)).save(str(tmp_path))
    previous_index = index
    index = LineIndex.load(spark, str(tmp_path))
    assert index.common == index.counts.filter("documents >= 5").count()
    assert previous_index.shards < index.shards and 4 <= index.common / index.shards < 8
    assert rows_of(
        index.clean(documents(spark, merged)), *RESULT_COLUMNS
    ) == brute_force(merged, merged)

    after_delete = index.delete(documents(spark, merged[60:])).clean(
        documents(spark, merged), 0
    )
    assert (
        rows_of(after_delete, *RESULT_COLUMNS)
        == brute_force(merged, merged[:60])
        != brute_force(merged, merged)
    )
    empty_index = index.delete(documents(spark, merged))
    assert empty_index.counts.isEmpty()
    assert not any(any(content) for _, content in rows_of(empty_index.filters))


def test_update_writes_only_affected_counts_and_filters(spark):
    index = LineIndex.empty(spark, Settings(lines_per_shard=8))
    index = index.insert(documents(spark, make_corpus(range(100), pool=40)))
    updated_index = index.insert(documents(spark, [(n, LINE) for n in range(100, 105)]))
    for name in ("counts", "filters"):
        new_files = set(getattr(updated_index, name).inputFiles()) - set(
            getattr(index, name).inputFiles()
        )
        assert (
            spark.read.parquet(*new_files).dropna().count()
            == 1
            < getattr(updated_index, name).count()
        )


@pytest.mark.parametrize("holders, dropped", [(4, 0), (5, 4)])
def test_filter_hits_are_verified_against_exact_counts(spark, holders, dropped):
    docs = documents(spark, [(n, LINE) for n in range(holders)])
    lenient_index = LineIndex.empty(spark, Settings(min_documents=1)).insert(docs)
    index = LineIndex(
        Settings(),
        lenient_index.references,
        lenient_index.counts,
        lenient_index.filters,
    )
    assert index.clean(docs).filter("n_dropped = 1").count() == dropped


def test_sample_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS FROM '{sample}/documents.parquet'")
    expected = sorted(connection.execute(DEDUPLICATED_LINES_SQL).fetchall())
    assert rows_of(deduplicated_lines(spark, sample)) == expected
