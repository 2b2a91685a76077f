from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from hemicycle.llm.pieces import decode, load_vocabulary
from hemicycle.llm.tables import read_documents
from hemicycle.scratch import stage
from tests.llm.support import junk, prose, with_conflicting_columns, write_documents
from tests.support import rows_of

NOTICE = "This made-up notice closes a good many of the documents."


def write_labels(folder, quality_labels: list[int]) -> None:
    columns = {"doc_id": range(len(quality_labels)), "quality": quality_labels}
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    pq.write_table(table, folder / "labels.parquet")


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(1)
    texts = {n: (prose if n % 4 else junk)(rng, 100) for n in range(120)}
    texts |= {201: texts[1], 202: f"{texts[2]} an", 203: prose(rng, 30_000)}
    sources = {n: "ab"[n % 10 == 1] for n in texts} | {203: None}
    rows = [(n, f"{text}\n{NOTICE}", sources[n]) for n, text in texts.items()]
    folder = write_documents(
        tmp_path, [*rows, rows[3], (204, None), (205, ""), (None, texts[5])]
    )
    write_labels(tmp_path, [int(n % 4 > 0) for n in range(80)])

    results = [
        with_conflicting_columns(
            read_documents(spark, folder), "n_lines", "epoch", "position"
        )
    ]
    for _, apply_stage in corpus_pipeline.STAGES:
        results.append(stage(apply_stage(spark, results[-1], folder)))
    docs_df, filtered_df, cleaned_df, deduplicated_df, mixed_df, tokens_df = results
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])

    clean_texts = {n: text for n, text in texts.items() if n % 4}
    clean_texts[203] += f"\n{NOTICE}"
    assert rows_of(filtered_df, "doc_id") == [
        (None,),
        *((n,) for n in sorted([3, *clean_texts])),
    ]
    assert dict(rows_of(cleaned_df, "doc_id", "text")) == clean_texts | {None: texts[5]}
    expected_rows = [
        (n, text, len(text)) for n, text in clean_texts.items() if n not in (201, 202)
    ]
    assert rows_of(deduplicated_df, "doc_id", "text", "n_chars") == expected_rows
    copies_per_doc = Counter(doc_id for (doc_id,) in rows_of(mixed_df, "doc_id"))
    # Of 39,011 total words, source b is capped at 3,600, so source a (7,800 words) gets 8,853.
    assert Counter(copies_per_doc.values()) == {3: 12, 2: 11, 1: 68}
    decoded_df = decode(tokens_df, load_vocabulary())
    assert rows_of(decoded_df, "doc_id", "text") == rows_of(mixed_df, "doc_id", "text")


def test_every_stage_accepts_three_column_schema(spark, tmp_path):
    rng = Random(2)
    folder = write_documents(tmp_path, [(n, prose(rng, 50), "a") for n in range(10)])
    write_labels(tmp_path, [1] * 10)
    docs_df = read_documents(spark, folder).select("source", "doc_id", "text")
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["source", "doc_id", "text"]
        docs_df = stage(apply_stage(spark, docs_df, folder))
    assert rows_of(docs_df, "doc_id") == [(n,) for n in range(10)]


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    write_labels(tmp_path, [])
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).count() == 0
