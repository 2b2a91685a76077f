"""Pipeline from raw documents to shuffled training tokens, built on ``hemicycle.llm`` operators.

Each stage consumes the previous stage's output. All but the last preserve the document columns.
"""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm.jaccard_join import drop_near_duplicates
from hemicycle.llm.line_dedup import deduplicate_lines
from hemicycle.llm.mixing import mix, assign_cyclic_weights
from hemicycle.llm.pieces import encode, load_vocabulary
from hemicycle.llm.quality_classifier import filter_by_quality
from hemicycle.llm.queries import document_site
from hemicycle.llm.tables import read_documents, read_labels
from hemicycle.scratch import stage

_vocabulary = cache(load_vocabulary)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality classifier or contain no words.

    Duplicate rows are kept or dropped together. Rows with a null id are classified as usual.
    """
    site = (
        document_site()
        if "lang" in docs.columns
        else document_site()._replace(path=F.lit(""))
    )
    return filter_by_quality(docs, read_labels(spark, sf_dir, "quality"), site)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each common line from all but one document, keeping rows that end up empty.

    Null text becomes empty. Duplicate rows count as one document; null ids are not counted.
    """
    cleaned_df = _apply_preserving_columns(docs, deduplicate_lines)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn("n_chars", F.length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. Null and blank texts form one cluster.

    Rows are also deduplicated by id, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 1, 2 and 3, then shuffle.

    Null is its own source, null text counts as zero words, and duplicate rows are sampled together.
    """
    return _apply_preserving_columns(
        docs, lambda df: mix(df, assign_cyclic_weights(df))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its tokens using merge dropout, and check the decoding round trip.

    Null or empty text yields no tokens. Duplicate rows get identical tokens.
    """
    encoded_df = encode(docs, _vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_common_lines),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents in ``sf_dir``, writing each result to the shared folder."""
    # Fail fast if the tokenizer is missing, since it is not needed until the last stage.
    _vocabulary()
    docs = read_documents(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs


def _apply_preserving_columns(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and drop any columns it adds, even if their names match input columns."""
    input_cols = "doc_id", "text", "source"
    # A struct cannot be empty, so keep the id in it in case there are no passthrough columns.
    result_df = operator(
        docs.select(
            *input_cols, F.struct("*").dropFields(*input_cols[1:]).alias("others")
        )
    )
    return result_df.select(*input_cols[1:], "others.*").to(docs.schema.toNullable())
