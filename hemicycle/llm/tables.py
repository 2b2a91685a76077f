"""Schemas and readers for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession

from hemicycle.sources.parquet import read_parquet

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label long"
LABELS_SCHEMA = "doc_id long, quality long, toxic long"
PAGES_SCHEMA = "page_id long, url string, html string"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document texts with their language and source."""
    return read_parquet(spark, DOCUMENTS_SCHEMA, f"{folder}/documents.parquet")


def read_labels(spark: SparkSession, folder: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label`` (``quality`` or ``toxic``) for the labelled documents."""
    labels = read_parquet(spark, LABELS_SCHEMA, f"{folder}/labels.parquet")
    return labels.select("doc_id", labels[label_col].alias("label"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw web pages."""
    return read_parquet(spark, PAGES_SCHEMA, f"{folder}/pages.parquet")


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labelled embedding vectors."""
    return read_parquet(spark, EMBEDDINGS_SCHEMA, f"{folder}/embeddings.parquet")
