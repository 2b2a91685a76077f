"""Clean and sample training labels, given as a table of ``doc_id`` and ``label`` (0 or 1)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.expressions import text_or_empty


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one label per document, dropping null IDs and non-binary or conflicting labels."""
    valid_labels = labels.filter(F.isnotnull("doc_id") & F.col("label").isin(0, 1))
    averaged = valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))
    return averaged.filter(F.col("label").isin(0, 1)).withColumn(
        "label", F.col("label").cast("int")
    )


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` valid labels for documents in ``docs`` by ``doc_id`` hash."""
    matched_labels = clean_labels(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    return sample_by_hash(matched_labels, max_rows)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for :func:`sample_labels`. No text is shuffled."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(sample_labels(docs, labels, max_rows)), "doc_id")


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to ``max_rows`` rows in ``doc_id`` hash order, independent of partitioning."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)
