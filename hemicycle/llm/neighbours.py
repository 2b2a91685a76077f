"""Range partitioning by ``doc_id`` for next-document lookups, wrapping around at the end."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hemicycle.llm.expressions import text_or_empty

_RANGES_PER_PARTITION = 32
_MIN_ID = -(2**63)


def partition_into_ranges(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, partitioned by range (``arc``) with row numbers (``place``).

    Each range ends with a copy of the next range's first rows, flagged ``borrowed``; the last range
    wraps around to the first. Boundaries come from a bounded sample of the ids. Null ids sort
    first, and ties are broken by text.
    """
    spark = docs.sparkSession
    n_ranges = _RANGES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MIN_ID))
    ids = docs.select(key.alias("id"))
    sample = ids.orderBy(F.xxhash64("id")).limit(n_ranges).union(ids.agg(F.min("id")))
    bounds = sorted({start for (start,) in sample.dropna().collect()}) or [_MIN_ID]
    bounds_col = F.split(F.lit(" ".join(map(str, bounds))), " ").cast("array<long>")

    def assign_range(range_id: Column, is_overlap: bool) -> Column:
        return F.struct(range_id.alias("arc"), F.lit(is_overlap).alias("borrowed"))

    def binary_search_step(index: Column, step: Column) -> Column:
        return F.when(F.get(bounds_col, index + step) <= key, index + step).otherwise(
            index
        )

    step_sizes = F.lit([2**bit for bit in reversed(range(len(bounds).bit_length()))])
    with_range = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.aggregate(step_sizes, F.lit(0), binary_search_step).alias("own"),
    )
    own_range = F.col("own")
    with_overlap = F.array(
        assign_range(own_range, False),
        assign_range(F.pmod(own_range - 1, F.lit(len(bounds))), True),
    )
    assignments = F.when(bounds_col[own_range] == key, with_overlap).otherwise(
        F.array(assign_range(own_range, False))
    )
    window = Window.partitionBy("arc").orderBy("borrowed", "doc_id", "text")
    assigned = with_range.select("doc_id", "text", F.inline(assignments))
    return assigned.withColumn("place", F.row_number().over(window))


def neighbour_window() -> WindowSpec:
    """Return the window over which ``lead`` gives the next document for non-``borrowed`` rows."""
    return Window.partitionBy("arc").orderBy("place")
