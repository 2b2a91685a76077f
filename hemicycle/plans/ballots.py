"""Build ``ballots``, by far the largest table, from vote documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hemicycle.functions.votes import CHAMBERS, normalize_position
from hemicycle.operators.constraints import (
    accepted_rows,
    reject_where,
    require_parent,
    require_values,
)
from hemicycle.operators.joins import lookup_join, with_reliable_size_estimate
from hemicycle.operators.merge import SUPERSEDED_COUNT, keep_last_with_count
from hemicycle.operators.sizing import num_tasks_for_rows

UNKNOWN_CHAMBER = "unknown_chamber"


def documents_to_unnest(documents: DataFrame, loaded: DataFrame) -> DataFrame:
    """Filter vote ``documents`` to files in ``loaded`` and flag possible duplicate ballots.

    ``has_rivals`` marks the only two sources of duplicate keys: several files for one roll call,
    or a file that lists a voter twice. It is computed per file, before voters are exploded. Only
    the exceptions are joined to the documents, so a mostly clean download shuffles no voter data.
    If there are too many to broadcast, a shuffle hash join avoids sorting the voter data.
    """
    files = accepted_rows(documents).select("source_filename")
    orphaned = files.join(loaded, "source_filename", "left_anti")
    duplicate_ids = loaded.groupBy("vote_id").count().filter(F.col("count") > 1)
    duplicate_files = lookup_join(
        loaded, duplicate_ids, "vote_id", "inner", spread_by="source_filename"
    )
    exceptions = orphaned.withColumn("is_loaded", F.lit(False)).union(
        duplicate_files.select("source_filename", F.lit(True))
    )
    flagged = lookup_join(
        accepted_rows(documents),
        with_reliable_size_estimate(exceptions),
        "source_filename",
        may_sort=False,
    )
    may_have_duplicates = F.isnotnull("is_loaded") | F.isnotnull("response_order")
    return flagged.filter("is_loaded IS NOT FALSE").withColumn(
        "has_rivals", may_have_duplicates
    )


def unnest_voters(documents: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode ``votes`` into one row per voter object, keeping ``passthrough_columns``.

    ``place`` gives the response order for files that list a voter twice.
    """
    voter_lists = documents.select(
        *passthrough_columns,
        "response_order",
        F.explode("votes").alias("original_position", "voters")
    )
    response = F.col("original_position")
    voter_lists = voter_lists.withColumns(
        {
            "position": normalize_position(response),
            "place": F.array_position("response_order", response),
        }
    )
    ballot_columns = [*passthrough_columns, "position", "original_position", "place"]
    voters = voter_lists.select(
        *ballot_columns, F.explode("voters").alias("voter")
    ).filter(F.isnotnull("voter"))
    return voters.select(*ballot_columns, F.col("voter.id").alias("legislator_id"))


def validate_ballots(documents: DataFrame, legislators: DataFrame) -> DataFrame:
    """Explode the output of :func:`documents_to_unnest` into ballots and validate each one."""
    ballots = unnest_voters(
        documents, "vote_id", "chamber", "source_filename", "modified_at", "has_rivals"
    )
    ballots = reject_where(ballots, ~F.col("chamber").isin(*CHAMBERS), UNKNOWN_CHAMBER)
    ballots = require_values(ballots, ["vote_id", "chamber", "legislator_id"])
    return require_parent(
        ballots, "legislator_id", legislators, "id", spread_by="source_filename"
    )


def deduplicate_ballots(validated: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Keep the last accepted ballot per key, by ``file_order`` and then order within the file.

    Only potential duplicates are shuffled; all other ballots pass through. They are counted first
    to size the sort tasks, so stage the input if it is expensive to compute.
    """
    ballots = accepted_rows(validated)
    key = ["vote_id", "legislator_id"]
    candidates = ballots.filter(F.col("has_rivals"))
    candidates = candidates.repartition(
        num_tasks_for_rows(validated.sparkSession, candidates.count()), *key
    )
    deduplicated = keep_last_with_count(candidates, key, [*file_order, "place"])
    return (
        ballots.filter(~F.col("has_rivals"))
        .withColumn(SUPERSEDED_COUNT, F.lit(0))
        .unionByName(deduplicated)
    )
