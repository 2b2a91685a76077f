"""Graph models of bills and sponsors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.text import fold_ascii
from hemicycle.functions.votes import YEA
from hemicycle.operators.graphs import connected_components, pagerank
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.legislators import PLACEHOLDER_ID
from hemicycle.plans.tallies import with_roll_call
from hemicycle.plans.views import with_sponsor_id
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.tables import AMENDMENTS, BALLOTS, BILLS, LEGISLATORS, VOTE_META


def bill_families(spark: SparkSession, location: str) -> DataFrame:
    """Group companion and reintroduced bills, linked transitively by title or short title.

    Titles are the graph's nodes, and each bill is an edge between its title and short title. A
    title shared by thousands of bills is then a single node rather than millions of pairs.
    """
    database = Database.open(spark, location)
    roll_call_counts = (
        database.read(VOTE_META)
        .groupBy("bill_id")
        .agg(F.count("*").alias("roll_calls"))
    )
    title_nodes = database.read(BILLS).select(
        "bill_id",
        _title_node("title").alias("a"),
        _title_node("short_title").alias("b"),
    )
    fallback_node = _node_id("bill", F.col("bill_id"))
    endpoints = {
        "a": F.coalesce("a", "b", fallback_node),
        "b": F.when(F.isnotnull("a"), F.col("b")),
    }
    bills = stage(
        title_nodes.withColumns(endpoints).join(roll_call_counts, "bill_id", "left")
    )

    components = connected_components(bills.select("a", "b").dropna().distinct())
    labelled_bills = lookup_join(
        bills, components.withColumnRenamed("node", "a"), "a", spread_by="bill_id"
    )
    family_key = F.coalesce("component", "a").alias("key")
    labelled_bills = stage(labelled_bills.select("bill_id", "roll_calls", family_key))
    families = labelled_bills.groupBy("key").agg(
        F.min("bill_id").alias("family_id"),
        F.count("*").alias("family_size"),
        F.zeroifnull(F.sum("roll_calls")).alias("family_roll_calls"),
    )
    return lookup_join(labelled_bills, families, "key", spread_by="bill_id").drop(
        "key", "roll_calls"
    )


def _title_node(column: str) -> Column:
    return _node_id(column, F.nullif(fold_ascii(F.col(column)), F.lit("")))


def _node_id(node_type: str, text: Column) -> Column:
    """Return the SHA-256 hash of the node type and full text, or null if the text is null."""
    return F.unhex(F.sha2(F.concat(F.lit(f"{node_type} "), text), 256))


def sponsor_influence(spark: SparkSession, location: str) -> DataFrame:
    """Compute members' PageRank in the graph where each Yea is an edge from voter to sponsor."""
    database = Database.open(spark, location)
    members = database.read(LEGISLATORS).filter(F.col("id") != PLACEHOLDER_ID)
    nodes = members.select(F.col("id").alias("node"))
    sponsors = members.select(
        F.col("bioguide_id").alias("sponsor_id"), F.col("id").alias("target")
    )
    roll_calls = with_sponsor_id(*map(database.read, (VOTE_META, BILLS, AMENDMENTS)))
    sponsored = lookup_join(
        roll_calls, sponsors, "sponsor_id", "inner", spread_by="vote_id"
    )
    yeas = database.read(BALLOTS).filter(F.col("position") == YEA)
    edges = stage(
        with_roll_call(yeas, stage(sponsored.select("vote_id", "target")), "target")
        .groupBy(F.col("legislator_id").alias("source"), "target")
        .agg(F.count("*").alias("weight"))
        .filter(F.col("source") != F.col("target"))
        .join(nodes.toDF("source"), "source", "left_semi")
    )
    incoming_weights = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    ranked = pagerank(nodes, edges).join(incoming_weights, "node", "left")
    return ranked.select(
        F.col("node").alias("legislator_id"),
        F.zeroifnull("weight").alias("yeas_received"),
        F.col("rank").alias("influence"),
    )
