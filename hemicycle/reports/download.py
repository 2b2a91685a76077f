"""Profiling and data quality reports on the raw download, before it is loaded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.functions.paths import congress_folder, is_loaded
from hemicycle.operators.constraints import REASON
from hemicycle.operators.joins import lookup_join
from hemicycle.plans.ballots import unnest_voters
from hemicycle.plans.legislators import validate_roster_entries, parse_roster_entries
from hemicycle.plans.roll_calls import vote_documents
from hemicycle.scratch import stage
from hemicycle.sources.database import Database
from hemicycle.sources.documents import parse_documents
from hemicycle.sources.download import DOCUMENT_KINDS, open_download
from hemicycle.tables import LEGISLATORS


def discover_congresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts by loader, total bytes and latest modification time per congress."""
    path = F.col("path")
    files = (
        open_download(spark, data_dir)
        .all_files()
        .withColumn("congress", congress_folder(path))
    )
    loaded_counts = {
        kind: F.count_if((F.col("kind") == kind) & is_loaded(path, kind))
        for kind in DOCUMENT_KINDS
    }
    return (
        files.filter(F.isnotnull("congress"))
        .groupBy("congress")
        .agg(
            *(count.alias(f"{kind}_count") for kind, count in loaded_counts.items()),
            (F.count("*") - sum(loaded_counts.values())).alias("ignored_count"),
            F.sum(F.octet_length("body")).alias("total_bytes"),
            F.max("modified_at").alias("newest_at"),
        )
    )


def roster_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each roster list's entries by outcome: loaded, or the filter or rejection reason."""
    validated = validate_roster_entries(
        stage(parse_roster_entries(open_download(spark, data_dir).roster()))
    )
    outcome = F.coalesce(REASON, F.lit("loaded")).alias("outcome")
    return validated.groupBy("list_name", outcome).agg(F.count("*").alias("people"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each JSON type per top-level field, to detect schema drift."""
    documents = _read_json_objects(spark, data_dir, "map<string, variant>")
    field_types = F.map_entries(
        F.transform_values("doc", lambda _, value: _json_type(value))
    )
    # Append one null entry per document to count documents and fields in a single pass.
    entries = F.inline(F.array_append(field_types, None)).alias("field", "json_type")
    by_field = documents.select("source_table", entries).groupBy(
        "source_table", "field", "json_type"
    )
    counts = stage(by_field.agg(F.count("*").alias("documents")))
    totals = counts.filter(F.isnull("field")).select(
        "source_table", F.col("documents").alias("all")
    )
    profile = lookup_join(
        counts.filter(F.isnotnull("field")), totals, "source_table", spread_by="field"
    )
    return profile.withColumn("share", F.col("documents") / F.col("all")).drop("all")


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids shared by multiple files. A ``version_count`` above 1 means the contents differ."""
    id_fields = ", ".join(f"{kind}_id: string" for kind in DOCUMENT_KINDS)
    document_id = F.coalesce(
        *(F.when(F.col("kind") == k, F.col(f"doc.{k}_id")) for k in DOCUMENT_KINDS)
    )
    documents = _read_json_objects(spark, data_dir, f"struct<{id_fields}>").select(
        "source_table",
        document_id.alias("record_key"),
        "path",
        F.sha2("body", 256).alias("version"),
    )
    return (
        documents.filter(F.isnotnull("record_key"))
        .groupBy("source_table", "record_key")
        .agg(
            F.count("*").alias("file_count"),
            F.count_distinct("version").alias("version_count"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
        .filter(F.col("file_count") > 1)
    )


def unknown_voters(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Find voter ids that match no legislator id, so their ballots cannot be loaded.

    ``known_as`` is set when the id is a member's alternate id, as on the House ballots of
    someone who later became a senator.
    """
    legislators = Database.open(spark, location or data_dir).read(LEGISLATORS)
    documents = vote_documents(open_download(spark, data_dir).files("vote"))
    voters = unnest_voters(documents, "source_filename").select(
        F.col("legislator_id").alias("voter_id"), "source_filename"
    )
    members = legislators.select(
        F.col("id").alias("voter_id"), F.lit(True).alias("is_member")
    )
    joined = lookup_join(
        voters.dropna(), members, "voter_id", spread_by="source_filename"
    )
    unmatched = (
        joined.filter(F.isnull("is_member"))
        .groupBy("voter_id")
        .agg(
            F.count("*").alias("mentions"),
            F.count_distinct("source_filename").alias("file_count"),
        )
    )
    aliases = (
        legislators.select(
            "id", F.explode(F.array("bioguide_id", "lis_id")).alias("voter_id")
        )
        .groupBy("voter_id")
        .agg(F.min("id").alias("known_as"))
    )
    return unmatched.join(aliases, "voter_id", "left")


def _read_json_objects(spark: SparkSession, data_dir: str, schema: str) -> DataFrame:
    """Read all JSON files that contain an object, regardless of document kind or folder."""
    files = (
        open_download(spark, data_dir)
        .all_files()
        .filter(F.col("path").endswith(".json"))
    )
    objects = parse_documents(files, schema).filter(F.isnotnull("doc"))
    return objects.withColumn("source_table", F.concat("kind", F.lit("_files")))


def _json_type(value: Column) -> Column:
    spark_to_json_type = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_map = F.create_map(
        *(F.lit(name) for pair in spark_to_json_type.items() for name in pair)
    )
    spark_type = F.substring_index(F.schema_of_variant(value), "<", 1)
    return F.coalesce(type_map[F.coalesce(spark_type, F.lit("VOID"))], F.lit("number"))
