"""Queries that run each operator on a corpus folder with production settings and flat output.

Long texts and nested spans are reported as digests, so that two runs or two corpora can be
compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hemicycle.llm import near_dedup
from hemicycle.llm.divergence import audit_sources
from hemicycle.llm.extraction import extract_main_text, fit_extractor
from hemicycle.llm.fingerprints import fingerprint, fingerprint_similarity
from hemicycle.llm.jaccard_join import jaccard_join
from hemicycle.llm.line_dedup import deduplicate_lines
from hemicycle.llm.mixing import plan_mix, assign_cyclic_weights
from hemicycle.llm.neighbours import neighbour_window, partition_into_ranges
from hemicycle.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from hemicycle.llm.pieces import encode, load_vocabulary
from hemicycle.llm.quality_classifier import Site, score_quality
from hemicycle.llm.quality_rules import apply_rules, learn_rules
from hemicycle.llm.tables import read_documents, read_labels, read_pages
from hemicycle.llm.toxicity import fit_toxicity

# DuckDB equivalent of deduplicated_lines.
DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed
    WHERE length(line_key) >= 40 GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5
), judged AS (
    SELECT doc_id, line, place, coalesce(doc_id <> keeper, false) AS dropped
    FROM keyed LEFT JOIN common USING (line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

# DuckDB equivalent of source_divergence. Compares every retained term for every pair of sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER in_source AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 2)
            // (sum(n) OVER (PARTITION BY lang) + 2 * count(*) OVER in_source) AS q
    FROM counts WINDOW in_source AS (PARTITION BY lang, source)
), items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0) AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = one.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""

# DuckDB equivalent of near_duplicate_verdicts. Compares every pair of texts that share a shingle.
NEAR_DUPLICATE_VERDICTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS run
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 3, 1)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 80 * (a.n + b.n - common)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def main_texts(
    spark: SparkSession, folder: str, labelled_pages: DataFrame
) -> DataFrame:
    """Extract each page's main text with a model trained on ``html`` and ``main_text`` pairs."""
    extracted = extract_main_text(
        read_pages(spark, folder), fit_extractor(labelled_pages)
    )
    return extracted.select("page_id", "url", "text", "n_chars", "confidence")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's total and dropped line counts and its deduplicated text's digest."""
    deduplicated = deduplicate_lines(read_documents(spark, folder))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it matches."""
    return jaccard_join(read_documents(spark, folder))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Learn rules from the quality labels and return each document's statistics and verdict."""
    docs = read_documents(spark, folder)
    classified = apply_rules(
        docs, learn_rules(docs, read_labels(spark, folder, "quality"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document with merge dropout and report whether the text round-trips."""
    encoded = encode(read_documents(spark, folder), load_vocabulary())
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "round_trip")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, given its text and site."""
    labels = read_labels(spark, folder, "quality")
    return score_quality(read_documents(spark, folder), labels, document_site())


def document_site() -> Site:
    """Use ``source`` as the host and ``lang`` as the path, since documents have no URL."""
    return Site(F.col("source"), F.col("lang"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out a fixed 20% of labels to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_documents(spark, folder)
    model = fit_toxicity(docs, read_labels(spark, folder, "toxic").filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxic").alias("toxic_log_likelihood"),
        F.col("ordinary").alias("ordinary_log_likelihood"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the core PII kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return find_personal_data(read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        F.sha2(format_spans(filter_spans(*core_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size("spans").cast("long").alias("n_spans"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a mix whose source weights cycle through 1, 2 and 3."""
    docs = read_documents(spark, folder)
    usage = plan_mix(docs, assign_cyclic_weights(docs)).usage()
    return usage.withColumn("shards", F.array_join("shards", ","))


def fingerprint_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and the next document.

    The edit replaces the last quarter of the text with the start of the next document. A good
    fingerprint is similar to the edited copy's and dissimilar to the next document's. Each row is
    treated as a separate document: null IDs sort first, and duplicate IDs are ordered by text.
    """
    quarter_length = F.shiftright(F.length("text"), 2)
    replacement = F.left(F.lead("text").over(neighbour_window()), quarter_length)
    edited = F.concat(F.left("text", F.length("text") - quarter_length), replacement)
    docs = partition_into_ranges(read_documents(spark, folder)).withColumn(
        "edited", edited
    )
    metadata = F.length("text").cast("long").alias("n_chars"), F.sha2(
        "edited", 256
    ).alias("digest")
    keys = ["arc", "place", "borrowed", "doc_id", "n_chars", "digest"]
    versions = docs.select("*", *metadata).select(
        *keys, F.posexplode(F.array("text", "edited")).alias("version", "text")
    )
    fingerprints = fingerprint(versions, [*keys, "version"]).groupBy(keys)
    fingerprints = fingerprints.agg(
        F.min_by("fingerprint", "version").alias("fingerprint"),
        F.max_by("fingerprint", "version").alias("edited_fingerprint"),
    )
    fingerprints = fingerprints.withColumn(
        "next", F.lead("fingerprint").over(neighbour_window())
    )
    return fingerprints.filter(~F.col("borrowed")).select(
        "doc_id",
        "n_chars",
        F.col("digest").alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        fingerprint_similarity(F.col("fingerprint"), F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        fingerprint_similarity(F.col("fingerprint"), F.col("next")).alias("near_next"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairwise source distances and each source's most distinctive terms, per language."""
    audit = audit_sources(read_documents(spark, folder))
    pairs = audit.distances().withColumn("part", F.lit("pair"))
    terms = audit.typical_terms().withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def near_duplicate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate component and ``kept`` flag, using 4-word shingles."""
    settings = near_dedup.Settings(shingle_words=4)
    return near_dedup.near_duplicate_components(read_documents(spark, folder), settings)
