"""Interpretable quality rules: thresholds on text statistics, learned from labelled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hemicycle.llm.decision_lists import Rule, first_match, fit_decision_list
from hemicycle.llm.expressions import WORD, bind, text_or_empty, window_hashes, tokenize
from hemicycle.llm.labels import sample_by_hash, labelled_sample
from hemicycle.llm.rows import with_struct_fields

SAMPLE_ROWS = 20_000
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (total code points in words);
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` and ``n_capitals``;
    - ``n_lines`` (lines containing a word) and ``n_dup_lines`` (those repeating an earlier line);
    - ``n_echo_words``: words identical to the previous word;
    - ``n_repeat_words``: words covered by an 8-gram that occurs more than once;
    - ``base_failed``: true if there are under 20 words, or over 30% are in repeated 8-grams.
    """

    def build_counts(
        text: Column, words: Column, hashes: Column, lines: Column
    ) -> Column:
        def count_chars(char_class: str) -> Column:
            return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))

        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(hashes)),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_echo_words": F.size(
                F.filter(hashes, lambda x, i: x == F.get(hashes, i - 1))
            ),
            "n_repeat_words": bind(
                window_hashes(hashes, REPEAT_WINDOW), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def compute_stats(words: Column) -> Column:
        hashes = F.transform(words, lambda word: F.xxhash64(word))
        lines = F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD))
        inputs = F.struct(hashes.alias("hashes"), lines.alias("lines"))
        return bind(
            inputs,
            lambda x: build_counts(text_or_empty(), words, x["hashes"], x["lines"]),
        )

    stats = with_struct_fields(docs, bind(tokenize(text_or_empty()), compute_stats))
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> list[Rule]:
    """Fit a decision list that predicts the binary label of documents passing the base rules.

    Training uses the statistics of at most ``sample_rows`` labelled documents. Without usable
    labels, the decision list keeps every document.
    """
    features = _rule_features()
    stats = with_statistics(labelled_sample(docs, labels, sample_rows))
    passing = stats.filter(~F.col("base_failed")).withColumns(features)
    sample = sample_by_hash(
        passing.select("doc_id", "label", *features), sample_rows
    ).collect()
    feature_values = {name: [row[name] for row in sample] for name in features}
    return fit_decision_list(feature_values, [row["label"] == 1 for row in sample])


def apply_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the text statistics, a ``kept`` flag and a description of the first matching ``rule``.

    Documents that fail the base rules, including null or empty ones, are always rejected with the
    rule ``base``. Rows are evaluated independently, without a shuffle.
    """
    base_failure = F.struct(F.lit(False).alias("verdict"), F.lit("base").alias("rule"))
    outcome = F.when(F.col("base_failed"), base_failure).otherwise(
        first_match(rules, _rule_features())
    )
    return with_statistics(docs).withColumns(
        {"kept": outcome["verdict"], "rule": outcome["rule"]}
    )


def _rule_features() -> dict[str, Column]:
    """Return the feature expressions available to rule conditions, keyed by name."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "n_letters"),
        "echo_word_share": ratio("n_echo_words", "n_words"),
        "letter_share": ratio("n_letters", "word_chars"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": F.col("n_words"),
    }


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count words covered by repeated windows. Sorting by hash makes duplicates adjacent."""

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            previous = F.get(sorted_windows, i - 1)
            following = F.get(sorted_windows, i + 1)
            return (window["hash"] == previous["hash"]) | (
                window["hash"] == following["hash"]
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        non_overlapping_lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(
            non_overlapping_lengths, F.lit(0), lambda acc, length: acc + length
        )

    indexed = F.transform(
        windows, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
    )
    n_covered = bind(
        bind(F.sort_array(indexed), find_duplicate_starts), count_covered_words
    )
    return F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), n_covered
    ).otherwise(0)
