from collections import Counter
from random import Random

from pyspark.sql import functions as F

from hemicycle.llm.decision_lists import Condition, Rule, fit_decision_list
from hemicycle.llm.quality_rules import apply_rules, learn_rules, with_statistics
from tests.llm.support import (
    documents,
    junk,
    labels,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import physical_plan, rows_of

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeated > 30 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_statistics_match_brute_force(spark):
    rng = Random(1)
    repeated_phrase = "a b c d e f g h i"
    filler_words = [f"w{number}" for number in range(42)]
    texts = [
        *(
            None,
            "",
            " \n \n",
            "x " * 7,
            "x " * 8,
            "x " * 9,
            "a\n a\na\n\n\na\r\n🦜\xa0<#>\vb",
        ),
        *(
            " ".join([repeated_phrase, *filler_words[:count], repeated_phrase])
            for count in (1, 2, 41, 42)
        ),
        *(
            "".join(rng.choices(["a ", "b ", "a\n"], k=rng.randrange(60)))
            for _ in range(40)
        ),
        prose(rng, 50_000) + " again" * 50_000,
    ]
    stats_df = with_statistics(documents(spark, list(enumerate(texts))))
    expected = [(n, *brute_force(text)) for n, text in enumerate(texts)]
    assert rows_of(stats_df, "doc_id", *COUNT_COLUMNS) == expected


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = Random(2)
    features = {
        name: [rng.random() for _ in range(3000)] for name in ("x", "y", "z", "noise")
    }
    should_reject = [
        (x > 0.7 and y <= 0.4) or z > 0.9 for x, y, z, _ in zip(*features.values())
    ]
    *rules, default_rule = fit_decision_list(
        features, [(rng.random() < 0.02) == flag for flag in should_reject]
    )

    def is_rejected(row: int) -> bool:
        return any(
            all(
                (features[name][row] > threshold) == above
                for name, above, threshold in rule.conditions
            )
            for rule in rules
        )

    assert default_rule == Rule((), True)
    assert sum(
        is_rejected(row) == flag for row, flag in enumerate(should_reject)
    ) > 0.99 * len(should_reject)
    assert {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules[:2]
    } == {
        frozenset("xy"),
        frozenset("z"),
    }
    assert len(rules) <= 4


def test_rules_target_minority_class():
    rules = fit_decision_list({"x": list(range(30))}, [x >= 24 for x in range(30)])
    assert rules == [Rule((Condition("x", True, 23.5),), True), Rule((), False)]


def test_classifies_held_out_documents_correctly(spark):
    rng = Random(3)
    rows = [
        (n, (prose if n % 4 else junk)(rng, rng.randint(30, 200))) for n in range(400)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + rows[:5]), "kept", "words", "n_words"
    )
    classified_df = apply_rules(
        docs_df, learn_rules(docs_df, labels(spark, label_rows), sample_rows=250)
    )
    held_out = rows_of(classified_df.filter("doc_id >= 300"), "doc_id", "kept", "words")
    assert held_out == [(n, n % 4 > 0, "mine") for n in range(300, 400)]


def test_applies_base_rules_then_first_matching_rule(spark):
    rules = [
        Rule(
            (Condition("words", True, 40), Condition("symbols_per_word", False, 0)),
            True,
        ),
        Rule((Condition("words", True, 30),), False),
        Rule((), True),
    ]
    docs_df = spark.range(1).select(F.explode(F.lit([19, 30, 31, 41])).alias("count"))
    text = F.array_join(F.sequence(F.lit(1), "count").cast("array<string>"), " ")
    classified_df = apply_rules(docs_df.withColumn("text", text), rules)
    assert rows_of(classified_df, "count", "kept", "rule") == [
        (19, False, "base"),
        (30, True, "otherwise"),
        (31, False, "words > 30"),
        (41, True, "words > 40 and symbols_per_word <= 0"),
    ]
    assert not any(
        node in physical_plan(classified_df) for node in ("Exchange", "Python", "Arrow")
    )


def test_empty_training_data_yields_default_keep_rule(spark):
    assert learn_rules(documents(spark, []), labels(spark, [])) == [Rule((), True)]
    assert apply_rules(documents(spark, []), [Rule((), True)]).count() == 0
