import re
import zlib
from collections import Counter
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hemicycle.llm.kneser_ney import (
    ORDER,
    ALPHABET_SIZE,
    Smoothing,
    fit_language_models,
    extract_ngrams,
)
from hemicycle.llm.queries import toxicity_scores
from hemicycle.llm.toxicity import fit_toxicity, build_likelihood_function
from tests.llm.support import (
    documents,
    labels,
    prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import rows_of

# Synthetic placeholders for real insults.
INSULTS = ["grawlix", "grawlixes", "nittle", "quimp"]


def make_corpus(n_docs: int, seed: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows in which every fourth document is toxic."""
    rng, rows = Random(seed), []
    for doc_id in range(n_docs):
        tokens = prose(rng, rng.randint(20, 120)).split()
        for insult in rng.choices(INSULTS, k=0 if doc_id % 4 else 3):
            tokens.insert(rng.randrange(len(tokens)), insult)
        rows.append((doc_id, " ".join(tokens)))
    return rows


def extract_char_ngrams(text: str | None) -> list[str]:
    padded = (f"^^^^^{word}$" for word in re.findall(r"[^\W_]+", (text or "").lower()))
    return [
        word[end - ORDER : end]
        for word in padded
        for end in range(ORDER, len(word) + 1)
    ]


def fit_reference_model(rows: list[tuple], smoothing: Smoothing):
    """Return a function that computes P(last symbol | preceding symbols, label) for an n-gram."""
    counts = [Counter(), Counter()]
    for doc_id, text in rows:
        counts[doc_id % 4 == 0].update(extract_char_ngrams(" ".join(set(text.split()))))
    order_counts = counts[0] + counts[1]
    for _ in range(ORDER - 1):
        order_counts = Counter(ngram[1:] for ngram in order_counts)
        counts[0] += order_counts
    discounted_counts = Counter()
    context_totals = Counter()
    backoff_mass = Counter()
    for label, source_label, weight in [
        (0, 0, 1),
        (1, 0, 1),
        (1, 1, smoothing.toxic_weight),
    ]:
        for ngram, count in counts[source_label].items():
            discount = smoothing.discounts[min(count, 3) - 1]
            discounted_counts[label, ngram] += weight * (count - discount)
            context_totals[label, ngram[:-1]] += weight * count
            backoff_mass[label, ngram[:-1]] += weight * discount

    def probability(label: int, ngram: str) -> float:
        if not ngram:
            return 1 / ALPHABET_SIZE
        backoff = (backoff_mass[label, ngram[:-1]] + 1) * probability(label, ngram[1:])
        return (discounted_counts[label, ngram] + backoff) / (
            context_totals[label, ngram[:-1]] + 1
        )

    return probability


@pytest.mark.parametrize("seed", range(5))
def test_ngrams_match_regex_reference_on_unicode_text(seed):
    rng = Random(seed)
    alphabet = "aaaabBÉß7²語𝒳😀_-^$ \n\0"
    texts = ["", "abcdef abcdefa", "!"]
    texts += ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(200)]
    extracted = extract_ngrams(pa.array(["cut off", *texts])[1:])
    counts = Counter()
    for doc_index, word, frequency in zip(
        extracted.owners, extracted.words, extracted.times
    ):
        for symbols in extracted.symbols[extracted.grams[extracted.spelt == word]]:
            counts[doc_index, "".join(map(chr, symbols))] += frequency * (
                symbols[-1] != ord("^")
            )
    assert counts == Counter(
        (n, ngram)
        for n, text in enumerate(texts)
        for ngram in extract_char_ngrams(text)
    )


def test_likelihoods_match_reference_regardless_of_local_term_limit(spark, as_if_large):
    rows = make_corpus(200, seed=1)
    smoothing = Smoothing((0.5, 1.0, 1.5), toxic_weight=0.3)
    rows.insert(0, rows[4])
    probability = fit_reference_model(rows, smoothing)
    seen_chars = {ngram[-1] for _, text in rows for ngram in extract_char_ngrams(text)}
    for label, context in [(0, "^^^an"), (1, "^^^an"), (1, "rawli"), (0, "xxxxx")]:
        unseen_mass = (ALPHABET_SIZE - len(seen_chars)) * probability(
            label, f"{context}語"
        )
        assert sum(
            probability(label, context + char) for char in seen_chars
        ) + unseen_mass == pytest.approx(1)

    test_rows = [(None, "no id"), (-2, None), (-1, "Quimp, QUIMP_an!")]
    test_rows += sorted(make_corpus(10, seed=2) * 2)
    label, is_held_out = (F.col("doc_id") % 4 == 0).cast("int"), F.col("doc_id") >= 150
    labelled_df = documents(spark, rows).withColumns(
        {"label": label, "aside": is_held_out}
    )
    full_terms, train_terms = fit_language_models(labelled_df, smoothing)
    cases = [
        (full_terms, rows, 40),
        (full_terms, rows, 10**6),
        (train_terms, rows[:151], 10**6),
    ]
    for terms, train_rows, max_local_terms in cases:
        probability, expected = fit_reference_model(train_rows, smoothing), []
        for ngrams in (extract_char_ngrams(text) for _, text in test_rows):
            n_words = max(sum(ngram.endswith("$") for ngram in ngrams), 1)
            expected.append(
                [sum(log(probability(c, g)) for g in ngrams) / n_words for c in (0, 1)]
            )
        compute_likelihoods = build_likelihood_function(terms, max_local_terms)
        actual = rows_of(
            compute_likelihoods(documents(spark, test_rows)),
            "doc_id",
            "ordinary",
            "toxic",
        )
        assert np.array([row[1:] for row in actual]) == pytest.approx(
            np.array(expected)
        )


def test_rare_word_score_increases_with_toxic_document_frequency(spark):
    rare_words = ["xyyx", "xyzzy", "xyplugh", "xyfrotz"]
    rows = make_corpus(200, seed=5) + [
        (200 + 4 * n, " ".join(rare_words[n:])) for n in (1, 2, 3)
    ]
    labels_df = labels(spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows])
    model = fit_toxicity(documents(spark, rows), labels_df)
    scores = rows_of(
        model.score(documents(spark, list(enumerate(rare_words)))), "doc_id", "score"
    )
    assert scores[0][1] < scores[1][1] < scores[2][1] < scores[3][1]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    folder = write_documents(tmp_path, make_corpus(120, seed=6))
    results = []
    for flipped in (False, True):
        held_out = [zlib.crc32(b"%d" % n) % 5 == 0 for n in range(120)]
        toxic_labels = [
            int((n % 4 == 0) != (flipped and held_out[n])) for n in range(120)
        ]
        table = pa.table({"doc_id": list(range(120)), "toxic": toxic_labels})
        pq.write_table(table, tmp_path / "labels.parquet")
        results.append(
            rows_of(toxicity_scores(spark, folder), "doc_id", "held_out", "score")
        )
    assert [row[1] for row in results[0]] == held_out
    assert np.array(results[0]) == pytest.approx(np.array(results[1]))


def test_classifies_held_out_documents_and_edge_cases(spark):
    rows = make_corpus(600, seed=3)
    filler = prose(Random(4), 100_000)
    edge_cases = [
        (601, None),
        (602, ""),
        (603, filler),
        (604, f"{filler} {'nittle ' * 4000}"),
    ]
    edge_cases.append((608, "an unseen form: Grawlixing"))
    label_rows = [(n, int(n % 4 == 0)) for n in range(500)] + [
        (None, 1),
        (1, None),
        (2, 1),
        (4, 1),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows + edge_cases), "toxic", "score"
    )
    scores = rows_of(
        fit_toxicity(docs_df, labels(spark, label_rows)).score(docs_df),
        "doc_id",
        "score",
    )
    assert len(scores) == len(rows + edge_cases)
    assert [n for n, score in scores[500:] if score >= 0.5] == [
        *range(500, 600, 4),
        604,
        608,
    ]


def test_predicts_non_toxic_without_labels(spark):
    model = fit_toxicity(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [(1, "quimp")])).first().score < 0.5
    assert model.score(documents(spark, [])).count() == 0
