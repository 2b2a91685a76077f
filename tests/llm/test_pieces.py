import os
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hemicycle.llm import pieces
from hemicycle.llm.batches import mix64
from hemicycle.llm.pieces import MODEL_NAME, decode, encode, load_vocabulary
from tests.llm.support import documents, prose, with_conflicting_columns
from tests.support import physical_plan, rows_of

TEXTS = [
    "",
    " ",
    "The quick brown fox isn't here.",
    "  two   spaces\r\n\ttabs \n\nand lines  ",
    "naïve ﬁ 日本語のテキスト 🦜 \0 \U0010ffff <s> <0x41> �",
    "=" * 300 + " " * 77 + "internationalisation" * 20,
    "a" * 100_000,
    prose(Random(1), 60_000),
    *("".join(Random(seed).choices("aeinst  .\n", k=200)) for seed in range(20)),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    )


def collect_token_ids(encoded) -> list[list[int]]:
    return [tokens for _, tokens in rows_of(encoded, "doc_id", "token_ids")]


def test_encoding_without_dropout_matches_sentencepiece(spark, vocabulary, model):
    encoded = encode(documents(spark, list(enumerate(TEXTS))), vocabulary, dropout=0)
    assert collect_token_ids(encoded) == model.encode(TEXTS)


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_encoding_with_dropout_round_trips(spark, vocabulary, model, dropout):
    rows = list(enumerate([*TEXTS, "▁a ▁ b"]))
    encoded = encode(documents(spark, rows), vocabulary, dropout)
    decoded = decode(encoded.drop("text"), vocabulary)
    assert rows_of(decoded, "doc_id", "text", "round_trip") == [
        (*row, True) for row in rows
    ]
    assert [
        model.decode(tokens) for tokens in collect_token_ids(encoded)[1:-1]
    ] == TEXTS[1:]


def test_merges_are_skipped_at_dropout_rate(spark, vocabulary):
    (tokens,) = collect_token_ids(
        encode(documents(spark, [(1, " ".join("a" * 20_000))]), vocabulary, 0.25)
    )
    assert len(tokens) == pytest.approx(25_000, rel=0.01)


def test_encoding_is_deterministic_per_seed_and_key(spark, vocabulary):
    docs = documents(
        spark, [(doc_id, prose(Random(2), 300)) for doc_id in (None, None, 1, 1, 2)]
    )
    baseline = collect_token_ids(encode(docs, vocabulary))
    assert baseline[0] == baseline[1] != baseline[2] == baseline[3] != baseline[4]
    assert collect_token_ids(encode(docs.coalesce(1), vocabulary)) == baseline
    assert collect_token_ids(encode(docs, vocabulary, seed=1))[4] != baseline[4]


def test_long_and_short_segment_merge_paths_match(spark, vocabulary, monkeypatch):
    docs = documents(spark, [row for row in enumerate(TEXTS) if len(row[1]) < 1000])
    expected = collect_token_ids(encode(docs, vocabulary, 0.3))
    monkeypatch.setattr(pieces, "_LONGEST_IN_STEP", 0)
    assert collect_token_ids(encode(docs, vocabulary, 0.3)) == expected


def test_handles_nulls_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(
        spark.sql("SELECT 1 AS doc_id, string(NULL) AS text"), "token_ids"
    )
    encoded = encode(docs, vocabulary)
    assert rows_of(encoded, "text", "token_ids", "round_trip", "key") == [
        (None, [], True, "mine")
    ]
    assert "Exchange" not in physical_plan(encoded)
    assert rows_of(encode(documents(spark, []), vocabulary)) == []


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, model):
    word_id, invalid_byte_id = model.piece_to_id(["▁word", "<0xFF>"])
    sequences = [None, [1, word_id, 2], [0, -5, 10**6, None], [invalid_byte_id]]
    encoded = spark.createDataFrame(enumerate(sequences), "n int, token_ids array<int>")
    decoded = decode(encoded, vocabulary)
    assert rows_of(decoded, "n", "text") == list(enumerate(["", "word", "�" * 4, "�"]))


def test_dropout_matches_reference_implementation(spark, vocabulary, model):
    def reference_encode(text: str, key: int) -> list[int]:
        symbols = list(enumerate(f" {text}".replace(" ", "▁")))
        skipped = set()
        while True:
            merged_ids = (
                model.piece_to_id(a[1] + b[1]) for a, b in zip(symbols, symbols[1:])
            )
            candidates = [
                (symbols[n][0], piece, n) for n, piece in enumerate(merged_ids) if piece
            ]
            if not (
                candidates := [
                    candidate
                    for candidate in candidates
                    if candidate[:2] not in skipped
                ]
            ):
                return [model.piece_to_id(symbol) for _, symbol in symbols]
            position, piece, n = min(
                candidates, key=lambda candidate: -model.get_score(candidate[1])
            )
            if mix64((key + position + (piece << 32)) % 2**64) < 0.3 * 2**64:
                skipped.add((position, piece))
            else:
                symbols[n : n + 2] = [(position, model.id_to_piece(piece))]

    texts = [
        TEXTS[2],
        "internationalisation" * 5,
        prose(Random(2), 60),
        "a" * 70 + "   b",
    ]
    docs = documents(spark, list(enumerate(texts)))
    encoded = encode(docs, vocabulary, dropout=0.3, seed=5)
    for text, key, ids in rows_of(
        encoded, "text", F.xxhash64(F.lit(5), "doc_id"), "token_ids"
    ):
        assert ids == reference_encode(text, key) != model.encode(text)


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        load_vocabulary()
