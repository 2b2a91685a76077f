"""SentencePiece tokenization with BPE-dropout (Provilkov et al., 2020).

Candidate merges of adjacent symbols are processed in priority order: highest score, then leftmost.
A merge is dropped if the hash of the seed, row key, position and piece id falls below the dropout
rate. There is no RNG state, so a retried task produces the same tokens.
"""

import heapq
import os
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hemicycle.llm.batches import (
    UINT64_MASK,
    arrow_safe_text,
    to_list_array,
    make_batch_udf,
    sizes_to_offsets,
    mix64,
)
from hemicycle.llm.rows import with_struct_fields

DROPOUT = 0.1
MODEL_NAME = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN = "\N{REPLACEMENT CHARACTER}".encode()
_SLICE_BYTES = 2**17
_LONGEST_IN_STEP = 48
_POSITION_BITS = 32
_NO_MERGE = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """Lookup tables for a BPE model. An id of -1 means no piece and indexes a sentinel entry.

    A pair of ids is packed as ``left * len(surfaces) + right``. ``pairs`` holds the mergeable
    pairs, with their resulting pieces in ``merged``. ``neighbours`` holds the character bigrams
    that occur within any piece.
    """

    surfaces: pa.Array
    priorities: np.ndarray
    of_character: np.ndarray
    of_byte: np.ndarray
    pairs: pd.Index
    merged: np.ndarray
    neighbours: pd.Index

    def merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged piece id for each symbol pair, or -1 if there is none."""
        return self.merged[self.pairs.get_indexer(left * len(self.surfaces) + right)]


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a BPE model with byte fallback, by default ``MODEL_NAME`` in ``$TOKENIZER_DIR``.

    Only the calling process needs access to the model file.
    """
    if not (model_path or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"name a model, or set TOKENIZER_DIR to the folder that has {MODEL_NAME}"
        )
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    model = SentencePieceProcessor(model_file=path)
    byte_to_id = model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
    if not all(model.is_byte(byte_to_id)):
        raise ValueError("a model without byte fallback cannot encode every text")
    surfaces = [
        b"" if model.is_control(piece) else _UNKNOWN for piece in range(len(model))
    ]
    surfaces.append(_UNKNOWN)
    for value, piece in enumerate(byte_to_id):
        surfaces[piece] = bytes([value])
    ids = {
        model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
        for piece in range(len(model))
        if surfaces[piece] == _UNKNOWN
        and not (model.is_unknown(piece) or model.is_unused(piece))
    }
    char_to_id = np.full(max(map(ord, "".join(ids))) + 2, -1, np.int32)
    merges = {}
    for text, piece in ids.items():
        surfaces[piece] = text.encode()
        if len(text) == 1:
            char_to_id[ord(text)] = piece
        for split in range(1, len(text)):
            if text[:split] in ids and text[split:] in ids:
                merges[ids[text[:split]] * len(surfaces) + ids[text[split:]]] = piece
    bigrams = {
        pair for text in ids for pair in zip(text, text[1:]) if set(pair) <= ids.keys()
    }
    scores = np.array(model.get_score(list(range(len(model)))))
    ranks = np.unique(-scores, return_inverse=True)[1]
    return Vocabulary(
        pa.array(surfaces),
        np.append(ranks << _POSITION_BITS, _NO_MERGE),
        char_to_id,
        np.array(byte_to_id),
        pd.Index(list(merges)),
        np.array([*merges.values(), -1]),
        pd.Index([ids[left] * len(surfaces) + ids[right] for left, right in bigrams]),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    dropout: float = DROPOUT,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Tokenize ``text`` into ``token_ids``, with a ``round_trip`` flag for lossless decoding.

    Texts are not normalised, and out-of-vocabulary characters fall back to bytes. Without dropout
    the ids match SentencePiece's encoder, except that a literal U+2581 stays distinct from a space.
    A null or empty text has no tokens. Rows with the same ``key`` (including null) and text get
    the same tokens, so use a different ``seed`` for each epoch. No shuffle is required.
    """

    def encode_slice(texts: pa.Array, keys: pa.Array) -> tuple:
        tokens = _SymbolList(texts, keys.to_numpy(), vocabulary, dropout).merge_all()
        return tokens, pc.equal(
            _decode_tokens(tokens, vocabulary), texts.cast(pa.binary())
        )

    schema = "token_ids array<int>, round_trip boolean"
    encode_udf = make_batch_udf(encode_slice, schema, _SLICE_BYTES)
    return with_struct_fields(
        docs, encode_udf(arrow_safe_text(), F.xxhash64(F.lit(seed), key))
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, regardless of segmentation.

    Control tokens and null lists decode to empty text. Unknown ids, null ids and invalid UTF-8
    bytes decode to U+FFFD.
    """
    decode_udf = make_batch_udf(
        lambda tokens: [_decode_tokens(tokens, vocabulary)], "text binary"
    )
    decoded = decode_udf(F.coalesce(F.col("token_ids").cast("array<int>"), F.array()))[
        "text"
    ]
    return docs.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


def _decode_tokens(tokens: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = tokens.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.surfaces) - 1
    surfaces = vocabulary.surfaces.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    joined = pc.binary_join(
        to_list_array(surfaces, tokens.value_lengths().to_numpy()), b""
    )
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_slice(joined, 1, 2**31), joined
    )


class _SymbolList:
    """A doubly linked list of the symbols in a batch of texts, with a -1 sentinel after each text.

    ``agenda`` stores each candidate merge's packed priority and position at its left symbol.
    """

    def __init__(
        self, texts: pa.Array, keys: np.ndarray, vocabulary: Vocabulary, dropout: float
    ):
        self.vocabulary = vocabulary
        self.skip_below = int(dropout * 2**64)
        padded = [f" {text}\0" if text else "\0" for text in texts.to_pylist()]
        joined = "".join(padded)
        utf8_bytes = np.frombuffer(joined.encode(), np.uint8)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<i4")
        is_lead_byte = (utf8_bytes & 0xC0) != 0x80
        char_ids = vocabulary.of_character.take(code_points, mode="clip")[
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (char_ids < 0)
        self.ids = np.where(char_ids < 0, vocabulary.of_byte[utf8_bytes], char_ids)[
            is_symbol
        ]
        ends = np.flatnonzero(is_lead_byte[is_symbol])[
            np.cumsum(list(map(len, padded))) - 1
        ]
        self.ids[ends] = -1

        sizes = np.diff(ends, prepend=-1)
        self.starts = sizes_to_offsets(sizes)[:-1]
        positions = np.arange(len(self.ids))
        self.lots = (positions + np.repeat(keys - self.starts, sizes)).view(np.uint64)
        self.following = np.roll(positions, -1)
        self.preceding = np.roll(positions, 1)
        self.offers = vocabulary.merge(self.ids, np.roll(self.ids, -1))
        self.agenda = vocabulary.priorities[self.offers] | positions

    def merge_all(self) -> pa.ListArray:
        """Process all candidate merges and return the token ids of each text."""
        starts, ends = self._stretches()
        is_long = ends - starts > _LONGEST_IN_STEP
        self._merge_in_step(np.column_stack([starts[~is_long], ends[~is_long]]))
        for start, end in zip(starts[is_long], ends[is_long]):
            self._merge_by_heap(int(start), int(end))
        is_token = self.ids >= 0
        return to_list_array(
            self.ids[is_token], np.add.reduceat(is_token, self.starts, dtype=np.int64)
        )

    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of segments whose boundaries no merge can cross."""
        bigrams = self.ids * len(self.vocabulary.surfaces) + np.roll(self.ids, -1)
        ends = np.flatnonzero(self.vocabulary.neighbours.get_indexer(bigrams) < 0) + 1
        sizes = np.diff(ends, prepend=0)
        return (ends - sizes)[sizes > 1], ends[sizes > 1]

    def _is_taken(
        self, seeds: np.ndarray | int, pieces: np.ndarray | int
    ) -> np.ndarray | bool:
        return (
            mix64(seeds + (pieces << _POSITION_BITS) & UINT64_MASK) >= self.skip_below
        )

    def _merge_in_step(self, segments: np.ndarray) -> None:
        """Process every segment's best candidate merge in vectorized rounds until none remain."""
        while len(segments):
            best = np.minimum.reduceat(
                self.agenda[: segments[-1, 1]], segments.ravel()[:-1]
            )[::2]
            segments = segments[best != _NO_MERGE]
            pos = best[best != _NO_MERGE] % 2**_POSITION_BITS
            self.agenda[pos] = _NO_MERGE
            pos = pos[self._is_taken(self.lots[pos], self.offers[pos].view(np.uint64))]
            right = self.following[pos]
            self.ids[pos], self.ids[right], self.agenda[right] = (
                self.offers[pos],
                -1,
                _NO_MERGE,
            )
            self.following[pos] = self.following[right]
            self.preceding[self.following[pos]] = pos
            pos = np.concatenate([self.preceding[pos], pos])
            candidates = self.vocabulary.merge(
                self.ids[pos], self.ids[self.following[pos]]
            )
            self.offers[pos], self.agenda[pos] = (
                candidates,
                self.vocabulary.priorities[candidates] | pos,
            )

    def _merge_by_heap(self, start: int, end: int) -> None:
        """Merge one long segment using a heap, since repeated scans would take quadratic time."""
        vocabulary = self.vocabulary
        ids = self.ids
        following = self.following
        heap = np.sort(self.agenda[start:end]).tolist()
        while (entry := heapq.heappop(heap)) != _NO_MERGE:
            pos = entry % 2**_POSITION_BITS
            is_current = self.agenda[pos] == entry
            if not (
                is_current
                and self._is_taken(int(self.lots[pos]), int(self.offers[pos]))
            ):
                continue
            right = following[pos]
            ids[pos], ids[right], self.agenda[right] = self.offers[pos], -1, _NO_MERGE
            following[pos] = following[right]
            self.preceding[following[pos]] = pos
            for left in (self.preceding[pos], pos):
                pair = ids[left] * len(vocabulary.surfaces) + ids[following[left]]
                self.agenda[left] = _NO_MERGE
                if pair in vocabulary.pairs:
                    self.offers[left] = vocabulary.merged[
                        vocabulary.pairs.get_loc(pair)
                    ]
                    self.agenda[left] = vocabulary.priorities[self.offers[left]] | left
                    heapq.heappush(heap, int(self.agenda[left]))
