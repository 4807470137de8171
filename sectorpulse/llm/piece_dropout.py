"""SentencePiece encoding and decoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, ACL 2020).

Each text is first split into characters. A priority queue holds the candidate merges of adjacent pieces, ordered by
highest score and then leftmost position. A popped candidate is dropped permanently if a hash of the seed, the row's id
and text, its position and its two pieces falls below `dropout`; otherwise it is merged and the new adjacent pairs are
enqueued. The output is therefore deterministic across partitionings and task retries, varies with the seed, and matches
the model's standard encoding when dropout is 0.

Edge cases: nulls propagate through encoding and decoding, and an empty text has no token ids. Out-of-vocabulary
characters fall back to their UTF-8 bytes. Texts and words are never truncated. A null document id is hashed like any
other, and duplicate rows get the same pieces. When decoding, control ids produce no output, and null or unknown ids
produce U+FFFD. Existing columns with the same names as the output columns are overwritten.
"""

import heapq
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from sectorpulse.llm.arrays import (
    CHUNK_BYTES,
    GOLDEN_RATIO_64,
    MIX_1,
    to_code_points,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    iter_weighted_slices,
)
from sectorpulse.llm.frames import apply_text_udf
from sectorpulse.llm.piece_vocabulary import NO_PIECE, PieceVocabulary

# Longer segments use a heap, since repeatedly scanning for the best candidate would take quadratic time.
LONG_SEGMENT_LENGTH = 256
NO_CANDIDATE = np.iinfo(np.int64).max
ABSORBED = -2
POSITION_BITS = 32


def encode_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Encode `text` and add the result as a `token_ids` column."""
    ids = apply_text_udf(
        _make_encoder(vocabulary, dropout), "array<int>", col("text"), _text_key(seed)
    )
    return docs.withColumn("token_ids", ids)


def decode_pieces(encoded_df: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Decode `token_ids` and add the resulting text as a `decoded` column."""

    @arrow_udf("binary")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode(vocabulary, id_lists)

    return encoded_df.withColumn("decoded", decode_udf("token_ids").cast("string"))


def encode_and_decode(
    docs: DataFrame, vocabulary: PieceVocabulary, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` in one UDF, using one Python worker per task instead of two."""
    encode = _make_encoder(vocabulary, dropout)

    def run_roundtrip(texts: pa.Array, keys: pa.Array) -> pa.StructArray:
        ids = encode(texts, keys)
        return pa.StructArray.from_arrays(
            [ids, _decode(vocabulary, ids)], ["ids", "text"]
        )

    roundtrip = apply_text_udf(
        run_roundtrip,
        "struct<ids: array<int>, text: binary>",
        col("text"),
        _text_key(seed),
    )
    return docs.withColumn("token_ids", roundtrip).withColumns(
        {
            "token_ids": col("token_ids.ids"),
            "decoded": col("token_ids.text").cast("string"),
        }
    )


class MergeQueue:
    """Pending BPE merges for a chunk of texts, with the pieces stored as a linked list indexed by start position.

    `due` stores each candidate's priority at its left piece, packed as rank then position, so the lowest value is
    processed first. `keys` holds one hash key per character.
    """

    def __init__(
        self,
        vocabulary: PieceVocabulary,
        dropout: float,
        ids: np.ndarray,
        keys: np.ndarray,
    ):
        self.vocabulary = vocabulary
        self.ids = ids
        self.keys = keys
        self.skip_below = round(dropout * 2**32)
        self.next = np.arange(1, len(ids) + 2)
        self.previous = np.arange(-1, len(ids))
        self.due = np.full(len(ids) + 1, NO_CANDIDATE)
        self.merge_at = np.empty(len(ids), dtype=np.int64)

    def work_off(self, is_boundary: np.ndarray) -> None:
        """Process all merges within each segment. `is_boundary` marks each segment start and the end of the chunk.

        No piece spans two segments, so each has an independent queue. Short segments advance together in vectorised
        steps.
        """
        bounds = np.flatnonzero(is_boundary)
        lefts = np.flatnonzero(~is_boundary[1:])
        self._offer(lefts, lefts + 1)
        starts, stops = bounds[:-1], bounds[1:]
        is_long = stops - starts > LONG_SEGMENT_LENGTH
        for start, stop in zip(starts[is_long].tolist(), stops[is_long].tolist()):
            self._work_off_by_heap(start, stop)

        spans = np.column_stack([starts, stops]).compress(
            ~is_long & (stops - starts > 1), axis=0
        )
        while len(spans):
            best_entries = np.minimum.reduceat(self.due, spans.ravel())[::2]
            active = np.flatnonzero(best_entries != NO_CANDIDATE)
            spans = spans.take(active, axis=0)
            lefts = best_entries[active] & (1 << POSITION_BITS) - 1
            self.due[lefts] = NO_CANDIDATE
            lefts = lefts.compress(~self._is_skipped(lefts))
            self._merge(lefts)
            with_next = lefts.compress(~is_boundary[self.next[lefts]])
            with_prev = lefts.compress(~is_boundary[lefts])
            self._offer(with_next, self.next[with_next])
            self._offer(self.previous[with_prev], with_prev)

    def _work_off_by_heap(self, start: int, stop: int) -> None:
        pairs = self.vocabulary.pairs
        ranks = self.vocabulary.merge_ranks
        vocab_size = len(self.vocabulary.spellings)
        heap = sorted(
            entry for entry in self.due[start:stop].tolist() if entry != NO_CANDIDATE
        )
        while heap:
            entry = heapq.heappop(heap)
            left = entry & (1 << POSITION_BITS) - 1
            if self.due[left] != entry:
                continue
            self.due[left] = NO_CANDIDATE
            if self._is_skipped(left):
                continue
            self._merge(left)
            for a, b in ((self.previous[left], left), (left, self.next[left])):
                if start <= a and b < stop:
                    self.due[a] = NO_CANDIDATE
                    if (pair_key := self.ids[a] * vocab_size + self.ids[b]) in pairs:
                        self.merge_at[a] = merge_idx = pairs.get_loc(pair_key)
                        self.due[a] = entry = int(ranks[merge_idx] << POSITION_BITS | a)
                        heapq.heappush(heap, entry)

    def _offer(self, lefts: np.ndarray, rights: np.ndarray) -> None:
        self.merge_at[lefts] = merge_idx = self.vocabulary.merges_of(
            self.ids[lefts], self.ids[rights]
        )
        entries = self.vocabulary.merge_ranks[merge_idx] << POSITION_BITS | lefts
        self.due[lefts] = np.where(merge_idx < 0, NO_CANDIDATE, entries)

    def _is_skipped(self, lefts: np.ndarray | int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (
                mix64(self.keys[lefts] + self.merge_at[lefts].view(np.uint64) * MIX_1)
                >> 32
                < self.skip_below
            )

    def _merge(self, lefts: np.ndarray | int) -> None:
        rights = self.next[lefts]
        self.ids[lefts], self.ids[rights] = (
            self.vocabulary.merged_ids[self.merge_at[lefts]],
            ABSORBED,
        )
        self.due[rights] = NO_CANDIDATE
        self.next[lefts] = successors = self.next[rights]
        self.previous[successors] = lefts


def _text_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "text")


def _make_encoder(
    vocabulary: PieceVocabulary, dropout: float
) -> Callable[[pa.Array, pa.Array], pa.ListArray]:
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability.")
    return partial(_encode, vocabulary, dropout)


def _encode(
    vocabulary: PieceVocabulary, dropout: float, texts: pa.Array, text_keys: pa.Array
) -> pa.ListArray:
    parts = [
        vocabulary.prefix + text.decode("utf-8", "surrogateescape") if text else ""
        for text in texts.to_pylist()
    ]
    text_starts = sizes_to_offsets(np.array([len(part) for part in parts]))
    code_points = to_code_points("".join(parts))
    is_boundary = _mark_segment_boundaries(vocabulary, code_points)
    is_boundary[text_starts] = True
    # Process very long texts a few segments at a time to bound the merge queue's memory usage.
    bounds = np.flatnonzero(is_boundary)
    token_chunks = [np.zeros(0, dtype=np.int32)]
    token_counts = np.zeros(len(texts), dtype=np.int64)
    for chunk in iter_weighted_slices(np.diff(bounds), CHUNK_BYTES):
        start = bounds[chunk.start]
        stop = bounds[chunk.stop]
        offsets = np.clip(text_starts, start, stop)
        ids = vocabulary.ids_of(code_points[start:stop])
        keys = (
            concat_ranges(
                text_keys.to_numpy() + (offsets - text_starts)[:-1], np.diff(offsets)
            ).view(np.uint64)
            * GOLDEN_RATIO_64
        )
        MergeQueue(vocabulary, dropout, ids, keys).work_off(
            is_boundary[start : stop + 1]
        )
        tokens, positions = _apply_byte_fallback(
            vocabulary, ids, code_points[start:stop]
        )
        token_chunks.append(tokens)
        token_counts += np.diff(np.searchsorted(positions, offsets - start))
    return to_list_array(np.concatenate(token_chunks), token_counts, texts.is_null())


def _mark_segment_boundaries(
    vocabulary: PieceVocabulary, code_points: np.ndarray
) -> np.ndarray:
    """Return a mask marking each character that cannot merge with its predecessor, plus the end of the input."""
    is_boundary = np.ones(len(code_points) + 1, dtype=bool)
    for start in range(1, len(code_points), CHUNK_BYTES):
        can_merge = vocabulary.may_join(
            vocabulary.ids_of(code_points[start - 1 : start + CHUNK_BYTES])
        )
        is_boundary[start : start + len(can_merge)] = ~can_merge
    return is_boundary


def _apply_byte_fallback(
    vocabulary: PieceVocabulary, ids: np.ndarray, code_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged token ids and their character positions, expanding unknown characters into byte tokens."""
    positions = np.flatnonzero(ids != ABSORBED)
    is_unknown = ids[positions] == NO_PIECE
    token_counts = np.ones(len(positions), dtype=np.int64)
    unknown_bytes = [
        chr(cp).encode("utf-8", "surrogateescape")
        for cp in code_points[positions[is_unknown]].tolist()
    ]
    token_counts[is_unknown] = [len(char_bytes) for char_bytes in unknown_bytes]
    positions = np.repeat(positions, token_counts)
    tokens = ids[positions].astype(np.int32)
    tokens[tokens == NO_PIECE] = vocabulary.byte_ids[
        np.frombuffer(b"".join(unknown_bytes), dtype=np.uint8)
    ]
    return tokens, positions


def _decode(vocabulary: PieceVocabulary, id_lists: pa.ListArray) -> pa.Array:
    piece_bytes = vocabulary.spellings
    unknown_id = vocabulary.unknown_id
    prefix = vocabulary.prefix
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    pieces = piece_bytes.take(
        np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id)
    )
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = pc.binary_join(to_list_array(pieces, sizes, id_lists.is_null()), b"")
    return pc.if_else(
        pc.starts_with(texts, prefix),
        pc.binary_replace_slice(texts, 0, len(prefix), b""),
        texts,
    )
