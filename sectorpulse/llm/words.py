"""Vectorized word tokenization for chunks of UTF-8 texts, without allocating a Python object per word."""

import string

import numpy as np
import pyarrow as pa

from sectorpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
)

SPACE = 0x20
WHITESPACE_BYTES = b" \t\n\v\f\r"
NON_ALPHANUMERIC_BYTES = bytes(byte for byte in range(0x80) if not chr(byte).isalnum())


def build_translation_table(separators: bytes, lower_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and optionally lowercases ASCII letters."""
    upper, lower = (
        (string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
        if lower_case
        else (b"", b"")
    )
    return bytes.maketrans(separators + upper, b" " * len(separators) + lower)


CASE_SENSITIVE_TABLE = build_translation_table(WHITESPACE_BYTES, lower_case=False)
LOWERCASE_TABLE = build_translation_table(WHITESPACE_BYTES, lower_case=True)
LOWERCASE_ALPHANUMERIC_TABLE = build_translation_table(
    NON_ALPHANUMERIC_BYTES, lower_case=True
)


class TokenizedTexts:
    """Binary `texts` split into words using the translation table `rule`. Null texts have no words.

    Words are indexed consecutively across all texts. `data` stores each word followed by one space, and word i begins
    at byte offset `starts[i]`. Text t consists of `counts[t]` words starting at word index `bounds[t]`.
    """

    def __init__(self, texts: pa.Array, rule: bytes):
        text_bytes = texts.fill_null(b"").to_pylist()
        translated = np.frombuffer(
            b" ".join([b"", *text_bytes, b""]).translate(rule), dtype=np.uint8
        )
        in_word = translated != SPACE
        compact = translated[1:][in_word[1:] | in_word[:-1]]
        text_starts = sizes_to_offsets(
            np.array([len(text) + 1 for text in text_bytes], dtype=np.int64)
        )
        self.data = compact.tobytes()
        self.starts = np.concatenate([[0], np.flatnonzero(compact == SPACE) + 1])
        self.bounds = np.searchsorted(
            np.flatnonzero(in_word[1:] > in_word[:-1]), text_starts
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def as_array(self) -> pa.Array:
        """Return an Arrow array with one element per word, including its trailing space."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def phrases(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each non-empty word range [start, stop)."""
        data = self.data
        return [
            data[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[stops] - 1).tolist()
            )
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `width`-word sliding window within a text."""
        windows_per_text = np.maximum(self.counts - width + 1, 0)
        return parent_indices(windows_per_text), concat_ranges(
            self.bounds[:-1], windows_per_text
        )

    def hashes(self, width: int = 1) -> np.ndarray:
        """Hash every sequence of `width` consecutive words in the chunk.

        Only a word's length and its first and last eight bytes are hashed, so equal hashes are only candidate matches.
        """
        lengths = np.diff(self.starts) - 1
        uint64_view = np.ndarray(
            len(self.data) + 1, dtype="<u8", buffer=self.data + bytes(8), strides=1
        )
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)
        head = uint64_view[self.starts[:-1]] << unused_bits
        tail = uint64_view[self.starts[:-1] + np.maximum(lengths - 8, 0)] << unused_bits
        word_hashes = mix64(head + lengths.astype(np.uint64)) ^ (tail >> unused_bits)
        ngram_hashes = np.zeros(max(len(self) - width + 1, 0), dtype=np.uint64)
        for offset in range(width):
            ngram_hashes = (
                ngram_hashes * GOLDEN_RATIO_64
                + word_hashes[offset : offset + len(ngram_hashes)]
            )
        return mix64(ngram_hashes)
