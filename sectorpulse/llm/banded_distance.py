"""Banded bit-parallel edit distance for small thresholds (Myers 1999; Hyyrö 2003)."""

import numpy as np
import xxhash

from sectorpulse.llm.arrays import to_code_points, mix64

# A single edit removes at most two character bigrams and adds at most two.
SKETCH_BITS_PER_EDIT = 4


def compute_bigram_sketch(text: str) -> np.uint64:
    """Return a 64-bit parity sketch of hashed bigrams. Sketch Hamming distance gives a lower bound on edit distance."""
    code_points = to_code_points(text).astype(np.uint64)
    return np.bitwise_xor.reduce(
        np.uint64(1) << (mix64(code_points[:-1] << 32 | code_points[1:]) >> 58)
    )


def compute_projection_keys(text: str, max_edits: int) -> list[int]:
    """Return blocking keys such that two texts within `max_edits` edits share at least one key at the same index.

    Each key hashes the text filtered to one of 2 * max_edits + 1 character classes, and an edit affects at most two.
    """
    code_points = to_code_points(text)
    n_classes = 2 * max_edits + 1
    char_classes = code_points % n_classes
    return [
        xxhash.xxh32_intdigest(code_points[char_classes == class_id])
        for class_id in range(n_classes)
    ]


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between `a` and `b` is at most `max_edits`.

    Bit t of each vector represents row j - max_edits + t of the distance matrix at column j, so the band shifts down
    one row per column. `vertical_pos` and `vertical_neg` mark the cells that are one more or less than the cell above.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    a, b = _strip_common_affixes(a, b)
    band_mask = (1 << 2 * max_edits + 1) - 1
    last_row_bit = 1 << 2 * max_edits
    final_diagonal_bit = 1 << max_edits + len(a) - len(b)
    distance = abs(len(a) - len(b))
    vertical_neg = (1 << max_edits) - 1
    vertical_pos = band_mask ^ vertical_neg
    # Maps each character of `a` to its match mask and the column at which it last entered the band.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(char: str, column: int) -> int:
        mask, last_column = match_masks.get(char, (0, column))
        return mask >> column - last_column

    for column in range(-max_edits, len(b)):
        if column + max_edits < len(a):
            next_char = a[column + max_edits]
            match_masks[next_char] = (
                get_match_mask(next_char, column) | last_row_bit,
                column,
            )
        if column < 0:
            continue
        matches = get_match_mask(b[column], column)
        diagonal_zero = (
            (((matches & vertical_pos) + vertical_pos) ^ vertical_pos)
            | matches
            | vertical_neg
        ) & band_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        vertical_pos = (
            horizontal_neg | ~(diagonal_zero >> 1 | horizontal_pos)
        ) & band_mask
        vertical_neg = diagonal_zero >> 1 & horizontal_pos
        distance += not diagonal_zero & final_diagonal_bit
        if distance > max_edits:
            return False
    return True


def _strip_common_affixes(a: str, b: str) -> tuple[str, str]:
    left, right = to_code_points(a), to_code_points(b)
    prefix_len = _common_prefix_length(left, right)
    suffix_len = _common_prefix_length(
        left[prefix_len:][::-1], right[prefix_len:][::-1]
    )
    return a[prefix_len : len(a) - suffix_len], b[prefix_len : len(b) - suffix_len]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_len = min(len(left), len(right))
    return int(np.append(left[:min_len] != right[:min_len], True).argmax())
