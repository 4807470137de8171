"""Lookup tables for a SentencePiece BPE vocabulary with byte fallback."""

import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
NO_PIECE = -1


@dataclass(frozen=True)
class PieceVocabulary:
    """BPE lookup tables. Merges are indexed by position in `pairs`, keyed by left id * vocabulary size + right id.

    Pieces store spaces literally. The model file's whitespace marker is therefore treated as an unknown character, so
    it is encoded with byte fallback and survives a round trip.
    """

    spellings: pa.Array
    unknown_id: int
    byte_ids: np.ndarray
    character_ids: np.ndarray
    prefix: str
    pairs: pd.Index
    merged_ids: np.ndarray
    merge_ranks: np.ndarray
    letter_of_id: np.ndarray
    may_touch: np.ndarray

    def ids_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the piece id for each code point, or `NO_PIECE` if it is out of vocabulary."""
        return self.character_ids.take(code_points, mode="clip")

    def may_join(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of adjacent characters occurs as a bigram in any piece."""
        alphabet_idx = self.letter_of_id[ids]
        return self.may_touch.ravel()[
            alphabet_idx[:-1] * len(self.may_touch) + alphabet_idx[1:]
        ]

    def merges_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge index for each pair of pieces, or -1 if they cannot be merged."""
        return self.pairs.get_indexer(left_ids * len(self.spellings) + right_ids)


def load_vocabulary(model_file: str | None = None) -> PieceVocabulary:
    """Load a model file, defaulting to `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable.

    The file is only needed on the driver. Raises `ValueError` if the model does not support lossless encoding.
    """
    model = SentencePieceProcessor(
        model_file=model_file
        or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    prefix = model.normalize("a")[:-1].replace(SPACE_MARK, " ")
    probe = " A  ﬁ é\t\n "
    if (
        not all(map(model.is_byte, byte_ids))
        or model.normalize(probe).replace(SPACE_MARK, " ") != prefix + probe
    ):
        raise ValueError(
            "Lossless encoding needs a model with byte fallback that does not normalise its input."
        )

    vocab_size = model.get_piece_size()
    special_piece_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    ids = {
        model.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
        for piece_id in range(vocab_size)
        if not any(check(piece_id) for check in special_piece_checks)
    }
    piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()}
    piece_bytes |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    piece_bytes[model.unk_id()] = "�".encode()

    code_point_to_id = {
        ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, NO_PIECE)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())

    merges = {
        ids[piece[:split_at]] * vocab_size + ids[piece[split_at:]]: piece_id
        for piece, piece_id in ids.items()
        for split_at in range(1, len(piece))
        if piece[:split_at] in ids and piece[split_at:] in ids
    }
    merge_ranks = np.unique(
        [-model.get_score(piece_id) for piece_id in merges.values()],
        return_inverse=True,
    )[1]

    bigrams = {
        (ids[a], ids[b])
        for piece in ids
        for a, b in zip(piece, piece[1:])
        if a in ids and b in ids
    }
    alphabet_ids, bigram_idx = np.unique(np.array(sorted(bigrams)), return_inverse=True)
    # Alphabet index 0 is reserved for characters that never merge. The extra trailing element handles `NO_PIECE`.
    id_to_alphabet_idx = np.zeros(vocab_size + 1, dtype=np.int64)
    id_to_alphabet_idx[alphabet_ids] = np.arange(1, len(alphabet_ids) + 1)
    adjacency = np.zeros((len(alphabet_ids) + 1,) * 2, dtype=bool)
    adjacency[bigram_idx[:, 0] + 1, bigram_idx[:, 1] + 1] = True

    return PieceVocabulary(
        spellings=pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(vocab_size)]
        ),
        unknown_id=model.unk_id(),
        byte_ids=np.array(byte_ids),
        character_ids=character_ids,
        prefix=prefix,
        pairs=pd.Index(list(merges)),
        merged_ids=np.array(list(merges.values())),
        merge_ranks=merge_ranks,
        letter_of_id=id_to_alphabet_idx,
        may_touch=adjacency,
    )
