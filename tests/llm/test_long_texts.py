"""Test that processing long texts in blocks bounds task memory without changing results."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sectorpulse.llm import piece_dropout, simhash, toxicity
from sectorpulse.llm.piece_vocabulary import load_vocabulary
from tests.llm.corpus import generate_text


def feature_finder():
    return toxicity._NgramMatcher(np.arange(0, 1 << toxicity.HASH_BITS, 3)).lists


def fingerprinter():
    return lambda texts: simhash._compute_fingerprints(texts, shingle_words=4)


def encoder():
    encode = piece_dropout._make_encoder(load_vocabulary(), dropout=0.1)
    return lambda texts: encode(texts, pa.array(range(len(texts))))


@pytest.mark.parametrize(
    "make, module, block_size",
    [
        (feature_finder, toxicity, "BLOCK_CHARS"),
        (fingerprinter, simhash, "BLOCK_SHINGLES"),
        (encoder, piece_dropout, "CHUNK_BYTES"),
    ],
)
def test_results_are_independent_of_block_size(monkeypatch, make, module, block_size):
    texts = [
        None,
        generate_text(1, 300),
        "",
        "ΣΟΦΟΣ İ 日本語 😀 " * 9,
        "one",
        "the" * 200,
        None,
        generate_text(2, 40),
        " ",
    ]
    process_batch = make()
    encoded = pa.array(texts).cast(pa.binary())
    single_block_result = process_batch(encoded).tolist()
    for size in (1, 7, 100):
        monkeypatch.setattr(module, block_size, size)
        assert process_batch(encoded).tolist() == single_block_result


@pytest.mark.parametrize(
    "make, sentences",
    [(feature_finder, 150_000), (fingerprinter, 20_000), (encoder, 150_000)],
)
def test_peak_memory_is_bounded_relative_to_text_size(make, sentences):
    process_batch = make()
    text = pa.array(
        [b"These words are made up and said over and over again. " * sentences]
    )
    tracemalloc.start()
    try:
        process_batch(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * text.nbytes
