"""A quality classifier using mean-pooled random-indexing word vectors, a two-layer MLP and temperature scaling.

Random indexing (Kanerva, Kristoferson and Holst, 2000) gives each word a sparse random *index vector*. A word's
*context vector* is the sum of the index vectors of its neighbours over the whole corpus, which needs no labels. Words
are hashed into a fixed number of buckets, so the table size is independent of the corpus. A word's vector concatenates
its context vector with an index vector for its *shape* (the character classes of its first and last characters), which
provides a signal even for words that occur only once.

A document's features are its mean word vector, its length and its word repetition statistics. The MLP is trained on
80% of a bounded sample of the labelled texts, and the temperature (Guo et al., 2017) is fitted on the rest.

Edge cases: a null or blank text gets an all-zero feature vector and is scored normally. Texts are never truncated, and
identical texts get identical scores. If all examples have the same label, every text gets that label as its score;
with no examples, the score is 0. See `sample_labelled_texts` for label edge cases. Scoring uses only the text.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sectorpulse.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64, parent_indices
from sectorpulse.llm.frames import (
    ColumnBatch,
    iter_text_chunks,
    map_batches,
    apply_text_udf,
)
from sectorpulse.llm.training import (
    MAX_EXAMPLES,
    sample_labelled_texts,
    log_loss,
    minimise,
    sigmoid,
)
from sectorpulse.llm.words import CASE_SENSITIVE_TABLE, TokenizedTexts

WORD_HASH_BUCKETS = 1 << 15
SHAPE_HASH_BUCKETS = 1 << 12
DIMENSIONS = 48
INDEX_VECTOR_NONZEROS = 4
HIDDEN_UNITS = 16
L2_PENALTY = 3.0
CALIBRATION_STRIDE = 5

# Map letters to "A" or "a" by case and digits to "0". Non-ASCII bytes are treated as lowercase letters.
CHAR_CLASS_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(0x80, 0x100)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 0x80),
)


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with one tanh hidden layer and a single output logit, which is divided by `temperature`."""

    hidden_weights: np.ndarray
    hidden_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: float
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        # Use einsum rather than matmul so that a row's floating-point rounding does not depend on its batch.
        hidden = np.tanh(
            np.einsum("ni,ih->nh", features, self.hidden_weights) + self.hidden_biases
        )
        return (
            np.einsum("nh,h->n", hidden, self.output_weights) + self.output_bias
        ) / self.temperature


@dataclass(frozen=True)
class WordVectors:
    """Embedding tables with a context vector per word bucket and an index vector per shape bucket."""

    contexts: np.ndarray
    shapes: np.ndarray

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's features: mean word vector, type-token ratio, consecutive repeat rate and log length."""
        words = TokenizedTexts(texts, CASE_SENSITIVE_TABLE)
        text_idx = parent_indices(words.counts)
        hashes = words.hashes()
        contexts, n_distinct = _sum_by_text(
            self.contexts,
            _hash_to_buckets(hashes, WORD_HASH_BUCKETS),
            text_idx,
            len(texts),
        )
        shapes, _ = _sum_by_text(
            self.shapes, _get_shape_buckets(words), text_idx, len(texts)
        )
        n_repeats = np.bincount(
            text_idx[1:],
            (hashes[1:] == hashes[:-1]) & (text_idx[1:] == text_idx[:-1]),
            len(texts),
        )
        means = (
            np.column_stack([contexts, shapes, n_distinct, n_repeats])
            / np.maximum(words.counts, 1)[:, None]
        )
        return np.column_stack([means, np.log1p(words.counts)])


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: MlpClassifier


def train_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES, seed: int = 0
) -> QualityModel:
    """Learn word vectors from all documents, then train the MLP on at most `max_examples` that have a `label`."""
    vectors = learn_word_vectors(docs)
    n_features = vectors.pool(pa.array([b""])).shape[1]

    def extract_features(texts: pa.Array) -> pa.ListArray:
        return to_list_array(
            vectors.pool(texts).ravel(), np.full(len(texts), n_features)
        )

    examples = (
        sample_labelled_texts(docs, labels, max_examples)
        .select(
            "lot",
            "label",
            apply_text_udf(extract_features, "array<double>", col("text")).alias(
                "inputs"
            ),
        )
        .toArrow()
        .sort_by([("label", "ascending"), ("lot", "ascending")])
    )
    features = (
        examples["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    targets = examples["label"].to_numpy()
    if len(set(targets)) < 2:
        constant_logit = np.inf if targets.any() else -np.inf
        return QualityModel(
            vectors,
            MlpClassifier(
                np.zeros((n_features, 0)), np.zeros(0), np.zeros(0), constant_logit
            ),
        )
    is_calibration = np.arange(1, len(targets) + 1) % CALIBRATION_STRIDE == 0
    network = fit_mlp(features[~is_calibration], targets[~is_calibration], seed)
    temperature = fit_temperature(
        network.logits(features[is_calibration]), targets[is_calibration]
    )
    return QualityModel(vectors, replace(network, temperature=temperature))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the calibrated probability that the text is high quality."""
    return apply_text_udf(
        lambda texts: sigmoid(model.network.logits(model.vectors.pool(texts))),
        "double",
        text,
    )


def learn_word_vectors(docs: DataFrame) -> WordVectors:
    """Learn word vectors by summing neighbours' index vectors over the corpus. Integer sums are order-independent."""
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        sums = np.zeros((WORD_HASH_BUCKETS, DIMENSIONS), dtype=np.int64)
        for chunk in iter_text_chunks(batches):
            _accumulate_context_vectors(
                sums.ravel(), TokenizedTexts(chunk["text"], CASE_SENSITIVE_TABLE)
            )
        nonzero_buckets = np.flatnonzero(sums.any(axis=1))
        yield {"slot": nonzero_buckets, **dict(zip(dim_cols, sums[nonzero_buckets].T))}

    texts_df = docs.select(col("text").cast("binary").alias("text"))
    schema = ", ".join(f"{name} long" for name in ("slot", *dim_cols))
    totals = (
        map_batches(texts_df, sum_partition, schema)
        .groupBy("slot")
        .agg(*(F.sum(c).alias(c) for c in dim_cols))
        .toArrow()
    )
    sums = np.zeros((WORD_HASH_BUCKETS, DIMENSIONS))
    sums[totals["slot"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    # Apply a signed square root so that the most frequent neighbours do not dominate every vector.
    damped = np.sign(sums) * np.sqrt(np.abs(sums))
    contexts = damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)

    shapes = np.zeros((SHAPE_HASH_BUCKETS, DIMENSIONS), dtype=np.float32)
    for dimension, sign in _iter_index_vector_entries(
        mix64(np.arange(1, SHAPE_HASH_BUCKETS + 1, dtype=np.uint64))
    ):
        shapes[np.arange(SHAPE_HASH_BUCKETS), dimension] += sign
    return WordVectors(contexts.astype(np.float32), shapes)


def fit_mlp(features: np.ndarray, targets: np.ndarray, seed: int = 0) -> MlpClassifier:
    """Fit an MLP with L2-regularised cross-entropy. Feature standardisation is folded into the returned parameters."""
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 0.01
    scaled = (features - mean) / std
    n_hidden_weights = features.shape[1] * HIDDEN_UNITS
    split_points = np.cumsum([n_hidden_weights, HIDDEN_UNITS, HIDDEN_UNITS])

    def loss_and_grad(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        w1, w2, b1, (b2,) = np.split(parameters, split_points)
        hidden = np.tanh(scaled @ w1.reshape(-1, HIDDEN_UNITS) + b1)
        loss, logit_grads = log_loss(hidden @ w2 + b2, targets)
        hidden_grads = logit_grads[:, None] * w2 * (1 - hidden * hidden)
        weight_grads = [
            (scaled.T @ hidden_grads).ravel() + L2_PENALTY * w1,
            logit_grads @ hidden + L2_PENALTY * w2,
        ]
        loss += L2_PENALTY / 2 * (w1 @ w1 + w2 @ w2)
        return loss, np.concatenate(
            [*weight_grads, hidden_grads.sum(axis=0), [logit_grads.sum()]]
        )

    initial_parameters = np.random.default_rng(seed).normal(
        0, 0.1, split_points[-1] + 1
    )
    w1, w2, b1, (b2,) = np.split(
        minimise(loss_and_grad, initial_parameters, tolerance=1e-3), split_points
    )
    hidden_weights = w1.reshape(-1, HIDDEN_UNITS) / std[:, None]
    return MlpClassifier(hidden_weights, b1 - mean @ hidden_weights, w2, float(b2))


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Fit the temperature that best calibrates the logits against the labels.

    Labels are smoothed with one pseudo-count (Platt, 1999); otherwise a perfect classifier would drive it to 0.
    """
    n_positive = targets.sum()
    n_negative = len(targets) - targets.sum()
    smoothed_targets = np.where(
        targets == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def loss_and_grad(log_temperature: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_logits = logits / np.exp(log_temperature[0])
        loss, logit_grads = log_loss(scaled_logits, smoothed_targets)
        return (
            loss + log_temperature[0] ** 2 / 2,
            log_temperature - logit_grads @ scaled_logits,
        )

    return float(np.exp(minimise(loss_and_grad, np.zeros(1))[0]))


def _hash_to_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to buckets using their high bits. The low bits are used for the index vectors."""
    return (hashes >> 65 - n_buckets.bit_length()).view(np.int64)


def _iter_index_vector_entries(
    hashes: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the dimension and sign of each non-zero element of the index vectors."""
    for element in range(INDEX_VECTOR_NONZEROS):
        bits = hashes.view(np.int64) >> 12 * element
        yield (bits & 0x7FF) * DIMENSIONS >> 11, (bits >> 10 & 2) - 1


def _accumulate_context_vectors(sums: np.ndarray, words: TokenizedTexts) -> None:
    """Add neighbours' index vectors to `sums` in place, reversing the next word's vector to encode word order."""
    hashes, (_, bigram_starts) = words.hashes(), words.windows(2)
    row_offsets = _hash_to_buckets(hashes, WORD_HASH_BUCKETS) * DIMENSIONS
    for dim, sign in _iter_index_vector_entries(hashes):
        np.add.at(
            sums,
            row_offsets[bigram_starts + 1] + dim[bigram_starts],
            sign[bigram_starts],
        )
        np.add.at(
            sums,
            row_offsets[bigram_starts] + DIMENSIONS - 1 - dim[bigram_starts + 1],
            sign[bigram_starts + 1],
        )


def _get_shape_buckets(words: TokenizedTexts) -> np.ndarray:
    """Return each word's shape bucket, based on the character classes of its first two and last two bytes."""
    classes = np.frombuffer(words.data.translate(CHAR_CLASS_TABLE), dtype=np.uint8)
    first = words.starts[:-1]
    last = words.starts[1:] - 2
    shapes = (
        np.column_stack(
            [classes[first], classes[first + 1], classes[last - 1], classes[last]]
        )
        .view("<u4")
        .ravel()
    )
    return _hash_to_buckets(shapes * GOLDEN_RATIO_64, SHAPE_HASH_BUCKETS)


def _sum_by_text(
    embeddings: np.ndarray, buckets: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the bucket embeddings and the number of distinct buckets for each text."""
    pair_keys, counts = np.unique(
        text_idx * len(embeddings) + buckets, return_counts=True
    )
    bounds = np.searchsorted(pair_keys, np.arange(n_texts + 1) * len(embeddings))
    vectors, counts = embeddings.take(
        pair_keys % len(embeddings), axis=0
    ), counts.astype(np.float32)
    sums = [
        np.einsum("w,wd->d", counts[start:stop], vectors[start:stop])
        for start, stop in zip(bounds, bounds[1:])
    ]
    return np.array(sums), np.diff(bounds)
