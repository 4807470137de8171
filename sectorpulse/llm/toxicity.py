"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Implements the model of Wang and Manning (ACL 2012). Each feature is a binary indicator for a hashed n-gram, so a toxic
remark carries the same weight at the end of a long text as in a short one. N-grams are lowercased and limited to a
single word and its surrounding spaces. Spark counts them over a bounded sample of the labelled texts, and the weights
of the most discriminative n-grams are then fitted on that sample. In both steps a group of near-duplicates is weighted
as a single text, so that its neutral words are not mistaken for predictors of its label.

Edge cases: a null or empty text has no n-grams and is scored from the bias alone. Texts are never truncated, and
identical texts get identical scores. If all training examples share one label, every text gets that label as its
score; with no examples, the score is 0. See `sample_labelled_texts` for how label edge cases are handled. Scoring uses
only the text column.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, try_divide

from sectorpulse.llm.arrays import (
    GOLDEN_RATIO_64,
    to_code_points,
    to_list_array,
    parent_indices,
    find_run_boundaries,
    iter_weighted_slices,
)
from sectorpulse.llm.frames import (
    ColumnBatch,
    iter_text_chunks,
    map_batches,
    checkpoint_df,
    apply_text_udf,
)
from sectorpulse.llm.near_copies import weight_near_duplicates
from sectorpulse.llm.training import (
    MAX_EXAMPLES,
    LossFunction,
    sample_labelled_texts,
    minimise,
    sigmoid,
)
from sectorpulse.llm.words import LOWERCASE_ALPHANUMERIC_TABLE, SPACE, TokenizedTexts

NGRAM_SIZES = range(4, 10)
HASH_BITS = 22
# Number of characters per block when generating n-grams, regardless of text or word length.
BLOCK_CHARS = 1 << 15
MAX_FEATURES = 30_000
# Maximum total feature count across examples to collect to the driver. Above this, Spark aggregates the loss.
MAX_COLLECT_SIZE = 10_000_000
# Approximate number of feature occurrences per block when computing the loss.
BLOCK_FEATURES = 1 << 18
# Chi-squared critical value at p = 0.001 for testing whether an n-gram is independent of the label.
MIN_CHI_SQUARED = 10.83
# In a large sample even a slight difference is significant, so an n-gram must also be twice as common in one class.
MIN_LOG_COUNT_RATIO = math.log(2)
SMOOTHING = 1.0
L2_PENALTY = 10.0
THRESHOLD = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Model parameters: the selected hashed `ngrams`, their log-count `ratios` and fitted `weights`, and the `bias`."""

    ngrams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
    max_collected: int = MAX_COLLECT_SIZE,
) -> ToxicityModel:
    """Train the classifier on at most `max_examples` of the documents that have a `label`.

    Selects the `max_features` most discriminative n-grams rather than the most frequent. `max_collected` bounds driver
    memory: it determines whether the loss is computed on the driver or the executors, without changing the objective.
    """
    sample = sample_labelled_texts(docs, labels, max_examples).coalesce(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    examples = weight_near_duplicates(sample)
    class_totals = dict(examples.groupBy("label").sum("weight").collect())
    if len(class_totals) < 2:
        return ToxicityModel(
            np.zeros(0, dtype=np.int64),
            np.zeros(0),
            np.zeros(0),
            np.inf if 1 in class_totals else -np.inf,
        )

    top_ngrams = (
        _select_discriminative_ngrams(examples, class_totals[0], class_totals[1])
        .limit(max_features)
        .toArrow()
    )
    ngrams = top_ngrams["ngram"].to_numpy()
    ratios = top_ngrams["ratio"].to_numpy()
    features = apply_text_udf(_NgramMatcher(ngrams).lists, "array<int>", col("text"))
    sample_loss = _make_loss_function(
        examples.select("lot", "label", "weight", features.alias("features")),
        max_collected,
    )

    def regularized_loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights = parameters[:-1]
        scales = np.append(ratios, 1.0)
        loss, gradient = sample_loss(parameters * scales)
        return loss + L2_PENALTY / 2 * (
            weights @ weights
        ), gradient * scales + np.append(L2_PENALTY * weights, 0.0)

    fitted_params = minimise(
        regularized_loss,
        np.append(np.zeros(len(ratios)), np.log(class_totals[1] / class_totals[0])),
    )
    return ToxicityModel(ngrams, ratios, fitted_params[:-1], float(fitted_params[-1]))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return a column with the predicted probability that the text is toxic."""
    matcher = _NgramMatcher(model.ngrams)
    effects = model.weights * model.ratios
    bias = model.bias

    def score_texts(texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx = matcher.find(texts)
        return sigmoid(np.bincount(text_idx, effects[feature_idx], len(texts)) + bias)

    return apply_text_udf(score_texts, "double", text)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, preserving all columns."""
    return docs.filter(toxicity_score(col("text"), model) < threshold)


class _NgramMatcher:
    """Finds which of the given n-grams occur in each text. The lookup table is built lazily in the Spark task."""

    def __init__(self, ngrams: np.ndarray):
        self._ngrams, self._feature_of = ngrams, None

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (text index, feature index) matches as two parallel arrays."""
        if self._feature_of is None:
            self._feature_of = np.full(
                1 << HASH_BITS, -1, dtype=np.min_scalar_type(-1 - len(self._ngrams))
            )
            self._feature_of[self._ngrams] = np.arange(len(self._ngrams))
        return _distinct_pairs(self._known(*block) for block in _ngrams(texts))

    def lists(self, texts: pa.Array) -> pa.ListArray:
        text_idx, feature_idx = self.find(texts)
        return to_list_array(feature_idx, np.bincount(text_idx, minlength=len(texts)))

    def _known(
        self, text_idx: np.ndarray, ngram: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        feature_idx = self._feature_of[ngram]
        matches = np.flatnonzero(feature_idx >= 0)
        return text_idx[matches], feature_idx[matches]


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) for all n-grams, grouped by starting block and n-gram size."""
    words = TokenizedTexts(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    chunk_offsets = [*words.starts[::BLOCK_CHARS], None]
    lowercased = (
        words.data[start:stop].decode("utf-8", "replace").lower()
        for start, stop in pairwise(chunk_offsets)
    )
    code_points = to_code_points("".join([" ", *lowercased, " " * NGRAM_SIZES.stop]))
    text_starts = np.flatnonzero(code_points == SPACE)[words.bounds]
    for start in range(0, text_starts[-1], BLOCK_CHARS):
        text_idx = parent_indices(
            np.diff(np.clip(text_starts, start, start + BLOCK_CHARS))
        )
        window = code_points[start : start + BLOCK_CHARS + NGRAM_SIZES.stop].astype(
            np.uint64
        )
        hashes = window[: len(text_idx)] * GOLDEN_RATIO_64
        in_one_word = np.ones(len(text_idx), dtype=bool)
        for size in range(2, NGRAM_SIZES.stop):
            next_chars = window[size - 1 :][: len(text_idx)]
            hashes ^= next_chars
            hashes *= GOLDEN_RATIO_64
            if size in NGRAM_SIZES:
                ngram_starts = np.flatnonzero(in_one_word)
                yield text_idx[ngram_starts], (
                    hashes[ngram_starts] >> 64 - HASH_BITS
                ).view(np.int64)
            in_one_word &= next_chars != SPACE


def _distinct_pairs(
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, value) pairs as two parallel arrays.

    Deduplicates incrementally so that a long text never buffers much more than one copy of each hash.
    """
    buffer = [np.zeros(0, dtype=np.int64)]
    for text_idx, value in blocks:
        buffer.append(text_idx << HASH_BITS | value)
        if len(buffer) * BLOCK_CHARS > 1 << HASH_BITS:
            buffer = [_distinct(buffer)]
    packed = _distinct(buffer)
    return packed >> HASH_BITS, packed & (1 << HASH_BITS) - 1


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[find_run_boundaries(values)[:-1]]


def _make_loss_function(examples: DataFrame, max_collected: int) -> LossFunction:
    """Return a function of `effects` that evaluates `_compute_loss_and_gradient` over all examples."""
    examples = checkpoint_df(examples).coalesce(
        examples.sparkSession.sparkContext.defaultParallelism
    )
    if examples.agg(F.sum(F.size("features"))).first()[0] <= max_collected:
        return partial(
            _compute_loss_and_gradient, examples.toArrow().sort_by("lot").to_batches()
        )

    def distributed_loss(effects: np.ndarray) -> tuple[float, np.ndarray]:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnBatch]:
            yield {"sums": [np.append(*_compute_loss_and_gradient(batches, effects))]}

        partition_sums = map_batches(
            examples, aggregate_partition, "sums array<double>"
        ).toArrow()["sums"]
        totals = sum(row.values.to_numpy() for row in partition_sums)
        return totals[0], totals[1:]

    return distributed_loss


def _compute_loss_and_gradient(
    batches: Iterable[pa.RecordBatch], effects: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the weighted cross-entropy and its gradient with respect to `effects`.

    `effects` holds each feature's contribution to the logit, followed by the bias.
    """
    loss, gradient = 0.0, np.zeros(len(effects))
    for batch in batches:
        feature_counts = batch["features"].value_lengths().to_numpy()
        for row_slice in iter_weighted_slices(feature_counts, BLOCK_FEATURES):
            block = batch[row_slice]
            row_idx = parent_indices(feature_counts[row_slice])
            targets = block["label"].to_numpy()
            weights = block["weight"].to_numpy()
            feature_idx = block["features"].flatten().to_numpy().astype(np.int64)
            logits = (
                np.bincount(row_idx, effects[feature_idx], len(block)) + effects[-1]
            )
            logit_gradients = weights * (sigmoid(logits) - targets)
            loss += np.sum(weights * (np.logaddexp(0, logits) - targets * logits))
            gradient += np.bincount(feature_idx, logit_gradients[row_idx], len(effects))
            gradient[-1] += logit_gradients.sum()
    return loss, gradient


def _compute_weighted_doc_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    """Yield each n-gram's weighted document frequency in a partition's clean and toxic texts."""
    counts = np.zeros(2 << HASH_BITS)
    for chunk in iter_text_chunks(batches):
        text_idx, ngram = _distinct_pairs(_ngrams(chunk["text"]))
        np.add.at(
            counts,
            2 * ngram + chunk["label"].to_numpy()[text_idx],
            chunk["weight"].to_numpy()[text_idx],
        )
    clean, toxic = counts[::2], counts[1::2]
    seen_ngrams = np.flatnonzero(np.logical_or(clean, toxic))
    yield {
        "ngram": seen_ngrams,
        "clean": clean[seen_ngrams],
        "toxic": toxic[seen_ngrams],
    }


def _select_discriminative_ngrams(
    examples: DataFrame, n_clean: float, n_toxic: float
) -> DataFrame:
    """Return each `ngram` associated with the label and its log-count `ratio`, ordered by descending chi-squared."""
    counts = checkpoint_df(
        map_batches(
            examples,
            _compute_weighted_doc_frequencies,
            "ngram int, clean double, toxic double",
        )
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic")))
    )
    clean = col("clean")
    toxic = col("toxic")
    n = float(n_clean + n_toxic)
    clean_total, toxic_total = counts.agg(
        F.sum(clean + SMOOTHING), F.sum(toxic + SMOOTHING)
    ).first()
    ratio = log((toxic + SMOOTHING) / toxic_total) - log(
        (clean + SMOOTHING) / clean_total
    )
    marginal_product = (clean + toxic) * (n - clean - toxic) * n_clean * n_toxic
    # Yates's correction prevents n-grams that occur in only one or two texts from appearing significant.
    corrected_diff = greatest(
        F.abs(toxic * n_clean - clean * n_toxic) - n / 2, lit(0.0)
    )
    chi_squared = try_divide(n * corrected_diff * corrected_diff, marginal_product)
    return (
        counts.filter(
            (chi_squared >= MIN_CHI_SQUARED) & (F.abs(ratio) >= MIN_LOG_COUNT_RATIO)
        )
        .orderBy(chi_squared.desc(), "ngram")
        .select("ngram", ratio.alias("ratio"))
    )
