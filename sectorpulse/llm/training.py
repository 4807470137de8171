"""Training utilities shared by both classifiers: bounded sampling of labelled texts and an L-BFGS optimiser."""

import warnings
from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from sectorpulse.llm.frames import checkpoint_df

MAX_EXAMPLES = 20_000
SAMPLE_KEY_RANGE = 1 << 40

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample at most `max_examples` distinct labelled texts by a hash of the document id.

    Returns the binary `text`, its `label` and a pseudo-random key, `lot`. `labels` must have `doc_id` and `label`.
    Rows with a null id or text, or a label other than 0 or 1, are ignored. Conflicting labels for the same id or text
    resolve to 1. If an id has several texts, the lexicographically smallest is used.
    """
    labelled_ids = checkpoint_df(
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("lot", pmod(xxhash64("doc_id"), lit(SAMPLE_KEY_RANGE)))
    )
    # Downsample first, so the exact limit sorts about twice the sample size instead of all labels.
    fraction = min(1.0, (2 * max_examples + 100) / max(labelled_ids.count(), 1))
    sampled_ids = (
        labelled_ids.filter(col("lot") < fraction * SAMPLE_KEY_RANGE)
        .orderBy("lot", "doc_id")
        .limit(max_examples)
    )
    return checkpoint_df(
        docs.select("doc_id", col("text").cast("binary").alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .filter(col("text").isNotNull())
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("lot", pmod(xxhash64("text"), lit(SAMPLE_KEY_RANGE)))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def log_loss(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the total cross-entropy and its gradient with respect to the logits."""
    return (
        float(np.sum(np.logaddexp(0, logits) - targets * logits)),
        sigmoid(logits) - targets,
    )


def minimise(
    loss_fn: LossFunction,
    initial_params: np.ndarray,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
) -> np.ndarray:
    """Run L-BFGS until the relative improvement over five steps is within `tolerance`. Warn if `max_steps` is hit."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history = deque(maxlen=10)
    recent_losses = deque([loss], maxlen=6)
    for _ in range(max_steps):
        direction = -_apply_inverse_hessian(gradient, history)
        step_size = 1.0
        while (trial := loss_fn(params + step_size * direction))[
            0
        ] > loss + 1e-4 * step_size * (gradient @ direction):
            if (step_size := step_size / 2) < 1e-12:
                return params
        param_delta = step_size * direction
        grad_delta = trial[1] - gradient
        if param_delta @ grad_delta > 1e-12:
            history.append((param_delta, grad_delta))
        params, (loss, gradient) = params + param_delta, trial
        recent_losses.append(loss)
        if len(recent_losses) == recent_losses.maxlen and recent_losses[
            0
        ] - loss <= tolerance * max(abs(loss), 1.0):
            return params
    warnings.warn(f"The fit had not converged after {max_steps} steps.", stacklevel=2)
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(float(np.linalg.norm(gradient)), 1.0)
    result, alphas = gradient.copy(), []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ result / (param_delta @ grad_delta))
        result -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    result *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        result += (
            alpha - grad_delta @ result / (param_delta @ grad_delta)
        ) * param_delta
    return result
