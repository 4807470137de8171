import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from sectorpulse.llm import queries
from sectorpulse.llm.quality import (
    fit_mlp,
    fit_temperature,
    learn_word_vectors,
    quality_score,
    train_quality,
)
from sectorpulse.llm.toxicity import drop_toxic, toxicity_score, train_toxicity
from sectorpulse.llm.training import sample_labelled_texts, sigmoid
from tests.llm.corpus import (
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

parametrize_classifiers = pytest.mark.parametrize(
    "train, score",
    [(train_quality, quality_score), (train_toxicity, toxicity_score)],
    ids=["quality", "toxicity"],
)
# Synthetic placeholder for a toxic word.
TOXIC_WORD = "snorflewump"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)


def collect_scores(docs, score, model):
    return [row[0] for row in docs.select(score(col("text"), model)).collect()]


@pytest.mark.parametrize(
    "query, label, fold",
    [
        (queries.quality_classifier, "quality", (5, 0)),
        (queries.toxicity, "toxic", (4, 2)),
    ],
)
def test_held_out_accuracy_and_calibration(spark, larger_sample, query, label, fold):
    labels_by_id = {
        row.doc_id: row
        for row in queries.read_table(spark, larger_sample, "labels").collect()
    }
    rows = query(spark, larger_sample).collect()
    assert len(rows) == queries.read_table(spark, larger_sample, "documents").count()
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % fold[0] == fold[1])
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    held_out = [
        (labels_by_id[row.doc_id], row)
        for row in rows
        if row.held_out and row.doc_id in labels_by_id
    ]
    assert (
        np.mean([label_row[label] == row.predicted for label_row, row in held_out])
        >= 0.98
    )

    # Exclude low-quality texts labelled toxic: half no longer contain a toxic word, so no classifier could detect them.
    evaluable = [
        (label_row, row)
        for label_row, row in held_out
        if label == "quality" or label_row.quality or not label_row.toxic
    ]
    results = np.array(
        [(label_row[label], row.predicted, row.score) for label_row, row in evaluable]
    )
    # Only about 100 toxic texts are held out, so their recall has a standard error of two percentage points.
    for class_label, min_recall in (
        (0, 0.95),
        (1, 0.95 if label == "quality" else 0.9),
    ):
        assert (
            np.mean(results[results[:, 0] == class_label, 1] == class_label)
            >= min_recall
        )
    assert np.mean((results[:, 0] - results[:, 2]) ** 2) < 0.01


@pytest.mark.parametrize("label", ["quality", "toxic"])
def test_held_out_labels_are_excluded_from_training(spark, sample, label):
    modulus, remainder = queries.HOLDOUT_FOLDS[label]
    all_labels = collect_sorted_rows(
        queries.read_table(spark, sample, "labels"), "doc_id", label
    )
    expected = [
        row
        for row in all_labels
        if zlib.crc32(str(row[0]).encode()) % modulus != remainder
    ]
    assert (
        collect_sorted_rows(queries.read_training_labels(spark, sample, label))
        == expected
    )


def test_sampling_limits_size_and_handles_conflicting_or_invalid_labels(spark):
    rows = [
        (1, "a"),
        (1, "b"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (None, "d"),
        (5, "e"),
        (6, "f"),
        (7, ""),
    ]
    labels_df = labels(
        spark,
        [
            (1, 0),
            (1, 1),
            (2, 0),
            (3, 1),
            (4, 1),
            (None, 1),
            (5, None),
            (6, 7),
            (7, 0),
            (8, 1),
        ],
    )
    examples = sample_labelled_texts(
        create_documents_df(spark, rows), labels_df
    ).collect()
    assert sorted((bytes(row.text), row.label) for row in examples) == [
        (b"", 0),
        (b"a", 1),
        (b"c", 1),
    ]
    large_df = create_documents_df(spark, [(i, str(i)) for i in range(1000)])
    assert (
        sample_labelled_texts(
            large_df, labels(spark, [(i, i % 2) for i in range(5000)]), 50
        ).count()
        == 50
    )


@parametrize_classifiers
def test_scores_handle_edge_cases_and_depend_only_on_text(spark, train, score):
    rows = [
        (i, generate_text(i, 30) + f" {TOXIC_WORD}!!" * 9 * (i % 2)) for i in range(80)
    ]
    rows += [
        (None, None),
        (80, ""),
        (81, " \n"),
        (82, generate_text(1, 60_000)),
        (None, rows[1][1]),
        rows[1],
    ]
    docs = create_documents_df(spark, rows)
    labels_df = labels(spark, [(i, i % 2) for i in range(80)])
    scores = collect_scores(docs, score, train(docs, labels_df))
    assert [value >= 0.5 for value in scores[:80]] == [i % 2 for i in range(80)]
    assert (
        scores[80] == scores[81] == scores[82] and scores[1] == scores[84] == scores[85]
    )
    assert all(0 <= value <= 1 for value in scores)
    assert collect_scores(
        docs, score, train(docs.repartition(5), labels_df)
    ) == pytest.approx(scores, abs=1e-9)


@parametrize_classifiers
def test_handles_insufficient_labels_and_empty_input(spark, train, score):
    docs = create_documents_df(spark, [(1, "some text"), (2, "other words")])
    for label_rows, expected in (([], 0.0), ([(1, 0)], 0.0), ([(1, 1)], 1.0)):
        assert (
            collect_scores(docs, score, train(docs, labels(spark, label_rows)))
            == [expected] * 2
        )
    assert all(
        0 < value < 1
        for value in collect_scores(
            docs, score, train(docs, labels(spark, [(1, 0), (2, 1)]))
        )
    )
    empty_df = create_documents_df(spark, [])
    assert (
        collect_scores(empty_df, score, train(empty_df, labels(spark, [(1, 1)]))) == []
    )


def test_detects_toxic_word_at_end_of_long_text(spark):
    train_df = create_documents_df(
        spark,
        [
            (i, generate_text(i, 40) + f" {TOXIC_WORD}" * (i % 4 == 0))
            for i in range(200)
        ],
    )
    model = train_toxicity(
        train_df, labels(spark, [(i, int(i % 4 == 0)) for i in range(200)])
    )
    long_text = generate_text(999, 60_000)
    docs = create_documents_df(
        spark,
        [
            (1, long_text),
            (2, f"{long_text}, {TOXIC_WORD.upper()}."),
            (3, None),
            (4, f"{TOXIC_WORD}s"),
        ],
    )
    assert collect_sorted_rows(drop_toxic(docs, model), "doc_id") == [(1,), (3,)]
    assert_columns_unchanged(drop_toxic(docs, model), docs)


@pytest.mark.parametrize("group_label", [0, 1])
def test_near_duplicate_training_examples_do_not_displace_toxic_features(
    spark, group_label
):
    # Both the template words and the toxic words are synthetic strings of random letters.
    rng = random.Random(0)
    template = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(1000)]
    toxic_words = ["".join(rng.choices("qrstuvxyz", k=12)) for _ in range(5)]
    texts = [
        generate_text(i, 40) + f" {toxic_words[i % 5]}" * (i % 4 == 0)
        for i in range(600)
    ]
    near_duplicates = [
        " ".join(word for word in template if rng.random() > 0.03) for _ in range(200)
    ]
    docs = create_documents_df(spark, list(enumerate(texts[:400] + near_duplicates)))
    model = train_toxicity(
        docs,
        labels(
            spark,
            [(i, int(i % 4 == 0) if i < 400 else group_label) for i in range(600)],
        ),
    )
    held_out_df = create_documents_df(spark, list(enumerate(texts))[400:])
    assert collect_sorted_rows(drop_toxic(held_out_df, model), "doc_id") == [
        (i,) for i in range(400, 600) if i % 4
    ]


def test_frequent_ngrams_are_retained_and_distributed_training_matches_local(spark):
    # The words are synthetic strings of random letters. Their n-grams occur nearly four million times.
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnop", k=12)) for _ in range(800)]
    texts = [" ".join(rng.sample(words[i % 2 :: 2], 200)) for i in range(500)]
    docs = create_documents_df(spark, list(enumerate(texts)))
    labels_df = labels(spark, [(i, i % 2) for i in range(500)])
    local_model = train_toxicity(docs, labels_df)
    assert len(local_model.ngrams) == 30_000
    distributed_model = train_toxicity(docs, labels_df, max_collected=0)
    assert distributed_model.ngrams.tolist() == local_model.ngrams.tolist()
    assert [*distributed_model.weights, distributed_model.bias] == pytest.approx(
        [*local_model.weights, local_model.bias], abs=1e-7
    )


def test_words_with_same_neighbours_get_same_context_vector(spark):
    vectors = learn_word_vectors(
        create_documents_df(
            spark, list(enumerate(["the cat sat", "the dog sat", "sat mat the"]))
        )
    )
    cat, dog, mat = vectors.pool(pa.array([b"cat", b"dog", b"mat"]))[
        :, : vectors.contexts.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ mat) < 0.5


def test_mlp_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).standard_normal((1500, 2))
    targets = (points[:, 0] * points[:, 1] > 0).astype(int)
    network = fit_mlp(points[:1000], targets[:1000])
    assert np.mean((network.logits(points[1000:]) > 0) == targets[1000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.05)
