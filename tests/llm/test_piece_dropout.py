import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unhex, xxhash64
from sentencepiece import SentencePieceProcessor

from sectorpulse.llm.arrays import GOLDEN_RATIO_64, MIX_1, mix64
from sectorpulse.llm.piece_dropout import (
    decode_pieces,
    encode_and_decode,
    encode_pieces,
)
from sectorpulse.llm.piece_vocabulary import DEFAULT_MODEL, load_vocabulary
from sectorpulse.llm.queries import read_table, sentencepiece_dropout
from tests.llm.corpus import (
    assert_columns_unchanged,
    create_documents_df,
    generate_text,
)
from tests.support import collect_sorted_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "<s> <0x41> </s>",
    "\x00\t\r\n",
    "日本語 😀 ᚠ é",
]
EDGE_CASE_TEXTS += ["the" * 700, " " * 600, generate_text(1, 60_000)]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def model():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


def reference_encoding(model, vocabulary, text, key, dropout):
    """Encode with naive BPE-dropout, rebuilding the merge queue over the whole text after each merge."""
    pieces = list(enumerate("▁" + text.replace(" ", "▁")))

    def is_merge_dropped(start, left, right):
        merge = vocabulary.merges_of(
            np.array([model[left]]), np.array([model[right]])
        ).view(np.uint64)
        return (
            mix64(
                np.array([key + start]).view(np.uint64) * GOLDEN_RATIO_64
                + merge * MIX_1
            )
            >> 32
        )[0] < dropout * 2**32

    while True:
        candidates = [
            (model[left + right], i)
            for i, ((_, left), (_, right)) in enumerate(zip(pieces, pieces[1:]))
        ]
        merge_queue = sorted(
            (-model.get_score(piece), i)
            for piece, i in candidates
            if piece != model.unk_id()
        )
        merge_idx = next(
            (
                i
                for _, i in merge_queue
                if not is_merge_dropped(*pieces[i], pieces[i + 1][1])
            ),
            None,
        )
        if merge_idx is None:
            return [model[piece] for _, piece in pieces]
        pieces[merge_idx : merge_idx + 2] = [
            (pieces[merge_idx][0], pieces[merge_idx][1] + pieces[merge_idx + 1][1])
        ]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, sample, vocabulary, model
):
    docs = read_table(spark, sample, "documents").select("doc_id", "text")
    docs = docs.union(
        create_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))).select(
            "doc_id", "text"
        )
    )
    for row in encode_pieces(docs, vocabulary, dropout=0).collect():
        assert row.token_ids == model.encode(row.text)


def test_dropout_matches_reference_encoding(spark, vocabulary, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["inter", "nation", "al", "the", " ", "   ", "é"], k=12))
        for _ in range(40)
    ]
    docs = create_documents_df(
        spark, list(enumerate([*texts, "there" * 70, " " * 300]))
    )
    encoded_df = encode_pieces(docs, vocabulary, 0.3, seed=5).withColumn(
        "key", xxhash64(lit(5), "doc_id", "text")
    )
    for row in encoded_df.collect():
        assert row.token_ids == reference_encoding(
            model, vocabulary, row.text, row.key, 0.3
        )


def test_encoding_depends_on_seed_doc_id_and_position_but_not_partitioning(
    spark, vocabulary
):
    docs = create_documents_df(
        spark, [(doc_id, "international cooperation " * 60) for doc_id in (1, 2)]
    )

    def collect_token_ids(df=docs, **options):
        return [
            tuple(row[1])
            for row in collect_sorted_rows(
                encode_pieces(df, vocabulary, **options), "doc_id", "token_ids"
            )
        ]

    assert (
        collect_token_ids() == collect_token_ids(docs.repartition(5))
        and len({*collect_token_ids(), *collect_token_ids(seed=1)}) == 4
    )
    lengths = [
        len(collect_token_ids(dropout=dropout)[0]) for dropout in (0, 0.1, 0.5, 1)
    ]
    assert (
        lengths == sorted(set(lengths))
        and lengths[-1] == 26 * 60 + 1
        and len(set(collect_token_ids()[0])) > 10
    )


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_edge_case_texts_round_trip(spark, vocabulary, model, dropout):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a ▁mark▁"),
        (20, None),
        (21, "twice the same"),
        (21, "twice the same"),
    ]
    docs = create_documents_df(spark, rows)
    decoded_df = decode_pieces(
        encode_pieces(docs.withColumn("token_ids", lit("own")), vocabulary, dropout),
        vocabulary,
    )
    results = decoded_df.collect()
    assert [row.decoded for row in results] == [text for _, text in rows]
    assert all(model.decode(row.token_ids) == row.text for row in results if row.text)
    assert (
        results[0].token_ids == []
        and results[-3].token_ids is None
        and results[-2] == results[-1]
    )
    assert encode_and_decode(docs, vocabulary, dropout).collect() == results
    assert_columns_unchanged(decoded_df.drop("token_ids", "decoded"), docs)


def test_invalid_utf8_round_trips(spark, vocabulary):
    # The text is deliberately corrupted.
    docs = spark.range(1).select(
        col("id").alias("doc_id"), unhex(lit("61FF62E282")).cast("string").alias("text")
    )
    decoded_df = decode_pieces(encode_pieces(docs, vocabulary), vocabulary)
    assert decoded_df.select(F.hex("decoded")).first()[0] == "61FF62E282"


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, model):
    encoded_df = spark.createDataFrame(
        [([1, *model.encode("hi"), None, -1, 10**6, 0, 2],)], "token_ids array<int>"
    )
    assert decode_pieces(encoded_df, vocabulary).first().decoded == "hi" + "\ufffd" * 4


def test_query_is_lossless_and_empty_input_stays_empty(spark, sample, vocabulary):
    n_docs = read_table(spark, sample, "documents").count()
    assert collect_sorted_rows(
        sentencepiece_dropout(spark, sample).groupBy("lossless").count()
    ) == [(True, n_docs)]
    assert (
        decode_pieces(
            encode_pieces(create_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
