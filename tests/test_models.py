"""Evaluate the models on held-out data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from sectorpulse import schemas
from sectorpulse.analytics.periods import get_latest_arrival_time
from sectorpulse.functions.times import moment
from sectorpulse.models import unusual
from sectorpulse.models.affinity import predict_industries
from sectorpulse.models.forecast import daily_order_counts, forecast
from sectorpulse.models.lapse import predict_lapse
from sectorpulse.models.recommend import top_k_by_weighted_score
from sectorpulse.models.unusual import score_orders
from sectorpulse.operators import joins
from sectorpulse.plans import models
from sectorpulse.sources.snapshot import Snapshot
from tests.bulk_data import generate_bulk_tables
from tests.support import (
    assert_same_rows,
    query_snapshot,
    run_named_query,
    collect_sorted_rows,
    settings,
    get_shuffle_bytes,
    write_snapshot,
)

ORDER_LINES_SQL = "(SELECT customer_id, unnest(order_lines, recursive := true) FROM (SELECT DISTINCT * FROM live_orders))"
MOST_COMMON_PURCHASE_SQL = f"SELECT customer_id, product_id, median(price) FROM {ORDER_LINES_SQL} GROUP BY ALL ORDER BY count(*) DESC"
UNSOLD_LIST_PRICES_SQL = f"SELECT product_id, price FROM product_catalog ANTI JOIN {ORDER_LINES_SQL} USING (product_id)"


@pytest.fixture(params=["sample", "larger_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def has_patterns(folder, awkward):
    """Return False for the edge-case dataset: it is random, so only the output structure can be checked."""
    return folder != awkward


def test_forecast_outperforms_mean_baseline(spark, folder, has_patterns):
    result = models.forecast_industry_orders(spark, folder)
    expected = run_named_query(folder, "actual_and_flat_orders")
    rows = result.collect()
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.predicted_orders < math.inf for row in rows)
    if has_patterns:
        model_error, baseline_error = (
            sum(abs(row[name] - row.actual_orders) for row in rows)
            for name in result.columns[:2:-1]
        )
        assert model_error <= 0.9 * baseline_error


def test_forecast_ignores_orders_after_cutoff(spark, sample):
    tables = Snapshot(spark, sample)
    first_day = datetime(2024, 4, 20).date()
    daily_df = daily_order_counts(tables["live_orders"], tables["customer_master"])
    train_df = daily_df.filter(col("order_date") < first_day)
    assert_same_rows(
        collect_sorted_rows(forecast(daily_df, first_day)),
        collect_sorted_rows(forecast(train_df, first_day)),
    )


def test_forecast_uses_full_history(spark):
    first_day = datetime(2024, 5, 6).date()
    rows = [
        ("Glass", first_day - timedelta(days=age), 10 if age <= 35 else 30)
        for age in range(1, 365)
    ]
    daily_df = spark.createDataFrame(
        rows, "industry string, order_date date, orders bigint"
    )
    assert_same_rows(
        collect_sorted_rows(forecast(daily_df, first_day), "predicted_orders"),
        [(30.0,)] * 7,
    )


def test_industry_prediction_halves_majority_class_error(spark, folder, has_patterns):
    labels = dict(run_named_query(folder, "labels_of_buyers"))
    label_counts = Counter(
        label for industries in labels.values() for label in industries
    )
    rows = models.predict_customer_industry(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (key, bool(industries)) for key, industries in labels.items()
    )
    assert all(
        row.predicted_industry in label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    if has_patterns:
        labelled = [row for row in rows if row.is_labelled]
        error_count = sum(
            row.predicted_industry not in labels[row.customer_id] for row in labelled
        )
        assert error_count <= (len(labelled) - max(label_counts.values())) / 2


def test_industry_prediction_does_not_leak_own_labels(spark, sample):
    orders = Snapshot(spark, sample)["live_orders"]
    customers = Snapshot(spark, sample)["customer_master"]
    before = (
        predict_industries(orders, customers)
        .filter("is_labelled")
        .orderBy("confidence")
        .first()
    )
    is_target = col("customer_id") == before.customer_id
    modified_labels = when(is_target, lit(["Unheard of", "Mining"])).otherwise(
        col("specialized_industries")
    )
    after = predict_industries(
        orders, customers.withColumn("specialized_industries", modified_labels)
    ).filter(is_target)
    assert_same_rows(collect_sorted_rows(after), [tuple(before)])


def test_industry_prediction_uses_leave_one_out_mode_without_shared_products(spark):
    labels = {"a": ["Glass"], "b": ["Mining"], "c": []}
    customers = spark.createDataFrame(
        [(key, key, industries) for key, industries in labels.items()], schemas.CUSTOMER
    )
    orders = spark.createDataFrame(
        [(key, key, [(key, 1, 1.0)], 1.0, None, None) for key in labels],
        schemas.LIVE_ORDER,
    )
    predicted = [
        row[2] for row in collect_sorted_rows(predict_industries(orders, customers))
    ]
    assert predicted == ["Mining", "Glass", "Glass"]
    predicted = [
        row[2]
        for row in collect_sorted_rows(
            predict_industries(orders, customers.filter("customer_id = 'a'"))
        )
    ]
    assert predicted == [None, "Glass", "Glass"]


def test_segmentation_converges_to_compact_clusters(spark, folder, has_patterns):
    rows = models.segment_customers(spark, folder).collect()
    expected = run_named_query(folder, "customer_order_figures")
    assert_same_rows([row[:4] for row in rows], expected)
    segments = np.array([row.segment_no for row in rows])
    assert set(segments) == set(range(5))
    if has_patterns:
        features = np.log([row[1:4] for row in rows])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment_no].mean(axis=0) for segment_no in range(5)]
        )
        assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (
            features**2
        ).sum()
        assert (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            == segments
        ).mean() >= 0.95


def test_lapsed_customers_score_higher(spark, folder, has_patterns):
    rows = models.predict_customer_lapse(spark, folder).collect()
    expected = run_named_query(folder, "lapse_outcomes")
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.lapse_score <= 1 for row in rows)
    if has_patterns:
        lapsed, retained = (
            np.array([row.lapse_score for row in rows if row.lapsed == flag])
            for flag in (True, False)
        )
        assert (np.sign(lapsed[:, None] - retained).mean() + 1) / 2 >= 0.7


def test_lapse_scores_ignore_orders_after_cutoff(spark, sample):
    orders = Snapshot(spark, sample)["live_orders"]
    cutoff = get_latest_arrival_time(orders) - timedelta(days=14)
    full_scores, truncated_scores = (
        dict(
            collect_sorted_rows(predict_lapse(df, cutoff), "customer_id", "lapse_score")
        )
        for df in (orders, orders.filter(col("enqueued_at") <= moment(cutoff)))
    )
    assert full_scores == pytest.approx(truncated_scores, abs=1e-6)


@pytest.mark.parametrize(
    "plan", [models.predict_customer_lapse, models.segment_customers]
)
def test_models_run_in_session_with_observed_metrics(spark, awkward, plan):
    spark.range(1).observe(Observation(), count("*")).collect()
    assert plan(spark, awkward).collect()


def test_recommendations_exclude_past_purchases_and_outperform_popularity_baseline(
    spark, folder, has_patterns
):
    train = defaultdict(set)
    holdout = defaultdict(set)
    recommendations = defaultdict(dict)
    for customer, product, is_past in run_named_query(
        folder, "past_and_later_purchases"
    ):
        (train if is_past else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    for customer, rank_no, product in models.recommend_products(
        spark, folder
    ).collect():
        recommendations[customer][product] = rank_no

    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [product for product in bestsellers if product not in purchased]
        assert sorted(recommendations[customer].values()) == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert set(recommendations[customer]) <= set(candidates)
        hits += len(holdout[customer].intersection(recommendations[customer]))
        baseline_hits += len(holdout[customer].intersection(candidates[:10]))
    assert hits > baseline_hits or not has_patterns


def test_top_k_by_weighted_score_matches_brute_force(spark, tiny_slices):
    rng = random.Random(3)
    industries = ["", *"abcdef"]
    k = 3
    shares = {
        (industry, f"{industry}{n}"): rng.uniform(0.02, 0.03)
        for industry in industries
        for n in range(25)
    }
    shares |= {
        (industry, f"p{n}"): rng.random() ** 6 / 40
        for industry in industries
        for n in range(25)
    }
    shares |= {
        ("", product): shares.get(("", product), 1e-4) for _, product in list(shares)
    }
    shares |= {(industry, "all-rounder"): 0.019 for industry in industries}
    products = sorted({product for _, product in shares})
    affinities = {
        f"c{n}": {i: rng.random() ** 4 for i in ["", *rng.sample(industries, n % 7)]}
        for n in range(40)
    }
    purchased = {
        c: set(rng.sample(products, rng.choice([1, 9, 150, len(products) - 2])))
        for c in affinities
    }
    affinities["even"], purchased["even"] = dict.fromkeys(industries, 0.1), set()

    expected = []
    for customer, weights in affinities.items():
        candidates = set(products) - purchased[customer]
        scores = {
            p: sum(w * shares.get((i, p), 0) for i, w in weights.items())
            for p in candidates
        }
        expected += [
            (customer, *entry)
            for entry in enumerate(sorted(scores, key=lambda p: (-scores[p], p))[:k], 1)
        ]
    weight_rows = [
        (customer, *entry)
        for customer in affinities
        for entry in affinities[customer].items()
    ]
    result = top_k_by_weighted_score(
        spark.createDataFrame(weight_rows, ["customer_id", "industry", "weight"]),
        spark.createDataFrame(
            [(*key, share) for key, share in shares.items()],
            ["industry", "product_id", "share"],
        ),
        spark.createDataFrame(
            [(c, product) for c in purchased for product in purchased[c]],
            ["customer_id", "product_id"],
        ),
        k,
    )
    assert ("even", 1, "all-rounder") in expected and collect_sorted_rows(
        result
    ) == sorted(expected)


def test_orders_with_products_have_finite_scores(spark, awkward):
    rows = models.score_unusual_orders(spark, awkward).collect()
    expected = run_named_query(awkward, "orders_with_products")
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= score < math.inf for row in rows for score in row[2:6])


def test_scoring_shuffles_less_than_repartitioning_orders(spark, tmp_path):
    folder = write_snapshot(tmp_path, **generate_bulk_tables())
    initial_bytes = get_shuffle_bytes(spark)
    Snapshot(spark, folder)["live_orders"].repartition("order_id").write.format(
        "noop"
    ).mode("append").save()
    bytes_before_scoring = get_shuffle_bytes(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert len(models.score_unusual_orders(spark, folder).collect()) == 6000
    assert (
        get_shuffle_bytes(spark) - bytes_before_scoring
        < bytes_before_scoring - initial_bytes
    )


def test_order_lines_are_shuffled_from_small_input_splits(spark, awkward, watch_splits):
    tables = Snapshot(spark, awkward)
    orders, splits = watch_splits(unusual, tables["live_orders"])
    score_orders(orders, tables["customer_master"], tables["product_catalog"])
    assert splits["is_first"] == 6
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_tiling_skewed_customers_preserves_scores(spark, awkward, monkeypatch):
    expected = collect_sorted_rows(models.score_unusual_orders(spark, awkward))
    monkeypatch.setattr(unusual, "LINES_PER_TILE", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        collect_sorted_rows(models.score_unusual_orders(spark, awkward)), expected
    )


def test_injected_anomalies_rank_high_with_expected_reason(spark, sample):
    tables = Snapshot(spark, sample)
    customer, product, price = query_snapshot(sample, MOST_COMMON_PURCHASE_SQL)[1][0]
    unsold = [
        (product_id, 50, list_price)
        for product_id, list_price in query_snapshot(sample, UNSOLD_LIST_PRICES_SQL)[1]
    ]
    anomalies = {
        "mix": sorted(unsold)[:6],
        "volume": [(product, 5000, price)],
        "price": [(product, 50, price * 40)],
    }
    rows = [
        (reason, customer, lines, None, None, None)
        for reason, lines in anomalies.items()
    ]
    orders = tables["live_orders"].union(
        spark.createDataFrame(rows, schemas.LIVE_ORDER)
    )

    scores = score_orders(
        orders, tables["customer_master"], tables["product_catalog"]
    ).collect()
    top = sorted(scores, key=lambda row: -row.unusual_score)[: len(scores) // 20]
    assert {
        row.order_id: row.main_reason for row in top if row.order_id in anomalies
    } == {name: name for name in anomalies}


@pytest.mark.parametrize(
    "plan",
    [
        models.segment_customers,
        models.predict_customer_lapse,
        models.score_unusual_orders,
    ],
)
def test_models_handle_single_customer(spark, tmp_path, plan):
    line = {"product_id": "p", "volume": 1, "price": 1.0}
    times = (datetime(2024, 1, 1), datetime(2024, 3, 1))
    folder = write_snapshot(
        tmp_path,
        live_orders=[(str(time), "c", [line], 1.0, time, time) for time in times],
    )
    assert {row.customer_id for row in plan(spark, folder).collect()} == {"c"}
