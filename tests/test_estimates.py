"""Compare approximate results and samples with the exact values."""

import statistics
from collections import defaultdict

import pytest

from sectorpulse.analytics.distribution import sample_orders
from sectorpulse.plans import industries, sales
from sectorpulse.sources.snapshot import Snapshot
from tests.support import run_named_query, collect_sorted_rows


@pytest.fixture(params=["sample", "larger_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_customer_estimates_are_within_five_percent(spark, folder):
    exact_rows = run_named_query(folder, "exact_active_customers")
    estimates = collect_sorted_rows(
        industries.approx_industry_active_customers(spark, folder)
    )
    for estimate, exact in zip(estimates, sorted(exact_rows), strict=True):
        assert estimate[:2] == exact[:2]
        assert all(
            approx >= 1 and abs(approx - count) <= max(2, 0.05 * count)
            for approx, count in zip(estimate[2:], exact[2:])
        )


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    amounts_by_group = dict(run_named_query(folder, "amounts_by_industry_and_period"))
    rows = industries.approx_industry_amount_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in rows) == sorted(amounts_by_group)
    for row in rows:
        amounts = amounts_by_group[row[:2]]
        assert row.order_count == len(amounts) and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in amounts
            assert sum(amount <= estimate for amount in amounts) >= (
                quantile - 0.01
            ) * len(amounts)
            assert sum(amount < estimate for amount in amounts) <= (
                quantile + 0.01
            ) * len(amounts)


def test_stratified_samples_have_expected_size_weight_and_mean(spark, folder):
    populations = defaultdict(dict)
    samples = defaultdict(list)
    for industry, order_id, amount in run_named_query(folder, "orders_by_industry"):
        populations[industry][order_id] = amount
    for row in industries.sample_orders_by_industry(spark, folder).collect():
        assert row.amount == populations[row.industry][row.order_id]
        samples[row.industry].append(row)

    num_within_tolerance = 0
    for industry, amounts in populations.items():
        sampled_rows = samples[industry]
        assert (
            len({row.order_id for row in sampled_rows})
            == len(sampled_rows)
            == min(200, len(amounts))
        )
        assert {row.sample_weight for row in sampled_rows} == {
            len(amounts) / len(sampled_rows)
        }
        error = statistics.fmean(row.amount for row in sampled_rows) - statistics.fmean(
            amounts.values()
        )
        num_within_tolerance += abs(error) <= 0.22 * statistics.pstdev(amounts.values())
    assert num_within_tolerance >= 0.8 * len(populations)


def test_sample_is_independent_of_row_order_and_duplicates(spark, sample):
    orders_df = Snapshot(spark, sample)["live_orders"]
    customers_df = Snapshot(spark, sample)["customer_master"]
    sampled_rows = collect_sorted_rows(sample_orders(orders_df, customers_df))
    assert (
        collect_sorted_rows(
            sample_orders(orders_df.union(orders_df).repartition(5), customers_df)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(sample_orders(orders_df, customers_df, seed=1))
        != sampled_rows
    )


def test_similar_customers_have_perfect_precision_and_high_recall(spark, folder):
    exact_pairs = run_named_query(folder, "exact_similar_customers")
    approx_pairs = collect_sorted_rows(sales.approx_similar_customers(spark, folder))
    assert set(approx_pairs) <= set(exact_pairs)
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.9 * len(exact_pairs) > 0
