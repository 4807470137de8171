"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest

from sectorpulse.plans import industries, loading, quality
from tests.support import (
    assert_same_rows,
    make_order_json,
    collect_sorted_rows,
    write_snapshot,
)

NOW = datetime(2024, 5, 15, 12)
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
CUSTOMERS = [
    ("g", "G", ["Glass"]),
    ("gm", "GM", ["Glass", "Mining", "Glass"]),
    ("plain", "P", []),
]


def make_order(order_id, customer_id, amount, age, lines=(), delay=timedelta(0)):
    order_lines = [dict(zip(("product_id", "volume", "price"), line)) for line in lines]
    return order_id, customer_id, order_lines, amount, NOW - age, NOW - age + delay


@pytest.fixture
def check(spark, tmp_path):
    def assert_plan_output(plan, expected, **tables):
        assert_same_rows(
            collect_sorted_rows(
                plan(
                    spark, write_snapshot(tmp_path, customer_master=CUSTOMERS, **tables)
                )
            ),
            expected,
        )

    return assert_plan_output


def test_late_order_affects_replay_only_after_arrival(check):
    orders = [
        make_order("old", "gm", 10.0, 3 * DAY, delay=3 * DAY - 2 * HOUR),
        make_order("new", "gm", 20.0, 2 * HOUR),
        make_order("late", "g", 70.0, 4 * DAY, delay=4 * DAY - HOUR / 2),
        make_order("last", "plain", 1.0, 0 * HOUR),
    ]
    before_arrival = [
        (NOW - n * HOUR, *row)
        for n in (2, 1)
        for row in ((1, "Glass", 1.0), (2, "Mining", 1.0))
    ]
    after_arrival = [(NOW, 1, "Mining", 1.0), (NOW, 2, "Glass", -0.5)]
    check(
        industries.replay_hourly_top_3,
        before_arrival + after_arrival,
        live_orders=orders,
    )


def test_price_and_volume_effects_include_only_products_sold_in_both_periods(check):
    orders = [
        make_order(
            "old",
            "g",
            0.0,
            5 * DAY,
            [("salt", 30, 2.0), ("wax", 10, 2.0), ("wax", 20, 5.0), ("gone", 9, 9.0)],
        ),
        make_order(
            "new",
            "g",
            0.0,
            0 * DAY,
            [("salt", 4, 3.0), ("wax", 1, 6.0), ("fresh", 9, 9.0), ("salt", 0, 99.0)],
        ),
    ]
    # Baseline revenue is 60 + 120 over 30 days; recent volumes at baseline prices give 4 * 2 + 1 * 4.
    check(
        industries.industry_price_volume_effects,
        [("Glass", 2, 18.0, 6.0, 12.0, 1.5, 2.0)],
        live_orders=orders,
    )


def test_allocated_revenue_reconciles_at_every_grain(check):
    orders = [
        make_order("a", "gm", 10.0, DAY),
        make_order("b", "g", 2.0, 20 * DAY),
        make_order("c", None, 1.0, DAY),
    ] * 2
    expected = [
        ("month_industry", "2024-04", "Glass", 2.0, 1),
        ("month_industry", "2024-05", "Glass", 5.0, 1),
        ("month_industry", "2024-05", "Mining", 5.0, 1),
        ("month_industry", "2024-05", "", 1.0, 1),
        ("month", "2024-04", "*", 2.0, 1),
        ("month", "2024-05", "*", 11.0, 2),
        ("industry", "*", "Glass", 7.0, 2),
        ("industry", "*", "Mining", 5.0, 1),
        ("industry", "*", "", 1.0, 1),
        ("total", "*", "*", 13.0, 3),
    ]
    check(industries.industry_revenue_allocated, expected, live_orders=orders)


def test_contributions_sum_to_change_in_mean(check):
    orders = [
        make_order("a", "g", 10.0, 2 * DAY),
        make_order("b", "gm", 30.0, 2 * DAY),
        make_order("c", "g", 12.0, 0 * DAY),
    ]
    # The mean for Glass falls from 20 to 12, and Mining has no recent orders.
    expected = [
        ("Glass", 1, "gm", 0.0, 30.0, -15.0),
        ("Glass", 2, "g", 12.0, 10.0, 7.0),
    ]
    check(industries.industry_change_drivers, expected, live_orders=orders)


def test_quality_scorecard_counts_each_order_once_per_rule(check):
    orders = [
        make_order("clean", "g", 4.004, HOUR, [("salt", 2, 2.0)]),
        make_order("no amount", "g", None, HOUR, [("salt", 2, 2.0)]),
        make_order("strangers", "who", 2.0, HOUR, [("what", 1, 1.0), ("else", 1, 1.0)]),
        make_order("too much", "g", 1.0, HOUR, [("salt", 101, 1.0)]),
        make_order("no lines", "g", 0.0, DAY),
    ]
    expected = [
        (date(2024, 5, 14), 1, 0, 0, 0, 1, 0, 0),
        (date(2024, 5, 15), 4, 1, 1, 1, 1, 1, 1),
    ]
    check(
        quality.order_quality_by_day,
        expected,
        live_orders=orders * 2,
        product_catalog=[("salt", "Salt", 2.0)],
    )


def test_weekday_change_ignores_other_weekdays(check):
    amounts = {0: 30.0, 1: 1000.0, 7: 50.0, 28: 30.0, 35: 1000.0}
    orders = [
        make_order(str(days_ago), "g", amount, days_ago * DAY)
        for days_ago, amount in amounts.items()
    ]
    check(
        industries.industry_weekday_change,
        [("Glass", 30.0, 20.0, 0.5, 1, 0.5, 1.0)],
        live_orders=orders,
    )


def test_reverted_price_starts_new_version(check):
    records = [
        (n, "p", "Salt", price, "f", NOW + n * DAY)
        for n, price in enumerate(["2", "2.0", "3", "junk", "2"])
    ]
    expected = [
        ("p", 1, 2.0, NOW, NOW + 2 * DAY),
        ("p", 2, 3.0, NOW + 2 * DAY, NOW + 4 * DAY),
        ("p", 3, 2.0, NOW + 4 * DAY, None),
    ]
    check(loading.product_price_history, expected, raw_products=records)


def test_every_message_has_one_outcome(check):
    a, b = (make_order_json(order_id, NOW.isoformat()).encode() for order_id in "ab")
    messages = [
        (0, 1, NOW - DAY, a),
        (0, 2, NOW - DAY, b[:-1]),
        (0, 3, NOW, a),
        (1, 1, NOW, b),
        (1, 2, NOW, None),
    ]
    expected = [(date(2024, 5, 14), 2, 1, 0, 1), (date(2024, 5, 15), 3, 1, 1, 1)]
    check(quality.message_outcomes_by_day, expected, order_messages=messages)


def test_schema_drift_detects_type_changes_and_deeply_nested_fields(check):
    payloads = [
        b'{"amount": 1}',
        b'{"amount": "1", "x": [[[[[null, null]]]]]}',
        b"[1]",
        b"{} x",
        None,
    ]
    messages = [
        (0, 0, NOW - DAY, payloads[0]),
        *((1, n, NOW, payload) for n, payload in enumerate(payloads)),
    ]
    today = NOW.date()
    expected = [
        (date(2024, 5, 14), "$.amount", "number", 1, 1, 1.0, True, True),
        (today, "$.amount", "number", 1, 1, 0.5, False, True),
        (today, "$.amount", "string", 1, 1, 0.5, True, True),
        *(
            (today, "$.x" + "[]" * depth, "array", 1, 1, 0.5, True, False)
            for depth in range(5)
        ),
        (today, "$.x" + "[]" * 5, "null", 2, 1, 0.5, True, False),
    ]
    check(quality.order_schema_drift, expected, order_messages=messages)
