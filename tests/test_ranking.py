"""Test the industry ranking on small inputs with hand-calculated results."""

from datetime import datetime, timedelta, timezone
from math import nan

import pytest

from sectorpulse import schemas
from sectorpulse.analytics.change import compute_industry_change, top_industries
from tests.support import collect_sorted_rows

NOW = datetime(2024, 3, 10, 2, 30)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def tables(spark):
    def build_tables(orders, **industries):
        rows = [
            (str(n), customer, [], amount, NOW - age, NOW)
            for n, (customer, amount, age) in enumerate(orders)
        ]
        customers = spark.createDataFrame(
            [(key, key, labels) for key, labels in industries.items()], schemas.CUSTOMER
        )
        return spark.createDataFrame(rows + rows[:2], schemas.LIVE_ORDER), customers

    return build_tables


def test_periods_exclude_start_and_include_end(tables):
    ages = {
        1.0: -TICK,
        2.0: 0 * DAY,
        4.0: DAY - TICK,
        8.0: DAY,
        16.0: 31 * DAY - TICK,
        32.0: 31 * DAY,
        nan: DAY,
    }
    inputs = tables(
        [("c", amount, age) for amount, age in ages.items()],
        c=["Glass", "Glass", "", None],
    )
    assert collect_sorted_rows(compute_industry_change(*inputs)) == [
        ("Glass", 2, 2, 12.0, 3.0, -0.75)
    ]


def test_ranks_by_absolute_change_and_breaks_ties_by_name(tables):
    means = {
        "up": (10.0, 15.0),
        "down": (10.0, 1.0),
        "flat": (10.0, 11.0),
        "zero": (0.0, 9.0),
        "unknown": (1.0, 9.0),
    }
    orders = [
        (key, amount, age)
        for key, pair in means.items()
        for amount, age in zip(pair, (2 * DAY, TICK))
    ]
    orders += [("silent", 5.0, 2 * DAY), ("new", 5.0, TICK)]
    inputs = tables(
        orders,
        up=["b", "a"],
        down=["z"],
        flat=["f"],
        zero=["0"],
        silent=["s"],
        new=["n"],
    )
    assert collect_sorted_rows(
        top_industries(*inputs), "rank_no", "industry", "change_in_24_hours"
    ) == [
        (1, "z", -0.9),
        (2, "a", 0.5),
        (3, "b", 0.5),
    ]


def test_accepts_as_of_timestamp_in_any_timezone(tables):
    inputs = tables(
        [("c", 1.0, 9 * DAY), ("c", 3.0, 5 * DAY), ("c", 50.0, 5 * DAY - TICK)],
        c=["Glass"],
    )
    as_of = (
        (NOW - 5 * DAY)
        .replace(tzinfo=timezone.utc)
        .astimezone(timezone(timedelta(hours=9)))
    )
    assert collect_sorted_rows(top_industries(*inputs, as_of)) == [
        (1, "Glass", 1.0, 3.0, 2.0)
    ]


def test_ranks_small_changes_by_magnitude_and_ignores_rounding_error(tables):
    means = {
        "a": (1.0, 1 + 1e-12),
        "b": (1.0, 1 + 4e-12),
        "c": (0.3, 0.3),
        "d": (0.3, 0.1 + 0.2),
    }
    orders = [
        (key, amount, age)
        for key, pair in means.items()
        for amount, age in zip(pair, (2 * DAY, TICK))
    ]
    inputs = tables(orders, **{key: [key] for key in means})
    assert collect_sorted_rows(top_industries(*inputs), "rank_no", "industry") == [
        (1, "b"),
        (2, "a"),
        (3, "c"),
    ]
