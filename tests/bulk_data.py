"""Bulk, well-formed orders for measuring a job's shuffle volume. All ids are synthetic."""

import random
import uuid
from datetime import datetime, timedelta


def generate_bulk_tables(
    order_count: int = 6000, days: int = 60
) -> dict[str, list[tuple]]:
    """Generate customers, products and ten-line orders spread evenly over `days`. Every 50th order is duplicated."""
    rng = random.Random(7)
    customer_ids, product_ids, order_ids = (
        [str(uuid.UUID(int=rng.getrandbits(128))) for _ in range(count)]
        for count in (300, 2000, order_count)
    )
    orders = []
    for i, order_id in enumerate(order_ids):
        ordered_at = datetime(2024, 3, 1) + timedelta(days=days) * i / order_count
        lines = [
            {"product_id": p, "volume": rng.randrange(100), "price": 2.5}
            for p in rng.sample(product_ids, 10)
        ]
        orders.append(
            (
                order_id,
                rng.choice(customer_ids),
                lines,
                rng.lognormvariate(5, 1),
                ordered_at,
                ordered_at,
            )
        )
    return {
        "live_orders": orders + orders[::50],
        "customer_master": [
            (c, c, rng.sample(["Food", "Glass", "Paper", "Steel"], 2))
            for c in customer_ids
        ],
        "product_catalog": [
            (product_id, product_id, 2.5) for product_id in product_ids
        ],
    }
