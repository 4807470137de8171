"""Generators for a small snapshot dense in edge cases. All data, including the malformed text, is synthetic."""

import csv
import io
import json
import random
from datetime import datetime, timedelta
from math import inf, nan

NOW = datetime(2024, 4, 2, 15, 42, 7, 250000)
TICK = timedelta(microseconds=1)

# The last two industries sort differently by code point than by UTF-16 code unit.
INDUSTRIES = [
    "Glass",
    "glass",
    "Mining",
    "Pulp, Paper",
    "Cafés",
    " Dairy",
    "*",
    "Ｆood",
    "😀",
]
CUSTOMERS = [f"c{i:02d}" for i in range(24)] + ["", " c01", "C01", "é"]
UNKNOWN_CUSTOMERS = ["new1", "new2", "new3", "never", None]
PRODUCTS = [f"p{i:02d}" for i in range(14)] + ["", "P01"]
NAMES = [
    *(
        "Alpha GmbH",
        "ALPHA  G.m.b.H.",
        "Alphä GmbH",
        "Alfa GmbH",
        "Beta, Inc.",
        'The "Best" Co',
        "two\nlines",
    ),
    *(
        "A",
        "B.",
        "ab",
        "合同会社",
        "合同会",
        "...",
        "",
        " padded\t",
        " nbsp ",
        "x" * 1200,
        "x" * 600 + "y" + "x" * 598,
    ),
]
PRICE_TEXTS = [
    "1.5",
    " 2.5 ",
    "+4",
    "-3.25",
    "0",
    "1e1",
    ".5",
    "7.",
    "12,5",
    "1.5d",
    "nan",
    "inf",
    "1e999",
    "1_0",
    "",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    orders = _generate_live_orders(rng)
    tables = {
        "live_orders": orders,
        "customer_master": [
            (customer_id, rng.choice([*NAMES, None]), _random_industries(rng))
            for customer_id in CUSTOMERS
        ],
        "product_catalog": [
            (
                product_id,
                rng.choice(["Salt", "Wax", None]),
                rng.choice([1.5, 2.5, 4.0, 4.0, 0.0, None, nan]),
            )
            for product_id in [*PRODUCTS[2:], "unsold"]
        ],
        "raw_customers": _generate_raw_records(
            rng,
            lambda: [_maybe_null(rng, field) for field in _random_customer_record(rng)],
        ),
        "raw_products": _generate_raw_records(
            rng,
            lambda: [_maybe_null(rng, field) for field in _random_product_record(rng)],
        ),
        "customer_files": _generate_csv_files(
            rng,
            ["customer_id", "company_name", "specialized_industries"],
            _random_customer_record,
        ),
        "product_files": _generate_csv_files(
            rng, ["product_id", "product_name", "price"], _random_product_record
        ),
        "order_messages": _generate_messages(rng),
        "order_file_lines": _history(rng, orders),
    }
    return tables | {
        "message_repairs": _generate_repairs(rng, tables["order_messages"])
    }


def _random_timestamp(chance: random.Random) -> datetime:
    """Return a random timestamp, usually within one microsecond of a time boundary used by one of the jobs."""
    midnight = datetime(2024, 4, 2)
    anchor = chance.choice(
        [
            NOW - timedelta(days=chance.choice([0, 1, 7, 14, 30, 31])),
            NOW - timedelta(minutes=chance.choice([1, 2, 15, 30, 60, 90, 300])),
            midnight
            - timedelta(days=chance.randrange(45), hours=chance.choice([0, 0, 1, 23])),
            NOW - timedelta(seconds=chance.uniform(-86400, 45 * 86400)),
            # This local time does not exist in America/New_York because of the DST transition.
            datetime(2024, 3, 10, 2, 30),
        ]
    )
    return anchor + chance.choice([-1, 0, 0, 1]) * TICK


def _maybe_null(
    chance: random.Random, value: object, null_rate: float = 0.04
) -> object:
    return None if chance.random() < null_rate else value


def _random_customer_id(chance: random.Random) -> str | None:
    return (
        "c00"
        if chance.random() < 1 / 3
        else chance.choice(CUSTOMERS[:-1] + UNKNOWN_CUSTOMERS)
    )


def _random_industries(chance: random.Random) -> list | None:
    return _maybe_null(
        chance,
        chance.choices([*INDUSTRIES, "", None], k=chance.choice([0, 1, 2, 3, 3, 5])),
    )


def _generate_live_orders(chance: random.Random) -> list[tuple]:
    def make_order_line() -> dict | None:
        volume = chance.choice(
            [0, 100, -1, 101] if chance.random() < 0.1 else range(1, 9)
        )
        price = chance.choice(
            [nan, inf, 0.0, -0.0, -2.5, 4.004, 4.006]
            if chance.random() < 0.1
            else [1.5, 2.5, 4.0]
        )
        fields = {
            "product_id": chance.choice(PRODUCTS),
            "volume": volume,
            "price": price,
        }
        return _maybe_null(
            chance,
            {name: _maybe_null(chance, value, 0.01) for name, value in fields.items()},
            0.01,
        )

    recurring_lines = [make_order_line(), make_order_line()]
    rows = []
    for i in range(900):
        line_count = (
            chance.choice([100, 101])
            if i % 200 == 0
            else chance.choice([0, 1, 2, 3, 4, 6])
        )
        lines = (
            recurring_lines
            if chance.random() < 0.2
            else [make_order_line() for _ in range(line_count)]
        )
        total = sum(
            (line["volume"] or 0) * (line["price"] or 0) for line in lines if line
        )
        amount = chance.choice(
            [total] * 20
            + [total + 0.004, total - 0.006, 0.0, -40.0, 3000.0, 1e5, nan, inf, None]
        )
        ordered_at = _random_timestamp(chance)
        delay = (
            timedelta(hours=chance.choice([0, 0, 0, 1, 24, 25, 100, -5]))
            + chance.choice([0, 0, 1]) * TICK
        )
        rows.append(
            (
                f"o{i}" if i else "",
                _random_customer_id(chance),
                _maybe_null(chance, lines, 0.02),
                amount,
                _maybe_null(chance, ordered_at),
                min(ordered_at + delay, NOW),
            )
        )
    rows += chance.choices(rows, k=60) + [rows[7]] * 450
    chance.shuffle(rows)
    return rows


def _random_customer_record(chance: random.Random) -> list[str]:
    customer_id = chance.choice(
        [_random_customer_id(chance) or "", f"n{chance.randrange(30)}"]
    ).replace("never", " ")
    name = chance.choice(NAMES) if chance.random() < 0.2 else f"Firm {customer_id}"
    industries = chance.choices(
        [*INDUSTRIES[:4], "Glass ", "\tMining", " Glass", ""], k=chance.randrange(4)
    )
    return [
        chance.choice(["", "", " ", "\t"]) + customer_id,
        name,
        ";".join(industries),
    ]


def _random_product_record(chance: random.Random) -> list[str]:
    return [
        chance.choice([*PRODUCTS, "fresh", " p01"]),
        chance.choice(["Salt", "Wax", ""]),
        chance.choice(PRICE_TEXTS),
    ]


def _generate_raw_records(chance: random.Random, make_fields) -> list[tuple]:
    ids = chance.sample(range(-100, 10**12), 220)
    return [
        (
            record_id,
            *make_fields(),
            f"night{chance.randrange(6)}.csv",
            _random_timestamp(chance),
        )
        for record_id in ids
    ]


def _generate_csv_files(
    chance: random.Random, columns: list[str], make_record
) -> list[tuple]:
    contents = [
        "",
        "",
        "\n",
        ",".join(columns),
        ",".join(columns).upper() + "\na,b,c\n",
        f"{columns[0]},{columns[1]}\na,b\n",
    ]
    for _ in range(14):
        header = (
            chance.sample([*columns, "note"], 4) if chance.random() < 0.6 else columns
        )
        line_end = chance.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=line_end,
            quoting=chance.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(header)
        for _ in range(chance.randrange(25)):
            values = {
                **dict(zip(columns, make_record(chance))),
                "note": 'says "hi",\r\n\r\ntwice',
            }
            fields = [values[column] for column in header]
            writer.writerow(
                chance.choice(
                    [fields] * 8 + [fields[:-1], [*fields, "surplus"], [], [""]]
                )
            )
        contents.append(buffer.getvalue().removesuffix(chance.choice([line_end, ""])))
    contents += chance.choices(contents, k=4)
    chance.shuffle(contents)
    return [
        (f"site/{i:02d}.csv", NOW - chance.randrange(3) * TICK, content)
        for i, content in enumerate(contents)
    ]


def _random_order_json(
    chance: random.Random, order_id: str, ordered_at: datetime
) -> str:
    def maybe_inject_edge_case(default: object, *edge_cases: object) -> object:
        return chance.choice(edge_cases) if chance.random() < 0.06 else default

    lines = [
        {
            "product_id": maybe_inject_edge_case(chance.choice(PRODUCTS), None, 5),
            "volume": maybe_inject_edge_case(
                chance.randrange(9), "7", 7.9, -7.9, "7.5", 2**31, "ten", None, True
            ),
            "price": maybe_inject_edge_case(2.5, "2.5", 3, "NaN", "tbd", None),
        }
        for _ in range(chance.randrange(3))
    ]
    timestamp = chance.choice(
        [
            ordered_at.isoformat(),
            ordered_at.isoformat() + "Z",
            (ordered_at - timedelta(minutes=210)).isoformat() + "-03:30",
        ]
    )
    order = {
        "order_id": maybe_inject_edge_case(order_id, "", None, 17),
        "customer_id": maybe_inject_edge_case(
            chance.choice([_random_customer_id(chance), f"n{chance.randrange(30)}"]), ""
        ),
        "order_lines": maybe_inject_edge_case(lines, None, [None], [3], {}),
        "amount": maybe_inject_edge_case(
            chance.randrange(1, 4000) / 8, "12.5", "1.5d", "", None, [1]
        ),
        "timestamp": maybe_inject_edge_case(
            timestamp,
            "2024-02-30T10:00:00",
            "2024-03-01 10:00:00",
            "Mar 5 2024",
            "soon",
            None,
        ),
        **maybe_inject_edge_case(
            {}, {"extra": {"order_id": "inner", "text": "é" * 3000}}
        ),
    }
    text = json.dumps(
        dict(chance.sample(list(order.items()), len(order))),
        ensure_ascii=chance.random() < 0.5,
    )
    return maybe_inject_edge_case(
        text,
        text[:-1],
        text + " x",
        text + text,
        f"[{text}]",
        f" {text}\t",
        "null",
        "",
        "  ",
    )


def _generate_messages(chance: random.Random) -> list[tuple]:
    offsets = {0: 2**32 - 100, 1: -30, 7: 65500}
    payloads, rows = [], []
    for _ in range(500):
        partition = chance.choice([0, 0, 1, 7])
        offsets[partition] += chance.choice([1] * 12 + [2, 9, 200_000])
        order_json = _random_order_json(
            chance, f"m{chance.randrange(330)}", _random_timestamp(chance)
        )
        payloads.append(
            chance.choice(
                [order_json.encode()] * 25
                + [None, b"", b'{"a": "\xff"}', *payloads[-2:]]
            )
        )
        enqueued_at = min(_random_timestamp(chance), NOW - timedelta(hours=partition))
        rows.append((partition, offsets[partition], enqueued_at, payloads[-1]))
    return rows


def _generate_repairs(chance: random.Random, messages: list[tuple]) -> list[tuple]:
    positions = [message[:2] for message in messages] + [(9, 9)] * 10
    positions += [next(message[:2] for message in messages if message[3] is None)] * 100
    rows = []
    for repair_id in chance.sample(range(-50, 10**10), 600):
        order_json = _random_order_json(
            chance, f"m{chance.randrange(300, 400)}", _random_timestamp(chance)
        )
        payload = chance.choice([order_json.encode()] * 10 + [None, b"\xff"])
        rows.append(
            (
                repair_id,
                *chance.choice(positions),
                NOW + timedelta(hours=chance.randrange(9)),
                payload,
            )
        )
    return rows


def _history(chance: random.Random, live_orders: list[tuple]) -> list[tuple]:
    json_lines = [
        _random_order_json(
            chance,
            f"h{chance.randrange(260)}",
            datetime(2024, 3, 9) + timedelta(minutes=20 * i),
        )
        for i in range(300)
    ]
    for order_id, customer_id, order_lines, amount, _, enqueued_at in live_orders[:120]:
        order = {
            "order_id": order_id,
            "customer_id": customer_id,
            "order_lines": order_lines,
        }
        order.update(
            amount=chance.choice([amount, 1.0]), timestamp=enqueued_at.isoformat()
        )
        json_lines.append(json.dumps(order))
    return [
        (f"history/{i // 90}.json", i % 90 + 1, json_line)
        for i, json_line in enumerate(json_lines)
    ]
