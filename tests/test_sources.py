"""Tests for source decoding and encoding. The malformed payloads and the password are synthetic."""

import csv
import io
import json
import math
import os
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import isnull

from sectorpulse import schemas
from sectorpulse.functions.numbers import parse_decimal
from sectorpulse.functions.times import format_iso, parse_iso
from sectorpulse.loading.recovery import parse_free_text_time
from sectorpulse.sources import landing
from sectorpulse.sources.broker import Topic, as_messages, sasl_plain_options
from sectorpulse.sources.csv_text import read_records, split_records
from sectorpulse.sources.order_json import decode_messages
from sectorpulse.streaming.ingest import NewCustomerLoader
from tests.support import collect_sorted_rows, settings

ORDER_TIME = datetime(2023, 8, 5, 12, 0, 58, 567814)
ORDER_LINE = {"product_id": "p", "volume": 9, "price": 97.3}
ORDER = {
    "order_id": "o",
    "customer_id": "c",
    "order_lines": [ORDER_LINE],
    "amount": 875.7,
    "timestamp": ORDER_TIME.isoformat(),
}
HEADER = "customer_id,company_name,specialized_industries"


def apply_to_values(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function("value")).collect())


def decoded(spark, payloads):
    rows = [
        (0, n, ORDER_TIME, text.encode() if isinstance(text, str) else text)
        for n, text in enumerate(payloads)
    ]
    return (
        decode_messages(spark.createDataFrame(rows, schemas.MESSAGE))
        .orderBy("offset_no")
        .collect()
    )


def make_order_json(**overrides):
    return json.dumps({**ORDER, **overrides})


def make_order_json_with_line(**overrides):
    return make_order_json(order_lines=[ORDER_LINE, {**ORDER_LINE, **overrides}])


def files(spark, *texts):
    return spark.createDataFrame(
        [(str(n), ORDER_TIME, text) for n, text in enumerate(texts)],
        schemas.LANDED_FILE,
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_messages_get_expected_rejection_reason(spark, ansi):
    cases = {
        None: [
            make_order_json(),
            json.dumps(ORDER, indent=2),
            make_order_json(order_lines=[]),
            make_order_json(extra={"a": [1]}),
            make_order_json(amount="1"),
        ],
        "empty_payload": [None, b""],
        "not_utf8": [
            make_order_json(customer_id="X").encode().replace(b"X", b"\xe9"),
            make_order_json().encode("utf-16"),
        ],
        "not_one_json_object": [
            *(
                "{bad",
                "17",
                "null",
                " ",
                make_order_json()[:-1],
                f"[{make_order_json()}]",
                make_order_json().replace('"', "'"),
            ),
            *(
                make_order_json() + suffix
                for suffix in (
                    " x",
                    make_order_json(),
                    "," + make_order_json(),
                    "]",
                    ',{"amount":0}]',
                )
            ),
            make_order_json(amount=math.nan),
        ],
        "bad_order_id": [
            make_order_json(order_id=""),
            make_order_json(order_id=7),
            "{}",
        ],
        "bad_customer_id": [
            make_order_json(customer_id=None),
            make_order_json(customer_id=["c"]),
        ],
        "bad_amount": [
            *(
                make_order_json(amount=invalid)
                for invalid in ("NaN", "1.5d", "", True, {})
            ),
            make_order_json().replace("875.7", "1e999"),
        ],
        "bad_order_lines": [
            *(
                make_order_json(order_lines=invalid)
                for invalid in (
                    None,
                    {},
                    ORDER_LINE,
                    "[]",
                    [None],
                    [[]],
                    [ORDER_LINE, 3],
                )
            ),
            *(
                make_order_json_with_line(volume=invalid)
                for invalid in ("9.0", "1e2", 2**31, 1e20, "2147483648", True, None)
            ),
            *(
                make_order_json_with_line(price="Infinity"),
                make_order_json_with_line(product_id=5),
            ),
        ],
        "bad_timestamp": [
            make_order_json(timestamp="Aug 5 2023"),
            make_order_json(timestamp=1691236858),
        ],
    }
    expected = [
        (payload, reason) for reason, payloads in cases.items() for payload in payloads
    ]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = decoded(spark, [payload for payload, _ in expected])
    assert [
        (payload, row.reason) for (payload, _), row in zip(expected, rows)
    ] == expected


def test_valid_message_decodes_to_typed_columns(spark):
    (row,) = decoded(spark, [make_order_json()])
    assert (row.order_id, row.customer_id, row.amount, row.ordered_at) == (
        "o",
        "c",
        875.7,
        ORDER_TIME,
    )
    assert [line.asDict() for line in row.order_lines] == [ORDER_LINE]


def test_volumes_are_truncated_towards_zero(spark):
    volumes = {
        90.7: 90,
        -90.7: -90,
        "90": 90,
        "-3": -3,
        1e2: 100,
        2147483647.5: 2**31 - 1,
        1e-30: 0,
    }
    rows = decoded(
        spark, [make_order_json_with_line(volume=volume) for volume in volumes]
    )
    assert [row.order_lines[1].volume for row in rows] == list(volumes.values())


def test_parses_iso_timestamps(spark):
    valid = {
        "2022-01-01T00:07:12": datetime(2022, 1, 1, 0, 7, 12),
        "2022-01-01T02:00:00+02:00": datetime(2022, 1, 1),
        "2022-01-01T00:00:00-00:30": datetime(2022, 1, 1, 0, 30),
        "2022-01-01T23:00:00+23:00": datetime(2022, 1, 1),
        "2024-02-29T23:59:59.5Z": datetime(2024, 2, 29, 23, 59, 59, 500000),
        "2024-03-10T02:30:00.1234569999999": datetime(2024, 3, 10, 2, 30, 0, 123456),
    }
    invalid = [
        *(
            "2023-02-29T00:00:00",
            "2022-01-01T24:00:00",
            "2022-01-01T23:59:60",
            "0000-01-01T00:00:00",
            "2022-01-01",
        ),
        *(
            "2022-01-01 00:00:00",
            "2022-01-01T00:00:00\n",
            "2022-01-01T00:00:001",
            "2022-01-01T00:00:00.",
            "",
            None,
        ),
    ]
    assert apply_to_values(spark, parse_iso, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_formatted_timestamps_match_isoformat(spark):
    timestamps = [
        ORDER_TIME,
        ORDER_TIME.replace(microsecond=0),
        ORDER_TIME.replace(microsecond=120000),
        datetime(2024, 3, 10, 2, 30),
    ]
    timestamps += [datetime(987, 1, 1), datetime(1969, 12, 31, 23, 59, 59, 1)]
    assert apply_to_values(spark, format_iso, timestamps, "timestamp_ntz") == {
        ts: ts.isoformat() for ts in timestamps
    }


def test_parses_free_text_timestamps(spark):
    valid = {
        "Aug 5 2023": datetime(2023, 8, 5),
        "19 Apr 2024 20:54:45 GMT": datetime(2024, 4, 19, 20, 54, 45),
        "04/05/2024 10:07": datetime(2024, 4, 5, 10, 7),
        "22/04/2024 10:07 pm": datetime(2024, 4, 22, 22, 7),
        "Fri, 19 Apr 2024 20:00:00 +0200": datetime(2024, 4, 19, 18),
    }
    invalid = [
        "unknown",
        "",
        None,
        "10:07",
        "Aug 5",
        "May 2024",
        "2024-02-30T10:00:00",
        "5 Aug 2023 10:00 CST",
        "9" * 40,
    ]
    assert apply_to_values(spark, parse_free_text_time, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_parses_decimal_numbers(spark):
    valid = {
        "1.5": 1.5,
        " -1.5 ": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1.2E+3": 1200.0,
        "0": 0.0,
    }
    invalid = [
        "1.5d",
        "1_000",
        "12,5",
        "nan",
        "inf",
        "1e999",
        "0x10",
        ".",
        "1 2",
        "",
        None,
    ]
    assert apply_to_values(spark, parse_decimal, [*valid, *invalid]) == {
        **valid,
        **dict.fromkeys(invalid),
    }


def test_csv_parsing_matches_stdlib_reader(spark):
    rng, texts = random.Random(3), []
    tokens = ["a", "é", "😀", " ", ",", '"', "\n", "\r\n", "\\", ""]
    for _ in range(200):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([0, 1]),
        )
        for _ in range(rng.randrange(1, 6)):
            lengths = rng.choices(range(4), k=rng.randrange(4))
            writer.writerow(
                ["".join(rng.choices(tokens, k=length)) for length in lengths]
            )
        texts.append(buffer.getvalue())
    texts.append("a,b\r\ncut,off\r")
    texts.append('a,2" pipe,b\nnext,"' + 'long "" \n' * 10_000 + '"')

    records = (
        split_records(files(spark, *texts), ["a"]).dropna(subset="fields").collect()
    )
    assert {(int(row.file_path), row.record_no): row.fields for row in records} == {
        (file_no, record_no): fields
        for file_no, text in enumerate(texts)
        for record_no, fields in enumerate(
            filter(None, csv.reader(io.StringIO(text, newline="")))
        )
    }


def test_csv_fields_are_mapped_by_header(spark):
    texts = [
        "b,note,a\n1,x,2,surplus\n\n1,x\n,,",
        "a,b,note\n3,4",
        "a,B\n1,2",
        "",
        "a,b",
    ]
    assert collect_sorted_rows(
        read_records(files(spark, *texts), ["a", "b"]).dropna(subset="reason"),
        "file_path",
        "reason",
    ) == [
        ("0", "short_record"),
        ("2", "bad_header"),
        ("3", "empty"),
    ]
    valid_df = read_records(files(spark, *texts), ["a", "b"]).filter(isnull("reason"))
    assert collect_sorted_rows(valid_df, "a", "b") == [("", ""), ("2", "1"), ("3", "4")]


def test_reads_csv_files_from_multiple_folders(spark, tmp_path):
    names = ("north/deep/a.csv", "south/b.csv", "south/notes.txt")
    for name in names:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(f"é\r\n{name}".encode())
        os.utime(tmp_path / name, (0, 1_700_000_000))
    files_df = landing.read_csv_files(
        spark, [str(tmp_path / "north"), str(tmp_path / "south")]
    )
    modified_at = datetime(2023, 11, 14, 22, 13, 20)
    assert collect_sorted_rows(files_df, "landed_at", "csv_text") == [
        (modified_at, f"é\r\n{name}") for name in names
    ]


def test_csv_stream_ingests_new_files_incrementally(spark, tmp_path, warehouse):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, records in (
        ("a.csv", "1,First,Glass"),
        ("b.csv", "1,Second,Glass\n 2 ,Other,x;;x"),
    ):
        (folder / name).write_text(f"{HEADER}\n{records}")
        customers = NewCustomerLoader(warehouse).catch_up(
            landing.stream_csv_files(spark, str(folder))
        )
    assert collect_sorted_rows(customers, *schemas.CUSTOMER_FIELDS) == [
        ("1", "First", ["Glass"]),
        ("2", "Other", ["x"]),
    ]


def test_csv_stream_ingests_new_file_with_old_mtime(spark, tmp_path, warehouse):
    folder = tmp_path / "landing"
    folder.mkdir()
    for name, mtime in (("new", 1_700_000_000), ("restored", 1_000_000_000)):
        (folder / f"{name}.csv").write_text(f"{HEADER}\n{name},,")
        os.utime(folder / f"{name}.csv", (0, mtime))
        customers = NewCustomerLoader(warehouse).catch_up(
            landing.stream_csv_files(spark, str(folder))
        )
    assert collect_sorted_rows(customers, "customer_id") == [("new",), ("restored",)]


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "latin.csv").write_text(f"{HEADER}\n1,Café,Glass", "latin-1")
    records = read_records(
        landing.read_csv_files(spark, [str(tmp_path)]), schemas.CUSTOMER_FIELDS
    )
    assert collect_sorted_rows(records, "record_no", "reason") == [(0, "not_utf8")]


@pytest.mark.parametrize(
    "read, text, row, defect, complaint",
    [
        (
            landing.read_customers,
            f"{HEADER}\n1,,x; y;",
            ("1", "", ["x", " y", ""]),
            "2,B",
            "short_record",
        ),
        (
            landing.read_products,
            "product_id,product_name,price\n1,A, 1.5",
            ("1", "A", 1.5),
            "2,B,1.5d",
            "bad_price",
        ),
        (
            landing.read_orders,
            make_order_json(),
            ("o", "c", [("p", 9, 97.3)], 875.7, ORDER_TIME),
            "{cut",
            "not_one_json_object",
        ),
    ],
    ids=["customers", "products", "orders"],
)
def test_typed_readers_raise_with_malformed_record_location(
    spark, tmp_path, read, text, row, defect, complaint
):
    (tmp_path / "good.csv").write_text(text)
    assert collect_sorted_rows(read(spark, [str(tmp_path)])) == [row]
    (tmp_path / "bad.csv").write_text(f"{text}\n{defect}")
    with pytest.raises(PySparkException, match=f"{complaint} in .*bad.csv at 2"):
        read(spark, [str(tmp_path)]).collect()


def test_history_lines_are_numbered_across_input_splits(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(
            "".join(f"{name}{line_no}\n" for line_no in range(1, 2001))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = landing.read_history_lines(spark, [str(tmp_path)]).collect()
    assert len(lines) == 4000
    assert all(row.line_text == f"{row.file_path[-1]}{row.line_no}" for row in lines)


def test_topic_forwards_broker_options_and_hides_credentials():
    topic = Topic(
        "broker.invalid:9093",
        options={**sasl_plain_options("user", 'made"up'), "maxOffsetsPerTrigger": "9"},
    )
    source = topic.source_options()
    sink = topic.sink_options()
    assert (source["subscribe"], source["startingOffsets"]) == ("orders", "earliest")
    assert source["maxOffsetsPerTrigger"] == "9"
    assert (sink["topic"], sink["kafka.bootstrap.servers"]) == (
        "orders",
        "broker.invalid:9093",
    )
    assert sink["kafka.sasl.jaas.config"].endswith(
        'username="user" password="made\\"up";'
    )
    assert "made" not in repr(topic)


def test_maps_kafka_records_to_message_schema(spark):
    record = (
        b"key",
        b"{}",
        "orders",
        3,
        2**40,
        ORDER_TIME.replace(tzinfo=timezone.utc),
    )
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    assert collect_sorted_rows(
        as_messages(spark.createDataFrame([record], schema))
    ) == [(3, 2**40, ORDER_TIME, b"{}")]
