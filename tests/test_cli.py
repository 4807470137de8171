import os
import uuid
from datetime import datetime

import pytest

from sectorpulse.cli import main
from tests.support import (
    assert_matches_sql,
    make_order_json,
    collect_sorted_rows,
    write_table,
)

NOW = datetime(2024, 5, 15, 12)
HEADER = "customer_id,company_name,specialized_industries\n"


def test_list_and_run_commands(spark, sample, tmp_path, capsys):
    main(["list"])
    assert "top_3_industries" in capsys.readouterr().out
    main(["run", "top_3_industries", sample, "--output", str(tmp_path / "result")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), "top_3_industries", sample
    )
    with pytest.raises(SystemExit, match="--as-of"):
        main(["run", "orders_per_minute", sample, "--as-of", "2024-05-01"])


def test_end_to_end_from_source_files_to_ranking(spark, tmp_path, capsys):
    source_files = {
        "customers/a.csv": HEADER + "c,Firm,Glass",
        "changes/a.csv": HEADER + "c,Firm,Mining",
        "products/a.csv": "product_id,product_name,price\np,Salt,2.5",
        "history/a.json": make_order_json("old", "2024-05-01T00:00:00Z", 10)
        + "\n"
        + make_order_json("odd", "May 2 2024", 30),
    }
    for name, text in source_files.items():
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(text)
        os.utime(tmp_path / name, (0, len(list(tmp_path.iterdir()))))
    message = (0, 0, NOW, make_order_json("new", NOW.isoformat(), 40).encode())
    write_table(tmp_path / "messages" / "0.parquet", "order_messages", [message])
    warehouse_args = [
        "--warehouse",
        f"{tmp_path}/tables",
        "--catalog-prefix",
        f"t{uuid.uuid4().hex}_",
    ]

    def run_cli(command):
        main([*command.format(tmp_path).split(), *warehouse_args])
        return capsys.readouterr().out

    assert "curated.live_orders" in run_cli("setup")
    run_cli("load --products {0}/products --history {0}/history")
    assert "|Glass   |10.0" in run_cli(
        "flow --customers {0}/customers --messages {0}/messages"
    )
    run_cli("ingest --messages {0}/messages")
    run_cli("load --customers {0}/changes --update-customers")
    assert "recovered" in run_cli("recover")
    run_cli("compact")
    run_cli("export {0}/export")
    run_cli("publish {0}/outbox")
    run_cli("rank --output {0}/ranking")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/ranking")) == [
        (1, "Mining", 20.0, 40.0, 1.0)
    ]
    assert spark.read.text(f"{tmp_path}/export").count() == 3
    assert spark.read.parquet(f"{tmp_path}/outbox/events").count() == 3

    run_cli("live --messages {0}/messages")
    for table, value in (
        ("curated.industry_history", "Mining"),
        ("raw.landed_files", "products"),
    ):
        main(["sql", f"SELECT * FROM {warehouse_args[-1]}{table}", *warehouse_args])
        assert f"|{value} " in capsys.readouterr().out
    write_table(
        tmp_path / "messages" / "1.parquet", "order_messages", [(0, 1, NOW, None)]
    )
    run_cli("ingest --messages {0}/messages")
    write_table(
        tmp_path / "repairs" / "0.parquet",
        "message_repairs",
        [(1, 0, 1, NOW, message[3])],
    )
    assert "duplicate" in run_cli("repair {0}/repairs")
    assert run_cli("archive --as-of 2024-06-02") == "Archived days: 2024-05-01\n"


def test_tail_prints_every_message(spark, tmp_path, capsys):
    write_table(
        tmp_path / "0.parquet",
        "order_messages",
        [(0, n, NOW, f"text {n}".encode()) for n in range(50)],
    )
    main(["tail", "--messages", str(tmp_path)])
    assert capsys.readouterr().out.splitlines() == [
        f"0\t{n}\treceived\ttext {n}" for n in range(50)
    ]
