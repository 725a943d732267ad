"""The command-line runner lists jobs and writes a job's result."""

import json
import os

from dinerlake.__main__ import jobs, main, writers
from tests.conftest import data_dir


def test_every_job_is_listed():
    listed = jobs()
    for name in ("top_dishes", "kitchen_board", "replay_order_commands", "stream_dashboard", "full_menu"):
        assert name in listed
    assert not any(name.startswith("write_") for name in listed)


def test_run_writes_json(spark, scratch_dir):
    out = os.path.join(scratch_dir, "top")
    assert main(["run", "top_dishes", "--root", data_dir("odd"), "--as-of", "2026-12-31 23:59:59",
                 "--param", "period=monthly", "--out", out, "--format", "json"]) == 0
    rows = [json.loads(line) for f in os.listdir(out) if f.endswith(".json")
            for line in open(os.path.join(out, f))]
    assert 0 < len(rows) <= 15 and set(rows[0]) == {"item_name", "order_count", "total_quantity", "total_revenue"}


def test_start_writes_tables(spark, scratch_dir):
    assert {"write_replay", "run_live_kitchen_board", "run_order_stream"} <= set(writers())
    out = os.path.join(scratch_dir, "intake")
    assert main(["start", "write_order_intake", "--root", data_dir("odd"), "--out", out]) == 0
    assert {"dining_orders.parquet", "rejects.parquet"} <= set(os.listdir(out))
