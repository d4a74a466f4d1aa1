"""The command line runs a refresh and a single job."""

from __future__ import annotations

import os
import uuid

import pytest

from martwright.__main__ import main


def test_refresh_and_run(spark, data_dir, scratch, capsys):
    database = f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["refresh", f"{data_dir}/sf0.001", f"{scratch}/marts", database, "--marts", "orders,suppliers"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert [line.split("\t")[0] for line in lines] == ["orders", "suppliers"]
    assert all(line.endswith("\tok") for line in lines)
    assert spark.table(f"{database}.suppliers").count() == int(lines[1].split("\t")[1])
    assert main(["run", "price_range_per_priority", f"{data_dir}/sf0.001", f"{scratch}/ranges"]) == 0
    assert spark.read.parquet(f"{scratch}/ranges").columns == ["o_orderpriority", "min_order_price", "max_order_price"]


def test_sources_are_listed_and_a_missing_one_is_named_before_any_write(spark, data_dir, scratch, capsys):
    database = f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["sources", f"{data_dir}/sf0.001", f"{scratch}/marts", database]) == 0
    listed = dict(line.split("\t")[::2] for line in capsys.readouterr().out.strip().splitlines())
    assert len(listed) == 8 and listed["nation"] == "26"
    spark.range(1).write.parquet(f"{scratch}/base/region")
    with pytest.raises(Exception, match="base/"):
        main(["sources", f"{scratch}/base", f"{scratch}/none", database, "--prefix", "", "--suffix", ""])
    assert not os.path.exists(f"{scratch}/none")
