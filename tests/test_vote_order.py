"""Votes stored in order: the index, one machine's votes, and the gaps made from them."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from votetrail.operators import gaps as G
from votetrail.plans import gap_reports
from votetrail.plans.sql import load
from votetrail.plans.vote_order import gaps_in_order, machine_burst_profile, store_in_order, vote_order_index, votes_of_machine
from votetrail.sources.tables import machine_log


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_index_and_reports(spark, scale, tmp_path):
    root, out = data_dir(scale), str(tmp_path / "out")
    index = vote_order_index(spark, root, out)
    assert_same_rows(rows_of_spark(index), rows_of_duck(duck(scale), load("vote_order_index"), index.columns), "index")
    columns = ["region", "round_no", "gap_s", "frequency"]
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{out}/gap_histogram"), columns),
                     rows_of_spark(gap_reports.gap_histogram(spark, root), columns), "histogram")
    busiest = spark.read.parquet(f"{out}/busiest_machine")
    assert busiest.count() == max(r.last_pos - r.first_pos + 1 for r in index.collect())
    assert busiest.select("source").distinct().count() == 1


def test_one_machine_and_no_votes(spark, tmp_path):
    log = machine_log(spark, data_dir("sf0.001"))
    stored, index = store_in_order(G.votes_only(log), str(tmp_path / "a"))
    machine = index.orderBy("source", "round_no").first()
    got = votes_of_machine(stored, index, machine.region, machine.round_no, machine.source)
    expected = log.where("is_vote").where((log.region == machine.region) & (log.round_no == machine.round_no) & (log.source == machine.source))
    assert [r.id for r in got.collect()] == [r.id for r in expected.orderBy("ts", "id").collect()]
    assert votes_of_machine(stored, index, "SP", 1, "no such machine").count() == 0
    stored, index = store_in_order(G.votes_only(log.where("false")), str(tmp_path / "b"))
    assert index.count() == gaps_in_order(stored).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_bursts_from_stored_order(spark, scale, tmp_path):
    root, out = data_dir(scale), str(tmp_path / "out")
    profile = machine_burst_profile(spark, root, out_dir=out)
    assert_same_rows(rows_of_spark(profile), rows_of_duck(duck(scale), load("machine_burst_profile"), profile.columns), "profile")
    bursts = gap_reports.vote_bursts(spark, root)
    assert_same_rows(rows_of_spark(spark.read.parquet(f"{out}/bursts"), bursts.columns), rows_of_spark(bursts), "bursts")
    assert "rangepartitioning" not in gaps_in_order(spark.read.parquet(f"{out}/votes"))._jdf.queryExecution().toString()
