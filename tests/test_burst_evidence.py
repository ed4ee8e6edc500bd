"""Voter sessions, log context and chance expectation against reference SQL and their laws."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from votetrail.plans import burst_evidence
from votetrail.plans.sql import load
from votetrail.sources.tables import machine_log


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["voter_sessions", "burst_log_context", "bursts_against_chance"])
def test_job_matches_sql(spark, name, scale):
    df = getattr(burst_evidence, name)(spark, data_dir(scale))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(scale), load(name), df.columns), f"{name}@{scale}")


def test_every_enabling_opens_a_session(spark):
    root = data_dir("sf0.01")
    enabled = machine_log(spark, root).where("event = 'HABILITA'").count()
    assert burst_evidence.voter_sessions(spark, root).count() == enabled > 0


def test_bad_margin_refused(spark):
    with pytest.raises(ValueError):
        burst_evidence.burst_log_context(spark, data_dir("sf0.001"), margin=-1)


def test_sessions_of_a_long_log_are_rebuilt_by_as_many_tasks_as_asked(spark, monkeypatch):
    root, seen = data_dir("sf0.01"), []
    expected = rows_of_spark(burst_evidence.voter_sessions(spark, root))
    split = burst_evidence.split_ordered
    monkeypatch.setattr(burst_evidence, "shuffle_parts", lambda rows: 13)
    monkeypatch.setattr(burst_evidence, "split_ordered", lambda *args: seen.append(split(*args)) or seen[-1])
    assert_same_rows(rows_of_spark(burst_evidence.voter_sessions(spark, root)), expected, "voter_sessions")
    assert seen[0].rdd.getNumPartitions() == 13
