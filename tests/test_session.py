"""Working folders come from the session's checkpoint folder and are fresh per call."""

from __future__ import annotations

import os

from votetrail.session import ensure_checkpoint_dir, shared_dir, shuffle_parts


def test_shared_dir_is_fresh_and_below_checkpoint_dir(spark):
    base = ensure_checkpoint_dir(spark)
    a = shared_dir(spark, "job")
    b = shared_dir(spark, "job")
    assert a != b
    for path in (a, b):
        assert path.startswith(base.rstrip("/") + "/job/")
        local = path[len("file:"):] if path.startswith("file:") else path
        assert os.path.isdir(local)
    assert ensure_checkpoint_dir(spark) == base


def test_a_tasks_share_of_rows_stays_small():
    assert shuffle_parts(1_000_000) is None
    for rows in (5_000_000, 50_000_000, 300_000_000, 10**10):
        assert rows / shuffle_parts(rows) <= 1_500_000
    assert shuffle_parts(300_000_000) == 200
