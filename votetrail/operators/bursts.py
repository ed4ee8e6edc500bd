"""Runs of fast consecutive votes on one machine.

A vote is a *candidate* when its gap lies between 0 and ``S`` seconds
inclusive (a machine's first vote never is).  A *run* is a maximal sequence of
candidates that are consecutive votes of one machine.  The vote just before a
run, its *anchor*, is not a candidate.  A run of ``L`` candidates is reported
when ``L >= Q + 1``, so a reported burst spans ``Q + 2`` votes including the
anchor.

Runs are found without gathering a machine's votes: every vote that is not a
candidate breaks runs, and each candidate carries forward the id of the last
breaker before it -- its run's anchor.  Runs are then plain groups keyed by
``(machine, anchor_id)``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.constants import validate_positive_int
from votetrail.operators.gaps import MACHINE, ORDER, with_gaps
from votetrail.operators.sequence import SEGMENT, with_carried

RUN_HEAD_GAP = -1


def is_candidate(seconds: int):
    return F.col("gap_s").between(0, seconds)


def with_anchors(gaps: DataFrame, seconds: Mapping[str, int], machine: Sequence[str] = MACHINE,
                 order: Sequence[str] = ORDER) -> DataFrame:
    """Add, per name in ``seconds``, the anchor ``struct(id, ts)`` of each vote's run for that ``S``.

    ``gaps`` must carry the segment column of :func:`with_gaps` (``keep_segment=True``).
    Non-candidate rows get themselves as anchor.
    """
    targets = {name: (~F.coalesce(is_candidate(s), F.lit(False)), F.struct("id", "ts"))
               for name, s in seconds.items()}
    return with_carried(gaps, machine, order, targets)


def candidate_runs(votes: DataFrame, seconds: int, machine: Sequence[str] = MACHINE,
                   order: Sequence[str] = ORDER) -> DataFrame:
    """Candidate rows with ``anchor_id`` and ``anchor_ts`` of their run."""
    validate_positive_int("S", seconds)
    return candidates_of_gaps(with_gaps(votes, machine, order, keep_segment=True), seconds, machine, order)


def candidates_of_gaps(gaps: DataFrame, seconds: int, machine: Sequence[str] = MACHINE,
                       order: Sequence[str] = ORDER) -> DataFrame:
    """Candidate rows with their run's anchor, from votes that already carry gaps and scan segments."""
    validate_positive_int("S", seconds)
    anchored = with_anchors(gaps, {"anchor": seconds}, machine, order).drop(SEGMENT)
    return (anchored.where(is_candidate(seconds))
            .withColumn("anchor_id", F.col("anchor.id"))
            .withColumn("anchor_ts", F.col("anchor.ts"))
            .drop("anchor"))


def run_summary(candidates: DataFrame, min_run: int, machine: Sequence[str] = MACHINE) -> DataFrame:
    """One row per reported run (``L >= Q + 1``) with its extent and gap range."""
    validate_positive_int("Q", min_run)
    runs = (candidates.groupBy(*machine, "anchor_id", "anchor_ts")
            .agg(F.count(F.lit(1)).alias("candidates"),
                 F.min(F.struct("ts", "id")).alias("_first"),
                 F.max("ts").alias("last_ts"),
                 F.min("gap_s").alias("min_gap"),
                 F.max("gap_s").alias("max_gap")))
    return (runs.where(F.col("candidates") >= min_run + 1)
            .select(*machine,
                    F.col("_first.id").alias("first_id"),
                    "anchor_id", "anchor_ts", "last_ts",
                    F.col("candidates").cast("long").alias("candidates"),
                    (F.col("candidates") + 1).cast("long").alias("votes"),
                    F.col("min_gap").cast("long").alias("min_gap"),
                    F.col("max_gap").cast("long").alias("max_gap")))


def burst_rows(candidates: DataFrame, runs: DataFrame, machine: Sequence[str] = MACHINE) -> DataFrame:
    """Candidates of reported runs; the first candidate of each run shows gap ``-1``.

    ``run_no`` is the id of the run's anchor vote: unique per run and stable.
    The run table is small next to the candidates, so adaptive execution can
    broadcast it; a skewed run is split by the skew-join rule otherwise.
    """
    keys = runs.select(*machine, "anchor_id", "first_id")
    rows = candidates.join(keys, on=[*machine, "anchor_id"], how="inner")
    return rows.select(
        *machine, "id", "ts",
        F.when(F.col("id") == F.col("first_id"), F.lit(RUN_HEAD_GAP)).otherwise(F.col("gap_s"))
        .cast("long").alias("gap_s"),
        F.col("anchor_id").cast("long").alias("run_no"))


def parameter_grid_runs(votes: DataFrame, seconds: Sequence[int], machine: Sequence[str] = MACHINE,
                        order: Sequence[str] = ORDER) -> DataFrame:
    """Run lengths for several ``S`` at once: one row per ``(s, machine, anchor)`` with ``candidates``.

    All anchors come out of one windowed pass; candidates are then exploded
    per ``S`` they qualify for and counted in one aggregation.
    """
    for s in seconds:
        validate_positive_int("S", s)
    gaps = with_gaps(votes, machine, order, keep_segment=True)
    names = {f"a{s}": s for s in seconds}
    anchored = with_anchors(gaps, names, machine, order).drop(SEGMENT)
    entries = F.array(*[
        F.when(is_candidate(s), F.struct(F.lit(s).alias("s"), F.col(f"a{s}.id").alias("anchor_id")))
        for s in seconds])
    exploded = (anchored.where(F.col("gap_s").between(0, max(seconds)))
                .select(*machine, F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")))
    return (exploded.groupBy(F.col("e.s").alias("s"), *machine, F.col("e.anchor_id").alias("anchor_id"))
            .agg(F.count(F.lit(1)).alias("candidates")))


def session_summary(votes: DataFrame, seconds: int, min_votes: int,
                    machine: Sequence[str] = MACHINE, order: Sequence[str] = ORDER) -> DataFrame:
    """Sessions of consecutive votes, each within ``seconds`` of the one before, of at least ``min_votes``.

    A session is a run plus its anchor: ``start`` is the anchor vote.
    """
    cands = candidate_runs(votes, seconds, machine, order)
    sessions = (cands.groupBy(*machine, "anchor_id", "anchor_ts")
                .agg(F.count(F.lit(1)).alias("candidates"), F.max("ts").alias("end_ts")))
    return (sessions.where(F.col("candidates") + 1 >= min_votes)
            .select(*machine, F.col("anchor_id").alias("start_id"), F.col("anchor_ts").alias("start_ts"),
                    "end_ts", (F.col("candidates") + 1).cast("long").alias("votes")))

