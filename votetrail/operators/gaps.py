"""Time between consecutive votes of one machine, and histograms of it.

A machine is ``(region, round_no, source)``.  Its votes are ordered by ``ts``
and then ``id``; each vote's gap is the whole seconds since the machine's
previous vote, null for its first vote.  Rows that are not votes are removed
before any ordering, so they never influence a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from votetrail.functions.timecols import seconds_between
from votetrail.operators.sequence import SEGMENT, split_ordered, with_previous

MACHINE = ("region", "round_no", "source")
ORDER = ("ts", "id")
NULL_GAP = -1


def votes_only(log: DataFrame, columns: Sequence[str] = (*MACHINE, *ORDER)) -> DataFrame:
    """Vote rows of the log table, projected to ``columns`` (pruned at the scan)."""
    return log.where(F.col("is_vote")).select(*columns)


def with_gaps(votes: DataFrame, machine: Sequence[str] = MACHINE,
              order: Sequence[str] = ORDER, keep_segment: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``prev_ts``, ``prev_id`` and ``gap_s`` to one row per vote.

    ``order`` must end in a unique column.  The scan is skew-safe: see
    :mod:`votetrail.operators.sequence`; ``partitions`` sets its number of tasks.
    """
    seg = split_ordered(votes, machine, order, partitions)
    carried = [c for c in dict.fromkeys(["ts", "id", *order])]
    out = with_previous(seg, machine, order, carried)
    out = out.withColumn("gap_s", seconds_between(F.col("prev_ts"), F.col("ts")))
    extra = [f"prev_{c}" for c in carried if c not in ("ts", "id")]
    if extra:
        out = out.drop(*extra)
    return out if keep_segment else out.drop(SEGMENT)


def gap_histogram(gaps: DataFrame, group: Sequence[str] = ("region", "round_no")) -> DataFrame:
    """Count votes per exact gap; the first vote of each machine counts under ``-1``."""
    return (gaps
            .groupBy(*group, F.coalesce(F.col("gap_s"), F.lit(NULL_GAP)).cast("long").alias("gap_s"))
            .agg(F.count(F.lit(1)).alias("frequency")))


def histogram_round_diff(hist: DataFrame) -> DataFrame:
    """Put rounds 1 and 2 of each region side by side, gap by gap."""
    wide = (hist.groupBy("region", "gap_s")
            .agg(F.sum(F.when(F.col("round_no") == 1, F.col("frequency")).otherwise(0)).alias("freq_r1"),
                 F.sum(F.when(F.col("round_no") == 2, F.col("frequency")).otherwise(0)).alias("freq_r2")))
    return wide.select("region", "gap_s",
                       F.col("freq_r1").cast("long").alias("freq_r1"),
                       F.col("freq_r2").cast("long").alias("freq_r2"),
                       (F.col("freq_r2") - F.col("freq_r1")).cast("long").alias("diff"))


def replace_groups(stored: DataFrame, update: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``stored`` whose key group is absent from ``update``, plus all of ``update``.

    Whole key groups are replaced: a group in the update loses all of its
    stored rows, even rows the update does not repeat.
    """
    updated_keys = update.select(*keys).distinct()
    kept = stored.join(updated_keys, on=list(keys), how="left_anti")
    return kept.unionByName(update)
