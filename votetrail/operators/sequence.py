"""Ordered scans over long, possibly skewed sequences.

Gap and burst analysis needs, for every vote, values from earlier votes of the
same machine: the previous vote (a lag) and the last vote that broke a run (a
carry-forward).  A plain ``Window.partitionBy(machine)`` sends each machine to
a single task, and one machine key can hold a large share of all rows (merged
logs share a key).  These operators split every sequence into contiguous
segments instead:

1. ``split_ordered`` range-partitions rows on the full ordering key
   ``(by..., order...)``.  The range bounds come from a sample, so a hot key
   is cut into many partitions; partition number and key become a segment tag.
   The tagged rows are written to the shared folder once, so that everything
   derived from them sees the same segments, also after an executor is lost.
2. Windows run per segment: every task sees a bounded slice.
3. Every segment is summed up in one row, combined before the shuffle; it
   carries the values of earlier segments into the next ones.  Windows and joins use the tag alone, which
   is never null, so the rows are shuffled once even if the summary is too
   large for adaptive execution to broadcast it.

Lags and carry-forwards need an ordering that is total (for the log table,
``ts`` then the unique ``id``) so that "the previous row" is well defined.
Rows with equal ordering keys always land in the same segment, which is why
running sums and row numbers are exact even with ties.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from votetrail.session import shared_dir

SEGMENT = "_segment"
PART_DIGITS = 8


def _segment_tag(by: Sequence[str]) -> Column:
    """The number of the row's part, then its ``by`` values with their lengths (a dash for a null)."""
    values = [F.col(c).cast("string") for c in by]
    return F.concat(F.lpad(F.spark_partition_id().cast("string"), PART_DIGITS, "0"),
                    *[F.coalesce(F.concat(F.length(v), F.lit(":"), v), F.lit("-")) for v in values])


def segment_part() -> Column:
    """The part of the range split that a tagged row lies in, whatever its key."""
    return F.substring(SEGMENT, 1, PART_DIGITS)


def split_ordered(df: DataFrame, by: Sequence[str], order: Sequence[str],
                  partitions: int | None = None) -> DataFrame:
    """Range-partition ``df`` on ``by + order``, tag each row with its segment and write the result once.

    Range bounds come from a sample that differs between plans; reading the
    written rows is what lets per-segment windows and summaries be combined.
    With ``partitions``, the segments are also dealt to so many tasks when they are read.
    """
    keys = [F.col(c) for c in (*by, *order)]
    parted = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    tagged = parted.withColumn(SEGMENT, _segment_tag(by))
    path = shared_dir(df.sparkSession, "segments")
    tagged.write.mode("overwrite").parquet(path)
    rows = df.sparkSession.read.schema(tagged.schema).parquet(path)
    return rows.repartition(partitions, SEGMENT) if partitions else rows


def _segment_window(order: Sequence[str]):
    return Window.partitionBy(SEGMENT).orderBy(*order)


def with_previous(df: DataFrame, by: Sequence[str], order: Sequence[str],
                  columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` holding column ``c`` of the previous row in ``order`` within ``by``.

    ``df`` must come from :func:`split_ordered` with the same ``by`` and ``order``.
    The first row of each ``by`` group gets nulls.
    """
    window = _segment_window(order)
    packed = F.struct(*[F.col(c).alias(c) for c in columns])
    local = df.withColumn("_prev_local", F.lag(packed).over(window))

    # The first row of a segment follows the last row of the segment before.
    last = df.groupBy(*by, SEGMENT).agg(F.max_by(packed, F.struct(*order)).alias("_last"))
    carry = (last
             .withColumn("_carry", F.lag(F.col("_last")).over(Window.partitionBy(*by).orderBy(SEGMENT)))
             .select(SEGMENT, "_carry"))

    joined = local.join(carry, SEGMENT, "left")
    prev = F.coalesce(F.col("_prev_local"), F.col("_carry"))
    return (joined
            .withColumn("_prev", prev)
            .select(*df.columns, *[F.col(f"_prev.{c}").alias(prefix + c) for c in columns]))


def with_carried(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 targets: Mapping[str, tuple[Column, Column]]) -> DataFrame:
    """Carry values forward from marked rows.

    ``targets`` maps an output name to ``(mark, value)``: for every row the
    output holds ``value`` of the last row at or before it (in ``order``,
    within ``by``) whose ``mark`` is true, or null when there is none.
    ``df`` must come from :func:`split_ordered`.  All targets share one window.
    """
    window = _segment_window(order)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local, newest = df, []
    for name, (mark, value) in targets.items():
        marked = F.when(mark, value)
        local = local.withColumn(f"_l_{name}", F.last(marked, ignorenulls=True).over(running))
        newest.append(F.max_by(marked, F.when(marked.isNotNull(), F.struct(*order))).alias(f"_l_{name}"))

    # Later segments take the newest marked value before them.
    before = Window.partitionBy(*by).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    summary = df.groupBy(*by, SEGMENT).agg(*newest).select(SEGMENT, *[
        F.last(F.col(f"_l_{name}"), ignorenulls=True).over(before).alias(f"_c_{name}") for name in targets])

    joined = local.join(summary, SEGMENT, "left")
    outs = [F.coalesce(F.col(f"_l_{name}"), F.col(f"_c_{name}")).alias(name) for name in targets]
    return joined.select(*df.columns, *outs)


def with_running_sums(df: DataFrame, by: Sequence[str], order: Sequence[str],
                      sums: Mapping[str, Column]) -> DataFrame:
    """Add running totals: for each name, the sum of its expression over rows up to and including this one.

    ``df`` must come from :func:`split_ordered`.  Each segment sums locally, and
    the totals of earlier segments give the offsets.  Rows that tie on the
    whole ordering key fall in one segment and are summed in either order.
    """
    window = _segment_window(order)
    running = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df
    for name, expr in sums.items():
        local = local.withColumn(f"_r_{name}", F.coalesce(F.sum(expr.cast("long")).over(running), F.lit(0)))
    before = Window.partitionBy(*by).orderBy(SEGMENT).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*by, SEGMENT).agg(*[F.sum(expr.cast("long")).alias(f"_t_{n}") for n, expr in sums.items()])
    offsets = totals.select(SEGMENT, *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in sums])
    joined = local.join(offsets, SEGMENT, "left")
    return joined.select(*df.columns, *[
        (F.col(f"_o_{n}") + F.col(f"_r_{n}")).cast("long").alias(n) for n in sums])


def with_row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "row_no") -> DataFrame:
    """Number rows 1, 2, ... within ``by`` in ``order`` without gaps.

    ``df`` must come from :func:`split_ordered`.  Identical ordering keys take
    consecutive numbers in either order.
    """
    return with_running_sums(df, by, order, {name: F.lit(1)})
