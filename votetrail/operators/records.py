"""Validation and typing of raw log lines: the import's record rules.

Each raw line is judged in a fixed order:

1. ``arity``     -- the line must split into exactly six fields (a blank line has one);
2. ``timestamp`` -- field 1, untrimmed, must be ``d/m/yyyy H:MM:SS`` naming a real time;
3. ``other_day`` -- a record dated on no election day is dropped, not rejected;
4. ``width``     -- trimmed fields must fit their column widths;
5. ``accepted``  -- everything else becomes a typed log row of its round.

Everything is a column expression over the line, so classification is a
narrow, map-only stage that scales with the number of input files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.constants import (FIELD_WIDTHS, REASON_ARITY, REASON_TIMESTAMP, REASON_WIDTH, VOTE_EVENT,
                                 VOTE_MESSAGE)
from votetrail.functions.text import latin9_decode, parse_record_time, split_fields, trim_field
from votetrail.operators.sequence import SEGMENT, split_ordered, with_row_numbers

STATUS_OTHER_DAY = "other_day"
STATUS_ACCEPTED = "accepted"
REJECT_REASONS = (REASON_ARITY, REASON_TIMESTAMP, REASON_WIDTH)

TEXT_FIELDS = ("level", "contest", "event", "message", "hash")


def round_of_day(day: Column, calendar: Mapping[int, dt.date]) -> Column:
    """Round number whose election day is ``day``, else null."""
    expr = None
    for round_no, election_day in sorted(calendar.items()):
        cond = day == F.lit(election_day)
        expr = F.when(cond, F.lit(round_no)) if expr is None else expr.when(cond, F.lit(round_no))
    return expr.cast("int") if expr is not None else F.lit(None).cast("int")


def is_vote_marker(event: Column, message: Column) -> Column:
    """True exactly when event and message equal the vote marker (case matters)."""
    return (event == F.lit(VOTE_EVENT)) & (message == F.lit(VOTE_MESSAGE))


def _computed_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add ``columns`` through a one-row generator, so each is evaluated exactly once per row.

    Catalyst inlines projected expressions into later filters and projections;
    for the regular-expression parsing below that would repeat the costliest
    work for every reference.  A generator's output cannot be inlined.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def classify_lines(lines: DataFrame, calendar: Mapping[int, dt.date]) -> DataFrame:
    """Judge every raw line; one output row per input row.

    Adds ``text`` (decoded line), ``n_fields``, ``ts`` (null when arity or time
    fails), ``day``, ``status``, ``round_no`` (accepted lines only), the five
    trimmed text fields and ``is_vote``.
    """
    text = latin9_decode(F.col("line"))
    staged = _computed_once(lines, {"text": text})
    staged = _computed_once(staged, {"_fields": split_fields(F.col("text"))})
    six = F.size(F.col("_fields")) == 6
    parsed = {"n_fields": F.size(F.col("_fields")).cast("int"),
              "ts": F.when(six, parse_record_time(F.col("_fields")[0]))}
    for i, name in enumerate(TEXT_FIELDS, start=1):
        parsed[name] = F.when(six, trim_field(F.col("_fields")[i]))
    staged = _computed_once(staged, parsed)
    staged = staged.withColumn("day", F.to_date(F.col("ts")))
    staged = staged.withColumn("_round", round_of_day(F.col("day"), calendar))
    too_wide = None
    for name in TEXT_FIELDS:
        over = F.length(F.col(name)) > F.lit(FIELD_WIDTHS[name])
        too_wide = over if too_wide is None else (too_wide | over)
    status = (F.when(~six, F.lit(REASON_ARITY))
              .when(F.col("ts").isNull(), F.lit(REASON_TIMESTAMP))
              .when(F.col("_round").isNull(), F.lit(STATUS_OTHER_DAY))
              .when(too_wide, F.lit(REASON_WIDTH))
              .otherwise(F.lit(STATUS_ACCEPTED)))
    return (staged.withColumn("status", status)
            .withColumn("round_no", F.when(F.col("status") == STATUS_ACCEPTED, F.col("_round")))
            .withColumn("is_vote", is_vote_marker(F.col("event"), F.col("message")))
            .drop("_fields", "_round"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("status") == STATUS_ACCEPTED)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejects with their origin, the decoded line unchanged and the reason."""
    return (classified.where(F.col("status").isin(*REJECT_REASONS))
            .select("region", "source", "member", "log_file", "line_no",
                    F.col("text").alias("line"), F.col("status").alias("reason")))


def number_records(accepted: DataFrame, by: Sequence[str] = ("region", "round_no"),
                   order: Sequence[str] = ("member", "log_file", "line_no")) -> DataFrame:
    """Add ``id``: 1, 2, ... within ``by`` in load order (member, log file, line).

    Numbering is skew-safe (see :mod:`votetrail.operators.sequence`).  Identical
    copies of a line tie on the whole key and take consecutive numbers; a
    scan-order tiebreak lets the range split cut even a huge group of copies.
    """
    tagged = accepted.withColumn("_copy", F.monotonically_increasing_id())
    seg = split_ordered(tagged, by, (*order, "_copy"))
    return with_row_numbers(seg, by, (*order, "_copy"), name="id").drop(SEGMENT, "_copy")


def number_table_rows(accepted: DataFrame) -> DataFrame:
    """Add ``id`` unique over the whole log table: 1, 2, ... in region, round and load order.

    Within each machine ids ascend in load order (file, then line).
    """
    return number_records(accepted, by=(), order=("region", "round_no", "member", "log_file", "line_no"))


def log_table_rows(numbered: DataFrame) -> DataFrame:
    """Project numbered accepted lines to the log table's columns."""
    return numbered.select(
        F.col("id").cast("long"), "ts",
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_FIELDS],
        "is_vote", "source", "region", F.col("round_no").cast("int"))
