"""Jobs over raw log lines: the import, its error log and audits of the raw logs.

All jobs apply :func:`votetrail.operators.records.classify_lines` with the
calendar of the ``election_rounds`` table, so every view of a line agrees
with the import's verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import VOTE_EVENT, VOTE_MESSAGE, validate_region, validate_round
from votetrail.functions.text import latin9_decode
from votetrail.operators import records as R
from votetrail.session import shared_dir, shuffle_parts
from votetrail.sources import sinks
from votetrail.sources.tables import (LOG_TABLE_COLUMNS, calendar, log_lines, machine_log, read_log_table,
                                      spread_for_cpu)


def classified(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    lines = log_lines(spark, root)
    if region is not None:
        lines = lines.where(F.col("region") == validate_region(region))
    return R.classify_lines(spread_for_cpu(lines), calendar(spark, root))


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and read it back with the same schema.

    Used where one costly intermediate result (parsed lines) feeds several
    outputs: it is computed once, survives the loss of any executor, and the
    lineage of later stages starts at the written table.
    """
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def log_table_from_lines(spark: SparkSession, root: str, region: str | None = None,
                         round_no: int | None = None) -> DataFrame:
    """Accepted lines as log table rows with ids unique over the table, ascending in load order."""
    accepted = R.accepted_rows(classified(spark, root, region))
    if round_no is not None:
        accepted = accepted.where(F.col("round_no") == validate_round(round_no))
    return R.log_table_rows(R.number_table_rows(accepted))


def ingest_log_lines(spark: SparkSession, root: str, table_dir: str | None = None,
                     rejects_dir: str | None = None) -> DataFrame:
    """Turn raw lines into the partitioned log table and a rejects table; return the table.

    Both rounds are loaded in one pass.  Each written ``(region, round_no)``
    partition is replaced whole; the rejects keep origin, decoded line and reason.
    """
    table_dir = table_dir or shared_dir(spark, "ingest_log_lines", "log_table")
    rejects_dir = rejects_dir or shared_dir(spark, "ingest_log_lines", "rejects")
    judged = stage(spark, classified(spark, root).drop("line"), shared_dir(spark, "ingest_log_lines", "classified"))
    table = R.log_table_rows(R.number_table_rows(R.accepted_rows(judged)))
    sinks.write_partitioned(table, table_dir, sort_cols=("is_vote", "source", "ts"), clustered=True)
    R.rejected_rows(judged).write.mode("overwrite").parquet(rejects_dir)
    return read_log_table(spark, table_dir)


def record_ids(spark: SparkSession, root: str) -> DataFrame:
    """Accepted rows numbered from 1 within each region and round, by member, log file and line."""
    numbered = R.number_records(R.accepted_rows(classified(spark, root)))
    return numbered.select("region", "round_no", "id", "member", "log_file", "line_no")


def reject_records(spark: SparkSession, root: str, rejects_dir: str | None = None) -> DataFrame:
    """Every malformed line with origin, decoded text and reason, written as a table of its own."""
    return stage(spark, R.rejected_rows(classified(spark, root)), rejects_dir or shared_dir(spark, "reject_records"))


def reject_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejects per region and reason, with the logs and sources affected."""
    rejects = R.rejected_rows(classified(spark, root))
    per_log = rejects.groupBy("region", "reason", "member", "log_file", "source").agg(F.count(F.lit(1)).alias("n"))
    return (per_log.groupBy("region", "reason")
            .agg(F.sum("n").cast("long").alias("rejects"),
                 F.count_distinct("member", "log_file").alias("logs"),
                 F.count_distinct("source").alias("sources")))


def log_line_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line with its field count, parsed time, verdict and round."""
    c = classified(spark, root)
    return c.select("region", "member", "log_file", "line_no", "n_fields", "ts", "status", "round_no")


def latin9_text(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines decoded from ISO-8859-15, byte for byte."""
    return log_lines(spark, root).select("region", "member", "log_file", "line_no",
                                         latin9_decode(F.col("line")).alias("text"))


def _fate_counts(c: DataFrame) -> list:
    def n(cond):
        return F.count_if(cond).cast("long")
    return [F.count(F.lit(1)).alias("lines"),
            n((F.col("status") == R.STATUS_ACCEPTED) & (F.col("round_no") == 1)).alias("accepted_r1"),
            n((F.col("status") == R.STATUS_ACCEPTED) & (F.col("round_no") == 2)).alias("accepted_r2")]


def line_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per region: every line's fate, so that lines = accepted + rejected + other-day."""
    c = classified(spark, root)
    acc = F.col("status") == R.STATUS_ACCEPTED
    return (c.groupBy("region")
            .agg(*_fate_counts(c),
                 F.count_if(F.col("status").isin(*R.REJECT_REASONS)).cast("long").alias("rejected"),
                 F.count_if(F.col("status") == R.STATUS_OTHER_DAY).cast("long").alias("other_day"),
                 F.count_if(acc & (F.col("round_no") == 1) & F.col("is_vote")).cast("long").alias("votes_r1"),
                 F.count_if(acc & (F.col("round_no") == 2) & F.col("is_vote")).cast("long").alias("votes_r2")))


def ingest_counts_per_log(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the import per log: lines read, accepted per round, rejected by reason, other-day."""
    c = classified(spark, root)
    st = F.col("status")
    return (c.groupBy("region", "member", "log_file", "source")
            .agg(*_fate_counts(c),
                 *[F.count_if(st == r).cast("long").alias(f"rejected_{r}") for r in R.REJECT_REASONS],
                 F.count_if(st == R.STATUS_OTHER_DAY).cast("long").alias("other_day")))


def _well_formed(c: DataFrame) -> DataFrame:
    """Lines with six fields and a valid time, on any day; widths not checked."""
    return c.where(F.col("n_fields") == 6).where(F.col("ts").isNotNull())


def off_day_votes(spark: SparkSession, root: str) -> DataFrame:
    """Completed-vote records dated on neither election day."""
    c = classified(spark, root)
    return (_well_formed(c).where(F.col("status") == R.STATUS_OTHER_DAY).where(F.col("is_vote"))
            .select("region", "source", "member", "log_file", "line_no", "ts"))


def record_days(spark: SparkSession, root: str) -> DataFrame:
    """Records, votes and sources per region and calendar day of the raw logs."""
    c = _well_formed(classified(spark, root))
    return (c.groupBy("region", "day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("is_vote")).cast("long").alias("votes"),
                 F.count_distinct("source").alias("sources")))


def near_miss_votes(spark: SparkSession, root: str) -> DataFrame:
    """Accepted non-votes whose event and message match the vote marker loosely."""
    c = R.accepted_rows(classified(spark, root)).where(~F.col("is_vote"))
    loose_msg = F.regexp_replace(F.lower(F.col("message")), r"[.\s]+$", "")
    near = (F.lower(F.col("event")) == VOTE_EVENT.lower()) & (loose_msg == VOTE_MESSAGE.lower())
    kind = (F.when(F.col("message") == VOTE_MESSAGE, F.lit("event"))
            .when(F.col("event") == VOTE_EVENT, F.lit("message"))
            .otherwise(F.lit("both")))
    return (c.where(near)
            .select("region", "round_no", "source", "member", "log_file", "line_no", "event", "message",
                    kind.alias("kind")))


def duplicate_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line positions delivered more than once, and whether the copies agree byte for byte."""
    lines = log_lines(spark, root)
    return (lines.groupBy("region", "member", "log_file", "line_no")
            .agg(F.count(F.lit(1)).alias("copies"),
                 (F.min("line") == F.max("line")).alias("identical"))
            .where(F.col("copies") > 1))


def merged_sources(spark: SparkSession, root: str) -> DataFrame:
    """Machine keys whose lines come from more than one archive chain."""
    per_log = log_lines(spark, root).groupBy("region", "source", "member", "log_file").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_log.groupBy("region", "source")
            .agg(F.count_distinct("member").alias("members"),
                 F.count(F.lit(1)).alias("logs"),
                 F.sum("n").cast("long").alias("lines"))
            .where(F.col("members") > 1))


def partition_replace(spark: SparkSession, root: str, region: str = "SP", round_no: int = 2,
                      table_dir: str | None = None) -> DataFrame:
    """Replace the ``(region, round_no)`` partition of a stored log table with freshly ingested rows.

    The stored table starts as a copy of ``machine_log``; only the one
    partition is rewritten, and it is left empty when no new rows exist.
    """
    validate_region(region)
    validate_round(round_no)
    table_dir = table_dir or shared_dir(spark, "partition_replace", "log_table")
    log = machine_log(spark, root).select(*LOG_TABLE_COLUMNS)
    # Ids cut a region and round that is too long for one task.
    sinks.write_partitioned(log, table_dir, sort_cols=("id",), parts=shuffle_parts(log.count()))
    fresh = log_table_from_lines(spark, root, region, round_no)
    sinks.replace_partition(fresh, table_dir, {"region": region, "round_no": round_no})
    return read_log_table(spark, table_dir)
