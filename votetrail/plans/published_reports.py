"""The published CSV reports: gap frequencies and bursts of every region and round.

Each job writes its reports below a folder (by default a new one in the shared
working folder) and returns the rows they were written from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import (DEFAULT_BURST_MIN_RUN, DEFAULT_BURST_SECONDS, validate_positive_int, validate_region,
                                 validate_round)
from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.operators.sequence import SEGMENT
from votetrail.plans import gap_reports
from votetrail.plans.line_reports import partition_replace, stage
from votetrail.session import shared_dir, shuffle_parts
from votetrail.sources import sinks
from votetrail.sources.tables import machine_log, read_log_table, restrict

FREQUENCIES, SEQUENCES = "frequencias", "sequencias"


def gap_histogram(spark: SparkSession, root: str, region: str | None = None, round_no: int | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """The gap histogram, with one CSV report for each region and round."""
    out_dir = out_dir or shared_dir(spark, "gap_histogram")
    hist = stage(spark, gap_reports.gap_histogram(spark, root, region, round_no), f"{out_dir}/table")
    gap_reports.write_gap_histogram_csv(hist, f"{out_dir}/reports")
    return hist


def vote_bursts(spark: SparkSession, root: str, seconds: int = DEFAULT_BURST_SECONDS, min_run: int = DEFAULT_BURST_MIN_RUN,
                region: str | None = None, round_no: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The rows of reported bursts, with one CSV report for each region and round and a table of counts."""
    out_dir = out_dir or shared_dir(spark, "vote_bursts")
    rows = stage(spark, gap_reports.vote_bursts(spark, root, seconds, min_run, region, round_no), f"{out_dir}/table")
    gap_reports.write_bursts_csv(spark, root, rows, f"{out_dir}/reports", seconds, min_run, region, round_no)
    (rows.groupBy("region", "round_no").agg(F.count_if(F.col("gap_s") == B.RUN_HEAD_GAP).alias("bursts"))
     .write.mode("overwrite").parquet(f"{out_dir}/counts"))
    return rows


def write_reports(log: DataFrame, out_dir: str, seconds: int, min_run: int, region_rounds: list[tuple[str, int]]) -> None:
    """Write both reports of each of ``region_rounds``, replacing their earlier ones and no others."""
    votes = G.votes_only(log)
    parts = shuffle_parts(votes.count())
    gaps = stage(log.sparkSession, G.with_gaps(votes, keep_segment=True, partitions=parts), shared_dir(log.sparkSession, "gaps"))
    # Both scans sort a task's votes, so long logs are dealt to more tasks.
    candidates = B.candidates_of_gaps(gaps.repartition(parts, SEGMENT) if parts else gaps, seconds)
    bursts = B.burst_rows(candidates, B.run_summary(candidates, min_run))
    endings = {FREQUENCIES: "t.csv", SEQUENCES: f"t-{seconds}s-{min_run}q.csv"}

    def write(rows: DataFrame, kind: str, columns: dict[str, str], order: tuple[str, ...]) -> None:
        name = F.concat("region", F.lit("-"), "round_no", F.lit(endings[kind]))
        sinks.write_csv_report(
            rows.withColumn("report", name).withColumn("uf", F.col("region")), f"{out_dir}/{kind}",
            partition_cols=("report",), columns=tuple(columns), sort_cols=order, header_names=tuple(columns.values()),
            expected_partitions=[{"report": f"{region}-{round_no}{endings[kind]}"} for region, round_no in region_rounds])

    write(G.gap_histogram(gaps), FREQUENCIES,
          {"uf": "uf", "gap_s": "segundos_depois", "frequency": "frequencia"}, ("gap_s",))
    write(bursts, SEQUENCES,
          {"uf": "uf", "id": "id", "source": "arquivo", "ts": "data_hora", "gap_s": "segundos_depois"}, ("source", "ts", "id"))


def report_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each report as it stands: its name, region, round, data lines and total (votes or bursts)."""
    def read(kind: str, columns: str, amount) -> DataFrame:
        lines = spark.read.schema(f"{columns}, report string").option("sep", ";").csv(f"{out_dir}/{kind}")
        data = F.col("uf") != "uf"  # any other line is the header
        return lines.groupBy("report").agg(
            F.count_if(data).alias("lines"), F.coalesce(F.sum(F.when(data, amount)), F.lit(0)).cast("long").alias("total")) \
            .select(F.concat(F.lit(f"{kind}/"), "report").alias("report"), F.split("report", "-")[0].alias("region"),
                    F.substring(F.split("report", "-")[1], 1, 1).cast("int").alias("round_no"), "lines", "total")

    return read(FREQUENCIES, "uf string, gap string, frequency string", F.expr("try_cast(frequency AS long)")).union(
        read(SEQUENCES, "uf string, id string, source string, time string, gap string",
             (F.col("gap") == str(B.RUN_HEAD_GAP)).cast("long")))


def refresh_reports(spark: SparkSession, root: str, region: str = "SP", round_no: int = 2,
                    seconds: int = DEFAULT_BURST_SECONDS, min_run: int = DEFAULT_BURST_MIN_RUN,
                    out_dir: str | None = None) -> DataFrame:
    """Write all reports, reload one region and round from its raw lines and write that one's reports anew.

    A report without data consists of its header.  Returns one row for each
    report, read from the files.
    """
    validate_region(region)
    validate_round(round_no)
    validate_positive_int("S", seconds)
    validate_positive_int("Q", min_run)
    out_dir = out_dir or shared_dir(spark, "refresh_reports")
    log = machine_log(spark, root)
    found = [(r["region"], r["round_no"]) for r in log.select("region", "round_no").distinct().collect()]
    write_reports(log, out_dir, seconds, min_run, found)
    partition_replace(spark, root, region, round_no, f"{out_dir}/log_table")
    reloaded = restrict(read_log_table(spark, f"{out_dir}/log_table"), region, round_no)
    write_reports(reloaded, out_dir, seconds, min_run, [(region, round_no)])
    return report_totals(spark, out_dir)
