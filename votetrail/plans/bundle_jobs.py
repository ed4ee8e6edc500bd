"""Jobs over the region bundles: listing, archive expansion, the import and the end-to-end run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import (DEFAULT_BURST_MIN_RUN, DEFAULT_BURST_SECONDS, REASON_ARCHIVE, validate_region,
                                 validate_round)
from votetrail.operators import bursts as B
from votetrail.operators import gaps as G
from votetrail.operators import records as R
from votetrail.operators.sequence import SEGMENT
from votetrail.plans.gap_reports import write_gap_histogram_csv
from votetrail.session import shared_dir
from votetrail.sources import archives as A
from votetrail.sources import sinks
from votetrail.plans.line_reports import stage
from votetrail.sources.seven_zip import open_entries
from votetrail.sources.tables import LOG_TABLE_COLUMNS, bundle_members, calendar, read_log_table, spread_for_cpu

ACTION_SKIP = "skip"
ACTION_ARCHIVE = "archive"
ACTION_REJECT = "reject"


COPY_KEYS = ["region", "member", "received_at", "size_bytes"]


def first_copies(members: DataFrame) -> DataFrame:
    """Keys of the earliest copy of each ``(region, member)``, read without any payload; ``n`` counts rows that share them.

    A copy without an arrival time comes after those that have one.
    """
    return (members.groupBy(*COPY_KEYS).agg(F.count("*").alias("n"))
            .groupBy("region", "member")
            .agg(F.min(F.struct(F.col("received_at").isNull().alias("late"), "received_at", "size_bytes", "n")).alias("_k"))
            .select("region", "member", "_k.*").drop("late"))


def distinct_members(members: DataFrame) -> DataFrame:
    """One copy of each ``(region, member)``: later deliveries of the same file are copies.

    The earliest copy is chosen on keys alone, and the payload rows are filtered
    against that small key table with a semi join, which adaptive execution
    broadcasts when its measured size allows; payload bytes move only if it does
    not.  Only if copies agree in arrival and size are payloads hashed to choose.
    """
    first = first_copies(members)
    keys = first.select(*(F.col(k).alias(f"_{k}") for k in COPY_KEYS))
    chosen = members.join(keys, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in COPY_KEYS)), "left_semi")
    if first.where("n > 1").isEmpty():
        return chosen
    hashed = chosen.withColumn("_h", F.xxhash64("payload"))
    return hashed.join(hashed.groupBy("region", "member").agg(F.min("_h").alias("_h")), ["region", "member", "_h"], "left_semi").drop("_h")


def member_listing(members: DataFrame) -> DataFrame:
    """Each bundle row with the import's action: skip (companion), archive (ZIP opens) or reject."""
    skipped = (members.where(A.is_skipped("member"))
               .select("region", "member", "size_bytes", F.lit(ACTION_SKIP).alias("action")))
    opened = (members.where(~A.is_skipped("member"))
              .select("region", "member", "size_bytes",
                      F.when(F.pandas_udf(A.opens_as_zip_series, "boolean")(F.col("payload")), F.lit(ACTION_ARCHIVE))
                      .otherwise(F.lit(ACTION_REJECT)).alias("action")))
    return skipped.unionByName(opened)


def bundle_member_listing(spark: SparkSession, root: str) -> DataFrame:
    """List every bundle file with what the import will do with it, before any log is read."""
    return member_listing(bundle_members(spark, root))


def members_of(spark: SparkSession, root: str, region: str | None = None) -> DataFrame:
    members = bundle_members(spark, root)
    if region is not None:
        members = members.where(F.col("region") == validate_region(region))
    return distinct_members(members)


def expanded(spark: SparkSession, root: str) -> DataFrame:
    """The expansion of all ZIP archives; jobs that only list what they hold take a 7z archive for a reject."""
    exp = A.expand_members(members_of(spark, root))
    return exp.withColumn("kind", F.when(F.col("kind") == A.KIND_7Z, A.KIND_REJECT).otherwise(F.col("kind")))


def logs_of(exp: DataFrame) -> DataFrame:
    return exp.where(F.col("kind") == A.KIND_LOG)


def archive_log_extract(spark: SparkSession, root: str) -> DataFrame:
    """Every log found in the bundles at any depth, with its machine key, archive chain, size and lines."""
    return logs_of(expanded(spark, root)).select(
        "region", "member", "source", "log_file", F.length("content").cast("long").alias("bytes"),
        A.line_count("content").alias("lines"))


def archive_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Bundle files and archive entries that should hold logs but do not open as archives."""
    return (expanded(spark, root).where(F.col("kind") == A.KIND_REJECT)
            .select("region", "member", "depth", F.lit(REASON_ARCHIVE).alias("reason")))


def bundle_integrity_check(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Unpack every file in the delivered archives and tell which are whole.

    The damaged ones are also written as a table of their own, ``damaged``, so
    that logs missing from an import can be asked for again.
    """
    out_dir = out_dir or shared_dir(spark, "bundle_integrity_check")
    checked = stage(spark, A.check_members(distinct_members(bundle_members(spark, root))), f"{out_dir}/checked")
    checked.where(~F.col("whole")).write.mode("overwrite").parquet(f"{out_dir}/damaged")
    return checked


def bundle_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per region: files by action, bytes, logs found and the latest arrival."""
    members = bundle_members(spark, root)
    listing = member_listing(members)
    per_action = listing.groupBy("region").agg(
        F.count(F.lit(1)).alias("members"),
        *[F.count_if(F.col("action") == a).cast("long").alias(n)
          for a, n in ((ACTION_SKIP, "skipped"), (ACTION_ARCHIVE, "archives"), (ACTION_REJECT, "rejected"))],
        F.sum("size_bytes").cast("long").alias("bytes"))
    arrivals = members.groupBy("region").agg(F.max("received_at").alias("last_received"))
    logs = logs_of(expanded(spark, root)).groupBy("region").agg(F.count(F.lit(1)).alias("logs"))
    return (per_action.join(arrivals, "region").join(logs, "region", "left")
            .select("region", "members", "skipped", "archives", "rejected", "bytes",
                    F.coalesce("logs", F.lit(0)).cast("long").alias("logs"), "last_received"))


def staged_expansion(spark: SparkSession, root: str, out_dir: str, region: str | None = None) -> DataFrame:
    """Expand the bundles once and keep the logs found in ``out_dir/expanded``.

    The expansion is the only Python step of the import; writing its output to
    the shared folder lets the table, the rejects and the counts read it
    instead of opening every archive again, and cuts the lineage there.  7z
    archives, told by their content, are opened too.
    """
    return whole_expansion(A.expand_members(members_of(spark, root, region)), f"{out_dir}/expanded")


def whole_expansion(exp: DataFrame, path: str) -> DataFrame:
    """Write an expansion below ``path`` and go on with the 7z archives in it, one level of them after the other."""
    levels = []
    while not levels or not levels[-1].where(F.col("kind") == A.KIND_7Z).isEmpty():
        if levels:
            exp = open_entries(levels[-1].where(F.col("kind") == A.KIND_7Z))
        levels.append(stage(exp.sparkSession, exp, f"{path}/level-{len(levels)}"))
    return reduce(DataFrame.union, levels).where(F.col("kind") != A.KIND_7Z)


def bundle_outputs(exp: DataFrame, cal: dict, stage_dir: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Numbered log table rows, all rejects and per-log counts of one expansion.

    With ``stage_dir`` the judged lines are written there once and the three
    outputs read them, instead of each parsing the lines again.
    """
    lines = A.log_lines_of(logs_of(exp))
    judged = R.classify_lines(spread_for_cpu(lines), cal)
    if stage_dir:
        judged = stage(exp.sparkSession, judged.drop("line"), stage_dir)
    table = R.log_table_rows(R.number_table_rows(R.accepted_rows(judged)))
    archive_rej = (exp.where(F.col("kind") == A.KIND_REJECT)
                   .select("region", "source", "member", F.lit(None).cast("string").alias("log_file"),
                           F.lit(None).cast("long").alias("line_no"), F.lit(None).cast("string").alias("line"),
                           F.lit(REASON_ARCHIVE).alias("reason")))
    rejects = archive_rej.unionByName(R.rejected_rows(judged))
    st = F.col("status")
    counts = judged.groupBy("region", "member", "log_file", "source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(st == R.STATUS_ACCEPTED).cast("long").alias("accepted"),
        F.count_if(st.isin(*R.REJECT_REASONS)).cast("long").alias("rejected"),
        F.count_if(st == R.STATUS_OTHER_DAY).cast("long").alias("other_day"))
    return table, rejects, counts


def ingest_bundles(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Expand every region's bundle and load all logs into the partitioned log table."""
    return import_members(bundle_members(spark, root), calendar(spark, root), out_dir or shared_dir(spark, "ingest_bundles"))


def import_members(members: DataFrame, cal: dict, out_dir: str) -> DataFrame:
    """Import bundle files, whose archives are ZIP or 7z files, into the log table.

    Writes ``log_table`` (partitioned by region and round, each written
    partition replaced whole), ``rejects`` (reasons archive, arity, timestamp,
    width) and ``log_counts`` (accepted, rejected and other-day lines per log)
    below ``out_dir``, and returns the log table.
    """
    exp = whole_expansion(A.expand_members(distinct_members(members)), f"{out_dir}/expanded")
    table, rejects, counts = bundle_outputs(exp, cal, f"{out_dir}/classified")
    sinks.write_partitioned(table, f"{out_dir}/log_table", sort_cols=("is_vote", "source", "ts"), clustered=True)
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects")
    counts.write.mode("overwrite").parquet(f"{out_dir}/log_counts")
    return read_log_table(members.sparkSession, f"{out_dir}/log_table")


def ingest_region_round(spark: SparkSession, root: str, region: str = "SP", round_no: int = 2,
                        out_dir: str | None = None) -> DataFrame:
    """The import command for one region and round: replace that partition, write the rejects.

    Records dated on the other round's day are dropped like any other day;
    rejects of every day are written.  An empty or logless bundle leaves the
    partition empty.
    """
    validate_region(region)
    validate_round(round_no)
    out_dir = out_dir or shared_dir(spark, "ingest_region_round")
    cal = {k: v for k, v in calendar(spark, root).items() if k == round_no}
    table, rejects, _ = bundle_outputs(staged_expansion(spark, root, out_dir, region), cal)
    sinks.replace_partition(table, f"{out_dir}/log_table", {"region": region, "round_no": round_no})
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/region={region}/round_no={round_no}")
    return read_log_table(spark, f"{out_dir}/log_table")


def ingest_then_analyse(spark: SparkSession, root: str, out_dir: str | None = None,
                        seconds: int = DEFAULT_BURST_SECONDS, min_run: int = DEFAULT_BURST_MIN_RUN) -> DataFrame:
    """Import all bundles, then write gap histograms and burst reports of every region and round.

    Ids ascend in member, log file and line order within each region and
    round, so ordering votes by time then id breaks equal times by load
    position.  Returns the burst rows.
    """
    out_dir = out_dir or shared_dir(spark, "ingest_then_analyse")
    table = ingest_bundles(spark, root, out_dir)
    # Gaps are computed once; the histogram and the bursts both read them.
    gaps = stage(spark, G.with_gaps(G.votes_only(table), keep_segment=True), f"{out_dir}/vote_gaps")
    write_gap_histogram_csv(G.gap_histogram(gaps.drop(SEGMENT)), f"{out_dir}/histograms")
    cands = B.candidates_of_gaps(gaps, seconds)
    rows = B.burst_rows(cands, B.run_summary(cands, min_run)).select(
        "region", "round_no", "id", "source", "ts", "gap_s", "run_no")
    rows = stage(spark, rows, f"{out_dir}/bursts_table")
    expected = [{"region": r["region"], "round_no": r["round_no"]}
                for r in table.select("region", "round_no").distinct().collect()]
    sinks.write_csv_report(rows.withColumn("uf", F.col("region")), f"{out_dir}/bursts/s={seconds}/q={min_run}",
                           partition_cols=("region", "round_no"), columns=("uf", "id", "source", "ts", "gap_s"),
                           sort_cols=("source", "ts", "id"),
                           header_names=("uf", "id", "arquivo", "data_hora", "segundos_depois"),
                           expected_partitions=expected)
    return rows


# Ids of rows loaded in batches: the batch number above bit 40.
BATCH_ID_SHIFT = 40

LOG_TABLE_DDL = ("id long, ts timestamp_ntz, level string, contest string, event string, message string, "
                 "hash string, is_vote boolean, source string, region string, round_no int")
LEDGER_SCHEMA = "region string, member string, received_at timestamp_ntz, batch long"


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).option("basePath", path).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def load_batch(members: DataFrame, cal: dict, out_dir: str, batch: int) -> None:
    """Load ``members`` (one copy of each) as one batch of a restartable import.

    Table rows and rejects go to the batch's own folders.  Writing its members to
    the ledger comes last and is the commit: rows of a batch that isn't in the
    ledger don't count, and the next attempt at that number replaces them.
    """
    spark = members.sparkSession
    expansion = whole_expansion(A.expand_members(members), f"{out_dir}/expanded/batch={batch}")
    table, rejects, _ = bundle_outputs(expansion, cal, f"{out_dir}/classified/batch={batch}")
    (table.withColumn("id", F.col("id") + F.lit(batch << BATCH_ID_SHIFT))
     .write.mode("overwrite").partitionBy("region", "round_no").parquet(f"{out_dir}/log_table/batch={batch}"))
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/batch={batch}")
    # One file, so that the commit is there or not; it has a short row for each member.
    (members.select("region", "member", "received_at").repartition(1)
     .write.mode("overwrite").parquet(f"{out_dir}/ledger/batch={batch}"))


def committed_batches(spark: SparkSession, out_dir: str) -> list[int]:
    ledger = _read_or_empty(spark, f"{out_dir}/ledger", LEDGER_SCHEMA)
    return sorted(r["batch"] for r in ledger.select("batch").distinct().collect())


def pending_members(members: DataFrame, out_dir: str) -> DataFrame:
    """One copy of each member that no committed batch holds."""
    ledger = _read_or_empty(members.sparkSession, f"{out_dir}/ledger", LEDGER_SCHEMA)
    return distinct_members(members.join(ledger.select("region", "member"), ["region", "member"], "left_anti"))


def committed_rows(spark: SparkSession, out_dir: str, name: str = "log_table", schema: str = LOG_TABLE_DDL) -> DataFrame:
    """Rows of all committed batches of ``log_table`` or ``rejects``."""
    stored = _read_or_empty(spark, f"{out_dir}/{name}", f"{schema}, batch long")
    return stored.where(F.col("batch").isin(committed_batches(spark, out_dir))).drop("batch")


def incremental_bundle_ingest(spark: SparkSession, root: str, out_dir: str | None = None,
                              cutoffs: list | None = None) -> DataFrame:
    """Load bundle files in batches of arrival time, adding to the log table.

    Batch ``i`` takes the files received up to ``cutoffs[i]`` (by default the
    end of each day on which files arrived) that no earlier batch has loaded.  The
    ledger names every loaded file, so a later call loads all others, also those
    that arrived before the last batch but became visible after it, and those of a
    batch that was cut short.  Files without an arrival time go with the first batch.
    """
    out_dir = out_dir or shared_dir(spark, "incremental_bundle_ingest")
    members = bundle_members(spark, root)
    cal = calendar(spark, root)
    if cutoffs is None:
        days = [r["d"] for r in members.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
        cutoffs = [F.lit(d).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY") for d in days]
    else:
        cutoffs = [F.lit(c).cast("timestamp_ntz") for c in cutoffs]
    for cutoff in cutoffs:
        ledger = _read_or_empty(spark, f"{out_dir}/ledger", LEDGER_SCHEMA)
        last = ledger.agg(F.max("batch")).first()[0]
        todo = pending_members(members.where((F.col("received_at") < cutoff) | F.col("received_at").isNull()), out_dir)
        if not todo.isEmpty():
            load_batch(todo, cal, out_dir, 0 if last is None else last + 1)
    return committed_rows(spark, out_dir).select(*LOG_TABLE_COLUMNS)


def ingest_resume(spark: SparkSession, root: str, out_dir: str | None = None, chunks: int = 16,
                  stop_after: int | None = None) -> DataFrame:
    """The bundle import in restartable chunks of files.

    Files that aren't committed yet are dealt to ``chunks`` folders by a hash of
    region and name, which reads their payloads once; each folder is then loaded
    as a batch.  A stop at any point (``stop_after`` stops after that many chunks)
    and a restart, also with another number of chunks or with new files, give
    exactly the rows of one uninterrupted run; the returned table holds committed
    files only.
    """
    out_dir = out_dir or shared_dir(spark, "ingest_resume")
    cal = calendar(spark, root)
    todo = pending_members(bundle_members(spark, root), out_dir)
    dealt = shared_dir(spark, "ingest_resume", "chunks")
    schema = todo.schema
    (todo.where(~A.is_skipped("member")).withColumn("chunk", F.pmod(F.xxhash64("region", "member"), F.lit(chunks)))
     .write.mode("overwrite").partitionBy("chunk").parquet(dealt))
    pending = _read_or_empty(spark, dealt, f"{schema.toDDL()}, chunk long")
    waiting = sorted(r["chunk"] for r in pending.select("chunk").distinct().collect())
    batch = max(committed_batches(spark, out_dir), default=-1) + 1
    for number, chunk in enumerate(waiting[:stop_after], batch):
        load_batch(pending.where(F.col("chunk") == chunk).drop("chunk"), cal, out_dir, number)
    return committed_rows(spark, out_dir).select(*LOG_TABLE_COLUMNS)
