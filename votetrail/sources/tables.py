"""Readers for the project's tables, always with a fixed schema.

Each table is one Parquet dataset below a root directory (``<root>/<name>.parquet``).
The log table may also be a directory partitioned by ``region`` and ``round_no``;
filters on those columns then prune whole directories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from votetrail.constants import ROUNDS, validate_region, validate_round

MACHINE_LOG_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("round_no", T.IntegerType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("level", T.StringType()),
    T.StructField("contest", T.StringType()),
    T.StructField("event", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("hash", T.StringType()),
    T.StructField("is_vote", T.BooleanType()),
    T.StructField("source", T.StringType()),
])

# Column order of the log table as the import writes it.
LOG_TABLE_COLUMNS = ("id", "ts", "level", "contest", "event", "message", "hash",
                     "is_vote", "source", "region", "round_no")

LOG_LINES_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

BUNDLE_MEMBERS_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("payload", T.BinaryType()),
])

ELECTION_ROUNDS_SCHEMA = T.StructType([
    T.StructField("round_no", T.IntegerType()),
    T.StructField("election_day", T.DateType()),
])

UF_CODES_SCHEMA = T.StructType([
    T.StructField("uf", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("abroad", T.BooleanType()),
])

SCHEMAS = {
    "machine_log": MACHINE_LOG_SCHEMA,
    "log_lines": LOG_LINES_SCHEMA,
    "bundle_members": BUNDLE_MEMBERS_SCHEMA,
    "election_rounds": ELECTION_ROUNDS_SCHEMA,
    "uf_codes": UF_CODES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def machine_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "machine_log")


def log_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "log_lines")


def bundle_members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bundle_members")


def election_rounds(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "election_rounds")


def uf_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "uf_codes")


def restrict(df: DataFrame, region: str | None = None, round_no: int | None = None) -> DataFrame:
    """Keep one region and/or round, after checking the values.

    The filters sit directly on the scan, so Parquet pushes them down and a
    partitioned table prunes the other partitions.
    """
    if region is not None:
        df = df.where(F.col("region") == F.lit(validate_region(region)))
    if round_no is not None:
        df = df.where(F.col("round_no") == F.lit(validate_round(round_no)))
    return df


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a log table written by the import (partitioned by region and round_no)."""
    cols = [c for c in LOG_TABLE_COLUMNS]
    return (spark.read.schema(MACHINE_LOG_SCHEMA)
            .option("basePath", path)
            .parquet(path)
            .select(*cols))


def calendar(spark: SparkSession, root: str) -> dict:
    """Election calendar ``{round_no: election_day}`` from the ``election_rounds`` table.

    It becomes literals of the day-to-round expression.  An election has two
    rounds, so two rows reach the driver at most, however long the table is.
    """
    rows = (election_rounds(spark, root).where(F.col("round_no").isin(*ROUNDS) & F.col("election_day").isNotNull())
            .groupBy("round_no").agg(F.max("election_day").alias("election_day")).collect())
    return {r["round_no"]: r["election_day"] for r in rows}


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the scan yields too few tasks.

    Large inputs are read as many splits and are left alone; a table stored as
    one small file would otherwise be parsed by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)
