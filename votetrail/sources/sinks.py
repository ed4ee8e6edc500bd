"""Writers: partitioned tables, CSV reports and a JDBC round trip."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str] = ("region", "round_no"),
                      sort_cols: Sequence[str] = (), clustered: bool = False, parts: int | None = None) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic overwrite swaps each written partition whole and leaves the others.
    Unless ``df`` is already clustered by the partition columns (``clustered``),
    rows are range-partitioned on them first, so each task writes few files
    while a large region is still split over many tasks, if ``sort_cols`` tell its rows
    apart.  Within each task rows are sorted by ``sort_cols`` so readers can skip row
    groups.  ``parts`` sets the number of tasks.
    """
    keys = [*partition_cols, *sort_cols]
    out = df if clustered else df.repartitionByRange(*[parts] * bool(parts), *[F.col(c) for c in keys])
    out = out.sortWithinPartitions(*keys)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))


def partition_dir(path: str, values: dict) -> str:
    return path.rstrip("/") + "/" + "/".join(f"{k}={v}" for k, v in values.items())


def replace_partition(df: DataFrame, path: str, values: dict) -> None:
    """Replace one partition of a table, leaving it empty when ``df`` has no rows.

    The rows are written straight into the partition's own folder (the
    partition columns are implied by the folder name), so an empty input still
    removes the old rows, which a dynamic overwrite would keep.
    """
    df.drop(*values.keys()).write.mode("overwrite").parquet(partition_dir(path, values))


def write_csv_report(df: DataFrame, path: str, partition_cols: Sequence[str], columns: Sequence[str],
                     sort_cols: Sequence[str], header_names: Sequence[str],
                     expected_partitions: Iterable[dict] = (),
                     timestamp_format: str = "yyyy-MM-dd HH:mm:ss") -> None:
    """Write one ';'-separated CSV with a header per partition, rows sorted by ``sort_cols``.

    Each partition is written by one task (reports are small per partition),
    so its rows come out in one sorted file.  ``expected_partitions`` lists all
    partitions to write; those without rows get a header-only file.  Everything is
    written at once, headers included: until the new reports are complete, the old
    ones stay as they are.  A rerun replaces exactly the partitions it writes.
    """
    sorts = [f"_sort{i}" for i in range(len(sort_cols))]
    expected = [(*[p[c] for c in partition_cols], *header_names) for p in expected_partitions]

    def value(column: str) -> Column:
        if not expected:
            return F.col(column)
        if dict(df.dtypes)[column] != "timestamp_ntz":
            return F.col(column).cast("string")
        return F.when(F.col(column).isNotNull(), F.to_csv(F.struct(column), {"timestampNTZFormat": timestamp_format}))

    out = df.select(*partition_cols, *[value(c).alias(h) for c, h in zip(columns, header_names)],
                    *[F.col(c).alias(name) for c, name in zip(sort_cols, sorts)], F.lit(1).alias("_line"))
    if expected:  # the header is a row that comes first
        titles = df.sparkSession.createDataFrame(expected, [*partition_cols, *header_names]).withColumn("_line", F.lit(0))
        out = out.unionByName(titles, allowMissingColumns=True)
    # Spark would sort again, by the partitions alone, if their names could be null.
    out = out.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in partition_cols})
    (out.repartition(*partition_cols)
     .sortWithinPartitions(*partition_cols, "_line", *sorts)
     .drop("_line", *sorts)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("header", not expected)
     .option("sep", ";")
     .option("timestampNTZFormat", timestamp_format)
     .partitionBy(*partition_cols)
     .csv(path))


def jdbc_write(df: DataFrame, url: str, table: str, properties: dict | None = None,
               column_types: str | None = None, mode: str = "overwrite") -> None:
    """Write a DataFrame to a SQL database table."""
    writer = df.write.mode(mode)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, properties=properties or {})


def jdbc_read(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None):
    """Read a table back in ``partitions`` parallel range queries on ``partition_column``."""
    return (spark.read.option("preferTimestampNTZ", True)
            .jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                  numPartitions=partitions, properties=properties or {}))
