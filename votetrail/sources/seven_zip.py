"""7z archives, opened on the executors by the codec that Spark ships with.

A small Java function unpacks one archive; everything else is DataFrame work.  It is
compiled when first needed, so the machine that starts the session needs a JDK.
"""

from __future__ import annotations

import os
import subprocess
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from votetrail.constants import LOG_SUFFIX, SKIP_SUFFIXES
from votetrail.sources import archives as A
from votetrail.sources.tables import spread_for_cpu

ENTRIES = "array<struct<name: string, content: binary>>"


def register_java(spark: SparkSession, name: str, source: str, class_name: str, returns: str) -> None:
    """Compile a Java source file and make its class an SQL function of this session, on all executors."""
    if spark.catalog.functionExists(name):
        return
    folder = tempfile.mkdtemp(prefix="votetrail-java-")
    class_path = spark.sparkContext._jvm.System.getProperty("java.class.path")
    subprocess.run(["javac", "-cp", class_path, "-d", folder, source], check=True)
    jar = os.path.join(folder, f"{name}.jar")
    with zipfile.ZipFile(jar, "w") as out:
        for at, _, files in os.walk(folder):
            for file in files:
                if file.endswith(".class"):
                    out.write(os.path.join(at, file), os.path.relpath(os.path.join(at, file), folder))
    spark.sql(f"ADD JAR '{jar}'")
    spark.udf.registerJavaFunction(name, class_name, returns)


def open_entries(archives: DataFrame) -> DataFrame:
    """Logs, rejects and inner 7z archives of the 7z archives that an expansion has found, in its columns.

    Inner ZIP archives are walked to any depth; inner 7z archives are left for the next call.
    """
    source = os.path.join(os.path.dirname(os.path.abspath(__file__)), "SevenZipEntries.java")
    register_java(archives.sparkSession, "seven_zip_entries", source, "votetrail.SevenZipEntries", ENTRIES)
    opened = spread_for_cpu(archives).select(
        "region", "member", "source", "depth", "received_at",
        F.explode_outer(F.coalesce(F.call_function("seven_zip_entries", "content", F.lit(" ".join(SKIP_SUFFIXES))),
                                   F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("binary").alias("content")))))
        .alias("entry")).where("entry is not null").select("*", "entry.name", "entry.content").drop("entry")
    is_log = F.col("name").endswith(LOG_SUFFIX)
    # A log keeps the archive that holds it; one without content could not be unpacked.
    logs = opened.where(is_log).select(
        "region", "member", "source", F.col("name").alias("log_file"), "depth",
        F.when(F.col("content").isNull(), A.KIND_UNREADABLE).otherwise(A.KIND_LOG).alias("kind"), "content", "received_at")
    broken = opened.where(F.col("name").isNull()).select(
        "region", "member", "source", F.col("name").alias("log_file"), "depth", F.lit(A.KIND_REJECT).alias("kind"), "content", "received_at")
    inner = opened.where(~is_log).select(
        "region", F.concat_ws("/", "member", "name").alias("member"), F.col("name").alias("source"),
        (F.col("depth") + 1).alias("depth"), F.col("content").alias("payload"), "received_at")
    return logs.unionByName(broken).unionByName(A.expand_inner(inner))
