"""Distribution summaries computed from pre-aggregated counts.

Quantiles and modes are taken from ``(group, value, count)`` histograms: the
heavy lifting is a partial aggregation, and the windows that follow see one
row per distinct value, never one row per record, so a group holding a large
share of all rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, group: Sequence[str], value: str, name: str = "n") -> DataFrame:
    """Rows per ``(group, value)``."""
    return df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(name))


def exact_quantiles(counts: DataFrame, group: Sequence[str], value: str, count: str,
                    percents: Mapping[str, int | float], extra: Sequence = ()) -> DataFrame:
    """Exact quantiles per group from a value histogram.

    The p-quantile is the value at 1-based position ``ceil(p * n)`` of the
    ascending values, with ``p = percent / 100``; positions use integer
    arithmetic, so no rounding error moves them.  Adds ``n`` (the number of
    values) to the output, and any ``extra`` aggregate columns over the
    histogram rows.
    """
    cum = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group)
    with_cum = (counts.withColumn("_cum", F.sum(count).over(cum))
                .withColumn("_n", F.sum(count).over(whole)))
    aggs = [F.first("_n").cast("long").alias("n"), *extra]
    for name, percent in percents.items():
        # ceil(n * percent / 100) with percent given in hundredths, as integers.
        hundredths = int(round(percent * 100))
        pos = F.expr(f"CAST((_n * {hundredths} + 9999) DIV 10000 AS BIGINT)")
        aggs.append(F.min(F.when(F.col("_cum") >= F.greatest(pos, F.lit(1)), F.col(value))).alias(name))
    return with_cum.groupBy(*group).agg(*aggs)


def mode(counts: DataFrame, group: Sequence[str], value: str, count: str) -> DataFrame:
    """Most frequent value per group, the smaller value on ties, with its count."""
    best = F.max(F.struct(F.col(count).alias("c"), (-F.col(value)).alias("neg")))
    return (counts.groupBy(*group).agg(best.alias("_m"))
            .select(*group, (-F.col("_m.neg")).alias("mode_value"), F.col("_m.c").alias("mode_count")))
