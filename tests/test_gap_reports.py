"""Gap and burst jobs against reference SQL, on generated and odd tables."""

from __future__ import annotations

import pytest

from conftest import data_dir, duck, rows_of_duck, rows_of_spark
from votetrail.plans import gap_reports
from votetrail.plans.sql import load

JOBS = [
    "gap_histogram", "prev_vote_gap", "zero_gap_votes", "gap_histogram_national", "histogram_round_diff",
    "fast_vote_candidates", "vote_bursts", "burst_runs", "burst_count", "burst_parameter_grid",
    "machines_most_bursts_top", "burst_share_by_hour", "gap_cdf_by_region", "burst_rate_by_region",
]


def test_histogram_law(spark):
    """Frequencies of a region-round sum to its votes."""
    from pyspark.sql import functions as F
    from votetrail.sources.tables import machine_log

    root = data_dir("sf0.01")
    hist = gap_reports.gap_histogram(spark, root).groupBy("region", "round_no").agg(F.sum("frequency").alias("n"))
    votes = machine_log(spark, root).where("is_vote").groupBy("region", "round_no").count()
    joined = hist.join(votes, ["region", "round_no"], "full")
    assert joined.where(F.col("n") != F.col("count")).count() == 0
    assert joined.where(F.col("n").isNull() | F.col("count").isNull()).count() == 0


def test_bad_parameters_refused(spark):
    root = data_dir("sf0.001")
    with pytest.raises(ValueError):
        gap_reports.gap_histogram(spark, root, region="XX")
    with pytest.raises(ValueError):
        gap_reports.gap_histogram(spark, root, round_no=3)
    with pytest.raises(ValueError):
        gap_reports.vote_bursts(spark, root, seconds=0)
    with pytest.raises(ValueError):
        gap_reports.vote_bursts(spark, root, min_run=2.5)


def test_report_csv_files(spark, tmp_path):
    """One sorted CSV per region-round with the report header; empty burst reports keep the header."""
    import glob

    root = data_dir("sf0.01")
    hist = gap_reports.gap_histogram(spark, root)
    gap_reports.write_gap_histogram_csv(hist, "file:" + str(tmp_path / "hist"))
    files = glob.glob(str(tmp_path / "hist" / "region=*" / "round_no=*" / "*.csv"))
    assert len(files) == hist.select("region", "round_no").distinct().count()
    for f in files:
        lines = open(f, encoding="utf-8").read().splitlines()
        assert lines[0] == "uf;segundos_depois;frequencia"
        gaps = [int(x.split(";")[1]) for x in lines[1:]]
        assert gaps == sorted(gaps) and gaps[0] == -1
    bursts = gap_reports.vote_bursts(spark, root, seconds=10, min_run=5)
    gap_reports.write_bursts_csv(spark, root, bursts, str(tmp_path / "bursts"), 10, 5)
    files = glob.glob(str(tmp_path / "bursts" / "s=10" / "q=5" / "region=*" / "round_no=*" / "*.csv"))
    region_rounds = spark.read.parquet(f"{root}/machine_log.parquet").select("region", "round_no").distinct().count()
    assert len({f.rsplit("/", 1)[0] for f in files}) == region_rounds
    for f in files:
        assert open(f, encoding="utf-8").readline().strip() == "uf;id;arquivo;data_hora;segundos_depois"
    gap_reports.write_bursts_csv(spark, root, bursts.limit(0), str(tmp_path / "bursts"), 10, 5)
    files = glob.glob(str(tmp_path / "bursts" / "s=10" / "q=5" / "region=*" / "round_no=*" / "*.csv"))
    assert len(files) == region_rounds and all(len(open(f, encoding="utf-8").readlines()) == 1 for f in files)
