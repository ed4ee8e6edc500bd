"""Published reports: files beside the returned rows, and reports that follow a reload."""

from __future__ import annotations

import glob

import pytest
from conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from pyspark.sql import functions as F

from votetrail.operators import bursts as B
from votetrail.plans import line_reports, published_reports
from votetrail.plans.sql import load
from votetrail.sources import sinks
from votetrail.sources.tables import machine_log, read_log_table


def test_jobs_leave_their_reports(spark, tmp_path):
    root = data_dir("sf0.01")
    for name in ("gap_histogram", "vote_bursts"):
        rows = getattr(published_reports, name)(spark, root, out_dir=str(tmp_path / name))
        assert_same_rows(rows_of_spark(rows), rows_of_duck(duck("sf0.01"), load(name), rows.columns), name)
        files = glob.glob(str(tmp_path / name / "reports" / "**" / "*.csv"), recursive=True)
        lines = sum(len(open(f, encoding="utf-8").readlines()) - 1 for f in files)
        assert files and lines == rows.count()
    counts = spark.read.parquet(str(tmp_path / "vote_bursts" / "counts")).agg(F.sum("bursts")).first()[0]
    assert counts == rows.select("run_no").distinct().count()


def test_reports_follow_a_reload(spark, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path / "out")
    found = {r["report"]: r for r in published_reports.refresh_reports(spark, root, out_dir=out).collect()}
    log = read_log_table(spark, f"{out}/log_table")
    votes = {(r["region"], r["round_no"]): r["votes"] for r in log.groupBy("region", "round_no").agg(F.count_if("is_vote").alias("votes")).collect()}
    before = machine_log(spark, root).select("region", "round_no").distinct().count()
    assert len(found) == 2 * before
    for (region, round_no), n in votes.items():
        assert found[f"frequencias/{region}-{round_no}t.csv"]["total"] == n
    runs = B.run_summary(B.candidate_runs(log.where("is_vote"), 10), 5).groupBy("region", "round_no").count().collect()
    bursts = {(r["region"], r["round_no"]): r["count"] for r in runs}
    for key in votes:
        report = found[f"sequencias/{key[0]}-{key[1]}t-10s-5q.csv"]
        assert (report["region"], report["round_no"], report["total"]) == (*key, bursts.get(key, 0))

    # A reload without any vote leaves the headers alone.
    published_reports.write_reports(log.limit(0), out, 10, 5, [("SP", 2)])
    left = {r["report"]: (r["lines"], r["total"]) for r in published_reports.report_totals(spark, out).collect()}
    assert left["frequencias/SP-2t.csv"] == left["sequencias/SP-2t-10s-5q.csv"] == (0, 0)
    assert left["frequencias/SP-1t.csv"] == (found["frequencias/SP-1t.csv"]["lines"], found["frequencias/SP-1t.csv"]["total"])


def test_a_stopped_write_leaves_the_old_reports(spark, tmp_path):
    path, times = str(tmp_path / "reports"), "CAST('2022-10-02 08:00:00' AS timestamp_ntz) + make_dt_interval(0, 0, 0, id) AS ts"

    def write(rows):
        sinks.write_csv_report(rows, path, ("region",), ("id", "ts"), ("id",), ("number", "time"),
                               expected_partitions=[{"region": r} for r in ("AC", "SP", "TO")])

    def lines():
        return {f.split("region=")[1][:2]: open(f, encoding="utf-8").read().splitlines() for f in glob.glob(f"{path}/*/*.csv")}

    write(spark.range(20).selectExpr("IF(id < 15, 'SP', 'AC') AS region", "id", times))
    row = lambda i: f"{i};2022-10-02 08:00:{i:02}"
    old = {"AC": ["number;time", *map(row, range(15, 20))], "SP": ["number;time", *map(row, range(15))], "TO": ["number;time"]}
    assert lines() == old
    with pytest.raises(Exception, match="stopped here"):
        write(spark.range(20).selectExpr("'SP' AS region", "IF(id = 19, raise_error('stopped here'), id) AS id", times))
    assert lines() == old


def test_a_reload_stores_long_region_rounds_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(line_reports, "shuffle_parts", lambda rows: 40)
    published_reports.refresh_reports(spark, data_dir("sf0.01"), out_dir=str(tmp_path))
    stored = [len(glob.glob(f"{folder}/part-*.parquet")) for folder in glob.glob(f"{tmp_path}/log_table/region=*/round_no=*")]
    assert max(stored) > 2


def test_reports_of_long_logs_come_from_several_tasks(spark, tmp_path, monkeypatch):
    log, files = machine_log(spark, data_dir("sf0.001")), []
    found = [tuple(r) for r in log.select("region", "round_no").distinct().collect()]

    def staged(*args):
        rows = line_reports.stage(*args)
        files.append(len(rows.inputFiles()))
        return rows

    monkeypatch.setattr(published_reports, "stage", staged)
    totals = []
    for parts in (None, 20):
        monkeypatch.setattr(published_reports, "shuffle_parts", lambda rows: parts)
        published_reports.write_reports(log, str(tmp_path / str(parts)), 10, 5, found)
        totals.append(sorted(map(tuple, published_reports.report_totals(spark, str(tmp_path / str(parts))).collect())))
    assert totals[0] == totals[1] and len(totals[0]) == 2 * len(found)
    assert files[1] > 10 > files[0]
