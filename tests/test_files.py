"""Written tables and files: what is on disk after a job, and after a rerun."""

import pytest
from pyspark.sql import functions as F

from inputs import data_dir
from reachcast import jobs
from reachcast.plans import etl
from reachcast.plans.score_files import score_forecast_file
from reachcast.schemas import FORECASTS, IMPRESSIONS, TARGETS
from reachcast.session import work_path
from reachcast.sources.tsv import write_tsv
from reachcast.streaming import jobs as stream


def forecasts(spark, rows):
    return spark.createDataFrame([(run, key, 0.1, 0.2, float("nan")) for run, key in rows], FORECASTS)


def test_rerun_drops_old_runs_and_keeps_names(spark, tmp_path):
    out = str(tmp_path / "forecasts")
    etl.load_forecasts(forecasts(spark, [("007", 1), ("1e3", 1), ("old", 1)]), out)
    table = etl.load_forecasts(forecasts(spark, [("007", 1), ("1e3", 1)]), out)
    assert sorted(r["run_id"] for r in table.collect()) == ["007", "1e3"]


def test_export_is_one_ordered_file(spark, tmp_path):
    path = str(tmp_path / "forecast.tsv")
    rows = spark.range(1000).select(F.col("id").alias("campaign_id"), (F.col("id") / 1000).alias("at_least_one"),
                                    F.lit(None).cast("double").alias("at_least_two"),
                                    F.lit(float("nan")).alias("at_least_three"))
    write_tsv(rows.repartition(7), path, ["campaign_id"], TARGETS)
    lines = open(path).read().splitlines()
    assert lines[0] == "\t".join(TARGETS)
    assert [float(line.split("\t")[0]) for line in lines[1:]] == [k / 1000 for k in range(1000)]
    assert {line.split("\t", 1)[1] for line in lines[1:]} == {"\t"}


def test_files_pair_line_by_line(spark, tmp_path):
    first, second = tmp_path / "a.tsv", tmp_path / "b.tsv"
    first.write_text("at_least_two\tat_least_one\tat_least_three\n0.1\t0.2\t0.3\n\t0.5\t0.1\n0.9\t0.9\t0.9\n")
    second.write_text("at_least_one\tat_least_two\tat_least_three\n0.2\t0.1\t0.3\n0.5\t0.4\t0.1\n")
    assert score_forecast_file(spark, str(first), str(second)).collect() == [(2, 0.0)]
    second.write_text("at_least_one\tat_least_two\n0.2\t0.1\n")
    with pytest.raises(ValueError, match="at_least_three"):
        score_forecast_file(spark, str(first), str(second))


def test_stream_keeps_rows_that_arrive_days_late(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), work_path(spark, str(tmp_path), "late")

    def arrive(name, rows):
        frame = spark.createDataFrame(rows, "hour long, cpm double, publisher long, user_id long, at string")
        frame.select("hour", "cpm", "publisher", "user_id", F.col("at").cast("timestamp_ntz").alias("received_at")) \
            .select(IMPRESSIONS.fieldNames()).coalesce(1).write.mode("append").parquet(landing)

    arrive("now", [(100, 1.0, 1, 1, "2026-03-06 05:00:00"), (100, None, 1, 2, "2026-03-06 05:00:00")])
    stream.append_impressions(spark, landing, f"{run}/table", f"{run}/state")
    arrive("late", [(40, 2.0, 1, 3, "2026-03-03 17:00:00"), (100, None, 1, 2, "2026-03-06 05:00:00")])
    table = stream.append_impressions(spark, landing, f"{run}/table", f"{run}/state")
    assert sorted(r["user_id"] for r in table.collect()) == [1, 2, 3]


def test_publisher_folders_do_not_grow_with_publishers(spark, tmp_path):
    landing, run = str(tmp_path / "landing"), tmp_path / "run"
    users = spark.createDataFrame([(1, 1, 30, 5)], "user_id long, sex int, age int, city_id int")
    for start in (0, 200):  # the second batch has publishers of the first one and new ones
        rows = spark.range(start, start + 300).select(
            F.lit(7).cast("long").alias("hour"), F.lit(float(start)).alias("cpm"), F.col("id").alias("publisher"),
            F.lit(1).cast("long").alias("user_id"), F.lit("2026-03-02 08:00:00").cast("timestamp_ntz").alias("received_at"))
        rows.select(IMPRESSIONS.fieldNames()).coalesce(1).write.mode("append").parquet(landing)
        table = stream.stream_publisher_profiles(spark, landing, users, f"{run}/out", f"{run}/state")
    assert sorted(r["publisher"] for r in table.collect()) == list(range(500))
    assert len(list((run / "out").glob("*=*"))) <= stream.BUCKETS


@pytest.mark.parametrize("name", ["user_profiles", "publisher_profiles", "campaign_features",
                                  "campaign_list_validation"])
def test_tables_are_written(spark, name):
    root = data_dir("odd")
    getattr(jobs, name)(spark, root)
    table = getattr(jobs, name)(spark, root)  # a second run replaces the first one's rows
    stored = spark.read.parquet(work_path(spark, root, name))
    assert stored.columns == table.columns
    assert stored.count() == table.count() > 0
