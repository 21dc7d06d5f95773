import pytest

from fleetstream.run import JOBS, run
from fleetstream.sources.feeds import join_path


def test_runner_writes_a_job_result(spark, small_tables, scratch):
    out = join_path(scratch, "waypoints")
    run(spark, "route_waypoints", small_tables, out)
    written = spark.read.parquet(out)
    assert written.count() == JOBS["route_waypoints"](spark, small_tables).count() > 0


def test_runner_names_unknown_jobs(spark, small_tables, scratch):
    with pytest.raises(SystemExit, match="unknown job"):
        run(spark, "no_such_job", small_tables, join_path(scratch, "x"))
