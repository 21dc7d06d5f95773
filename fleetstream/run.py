"""Run one job by name and write its result as Parquet.

    spark-submit --conf spark.checkpoint.dir=hdfs:///fleet/work \\
        fleetstream/run.py ingest_all_feeds hdfs:///fleet/tables hdfs:///fleet/reports/landed

or ``python -m fleetstream.run <job> <tables_dir> <output>`` with PySpark installed. The session
comes from the environment (``spark-submit`` settings or ``spark-defaults.conf``); event times are
read in the zones the jobs name, so the result does not depend on the session zone.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetstream.plans import fleet, landing, messages, publishing, records, routes

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job for job in (
        messages.payload_text, messages.decode_all_topics, messages.duplicate_deliveries,
        messages.tick_completeness, messages.feed_lateness, messages.late_for_watermark,
        messages.reassembled_ticks,
        landing.ingest_vehicle, landing.ingest_gps, landing.ingest_camera, landing.ingest_weather,
        landing.ingest_emergency, landing.ingest_vehicle_with_position,
        landing.ingest_gps_producer_zone, landing.ingest_all_feeds, landing.feed_watermarks,
        landing.land_live_topics,
        landing.landing_quality_counts, landing.ingest_refuse_new_checkpoint,
        publishing.publish_observations, publishing.publish_observations_stream,
        publishing.publish_delivery_counts, publishing.publish_then_ingest,
        records.build_vehicle_records, records.build_gps_records, records.build_camera_records,
        records.build_weather_records, records.build_emergency_records,
        records.enrich_with_device, records.enrich_with_device_stream,
        records.assign_record_ids,
        routes.route_waypoints, routes.route_waypoints_stream, routes.accumulate_track,
        routes.track_deviation, routes.device_daily_distance,
        messages.curate_feeds, messages.incident_alerts,
        fleet.live_fleet_status, fleet.recover_trips, fleet.incident_footage,
        fleet.hourly_area_conditions, fleet.registry_issues,
        fleet.live_trips, fleet.nearest_vehicles, messages.live_incident_speed,
        fleet.position_before_incident, fleet.frequent_routes,
        fleet.untangle_trips, fleet.simplified_tracks, fleet.route_warnings, messages.complete_registry,
        messages.repair_quarantine,
    )
}


def run(spark: SparkSession, job: str, tables_dir: str, output: str, mode: str = "error") -> None:
    """Run ``job`` over ``tables_dir`` and write its result to ``output``."""
    if job not in JOBS:
        raise SystemExit(f"unknown job {job!r}; jobs: {', '.join(sorted(JOBS))}")
    JOBS[job](spark, tables_dir).write.mode(mode).parquet(output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name: " + ", ".join(sorted(JOBS)))
    parser.add_argument("tables_dir", help="folder of the input Parquet tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--mode", default="error", choices=["error", "overwrite", "append"],
                        help="what to do when the output exists (default: fail)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetstream-{args.job}").getOrCreate()
    run(spark, args.job, args.tables_dir, args.output, args.mode)


if __name__ == "__main__":
    main()
