"""Merge the small files that the live landings have left, so that their tables stay fast to read.

    spark-submit fleetstream/merge.py hdfs:///fleet/landing

The landings may go on meanwhile. Run it as often as suits, such as once an hour, but not twice at a time.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetstream.sources.feeds import FEEDS, FleetConfig
from fleetstream.sources.merged import TARGET_BYTES, merge_files
from fleetstream.streaming.landing import sink_batches


def merge_landings(spark: SparkSession, config: FleetConfig,
                   target_bytes: int = TARGET_BYTES) -> dict[str, tuple[int, int]]:
    """Merge each feed's landed files; returns their numbers before and after, 0 where nothing has landed."""
    return {name: merge_files(spark, config.data_path(feed), feed.schema, target_bytes)
            if sink_batches(spark, config.data_path(feed)) else (0, 0) for name, feed in FEEDS.items()}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("root", help="the folder that the landings were started with")
    parser.add_argument("--target-mb", type=int, default=TARGET_BYTES >> 20, help="size of a merged file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("fleetstream-merge").getOrCreate()
    for name, (before, after) in merge_landings(spark, FleetConfig(root=args.root), args.target_mb << 20).items():
        print(f"{name}: {before} files before, {after} now")


if __name__ == "__main__":
    main()
