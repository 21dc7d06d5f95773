"""Land the five live topics continuously, until stopped.

    spark-submit --packages org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2 fleetstream/land.py \\
        hdfs:///fleet/landing --broker kafka:9092 --trigger "1 minute" \\
        --option kafka.security.protocol=SASL_SSL

Started again with the same root, every feed goes on where it ended. If a landing fails, all five
stop and the command exits with an error that names the failed feed.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from fleetstream.sources.feeds import FEEDS, FleetConfig
from fleetstream.sources.transport import FileTransport, KafkaTransport
from fleetstream.streaming.ingest import FeedFailed, await_feeds, ingest_all
from fleetstream.streaming.landing import AVAILABLE_NOW


def arguments(argv: list[str] | None = None) -> argparse.Namespace:
    defaults = FleetConfig.from_env()
    parser = argparse.ArgumentParser(description=__doc__.split("\n")[0])
    parser.add_argument("root", help="folder for the landed tables and their checkpoints")
    parser.add_argument("--broker", default=defaults.bootstrap_servers, help="host:port of the broker")
    for name in FEEDS:
        parser.add_argument(f"--{name}-topic", default=defaults.topic(name))
    parser.add_argument("--trigger", default="1 minute", metavar="INTERVAL",
                        help='time between micro-batches, or "once" to stop when all is read')
    parser.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                        help="further setting of Spark's Kafka connector, such as kafka.security.protocol")
    parser.add_argument("--log-folder", help="read messages from Parquet files here, not from a broker")
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = arguments(argv)
    topics = {name: getattr(args, f"{name}_topic") for name in FEEDS}
    config = FleetConfig(args.broker, topics, args.root)
    options = dict(option.split("=", 1) for option in args.option)
    transport = (FileTransport(args.log_folder) if args.log_folder
                 else KafkaTransport(args.broker, options=options))
    spark = SparkSession.builder.appName("fleetstream-land").getOrCreate()
    trigger = AVAILABLE_NOW if args.trigger == "once" else {"processingTime": args.trigger}
    try:
        await_feeds(ingest_all(spark, transport, config, trigger=trigger))
    except FeedFailed as failure:
        raise SystemExit(f"landing stopped: {failure}") from failure


if __name__ == "__main__":
    main()
