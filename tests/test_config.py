from fleetstream.sources.feeds import FEEDS, FleetConfig, join_path
from fleetstream.sources.transport import KafkaTransport


def test_config_reads_broker_topics_and_root_from_environment():
    # Made-up broker address, topic and root.
    env = {"KAFKA_BOOTSTRAP_SERVERS": "broker:29092", "GPS_TOPIC": "gps_v2",
           "FLEETSTREAM_ROOT": "hdfs:///fleet"}
    config = FleetConfig.from_env(env)
    assert config.bootstrap_servers == "broker:29092"
    assert config.topic("gps") == "gps_v2" and config.topic("vehicle") == "vehicle_data"
    assert config.data_path("gps") == "hdfs:///fleet/data/gps_data"
    assert config.checkpoint_path("gps") == "hdfs:///fleet/checkpoints/gps_data"


def test_defaults_name_the_five_topics():
    config = FleetConfig.from_env({})
    assert dict(config.topics) == {
        "vehicle": "vehicle_data", "gps": "gps_data", "camera": "camera_data",
        "weather": "weather_data", "emergency": "emergency_data"}
    assert [f.folder for f in FEEDS.values()] == [
        "vehicle_data", "gps_data", "camera_data", "weather_data", "emergency_data"]


def test_join_path_keeps_uri_schemes():
    assert join_path("s3a://bucket/root/", "/data", "gps_data") == "s3a://bucket/root/data/gps_data"


def test_kafka_source_options():
    transport = KafkaTransport("broker:29092", options={"maxOffsetsPerTrigger": 100000})
    assert transport.source_options(["gps_data"]) == {
        "kafka.bootstrap.servers": "broker:29092", "subscribe": "gps_data",
        "startingOffsets": "earliest", "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "100000"}
    assert transport.sink_options() == {"kafka.bootstrap.servers": "broker:29092"}


def test_envelope_matches_the_broker_row_shape_and_the_recorded_log(spark, small_tables):
    from fleetstream.sources.tables import read_table
    from fleetstream.sources.transport import ENVELOPE_SCHEMA
    # Row shape of Spark's Kafka source.
    assert [(f.name, f.dataType.simpleString()) for f in ENVELOPE_SCHEMA] == [
        ("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"),
        ("offset", "bigint"), ("timestamp", "timestamp"), ("timestampType", "int")]
    log = read_table(spark, small_tables, "feed_messages")
    assert [(f.name, f.dataType) for f in log.schema] == [
        (f.name, f.dataType) for f in ENVELOPE_SCHEMA]
