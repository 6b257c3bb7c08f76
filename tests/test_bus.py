from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from comptoir.sources.bus import (
    ENVELOPE_COLUMNS,
    FolderBus,
    KafkaBus,
    deduplicate_messages,
    from_kafka_records,
    open_bus,
    to_kafka_records,
)
from tests.builders import make_df, message
from tests.compare import rows_of

MESSAGES = [
    message(1, "sales", b"\xff", msg_key=b"7"),
    message(1, "stock", None),
    message(None, "stock", "no id"),
]


def test_folder_bus_routes_by_topic_and_assigns_missing_message_ids(spark, tmp_path):
    bus = FolderBus(spark, str(tmp_path / "bus"))
    assert bus.read("sales").collect() == []
    for _ in range(2):
        assert bus.publish(make_df(spark, "bus_message", MESSAGES)) == 3
    assert (
        rows_of(bus.read("sales"), *ENVELOPE_COLUMNS)
        == [("", 1, "sales", b"7", b"\xff")] * 2
    )
    deduplicated = rows_of(
        deduplicate_messages(bus.read("sales", "stock")), "topic", "msg_value"
    )
    assert deduplicated == [
        ("sales", b"\xff"),
        ("stock", None),
        *[("stock", b"no id")] * 2,
    ]


def test_envelopes_round_trip_through_kafka_records(spark):
    kafka_metadata = {
        "partition": F.lit(2),
        "offset": F.lit(5),
        "timestamp": F.lit(datetime(2024, 3, 31, 2, 30, tzinfo=UTC)),
    }
    envelopes_df = make_df(spark, "bus_message", MESSAGES).withColumn(
        "producer", F.lit("till")
    )
    records_df = to_kafka_records(envelopes_df).withColumns(kafka_metadata)
    received_at = datetime(2024, 3, 31, 2, 30)
    assert rows_of(from_kafka_records(records_df)) == [
        ("till", -1 - (2 << 47) - 5, "stock", None, b"no id", received_at),
        ("till", 1, "sales", b"7", b"\xff", received_at),
        ("till", 1, "stock", None, None, received_at),
    ]


def test_open_bus_selects_backend_by_url_scheme(spark):
    assert open_bus(spark, "kafka://a:9092,b:9092") == KafkaBus(spark, "a:9092,b:9092")
    assert open_bus(spark, "hdfs:///bus") == FolderBus(spark, "hdfs:///bus")


def test_kafka_options_include_timeout_topics_and_custom_options(spark):
    ssl_options = {"kafka.security.protocol": "SSL"}
    bus = open_bus(spark, "kafka://a:9092", ssl_options, timedelta(seconds=4))
    assert bus.writer_options() == ssl_options | {
        "kafka.bootstrap.servers": "a:9092",
        "kafka.acks": "all",
        "kafka.delivery.timeout.ms": "4000",
        "kafka.request.timeout.ms": "2000",
    }
    assert (
        KafkaBus(spark, "a:9092").writer_options()["kafka.delivery.timeout.ms"]
        == "10000"
    )
    assert (ssl_options | {"subscribe": "x,y"}).items() < bus.reader_options(
        "x", "y"
    ).items()
    all_topics_options = {"subscribePattern": ".+", "includeHeaders": "true"}
    assert all_topics_options.items() < bus.reader_options().items()
