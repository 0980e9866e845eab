import uuid
from clickpulse.sources.kafka import kafka_options


def test_kafka_reader_options():
    opts = kafka_options("broker:9092", "article-clicks", group_id_prefix="counter",
                         max_offsets_per_trigger=1000, starting_timestamp_ms=1700000000000)
    assert opts["subscribe"] == "article-clicks"
    assert opts["startingOffsets"] == "latest"
    assert opts["startingTimestamp"] == "1700000000000"
    assert opts["groupIdPrefix"] == "counter" and opts["maxOffsetsPerTrigger"] == "1000"
    assert "failOnDataLoss" not in opts
