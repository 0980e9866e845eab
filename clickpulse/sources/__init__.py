"""Readers: archived tables, Kafka topics, topic replays and generated clicks."""
