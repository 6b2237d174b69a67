"""Readers: record streams, replays, landed tables and Avro datasets."""
