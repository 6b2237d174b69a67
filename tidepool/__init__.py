"""tidepool: record-stream analytics on Spark DataFrames.

The package turns sharded record streams (trades, quotes, taxi trips, delivery
batches) into typed tables, windowed aggregates, per-shard reports and landed
folders. Every operator is a plain ``DataFrame -> DataFrame`` function built on
Spark SQL expressions, so the same code serves batch reads of a table and
Structured Streaming reads of an arriving stream.

Layout:

* ``functions`` - column expressions (JSON decoding, text formatting, hashing).
* ``sources``   - readers: record streams, replays, delivery batches, Avro, landed tables.
* ``operators`` - ingest, windows, popularity, delivery, export and validation jobs.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks.
* ``plans``     - end-to-end jobs that read a folder of tables and return results.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
