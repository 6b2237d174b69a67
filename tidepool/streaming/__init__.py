"""Structured Streaming jobs: file-backed record streams, checkpoints and exactly-once sinks.

Every job reads envelopes with an explicit schema, keeps its state and
progress in a checkpoint folder, and writes through a sink that a restart
cannot duplicate: Spark's file sink (committed through its metadata log) or
``foreachBatch`` writes that replace the folders of their micro-batch id.
Jobs run with an ``availableNow`` trigger by default: they process what has
arrived, close every window the watermark allows, and stop; a rerun on the
same checkpoint picks up only new input.
"""
