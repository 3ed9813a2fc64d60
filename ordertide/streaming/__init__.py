"""Continuous jobs on Structured Streaming: ingest, totals, live metrics, retries, alerts.

Every job reads a landed topic folder as a stream, keeps each position once
(every position seen is remembered), and writes with
exactly-once sinks: the Parquet file sink (its manifest ignores uncommitted
files) or a batch-id keyed store written from ``foreachBatch``.  Restarting a
job from its checkpoint resumes after the last committed micro-batch.
"""
