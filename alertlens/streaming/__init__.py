"""Structured Streaming jobs over the alert topic.

Pipelines take a streaming DataFrame of bus records (from Kafka or a landed
folder, see ``alertlens.sources.bus``) and reuse the batch operators, so a
stream's final result equals the batch job's. Outputs go through an
idempotent ``foreachBatch`` log keyed by batch id, and every query keeps
its offsets and state in a checkpoint, so a restart neither loses nor
repeats rows.
"""
