"""Structured Streaming versions of the jobs.

Every job reads a stream of broker envelopes (``topic, partition, offset,
timestamp, value``) - from the broker itself (``sources.messages.
read_broker_stream``) or from a folder of replayed envelope files - and
writes with a checkpoint, so a restarted query resumes from its offsets and
state. Redelivered records are dropped by a bounded-state deduplication on
the record key, within a watermark on the broker time. Keyed outputs are
written per micro-batch into ``batch_id=<n>`` folders, overwritten when a
batch is replayed, so writes are idempotent.
"""
