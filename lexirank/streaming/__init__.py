"""Structured Streaming and incremental jobs.

Every job keeps its progress in a checkpoint folder under the session's shared
checkpoint folder and writes through idempotent sinks (per-batch folders keyed
by batch id, or Spark's exactly-once file sink), so a stopped or failed run
restarted on the same folder neither loses nor double-counts input.
"""
