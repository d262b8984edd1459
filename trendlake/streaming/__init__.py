"""Structured Streaming jobs that keep lakehouse tables up to date.

Files can arrive days late and must not be dropped, so no job uses a watermark. State that would grow with
the row count is kept in date-partitioned tables instead of the state store, and each micro-batch reads only the
partitions it affects. Every micro-batch is idempotent, which gives exactly-once results across restarts.
"""
