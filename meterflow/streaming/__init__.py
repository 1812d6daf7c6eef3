"""Structured Streaming versions of the jobs.

Every query checkpoints its offsets and state under a folder the caller
passes (normally below ``spark.checkpoint.dir``) and writes through
batch-id-idempotent sinks, so a restart after a failure neither loses nor
duplicates rows.
"""
