"""Structured Streaming jobs: incremental versions of the batch jobs.

Every job keeps a checkpoint, writes through ``foreachBatch`` in a way that
is idempotent per batch id (a replayed batch overwrites its own output), and
after the last input row holds the same result as the batch job.
"""
