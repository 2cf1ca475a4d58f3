"""Incremental jobs built on Structured Streaming.

Each job processes the data that has landed since its last run and then stops, so any scheduler can
call it. Progress is tracked in its ``checkpoint`` folder. Batches are idempotent: replaying one
after an interruption produces the same output as running it once.

Snapshots arrive months late and late rows must never be dropped, so the jobs set no watermark.
"""
