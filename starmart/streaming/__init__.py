"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its sink and checkpoint
configured; the caller sets the trigger and starts it. Tables record the micro-batches they have
committed, so replaying one after a crash is idempotent.
"""
