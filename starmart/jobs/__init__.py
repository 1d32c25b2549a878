"""Batch jobs that change the lake or the warehouse. Each is safe to run again after a failure."""
