"""Storage for job output: a lake of dated Parquet batches and a warehouse of catalog tables.

Both use the same commit protocol: Spark writes to a new folder, then a journal entry makes that
folder visible. Nothing is overwritten in place, so an interrupted job cannot corrupt existing data.
"""
