"""Readers for paginated JSON APIs, relational databases and folders of Parquet exports."""
