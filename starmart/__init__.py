"""Retail ELT on Spark: paginated APIs and databases to a Parquet lake, star schema and reports."""

__version__ = "0.1.0"
