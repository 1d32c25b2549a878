"""Declarative data quality rules, data profiling, and audits of incremental load gaps."""
