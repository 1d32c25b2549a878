"""Load jobs that route invalid rows to a quarantine table along with their failure reasons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.jobs.attempts import run_each_table
from starmart.operators.frames import union_by_name
from starmart.quality.rules import Models, RowRule, add_failure_reasons
from starmart.schemas import API_RECORDS
from starmart.session import materialize
from starmart.sources.records import read_records, rejected_records
from starmart.storage.warehouse import StoredTable


def load_validated(
    df: DataFrame,
    rules: Sequence[RowRule],
    parent_tables: Models,
    fact: StoredTable,
    quarantine: StoredTable,
    batch: int,
) -> None:
    """Append a batch's valid rows to the fact table and its invalid rows to the quarantine table.

    Each table tracks the batch independently, so a rerun completes a partial load without creating
    duplicates. ``df`` is scanned once per table and must not change between scans.
    """
    validated_df = add_failure_reasons(df, rules, parent_tables)
    is_valid = F.col("reasons") == ""
    quarantine.append(validated_df.filter(~is_valid), batch)
    fact.append(validated_df.filter(is_valid).drop("reasons"), batch)


def decode_with_quarantine(
    responses: DataFrame,
    quarantine: StoredTable,
    endpoints: Sequence[str] = tuple(API_RECORDS),
) -> dict[str, DataFrame]:
    """Decode each endpoint once and return all records. Invalid ones also overwrite the quarantine."""
    records_by_endpoint = run_each_table(
        responses.sparkSession,
        endpoints,
        lambda endpoint: materialize(read_records(responses, endpoint), endpoint),
    )
    quarantine.replace(
        union_by_name(
            rejected_records(records_by_endpoint[name], name) for name in endpoints
        )
    )
    return records_by_endpoint
