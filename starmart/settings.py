"""Pipeline settings, passed directly or read from ``STARMART_*`` environment variables."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from starmart.operators.calendar import SHOP_START_DATE, SHOP_END_DATE, today

ENV_PREFIX = "STARMART_"
JDBC_OPTION_PREFIX = f"{ENV_PREFIX}JDBC_OPTION_"


def _parse_names(text: str) -> tuple[str, ...]:
    return tuple(text.replace(",", " ").split())


# Settings that can be supplied as strings, mapped to their parser and help text.
TEXT_SETTINGS = {
    "source": (
        str,
        "which pipeline to run: sales, shop, or a new name for tables of your own",
    ),
    "dimensions": (
        _parse_names,
        "the dimensions to extract and load, separated by commas",
    ),
    "fact": (str, "the fact among tables of your own"),
    "time_column": (str, "the column by which that fact grows"),
    "rules": (str, "TOML file of data tests to run in place of the built-in ones"),
    "lake": (str, "root folder of the lake"),
    "warehouse": (str, "root folder of the warehouse"),
    "catalog_prefix": (str, "start of the warehouse's database names"),
    "exports": (str, "folder of Parquet exports to read in place of a live source"),
    "committed_before": (
        datetime.fromisoformat,
        "wind exported sales back to this time",
    ),
    "jdbc_url": (str, "address of the sales database"),
    "jdbc_schema": (str, "schema that holds the sales tables"),
    "api_url": (str, "base address of a single shop's API"),
    "stores": (str, "Parquet table of store_id and base_url, for many shops"),
    "connections": (int, "most requests open at once, or queries on any one table"),
    "snapshot_date": (date.fromisoformat, "day under which a live source is landed"),
    "calendar_first": (date.fromisoformat, "first day of the shop calendar"),
    "calendar_last": (date.fromisoformat, "last day of the shop calendar"),
}


class SettingsError(ValueError):
    """Raised when a setting is missing or has an unrecognized value."""


@dataclass(frozen=True)
class Settings:
    """See ``TEXT_SETTINGS`` for the fields. ``jdbc_options`` holds the database credentials."""

    source: str
    lake: str
    warehouse: str
    catalog_prefix: str = "starmart"
    exports: str | None = None
    committed_before: datetime | None = None
    jdbc_url: str | None = field(default=None, repr=False)
    jdbc_schema: str | None = None
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    api_url: str | None = None
    stores: str | None = None
    connections: int = 8
    snapshot_date: date = field(default_factory=today)
    calendar_first: date = SHOP_START_DATE
    calendar_last: date = SHOP_END_DATE
    dimensions: Sequence[str] | None = None
    fact: str | None = None
    time_column: str | None = None
    rules: str | None = None

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ, **overrides
    ) -> Settings:
        """Load settings from ``STARMART_*`` variables. Non-None ``overrides`` take precedence.

        Variables such as ``STARMART_JDBC_OPTION_password`` become JDBC options, which keeps
        secrets off the command line.
        """
        values = {
            name: parse(environment[ENV_PREFIX + name.upper()])
            for name, (parse, _) in TEXT_SETTINGS.items()
            if ENV_PREFIX + name.upper() in environment
        }
        values["jdbc_options"] = {
            name.removeprefix(JDBC_OPTION_PREFIX): value
            for name, value in environment.items()
            if name.startswith(JDBC_OPTION_PREFIX)
        }
        values |= {
            name: value for name, value in overrides.items() if value is not None
        }
        missing = [
            name for name in ("source", "lake", "warehouse") if name not in values
        ]
        if missing:
            raise SettingsError(f"These settings are required: {', '.join(missing)}")
        return cls(**values)
