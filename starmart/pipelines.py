"""End-to-end pipelines, from source extraction to reports.

Stages exchange data only through the lake and the warehouse, so each can run in its own process.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.jobs import build
from starmart.jobs.extract_sales import SalesSource, extract_sales
from starmart.jobs.extract_shops import PULL_REFUSALS, extract_shops
from starmart.jobs.load import LoadReport, read_load_log, load_warehouse
from starmart.operators.calendar import build_calendar
from starmart.operators.frames import create_literal_df
from starmart.quality import rules
from starmart.reports import revenue
from starmart.settings import Settings, SettingsError
from starmart.sources.database import SalesDatabase
from starmart.sources.exports import ExportedSales, Exports
from starmart.sources.rest import fetch_responses
from starmart.storage.folders import Folder
from starmart.storage.lake import Lake
from starmart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TEST_RESULTS = "test_results"


class Pipeline(ABC):
    """Base class for the extract, load, build, test and report stages of one source."""

    star: schemas.StarSchema
    declared_rules: Sequence[rules.Rule]
    tested_layer: str

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.lake = Lake(spark, settings.lake)
        name = f"{settings.catalog_prefix}_{self.star.name}"
        self.warehouse = Warehouse.open(spark, settings.warehouse, name)

    @abstractmethod
    def extract(self) -> DataFrame:
        """Extract the source into the lake and return a summary of the ingested data."""

    def load(self) -> LoadReport:
        """Load staging and core tables from the lake. Raises if any table could not be loaded."""
        return load_warehouse(self.star, self.lake, self.warehouse).check()

    @abstractmethod
    def build(self) -> None:
        """Rebuild the models, replacing the existing ones."""

    def test(self) -> bool:
        """Run all data quality rules, store the results, and return whether all passed."""
        quality_rules = self._rules()
        model_names = {rule.model for rule in quality_rules}
        model_names |= {
            rule.parent
            for rule in quality_rules
            if isinstance(rule, rules.Relationship)
        }
        models = {
            name: self.warehouse.read(self.tested_layer, name) for name in model_names
        }
        results = rules.evaluate_rules(quality_rules, models, self.star.scope)
        passed = rules.all_passed(self.warehouse.store("audit", TEST_RESULTS, results))
        log.info("Data tests %s", "passed" if passed else "failed")
        return passed

    def failed_tests(self) -> DataFrame:
        """Return the rules that failed in the latest test run, with their failure counts."""
        return (
            self.warehouse.read("audit", TEST_RESULTS)
            .filter("NOT passed")
            .drop("passed")
        )

    @abstractmethod
    def reports(self) -> dict[str, DataFrame]:
        """The source's reports by name. They only read the warehouse."""

    def compact(self) -> None:
        """Compact incremental fact data in the lake into monthly files. Snapshots need no compaction."""
        if self.star.fact_is_delta:
            self.lake.table(self.star.name, self.star.fact).compact(
                self.star.time_column
            )

    def run(self) -> bool:
        """Run all stages in order. Data test failures are recorded but do not block any output."""
        self.extract()
        self.load()
        self.build()
        return self.test()

    def _rules(self) -> Sequence[rules.Rule]:
        if not self.settings.rules:
            return self.declared_rules
        directory, _, filename = Folder(
            self.spark, self.settings.rules
        ).path.rpartition("/")
        try:
            return rules.parse_rules(
                Folder(self.spark, f"{directory}/").read_text(filename)
            )
        except ValueError as error:
            raise SettingsError(f"{self.settings.rules}: {error}") from error


class DatabasePipeline(Pipeline):
    """Pipeline that ingests all columns of the configured dimension and fact tables."""

    tested_layer = "core"

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        star = self._declared_star(settings)
        dimensions = (
            star.dimensions if settings.dimensions is None else settings.dimensions
        )
        tables = {
            name: star.tables.get(name, schemas.columns())
            for name in [*dimensions, star.fact]
        }
        self.star = replace(star, tables=tables)
        super().__init__(spark, settings)

    @property
    def declared_rules(self) -> Sequence[rules.Rule]:
        """Require a non-null time column, since incremental extracts miss rows where it is null."""
        return [
            rules.NotNull(self.star.core_name(self.star.fact), self.star.time_column)
        ]

    def extract(self) -> DataFrame:
        row_counts = extract_sales(
            self._source(), self.lake, self.settings.snapshot_date, self.star
        )
        schema = schemas.columns(table_name=schemas.STRING, row_count=schemas.LONG)
        return create_literal_df(self.spark, row_counts.items(), schema)

    def build(self) -> None:
        build.publish_staging_views(self.star, self.warehouse)

    def reports(self) -> dict[str, DataFrame]:
        return {"loads": read_load_log(self.warehouse)}

    def _declared_star(self, settings: Settings) -> schemas.StarSchema:
        return schemas.StarSchema(
            settings.source, {}, settings.fact, settings.time_column, True
        )

    def _exported(self, exports: Exports) -> SalesSource:
        """Apply the cutoff to the fact's time column, since these exports have no commit times."""
        cutoff = self.settings.committed_before
        time_col = self.star.time_column
        return ExportedSales(
            exports, cutoff, "", self.star.fact, time_col, arrival_column=time_col
        )

    def _source(self) -> SalesSource:
        settings = self.settings
        if settings.exports:
            return self._exported(Exports(self.spark, settings.exports))
        if not settings.jdbc_url:
            raise SettingsError(
                f"Extracting {settings.source} needs jdbc_url or exports"
            )
        return SalesDatabase(
            self.spark,
            settings.jdbc_url,
            settings.jdbc_options,
            settings.jdbc_schema,
            self.star.fact,
            self.star.time_column,
            settings.connections,
        )


class SalesPipeline(DatabasePipeline):
    """Pipeline that builds the four revenue reports from the sales database."""

    declared_rules = rules.SALE_RULES

    def reports(self) -> dict[str, DataFrame]:
        sales, channels, products, times = (
            self.warehouse.read("core", name)
            for name in ("fct_sales", "dim_channels", "dim_products", "dim_times")
        )
        return {
            "channel": revenue.total_sold_by_channel(sales, channels),
            "top_products": revenue.top_products(sales, products),
            "year": revenue.by_year(sales, times),
            "channel_rank": revenue.channel_ranking(sales, channels),
        }

    def _declared_star(self, settings: Settings) -> schemas.StarSchema:
        return schemas.SALES_STAR

    def _exported(self, exports: Exports) -> SalesSource:
        return ExportedSales(exports, self.settings.committed_before)


class ShopPipeline(Pipeline):
    """Pipeline that builds per-store category marts from the paginated APIs of one or more stores."""

    star = schemas.STORES_STAR
    declared_rules = rules.SHOP_RULES
    tested_layer = "models"

    def extract(self) -> DataFrame:
        dates = build_calendar(
            self.spark, self.settings.calendar_first, self.settings.calendar_last
        )
        pulls = extract_shops(self._responses(), self.lake, self.warehouse, dates)
        if rejected_count := pulls.filter(
            pulls.status.isin("incomplete", "invalid")
        ).count():
            log.warning(
                "%d pulls did not land; see the audit table %s",
                rejected_count,
                PULL_REFUSALS,
            )
        return pulls

    def build(self) -> None:
        build.build_shop_star(self.warehouse, self.star)

    def reports(self) -> dict[str, DataFrame]:
        return {"category": self.warehouse.read("models", build.CATEGORY_MART)}

    def _responses(self) -> DataFrame:
        settings = self.settings
        if settings.exports:
            return Exports(self.spark, settings.exports)["api_pages"]
        if settings.stores:
            stores = self.spark.read.parquet(settings.stores)
        elif settings.api_url:
            schema = schemas.columns(store_id=schemas.LONG, base_url=schemas.STRING)
            stores = create_literal_df(self.spark, [(1, settings.api_url)], schema)
        else:
            raise SettingsError(
                "Extracting shops needs the setting api_url, stores or exports"
            )
        return fetch_responses(
            stores, settings.snapshot_date, parallel_requests=settings.connections
        )


PIPELINES = {"sales": SalesPipeline, "shop": ShopPipeline}


def create_pipeline(spark: SparkSession, settings: Settings) -> Pipeline:
    """Create the pipeline for ``settings.source``. Custom sources need ``fact`` and ``time_column``."""
    if settings.source in PIPELINES:
        return PIPELINES[settings.source](spark, settings)
    if settings.fact and settings.time_column:
        return DatabasePipeline(spark, settings)
    raise SettingsError(
        f"Unknown source {settings.source!r}; use {' or '.join(PIPELINES)}, "
        "or name its fact and time_column"
    )
