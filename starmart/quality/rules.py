"""Declarative data quality rules. A rule passes when it finds no violations.

``scope`` lists the columns, such as a store id, that namespace the keys. It applies only to models
that have those columns, so a date dimension shared by all stores is tested once.
"""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.frames import get_existing_columns, union_by_name
from starmart.operators.joins import flag_unmatched, filter_unmatched

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class NotNull:
    """Check that a column contains no nulls."""

    model: str
    column: str
    name: ClassVar[str] = "not_null"

    @property
    def reason(self) -> str:
        return f"null_{self.column}"

    def violations(self, models: Models, scope: Sequence[str] = ()) -> DataFrame:
        """Return the rows where the column is null."""
        return models[self.model].filter(F.col(self.column).isNull())

    def flag(self, df: DataFrame, models: Models) -> DataFrame:
        """Add a boolean column, named after ``reason``, that flags rows violating this rule."""
        return df.withColumn(self.reason, F.isnull(self.column))

    def failures(self, value: Column, row_count: Column, in_parent: Column) -> Column:
        """Return the failure count for a value found in ``row_count`` rows, or null if valid."""
        return F.when(value.isNull(), row_count)


@dataclass(frozen=True)
class Unique:
    """Check that a column's non-null values are unique."""

    model: str
    column: str
    name: ClassVar[str] = "unique"

    def violations(self, models: Models, scope: Sequence[str] = ()) -> DataFrame:
        """Return duplicate values with counts of ``occurrences`` and distinct row ``versions``."""
        non_null_df = models[self.model].filter(F.col(self.column).isNotNull())
        return (
            non_null_df.groupBy(*non_null_df.columns)
            .agg(F.count("*").alias("_rows"))
            .groupBy(*scope, self.column)
            .agg(F.sum("_rows").alias("occurrences"), F.count("*").alias("versions"))
            .filter(F.col("occurrences") > 1)
        )

    def failures(self, value: Column, row_count: Column, in_parent: Column) -> Column:
        return F.when(value.isNotNull() & (row_count > 1), 1)


@dataclass(frozen=True)
class Relationship:
    """Check referential integrity: every non-null value must exist in the parent model.

    ``parent_column`` defaults to the same name as ``column``.
    """

    model: str
    column: str
    parent: str
    parent_column: str | None = None
    name: ClassVar[str] = "relationships"

    @property
    def reason(self) -> str:
        return f"unknown_{self.column}"

    def known_keys(self, models: Models, scope: Sequence[str] = ()) -> DataFrame:
        parent_key = F.col(self.parent_column or self.column).alias(self.column)
        return models[self.parent].select(*scope, parent_key).distinct()

    def violations(self, models: Models, scope: Sequence[str] = ()) -> DataFrame:
        """Return orphan rows, whose foreign key has no match in the parent."""
        parent_keys = self.known_keys(models, scope)
        return filter_unmatched(models[self.model], parent_keys, [*scope, self.column])

    def flag(self, df: DataFrame, models: Models) -> DataFrame:
        """Add a boolean column, named after ``reason``, that flags rows violating this rule."""
        parent_keys = self.known_keys(models)
        return flag_unmatched(
            df, parent_keys, [self.column], self.reason, keys_from=models[self.model]
        )

    def failures(self, value: Column, row_count: Column, in_parent: Column) -> Column:
        return F.when(value.isNotNull() & ~in_parent, row_count)


RowRule = NotNull | Relationship
Rule = RowRule | Unique

SHOP_RULES: tuple[Rule, ...] = (
    NotNull("dim_products", "product_id"),
    Unique("dim_products", "product_id"),
    NotNull("dim_users", "user_id"),
    Unique("dim_users", "user_id"),
    NotNull("dim_dates", "date_id"),
    Unique("dim_dates", "date_id"),
    NotNull("fct_orders", "cart_id"),
    Relationship("fct_orders", "product_id", "dim_products"),
    Relationship("fct_orders", "user_id", "dim_users"),
)

SALE_RULES: tuple[RowRule, ...] = (
    NotNull("fct_sales", "prod_id"),
    Relationship("fct_sales", "prod_id", "dim_products"),
    NotNull("fct_sales", "cust_id"),
    Relationship("fct_sales", "cust_id", "dim_customers"),
    NotNull("fct_sales", "time_id"),
    Relationship("fct_sales", "time_id", "dim_times"),
    NotNull("fct_sales", "channel_id"),
    Relationship("fct_sales", "channel_id", "dim_channels"),
    NotNull("fct_sales", "quantity_sold"),
    NotNull("fct_sales", "amount_sold"),
)


def parse_rules(toml_text: str) -> list[Rule]:
    """Parse rules from a TOML document with one table per model::

    [fct_orders]
    not_null = ["cart_id"]
    unique = []
    relationships = { product_id = "dim_products", buyer = "dim_users.user_id" }
    """
    rules: list[Rule] = []
    for model, config in tomllib.loads(toml_text).items():
        if unknown := config.keys() - {NotNull.name, Unique.name, Relationship.name}:
            raise ValueError(
                f"{model} declares the unknown rules {', '.join(sorted(unknown))}"
            )
        for rule_class in (NotNull, Unique):
            rules += [
                rule_class(model, column) for column in config.get(rule_class.name, ())
            ]
        for column, parent in config.get(Relationship.name, {}).items():
            rules.append(Relationship(model, column, *parent.split(".")))
    if not rules:
        raise ValueError("No rule is declared")
    return rules


def evaluate_rules(
    rules: Iterable[Rule], models: Models, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the ``failures`` count and ``passed`` flag for each rule and ``scope`` value."""
    rules_by_model: dict[str, list[Rule]] = {}
    for rule in rules:
        rules_by_model.setdefault(rule.model, []).append(rule)
    results = [
        _count_failures(model_rules, models, get_existing_columns(models[model], scope))
        for model, model_rules in rules_by_model.items()
    ]
    passed = (F.col("failures") == 0).alias("passed")
    report = union_by_name(results, allow_missing=True)
    return report.select(*scope, "model", "column_name", "rule", "failures", passed)


def all_passed(report: DataFrame) -> bool:
    """Return whether every rule passed in a report from :func:`evaluate_rules`."""
    return report.filter(~F.col("passed")).isEmpty()


def add_violation_flags(
    df: DataFrame, rules: Iterable[RowRule], parents: Models
) -> DataFrame:
    """Add one boolean column per rule, named after its ``reason``, that flags violating rows."""
    flagged_df = df
    for rule in rules:
        flagged_df = rule.flag(flagged_df, {**parents, rule.model: df})
    return flagged_df


def add_failure_reasons(
    df: DataFrame, rules: Sequence[RowRule], parents: Models
) -> DataFrame:
    """Add a ``reasons`` column, e.g. ``unknown_prod_id,null_amount_sold``, empty for valid rows."""
    reasons = F.concat_ws(
        ",", *[F.when(F.col(rule.reason), rule.reason) for rule in rules]
    )
    return add_violation_flags(df, rules, parents).select(
        *df.columns, reasons.alias("reasons")
    )


def _count_failures(
    rules: Sequence[Rule], models: Models, scope: Sequence[str]
) -> DataFrame:
    """Count the failures for all of a model's rules in a single scan of the model.

    One aggregation computes the value counts of every tested column. Parent keys are unioned into
    the same aggregation to avoid a join.
    """
    value_aliases = {rule.column: f"_value{index}" for index, rule in enumerate(rules)}
    column_ids = {column: index for index, column in enumerate(value_aliases)}
    key_columns = {rule.column for rule in rules if not isinstance(rule, NotNull)}
    column_id = F.col("_tested")

    def build_value_column(column: str) -> Column:
        value = (
            F.col(column)
            if column in key_columns
            else F.when(F.isnotnull(column), True)
        )
        return F.when(column_id == column_ids[column], value).alias(
            value_aliases[column]
        )

    exploded_df = models[rules[0].model].withColumn(
        "_tested", F.explode(F.lit([*column_ids.values()]))
    )
    parent_key_dfs = [
        models[rule.parent].select(
            *scope,
            F.lit(column_ids[rule.column]).alias("_tested"),
            F.col(rule.parent_column or rule.column).alias(value_aliases[rule.column]),
            F.lit(_rule_bitmask(rule, rules)).alias("_parents"),
        )
        for rule in rules
        if isinstance(rule, Relationship)
    ]
    model_values = exploded_df.select(
        *scope,
        column_id,
        *map(build_value_column, value_aliases),
        F.lit(0).alias("_parents"),
    )
    value_counts = (
        union_by_name([model_values, *parent_key_dfs], allow_missing=True)
        .groupBy(*scope, column_id, *value_aliases.values())
        .agg(
            F.count_if(F.col("_parents") == 0).alias("_rows"),
            F.bit_or("_parents").alias("_in"),
        )
        .filter(F.col("_rows") > 0)
    )

    def build_result(rule: Rule) -> Column:
        in_parent = F.col("_in").bitwiseAND(_rule_bitmask(rule, rules)) != 0
        failures = rule.failures(
            F.col(value_aliases[rule.column]), F.col("_rows"), in_parent
        )
        total_failures = F.sum(F.when(column_id == column_ids[rule.column], failures))
        return F.struct(
            F.lit(rule.model).alias("model"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.name).alias("rule"),
            F.coalesce(total_failures, F.lit(0)).alias("failures"),
        )

    report = value_counts.groupBy(*scope).agg(
        F.array(*map(build_result, rules)).alias("_outcomes")
    )
    return report.select(*scope, F.inline("_outcomes"))


def _rule_bitmask(rule: Rule, rules: Sequence[Rule]) -> int:
    """Return a single-bit mask that identifies a rule among the rules on the same column."""
    return 1 << [other for other in rules if other.column == rule.column].index(rule)
