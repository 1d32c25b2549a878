"""Rollups with exact distinct counts that avoid expanding the input once per grouping set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RollupSpec = tuple[Sequence[str], Sequence[str]]


def rollups_with_distinct_count(
    df: DataFrame, chains: Sequence[RollupSpec], counted: str, measures: Sequence[str]
) -> DataFrame:
    """Sum ``measures`` and count the distinct non-null ``counted`` values at every rollup level.

    Each chain is a pair of fixed columns and a hierarchy. For each ``depth`` from 0, it groups by
    the fixed columns and the first ``depth`` hierarchy columns. Other dimension columns are null.

    Grouping sets would shuffle every row once per set. Instead, the first occurrence of each value
    in a group is flagged, which turns the distinct count into a sum. All rows for a value go to
    one task, so pre-aggregate the input to one row per value and finest-grained group.
    """
    dimension_cols = list(
        dict.fromkeys(name for chain in chains for cols in chain for name in cols)
    )
    first_row_flags, levels = {}, []
    for chain_index, (fixed_cols, hierarchy) in enumerate(chains):
        value_window = Window.partitionBy(counted).orderBy(*fixed_cols, *hierarchy)
        for depth in range(len(hierarchy) + 1):
            group_cols = [*fixed_cols, *hierarchy[:depth]]
            is_first = F.row_number().over(value_window) == 1
            for name in group_cols:
                is_first |= ~F.lag(name).over(value_window).eqNullSafe(F.col(name))
            flag_col = f"_first_{chain_index}_{depth}"
            first_row_flags[flag_col] = is_first & F.col(counted).isNotNull()
            levels.append(
                F.struct(
                    F.lit(chain_index).alias("chain"),
                    F.lit(depth).alias("depth"),
                    *[
                        F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                        for name in dimension_cols
                    ],
                    F.col(flag_col).alias("distinct_count"),
                )
            )

    sums = [F.sum(name).alias(name) for name in measures]
    return (
        df.withColumns(first_row_flags)
        .groupBy(*dimension_cols)
        .agg(
            *sums,
            *[F.count_if(flag_col).alias(flag_col) for flag_col in first_row_flags],
        )
        .select(F.inline(F.array(*levels)), *measures)
        .groupBy("chain", "depth", *dimension_cols)
        .agg(*sums, F.sum("distinct_count").alias("distinct_count"))
    )
