"""Exact ranks, running totals and quantiles within groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from geovalue.functions.literals import double
from geovalue.operators.skew import split_by_size
from geovalue.scratch import materialize
from geovalue.session import max_group_rows

# Cap on range partitions. Beyond it they grow larger, and their windows spill to disk if needed.
_MAX_RANGES = 100_000


def _rank_with_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_weight = expr(weight)
    return df.withColumns(
        {
            "position": F.sum(row_weight).over(running_window) - row_weight,
            "group_size": F.sum(row_weight).over(full_window),
        }
    )


def rank_by_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    weight: str = "1",
) -> DataFrame:
    """Like `rank_within_groups`, for groups already split into consecutive blocks of bounded size.

    Each block is ranked independently, then offset by the total size of the preceding blocks.
    """
    block_keys = [*keys, *block_cols]
    block_sizes = df.groupBy(*block_keys).agg(expr(f"sum({weight}) AS _block_size"))
    offsets = _rank_with_window(
        block_sizes, keys, block_cols, "_block_size"
    ).selectExpr(*block_keys, "position AS _offset", "group_size")
    ranked = _rank_with_window(df, block_keys, order_by, weight).drop("group_size")
    return ranked.join(offsets, block_keys, "left").selectExpr(
        *df.columns, "position + _offset AS position", "group_size"
    )


def rank_within_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Add each row's zero-based `position` in its group, and the `group_size`.

    Each row counts as `weight` rows. Groups that fit in a task are ranked with a window function;
    larger ones are range-partitioned by `order_by`, which should have no ties. `df` is scanned
    more than once, so it should be materialized or cheap to compute.
    """
    groups = split_by_size(df, keys)
    ranked = _rank_with_window(groups.light, keys, order_by, weight)
    if groups.heavy is None:
        return ranked
    num_partitions = math.ceil(groups.heavy_row_count / max_group_rows(df.sparkSession))
    heavy_groups = groups.heavy.drop("group_size")
    partitioned = heavy_groups.repartitionByRange(
        min(num_partitions, _MAX_RANGES), *keys, *order_by
    )
    # Range boundaries are sampled, so materialize the partition IDs before anything relies on them.
    partitioned = materialize(partitioned.withColumn("_range", spark_partition_id()))
    return ranked.unionByName(
        rank_by_blocks(partitioned, keys, ["_range"], order_by, weight).drop("_range")
    )


def exact_quantile_aggs(value_col: str, quantiles: Mapping[str, float]) -> list[Column]:
    """Build exact, linearly interpolated quantile aggregates for groups ranked by `value_col`.

    `quantiles` maps each output column name to a probability.
    """

    def quantile_expr(probability: float) -> str:
        index = f"{double(probability)} * (group_size - 1)"
        lower = f"double(max({value_col}) FILTER (WHERE position <= floor({index})))"
        upper = f"double(max({value_col}) FILTER (WHERE position <= ceil({index})))"
        return f"{lower} + ({upper} - {lower}) * max({index} - floor({index}))"

    return [
        expr(f"{quantile_expr(probability)} AS {name}")
        for name, probability in quantiles.items()
    ]


def describe_groups(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Summarise `value_col` per group: `group_size`, `minimum`, `maximum`, `total`, exact `quantiles`.

    Null values are ignored. Unlike `percentile`, this never holds a group's values in one buffer.
    """
    histogram = materialize(
        df.filter(f"{value_col} IS NOT NULL").groupBy(*keys, value_col).count()
    )
    return (
        rank_within_groups(histogram, keys, [value_col], weight="count")
        .groupBy(*keys)
        .agg(
            expr("max(group_size) AS group_size"),
            expr(f"min({value_col}) AS minimum"),
            expr(f"max({value_col}) AS maximum"),
            expr(f"sum(double({value_col}) * count) AS total"),
            *exact_quantile_aggs(value_col, quantiles),
        )
    )
