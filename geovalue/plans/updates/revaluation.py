"""Apply pending updates and recompute only the affected valuations."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, expr, lit

from geovalue.operators.coordinates import POSITION
from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.search import matching_sales
from geovalue.plans.loading.postcodes import POSTCODE_TABLE
from geovalue.plans.loading.sales import SALES_TABLE, append_sales
from geovalue.plans.updates.ledger import SalesLedger
from geovalue.plans.updates.releases import merge_release
from geovalue.plans.valuation.study import Market, Study
from geovalue.plans.valuation.variants import full_fit
from geovalue.scratch import materialize, scratch_scope
from geovalue.settings import FitConfig, SearchConfig
from geovalue.sources.schemas import LOCATION_COLUMNS, SALE_FACT_COLUMNS
from geovalue.sources.warehouse import Warehouse, fingerprint

VALUATIONS_TABLE = "valuations"
_BEFORE, _AFTER = 1, 2
_TYPE_DATE_POSITION_KEYS = ("property_type", "date_of_transfer", *POSITION)


class PendingUpdates(NamedTuple):
    """Inputs received since the last valuation run, in the order they are applied."""

    messages: DataFrame
    price_lines: DataFrame
    postcode_lines: DataFrame


def _with_presence_mask(
    before: DataFrame, after: DataFrame, columns: Sequence[str], mask_column: str
) -> DataFrame:
    """Return the distinct rows of both inputs, with a bitmask of which inputs contain each row."""
    combined = before.selectExpr(*columns, f"{_BEFORE} AS side").union(
        after.selectExpr(*columns, f"{_AFTER} AS side")
    )
    return combined.groupBy(*columns).agg(bit_or("side").alias(mask_column))


def diff_registers(before: Market, after: Market) -> DataFrame:
    """Return the distinct geocoded sales of either market, with a `sides` presence bitmask.

    Sales and postcodes are diffed before they are joined, so full sales rows are shuffled only once.
    """
    sales = _with_presence_mask(before.sales, after.sales, SALE_FACT_COLUMNS, "sold")
    postcodes = _with_presence_mask(
        before.postcodes, after.postcodes, ("postcode", *LOCATION_COLUMNS), "listed"
    )
    return (
        splittable_join(sales, postcodes, ["postcode"])
        .selectExpr(*_TYPE_DATE_POSITION_KEYS, "price", "sold & listed AS sides")
        .filter("sides != 0")
    )


def count_changed_comparables(
    register_diff: DataFrame, requests: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Count the comparables `gained` and `lost` per affected request, from `diff_registers` output.

    Only changed sales are joined with the requests.
    """
    count_exprs = (
        f"count_if(sides = {_AFTER}) AS gained",
        f"count_if(sides = {_BEFORE}) AS lost",
    )
    changed = register_diff.filter(col("sides").isin(_BEFORE, _AFTER))
    change_counts = changed.groupBy(*_TYPE_DATE_POSITION_KEYS).agg(
        *map(expr, count_exprs)
    )
    totals = (F.sum(name).alias(name) for name in ("gained", "lost"))
    return (
        matching_sales(change_counts, requests, search)
        .groupBy("request_id")
        .agg(*totals)
    )


def _get_start_versions(
    warehouse: Warehouse, log_table: str, run_id: str, table_names: tuple[str, ...]
) -> list[int]:
    """Return the table versions at the start of this run, recording them on the first attempt."""
    versions = lit([warehouse.version(name) for name in table_names]).alias("versions")
    log_entry = warehouse.spark.range(1, numPartitions=1).select(
        lit(run_id).alias("run"), versions
    )
    warehouse.add_batch(log_table, run_id, log_entry)
    return (
        warehouse.read_batches(log_table).filter(col("run") == run_id).first().versions
    )


def refresh_valuations(
    warehouse: Warehouse,
    pending_updates: PendingUpdates,
    features: DataFrame,
    requests: DataFrame,
    search: SearchConfig = SearchConfig(),
    fit: FitConfig = FitConfig(),
    sales_table: str = SALES_TABLE,
    postcode_table: str = POSTCODE_TABLE,
    table: str = VALUATIONS_TABLE,
) -> DataFrame:
    """Apply pending updates to the stored tables and refresh the full-fit valuations in `table`.

    Initial valuations are computed first if none exist. Writes to `<table>_changes`, and returns,
    each request's comparable count and price before and after. An interrupted run is safe to retry:
    no update is applied twice, and the diff still uses the table versions from the first attempt.
    """
    spark = warehouse.spark
    table_names = (sales_table, postcode_table, table)

    def load_market() -> Market:
        return Market(
            warehouse.read(sales_table), warehouse.read(postcode_table), features
        )

    def compute_valuations(market: Market, target_requests: DataFrame) -> DataFrame:
        return full_fit(Study(market, target_requests, search), fit)

    with scratch_scope(spark):
        warehouse.ensure(table, lambda: compute_valuations(load_market(), requests))
    run_id = "_".join(map(fingerprint, pending_updates))
    start_versions = dict(
        zip(
            table_names,
            _get_start_versions(warehouse, f"{table}_runs", run_id, table_names),
        )
    )
    SalesLedger(warehouse, sales_table).merge(pending_updates.messages)
    append_sales(warehouse, pending_updates.price_lines, sales_table)
    if warehouse.version(postcode_table) == start_versions[postcode_table]:
        merge_release(warehouse, pending_updates.postcode_lines, postcode_table)

    *old_tables, old_valuations = (
        warehouse.read(name, version) for name, version in start_versions.items()
    )
    market = load_market()
    with scratch_scope(spark):
        register_diff = diff_registers(Market(*old_tables, features), market)
        register_diff = materialize(register_diff, compact=True)
        market.distinct_sales = register_diff.filter(f"sides != {_BEFORE}")
        affected_requests = materialize(
            count_changed_comparables(register_diff, requests, search)
        )
        if warehouse.delivered(table, run_id) is None:
            unaffected_valuations = old_valuations.join(
                affected_requests, "request_id", "anti"
            )
            stale_requests = materialize(
                requests.join(unaffected_valuations, "request_id", "anti")
            )
            warehouse.upsert(
                table,
                compute_valuations(market, stale_requests),
                ["request_id"],
                run_id,
            )
        report = (
            warehouse.read(table)
            .selectExpr("request_id", "n AS new_n", "predicted_price AS new_price")
            .join(old_valuations, "request_id", "left")
            .join(affected_requests, "request_id", "left")
            .withColumnsRenamed({"n": "old_n", "predicted_price": "old_price"})
            .select(
                "request_id",
                "old_n",
                "new_n",
                "gained",
                "lost",
                "old_price",
                "new_price",
            )
        )
        return warehouse.replace(
            f"{table}_changes", report.fillna(0, ["gained", "lost"])
        )
