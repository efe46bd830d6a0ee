"""Alerts for recent requests when a comparable sale is published.

Either stream can be arbitrarily late, so no rows can be evicted. To avoid the unbounded state of a
stream-stream join, each side is stored once, partitioned into periods the length of the watch
window. A micro-batch reads only the partitions it can match and uses a batch join, so a skewed
postcode can be split across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from geovalue.operators.grid import Axis, box_join
from geovalue.operators.skew import splittable_join
from geovalue.plans.comparables.geocoding import postcode_positions
from geovalue.plans.comparables.search import search_areas, search_axes
from geovalue.plans.valuation.study import QUESTION
from geovalue.scratch import side_by_side
from geovalue.settings import SearchConfig
from geovalue.sources.tables import empty_table
from geovalue.sources.warehouse import Warehouse
from geovalue.streaming.sink import Sink

_MICROSECONDS_PER_HOUR = 3_600_000_000
_ALERT_SCHEMA = (
    "request_id bigint, update_id bigint, price bigint, published_at timestamp"
)
_SALE_COLUMNS = ("price", "date_of_transfer", "postcode", "property_type")


@dataclass(frozen=True)
class _JoinSide:
    """One side of the join. A row in period `p` can match the other side in `p` or `p + reach`."""

    name: str
    key: str
    reach: int

    def take(
        self,
        warehouse: Warehouse,
        table: str,
        batch_df: DataFrame,
        periods: list,
        batch_id: int,
    ) -> tuple[DataFrame, DataFrame | None]:
        """Deduplicate and store this side's new rows.

        Return the new rows and any previously stored rows in the periods this batch can match.
        """
        table = f"{table}_{self.name}s"
        partitions = {period for _, period in periods}
        partitions |= {
            period - self.reach for side, period in periods if side != self.name
        }
        stored_df = warehouse.read_partitions(
            table, "period", sorted(partitions), before=batch_id
        )
        new_df = batch_df.filter(f"side = '{self.name}'").select(
            f"{self.name}.*", "period"
        )
        new_df = new_df.dropDuplicates([self.key])
        if stored_df is not None:
            new_df = new_df.join(stored_df, self.key, "anti")
        warehouse.add_batch(table, batch_id, new_df, partition="period")
        return new_df.drop("period"), stored_df


_REQUESTS = _JoinSide("request", "request_id", 1)
_SALES = _JoinSide("sale", "update_id", -1)


def alert_on_comparables(
    requests: DataFrame,
    updates: DataFrame,
    postcodes: DataFrame,
    sink: Sink,
    watch_hours: int = 720,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Append an alert for each comparable sale published within `watch_hours` after a request.

    `watch_hours` determines the stored partitioning and must not change when a run is resumed.
    """
    warehouse = sink.warehouse
    window_us = watch_hours * _MICROSECONDS_PER_HOUR
    # Use epoch time so that the session time zone and DST transitions have no effect.
    requested_us = "unix_micros(requested_at)"
    published_us = "unix_micros(published_at)"
    axes = [
        *search_axes(search, 1),
        Axis(published_us, requested_us, f"{requested_us} + {window_us}", window_us),
    ]

    def find_alerts(requests_df: DataFrame, sales_df: DataFrame) -> DataFrame:
        geocoded = splittable_join(
            sales_df, postcode_positions(postcodes), ["postcode"]
        )
        pairs = box_join(
            geocoded, search_areas(requests_df, search), axes, ["property_type"]
        )
        return pairs.select("request_id", "update_id", "price", "published_at")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        periods = batch_df.select("side", "period").distinct().collect()
        (new_requests, old_requests), (new_sales, old_sales) = side_by_side(
            warehouse.spark,
            lambda: _REQUESTS.take(warehouse, sink.table, batch_df, periods, batch_id),
            lambda: _SALES.take(warehouse, sink.table, batch_df, periods, batch_id),
        )
        all_sales = new_sales if old_sales is None else new_sales.unionByName(old_sales)
        alerts = find_alerts(new_requests, all_sales)
        if old_requests is not None:
            alerts = alerts.union(find_alerts(old_requests, new_sales))
        warehouse.add_batch(sink.table, batch_id, alerts.distinct())

    def tag_stream(
        df: DataFrame, side: _JoinSide, time_col: str, *columns: str
    ) -> DataFrame:
        return df.filter(f"{time_col} IS NOT NULL").selectExpr(
            f"'{side.name}' AS side",
            f"(unix_micros({time_col}) - pmod(unix_micros({time_col}), {window_us})) DIV {window_us} AS period",
            f"struct({', '.join([side.key, time_col, *columns])}) AS {side.name}",
        )

    tagged_requests = tag_stream(requests, _REQUESTS, "requested_at", *QUESTION)
    tagged_sales = tag_stream(
        updates.filter("record_status = 'A'"), _SALES, "published_at", *_SALE_COLUMNS
    )
    sink.run(
        tagged_requests.unionByName(tagged_sales, allowMissingColumns=True),
        process_batch,
    )
    if not warehouse.has_batches(sink.table):
        warehouse.add_batch(
            sink.table, "empty", empty_table(warehouse.spark, _ALERT_SCHEMA)
        )
    return warehouse.read_batches(sink.table)
