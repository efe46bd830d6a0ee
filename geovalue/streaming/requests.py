"""Streaming job that serves valuation requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from geovalue.plans.valuation.predict import value_requests
from geovalue.plans.valuation.study import Market
from geovalue.settings import FitConfig, SearchConfig
from geovalue.streaming.sink import Sink


def serve_valuation_requests(
    requests: DataFrame,
    market: Market,
    sink: Sink,
    search: SearchConfig = SearchConfig(),
    fit: FitConfig = FitConfig(),
) -> DataFrame:
    """Value each request once, as it arrives. Results do not depend on micro-batch boundaries."""
    market = market.prepared()

    def value_batch(batch_df: DataFrame, batch_id: int | str) -> DataFrame:
        request_times = batch_df.select("request_id", "requested_at")
        return value_requests(market, batch_df, search, fit).join(
            request_times, "request_id"
        )

    return sink.append(requests.dropDuplicates(["request_id"]), value_batch)
