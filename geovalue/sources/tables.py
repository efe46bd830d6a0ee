"""Readers for the input tables, stored as `<name>.parquet` files or folders in one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from geovalue.filesystem import escape_glob
from geovalue.sources.schemas import TABLE_SCHEMAS

BYTES_PER_MICRO_BATCH = 1 << 30


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    # limit(0) tells the optimizer that the relation is empty, so no Python worker is started.
    return spark.createDataFrame([], schema).limit(0)


def read_stream(
    spark: SparkSession,
    path: str,
    table: str,
    bytes_per_batch: int = BYTES_PER_MICRO_BATCH,
) -> DataFrame:
    """Stream the Parquet files arriving at `path`, using the declared schema of `table`.

    A backlog is processed in size-limited micro-batches, which also bounds the rows per hot key.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    # Raise maxFileAge, or Spark would skip files that arrive with an old modification time.
    return reader.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge="36500d"
    ).parquet(path)


@dataclass(frozen=True)
class Tables:
    """Reads the tables in `folder` with their declared schemas."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        # Use a glob pattern so that the path can be either a single file or a folder.
        return read_stream(
            self.spark, f"{escape_glob(self.folder)}/{{{name}.parquet}}", name
        )

    @property
    def sales(self) -> DataFrame:
        return self.read("property_sales")

    @property
    def postcodes(self) -> DataFrame:
        return self.read("postcodes")

    @property
    def price_lines(self) -> DataFrame:
        return self.read("price_file_lines")

    @property
    def postcode_lines(self) -> DataFrame:
        return self.read("postcode_file_lines")

    @property
    def updates(self) -> DataFrame:
        return self.read("sale_updates")

    @property
    def requests(self) -> DataFrame:
        return self.read("valuation_requests")

    @property
    def features(self) -> DataFrame:
        return self.read("map_features")

    @property
    def nodes(self) -> DataFrame:
        return self.read("street_nodes")

    @property
    def segments(self) -> DataFrame:
        return self.read("street_segments")
