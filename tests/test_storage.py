"""Test warehouse tables, storage layouts, intermediate tables and the database source."""

from __future__ import annotations

import uuid
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from geovalue.sources.layout import POSTCODE_LAYOUT, SALES_LAYOUT
from geovalue.sources.warehouse import Warehouse
from tests.support.fixtures import session_settings
from tests.support.plans import executed_plan, count_scanned_rows


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_failing_df(spark):
    return spark.range(4).selectExpr("IF(id = 3, raise_error('stopped'), id) AS id")


def test_failed_write_preserves_previous_table_state(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", make_failing_df(spark))
    assert not warehouse.exists("numbers")
    with pytest.raises(LookupError):
        warehouse.read("numbers")

    warehouse.ensure("numbers", lambda: spark.range(10, 12))
    with pytest.raises(PySparkException):
        warehouse.replace("numbers", make_failing_df(spark))
    with pytest.raises(PySparkException):
        warehouse.append("numbers", make_failing_df(spark))
    assert ids(warehouse.ensure("numbers", lambda: pytest.fail("built twice"))) == [
        10,
        11,
    ]


def test_append_preserves_existing_rows_and_validates_schema(spark, warehouse):
    warehouse.append("numbers", spark.range(2))
    assert ids(warehouse.append("numbers", spark.range(1, 3))) == [0, 1, 1, 2]
    with pytest.raises(ValueError):
        warehouse.append("numbers", spark.range(1).selectExpr("id", "1 AS extra"))


def test_add_batch_is_atomic_and_idempotent(spark, warehouse):
    with pytest.raises(PySparkException):
        warehouse.add_batch("numbers", 1, make_failing_df(spark))
    for batch_id in 1, 10, 1:
        warehouse.add_batch("numbers", batch_id, spark.range(batch_id, batch_id + 1))
    assert ids(warehouse.read_batches("numbers")) == [1, 10]


def test_sql_reads_latest_table_version(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), database)
    warehouse.replace("numbers", spark.range(2))
    assert ids(spark.table(f"{database}.numbers")) == [0, 1]
    warehouse.append("numbers", spark.range(5, 6))
    assert ids(spark.table(f"{database}.numbers")) == [0, 1, 5]
    warehouse.replace("numbers", spark.sql("SELECT 7L AS id, 'x' AS note"))
    assert spark.sql(f"SELECT * FROM {database}.numbers").collect() == [(7, "x")]
    assert ids(
        Warehouse.of_database(spark, database, root_if_new="unused").read("numbers")
    ) == [7]
    with pytest.raises(ValueError):
        replace(warehouse, root=str(tmp_path / "other")).replace(
            "numbers", spark.range(1)
        )


def test_changes_are_visible_immediately_and_compaction_preserves_data(spark, tmp_path):
    database = f"test_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), database)

    def make_df(values: str):
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(key, id, _deleted)")

    initial_df = make_df("('a', 1, false), ('a', 2, false), (NULL, 3, false)")
    warehouse.replace("t", initial_df.drop("_deleted"))
    for _ in range(2):
        warehouse.upsert(
            "t", make_df("('a', 4, false), (NULL, 5, true)"), ["key"], "first"
        )
        warehouse.append(
            "t", make_df("('a', 6, false)").drop("_deleted"), delivery="second"
        )
        assert ids(warehouse.read("t")) == ids(spark.table(f"{database}.t")) == [4, 6]
        warehouse.compact("t")
    assert (
        "Join" not in executed_plan(warehouse.read("t")) and warehouse.version("t") == 5
    )
    assert ids(warehouse.read("t", as_of=1)) == [1, 2, 3] and ids(
        warehouse.changes("t")
    ) == [4, 5]
    warehouse.replace("t", spark.range(1))
    assert warehouse.changes("t") is None and warehouse.delivered("t", "first") is None


def test_rejects_path_traversal_in_table_names(spark, warehouse):
    with pytest.raises(ValueError):
        warehouse.replace("../numbers", spark.range(1))


@pytest.mark.parametrize(
    ("layout", "range_lookup"),
    [
        (SALES_LAYOUT, "date_of_transfer BETWEEN '2003-01-01' AND '2003-12-31'"),
        (POSTCODE_LAYOUT, "latitude BETWEEN 52.0 AND 52.1"),
    ],
    ids=["sales", "postcodes"],
)
def test_layout_enables_data_skipping_for_point_and_range_lookups(
    spark, warehouse, layout, range_lookup
):
    row_count = 400_000
    source_df = spark.range(row_count).selectExpr(
        "id AS db_id",
        "IF(id % 3 = 0, 'HOT', concat('P', pmod(hash(id), 9000))) AS postcode",
        "date_add('1995-01-01', pmod(hash(id, 1), 9500)) AS date_of_transfer",
        "CAST(50 + pmod(hash(id, 2), 80000) / 1e4 AS decimal(11,8)) AS latitude",
    )
    ten_partition_conf = {
        "spark.sql.shuffle.partitions": 10,
        "spark.sql.adaptive.enabled": False,
    }
    with session_settings(spark, ten_partition_conf):
        stored_df = warehouse.replace("rows", source_df, layout)
    for predicate in "postcode = 'P4242'", range_lookup:
        assert (
            stored_df.filter(predicate).count()
            == source_df.filter(predicate).count()
            > 0
        )
        assert count_scanned_rows(stored_df.filter(predicate)) < row_count / 4


@pytest.fixture
def embedded_url(spark) -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the Spark JVM."""
    disable_log_property = (
        "derby.stream.error.method",
        "java.io.OutputStream.nullOutputStream",
    )
    spark._jvm.java.lang.System.setProperty(*disable_log_property)
    return f"jdbc:derby:memory:{uuid.uuid4().hex}"
