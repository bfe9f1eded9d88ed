"""Tests for loading into tables stored in native Hive formats.

A JVM supports only one catalog implementation, so these jobs run in a subprocess with an embedded metastore.
"""

import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from datetime import date

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tests.helpers import SHORT_LIVED_JVM, row_multiset, create_df
from tidehouse.loads import incremental, merges, replay
from tidehouse.session import HIVE_SETTINGS, build_session
from tidehouse.warehouse.storage import Columnar, DelimitedText
from tidehouse.warehouse.table import Table

ORDER = "id bigint, name string, modified_time string"
INITIAL_ROWS = [(2**63 - 1, "", "20241116"), (-1, None, "20241116")]
SECOND = [(3, ' "é😀",\\ ', "20241117")]


def start_session(scratch):
    settings = {
        "spark.sql.warehouse.dir": f"{scratch}/warehouse",
        "spark.hadoop.hive.exec.scratchdir": f"{scratch}/hive",
        "spark.driver.extraJavaOptions": f"{SHORT_LIVED_JVM} -Dderby.system.home={scratch}",
    }
    build_session(
        "tidehouse-hive-tests", "local[2]", {**HIVE_SETTINGS, **settings}
    ).sparkContext.setLogLevel("OFF")


@pytest.fixture(scope="module")
def with_hive(tmp_path_factory):
    mp_context = multiprocessing.get_context("spawn")
    scratch = tmp_path_factory.mktemp("hive")
    with ProcessPoolExecutor(1, mp_context, start_session, (scratch,)) as executor:
        yield lambda job, *args: executor.submit(job, *args).result()


def create(name, storage):
    spark = SparkSession.active()
    spark.sql(
        f"CREATE TABLE {name} ({ORDER}) PARTITIONED BY (etl_date string) {storage}"
    )
    return Table(spark, name)


def feed(table, rows):
    reordered_df = create_df(table.spark, rows, ORDER).select(
        "modified_time", "name", "id"
    )
    return incremental.Feed("orders", reordered_df, table)


def load_twice_and_reload(name, storage):
    table = create(name, storage)
    for rows in (INITIAL_ROWS, INITIAL_ROWS + SECOND):
        appended_df = incremental.daily_load(feed(table, rows), date(2024, 11, 19)).rows
    replay.reload_days(feed(table, SECOND), "20241117", "20241118")
    return row_multiset(appended_df), row_multiset(table.read())


def declare_and_load(name, storage):
    schema = StructType.fromDDL(f"{ORDER}, etl_date string")
    table = Table(SparkSession.active(), name).create(schema, ["etl_date"], storage)
    incremental.initial_load(feed(table, INITIAL_ROWS + SECOND), "20241117")
    incremental.daily_load(feed(table, INITIAL_ROWS + SECOND), date(2024, 11, 18))
    return (
        table.describe()["provider"],
        table.storage,
        row_multiset(table.read().drop("etl_date")),
    )


def upsert_twice():
    table = Table(SparkSession.active(), "current_orders")
    for rows in (INITIAL_ROWS, SECOND):
        merges.upsert_current(
            table, create_df(table.spark, rows, ORDER), ["id"], ["modified_time"]
        )
    return row_multiset(table.read())


def refusal(name, storage, value):
    table = create(name, storage)
    with pytest.raises((PySparkException, ValueError)) as exc_info:
        incremental.daily_load(feed(table, [(1, value, "20241116")]))
    return str(exc_info.value), table.partitions()


@pytest.mark.parametrize(
    "name, storage",
    [
        ("plain_text", "STORED AS TEXTFILE"),
        ("tab_text", r"ROW FORMAT DELIMITED FIELDS TERMINATED BY '\t'"),
        ("columnar", "STORED AS ORC"),
    ],
)
def test_loaded_rows_round_trip_through_hive(with_hive, name, storage):
    appended_rows, stored_rows = with_hive(load_twice_and_reload, name, storage)
    assert appended_rows == row_multiset([(*SECOND[0], "20241118")])
    assert stored_rows == row_multiset(
        [
            *((*row, "20241118") for row in INITIAL_ROWS + SECOND),
            (*SECOND[0], "20241117"),
        ]
    )


@pytest.mark.parametrize(
    "name, storage",
    [("own_text", DelimitedText()), ("own_orc", Columnar("orc", hive=True))],
)
def test_created_tables_keep_hive_format_across_loads(with_hive, name, storage):
    assert with_hive(declare_and_load, name, storage) == (
        "hive",
        storage,
        row_multiset(INITIAL_ROWS + SECOND),
    )


def test_keyed_table_upsert_works_with_hive_metastore(with_hive):
    assert with_hive(upsert_twice) == row_multiset(INITIAL_ROWS + SECOND)


@pytest.mark.parametrize(
    "name, storage, value, reason",
    [
        ("broken_line", "STORED AS TEXTFILE", "two\nlines", "markup of a text table"),
        ("sequence", "STORED AS SEQUENCEFILE", "fine", "must be stored as"),
        (
            "bucketed",
            "CLUSTERED BY (id) INTO 2 BUCKETS STORED AS ORC",
            "fine",
            "without buckets",
        ),
    ],
)
def test_load_rejects_unsupported_values_and_storage_formats(
    with_hive, name, storage, value, reason
):
    message, partitions = with_hive(refusal, name, storage, value)
    assert reason in message
    assert partitions == []
