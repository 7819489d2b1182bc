"""Test what is visible to Store readers before and after commits and failed writes."""

from datetime import date
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockwatt.session import CHECKPOINT_DIR_SETTING, get_shared_folder
from stockwatt.sources.journal import Journal
from stockwatt.sources.store import Store, Table
from tests.support import (
    get_file_mtimes,
    utc_timestamp,
    collect_sorted_rows,
    count_parquet_rows,
)

UNPARTITIONED_TABLE = Table("plain")
PARTITIONED_TABLE = Table("dated", "day")
WINTER = date(2025, 3, 31)
SPRING = date(2025, 4, 1)
SUMMER = date(2025, 7, 1)


@pytest.fixture
def days(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "day date, units int")


def test_commit_is_atomic_across_tables(spark, tmp_path, days):
    Store(spark, tmp_path).publish(UNPARTITIONED_TABLE, days((WINTER, 1)))
    writer = Store(spark, tmp_path)
    writer.replace_all(
        {UNPARTITIONED_TABLE: days((WINTER, 2)), PARTITIONED_TABLE: days((SPRING, 3))}
    )
    before = Store(spark, tmp_path)
    writer.commit()
    after = Store(spark, tmp_path)
    assert collect_sorted_rows(before.read(UNPARTITIONED_TABLE)) == [(WINTER, 1)]
    assert not before.holds(PARTITIONED_TABLE)
    assert collect_sorted_rows(after.read(UNPARTITIONED_TABLE)) + collect_sorted_rows(
        after.read(PARTITIONED_TABLE)
    ) == [(WINTER, 2), (SPRING, 3)]


def test_failed_write_leaves_published_table_unchanged(spark, tmp_path, days):
    Store(spark, tmp_path).publish(UNPARTITIONED_TABLE, days((WINTER, 1)))
    with pytest.raises(Exception, match="broken input"):
        failing_df = days((WINTER, 2)).withColumn(
            "units", F.raise_error("broken input").cast("int")
        )
        Store(spark, tmp_path).publish(UNPARTITIONED_TABLE, failing_df)
    assert collect_sorted_rows(Store(spark, tmp_path).read(UNPARTITIONED_TABLE)) == [
        (WINTER, 1)
    ]


def test_stale_writer_cannot_commit(spark, tmp_path, days):
    stale_writer = Store(spark, tmp_path)
    Store(spark, tmp_path).publish(UNPARTITIONED_TABLE, days((WINTER, 1)))
    with pytest.raises(FileExistsError):
        stale_writer.publish(UNPARTITIONED_TABLE, days((WINTER, 2)))
    assert collect_sorted_rows(Store(spark, tmp_path).read(UNPARTITIONED_TABLE)) == [
        (WINTER, 1)
    ]


def test_overwrite_retains_old_files_and_lists_unused_locations(spark, tmp_path, days):
    store = Store(spark, tmp_path)
    store.publish(UNPARTITIONED_TABLE, days((WINTER, 1)))
    initial_locations = store.locations(UNPARTITIONED_TABLE)
    initial_mtimes = get_file_mtimes(tmp_path)
    assert store.unused_locations() == []
    store.publish(UNPARTITIONED_TABLE, days((WINTER, 2)))
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert store.unused_locations() == initial_locations


def test_journal_appends_upserts_and_compacts_only_affected_partitions(
    spark, tmp_path, days
):
    journal = Journal(
        PARTITIONED_TABLE,
        lambda df: df.groupBy("day").agg(F.max("units").alias("units")),
    )
    store = Store(spark, tmp_path)
    expected = [(WINTER, 1), (SPRING, 5), (SUMMER, 7)]
    journal.upsert(store, days((WINTER, 1), (SPRING, 2)))
    journal.upsert(store, days((SPRING, 5), (SPRING, 4), (SUMMER, 7)))
    assert (collect_sorted_rows(journal.read(store)), count_parquet_rows(tmp_path)) == (
        expected,
        4,
    )
    journal.compact(store)
    assert (
        collect_sorted_rows(store.read(PARTITIONED_TABLE)),
        count_parquet_rows(tmp_path),
    ) == (expected, 5)


def test_active_quarantine_locations_are_not_listed_as_unused(spark, tmp_path, days):
    def find_active_marked_unused():
        active_locations = store.locations(PARTITIONED_TABLE) + store.locations(
            UNPARTITIONED_TABLE
        )
        return [
            path
            for path in active_locations
            if path.startswith(tuple(store.unused_locations()))
        ]

    store = Store(spark, tmp_path)
    for batch_df in (days((WINTER, 1), (WINTER, -1)), days((SPRING, -2))):
        validated_df = batch_df.withColumn(
            "reason", F.when(F.col("units") < 0, "negative")
        )
        store.load(PARTITIONED_TABLE, UNPARTITIONED_TABLE, validated_df, append=True)
    assert find_active_marked_unused() == []
    store.publish(PARTITIONED_TABLE, store.read(PARTITIONED_TABLE))
    assert find_active_marked_unused() == []
    store.publish(UNPARTITIONED_TABLE, store.read(UNPARTITIONED_TABLE))
    assert (find_active_marked_unused(), len(store.unused_locations())) == ([], 2)


def test_partition_is_one_sorted_file_and_date_filter_prunes_partitions(
    spark, tmp_path
):
    store = Store(spark, tmp_path)
    dates_df = spark.range(400).select(
        F.date_add(F.lit(WINTER), F.col("id").cast("int")).alias("day")
    )
    store.append(PARTITIONED_TABLE, dates_df.repartition(8))
    (partition_file,) = Path(*store.locations(PARTITIONED_TABLE, [str(SUMMER)])).glob(
        "*.parquet"
    )
    assert pq.read_table(partition_file)["day"].to_pandas().is_monotonic_increasing
    store.append(PARTITIONED_TABLE, dates_df)
    for file in tmp_path.rglob("*.parquet"):
        if str(SUMMER) not in str(file):
            file.write_text("Corrupted on purpose: reading this file fails.")
    store.create_views()
    assert spark.sql(f"SELECT * FROM dated WHERE day = '{SUMMER}'").count() == 2


def test_stores_rows_with_null_partition_date(spark, tmp_path, days):
    stored_df = Store(spark, tmp_path).publish(
        PARTITIONED_TABLE, days((WINTER, 1), (None, 2))
    )
    assert collect_sorted_rows(stored_df) == [(WINTER, 1), (None, 2)]


def test_load_splits_valid_and_rejected_rows(spark, tmp_path, days):
    validated_df = days((WINTER, 1), (None, -1)).withColumns(
        {"reason": F.when(F.col("units") < 0, "negative"), "raw": F.lit("text")}
    )
    store = Store(spark, tmp_path)
    for append in (False, False, True):
        store.load(
            PARTITIONED_TABLE,
            UNPARTITIONED_TABLE,
            validated_df,
            evidence=["raw"],
            append=append,
        )
    assert collect_sorted_rows(store.read(PARTITIONED_TABLE)) == [(WINTER, 1)] * 2
    assert (
        collect_sorted_rows(store.read(UNPARTITIONED_TABLE))
        == [(None, -1, "negative", "text")] * 2
    )


def test_changing_partition_granularity_requires_full_overwrite(spark, tmp_path, days):
    store = Store(spark, tmp_path)
    monthly_table = Table("dated", "day", "month")
    store.replace(PARTITIONED_TABLE, days((WINTER, 1)))
    with pytest.raises(ValueError, match="another layout"):
        store.append(monthly_table, days((SPRING, 2)))
    store.replace(monthly_table, store.read(PARTITIONED_TABLE))
    store.append(monthly_table, days((SPRING, 2)))
    assert store.periods(monthly_table) == ["2025-03-01", "2025-04-01"]


def test_reading_unknown_table_raises_lookup_error(spark, tmp_path):
    with pytest.raises(LookupError, match="plain"):
        Store(spark, tmp_path).read(UNPARTITIONED_TABLE)


def test_csv_round_trip_preserves_strings(spark, tmp_path, as_if_large):
    special_chars = '",\n\r \\\t#a\0\ufeffé'
    texts = [
        "".join(chars)
        for length in range(4)
        for chars in product(special_chars, repeat=length)
    ]
    texts += [None, "null", "\\N", "😀" * 20_000]
    timestamp = utc_timestamp("2025-04-05 13:30:00.000001")
    df = spark.createDataFrame(
        [(text, timestamp, text) for text in texts], ["first", "at", "last"]
    )
    assert collect_sorted_rows(
        Store(spark, tmp_path).publish(Table("t", format="csv"), df)
    ) == collect_sorted_rows(df)


def test_default_store_roots_are_unique_and_under_shared_folder(spark):
    first_root = Store(spark).root
    second_root = Store(spark).root
    assert first_root != second_root
    assert first_root.startswith(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            make_cluster_session({CHECKPOINT_DIR_SETTING: "/shared/work"})
        )
        == "/shared/work"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_shared_folder(make_cluster_session({}))
