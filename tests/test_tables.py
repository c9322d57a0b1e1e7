"""Test atomic commits, idempotent batch writes and partition overwrites on stored tables."""

from datetime import date
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from fareline.concurrency import run_concurrently
from fareline.operators.placement import batch_folders
from fareline.session import TUNING_SETTINGS, configure, temporary_settings
from fareline.sources import files, order_tables
from fareline.sources.declared import raw_orders, read_source
from fareline.sources.keyed_tables import UpsertTable
from fareline.sources.layouts import ORDERS
from fareline.sources.tables import SchemaMismatchError, VersionedTable
from fareline.sources.warehouse import Warehouse
from fareline.workspace import get_checkpoint_dir, short_lived_stages, stage
from tests.comparing import assert_rows, assert_same_rows, collect_tuples
from tests.rows import make_orders_df

MONDAY, TUESDAY, WEDNESDAY = (date(2026, 3, day) for day in (2, 3, 4))


def ids(df: DataFrame) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_daily_df(spark, *rows: tuple) -> DataFrame:
    return spark.createDataFrame(rows, "day date, id int")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = (
        Warehouse(spark, str(tmp_path / "odd [name] {a,b} 5%"))
        .table("numbers")
        .replace(spark.range(3))
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert (ids(snapshot_df), ids(table.read())) == ([0, 1, 2], [10, 11, 12])
    assert len(table.unused_folders()) == 1


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(800).selectExpr("if(id = 799, raise_error('lost'), id) AS id")
        )
    assert ids(table.read()) == [0, 1]
    assert ids(table.replace(spark.range(5, 6)).read()) == [5]


def test_version_is_cached_until_another_writer_commits(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers").replace(spark.range(1))
    monkeypatch.setattr(
        files, "read_latest", read_latest_spy := Mock(wraps=files.read_latest)
    )
    assert ids(table.append(spark.range(1, 2)).read()) == [0, 1]
    read_latest_spy.assert_not_called()
    Warehouse(spark, str(Path(table.path).parent)).table("numbers").append(
        spark.range(2, 3)
    ).append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 2, 3]


def test_micro_batches_use_tiered_compaction(spark, warehouse):
    table = warehouse.table("numbers")
    folder_history = []
    for batch_id in [0, 1, 2, 2, 3, 4, 5, 6, 7, 8, 8, 9]:
        table.append_micro_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id, fan_in=3
        )
        folder_history.append(table.version().folders)
    assert list(map(len, folder_history)) == [1, 2, 1, 1, 2, 3, 2, 3, 4, 1, 1, 2]
    assert folder_history[2][0] == folder_history[8][0]
    assert ids(table.read()) == list(range(10))


def test_read_raises_until_table_is_created(warehouse):
    table = warehouse.table("numbers")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create("id bigint").read().dtypes == [("id", "bigint")]
    assert ids(table.append(warehouse.spark.range(1)).create("id bigint").read()) == [0]


def test_append_preserves_existing_files_and_is_idempotent_per_batch(spark, warehouse):
    table = warehouse.table("numbers").append(spark.range(2), "first")
    existing_files = set(table.read().inputFiles())
    table.append(spark.range(1), "second").append(spark.range(2), "first")
    assert ids(table.read()) == [0, 0, 1]
    assert existing_files < set(table.read().inputFiles())


def test_only_latest_micro_batch_id_is_tracked(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in (0, 0, 1, 2, 1, 2):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert (ids(table.read()), table.version().batches) == ([0, 1, 2], [2])


def test_append_batches_writes_only_new_rows(spark, warehouse):
    table = warehouse.table("numbers")
    backlog_df = spark.range(6).selectExpr("id", "string(id div 2) AS batch")
    assert table.append_batches(
        backlog_df.filter("batch = '1' OR id = 4"), "batch", "id"
    ) == ["1", "2"]
    assert table.append_batches(backlog_df, "batch", "id") == ["0", "2"]
    assert table.append_batches(backlog_df, "batch", "id") == []
    assert ids(table.read()) == list(range(6))
    with pytest.raises(ValueError, match="no batch"):
        table.append_batches(
            backlog_df.selectExpr("id", "nullif(batch, '0') AS batch"), "batch", "id"
        )


def test_remove_replaced_deletes_only_folders_written_by_same_instance(
    spark, warehouse
):
    warehouse.table("numbers").replace(spark.range(1))
    table = warehouse.table("numbers").replace(spark.range(2))
    other_writer_folders = table.unused_folders()
    table.replace(spark.range(3)).append(spark.range(3, 4))
    assert len(table.unused_folders()) == 2
    assert table.remove_replaced() == other_writer_folders == table.unused_folders()
    assert ids(table.read()) == [0, 1, 2, 3]


@pytest.mark.parametrize(
    "columns", [["string(id) AS id"], ["id AS other"], ["id", "1 AS extra"]]
)
def test_append_rejects_schema_mismatch(spark, warehouse, columns):
    table = warehouse.table("numbers").create("id bigint")
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr(*columns))


def test_replace_days_overwrites_only_specified_partitions(spark, warehouse):
    table = warehouse.day_table("days", "day").replace(
        make_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3), (None, 4))
    )
    monday_files = [path for path in table.read().inputFiles() if str(MONDAY) in path]
    table.replace_days(
        make_daily_df(spark, (TUESDAY, 20), (None, 40)), [TUESDAY, WEDNESDAY, None]
    )
    assert_rows(table.read(), [(MONDAY, 1), (TUESDAY, 20), (None, 40)])
    assert monday_files and set(monday_files) < set(table.read().inputFiles())
    with pytest.raises(ValueError, match="outside the days"):
        table.replace_days(make_daily_df(spark, (MONDAY, 10)), [TUESDAY])


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_batch_ids(
    spark, warehouse
):
    table = warehouse.day_table("days", "day").append(
        make_daily_df(spark, (MONDAY, 0)), 0
    )
    for batch_id in (1, 2):
        table.append(
            make_daily_df(spark, (TUESDAY, batch_id), (None, batch_id)), batch_id
        )
    snapshot_df = table.read()
    monday_files = table.read_days([MONDAY]).inputFiles()
    table.compact_days(max_folders=1).append(make_daily_df(spark, (TUESDAY, 2)), 2)
    assert_same_rows(table.read(), snapshot_df)
    assert (len(table.version().folders), table.read_days([MONDAY]).inputFiles()) == (
        3,
        monday_files,
    )


def test_conflicting_commit_of_same_version_is_rejected(spark, tmp_path):
    for version_number in (9, 10):
        files.publish(spark, str(tmp_path), version_number, "first")
    with pytest.raises(FileExistsError):
        files.publish(spark, str(tmp_path), 10, "second")
    assert files.read_latest(spark, str(tmp_path)) == (10, "first")


def test_upsert_table_keeps_highest_rank_per_key_before_and_after_compaction(
    spark, warehouse
):
    table = UpsertTable(warehouse.table("keyed"), "key", ["rank"], max_pending=2)
    max_rank_by_key = {}
    for batch in (
        [("a", 2), ("c", 1)],
        [("a", 1), (None, 5)],
        [("b", 1)],
        [("a", 3), (None, 4)],
    ):
        table.merge(spark.createDataFrame(batch, "key string, rank int"))
        for key, rank in batch:
            max_rank_by_key[key] = max(rank, max_rank_by_key.get(key, rank))
        assert_rows(table.read(), max_rank_by_key.items())
    assert_rows(table.stored.read(), max_rank_by_key.items())


def test_release_is_visible_only_when_complete(spark, warehouse):
    with warehouse.release("report") as release:
        release.table("numbers").replace(spark.range(1))
    with pytest.raises(KeyboardInterrupt), warehouse.release("report") as release:
        release.table("numbers").replace(spark.range(2))
        raise KeyboardInterrupt
    assert ids(warehouse.latest_release("report").table("numbers").read()) == [0]


def test_other_sessions_read_published_version_until_republished(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(1))
    reader_session = spark.newSession()
    table.publish("default.published_numbers")
    table.replace(spark.range(2))
    assert ids(reader_session.table("published_numbers")) == [0]
    table.publish("default.published_numbers")
    assert ids(reader_session.table("published_numbers")) == [0, 1]


@pytest.mark.parametrize(("tasks", "files_per_day"), [(2, 2), (6, 1)])
def test_copy_shuffles_only_to_avoid_many_small_files(
    spark, warehouse, tasks, files_per_day
):
    two_days_df = make_orders_df(spark, {}, {"create_time": "", "pickup_city": None})
    orders_df = (
        spark.range(tasks, numPartitions=tasks)
        .crossJoin(two_days_df.hint("broadcast"))
        .drop("id")
    )
    original_settings = spark.conf.getAll
    table = warehouse.table(ORDERS.table).copy_from(orders_df)
    assert_same_rows(table.read(), orders_df)
    assert_rows(
        table.read_placed().select("order_date", "in_region").distinct(),
        [(MONDAY, True), (None, False)],
    )
    assert len(table.read().inputFiles()) == 2 * files_per_day
    assert spark.conf.getAll == original_settings


def test_batch_folders_respects_size_and_count_limits_and_isolates_oversized_folder():
    sizes = {"g": 6, "f": 5, "e": 30, "d": 1, "c": 1, "b": 1, "a": 1}
    assert batch_folders(sizes, max_size=10, max_folders=3) == [
        ["a", "b", "c"],
        ["d"],
        ["e"],
        ["f"],
        ["g"],
    ]


def test_reorganise_in_multiple_writes_preserves_malformed_rows_and_record_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(order_tables, "COPY_OPEN_FILES", 4)
    monkeypatch.setattr(order_tables, "PACKS_PER_WRITE", 2)
    # The malformed timestamps are synthetic test data.
    times = (
        "2026-03-02 08:00:00",
        "0226-03-02 08:00:00",
        "9999-12-31 23:59:59",
        "2026-02-30 08:00:00",
        "",
        None,
    )
    overrides = [
        {"create_time": time, "pickup_city": city}
        for time in times
        for city in ("Quảng Nam", None)
    ]
    orders_df = make_orders_df(spark, *overrides, {}, {}, {"order_id": None})
    feed_df = orders_df.coalesce(1).selectExpr(
        "*", "monotonically_increasing_id() AS record_id", "'late' AS batch"
    )
    table = (
        Warehouse(spark, str(tmp_path / "odd [name] {a,b} 5%"))
        .table(ORDERS.table)
        .replace(orders_df)
    )
    table.append_batches(feed_df, "batch", "record_id")
    for version_number in (3, 4):
        version = table.reorganise().version()
        assert (
            version.number,
            len(version.folders),
            len(table.read().inputFiles()),
        ) == (version_number, 2, 8)
        assert_same_rows(table.read(), orders_df.union(orders_df))
    assert table.append_batches(feed_df, "batch", "record_id") == []


def test_reorganise_splits_large_partition_across_tasks(spark, warehouse, monkeypatch):
    table = warehouse.table(ORDERS.table)
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        table.replace(make_orders_df(spark, *[{}] * 6))
    max_file_size = max(
        Path(urlparse(path).path).stat().st_size for path in table.read().inputFiles()
    )
    monkeypatch.setitem(
        order_tables._MERGE_SETTINGS,
        "spark.sql.files.maxPartitionBytes",
        str(2 * max_file_size),
    )
    compacted_df = table.reorganise().read()
    assert (len(compacted_df.inputFiles()), compacted_df.count()) == (3, 6)


def test_reorganise_partitions_unpartitioned_orders(spark, warehouse):
    VersionedTable(spark, warehouse.path(ORDERS.table)).replace(
        make_orders_df(spark, {}, {})
    )
    (path,) = warehouse.table(ORDERS.table).reorganise().read().inputFiles()
    assert f"order_date={MONDAY}/in_region=true" in path


def test_tables_and_staged_data_use_zstd_compression(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(1))
    table.append_batches(
        spark.range(1, 2).selectExpr("id", "'late' AS batch"), "batch", "id"
    )
    paths = table.read().inputFiles() + stage(spark.range(1)).inputFiles()
    assert {Path(path).suffixes[-2] for path in paths} == {".zstd"}


def test_warehouse_is_readable_as_data_dir(spark, warehouse):
    orders_df = make_orders_df(spark, {})
    warehouse.table(ORDERS.table).replace(orders_df)
    assert_same_rows(raw_orders(spark, warehouse.folder), orders_df)
    with pytest.raises(ValueError, match="unknown source"):
        read_source(spark, warehouse.folder, "payments")


def test_staging_uses_checkpoint_dir_and_cleans_up_temporary_files(spark):
    with short_lived_stages(spark):
        (temp_file,) = stage(spark.range(1, numPartitions=1)).inputFiles()
    retained_df = stage(spark.range(1, numPartitions=1))
    assert all(
        Path(get_checkpoint_dir(spark)).name in path
        for path in (temp_file, *retained_df.inputFiles())
    )
    assert not Path(urlparse(temp_file).path).exists()
    assert collect_tuples(retained_df) == [(0,)]


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.conf = {}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
    cluster_session.conf = {"spark.checkpoint.dir": "hdfs:///scratch"}
    assert get_checkpoint_dir(cluster_session) == "hdfs:///scratch"


def test_configure_preserves_tuning_overrides_but_forces_utc(spark):
    session = spark.newSession()
    limit_key = "spark.sql.codegen.hugeMethodLimit"
    with temporary_settings(
        session, {"spark.sql.session.timeZone": "Asia/Tokyo", limit_key: "9000"}
    ):
        configure(session)
        assert session.conf.get("spark.sql.session.timeZone") == "UTC"
        assert {
            name: session.conf.get(name) for name in TUNING_SETTINGS
        } == TUNING_SETTINGS | {limit_key: "9000"}


def test_concurrent_steps_complete_when_another_fails(spark):
    results = []
    with pytest.raises(ExceptionGroup, match="failed: bad"):
        run_concurrently(
            spark,
            {
                "bad": lambda: 1 / 0,
                "good": lambda: results.append(spark.range(3).count()),
            },
        )
    assert results == [3]
