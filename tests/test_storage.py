"""Tests that table and log writes are atomic and idempotent, and preserve existing data."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from tests.support import collect_sorted_tuples
from tickloom.operators.series import SeriesSpec
from tickloom.session import materialize, scratch_space, new_work_dir
from tickloom.sources.files import Folder, CommitLog
from tickloom.sources.logs import WriteId, Log
from tickloom.sources.revised import MergeOnReadSeriesTable, MergeOnReadTable
from tickloom.sources.tables import RETENTION_SECONDS_KEY, Table


def rows_of(spark, *rows):
    return spark.createDataFrame(rows, "day int, name string, amount int").coalesce(1)


def inject_failure(df):
    return df.withColumn("amount", expr("if(amount > 0, raise_error('lost'), amount)"))


@pytest.fixture
def stored(spark, tmp_path):
    table = Table(spark, str(tmp_path), partition=col("day"))
    table.replace(
        rows_of(spark, (1, "a", 1), (2, None, 2), (2, "b", 3), (None, "c", 4))
    )
    return table


def test_merge_rewrites_only_affected_partitions(spark, stored):
    unaffected_files = stored.read(["1", Table.UNKNOWN]).inputFiles()
    stored.merge(
        rows_of(spark, (2, None, 20), (3, "d", 5)), lambda old, new: old.union(new)
    )

    assert collect_sorted_tuples(stored.read(), "amount") == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (20,),
    ]
    assert set(unaffected_files) < set(stored.read().inputFiles())


def test_upserts_are_appended_then_compacted_into_affected_partitions(spark, tmp_path):
    table = MergeOnReadTable(
        spark, str(tmp_path), ["day", "name"], col("day"), settle_every=2
    )
    table.replace(
        rows_of(spark, (1, "a", 1), (2, None, 2), (2, "b", 3), (None, "c", 4))
    )
    for amount, rewritten_partitions in ((10, []), (20, ["2", "3"])):
        table.upsert(rows_of(spark, (2, None, amount), (3, "d", 5)))
        assert collect_sorted_tuples(table.read(), "amount") == [
            (1,),
            (3,),
            (4,),
            (5,),
            (amount,),
        ]
        assert table.partitions(written_after=1) == rewritten_partitions


@pytest.mark.parametrize("most_starts", [0, 100])
def test_merge_on_read_series_returns_latest_version_of_each_row(
    spark, tmp_path, monkeypatch, most_starts
):
    monkeypatch.setattr("tickloom.sources.revised.MAX_BROADCAST_STARTS", most_starts)
    days, names = (None, 1, 2, 3), (None, "a", "b")
    table = MergeOnReadSeriesTable(
        spark, str(tmp_path), SeriesSpec(("name",), ("day",)), col("day")
    )
    table.replace(rows_of(spark, *((day, name, 0) for name in names for day in days)))
    table.upsert(rows_of(spark, (2, None, 1), (3, None, 1), (3, "a", 1)))
    table.upsert(rows_of(spark, (3, None, 2), *((day, "a", 2) for day in days)))

    amounts = {None: (0, 0, 1, 2), "a": (2, 2, 2, 2), "b": (0, 0, 0, 0)}
    expected = [
        (day, name, amount)
        for name in names
        for day, amount in zip(days, amounts[name])
    ]
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(
        rows_of(spark, *expected)
    )


def test_failed_write_leaves_table_unchanged(spark, stored):
    rows_before = collect_sorted_tuples(stored.read())
    with pytest.raises(SparkRuntimeException, match="lost"):
        stored.replace(inject_failure(stored.read()))
    assert collect_sorted_tuples(stored.read()) == rows_before


def test_replace_rejects_rows_outside_target_partitions(spark, stored):
    with pytest.raises(ValueError, match="outside"):
        stored.replace(rows_of(spark, (2, "x", 1)), partitions=["1"])
    assert stored.version == 1


def test_merge_with_same_write_id_is_idempotent(spark, stored, tmp_path):
    for table in (stored, Table(spark, str(tmp_path), partition=col("day"))):
        table.merge(
            rows_of(spark, (1, "a", 9)),
            lambda old, new: old.union(new),
            WriteId("load"),
        )
    assert stored.read().count() == 5


def test_writer_deletes_only_its_own_expired_folders(spark, stored, tmp_path, setting):
    (previous_run_dir,) = (tmp_path / "data").iterdir()
    table = Table(spark, str(tmp_path))
    for _ in range(13):
        table.replace(spark.range(1, numPartitions=1))
    assert len(table.unused_folders()) == 13

    setting(RETENTION_SECONDS_KEY, "0")
    table.replace(spark.range(1, numPartitions=1))
    unused_dirs = set(map(Path, table.unused_folders()))
    assert previous_run_dir in unused_dirs and len(unused_dirs) == 2
    assert table.read().count() == 1
    with pytest.raises(ValueError, match="not made by this run"):
        Folder(spark, str(tmp_path)).discard(f"data/{previous_run_dir.name}")


def test_table_is_not_created_over_plain_parquet_files(spark, tmp_path):
    df = rows_of(spark, (1, "a", 1))
    df.write.parquet(f"{tmp_path}/plain")
    with pytest.raises(FileExistsError, match="would hide"):
        Table(spark, f"{tmp_path}/plain").create(df.schema)


def test_conflicting_commit_of_same_version_fails(spark, tmp_path):
    first_writer, second_writer = (
        CommitLog(Folder(spark, str(tmp_path))) for _ in range(2)
    )
    first_writer.add(1, "first")
    with pytest.raises(FileExistsError):
        second_writer.add(1, "second")
    assert second_writer.latest() == "first"


def test_log_append_is_atomic_and_idempotent(spark, tmp_path):
    df = rows_of(spark, (1, "a", 1))
    log = Log(spark, str(tmp_path), df.schema)
    with pytest.raises(SparkRuntimeException, match="lost"):
        log.append(inject_failure(df), WriteId("writer", 0))
    assert log.read().count() == 0

    for sequence in (0, 0, 1):
        log.append(df, WriteId("writer", sequence))
    assert collect_sorted_tuples(log.read(), "name", "offset") == [("a", 0), ("a", 1)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(file_uri.startswith(checkpoint_uri) for file_uri in files)


def list_scratch_folders(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("tickloom/scratch/*"))


def test_scratch_space_removes_only_its_own_intermediate_results(spark):
    existing_df = materialize(spark.range(1), "earlier")
    result_dir = new_work_dir(spark, "result")
    dirs_before = list_scratch_folders(spark)
    with scratch_space(), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(materialize, spark.range(2), "foreign").result()
        outer_df = materialize(spark.range(3), "outer")
        with scratch_space():
            materialize(outer_df, "inner")
        outer_df.write.parquet(result_dir)

    assert [
        path.name.split("-")[0] for path in list_scratch_folders(spark) - dirs_before
    ] == ["foreign"]
    assert [
        df.count()
        for df in (existing_df, other_thread_df, spark.read.parquet(result_dir))
    ] == [1, 2, 3]


def test_scratch_space_is_cleaned_up_on_failure(spark):
    dirs_before = list_scratch_folders(spark)
    with pytest.raises(SparkRuntimeException, match="lost"), scratch_space():
        inject_failure(materialize(rows_of(spark, (1, "a", 1)), "doomed")).collect()
    assert list_scratch_folders(spark) == dirs_before
