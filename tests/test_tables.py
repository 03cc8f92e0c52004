"""Tests for date-partitioned tables, keyed tables, stores and scratch space."""

import re
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    timestamp_seconds,
    xxhash64,
)

from tests.builders import archive, utc_datetime, purchase, revision, revisions
from tests.compare import to_sorted_tuples
from tillstream.schemas import STORED_MINUTE_SCHEMA
from tillstream.session import session_settings
from tillstream.sources.commits import APPEND, REPLACE, Commit, CommitFolder
from tillstream.sources.dated import DatePartitionedTable
from tillstream.sources.files import Folder
from tillstream.sources.keyed import KeyedTable
from tillstream.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tillstream.sources.stores import (
    open_archive,
    open_store,
    open_parquet_store,
    read_archive,
)

MONDAY = revision("2024-01-01 23:59:00")
TUESDAY = revision("2024-01-02 00:00:00", product=None)
WEDNESDAY = revision("2024-01-03 12:00:00", product="")


def local(uri: str) -> Path:
    return Path(urlsplit(uri).path)


@pytest.fixture
def store(spark, tmp_path):
    return open_parquet_store(spark, str(tmp_path / "store"))


@pytest.fixture(params=["folder", "catalog", "database"])
def any_store(request, spark, tmp_path):
    if request.param == "folder":
        return open_store(spark, str(tmp_path))
    if request.param == "catalog":
        return open_store(
            spark, f"table:{tmp_path.name}", {"path": str(tmp_path / "table")}
        )
    # Derby ships with Spark and runs inside its JVM, in memory.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return open_store(spark, f"jdbc:derby:memory:{tmp_path.name};create=true")


def test_store_preserves_all_rows_and_scans_half_open_range(spark, any_store):
    any_store.create()
    assert any_store.read().schema == STORED_MINUTE_SCHEMA
    assert any_store.read().isEmpty()
    any_store.append(revisions(spark, WEDNESDAY, MONDAY, TUESDAY))
    any_store.create()
    any_store.append(revisions(spark, MONDAY))
    assert to_sorted_tuples(any_store.read()) == [MONDAY, MONDAY, TUESDAY, WEDNESDAY]
    assert to_sorted_tuples(
        any_store.scan(utc_datetime("2024-01-02"), utc_datetime("2024-01-03 12:00"))
    ) == [TUESDAY]


def test_catalog_store_prunes_partitions_and_reflects_compaction(
    spark, tmp_path, capsys
):
    path = str(tmp_path / "it's here")
    store = open_store(spark, "table:shop.minutes", {"path": path})
    store.create()
    for label in ("a", "b", "b"):
        store.append(revisions(spark, MONDAY, TUESDAY), label)
    open_parquet_store(spark, path).compact()
    open_store(spark, "table:shop.minutes", {"path": path}).append(
        revisions(spark, WEDNESDAY)
    )
    assert to_sorted_tuples(spark.sql("FROM shop.minutes")) == [
        MONDAY,
        MONDAY,
        TUESDAY,
        TUESDAY,
        WEDNESDAY,
    ]
    assert spark.sql("SHOW PARTITIONS shop.minutes_by_day").count() == 3

    store.scan(utc_datetime("2024-01-02"), utc_datetime("2024-01-02 12:00")).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*day#\d+ >= 2024-01-02", capsys.readouterr().out
    )


def test_create_rejects_existing_table_with_different_schema(spark, tmp_path):
    open_parquet_store(spark, str(tmp_path)).create()
    with pytest.raises(ValueError, match="holds"):
        open_archive(spark, str(tmp_path)).create()


def test_append_is_idempotent_per_label(spark, store):
    assert store.append(revisions(spark, MONDAY), "batch-1")
    assert not store.append(revisions(spark, TUESDAY), "batch-1")
    assert to_sorted_tuples(store.read()) == [MONDAY]
    with pytest.raises(ValueError, match="label"):
        store.append(revisions(spark, MONDAY), "../elsewhere")


def test_failed_write_commits_nothing_and_can_be_retried(spark, store):
    df = revisions(spark, MONDAY, TUESDAY).repartition(2)
    failing_df = df.withColumn(
        "top_product", coalesce("top_product", raise_error("broken"))
    )
    with pytest.raises(SparkRuntimeException, match="broken"):
        store.append(failing_df, "batch-1")
    assert store.read().isEmpty()
    assert store.append(df, "batch-1")
    assert to_sorted_tuples(store.read()) == [MONDAY, TUESDAY]


def test_task_retries_write_each_row_exactly_once(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = archive(
        spark, [purchase(f"2024-01-0{day}") for day in (1, 1, 2, 3)]
    ).repartition(2)
    table = open_archive(spark, str(tmp_path))
    table.append(df.mapInArrow(fail_first_attempt, df.schema))
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(df)


def test_replace_days_preserves_other_partitions_and_earlier_snapshots(spark, store):
    store.append(revisions(spark, MONDAY, TUESDAY, WEDNESDAY))
    snapshot_df = store.read()
    new_monday = revision("2024-01-01 08:00:00", orders=5)
    store.replace_days(revisions(spark, new_monday), days=["2024-01-02"])
    store.append(revisions(spark, MONDAY))
    assert to_sorted_tuples(store.read()) == [new_monday, MONDAY, WEDNESDAY]
    assert to_sorted_tuples(snapshot_df) == [MONDAY, TUESDAY, WEDNESDAY]


def test_replace_fails_on_concurrent_append_without_losing_rows(spark, store, tmp_path):
    def simulate_concurrent_append(path: str) -> None:
        store.append(revisions(spark, MONDAY))

    with pytest.raises(RuntimeError, match="meanwhile"):
        folder = CommitFolder(spark, str(tmp_path / "store"))
        folder.add(simulate_concurrent_append, None, REPLACE)
    assert to_sorted_tuples(store.read()) == [MONDAY]


def test_compaction_preserves_rows_and_replay_protection(spark, store):
    for label in ("first", "second", "third"):
        store.append(revisions(spark, MONDAY), label)
    store.compact()
    assert len(store.read().inputFiles()) == 1
    assert to_sorted_tuples(store.read()) == [MONDAY] * 3
    assert [path.rsplit("-", 1)[-1] for path in store.superseded()] == [
        "first",
        "second",
    ]
    assert all(local(path).exists() for path in store.superseded())


def test_table_auto_compacts_between_appends(spark, tmp_path):
    table = DatePartitionedTable(
        spark, str(tmp_path), STORED_MINUTE_SCHEMA, "order_date", compact_after=3
    )
    table.append(revisions(spark, TUESDAY), "other-day")
    for label in ("a", "b", "c", "c", "d"):
        table.append(revisions(spark, MONDAY), label)
    assert to_sorted_tuples(table.read()) == [MONDAY] * 4 + [TUESDAY]
    assert len(table.read_days(["2024-01-01"]).inputFiles()) == 2
    assert to_sorted_tuples(table.read_days(["2024-01-01"], before="c")) == [MONDAY] * 2


def test_listing_cost_does_not_grow_with_commit_history(spark, tmp_path, monkeypatch):
    listings = []

    def spy_partitions(folder: Folder, column: str, name: str = "") -> list[str]:
        entries = local(f"{folder.path}/{name}").glob(f"{column}=*")
        listings.append(sorted(entry.name.partition("=")[2] for entry in entries))
        return listings[-1]

    def measure_listing_cost(num_commits: int) -> tuple[int, int]:
        path = tmp_path / str(num_commits)
        for number in range(1, num_commits + 1):
            commit = Commit(number, APPEND if number % 100 else REPLACE, "")
            (path / commit.folder / "day=2024-01-01").mkdir(parents=True)
        open_parquet_store(spark, str(path)).append(revisions(spark, MONDAY), "first")
        listings.clear()
        for label in ("second", "first"):
            open_parquet_store(spark, str(path)).append(
                revisions(spark, TUESDAY), label
            )
        assert to_sorted_tuples(open_parquet_store(spark, str(path)).read()) == [
            MONDAY,
            TUESDAY,
        ]
        return len(listings), max(map(len, listings))

    monkeypatch.setattr(Folder, "partitions", spy_partitions)
    assert measure_listing_cost(10_000) == measure_listing_cost(200)


def test_large_partition_is_split_into_sorted_files(spark, store):
    timestamp = timestamp_seconds(pmod(F.hash("id"), lit(86_400)))
    measures = {name: col("id") for name in STORED_MINUTE_SCHEMA.names}
    df = spark.range(0, 40_000, 1, 8).withColumns(measures | {"order_date": timestamp})
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        store.append(df)
    files = store.read().inputFiles()
    assert len(files) > 1
    for file in files:
        timestamps = pq.ParquetFile(local(file)).read()["order_date"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_archive_preserves_purchases_with_null_timestamps(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_archive(spark, str(tmp_path))
    df = archive(spark, [purchase(None), purchase()])
    table = open_archive(spark, str(tmp_path))
    table.append(df)
    table.append(df)
    table.compact()
    assert to_sorted_tuples(read_archive(spark, str(tmp_path))) == to_sorted_tuples(
        df.union(df)
    )


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), STORED_MINUTE_SCHEMA, ["order_date"], compact_after=2
    )
    new_monday = revision("2024-01-01 23:59:00", orders=2, product=None)
    table.upsert(revisions(spark, MONDAY, TUESDAY), "a")
    table.upsert(
        revisions(spark, new_monday), "b", retired=revisions(spark, MONDAY, TUESDAY)
    )
    assert not table.upsert(revisions(spark, MONDAY), "b")
    assert to_sorted_tuples(table.read()) == [new_monday]
    assert table.superseded() == []

    table.upsert(revisions(spark, WEDNESDAY), "c")
    assert to_sorted_tuples(table.read()) == [new_monday, WEDNESDAY]
    assert to_sorted_tuples(table.rows_written("c")) == [WEDNESDAY]
    assert len(table.superseded()) == 2


def test_small_upserts_are_compacted_without_rewriting_base_files(spark, tmp_path):
    def make_df(start: int, end: int, seed: int):
        return spark.range(start, end, 1, 1).withColumn(
            "value", xxhash64("id", lit(seed))
        )

    table = KeyedTable(
        spark, str(tmp_path), make_df(0, 0, 0).schema, ["id"], compact_after=3
    )
    table.upsert(make_df(0, 20_000, 0))
    base_files = set(table.read().inputFiles())
    for step in range(6):
        table.upsert(
            make_df(step, step + 1, 1), retired=make_df(19_999 - step, 20_000, 0)
        )
    assert base_files < set(table.read().inputFiles()) and table.superseded()
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        make_df(0, 6, 1).union(make_df(6, 19_994, 0))
    )

    table.upsert(make_df(0, 19_994, 2))
    table.compact()
    assert not base_files & set(table.read().inputFiles())
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(make_df(0, 19_994, 2))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    unscoped_dir = local(create_scratch_folder(spark, "lasting"))
    with scratch_scope():
        df = materialize(spark.range(3))
        assert df.count() == 3
        file = local(df.inputFiles()[0])
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert file.is_relative_to(local(checkpoint_dir))
    assert not file.exists()
    assert unscoped_dir.exists()
