from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import expr, lit

from brickledger.errors import InputError
from brickledger.operators.frames import create_literal_df
from brickledger.session import run_concurrently
from brickledger.sources import storage
from brickledger.sources.schemas import DATE, INT, TEXT, schema
from brickledger.sources.stored_tables import UpsertTable, DeduplicatedTable
from tests.support import spark_settings, values


def make_session_without_checkpoints(master: str, **settings: str) -> SimpleNamespace:
    context = Mock(master=master, getCheckpointDir=Mock(return_value=None))
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_session_without_checkpoints("yarn"))

    session = make_session_without_checkpoints(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.get_shared_folder(session).startswith("hdfs:///shared/")


def test_scratch_folder_uses_shared_storage_and_is_deleted_on_exit(spark):
    with storage.scratch_folder(spark, "trial") as folder:
        assert folder.startswith(storage.get_shared_folder(spark))
        assert storage.materialize(spark.range(3), folder).count() == 3
    assert not storage.exists(spark, folder)


def test_rejects_source_path_inside_output_path(spark):
    storage.require_source_outside_output(spark, "/data/out-sources", "/data/out")
    storage.require_source_outside_output(spark, "/data", "/data/out")
    for source in ("/data/out", "file:///data/out/", "/data/x/../out/results"):
        with pytest.raises(InputError, match="outside"):
            storage.require_source_outside_output(spark, source, "/data/out")


@pytest.fixture
def table(spark, tmp_path) -> UpsertTable:
    return UpsertTable(
        spark, str(tmp_path), schema(key=TEXT, n=INT), ["key"], max_change_batches=2
    )


def upsert(table: UpsertTable, batch_id: int, rows: dict) -> None:
    table.upsert(
        create_literal_df(table.table.spark, rows.items(), "key string, n int"),
        batch_id,
    )


def test_upsert_keeps_latest_row_per_key_across_compaction(table, tmp_path):
    expected = {}
    for batch_id, rows in enumerate(
        [{"a": 1, None: 1}, {"a": None}, {}, {"b": 3}, {None: 4}]
    ):
        upsert(table, batch_id, rows)
        expected |= rows
        assert dict(values(table.read(), "key", "n")) == expected
    scanned_partitions = {path.split("/")[-2] for path in table.read().inputFiles()}
    assert scanned_partitions == {"batch=3", "batch=4"}


def test_upsert_ignores_already_committed_batch(table):
    upsert(table, 0, {"a": 1})
    upsert(table, 0, {"a": 2})
    assert values(table.read(), "key", "n") == [("a", 1)]


def test_batch_commits_when_success_markers_are_disabled(spark, table):
    with spark_settings(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        upsert(table, 0, {"a": 1})
    assert table.table.batches() == [0]


def test_failed_write_leaves_table_unchanged(spark, table):
    upsert(table, 0, {"a": 1})
    failing_df = spark.range(0, 2, 1, 2).select(
        lit("a").alias("key"), expr("if(id = 1, raise_error('stopped'), 9) AS n")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, 1)
    assert values(table.read(), "key", "n") == [("a", 1)]

    upsert(table, table.table.next_batch(), {"a": 2})
    assert table.table.batches() == [0, 1]
    assert values(table.read(), "key", "n") == [("a", 2)]


def test_deduplicated_table_stores_each_record_once(spark, tmp_path):
    dedup_table = DeduplicatedTable(
        spark, str(tmp_path), schema(id=TEXT, day=DATE), "id", "day"
    )
    initial_rows = [("a", "2025-01-05"), ("a", "2025-01-05"), ("b", None)]
    for batch_id, rows in enumerate(
        [initial_rows, [*initial_rows, ("c", "2025-02-01")], initial_rows]
    ):
        dedup_table.add(create_literal_df(spark, rows, "id string, day date"), batch_id)
    assert sorted(values(dedup_table.table.read(), "id", "batch")) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]
    february_df = create_literal_df(spark, [("2025-02-28",)], "day date")
    assert values(dedup_table.in_months_of(february_df), "id") == ["c"]


def test_job_scope_deletes_tables_materialized_by_worker_threads(spark):
    with storage.job_scope(spark):
        results = run_concurrently(
            spark, {"table": lambda: storage.materialize(spark.range(1))}
        )
        part_file, *_ = results["table"].inputFiles()
        assert storage.exists(spark, part_file)
    assert not storage.exists(spark, part_file)
    assert storage.materialize(spark.range(1)).count() == 1


def test_rename_does_not_overwrite_existing_file(spark, tmp_path):
    for name in "ab":
        (tmp_path / name).write_text(name)
    with pytest.raises(OSError, match="Cannot rename"):
        storage.rename(spark, str(tmp_path / "a"), str(tmp_path / "b"))
    storage.rename(spark, str(tmp_path / "a"), str(tmp_path / "c"))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "b": "b",
        "c": "a",
    }
