"""Tests for atomic, idempotent batch writes to tables and for scratch space on shared storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from gleanery.storage import files, scratch
from gleanery.storage.store import Table, TableStore, latest_by, sum_by
from tests.support import assert_rows_equal, get_executed_plan_nodes, collect_rows

SCHEMA = "day INT, item STRING, n BIGINT"
COUNTS = Table("counts", SCHEMA, {"day": "day"}, sum_by(["day", "item"], "n"))
LATEST = Table("latest", SCHEMA, resolve=latest_by("day"))


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def add(store, batch_id, rows):
    store.append(
        batch_id,
        dict.fromkeys([COUNTS, LATEST], store.spark.createDataFrame(rows, SCHEMA)),
    )


def stopped(*_):
    raise InterruptedError


def test_append_is_idempotent_and_preserves_existing_files(spark, store):
    assert store.read(COUNTS).isEmpty() and not store.has("one")
    add(store, "one", [(1, "a", 1), (2, None, 2), (2, "b", 2), (None, "a", 4)])
    initial_files = set(store.scan(COUNTS).inputFiles())
    add(store, "../two: 100%*", [(2, None, 5), (-3, "a", None), (None, "c", 1)])
    add(store, "", [])

    reopened = TableStore(spark, store.location)
    add(reopened, "one", [(1, "a", 100)])
    unchanged = [(1, "a", 1), (-3, "a", None), (None, "c", 1)]
    assert_rows_equal(
        reopened.read(COUNTS), [*unchanged, (2, None, 7), (2, "b", 2), (None, "a", 4)]
    )
    assert_rows_equal(reopened.read(LATEST), [*unchanged, (2, None, 5)])
    assert reopened.has("") and initial_files < set(reopened.scan(COUNTS).inputFiles())


def test_tables_are_plain_parquet_and_support_partition_pruning(spark, store):
    for batch_id in "ab":
        add(store, batch_id, [(day, batch_id, 1) for day in range(5)])
    scan = get_executed_plan_nodes(store.read(COUNTS).filter("day = 3"))[-1]
    assert scan.metrics().apply("numFiles").value() == 2
    assert spark.read.parquet(f"{store.location}/counts").count() == 10
    non_parquet_paths = (
        path for path in Path(store.location).rglob("*") if path.suffix != ".parquet"
    )
    assert not [
        path for path in non_parquet_paths if path.is_file() and path.stat().st_size
    ]


def test_uncommitted_batch_is_not_visible_in_any_table(store, monkeypatch):
    add(store, "one", [(1, "a", 1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stopped)
        add(store, "two", [(1, "a", 20), (5, "a", 20)])
    assert (
        collect_rows(store.read(COUNTS))
        == collect_rows(store.read(LATEST))
        == [(1, "a", 1)]
    )
    add(store, "three", [(1, "a", 4)])
    assert collect_rows(store.read(COUNTS)) == [(1, "a", 5)]
    add(store, "two", [(1, "a", 2)])
    assert collect_rows(store.read(COUNTS)) + collect_rows(store.read(LATEST)) == [
        (1, "a", 7),
        (1, "a", 2),
    ]


def test_compaction_preserves_rows_and_makes_old_directories_deletable(
    store, monkeypatch
):
    for i in range(3):
        add(store, f"load {i}", [(1, "a", i), (2 + i, "a", 1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", stopped)
        store.compact(COUNTS)
    for table in (COUNTS, LATEST):
        rows_before = collect_rows(store.read(table))
        store.compact(table)
        assert_rows_equal(store.read(table), rows_before)
        for old_dir in sorted(Path(store.location, table.name).iterdir())[:-1]:
            shutil.rmtree(old_dir)
    add(store, "load 0", [(1, "a", 100)])
    add(store, "load 3", [(1, "a", 3)])
    unchanged = [(day, "a", 1) for day in (2, 3, 4)]
    assert_rows_equal(store.read(COUNTS), [(1, "a", 6), *unchanged])
    assert_rows_equal(store.read(LATEST), [(1, "a", 3), *unchanged])


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporary_table(spark.range(3), "test") as temp_df:
        path = Path(urlparse(temp_df.inputFiles()[0]).path)
        saved_df = scratch.save_table(temp_df, "test")
    assert not path.exists() and saved_df.count() == 3


def test_work_area_tracks_row_counts_and_deletes_discarded_tables(spark):
    work_area = scratch.WorkArea(spark, "test")
    retained = work_area.save(spark.range(3))
    discarded = work_area.save(spark.range(5))
    paths = [
        Path(urlparse(table.rows.inputFiles()[0]).path)
        for table in (retained, discarded)
    ]
    work_area.discard(discarded)
    assert (retained.size, discarded.size) == (3, 5)
    assert [path.exists() for path in paths] == [True, False]
    assert paths[0].is_relative_to(urlparse(scratch.get_checkpoint_root(spark)).path)


def make_stub_session(master: str, conf: dict) -> tuple[SimpleNamespace, list]:
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_explicit_checkpoint_dir():
    session, checkpoint_dirs = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///work"}
    )
    assert [scratch.get_checkpoint_root(session)] == checkpoint_dirs == ["hdfs:///work"]
    session, checkpoint_dirs = make_stub_session("local[2]", {})
    assert [scratch.get_checkpoint_root(session)] == checkpoint_dirs
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_root(make_stub_session("yarn", {})[0])
