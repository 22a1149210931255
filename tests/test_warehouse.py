"""Tests for warehouse commits, partition overwrites and scratch storage."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.support.files import to_local_path
from tests.support.frames import day, values
from tillwatch.frames import create_literal_df
from tillwatch.storage.folder import Folder
from tillwatch.storage.scratch import materialize, scratch_scope, get_checkpoint_dir
from tillwatch.storage.warehouse import ConcurrentCommitError, Table, Warehouse

DAILY_TABLE = Table("daily", "n int, day date", kept_by="day")
UNPARTITIONED_TABLE = Table("plain", "n int, day date")
FIRST, SECOND = day("03-01"), day("03-02")


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_literal_df(spark, pairs, DAILY_TABLE.schema)


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(DAILY_TABLE).dtypes == [("n", "int"), ("day", "date")]
    assert warehouse.read(DAILY_TABLE).isEmpty()


def test_writes_become_visible_atomically_on_commit(warehouse, rows):
    with warehouse.change() as change:
        assert change.append(DAILY_TABLE, rows((1, date.min), (2, None))) == [
            date.min,
            None,
        ]
        change.replace(UNPARTITIONED_TABLE, rows((3, FIRST)))
        assert values(change.read(DAILY_TABLE), "n") == [1, 2]
        assert not warehouse.state().has(DAILY_TABLE)
    assert values(warehouse.read(DAILY_TABLE, [None]), "n") == [2]
    assert values(warehouse.read(UNPARTITIONED_TABLE), "n") == [3]


def test_aborted_transaction_leaves_only_orphaned_folders(warehouse, rows):
    warehouse.store(UNPARTITIONED_TABLE, rows((1, FIRST)))
    (to_local_path(warehouse.path) / "someone" / "else").mkdir(parents=True)
    with pytest.raises(KeyboardInterrupt), warehouse.change() as change:
        change.replace(UNPARTITIONED_TABLE, rows((2, FIRST)))
        raise KeyboardInterrupt
    assert values(warehouse.read(UNPARTITIONED_TABLE), "n") == [1]
    assert warehouse.unused_folders() == change.folders(UNPARTITIONED_TABLE)


def test_empty_overwrite_clears_only_target_partition(warehouse, rows):
    warehouse.store(DAILY_TABLE, rows((1, FIRST), (2, SECOND)))
    previous_state = warehouse.state()
    with warehouse.change() as change:
        change.replace(DAILY_TABLE, rows(), [FIRST])
    assert warehouse.state().folders(DAILY_TABLE) == previous_state.folders(
        DAILY_TABLE, [SECOND]
    )
    assert values(previous_state.read(DAILY_TABLE), "n") == [1, 2]
    assert set(previous_state.folders(DAILY_TABLE, [FIRST])) <= set(
        warehouse.unused_folders()
    )
    assert not set(warehouse.state().folders(DAILY_TABLE)) & set(
        warehouse.unused_folders()
    )


@pytest.mark.parametrize("table", [DAILY_TABLE, UNPARTITIONED_TABLE])
def test_compaction_preserves_rows_and_reduces_folder_count(warehouse, rows, table):
    for batch in ([(1, FIRST), (2, SECOND)], [(3, FIRST)]):
        with warehouse.change() as change:
            change.append(table, rows(*batch))
    warehouse.compact(table, min_folders=2)
    assert len(warehouse.state().folders(table)) == len(change.folders(table)) - 1
    assert values(warehouse.read(table), "n") == [1, 2, 3]


def test_overwrite_rejects_rows_outside_target_partitions(warehouse, rows):
    with pytest.raises(ValueError, match="outside"), warehouse.change() as change:
        change.replace(DAILY_TABLE, rows((1, SECOND)), [FIRST])


def test_concurrent_writer_fails_when_committing_second(warehouse, rows):
    with pytest.raises(ConcurrentCommitError), warehouse.change() as stale_change:
        stale_change.append(UNPARTITIONED_TABLE, rows((1, FIRST)))
        warehouse.store(UNPARTITIONED_TABLE, rows((2, FIRST)))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "n") == [2]


def test_commit_conflict_is_detected_when_both_writers_pass_existence_check(
    warehouse, rows, monkeypatch
):
    with pytest.raises(ConcurrentCommitError), warehouse.change() as stale_change:
        stale_change.append(UNPARTITIONED_TABLE, rows((1, FIRST)))
        warehouse.store(UNPARTITIONED_TABLE, rows((2, FIRST)))
        monkeypatch.setattr(Folder, "exists", lambda *_: False)
    monkeypatch.undo()
    assert values(warehouse.read(UNPARTITIONED_TABLE), "n") == [2]
    assert len(Folder(warehouse.spark, warehouse.path).names("_commits")) == 1


def test_warehouse_path_supports_spaces_and_cyrillic(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "наш склад"))
    assert values(warehouse.store(DAILY_TABLE, rows((1, FIRST))), "day") == [FIRST]


def test_scratch_scope_cleans_up_only_its_own_tables(spark, rows):
    outer_df = materialize(rows((1, FIRST)), "outer")
    with scratch_scope(spark):
        inner_path = to_local_path(
            materialize(rows((2, FIRST)), "inner").inputFiles()[0]
        )
        assert inner_path.is_relative_to(to_local_path(get_checkpoint_dir(spark)))
    assert not inner_path.exists()
    assert values(outer_df, "n") == [1]


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:/shared"
