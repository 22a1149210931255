"""Tests that many small input files are packed into a few Spark tasks."""

import pytest

from tests.support.files import (
    write_incoming_file,
    make_transaction_line,
    make_transactions_file,
)
from tests.support.frames import RUN_TIME
from tillwatch.plans import loading
from tillwatch.schemas import TRANSACTION_FEED
from tillwatch.sources.landing import Landing, read_contents
from tillwatch.storage import catalog
from tillwatch.streaming import ingest


@pytest.fixture
def files(spark, landing):
    file_count = max(20 * spark.sparkContext.defaultParallelism, 160)
    for branch in range(file_count):
        content = make_transactions_file(make_transaction_line(branch, "03-01 10:00"))
        write_incoming_file(landing, f"{branch}/transactions_01032024.txt", content)
    return file_count


def test_landing_watcher_does_not_launch_one_task_per_file(
    spark, warehouse, landing, files
):
    query = ingest.watch_landing(warehouse, landing, [TRANSACTION_FEED], RUN_TIME)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < files / 2
    assert warehouse.read(catalog.FACTS).count() == files


def test_scan_packs_partitions_by_size_and_preserves_session_config(
    spark, landing, files
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    original_conf = session.conf.getAll
    lines = read_contents(
        loading.list_pending_files(Landing(session, landing.path))
    ).lines
    assert lines.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
    assert lines.count() == 2 * files
    assert lines.sparkSession is session
    assert session.conf.getAll == original_conf
