"""Test that scans, listings and moves share one connection. Endpoints and credentials are fake."""

import shutil
from dataclasses import replace
from uuid import uuid4

import pytest
from pyspark.sql.functions import lit

from tests.support.files import make_transaction_line, make_transactions_file
from tests.support.frames import RUN_TIME, table, values
from tillwatch.cli import main
from tillwatch.plans.loading import load_feeds
from tillwatch.sources import transfer
from tillwatch.sources.buckets import BucketNames, Buckets
from tillwatch.sources.connection import ObjectStore, mount
from tillwatch.storage import catalog
from tillwatch.storage.folder import get_hadoop_conf
from tillwatch.storage.scratch import materialize
from tillwatch.storage.warehouse import Warehouse

FILE_NAME = "transactions_01032024.txt"
FILE_CONTENT = make_transactions_file(make_transaction_line(1, "03-01 10:00"))


def make_landing_files_df(spark, *contents):
    metadata = {"branch": "north", "file_name": FILE_NAME, "arrived_at": RUN_TIME}
    rows = [
        metadata | {"file_id": n, "file_bytes": data} for n, data in enumerate(contents)
    ]
    return table(spark, "landing_files", rows)


def list_objects(folder):
    file_paths = (path for path in folder.rglob("*") if path.is_file())
    return sorted((path.relative_to(folder).parts[0], path.name) for path in file_paths)


def test_tasks_and_scans_share_endpoint_and_credentials(spark):
    session = spark.newSession()
    store = ObjectStore(
        "http://store.invalid:9000", "made-up-user", "made-up-password", "north-1"
    )
    feed_mount = mount(session, f"{store.connect(session, 'feed')}branch")
    hadoop_conf, (filesystem, base_path) = get_hadoop_conf(session), feed_mount.open()
    (task_options,) = filesystem.__reduce__()[1]
    assert (filesystem.type_name, base_path) == ("s3", "feed/branch")
    endpoint = f"{task_options['scheme']}://{task_options['endpoint_override']}"
    assert endpoint == hadoop_conf.get("fs.s3a.bucket.feed.endpoint") == store.address
    assert (
        task_options["access_key"]
        == hadoop_conf.get("fs.s3a.bucket.feed.access.key")
        == store.access_key
    )
    assert (
        task_options["secret_key"]
        == hadoop_conf.get("fs.s3a.bucket.feed.secret.key")
        == store.secret_key
    )
    assert not task_options["force_virtual_addressing"]
    assert "made-up" not in f"{store} {feed_mount}"


def test_bucket_without_overrides_falls_back_to_global_config(spark):
    session = spark.newSession()
    session.conf.set("fs.s3a.endpoint", "general.invalid")
    session.conf.set("fs.s3a.connection.ssl.enabled", "false")
    session.conf.set("dfs.nameservices", "made-up")
    ObjectStore("https://own.invalid", "made-up-user", "made-up-password").connect(
        session, "own"
    )
    assert mount(session, "s3a://own").options["endpoint_override"] == "own.invalid"
    assert mount(session, "s3a://other").options == {
        "endpoint_override": "general.invalid",
        "scheme": "http",
        "force_virtual_addressing": True,
    }
    hdfs_mount = mount(session, "hdfs://made-up/in")
    assert hdfs_mount.options["extra_conf"]["dfs.nameservices"] == "made-up"


def test_session_configured_store_is_listed_scanned_and_archived(spark, tmp_path):
    session = spark.newSession()
    mount_name = f"store{uuid4().hex}"
    store_dir = tmp_path / "store"
    store_dir.mkdir()
    session.conf.set(
        f"fs.viewfs.mounttable.{mount_name}.link./bank", store_dir.as_uri()
    )
    buckets = Buckets(session, ObjectStore(f"viewfs://{mount_name}/bank"))
    buckets.receive(make_landing_files_df(session, b"", FILE_CONTENT, FILE_CONTENT))
    warehouse = Warehouse(session, str(tmp_path / "warehouse"))
    status_counts = load_feeds(warehouse, buckets, RUN_TIME).files
    assert status_counts == {"unreadable": 1, "accepted": 1, "duplicate": 1}
    assert values(warehouse.read(catalog.FACTS), "trans_id") == ["1"]

    main(["load-buckets", "--store", str(store_dir), "--warehouse", warehouse.path])
    archived_object = ("transaction-archive", f"{FILE_NAME}.archive")
    assert list_objects(store_dir) == [
        ("damaged", FILE_NAME),
        archived_object,
        archived_object,
    ]
    assert warehouse.state().version == 1


@pytest.mark.parametrize(
    ("held", "names"),
    [(FILE_CONTENT, [FILE_NAME]), (b"other", [FILE_NAME, f"{FILE_NAME}.1"])],
)
def test_interrupted_move_resumes_without_overwriting_different_content(
    spark, tmp_path, held, names
):
    buckets = Buckets(spark, ObjectStore(str(tmp_path)), BucketNames(damaged="refused"))
    listing_df = materialize(
        buckets.receive(make_landing_files_df(spark, FILE_CONTENT)).files(), "listing"
    )
    shutil.copytree(tmp_path / "transaction", tmp_path / "refused", dirs_exist_ok=True)
    (target_path,) = (tmp_path / "refused").rglob(FILE_NAME)
    target_path.write_bytes(held)
    buckets.put_away(listing_df, lit("damaged"))
    assert list_objects(tmp_path) == [("refused", name) for name in names]
    assert target_path.read_bytes() == held


def test_move_across_connections_is_rejected(spark):
    source_mount = mount(spark, "s3a://here")
    target_mount = replace(
        source_mount, options={"endpoint_override": "elsewhere.invalid"}
    )
    with pytest.raises(ValueError, match="one connection"):
        transfer.move_files(spark.range(0), [source_mount, target_mount])
