"""Storage connection settings shared by Spark and PyArrow through the Hadoop configuration.

Spark scans files, while tasks list and move them with PyArrow. Both must use the same endpoint
and credentials, so PyArrow's settings are always derived from the Spark session.
"""

from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from tillwatch.sources.transfer import Mount
from tillwatch.storage.folder import Folder, get_hadoop_conf

# Maps Hadoop S3A settings to PyArrow option names.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint.region": "region",
}


@dataclass(frozen=True)
class ObjectStore:
    """An S3-compatible store at an ``http(s)://`` endpoint, or a folder that emulates one.

    Omitted credentials fall back to the session's ``fs.s3a`` settings, then to the default
    credential provider chain on each node.
    """

    address: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    region: str | None = None

    def connect(self, spark: SparkSession, bucket: str) -> str:
        """Configure the session to use this store for ``bucket`` only and return the bucket URL."""
        if urlsplit(self.address).scheme not in ("http", "https"):
            return f"{self.address}/{bucket}"
        settings = {
            "endpoint": self.address,
            "endpoint.region": self.region,
            "path.style.access": "true",
            "access.key": self.access_key,
            "secret.key": self.secret_key,
        }
        for name, value in settings.items():
            if value is not None:
                spark.conf.set(f"fs.s3a.bucket.{bucket}.{name}", value)
        return f"s3a://{bucket}/"


def _s3_options(spark: SparkSession, bucket: str) -> dict[str, str | bool]:
    hadoop_conf = get_hadoop_conf(spark)

    def get_setting(name: str) -> str:
        """Return the per-bucket value or the global fallback, also checking credential stores."""
        keys = (f"fs.s3a.bucket.{bucket}.{name}", f"fs.s3a.{name}")
        return "".join(
            next(filter(None, map(hadoop_conf.getPassword, keys)), "")
        ).strip()

    scheme, _, endpoint = get_setting("endpoint").rpartition("://")
    ssl_disabled = get_setting("connection.ssl.enabled").lower() == "false"
    options = {option: get_setting(name) for name, option in _S3_OPTIONS.items()} | {
        "endpoint_override": endpoint.rstrip("/"),
        "scheme": scheme or ("http" if ssl_disabled else "https"),
        "force_virtual_addressing": get_setting("path.style.access").lower() != "true",
    }
    return {option: value for option, value in options.items() if value}


def mount(spark: SparkSession, folder: str) -> Mount:
    """Build a mount that lets tasks access a fully qualified folder with the session's settings."""
    resolved_uri = (
        Folder(spark, folder).resolved() if folder.startswith("viewfs:") else folder
    )
    scheme, _, rest = resolved_uri.partition(":")
    authority, _, path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    if scheme == "file":
        return Mount(folder, "local", f"/{path}")
    if scheme in ("s3a", "s3"):
        return Mount(
            folder,
            "s3",
            f"{authority}/{path}".rstrip("/"),
            _s3_options(spark, authority),
        )
    if scheme == "hdfs":
        dfs_properties = get_hadoop_conf(spark).getPropsWithPrefix("dfs.")
        settings = {f"dfs.{name}": value for name, value in dfs_properties.items()}
        options = {"host": f"hdfs://{authority}", "port": 0, "extra_conf": settings}
        return Mount(folder, "hdfs", f"/{path}", options)
    return Mount(folder, "other", resolved_uri)
