"""Lightweight directory metadata operations using Spark's Hadoop file system."""

import os
from uuid import uuid4

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by scans: context settings plus session overrides."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A directory on any Hadoop file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(get_hadoop_conf(spark))
        self.path: str = (
            self._files.makeQualified(hadoop_path).toString().removesuffix("/")
        )

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def resolved(self) -> str:
        """Return the path with mount points and symlinks resolved. The directory must exist."""
        return self._files.resolvePath(self._at("")).toString().removesuffix("/")

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._at(name))
        )

    def data_sizes(self, name: str) -> list[int]:
        """Return the size in bytes of each file in a subdirectory that Spark would read."""
        entries = self._files.listStatus(self._at(name))
        return [
            entry.getLen()
            for entry in entries
            if entry.getPath().getName()[0] not in "._"
        ]

    def make(self, name: str = "") -> None:
        """Create a subdirectory and any missing parents."""
        self._files.mkdirs(self._at(name))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the target exists."""
        if not self.exists(target) and self._files.rename(
            self._at(source), self._at(target)
        ):
            return
        if self.exists(target):
            raise FileExistsError(f"{self.path}/{target}")
        raise OSError(f"cannot rename {source} to {target} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file without exposing a partial write to readers.

        If two writers use the same name, the second gets ``FileExistsError``. This check is atomic
        on HDFS and on mounted disks with hard links; elsewhere it runs just before the rename.
        """
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if not self._link(temp_name, name):
                self.rename(temp_name, name)
        finally:
            self._files.delete(self._at(temp_name), False)

    def _link(self, source: str, target: str) -> bool:
        """Try to hard-link a file on a mounted disk. Unlike a rename, this never overwrites."""
        scheme, _, local_dir = self.path.partition(":")
        if scheme != "file":
            return False
        try:
            os.link(f"{local_dir}/{source}", f"{local_dir}/{target}")
        except FileExistsError:
            raise
        except OSError:
            return False
        return True


class TemporaryFolder(Folder):
    """A new, uniquely named directory. The library deletes only these and its own temp files."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tillwatch-{uuid4().hex}")
        self.make()

    def remove(self) -> None:
        """Delete the directory and its contents."""
        self._files.delete(self._at(""), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._at(""))
