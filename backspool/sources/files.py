"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import re
import uuid

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_THIS_PROCESS = uuid.uuid4().int


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return the URI with scheme and authority, for code that does not use Hadoop's defaults."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, unescaped as Spark's readers expect."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def folder_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def encode_folder_name(*names: str) -> str:
    """Hash ``names``, which may contain path-unsafe characters, into a single path segment."""
    return str(uuid.uuid5(uuid.NAMESPACE_OID, json.dumps(names)))


def list_partitions(spark: SparkSession, folder: str, column: str) -> list[int]:
    """Return the sorted integer values of the ``column=N`` partitions in ``folder``."""
    return sorted(map(int, list_partition_values(spark, folder, column)))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values (digits and dashes only) of ``column``, or [] if ``folder`` is missing."""
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Fetch the listing as one string to avoid several Py4J calls per Java array element.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = _get_java_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return re.findall(rf"/{column}=([-\d]+)[,}}]", listing)


class OwnedFolder:
    """A uniquely named folder that only the creating process may delete.

    When used as a context manager, it is deleted on exit unless it has been published.
    If ``column`` is given, it is named ``column=N`` so that :func:`list_partitions` finds it.
    """

    def __init__(
        self, spark: SparkSession, parent: str, column: str | None = None
    ) -> None:
        self.spark = spark
        self.path = (
            f"{parent}/{column}={uuid.uuid4().int}"
            if column
            else f"{parent}/{uuid.uuid4().hex}"
        )
        self._published = False

    @classmethod
    def of_this_process(
        cls, spark: SparkSession, parent: str, column: str
    ) -> OwnedFolder:
        """Return the folder under ``parent`` that is shared within, and private to, this process."""
        folder = cls(spark, parent)
        folder.path = f"{parent}/{column}={_THIS_PROCESS}"
        return folder

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *error: object) -> None:
        if not self._published:
            self.remove()

    def remove(self) -> None:
        self._delete(self.path)

    def remove_partitions(self, column: str, cutoff: int) -> None:
        for partition in list_partitions(self.spark, self.path, column):
            if partition < cutoff:
                self._delete(f"{self.path}/{column}={partition}")

    def _delete(self, path: str) -> None:
        file_system, hadoop_path = _get_fs_and_path(self.spark, path)
        file_system.delete(hadoop_path, True)

    def publish(self, target: str) -> bool:
        """Rename the folder to ``target`` unless it exists. Exactly one concurrent writer succeeds.

        If the target is created concurrently, Hadoop moves the folder *into* it. The folder is first given
        a name that Spark's readers ignore, so a writer that loses the race can roll back without exposing data.
        """
        file_system, source = _get_fs_and_path(self.spark, self.path)
        _, destination = _get_fs_and_path(self.spark, target)
        if file_system.exists(destination):
            return False
        parent, name = self.path.rsplit("/", 1)
        _, hidden_path = _get_fs_and_path(self.spark, f"{parent}/_{name}")
        _, nested_path = _get_fs_and_path(self.spark, f"{target}/_{name}")
        file_system.mkdirs(destination.getParent())
        if not (
            file_system.rename(source, hidden_path)
            and file_system.rename(hidden_path, destination)
        ):
            raise OSError(f"could not rename {self.path} to {target}")
        if file_system.exists(nested_path):
            file_system.rename(nested_path, source)
            return False
        self.path, self._published = target, True
        return True
