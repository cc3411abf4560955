"""Versioned folders on any Hadoop-compatible file system.

Overwriting a folder deletes the old data before the new data is complete, and fails if the job
also reads from it. Instead, each write goes to a new numbered subfolder, such as ``v000004``, and
becomes visible only once an empty marker file with that name exists in ``_commits``. Nothing is
ever deleted, and each folder supports only one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

_VERSION_PATTERN = re.compile(r"v([0-9]+)((?:\.\w+-[\w-]+)*)")
_LABEL_PATTERN = re.compile(r"\.(\w+)-([\w-]+)")


@dataclass(frozen=True)
class Version:
    """A single write to a versioned folder, with the labels set at commit time."""

    number: int
    path: str
    labels: Mapping[str, str]


class VersionedFolder:
    """A folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @contextmanager
    def new_version(self, **labels: str | int | None) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without error."""
        path = self.next_path()
        yield path
        self.commit(path, **labels)

    def next_path(self) -> str:
        """Return the next version's path, skipping numbers used by uncommitted writes."""
        all_versions = self._versions_in(self.path)
        return self._path_of(all_versions[-1].number + 1 if all_versions else 1)

    def is_newest(self, path: str) -> bool:
        """Return whether ``path`` is the latest version, including uncommitted ones."""
        return self._versions_in(self.path)[-1].path == path

    def commit(self, path: str, **labels: str | int | None) -> None:
        """Commit the version written to a path returned by ``next_path``.

        Labels are encoded in the marker file's name, as in ``v000004.kind-changes``.
        """
        label_parts = (
            f"{label}-{value}" for label, value in labels.items() if value is not None
        )
        marker_name = ".".join([path.rpartition("/")[2], *label_parts])
        if not _VERSION_PATTERN.fullmatch(marker_name):
            raise ValueError(
                f"Labels may hold only letters, digits, _ and -, unlike in {marker_name}."
            )
        fs, marker_path = _get_filesystem_and_path(
            self.spark, f"{self.path}/_commits/{marker_name}"
        )
        fs.create(marker_path, False).close()
        _log.info("Committed %s/%s", self.path, marker_name)

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        return self._versions_in(f"{self.path}/_commits")

    def current(self) -> str:
        """Return the path of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet.")
        return versions[-1].path

    def paths_besides(self, retained_versions: Iterable[Version]) -> list[str]:
        """Return unretained version paths, committed or not, older than the latest retained one."""
        retained_numbers = {version.number for version in retained_versions}
        other_versions = (
            v for v in self._versions_in(self.path) if v.number not in retained_numbers
        )
        return [
            version.path
            for version in other_versions
            if version.number < max(retained_numbers, default=0)
        ]

    def _versions_in(self, folder: str) -> list[Version]:
        versions = (
            Version(
                int(match[1]),
                self._path_of(int(match[1])),
                dict(_LABEL_PATTERN.findall(match[2])),
            )
            for match in map(
                _VERSION_PATTERN.fullmatch, list_folder(self.spark, folder)
            )
            if match
        )
        return sorted(versions, key=lambda version: version.number)

    def _path_of(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and subfolder names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid two JVM round trips per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
    return [path.rpartition("/")[2] for path in listing.splitlines()]


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` against the working directory if relative, and strip any trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return (
        hadoop_path if hadoop_path.isAbsolute() else fs.makeQualified(hadoop_path)
    ).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system's scheme and authority."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create or replace a small file so readers never see a partial write."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    write_bytes(spark, temp_path, content)
    (fs, source), (_, target) = _get_filesystem_and_path(
        spark, temp_path
    ), _get_filesystem_and_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(fs, source, target, options)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
