"""Directory and marker file utilities for any Hadoop-compatible file system."""

import math
import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet
from pyspark.sql import DataFrameWriter, SparkSession

_VERSION_NAME_PATTERN = re.compile(r"(\d+)-([a-z]+)(?:-(\d+))?(?:-from(\d+))?")
# A Parquet file ends with a 4-byte footer length and a 4-byte magic number.
_PARQUET_TRAILER_BYTES = 8


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Check whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid three Py4J calls per entry.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_parquet_schema(spark: SparkSession, path: str) -> pa.Schema | None:
    """Read the schema of the first Parquet file at or under ``path``, without a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    files = fs.listFiles(hadoop_path, True) if fs.exists(hadoop_path) else None
    while files and files.hasNext():
        file = files.next()
        if (
            file.getPath().getName().endswith(".parquet")
            and file.getLen() > _PARQUET_TRAILER_BYTES
        ):
            with closing(fs.open(file.getPath())) as stream:
                stream.seek(file.getLen() - _PARQUET_TRAILER_BYTES)
                footer_size = (
                    int.from_bytes(stream.readNBytes(4), "little")
                    + _PARQUET_TRAILER_BYTES
                )
                stream.seek(file.getLen() - footer_size)
                return pa.parquet.read_schema(
                    pa.BufferReader(stream.readNBytes(footer_size))
                )
    return None


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move a directory to ``destination``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if exists(spark, destination) or not fs.rename(
        hadoop_path, _resolve_hadoop_path(spark, destination)[1]
    ):
        raise OSError(f"could not move {path} to {destination}")


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a temporary directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


@dataclass(frozen=True)
class Version:
    """A committed write to a ``VersionedFolder``, covering versions ``first`` to ``number``."""

    path: str
    number: int
    kind: str
    batch_id: int | None
    first: int


class VersionedFolder:
    """A directory that stores each write in a new numbered subdirectory.

    A version becomes visible once Spark commits the job and writes the ``_SUCCESS`` marker.
    Nothing is overwritten, so a partial write affects neither readers nor retries.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def add(
        self,
        writer: DataFrameWriter,
        kind: str,
        batch_id: int | None,
        supersedes_from: int | None = None,
    ) -> None:
        """Save ``writer`` as the next version, superseding those from ``supersedes_from`` on."""
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        parts = [
            f"{next_number:06d}",
            kind,
            batch_id,
            supersedes_from and f"from{supersedes_from}",
        ]
        name = "-".join(str(part) for part in parts if part is not None)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.save(f"{self.path}/{name}", mode="errorifexists")

    def newest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return next(self._newest_first(), None)

    def since_last(self, kind: str) -> list[Version]:
        """Return the active versions starting at the latest one of ``kind``, oldest first."""
        versions = []
        for version in self._newest_first():
            versions.insert(0, version)
            if version.kind == kind:
                break
        return versions

    def _newest_first(self) -> Iterator[Version]:
        superseded_from = math.inf
        for version in sorted(self._started(), key=lambda version: -version.number):
            if version.number < superseded_from and exists(
                self.spark, f"{version.path}/_SUCCESS"
            ):
                superseded_from = version.first
                yield version

    def _started(self) -> Iterator[Version]:
        for match in filter(
            None,
            map(_VERSION_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        ):
            number, kind, batch_id, supersedes_from = match.groups()
            path = f"{self.path}/{match[0]}"
            yield Version(
                path,
                int(number),
                kind,
                batch_id and int(batch_id),
                int(supersedes_from or number),
            )
