"""File system helpers that complement Spark's readers and writers.

They use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession

Location = str | PathLike[str]


def join_path(folder: Location, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def qualify_path(spark: SparkSession, location: Location) -> str:
    """Return the fully qualified path, including its file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: Location) -> list[str]:
    """Return the sorted names of a folder's entries."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def walk_files(spark: SparkSession, folder: Location) -> Iterator[tuple[str, str]]:
    """Recursively yield the relative and absolute path of each file in a folder, including empty and hidden files."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    for status in file_system.listStatus(path):
        entry = status.getPath()
        name = entry.getName()
        if status.isDirectory():
            yield from (
                (join_path(name, rel_path), abs_path)
                for rel_path, abs_path in walk_files(spark, join_path(folder, name))
            )
        else:
            yield name, entry.toUri().getPath()


def literal_pattern(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: Location) -> bool:
    """Return whether a file or folder exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def read_text(spark: SparkSession, file: Location) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = _resolve_hadoop_path(spark, file)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text(spark: SparkSession, file: Location, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    file_system, path = _resolve_hadoop_path(spark, file)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(file_system.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{file} was created by another writer")


class TemporaryFolder:
    """A uniquely named folder created in ``parent`` and deleted on close or application exit.

    These folders are the only thing the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: Location):
        self.location = join_path(parent, f"scratch-{uuid.uuid4().hex}")
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def close(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: Location):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
