"""File system operations that Spark's readers and writers don't provide."""

from collections.abc import Iterator
from contextlib import closing
from typing import NamedTuple

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{path}/_SUCCESS")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entry names, skipping those Spark treats as hidden. Return [] if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    names = (
        [status.getPath().getName() for status in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )
    return [name for name in names if not name.startswith((".", "_"))]


def count_files(spark: SparkSession, path: str) -> int:
    """Recursively count the files visible to Spark readers, without transferring their names from the JVM."""
    return len(
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        ._jdf.inputFiles()
    )


class FileEntry(NamedTuple):
    """A file's fully qualified path, size in bytes and modification time in epoch milliseconds."""

    path: str
    size: int
    modified: int


def find_files(spark: SparkSession, path: str, suffix: str) -> Iterator[FileEntry]:
    """Yield files at or under ``path`` whose lowercased name ends with ``suffix``, including hidden and empty ones."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    pending_paths = [hadoop_path]
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            if status.isDirectory():
                pending_paths.append(status.getPath())
            elif (file_path := status.getPath().toString()).lower().endswith(suffix):
                yield FileEntry(
                    file_path, status.getLen(), status.getModificationTime()
                )


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    write_bytes(spark, path, b"")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating any missing parent directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch directory created by this application."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a scratch directory that this application has just created for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
