"""File utilities for any Hadoop-compatible file system (HDFS, object stores, local)."""

import re
from contextlib import closing
from os import PathLike

from pyspark.sql import SparkSession

# A path or a URI.
Location = str | PathLike[str]

SUCCESS_MARKER = "_SUCCESS"

_GLOB_METACHARACTERS = re.compile(r"[\\*?\[\]{}]")


def join(directory: str, *segments: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([directory.rstrip("/"), *segments])


def get_basename(location: str) -> str:
    """Return the last segment of a path or URI."""
    return location.rstrip("/").rpartition("/")[2]


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) or len(fs.globStatus(path) or []) > 0


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, SUCCESS_MARKER))


def list_complete_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """List the names of the subdirectories that contain a ``_SUCCESS`` marker."""
    fs, _ = _get_fs_and_path(spark, directory)
    _, pattern = _get_fs_and_path(
        spark,
        join(_GLOB_METACHARACTERS.sub(r"\\\g<0>", directory), "*", SUCCESS_MARKER),
    )
    markers = (status.getPath().toString() for status in fs.globStatus(pattern) or [])
    return sorted(marker.split("/")[-2] for marker in markers)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the entry names in a directory, or return an empty list if it does not exist."""
    fs, path = _get_fs_and_path(spark, directory)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def read_first_bytes(spark: SparkSession, location: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from one data file under a path or glob; empty if there is none."""
    fs, path = _get_fs_and_path(spark, location)
    for status in fs.globStatus(path) or []:
        files = fs.listFiles(status.getPath(), True)
        root = status.getPath().getParent()
        while files.hasNext():
            file = files.next()
            relative_path = file.getPath().toString().removeprefix(root.toString())
            if file.getLen() and not re.search("/[_.]", relative_path):
                with closing(fs.open(file.getPath())) as stream:
                    return bytes(stream.readNBytes(n_bytes))
    return b""


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a short string to a single UTF-8 file, overwriting any existing file."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.create(path, True)) as stream:
        stream.write(bytearray(text.encode("utf-8")))


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a UTF-8 file written by ``write_text_file``."""
    fs, path = _get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode("utf-8")


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Intended for the running job's scratch directories."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.delete(path, True)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
