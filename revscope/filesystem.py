"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

import posixpath
import uuid

from pyspark.sql import SparkSession


def join(base_path: str, *names: str) -> str:
    """Append path segments to a base path or URI."""
    return posixpath.join(base_path, *names)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob, or None if nothing matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[-1].getPath().toString() if statuses else None


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob. Intended for patterns with few matches."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across machines and libraries."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. The destination must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    _, temp_path = _resolve_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has already published {path}")


def validate_job_paths(
    spark: SparkSession, out_dir: str | None, **inputs: str | None
) -> None:
    """Check that all inputs exist and ``out_dir`` is set, so a job fails before writing anything."""
    if not out_dir:
        raise ValueError("out_dir is missing")
    for name, path in inputs.items():
        if not path:
            raise ValueError(f"{name} is missing")
        if find_last_match(spark, path) is None:
            raise FileNotFoundError(f"{name} does not exist: {path}")


class ManagedDirectories:
    """Allocates directory names under a root and deletes only the directories it allocated."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._names: set[str] = set()

    def new_name(self) -> str:
        """Generate and track a unique directory name."""
        name = f"rows-{uuid.uuid4().hex}"
        self._names.add(name)
        return name

    def keep_only(self, names: list[str]) -> None:
        """Delete all tracked directories except those in ``names``."""
        for name in self._names.difference(names):
            fs, hadoop_path = _resolve_path(self._spark, join(self._root, name))
            fs.delete(hadoop_path, True)
            self._names.remove(name)
