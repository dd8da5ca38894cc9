"""Small-file I/O and path listing on any Hadoop-compatible file system."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that it resolves the same way everywhere."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or ()
    return sorted(
        statuses[index].getPath().toString() for index in range(len(statuses))
    )


def get_path_fingerprint(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file or directory is rewritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return f"{path}:{summary.getFileCount()}:{summary.getLength()}:{status.getModificationTime()}"


@contextmanager
def open_lines(spark: SparkSession, path: str) -> Iterator[Iterator[str]]:
    """Yield a lazy iterator over the lines of a UTF-8 file, decompressing it if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    stream = fs.open(hadoop_path)
    try:
        stream = codec.createInputStream(stream) if codec else stream
        reader = getattr(spark._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        yield iter(getattr(spark._jvm, "java.io.BufferedReader")(reader).readLine, None)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"there is no file {path}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.getScheme() == "file":
        # Skip the checksum sidecar, which would make the file unreadable after a manual edit.
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """Return the shared directory for intermediate data, which must survive executor loss."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return os.path.join(tempfile.gettempdir(), spark.sparkContext.applicationId)


class ScratchFolder:
    """A randomly named temporary directory under the shared root; the only kind ever deleted.

    As a context manager, it returns its path on entry and deletes the directory on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = f"{get_shared_root(spark)}/veedor-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def __enter__(self) -> str:
        return self._path

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> str:
        """Create the directory if needed, mark it for deletion at shutdown and return its path."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return self._path
