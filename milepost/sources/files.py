"""File system utilities that support both distributed and local storage."""

import re
import uuid
from functools import cache

import pyarrow.fs
from pyspark.sql import SparkSession


class ArrowFileSystems:
    """File access for Python tasks, which have no Hadoop client. Caches a connection per store."""

    def __init__(self):
        self._connect = cache(pyarrow.fs.FileSystem.from_uri)

    def resolve(self, uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Resolve a URI from ``qualify_path`` to an Arrow file system and a path within it."""
        scheme, _, rest = uri.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), "/" + rest.lstrip("/")
        authority, _, path = rest.removeprefix("//").partition("/")
        file_system, root = self._connect(
            f"{scheme.replace('s3a', 's3')}://{authority}/"
        )
        return file_system, f"{root.rstrip('/')}/{path}"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder. The path must exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def version(spark: SparkSession, path: str) -> list[int]:
    """Return a file's length and modification time, for detecting rewrites."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return [status.getLen(), status.getModificationTime()]


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically by renaming a temp file. Raise if it already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
