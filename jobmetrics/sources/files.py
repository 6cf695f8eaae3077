"""File utilities for any storage that Spark can read, built on the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists or the glob pattern has a match."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_input(spark: SparkSession, path: str) -> str:
    """Return the path or glob pattern, or raise ``FileNotFoundError`` if nothing matches it."""
    if not exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_empty_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """Return the path and modification time in milliseconds of each non-hidden zero-byte file.

    ``path`` may be a file, a folder or a glob pattern.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return [
        (entry.getPath().toString(), entry.getModificationTime())
        for match in fs.globStatus(hadoop_path)
        for entry in (
            fs.listStatus(match.getPath()) if match.isDirectory() else [match]
        )
        if entry.getLen() == 0
        and entry.isFile()
        and entry.getPath().getName()[0] not in "._"
    ]


def get_folder_size_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, so readers never see a partial write."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique folder under ``parent`` that is deleted when the application exits."""
    path = f"{parent}/intermediate-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def remove_temporary_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder created by :func:`make_temporary_folder`; ignore any other path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.cancelDeleteOnExit(hadoop_path):
        fs.delete(hadoop_path, True)


class ManagedPaths:
    """Tracks the files and folders it creates and restricts deletion to those paths."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def new_folder(self, parent: str) -> str:
        """Return a unique path under ``parent`` for Spark to write to."""
        path = f"{parent}/{uuid4().hex}"
        self._made.add(path)
        return path

    def publish_text(self, path: str, text: str) -> None:
        """Create a file with :func:`publish_text` and track its path."""
        publish_text(self._spark, path, text)
        self._made.add(path)

    def discard(self, path: str) -> None:
        """Delete a path created by this instance; ignore any other path."""
        if path in self._made:
            self._made.remove(path)
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)
