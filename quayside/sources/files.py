"""Directory and marker file helpers for any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession

from quayside.errors import SourceError


def _open(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _open(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a locally mounted file system (``file:`` scheme)."""
    return qualify_path(spark, path).startswith("file:")


def to_local_path(spark: SparkSession, path: str) -> str:
    """Convert a path to a local OS path for libraries that do not support Hadoop paths."""
    fs, hadoop_path = _open(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() != "file":
        raise SourceError(
            f"{path} must be a file: path that every executor has mounted"
        )
    return uri.getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _open(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, hadoop_path = _open(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def require_path(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``SourceError`` if the path does not exist. ``what`` describes it in the message."""
    if not exists(spark, path):
        raise SourceError(f"{what} not found at {path}")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = _open(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _open(spark, path)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small UTF-8 text file, or an empty marker file by default."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file, such as one written by ``write_text``."""
    fs, hadoop_path = _open(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return bytes(file.readAllBytes()).decode()


def fingerprint_path(spark: SparkSession, path: str) -> str:
    """Fingerprint a path by file count, total size and modification time to detect changes."""
    fs, hadoop_path = _open(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    status = fs.getFileStatus(hadoop_path)
    return (
        f"{summary.getFileCount()}-{summary.getLength()}-{status.getModificationTime()}"
    )


def count_files(spark: SparkSession, path: str) -> int:
    """Count the files under a path recursively."""
    fs, hadoop_path = _open(spark, path)
    return fs.getContentSummary(hadoop_path).getFileCount()
