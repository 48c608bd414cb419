"""File operations that the DataFrame API lacks, for any file system that Spark supports."""

from contextlib import closing
from os import PathLike, fspath

from pyspark.sql import SparkSession

# Completion marker that this library creates after a successful write. Spark's own ``_SUCCESS``
# marker is not relied on, because clusters can disable it.
_COMPLETE = "_COMPLETE"


def join_path(folder: str | PathLike, *segments: str) -> str:
    """Append path segments to ``folder``, which may be a path or a URI."""
    folder = fspath(folder)
    if not folder:
        raise ValueError("the folder must not be empty")
    return "/".join([folder.rstrip("/"), *segments])


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """List the names in ``folder`` that match the glob pattern; empty if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, join_path(folder, pattern))
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the marker that records the directory as fully written."""
    touch(spark, join_path(folder, _COMPLETE))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether :func:`mark_complete` was called since the directory was last overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, join_path(folder, _COMPLETE))
    return fs.exists(hadoop_path)
