"""Lightweight metadata operations on any Hadoop file system, and directory access for Python tasks."""

import posixpath
import uuid
from functools import cached_property
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from slowfleet.scaling.python_tasks import register_pickle_by_value

ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores don't support directory renames.
OBJECT_STORES = ("s3", "gcs")
# Empty marker file that flags a directory as shared.
SHARED_MARKER = "_SHARED"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (with scheme and authority), so it resolves identically on every node."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    filesystem, hadoop_path = _resolve(spark, path)
    return filesystem.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists and is a directory."""
    filesystem, hadoop_path = _resolve(spark, path)
    return (
        filesystem.exists(hadoop_path)
        and filesystem.getFileStatus(hadoop_path).isDirectory()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it doesn't exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the path's size in bytes (recursive for directories) and its modification time."""
    filesystem, hadoop_path = _resolve(spark, path)
    mtime = filesystem.getFileStatus(hadoop_path).getModificationTime()
    return filesystem.getContentSummary(hadoop_path).getLength(), mtime


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they don't exist."""
    filesystem, hadoop_path = _resolve(spark, folder)
    filesystem.mkdirs(hadoop_path)


def commit_path(spark: SparkSession, temp_path: str, path: str) -> None:
    """Rename a newly written file or directory to its final path, which must not exist."""
    filesystem, hadoop_path = _resolve(spark, path)
    if filesystem.exists(hadoop_path) or not filesystem.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(
            f"{path} could not be created; is another job writing there?"
        )


def create_marker(spark: SparkSession, path: str, content: str = "") -> None:
    """Atomically create a small marker file."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
    filesystem, hadoop_path = _resolve(spark, temp_path)
    stream = filesystem.create(hadoop_path, False)
    stream.write(content.encode())
    stream.close()
    commit_path(spark, temp_path, path)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the content of a small marker file."""
    filesystem, hadoop_path = _resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def remove_at_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Register a scratch directory for deletion on exit. Only use it on directories this application created."""
    filesystem, hadoop_path = _resolve(spark, scratch_dir)
    filesystem.deleteOnExit(hadoop_path)


def default_private_dir(published_dir: str) -> str:
    """Return the default location for a published directory's private data: a sibling directory."""
    return f"{str(published_dir).rstrip('/')}-private"


def mark_as_shared(spark: SparkSession, folder: str) -> None:
    """Mark the directory as shared, creating it if needed, so later jobs refuse to write raw values to it."""
    if not exists(spark, f"{folder}/{SHARED_MARKER}"):
        create_marker(spark, f"{folder}/{SHARED_MARKER}")


def require_private(
    spark: SparkSession, private_dir: str, published_dir: str | None = None
) -> None:
    """Raise ValueError if a directory for raw values is within `published_dir` or any directory marked as shared."""
    published_uri = published_dir and qualify_path(spark, published_dir)
    _, ancestor = _resolve(spark, qualify_path(spark, private_dir))
    while ancestor is not None:
        folder = ancestor.toString()
        if folder == published_uri or exists(
            spark, posixpath.join(folder, SHARED_MARKER)
        ):
            raise ValueError(
                f"{private_dir} holds raw values and must not lie in the published folder {folder}"
            )
        ancestor = ancestor.getParent()


class TaskFolder:
    """Directory handle for Python tasks, which can't use Hadoop. Each task opens a PyArrow file system once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.uri = qualify_path(spark, folder)

    @property
    def filesystem(self) -> fs.FileSystem:
        """The PyArrow file system for the paths returned by `path`."""
        return self._opened[0]

    def path(self, *parts: str) -> str:
        """Join `parts` onto the directory's path."""
        return posixpath.join(self._opened[1], *parts)

    def holds(self, relative_path: str) -> bool:
        """Return whether a file or directory exists at the relative path."""
        return (
            self.filesystem.get_file_info(self.path(relative_path)).type
            != fs.FileType.NotFound
        )

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        scheme, _, rest = self.uri.partition(":")
        return fs.FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
        )


register_pickle_by_value(__name__)
