"""Directory listings and small marker file I/O for any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession

# The stored tables consist mostly of IDs and prices, which compress poorly with Snappy.
TABLE_CODEC = "zstd"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers match the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileEntry(NamedTuple):
    """A file or folder in a listing."""

    path: str
    name: str
    is_folder: bool
    modified: int


class Storage:
    """File and folder operations backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def absolute(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def size(self, path: str) -> int:
        """Return the total size of a file or folder in bytes, or 0 if it does not exist."""
        fs, hadoop_path = self._locate(path)
        return (
            fs.getContentSummary(hadoop_path).getLength()
            if fs.exists(hadoop_path)
            else 0
        )

    def entries(
        self, path: str, ignored_prefixes: tuple[str, ...] = ("_", ".")
    ) -> Iterator[FileEntry]:
        """Lazily yield a folder's entries, or a single entry if `path` is a file.

        Names starting with any of `ignored_prefixes` are skipped. The default matches the prefixes
        that Spark's readers skip.
        """
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return
        statuses = fs.listStatusIterator(hadoop_path)
        while statuses.hasNext():
            status = statuses.next()
            child_path = status.getPath().toString()
            name = child_path.rpartition("/")[2]
            if not name.startswith(ignored_prefixes):
                yield FileEntry(
                    child_path, name, status.isDirectory(), status.getModificationTime()
                )

    def copy_file(self, src: str, dst: str) -> None:
        file_util = self._jvm.org.apache.hadoop.fs.FileUtil
        file_util.copy(
            *self._locate(src), *self._locate(dst), False, self._configuration
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig", errors="replace")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a file. Not atomic: a crash may leave the file truncated."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new file atomically, so that readers never see a partial write."""
        fs, hadoop_path = self._locate(path)
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        if fs.exists(hadoop_path) or not fs.rename(self._path(temp_path), hadoop_path):
            raise FileExistsError(f"Another job has already written {path}")

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
