"""Folder operations for any file system that the Spark session can write to."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def generate_unique_name() -> str:
    """Return a unique name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A folder accessed using the session's Hadoop configuration. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._files.makeQualified(root).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, excluding the hidden ones that Spark also ignores."""
        if not self.has(subfolder):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if it already exists."""
        temp_path = f"_drafts/{generate_unique_name()}"
        stream = self._files.create(self._at(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, name)

    def remove_at_exit(self) -> None:
        """Delete the folder on exit. Use only for a scratch folder that this run has just created."""
        self._files.deleteOnExit(self._at(""))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting an existing target."""
        self._files.mkdirs(self._at(target).getParent())
        if self.has(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target}")


def get_published_path(spark: SparkSession, path: str) -> str:
    """Return the latest published location under `path`, even if a later publish stopped between its two renames."""
    folder = Folder(spark, path)
    if not folder.has("current") and (previous_outputs := folder.names("_previous")):
        return f"{path}/_previous/{previous_outputs[-1]}"
    return f"{path}/current"


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> str:
    """Call `write_fn` on a new staging folder, rename that folder to `<path>/current` and return this path.

    A failed write leaves the previous output in place. A successful one archives the previous output under
    `<path>/_previous`, so a mistyped path cannot cause data loss.
    """
    folder = Folder(spark, path)
    name = generate_unique_name()
    write_fn(f"{folder.path}/_drafts/{name}")
    if folder.has("current"):
        folder.move("current", f"_previous/{name}")
    folder.move(f"_drafts/{name}", "current")
    return f"{path}/current"
