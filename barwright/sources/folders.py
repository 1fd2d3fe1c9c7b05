"""Directory listings and versioned JSON metadata files on any Hadoop-compatible file system."""

import collections
import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append ``parts`` to ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of ``df``, as of when Spark listed them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        s.relation().sizeInBytes() for s in scans if s.nodeName() == "LogicalRelation"
    )


class Folder:
    """A directory accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path(str(path))
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._root):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        )

    def holds(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._fs.exists(self._path(self._root, relative_path))

    def size(self) -> int:
        """Return the total size in bytes of all files under this directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def file_counts(self, depth: int) -> dict[str, int]:
        """Count the Parquet files in each subdirectory ``depth`` levels down."""
        statuses = self._fs.globStatus(
            self._path(self._root, "*/" * depth + "*.parquet")
        )
        split_paths = (
            status.getPath().toString().split("/") for status in statuses or []
        )
        return dict(
            collections.Counter(
                "/".join(parts[-depth - 1 : -1]) for parts in split_paths
            )
        )

    def shares_file_system(self, other: "Folder") -> bool:
        """Return whether both directories are on the same file system."""
        return self._fs.getUri().equals(other._fs.getUri())

    def move(self, name: str, target_dir: str) -> bool:
        """Move a file owned by the caller into ``target_dir``. Return False if the rename fails."""
        try:
            return self._fs.rename(
                self._path(self._root, name), self._path(join_path(target_dir, name))
            )
        except Py4JJavaError:
            return not self.holds(name)

    def is_complete(self) -> bool:
        """Check for the ``_SUCCESS`` marker, which is absent after a partial Spark write."""
        return self.holds("_SUCCESS")

    def latest_note(self) -> tuple[int, dict | None]:
        """Return the latest metadata version and its content, or ``(0, None)`` if there is none."""
        metadata_files = [
            name
            for name in self.names()
            if name.endswith(".json") and name[:-5].isdigit()
        ]
        if not metadata_files:
            return 0, None
        stream = self._fs.open(self._path(self._root, metadata_files[-1]))
        try:
            return int(metadata_files[-1][:-5]), json.loads(
                bytes(stream.readAllBytes())
            )
        finally:
            stream.close()

    def add_note(self, version: int, metadata: dict) -> str:
        """Commit a metadata version by renaming a temp file, so readers see no partial writes."""
        file_name = f"{version:012d}.json"
        temp_path = self._path(self._root, f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(json.dumps(metadata).encode()))
        finally:
            stream.close()
        final_path = self._path(self._root, file_name)
        if self.latest_note()[0] >= version or not self._fs.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"another job wrote {final_path.toString()} first")
        return file_name

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries the caller created in this run."""
        self._fs.delete(self._path(self._root, name), True)
