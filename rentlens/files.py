"""Small-file I/O and directory listing on any Hadoop file system configured in Spark."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or, in local mode, the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_of = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_of(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths of the entries under this folder that match `pattern`."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def count(self, pattern: str) -> int:
        """Count the entries under this folder that match `pattern`."""
        return len(self._files.globStatus(self._child(pattern)) or [])

    def exists(self, name: str) -> bool:
        """Return whether `name` exists in this folder."""
        return self._files.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` as UTF-8 using `write_bytes`."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._child(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def pin_text(self, name: str, text: str) -> None:
        """Save a run's settings, or raise if they differ from those already saved."""
        if not self.exists(name):
            self.write_text(name, text)
        elif (saved_text := self.read_text(name)) != text:
            raise ValueError(f"{self.path} was begun with other settings: {saved_text}")

    def _child(self, name: str):
        return self._path_of(f"{self.path}/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under `parent`, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid4().hex}")
        self._own = self._path_of(self.path)
        self._files.mkdirs(self._own)
        self._files.deleteOnExit(self._own)

    def discard(self) -> None:
        """Delete the folder now instead of on exit."""
        self._files.cancelDeleteOnExit(self._own)
        self._files.delete(self._own, True)
